"""Split a table into size-bounded shards by extendible hashing, using Spark built-in functions only.

A row's address is a string of hash bits, and a bucket holds the rows with a common prefix. An oversized bucket
splits on the next bit without affecting other buckets, so few rows move as the table grows. See Fagin et
al., "Extendible Hashing" (1979). A bucket's id is its prefix with a leading 1: the root is 1, and the children
of ``b`` are ``2b`` and ``2b + 1``. The directory lists each bucket once, instead of once per slot at full depth.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweir.llm import tables
from tickweir.llm.tables import salted_join, named, materialize, unique_column_name
from tickweir.session import broadcast_if_small

SHARD_BYTES = 64 * 2**20
# A directory of this size takes about 150 MB on an executor, and covers 200 TB at the default shard size.
MAX_BROADCAST_BUCKETS = 2**22

# The high bits hash the key. The rest hash the whole row, so that a key too large for one shard can still be split.
_ADDRESS_BITS, _KEY_BITS = 62, 40
_BITS_PER_PASS = 11


def row_bytes(df: DataFrame) -> Column:
    """Return each row's size in bytes as delimited UTF-8 text."""
    return sum(
        F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 1
        for value in _columns_as_strings(df)
    )


def build_directory(
    df: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Return ``(bucket, depth, n_rows, n_bytes)`` for each non-empty bucket that fits or cannot be split further.

    Each pass over the addresses aggregates several prefix depths at once. The next pass processes only the rows
    in buckets that are still oversized.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending_df = materialize(
        df.select(
            _row_address(df, key).alias("address"), row_bytes(df).alias("n_bytes")
        ),
        "addresses",
    )
    leaf_dfs = []
    for first in range(0, _ADDRESS_BITS + 1, _BITS_PER_PASS):
        last = min(first + _BITS_PER_PASS - 1, _ADDRESS_BITS)
        buckets_df = materialize(
            _split_buckets(pending_df, first, last, max_bytes), "buckets"
        )
        leaf_dfs.append(buckets_df.filter("NOT splits").drop("splits"))
        oversized_df = buckets_df.filter(
            F.col("splits") & (F.col("depth") == last)
        ).select("bucket")
        if oversized_df.isEmpty():
            break
        in_bucket = F.shiftright("address", _ADDRESS_BITS - last) == F.col("bucket")
        pending_df = pending_df.join(
            broadcast_if_small(oversized_df, tables.MAX_BROADCAST_BYTES),
            in_bucket,
            "left_semi",
        )
    return reduce(DataFrame.union, leaf_dfs)


def assign(
    df: DataFrame,
    directory_df: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
) -> DataFrame:
    """Assign each row to a shard and return ``(shard, n_bytes, row)``. The directory must be built from ``df``.

    Shard names have the form ``h<prefix>-<page>``, as in ``h0110-0``. The page is 0 except for duplicate rows,
    which share an address and overflow into further pages. A shard exceeds ``max_bytes`` only if it holds a single
    oversized row. Null keys are treated like any other key. All input columns are nested in the ``row`` struct, so
    their names cannot conflict. An empty table has no shards.
    """
    depths, largest_bucket_bytes, n_buckets = directory_df.agg(
        F.collect_set("depth"), F.max("n_bytes"), F.count("*")
    ).first()
    candidate_bucket = F.explode(
        F.array(
            *(F.shiftright("address", _ADDRESS_BITS - depth) for depth in depths or [0])
        )
    )
    buckets_df = directory_df.select(
        "bucket", (F.col("n_bytes") > max_bytes).alias("overflows")
    )
    addressed_df = df.select(_row_address(df, key), row_bytes(df), F.struct("*")).toDF(
        "address", "n_bytes", "row"
    )
    if n_buckets <= MAX_BROADCAST_BUCKETS:
        assigned_df = addressed_df.withColumn("bucket", candidate_bucket).join(
            F.broadcast(buckets_df), "bucket"
        )
    else:
        # Explode only the addresses across depths, so that the full rows are shuffled just once.
        address_lookup_df = (
            addressed_df.select("address")
            .distinct()
            .withColumn("bucket", candidate_bucket)
            .join(buckets_df, "bucket")
        )
        assigned_df = salted_join(addressed_df, address_lookup_df, "address", "inner")
    paged_df = assigned_df.filter("NOT overflows").select(
        "bucket", F.lit(0).alias("page"), "n_bytes", "row"
    )
    if (largest_bucket_bytes or 0) > max_bytes:
        paged_df = paged_df.union(
            _assign_overflow_pages(assigned_df.filter("overflows"), max_bytes)
        )
    return paged_df.select(
        F.concat_ws("-", _name(), "page").alias("shard"), "n_bytes", "row"
    )


def write_shards(
    df: DataFrame, path: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard under ``path/shards``, plus ``path/directory``. The path must be new.

    Returns the written rows with a trailing ``shard`` column, with underscores added if that name is taken.
    """
    directory_df = build_directory(df, max_bytes, key)
    shard_col = unique_column_name(df, "shard")
    flattened_df = assign(df, directory_df, max_bytes, key).select(
        "row.*", F.col("shard").alias(shard_col)
    )
    (n_shards,) = directory_df.select(
        F.sum(F.ceil(F.col("n_bytes") / max_bytes))
    ).first()
    partition_bits = (n_shards or 1).bit_length()
    sorted_df = flattened_df.repartitionById(
        2**partition_bits, _writer_task_id(F.col(shard_col), partition_bits)
    ).sortWithinPartitions(shard_col, named(key))
    sorted_df.write.partitionBy(shard_col).parquet(f"{path}/shards", compression="zstd")
    directory_df.write.parquet(f"{path}/directory")
    return df.sparkSession.read.schema(flattened_df.schema).parquet(f"{path}/shards")


def read_by_key(
    spark: SparkSession, path: str, value: int | str | None, key: str = "doc_id"
) -> DataFrame | None:
    """Read the rows for one key, using the directory to prune shards. Return None if no shard matches."""
    shared_bits = F.least(F.col("depth"), F.lit(_KEY_BITS))
    key_prefix = F.call_function(
        "shiftright", _key_bits(F.lit(value)), _KEY_BITS - shared_bits
    )
    bucket_prefix = F.call_function(
        "shiftright", F.col("bucket"), F.col("depth") - shared_bits
    )
    bucket_names = (
        spark.read.parquet(f"{path}/directory")
        .filter(key_prefix == bucket_prefix)
        .select(_name())
        .collect()
    )
    if not bucket_names:
        return None
    return spark.read.parquet(
        *(f"{path}/shards/*={name}-*" for (name,) in bucket_names)
    ).filter(named(key).eqNullSafe(value))


def _columns_as_strings(df: DataFrame) -> list[Column]:
    return [named(name).cast("string") for name in df.columns]


def _key_bits(key: Column) -> Column:
    return (
        F.shiftrightunsigned(F.xxhash64(key.cast("string")), 64 - _KEY_BITS)
        + 2**_KEY_BITS
    )


def _row_address(df: DataFrame, key: str) -> Column:
    row_bits = _ADDRESS_BITS - _KEY_BITS
    return F.shiftleft(_key_bits(named(key)), row_bits) + F.pmod(
        F.xxhash64(*_columns_as_strings(df)), 2**row_bits
    )


def _name() -> Column:
    return F.overlay(F.bin("bucket"), F.lit("h"), 1)


def _writer_task_id(shard: Column, n_bits: int) -> Column:
    """Map a shard to one of ``2**n_bits`` writer tasks by its leading prefix bits and page, with few collisions."""
    prefix = F.rpad(F.regexp_extract(shard, "h([01]*)", 1), n_bits, "0")
    return (
        (
            F.conv(prefix, 2, 10).cast("long")
            + F.substring_index(shard, "-", -1).cast("long")
        )
        % 2**n_bits
    ).cast("int")


def _split_buckets(
    addresses_df: DataFrame, first: int, last: int, max_bytes: int
) -> DataFrame:
    """Return the buckets at depths ``first`` to ``last`` whose parent splits, flagging those that also split."""
    prefix_stats_df = addresses_df.groupBy(
        F.shiftright("address", _ADDRESS_BITS - last).alias("cell")
    ).agg(
        *map(
            F.expr,
            [
                "count(*) AS n_rows",
                "sum(n_bytes) AS n_bytes",
                "min(address) AS low",
                "max(address) AS high",
            ],
        )
    )
    aggregates = {
        "n_rows": F.sum("n_rows"),
        "n_bytes": F.sum("n_bytes"),
        "low": F.min("low"),
        "high": F.max("high"),
    }
    buckets_df = (
        prefix_stats_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(first), F.lit(last)))
        )
        .groupBy(F.expr(f"shiftright(cell, {last} - depth) AS bucket"), "depth")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )

    def should_split(
        n_bytes: Column, min_address: Column, max_address: Column
    ) -> Column:
        return (n_bytes > max_bytes) & (min_address < max_address)

    sibling_window = Window.partitionBy(F.shiftright("bucket", 1))
    stat_cols = ("n_bytes", "low", "high")
    exists = (F.col("depth") == 0) | should_split(
        *(aggregates[name].over(sibling_window) for name in stat_cols)
    )
    flagged_df = buckets_df.withColumns(
        {"splits": should_split(*map(F.col, stat_cols)), "exists": exists}
    )
    return flagged_df.filter(F.col("exists")).select(
        "bucket", "depth", "n_rows", "n_bytes", "splits"
    )


def _assign_overflow_pages(overflow_df: DataFrame, max_bytes: int) -> DataFrame:
    """Count duplicate rows, distribute each count across pages, then explode each page back into rows."""
    preceding_rows = (
        Window.partitionBy("bucket")
        .orderBy(F.to_json("row"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        overflow_df.groupBy("bucket", "n_bytes", "row")
        .agg(F.count("*").alias("copies"))
        .withColumn("per_page", F.expr(f"greatest({max_bytes} DIV n_bytes, 1)"))
        .withColumn("pages", F.expr("(copies - 1) DIV per_page + 1"))
        .withColumn(
            "first_page", F.coalesce(F.sum("pages").over(preceding_rows), F.lit(0))
        )
        .withColumn(
            "page", F.explode(F.expr("sequence(first_page, first_page + pages - 1)"))
        )
        .repartition("bucket", "page")
        .withColumn(
            "copy",
            F.explode(
                F.expr(
                    "sequence(1, least(per_page, copies - (page - first_page) * per_page))"
                )
            ),
        )
        .select("bucket", "page", "n_bytes", "row")
    )
