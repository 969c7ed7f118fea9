"""Helpers for reading corpus tables, materializing intermediate results, and running shared joins."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.session import (
    broadcast_if_small,
    configured,
    get_shuffle_partitions,
    new_work_dir,
)
from tickweir.sources.dataset import table_path

MAX_BROADCAST_BYTES = 16 * 2**20
NUM_SALTS = 1024
COPIES_PER_SALT = 256

# Limits the hot-key broadcast to a few megabytes. Any key left out holds at most 1 / _MAX_CROWDS of the rows.
_MAX_CROWDS = 2**16
_SALTS_PER_TASK = 4


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns, since filters pass through the columns they do not use."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared work directory and read it back, so it survives executor loss."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that deletes each query's shuffle files when it ends. Suits materialized steps."""
    return configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key_columns() -> list[Column]:
    """Return ``doc_id`` and ``text_hash``, a composite key that works even with duplicate or null ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def without(docs: DataFrame, marked: DataFrame, **also: Column) -> DataFrame:
    """Anti-join ``docs`` to ``marked`` on ``document_key_columns`` and the extra named join keys in ``also``."""
    return _match(docs, marked, "left_anti", also)


def among(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to ``marked`` on ``document_key_columns``."""
    return _match(docs, marked, "left_semi", {})


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table with one row per key to a narrow ``df`` that may be heavily skewed.

    The lookup table is broadcast if it is small enough. Otherwise ``df`` is salted, and each lookup row
    is replicated only for the salts that occur with its key.
    """
    lookup_df = materialize(lookup_df, f"by-{key}")
    if (
        broadcast_df := broadcast_if_small(lookup_df, MAX_BROADCAST_BYTES)
    ) is not lookup_df:
        return df.join(broadcast_df, key, "left")
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALTS)))
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join a large lookup table with one row per key to a ``df`` of any width that may be mostly duplicate rows.

    Duplicates cannot be salted by content, so the salt comes from the partition id, which is stable across task
    retries. Only hot keys are salted and have their lookup rows replicated. ``how`` must be inner or a left join type.
    """
    hash_col, salt_col = (unique_column_name(df, name) for name in ("crowd", "salt"))
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salt_counts = df.groupBy(F.xxhash64(key).alias(hash_col)).agg(
        F.ceil(F.count("*") / COPIES_PER_SALT).alias(salt_col)
    )
    hot_keys = materialize(
        salt_counts.filter(F.col(salt_col) > 1)
        .orderBy(F.desc(salt_col))
        .limit(_MAX_CROWDS),
        "crowds",
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, key, how)
    df, lookup_df = (
        side.join(F.broadcast(hot_keys), F.xxhash64(key) == F.col(hash_col), "left")
        for side in (df, lookup_df)
    )
    num_salts = F.least(F.coalesce(salt_col, F.lit(1)), F.lit(max_salts))
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % num_salts).drop(
        hash_col
    )
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop(hash_col)
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def _match(
    docs: DataFrame, marked: DataFrame, how: str, also: dict[str, Column]
) -> DataFrame:
    """Join ``docs`` to the distinct keys of ``marked``. Texts are shuffled only if the keys are too large to broadcast."""
    key_col = unique_column_name(docs, "mark")
    keys_df = materialize(
        marked.select(F.struct("doc_id", "text_hash", *also).alias(key_col)).distinct(),
        "marks",
    )
    doc_key = F.struct(
        *document_key_columns(), *(value.alias(name) for name, value in also.items())
    )
    if (
        broadcast_df := broadcast_if_small(keys_df, MAX_BROADCAST_BYTES)
    ) is not keys_df:
        return docs.join(broadcast_df, doc_key == F.col(key_col), how)
    return salted_join(docs.withColumn(key_col, doc_key), keys_df, key_col, how).drop(
        key_col
    )
