"""The service's persistent tables and their maintenance operations."""

from collections.abc import Collection, Sequence
from datetime import datetime, timezone
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir import schemas
from tickweir.defaults import SAMPLE_BLOCK
from tickweir.functions.instants import utc_date
from tickweir.operators.frames import filter_subscribed
from tickweir.operators.prices import latest_price
from tickweir.operators.quality import find_missing_ticks
from tickweir.operators.retention import declare_date_partition, filter_time_range
from tickweir.session import estimate_task_count
from tickweir.sources.table import (
    APPENDS_BEFORE_FOLDING,
    Batch,
    TimePartitionedTable,
    LowVolumeTable,
    Table,
)

TARGET_FILE_BYTES = 128 * 2**20
TARGET_FILE_ROWS = 5_000_000
SYMBOL_BUCKETS = 16
# A Bloom filter prunes row groups by symbol, and small pages let the page index skip most of the remaining data.
SYMBOL_INDEX_OPTIONS = {
    "parquet.bloom.filter.enabled#symbol": "true",
    "parquet.page.row.count.limit": "1000",
}
# Bytes of sample files per write task. If the task has to sort the rows by block, they take about 50 times this size.
SAMPLE_TASK_BYTES = 8 * 2**20

_LOG_POSITION_SCHEMA = "partition_id BIGINT, record_offset BIGINT"
_TICKS_WITH_POSITION_SCHEMA = f"{_LOG_POSITION_SCHEMA}, {schemas.TICKS}"
_REJECTED_FRAMES_SCHEMA = (
    "frame_id BIGINT, pos INT, reason STRING, raw STRING, received_at TIMESTAMP"
)


def frame_quarantine(spark: SparkSession, home: str) -> LowVolumeTable:
    """Return the quarantine table for unpublishable frames and trade elements, with the data needed to replay them."""
    return LowVolumeTable(spark, f"{home}/lost_frames", _REJECTED_FRAMES_SCHEMA)


def record_quarantine(spark: SparkSession, home: str) -> Table:
    """Return the quarantine table for tick topic records that are not valid ticks."""
    return LowVolumeTable(
        spark,
        f"{home}/bad_records",
        f"{_LOG_POSITION_SCHEMA}, sent_at TIMESTAMP, record_value BINARY",
    )


def scrape_quarantine(spark: SparkSession, home: str) -> Table:
    """Return the quarantine table for invalid sample lines and scrapes of unknown targets."""
    return LowVolumeTable(
        spark,
        f"{home}/bad_lines",
        "scrape_id BIGINT, line_no INT, reason STRING, raw STRING",
    )


def sample_store(
    spark: SparkSession, home: str, schema: str = schemas.SAMPLES
) -> TimePartitionedTable:
    """Return the table of monitoring samples, partitioned into two-hour blocks aligned to even UTC hours."""
    return SampleBlockStore(spark, f"{home}/samples", schema, "ts", SAMPLE_BLOCK)


def by_date_and_symbol(ticks: DataFrame) -> DataFrame:
    """Cluster and sort ticks so that each output file holds few symbol hash buckets. Spark splits skewed buckets."""
    bucketed = ticks.withColumn(
        "bucket", F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_BUCKETS))
    )
    rebalanced = bucketed.hint("rebalance", "trade_date", "bucket").drop("bucket")
    return rebalanced.sortWithinPartitions("trade_date", "symbol", "trade_ts")


class SampleBlockStore(TimePartitionedTable):
    """Monitoring samples, partitioned by time block.

    Block size grows with series cardinality, so large writes are range-partitioned by block and series. Higher
    cardinality then increases the task count rather than the task size, and sparse blocks still get one file each.
    """

    def _arranged(self, df: DataFrame) -> DataFrame:
        if (num_tasks := estimate_task_count(df, SAMPLE_TASK_BYTES)) <= 1:
            return super()._arranged(df)
        # The hash only selects a file, so the labels need no sorting. The last key spreads duplicates of a sample.
        series_hash = F.xxhash64("metric", F.map_values("labels"))
        return self._numbered(df).repartitionByRange(
            num_tasks, "period_no", series_hash, self.at, F.spark_partition_id()
        )


class TickHistory(Table):
    """The full tick history, partitioned by UTC trade date.

    Symbol is not a partition column: symbols are unvalidated, and a directory name cannot distinguish an empty
    symbol from null. Every write clusters and indexes by symbol instead, so symbol filters skip most data.
    """

    write_options = SYMBOL_INDEX_OPTIONS
    # Ticks reach the writer sorted by date, so it can write files sequentially.
    open_files = 0

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{_TICKS_WITH_POSITION_SCHEMA}, trade_date DATE", "trade_date"
        )

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        return declare_date_partition(
            super().read_parts(parts), "trade_ts", "trade_date"
        )

    def during(
        self, start: datetime, end: datetime, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read ticks traded from ``start`` to ``end``, optionally filtered by symbol. Other partitions are pruned."""
        start_date, end_date = (
            str(ts.astimezone(timezone.utc).date()) for ts in (start, end)
        )
        ticks = self.read(
            date for date in self.partitions() if start_date <= date <= end_date
        )
        return filter_time_range(
            ticks if symbols is None else filter_subscribed(ticks, symbols),
            end,
            end - start,
            "trade_ts",
        )

    def add(self, ticks: DataFrame, batch: Batch | None = None) -> None:
        """Append ticks, with or without log position columns."""
        self.append(
            _with_log_position(ticks).withColumn("trade_date", utc_date("trade_ts")),
            batch,
        )

    def load_in_parts(
        self, ticks: DataFrame, num_batches: int, name: str = "initial-load"
    ) -> None:
        """Bulk load ticks in batches split by arrival time. A rerun skips committed batches."""
        arrival_us = F.unix_micros("received_at")
        min_us, max_us = ticks.select(F.min(arrival_us), F.max(arrival_us)).first()
        if min_us is not None:
            step_us = (max_us - min_us) // num_batches + 1
            for batch_id, start_us in enumerate(range(min_us, max_us + 1, step_us)):
                bounds = (
                    F.timestamp_micros(F.lit(bound))
                    for bound in (start_us, start_us + step_us - 1)
                )
                self.add(
                    ticks.filter(F.col("received_at").between(*bounds)),
                    Batch(name, batch_id),
                )

    def backfill(self, ticks: DataFrame) -> None:
        """Append missing ticks, preserving duplicate counts. Only the input's date partitions are read."""
        dates = [
            row[0]
            for row in ticks.select(utc_date("trade_ts").cast("string"))
            .distinct()
            .collect()
        ]
        self.add(find_missing_ticks(ticks, self.read(dates)))

    def files(self, parts: list[str] | None = None) -> DataFrame:
        """Return ``(trade_date, files, bytes, ticks)`` statistics for the table or the given parts."""
        df = self.read_parts(self.parts() if parts is None else parts)
        return (
            df.select("trade_date", "_metadata.file_path", "_metadata.file_size")
            .groupBy("trade_date", "file_path", "file_size")
            .count()
            .groupBy("trade_date")
            .agg(
                F.count("*").alias("files"),
                F.sum("file_size").alias("bytes"),
                F.sum("count").alias("ticks"),
            )
        )

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, file_rows: int = TARGET_FILE_ROWS
    ) -> None:
        """Compact each date partition that has more files than its size and row count require.

        New files are committed only after their row counts are verified. Concurrent appends are preserved.
        The old files are then archived, which fails any query that is still reading them.
        """
        self.set_aside()
        snapshot = self.parts()
        target_files_expr = (
            f"greatest(ceil(bytes / {file_bytes}), ceil(ticks / {file_rows})) AS needed"
        )
        date_stats = self.files(snapshot).selectExpr(
            "string(trade_date) AS name", "files", "ticks", target_files_expr
        )
        fragmented = date_stats.filter("files > needed").collect()
        if not fragmented:
            return

        old_parts = sorted(
            set(snapshot) & set(self.parts(row.name for row in fragmented))
        )
        staging_dir = self.stage(
            _repartition_for_compaction(
                self.read_parts(old_parts), {row.name: row.needed for row in fragmented}
            )
        )
        staged_counts = (
            self.read_staged(staging_dir)
            .groupBy(F.expr("string(trade_date)"))
            .count()
            .collect()
        )
        if dict(staged_counts) != {row.name: row.ticks for row in fragmented}:
            raise RuntimeError(
                "Compaction changed the row counts; the table was left as it was."
            )
        self.commit(staging_dir, old_parts)
        self.set_aside(row.name for row in fragmented)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return by_date_and_symbol(df)


class LatestPriceStore(LowVolumeTable):
    """The latest quoted tick for each symbol.

    Streaming writes append only the symbols that changed. These rows are merged on read and compacted periodically.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _TICKS_WITH_POSITION_SCHEMA)

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        return latest_price(super().read_parts(parts))

    def upsert(self, ticks: DataFrame) -> None:
        """Upsert ticks by rewriting the whole table. The operation is idempotent and order-independent."""
        parts = self.parts()
        self.swap(
            parts,
            latest_price(
                super().read_parts(parts).unionByName(_with_log_position(ticks))
            ),
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append a small set of price updates for merge-on-read, and return the row count."""
        count = super().append(_with_log_position(df), batch)
        if batch and (batch.number + 1) % APPENDS_BEFORE_FOLDING == 0:
            self.rewrite()
        return count


class BatchStateStore(Table):
    """State passed between a writer's batches, partitioned by batch name so lookups do not grow with the history."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, left_by STRING", "left_by")

    def before(self, batch: Batch) -> DataFrame:
        """Read the state saved by the previous batch, which is empty for the first batch."""
        return self.read([batch._replace(number=batch.number - 1).name]).drop("left_by")

    def hand_on(self, df: DataFrame, batch: Batch) -> None:
        """Save state for the next batch, unless this batch has already saved it."""
        self.append(df.withColumn("left_by", F.lit(batch.name)), batch)

    def unused(self) -> list[str]:
        names = self.partitions()
        superseded = (
            name
            for name, later in zip(names, names[2:])
            if name.split("-")[0] == later.split("-")[0]
        )
        return [
            *super().unused(),
            *(f"{self.path}/left_by={name}" for name in superseded),
        ]


def _repartition_for_compaction(
    ticks: DataFrame, files_per_date: dict[str, int]
) -> DataFrame:
    """Repartition stored ticks into one sorted partition per output file.

    Chunks of rows are assigned by a hash of their file path and row index, which is deterministic across task
    retries and distributes even identical ticks.
    """
    offsets = [0, *accumulate(files_per_date.values())]
    map_entries = (
        f"DATE '{day}', array({offset}, {count})"
        for (day, count), offset in zip(files_per_date.items(), offsets)
    )
    file_range = F.expr(f"map({', '.join(map_entries)})[trade_date]")
    chunk_hash = F.expr("xxhash64(_metadata.file_path, _metadata.row_index DIV 1024)")
    assigned = ticks.withColumn(
        "file_no", (file_range[0] + F.pmod(chunk_hash, file_range[1])).cast("int")
    )
    return assigned.repartitionById(offsets[-1], "file_no").sortWithinPartitions(
        "trade_date", "symbol", "trade_ts"
    )


def _with_log_position(ticks: DataFrame) -> DataFrame:
    """Select the log position and tick columns, filling missing position columns with null."""
    missing_columns = {
        name: F.expr("bigint(NULL)")
        for name in schemas.LOG_POSITION_COLUMNS
        if name not in ticks.columns
    }
    return ticks.withColumns(missing_columns).select(
        *schemas.LOG_POSITION_COLUMNS, *schemas.TICK_COLUMNS
    )
