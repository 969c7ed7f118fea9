"""Export of the tick history as plain Parquet files, for consumers that do not use this library."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir import schemas
from tickweir.operators.retention import declare_date_partition
from tickweir.session import configured
from tickweir.sources.files import Folder, new_staging_name
from tickweir.sources.stores import (
    SYMBOL_INDEX_OPTIONS,
    TickHistory,
    by_date_and_symbol,
)


class HistoryExport:
    """An export directory, ``target``, containing only the six tick columns in ``trade_date=DATE`` partitions.

    Staged and replaced files are kept in the sibling directory ``TARGET.work``, which an operator may clear between
    exports. Reading every Parquet file under the target therefore returns each tick exactly once.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        parent, self._name = posixpath.split(str(target).rstrip("/"))
        self._parent = Folder(spark, parent or ".")

    def read(self) -> DataFrame:
        """Read the exported ticks and their ``trade_date`` directly from the files."""
        ticks = self.spark.read.schema(f"{schemas.TICKS}, trade_date DATE").parquet(
            self._parent.create(self._name)
        )
        return declare_date_partition(ticks, "trade_ts", "trade_date")

    def update(self, history: TickHistory) -> list[str]:
        """Export the date partitions that have new ticks and return their dates. Other partitions are untouched.

        The history is append-only, so a partition is up to date if its row count matches. This check needs no state
        from earlier exports, is unaffected by compaction, and lets a rerun resume an interrupted export.
        """
        if f"{self._parent / self._name}/".startswith(f"{history.path.rstrip('/')}/"):
            raise ValueError("An export must lie outside the history.")
        ticks = history.read()
        source_counts = _count_ticks_by_date(ticks)
        exported_counts = _count_ticks_by_date(self.read())
        if any(
            count > source_counts.get(date, 0)
            for date, count in exported_counts.items()
        ):
            raise ValueError(
                f"{self._parent / self._name} holds ticks that are not from this history."
            )
        stale_dates = {
            date: count
            for date, count in sorted(source_counts.items())
            if count != exported_counts.get(date)
        }
        if stale_dates:
            staging_dir = self._write(
                ticks.filter(
                    F.col("trade_date").cast("string").isin(list(stale_dates))
                ),
                stale_dates,
            )
            for date in stale_dates:
                self._put_in_place(staging_dir, f"trade_date={date}")
        return list(stale_dates)

    def _write(self, ticks: DataFrame, expected: dict[str, int]) -> str:
        staging_dir = f"{self._name}.work/{new_staging_name()}"
        path = self._parent / f"{staging_dir}/new"
        writer = by_date_and_symbol(
            ticks.select(*schemas.TICK_COLUMNS, "trade_date")
        ).write.options(**SYMBOL_INDEX_OPTIONS)
        # Spark defaults to the legacy INT96 type, which other readers load as nanoseconds, overflowing on distant years.
        with configured(
            ticks.sparkSession,
            "spark.sql.parquet.outputTimestampType",
            "TIMESTAMP_MICROS",
        ):
            writer.partitionBy("trade_date").parquet(path)
        if (
            _count_ticks_by_date(self.spark.read.schema(ticks.schema).parquet(path))
            != expected
        ):
            raise RuntimeError(
                "The written row counts differ from the history's; the export was left as it was."
            )
        return staging_dir

    def _put_in_place(self, staging_dir: str, partition_dir: str) -> None:
        if self._parent.exists(destination := f"{self._name}/{partition_dir}"):
            self._parent.publish(destination, f"{staging_dir}/replaced/{partition_dir}")
        self._parent.publish(f"{staging_dir}/new/{partition_dir}", destination)


def _count_ticks_by_date(ticks: DataFrame) -> dict[str, int]:
    """Return the row count for each trade date, computed from the Parquet footers."""
    return dict(
        ticks.groupBy("trade_date")
        .count()
        .selectExpr("string(trade_date)", "count")
        .collect()
    )
