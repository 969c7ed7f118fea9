"""Time-ordered replay of stored tables through a service, for backtests and restart testing."""

import math
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.functions.instants import EPOCH
from tickweir.sources.captures import read_files
from tickweir.sources.files import Folder
from tickweir.streaming.service import WatermarkClock, Service

ROWS_PER_CORE = 10_000_000

_MIN_ROWS_PER_TASK = 2_000
_NUM_QUANTILES = 256


class Replay:
    """Splits tables, each passed with its timestamp column, into batches of files at shared time boundaries.

    There are at least two batches of roughly equal size, and more as the data grows. Rows are
    copied unchanged, and those with a null timestamp go in the first batch.
    """

    def __init__(self, path: str, **tables: tuple[DataFrame, str]):
        self._tables = {name: df for name, (df, _) in tables.items()}
        timestamps = reduce(
            DataFrame.union,
            (
                df.select(F.unix_micros(time_col).alias("at"))
                for df, time_col in tables.values()
            ),
        )
        self._spark = timestamps.sparkSession
        self._folder = Folder(self._spark, path)

        probabilities = [i / _NUM_QUANTILES for i in range(_NUM_QUANTILES)]
        row_count, quantiles = timestamps.selectExpr(
            "count(*)", f"percentile_approx(at, array{tuple(probabilities)}, 1000)"
        ).first()
        cores = self._spark.sparkContext.defaultParallelism
        self.deliveries = max(math.ceil(row_count / ROWS_PER_CORE / cores), 2)
        quantile_indices = (
            batch_index * _NUM_QUANTILES // self.deliveries
            for batch_index in range(1, self.deliveries)
        )
        boundaries = [quantiles[i] for i in quantile_indices] if quantiles else [0]
        self._cuts = [
            EPOCH + timedelta(microseconds=boundary) for boundary in boundaries
        ]
        rows_per_file = max(
            row_count // (self.deliveries * cores) + 1, _MIN_ROWS_PER_TASK
        )
        for name, (df, time_col) in tables.items():
            batch_index_sql = " + ".join(
                f"int(unix_micros({time_col}) > {boundary})" for boundary in boundaries
            )
            batched_df = df.selectExpr(
                "*", f"coalesce({batch_index_sql}, 0) AS delivery"
            )
            writer = batched_df.write.partitionBy("delivery").option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet(self._folder / f"waiting/{name}")

    def inbox(self, name: str) -> str:
        """Return the input directory for a table's files, creating it if needed."""
        return self._folder.create(f"inbox/{name}")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, with one micro-batch per batch of files."""
        return read_files(
            self._spark, self.inbox(name), self._tables[name].schema, streaming=True
        )

    def play(
        self,
        start: Callable[[], Service],
        clock: WatermarkClock | None = None,
        end: datetime = WatermarkClock.END,
    ) -> None:
        """Replay the batches through the service, restarting it once halfway through.

        After the service has processed each batch, ``clock`` is advanced to that batch's upper time boundary,
        so results that wait on event time are emitted incrementally. The clock never advances past ``end``.
        """
        midpoint = self.deliveries // 2
        watermarks = [*(min(boundary, end) for boundary in self._cuts), end]
        for batch_indices in (range(midpoint), range(midpoint, self.deliveries)):
            self._deliver(batch_indices[0])
            with start() as service:
                for batch_index in batch_indices:
                    self._deliver(batch_index)
                    service.drain()
                    if clock:
                        clock.advance(watermarks[batch_index])
                        service.drain()

    def deliver_all(self) -> None:
        """Publish all batches to the input directories at once."""
        for batch_index in range(self.deliveries):
            self._deliver(batch_index)

    def _deliver(self, batch_index: int) -> None:
        for name in self._tables:
            if self._folder.exists(
                staging_path := f"waiting/{name}/delivery={batch_index}"
            ):
                self._folder.publish(staging_path, f"inbox/{name}/{batch_index:06d}")
