"""Long-term archive for monitoring samples that are past their retention period."""

import json
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.defaults import ARCHIVE_INTERVAL, DAY, SAMPLE_MAX_AGE
from tickweir.functions.labels import sorted_label_entries, format_label_set
from tickweir.operators import rollups
from tickweir.session import broadcast_if_small, cached, repartition_by_size
from tickweir.sources.files import Folder
from tickweir.sources.stores import BatchStateStore
from tickweir.sources.table import Batch, TimePartitionedTable

# Bytes of stored summaries per merge task. Each task sorts them with their series names, at ten times this size.
TASK_BYTES = 8 * 2**20


class SampleArchive:
    """Archive of a store's expired samples, summarized by series and ``period``.

    Each run records its input files in a manifest, then writes their summaries, and only then deletes their expired
    rows. An interrupted run is completed by the next one, so no sample is lost or double-counted, including samples
    that arrive in between. No other job may rewrite or expire the store's old blocks.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: timedelta = ARCHIVE_INTERVAL
    ):
        self.period = period
        self.summaries = TimePartitionedTable(
            spark, f"{path}/summaries", rollups.SUMMARIES_SCHEMA, "period_start", DAY
        )
        self._last_samples = BatchStateStore(
            spark, f"{path}/last_samples", rollups.LAST_SAMPLES_SCHEMA
        )
        self._folder = Folder(spark, path)

    def run(
        self,
        store: TimePartitionedTable,
        now: datetime,
        max_age: timedelta = SAMPLE_MAX_AGE,
    ) -> None:
        """Archive and delete samples older than ``max_age``. Newer blocks are left untouched."""
        run_count = len(self._folder.names("runs"))
        if run_count:
            self._finish(store, run_count - 1)
        cutoff = now - max_age
        parts = store.parts(
            block for block in store.periods() if block <= store.period_of(cutoff)
        )
        if parts and not store.read_parts(parts).filter(F.col("ts") < cutoff).isEmpty():
            manifest = {
                "id": uuid.uuid4().hex,
                "cutoff": cutoff.isoformat(),
                "parts": parts,
            }
            self._folder.publish_text(f"runs/{run_count}.json", json.dumps(manifest))
            self._finish(store, run_count)

    def read(self) -> DataFrame:
        """Return one row per ``metric``, ``series`` and ``period_start``, aggregated by ``rollups.merge_summaries``."""
        summaries = self.summaries.read().withColumn(
            "series", format_label_set(sorted_label_entries())
        )
        keys = "metric", "series", "period_start"
        return rollups.merge_summaries(
            repartition_by_size(summaries, TASK_BYTES, *keys), *keys
        )

    def _finish(self, store: TimePartitionedTable, run_number: int) -> None:
        manifest = json.loads(self._folder.read_text(f"runs/{run_number}.json"))
        archive_batch = Batch("archive", run_number)
        delete_batch = Batch(manifest["id"], 0)
        if store.has_applied(delete_batch):
            return
        cutoff = datetime.fromisoformat(manifest["cutoff"])
        parts = manifest["parts"]
        if not self._last_samples.has_applied(archive_batch):
            expired_samples = store.read_parts(parts).filter(F.col("ts") < cutoff)
            previous_samples = self._last_samples.before(archive_batch)
            with cached(
                rollups.summarize_samples(
                    expired_samples, broadcast_if_small(previous_samples), self.period
                )
            ) as summaries:
                self.summaries.append(summaries, archive_batch)
                self._last_samples.hand_on(
                    rollups.last_samples(summaries, previous_samples), archive_batch
                )
        boundary_parts = set(parts).intersection(store.parts([store.period_of(cutoff)]))
        store.swap(
            parts,
            store.read_parts(boundary_parts).filter(F.col("ts") >= cutoff),
            delete_batch,
        )
        store.set_aside()
