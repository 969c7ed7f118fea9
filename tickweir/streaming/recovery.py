"""Reprocessing of the producer's quarantine to publish recoverable trades."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir import schemas
from tickweir.operators.frames import filter_subscribed, repair_rejects
from tickweir.operators.wire import encode_ticks
from tickweir.session import cached
from tickweir.sources.captures import spread
from tickweir.sources.files import Folder
from tickweir.sources.table import Batch, Table
from tickweir.sources.topic import write_topic_once
from tickweir.streaming.producer import Producer

_RECOVERED_SCHEMA = (
    f"frame_id BIGINT, pos INT, {schemas.TICKS}, repaired BOOLEAN, recovery STRING"
)


class QuarantineRecovery:
    """Moves ticks from a producer's quarantine to its topic. Safe to run while the producer is running.

    A tick is first written to the ``recovered`` table, then published from there, and only then removed
    from quarantine. Each step is idempotent, so a rerun completes an interrupted run without sending
    duplicates. The exception is a broker target, which cannot detect the retry of an interrupted send.
    """

    def __init__(self, producer: Producer):
        self.producer = producer
        self.recovered = Table(
            producer.spark,
            f"{producer.home}/recovered_ticks",
            _RECOVERED_SCHEMA,
            "recovery",
        )
        self._receipts = Folder(producer.spark, f"{producer.home}/checkpoints/recovery")

    def run(self) -> None:
        """Publish the recoverable ticks for the producer's symbols, leaving all other rows in quarantine."""
        quarantine = self.producer.lost_frames
        symbols = self.producer.symbols
        snapshot = quarantine.parts()
        with cached(
            repair_rejects(spread(quarantine.read_parts(snapshot)))
        ) as classified_df:
            ticks = classified_df.filter("is_tick")
            ticks = ticks if symbols is None else filter_subscribed(ticks, symbols)
            tick_count, earliest_us = ticks.agg(
                F.count("*"), F.min(F.unix_micros("received_at"))
            ).first()
            if tick_count:
                self._enter(ticks, earliest_us)
            self._send_pending()
            if tick_count:
                remaining_df = (
                    classified_df.filter("NOT is_tick")
                    if symbols is None
                    else classified_df.exceptAll(ticks)
                )
                quarantine.commit(
                    quarantine.stage(remaining_df.hint("rebalance")), snapshot
                )

    def _enter(self, ticks: DataFrame, earliest_us: int) -> None:
        """Append the ticks missing from ``recovered``. Frames may have no ID, so full rows are compared as multisets."""
        existing_df = self.recovered.read().filter(
            F.col("received_at") >= F.timestamp_micros(F.lit(earliest_us))
        )
        existing_df = existing_df.drop("recovery")
        new_ticks = ticks.select(*existing_df.columns).exceptAll(existing_df)
        recovery_id = f"recovery-{uuid.uuid4().hex}"
        # Appending as a batch is atomic, so the partition is never marked as sent while only partially written.
        self.recovered.append(
            new_ticks.withColumn("recovery", F.lit(recovery_id)), Batch(recovery_id, 0)
        )

    def _send_pending(self) -> None:
        for recovery_id in set(self.recovered.partitions()) - set(
            self._receipts.names("sent")
        ):
            write_topic_once(
                encode_ticks(self.recovered.read([recovery_id]), self.producer.topic),
                self.producer.target,
                recovery_id,
            )
            self._receipts.publish_text(f"sent/{recovery_id}", "")
