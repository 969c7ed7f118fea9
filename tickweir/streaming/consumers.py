"""Tick topic consumers, and the application that runs them together with the producer."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickweir.defaults import STALL_THRESHOLD
from tickweir.operators.prices import price_changes
from tickweir.operators.wire import decode_records, split_ticks
from tickweir.session import cached
from tickweir.sources.stores import TickHistory, LatestPriceStore, record_quarantine
from tickweir.sources.table import Batch
from tickweir.streaming.ledger import foreach_batch_deduplicated
from tickweir.streaming.producer import Producer
from tickweir.streaming.service import Service, append_results
from tickweir.streaming.watchdog import Watchdog


class HistoryConsumer:
    """Stores every tick from the topic in the history table and quarantines invalid records."""

    def __init__(self, spark: SparkSession, home: str):
        self.home = home
        self.history = TickHistory(spark, f"{home}/history")
        self.bad_records = record_quarantine(spark, home)

    def start(self, records: DataFrame) -> Service:
        """Append each record exactly once, regardless of how late it arrives."""
        return foreach_batch_deduplicated(
            records, self._store, f"{self.home}/checkpoints/history"
        )

    def backfill(self, decoded_df: DataFrame) -> None:
        """Idempotently backfill from deduplicated, decoded records, inserting only the missing rows.

        Use this for records that ``start`` will not see, such as those that expired while the consumer was down.
        """
        with cached(decoded_df):
            ticks, rejects = split_ticks(decoded_df)
            self.bad_records.append(rejects.exceptAll(self.bad_records.read()))
            self.history.backfill(ticks)

    def _store(self, decoded_df: DataFrame, batch: Batch) -> None:
        ticks, rejects = split_ticks(decoded_df)
        self.history.add(ticks, batch)
        self.bad_records.append(rejects, batch)


class PriceConsumer:
    """Maintains a table of the latest price per symbol. Duplicate deliveries have no effect."""

    def __init__(self, spark: SparkSession, home: str):
        self.home = home
        self.prices = LatestPriceStore(spark, f"{home}/prices")

    def start(self, records: DataFrame) -> Service:
        """Track the latest tick per symbol in Spark's keyed state, and upsert each micro-batch's changes."""
        ticks, _ = split_ticks(decode_records(records))
        changes = price_changes(ticks.select(*self.prices.schema.names))
        return append_results(
            changes, self.prices, f"{self.home}/checkpoints/price_state", mode="update"
        )


class Application:
    """Runs the end-to-end pipeline under the producer's ``home`` directory.

    The producer and the watchdog read frames, and the consumers read the topic.
    """

    def __init__(
        self, producer: Producer, stall_threshold: timedelta = STALL_THRESHOLD
    ):
        self.producer = producer
        self.history_consumer = HistoryConsumer(producer.spark, producer.home)
        self.price_consumer = PriceConsumer(producer.spark, producer.home)
        self.watchdog = Watchdog(producer.spark, producer.home, stall_threshold)

    def start(self, frames: DataFrame, expected_feeds: Sequence[int] = ()) -> Service:
        """Start all four components, each resuming from its checkpoint. The watchdog uses wall-clock time."""
        return self._start(
            frames, lambda: self.watchdog.start_live(frames, expected_feeds)
        )

    def start_recorded(self, frames: DataFrame) -> Service:
        """Like ``start``, but for recorded frames: the watchdog uses their arrival times, up to its clock's watermark."""
        return self._start(frames, lambda: self.watchdog.start(frames))

    def _start(
        self, frames: DataFrame, start_watchdog: Callable[[], Service]
    ) -> Service:
        return Service.of(
            lambda: self.producer.start(frames),
            lambda: self.history_consumer.start(
                self.producer.published(streaming=True)
            ),
            lambda: self.price_consumer.start(self.producer.published(streaming=True)),
            start_watchdog,
        )
