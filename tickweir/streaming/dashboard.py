"""Throughput dashboard panels, updated incrementally from streams of samples or raw scrapes."""

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tickweir.defaults import (
    DASHBOARD_REFRESH_INTERVAL,
    DASHBOARD_SPAN,
    DAY,
    SAMPLE_BLOCK,
    SAMPLE_ALLOWED_LATENESS,
    SAMPLE_MAX_AGE,
    TICK_TOPIC,
)
from tickweir.functions.amounts import is_finite
from tickweir.functions.instants import EPOCH, to_interval_string
from tickweir.operators.exposition import parse_scrapes, split_samples
from tickweir.operators.retention import retain_by_age
from tickweir.operators.throughput import (
    LOOKBACK,
    PANEL_SCHEMA,
    carried_rate,
    latest_reading,
    select_offsets,
    throughput_line,
)
from tickweir.session import cached
from tickweir.sources.archive import SampleArchive
from tickweir.sources.stores import sample_store, scrape_quarantine
from tickweir.sources.table import Batch, TimePartitionedTable
from tickweir.streaming.revisions import get_affected_ranges
from tickweir.streaming.service import (
    Service,
    append_results,
    foreach_batch,
    run_on_schedule,
)


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


class Dashboard:
    """Stores samples and per-minute panel values under ``home``.

    Each batch recomputes only the minutes that its samples can affect, so late samples are included
    and refresh cost is independent of the amount of stored data.
    """

    def __init__(self, spark: SparkSession, home: str, topic: str = TICK_TOPIC):
        self.home = home
        self.topic = topic
        self.samples = sample_store(spark, home)
        self.bad_lines = scrape_quarantine(spark, home)
        self.line = TimePartitionedTable(
            spark, f"{home}/throughput_line", PANEL_SCHEMA, "ts", SAMPLE_BLOCK
        )
        self.number = TimePartitionedTable(
            spark, f"{home}/throughput_number", PANEL_SCHEMA, "ts", SAMPLE_BLOCK
        )

    def follow_samples(self, samples: DataFrame) -> Service:
        """Update the line panel from a stream of samples."""

        def process_batch(offsets: DataFrame, batch: Batch) -> None:
            self.samples.append(offsets, batch)
            self._refresh(offsets, {self.line: throughput_line}, batch)

        return foreach_batch(
            select_offsets(samples, self.topic),
            process_batch,
            f"{self.home}/checkpoints/samples",
        )

    def follow_scrapes(
        self,
        scrapes: DataFrame,
        targets: DataFrame,
        refresh_interval: timedelta = DASHBOARD_REFRESH_INTERVAL,
        max_age: timedelta = SAMPLE_MAX_AGE,
        clock: Callable[[], datetime] = wall_clock,
        archive: SampleArchive | None = None,
    ) -> Service:
        """Ingest raw scrapes and refresh both panels every ``refresh_interval``.

        Samples expire one block at a time, even when no data arrives. If ``archive`` is given, they are rolled up first.
        """

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            with cached(parse_scrapes(batch_df, targets)) as parsed_df:
                samples, rejects = split_samples(parsed_df)
                samples = retain_by_age(samples, clock(), max_age, "ts")
                self.samples.append(samples, batch)
                self.bad_lines.append(rejects, batch)
                panels = {self.line: throughput_line, self.number: carried_rate}
                self._refresh(select_offsets(samples, self.topic), panels, batch)

        def apply_retention() -> None:
            # Retain an extra lookback window so that the oldest accepted sample's minutes can be recomputed.
            now, retention = clock(), max_age + LOOKBACK
            if archive:
                archive.run(
                    self.samples,
                    now,
                    retention + (now - retention - EPOCH) % SAMPLE_BLOCK,
                )
            else:
                self.samples.expire(now, retention)
            for table in (self.line, self.number):
                table.expire(now, max(DASHBOARD_SPAN, retention))

        return Service.of(
            lambda: foreach_batch(
                scrapes,
                process_batch,
                f"{self.home}/checkpoints/scrapes",
                refresh_interval,
            ),
            lambda: run_on_schedule(
                scrapes.sparkSession,
                apply_retention,
                f"{self.home}/checkpoints/expiry",
                refresh_interval,
            ),
        )

    def panels(self, now: datetime) -> DataFrame:
        """Return the panel data as of ``now``: the ``line`` for the last 24 hours and the ``current`` rate."""
        line, rates = (
            table.during(now - DASHBOARD_SPAN, now)
            for table in (self.line, self.number)
        )
        current = latest_reading(rates, now).selectExpr("'current' AS panel", "*")
        return line.selectExpr("'line' AS panel", "*").unionByName(current)

    def _refresh(
        self,
        offsets: DataFrame,
        panels: dict[TimePartitionedTable, Callable],
        batch: Batch,
    ) -> None:
        ranges = get_affected_ranges(offsets, "ts", SAMPLE_BLOCK, ahead=LOOKBACK)
        if not ranges:
            return
        stored_df = self.samples.read(
            ranges.periods | {block - 1 for block in ranges.periods}
        )
        input_df = stored_df.filter(ranges.covers("ts", back=LOOKBACK))
        is_affected = ranges.covers("ts")
        for table, compute in panels.items():
            unchanged_df = table.read(ranges.periods).filter(~is_affected)
            table.replace(
                compute(input_df, self.topic)
                .filter(is_affected)
                .unionByName(unchanged_df),
                ranges.periods,
                batch,
            )


class ClosedThroughputAggregator:
    """Computes an append-only throughput line for consumers that cannot handle updates, such as alerting rules.

    Each minute is appended once, after a sample arrives that is ``lateness`` newer. Samples are not persisted: open
    windows are held in Spark's state store, and its progress reports count the samples dropped as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        topic: str = TICK_TOPIC,
        lateness: timedelta = SAMPLE_ALLOWED_LATENESS,
    ):
        self.home = home
        self.topic = topic
        self.lateness = lateness
        self.line = TimePartitionedTable(
            spark, f"{home}/closed_throughput", PANEL_SCHEMA, "ts", DAY
        )

    def start(self, samples: DataFrame) -> Service:
        """Consume samples that arrive out of event-time order by less than ``lateness``."""
        offsets = select_offsets(samples, self.topic).filter(is_finite("sample_value"))
        line = throughput_line(
            offsets.withWatermark("ts", to_interval_string(self.lateness)), self.topic
        )
        return append_results(
            line, self.line, f"{self.home}/checkpoints/closed_throughput"
        )
