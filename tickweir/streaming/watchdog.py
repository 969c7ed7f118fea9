"""Stall detection that alerts after each interval without a heartbeat and resets on the next one.

Each task first pre-aggregates its frames by feed and time bucket, so the input to a feed's state does
not grow with its traffic. The state functions determine which alerts are due; Spark writes them out.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickweir.defaults import STALL_THRESHOLD
from tickweir.functions.instants import micros
from tickweir.operators.frames import mark_heartbeats
from tickweir.operators.liveness import expand_silence_alerts
from tickweir.sources.files import Folder
from tickweir.sources.table import LowVolumeTable
from tickweir.streaming.service import WatermarkClock, Service, append_results

_ALERTS_SCHEMA = "feed_id BIGINT, last_seen TIMESTAMP, fired_at TIMESTAMP"
_SPAN_COLUMNS = ["feed_id", "is_beat", "first_us", "last_us"]
_DUE_ALERTS_COLUMNS = ["feed_id", "last_seen", "first_alert", "last_alert"]
_DUE_ALERTS_SCHEMA = ", ".join(f"{name} BIGINT" for name in _DUE_ALERTS_COLUMNS)


class Watchdog:
    """Appends an alert to a table after each ``stall_threshold`` interval without a heartbeat from a feed."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        stall_threshold: timedelta = STALL_THRESHOLD,
    ):
        self.spark = spark
        self.home = base_path
        self.gap = stall_threshold
        self.alerts = LowVolumeTable(spark, f"{base_path}/stall_alerts", _ALERTS_SCHEMA)
        self.clock = WatermarkClock(spark, f"{base_path}/clocks/watchdog")

    def start(self, frames: DataFrame) -> Service:
        """Monitor feeds in event time, using frame arrival timestamps so replays produce the same alerts.

        Alerts cannot be retracted, so each is written only once ``clock`` advances the watermark past its
        timestamp. Frames never advance the watermark themselves, so their order does not matter.
        A feed's state holds its timer and one entry for each heartbeat gap beyond the watermark.
        """
        threshold_us = micros(self.gap)
        due_alerts_df = (
            _aggregate_arrival_spans(frames, self.gap)
            .unionByName(
                self.clock.stream().toDF("announced"), allowMissingColumns=True
            )
            .withWatermark("announced", "0 seconds")
            .groupBy("feed_id")
            .applyInPandasWithState(
                lambda key, batches, state: _detect_stalls_event_time(
                    *key, batches, state, threshold_us
                ),
                outputStructType=_DUE_ALERTS_SCHEMA,
                stateStructType="last_seen BIGINT, fired BIGINT, waiting ARRAY<ARRAY<BIGINT>>",
                outputMode="append",
                timeoutConf=GroupStateTimeout.EventTimeTimeout,
            )
        )
        return self._record(due_alerts_df, f"{self.home}/checkpoints/watchdog")

    def start_live(
        self,
        frames: DataFrame,
        expected_feeds: Sequence[int] = (),
        trigger_interval: timedelta = timedelta(seconds=1),
    ) -> Service:
        """Monitor feeds in processing time, checking every ``trigger_interval`` even when no data arrives.

        A feed's timer starts with its first frame. Timers for ``expected_feeds`` start with the service,
        so a feed that never connects is also reported.
        """
        threshold_us = micros(self.gap)
        roster_dir = Folder(self.spark, f"{self.home}/roster")
        # A restarted query fires no timeouts until it receives input, so always publish a feed list, even if empty.
        roster_dir.publish_text(
            f"feeds/{uuid.uuid4().hex}.txt", "\n".join(map(str, expected_feeds)) + "\n"
        )
        expected_feeds_df = self.spark.readStream.text(roster_dir / "feeds").where(
            "value != ''"
        )
        due_alerts_df = (
            _aggregate_arrival_spans(
                frames.withColumn("received_at", F.current_timestamp()), self.gap
            )
            .select("feed_id", "is_beat")
            .union(expected_feeds_df.selectExpr("bigint(value)", "false"))
            .groupBy("feed_id")
            .applyInPandasWithState(
                lambda key, batches, state: _detect_stalls_processing_time(
                    *key, batches, state, threshold_us
                ),
                outputStructType=_DUE_ALERTS_SCHEMA,
                stateStructType="last_seen BIGINT, fired BIGINT",
                outputMode="append",
                timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
            )
        )
        return self._record(
            due_alerts_df, f"{self.home}/checkpoints/live_watchdog", trigger_interval
        ).as_timers()

    def _record(
        self,
        due_alerts_df: DataFrame,
        checkpoint: str,
        trigger_interval: timedelta | None = None,
    ) -> Service:
        alerts_df = expand_silence_alerts(
            due_alerts_df.withColumn("last_seen", F.timestamp_micros("last_seen")),
            self.gap,
        )
        return append_results(alerts_df, self.alerts, checkpoint, trigger_interval)


def _aggregate_arrival_spans(
    frames: DataFrame, stall_threshold: timedelta
) -> DataFrame:
    """Return the first and last arrival per feed, heartbeat flag and time bucket within each Arrow batch.

    Spark does not allow a streaming aggregation before a state function, so this pre-aggregates without a shuffle.
    """
    threshold_us = micros(stall_threshold)

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grouped = batch.groupby(
                ["feed_id", "is_beat", batch["at"] // threshold_us]
            )["at"]
            yield grouped.agg(first_us="min", last_us="max").reset_index()[
                _SPAN_COLUMNS
            ]

    arrivals_df = mark_heartbeats(frames).selectExpr(
        "feed_id", "is_beat", "unix_micros(received_at) AS at"
    )
    return arrivals_df.mapInPandas(
        aggregate_batches,
        "feed_id BIGINT, is_beat BOOLEAN, first_us BIGINT, last_us BIGINT",
    )


class _StallTimer:
    """Per-feed timer in epoch microseconds that accumulates due alerts as time advances."""

    def __init__(
        self,
        feed_id: int,
        threshold_us: int,
        last_seen: int | None = None,
        fired_count: int = 0,
    ):
        self.feed_id = feed_id
        self.gap_us = threshold_us
        self.last_seen = last_seen
        self.fired = fired_count
        self._due: list[tuple[int, int, int, int]] = []

    def run_to(self, timestamp_us: int) -> None:
        """Record the alerts due strictly before ``timestamp_us``. Start the timer if it is not yet running."""
        if self.last_seen is None:
            self.last_seen = timestamp_us
        alert_count = (timestamp_us - self.last_seen - 1) // self.gap_us
        if alert_count > self.fired:
            self._due.append(
                (self.feed_id, self.last_seen, self.fired + 1, alert_count)
            )
            self.fired = alert_count

    def beat(self, timestamp_us: int) -> None:
        """Reset the timer on a heartbeat, unless ``last_seen`` is already at or after ``timestamp_us``."""
        if self.last_seen is None or timestamp_us > self.last_seen:
            self.last_seen = timestamp_us
            self.fired = 0

    def next_alert_ms(self) -> int:
        """Return the next alert time in epoch milliseconds, the unit used by state timeouts."""
        return (self.last_seen + (self.fired + 1) * self.gap_us) // 1000

    def due(self) -> Iterator[pd.DataFrame]:
        """Yield the alerts recorded so far, with one row per range of consecutive alerts."""
        if self._due:
            yield pd.DataFrame(self._due, columns=_DUE_ALERTS_COLUMNS)


def _merge_heartbeat_spans(
    spans: Iterable[Sequence[int]], threshold_us: int
) -> list[list[int]]:
    """Sort ``[first_us, last_us, is_beat]`` spans and merge heartbeat spans at most ``threshold_us`` apart.

    A non-heartbeat span is kept only if it is the earliest span, since it may then start the feed's timer.
    """
    merged = []
    for first_us, last_us, is_heartbeat in sorted(map(tuple, spans)):
        if (
            is_heartbeat
            and merged
            and merged[-1][2]
            and first_us - merged[-1][1] <= threshold_us
        ):
            merged[-1][1] = max(merged[-1][1], last_us)
        elif is_heartbeat or not merged:
            merged.append([first_us, last_us, is_heartbeat])
    return merged


def _detect_stalls_event_time(
    feed_id: int | None,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
    threshold_us: int,
) -> Iterator[pd.DataFrame]:
    """Advance a feed's timer to the watermark and yield due alerts, buffering later spans in state."""
    last_seen, fired_count, spans = state.getOption or (None, 0, [])
    for batch in batches:
        # Rows from the watermark clock have null span columns; they only advance the watermark.
        new_spans = (
            batch[["first_us", "last_us", "is_beat"]]
            .dropna()
            .to_numpy("int64")
            .tolist()
        )
        spans = _merge_heartbeat_spans([*spans, *new_spans], threshold_us)
    pending_spans = []
    if not spans and not state.exists:
        return

    timer = _StallTimer(feed_id, threshold_us, last_seen, fired_count)
    watermark_ms = state.getCurrentWatermarkMs()
    for first_us, last_us, is_heartbeat in spans:
        if not watermark_ms or first_us > watermark_ms * 1000:
            pending_spans.append([first_us, last_us, is_heartbeat])
            continue
        timer.run_to(first_us)
        if is_heartbeat:
            timer.beat(last_us)

    if timer.last_seen is None:
        timeout_ms = pending_spans[0][0] // 1000
    else:
        timer.run_to(watermark_ms * 1000)
        timeout_ms = timer.next_alert_ms()
    state.update((timer.last_seen, timer.fired, pending_spans))
    state.setTimeoutTimestamp(max(timeout_ms, 1))
    yield from timer.due()


def _detect_stalls_processing_time(
    feed_id: int, batches: Iterable[pd.DataFrame], state: GroupState, threshold_us: int
) -> Iterator[pd.DataFrame]:
    """Advance a feed's timer to the micro-batch processing time and yield due alerts.

    A heartbeat may have been queued since the previous micro-batch, so it suppresses alerts for that whole
    interval. This prevents a slow batch or a watchdog restart from being reported as a feed stall.
    """
    timer = _StallTimer(feed_id, threshold_us, *(state.getOption or ()))
    now_ms = state.getCurrentProcessingTimeMs()
    heartbeat_count = sum(batch["is_beat"].sum() for batch in batches)
    if heartbeat_count:
        timer.beat(now_ms * 1000)
    timer.run_to(now_ms * 1000)
    state.update((timer.last_seen, timer.fired))
    state.setTimeoutDuration(max(timer.next_alert_ms() - now_ms, 1))
    yield from timer.due()
