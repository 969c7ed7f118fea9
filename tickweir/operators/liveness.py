"""Feed liveness and stall detection, based on the output of ``frames.mark_heartbeats``.

A stall cannot fit inside a period of length ``gap``, so only the first and last heartbeat of each
period matter, and every operator pre-aggregates to those. The per-feed windows then hold one row per
period regardless of throughput, and windows spanning a whole capture are split into time slices.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.defaults import HOUR, STALL_THRESHOLD
from tickweir.functions.instants import (
    micros,
    micros_between,
    period_index,
    add_duration,
)
from tickweir.operators.ordered import TimeSlices
from tickweir.operators.temporal import overlap_micros, explode_periods


def heartbeat_spans(
    marked_frames: DataFrame, gap: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Aggregate heartbeats into ``(feed_id, started_at, ended_at, beats, elements)`` per period of length ``gap``."""
    return (
        marked_frames.filter("is_beat")
        .groupBy("feed_id", period_index("received_at", gap).alias("period"))
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.count("*").alias("beats"),
            F.sum("elements").alias("elements"),
        )
        .drop("period")
    )


def merge_sessions(spans: DataFrame, gap: timedelta = STALL_THRESHOLD) -> DataFrame:
    """Merge a feed's spans or sessions that overlap or are at most ``gap`` apart."""
    feed_window = Window.partitionBy("feed_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_stall", micros_between(previous_max_end, "started_at") > micros(gap)
        )
        .withColumn("session", F.count_if("after_stall").over(feed_window))
        .groupBy("feed_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("beats").alias("beats"),
            F.sum("elements").alias("elements"),
        )
        .drop("session")
    )


def detect_stalls(
    marked_frames: DataFrame, now: datetime, gap: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return ``(feed_id, last_seen, resumed_at, gap_ms)`` for each silence strictly longer than ``gap``.

    A feed's timer starts at its first frame of any type and resets on each heartbeat. A stall that
    is still ongoing at ``now`` has a null ``resumed_at``.
    """
    heartbeat_time = F.when(F.col("is_beat"), F.col("received_at"))
    periods = (
        marked_frames.filter(F.col("received_at") <= now)
        .groupBy("feed_id", period_index("received_at", gap).alias("period"))
        .agg(
            F.min(heartbeat_time).alias("first_beat"),
            F.coalesce(F.max(heartbeat_time), F.min("received_at")).alias("last_seen"),
        )
        .drop("period")
    )
    slices = TimeSlices(["feed_id"], "last_seen")
    is_boundary = F.col("is_edge")
    # Stalls within a slice are resolved locally. Only the boundary rows of a feed's slices share a window partition.
    boundary_window = Window.partitionBy(
        "feed_id", F.when(~is_boundary, F.col("last_seen"))
    ).orderBy("last_seen")
    return (
        slices.assign(periods)
        .withColumn("opens_slice", F.row_number().over(slices.window) == 1)
        .filter("opens_slice OR first_beat IS NOT NULL")
        .withColumn("resumed_at", F.lead("first_beat").over(slices.window))
        .withColumn(
            "is_edge",
            F.lag("first_beat").over(slices.window).isNull() | F.isnull("resumed_at"),
        )
        .filter(is_boundary | (micros_between("last_seen", "resumed_at") > micros(gap)))
        .withColumn("starts_up", F.row_number().over(boundary_window) == 1)
        .filter("starts_up OR first_beat IS NOT NULL")
        .withColumn(
            "resumed_at",
            F.coalesce("resumed_at", F.lead("first_beat").over(boundary_window)),
        )
        .withColumn(
            "silence", micros_between("last_seen", F.coalesce("resumed_at", F.lit(now)))
        )
        .filter(F.col("silence") > micros(gap))
        .selectExpr("feed_id", "last_seen", "resumed_at", "silence DIV 1000 AS gap_ms")
    )


def stall_alerts(
    marked_frames: DataFrame, now: datetime, gap: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return the alerts a watchdog would have raised up to ``now``: one for each ``gap`` elapsed during a stall."""
    stalls = detect_stalls(marked_frames, now, gap)
    silence_us = micros_between("last_seen", F.coalesce("resumed_at", F.lit(now)))
    last_alert = F.call_function("div", silence_us - 1, F.lit(micros(gap)))
    return expand_silence_alerts(
        stalls.withColumns({"first_alert": F.lit(1), "last_alert": last_alert}), gap
    )


def expand_silence_alerts(
    silences: DataFrame, gap: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Explode each silence into ``(feed_id, last_seen, fired_at)`` rows for alerts ``first_alert`` to ``last_alert``."""
    alerts = silences.withColumn(
        "alert", F.explode(F.sequence("first_alert", "last_alert"))
    )
    fired_at = F.timestamp_micros(
        F.unix_micros("last_seen") + F.col("alert") * micros(gap)
    )
    return alerts.select("feed_id", "last_seen", fired_at.alias("fired_at"))


def availability(
    marked_frames: DataFrame, gap: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Compute each feed's hourly uptime between its first and last heartbeat.

    A feed counts as down from ``gap`` after a heartbeat until the next one.
    """
    spans = TimeSlices(["feed_id"], "started_at").with_next(
        heartbeat_spans(marked_frames, gap)
    )
    spans = spans.withColumn("until", F.coalesce("next.started_at", "ended_at"))
    return (
        explode_periods(spans, "hour_start", "started_at", "until", HOUR)
        .groupBy("feed_id", "hour_start")
        .agg(
            F.sum(overlap_micros("started_at", "until", "hour_start", HOUR)).alias(
                "observed_us"
            ),
            F.sum(
                overlap_micros(
                    add_duration("ended_at", gap), "until", "hour_start", HOUR
                )
            ).alias("stalled_us"),
        )
        .filter("observed_us > 0")
        .withColumn("availability", F.expr("(observed_us - stalled_us) / observed_us"))
    )
