"""Topic throughput in messages per second, computed from samples of partition end offsets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import (
    CURRENT_RANGE,
    DASHBOARD_SPAN,
    HIGH_MESSAGES_PER_SECOND,
    OFFSET_METRIC,
    SAMPLE_STEP,
    SERIES_RANGE,
    TICK_TOPIC,
)
from tickweir.functions.amounts import is_number
from tickweir.functions.instants import period_index
from tickweir.operators import series
from tickweir.operators.greatest import max_row_per_key
from tickweir.operators.ordered import TimeSlices
from tickweir.operators.retention import filter_time_range

PANEL_SCHEMA = "topic STRING, ts TIMESTAMP, messages_per_second DOUBLE"

# Maximum age of a sample that can affect either dashboard panel at a given step.
LOOKBACK = max(SERIES_RANGE, 2 * CURRENT_RANGE)


def select_offsets(samples: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    """Filter to the topic's end offset samples."""
    return series.select_series(samples, OFFSET_METRIC, topic=topic)


def throughput_line(
    samples: DataFrame, topic: str = TICK_TOPIC, by: str = "topic"
) -> DataFrame:
    """Compute the ten-minute rate at every step where it is defined, grouped by the label ``by``.

    Increases are computed per series before summing, so that a counter reset in one partition does
    not mask increases in the others.
    """
    increases = series.increase(
        series.to_series(select_offsets(samples, topic), by), SERIES_RANGE
    )
    rates = series.per_second(series.sum_by(increases, by), SERIES_RANGE)
    return rates.withColumnRenamed("sample_value", "messages_per_second")


def throughput_series(
    samples: DataFrame, now: datetime, topic: str = TICK_TOPIC
) -> DataFrame:
    """Return ``throughput_line`` over the last 24 hours for the time series panel. Gaps are not filled."""
    recent_samples = filter_time_range(samples, now, DASHBOARD_SPAN + LOOKBACK)
    return filter_time_range(throughput_line(recent_samples, topic), now)


def carried_rate(samples: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    """Compute the five-minute rate at every step, forward-filling stale series for another five minutes."""
    rates = series.rate(
        series.to_series(select_offsets(samples, topic), "topic"), CURRENT_RANGE
    )
    totals = series.sum_by(series.last_over_time(rates, CURRENT_RANGE), "topic")
    return totals.withColumnRenamed("sample_value", "messages_per_second")


def latest_reading(rates: DataFrame, now: datetime) -> DataFrame:
    """Return each topic's latest numeric rate in the last 24 hours, as shown in a single-stat panel."""
    return max_row_per_key(
        filter_time_range(rates, now).filter(is_number("messages_per_second")),
        ["topic"],
        ["ts"],
    )


def current_throughput(
    samples: DataFrame, now: datetime, topic: str = TICK_TOPIC
) -> DataFrame:
    """Return the latest ``carried_rate`` in the last 24 hours for the single-stat panel."""
    return latest_reading(
        carried_rate(filter_time_range(samples, now, DASHBOARD_SPAN + LOOKBACK), topic),
        now,
    )


def high_throughput_episodes(
    samples: DataFrame,
    topic: str = TICK_TOPIC,
    threshold: float = HIGH_MESSAGES_PER_SECOND,
) -> DataFrame:
    """Find runs of consecutive steps where an instance's rate, rounded to six decimals, is at least ``threshold``."""
    high_rates = throughput_line(samples, topic, by="instance").filter(
        F.round("messages_per_second", 6) >= threshold
    )
    return (
        TimeSlices(["instance"], "ts")
        .running_sum(high_rates, place=F.lit(1))
        .withColumn("episode", period_index("ts", SAMPLE_STEP) - F.col("place"))
        .groupBy("instance", "episode")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.max("messages_per_second").alias("peak_rate"),
        )
        .drop("episode")
    )
