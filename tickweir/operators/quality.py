"""Data quality checks on stored ticks: coverage, gaps, latency, invalid values and reconciliation with the topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import HOUR, MINUTE, STALL_THRESHOLD
from tickweir.functions.amounts import is_positive
from tickweir.functions.instants import (
    floor_to,
    micros,
    micros_between,
    period_index,
    utc_date,
)
from tickweir.operators.ordered import Slices, TimeSlices, repeat_rows
from tickweir.operators.wire import with_event_time
from tickweir.schemas import TICK_COLUMNS
from tickweir.session import materialize

TICK_KEY = ("timestamp_ms", "symbol", "price", "volume", "received_at")

# Sketches of this size have a normalized rank error below 0.0004 with 99% confidence.
_SKETCH_SIZE = 8192


def subscription_coverage(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return subscription status, activity counts and first and last arrival for each subscribed or stored symbol."""
    arrival_stats = (
        _arrival_spans(ticks, MINUTE)
        .groupBy("symbol")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.count("*").alias("active_minutes"),
            F.min("first_at").alias("first_received_at"),
            F.max("last_at").alias("last_received_at"),
        )
    )
    subscribed = (
        subscriptions.selectExpr("symbol", "true AS subscribed").dropna().distinct()
    )
    return subscribed.join(arrival_stats, "symbol", "full").fillna(
        {"subscribed": False, "ticks": 0, "active_minutes": 0}
    )


def symbol_silences(
    ticks: DataFrame, subscriptions: DataFrame, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return each subscribed symbol's gaps longer than ``threshold``, with the count of other ticks received in each.

    The count is the difference of two running totals, which avoids a range join between gaps and ticks.
    """
    gaps = (
        TimeSlices(["symbol"], "first_at")
        .with_next(
            _arrival_spans(ticks, threshold).join(subscriptions, "symbol", "left_semi")
        )
        .selectExpr("symbol", "last_at AS last_seen", "next.first_at AS resumed_at")
        .filter(micros_between("last_seen", "resumed_at") > micros(threshold))
    )
    running_totals = Slices(ticks, [], ["received_at"]).running_sum(
        ticks.groupBy("received_at").count(), arrived="count"
    )
    return (
        gaps.withColumn("received_at", F.explode(F.array("last_seen", "resumed_at")))
        .join(running_totals, "received_at")
        .groupBy(*gaps.columns)
        .agg(
            F.expr(
                "sum(if(received_at = last_seen, -arrived, arrived - count)) AS other_ticks"
            )
        )
    )


def exact_delay_percentiles(
    ticks: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the trade-to-arrival delay, per symbol and arrival date.

    Ranks come from a running count over the distinct delays, so no group's values are held in memory.
    """
    group_keys = ("symbol", "received_date")
    delays = ticks.filter("symbol IS NOT NULL").select(
        "symbol", utc_date("received_at").alias(group_keys[1]), _arrival_delay()
    )
    ranked = Slices(delays, group_keys, ["delay_us"]).running_sum(
        delays.groupBy(*group_keys, "delay_us").count(), rank="count"
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum("count").alias("ticks"),
        F.expr("sum(if(delay_us < 0, count, 0)) AS negative_ticks"),
        *(
            F.expr(
                f"min(delay_us) FILTER (WHERE 100 * rank >= {pct} * rank_total) AS p{pct}_us"
            )
            for pct in percentiles
        ),
        F.max("delay_us").alias("max_us"),
    )


def approx_delay_percentiles(
    ticks: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate delay percentiles per arrival hour and overall, using mergeable KLL sketches.

    Each tick is added only to its hourly sketch, and the overall percentiles come from merging those sketches.
    """
    hourly_sketches = (
        ticks.select(
            floor_to("received_at", HOUR).alias("hour_start"), _arrival_delay()
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("ticks"),
            F.kll_sketch_agg_bigint("delay_us", _SKETCH_SIZE).alias("sketch"),
        )
    )
    percentile_exprs = [
        F.expr(
            f"struct({pct} AS pct, kll_sketch_get_quantile_bigint(sketch, {pct / 100}D) AS delay_us)"
        )
        for pct in percentiles
    ]
    return (
        hourly_sketches.rollup("hour_start")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .select("hour_start", "ticks", F.inline(F.array(*percentile_exprs)))
        .select("hour_start", "pct", "ticks", "delay_us")
    )


def lateness(ticks: DataFrame) -> DataFrame:
    """Count out-of-order ticks per symbol and measure their lag behind the latest trade time already received."""
    # Ticks with the same arrival time are sorted by trade time, so they never count as late relative to each other.
    order_by = ("received_at", "timestamp_ms")
    ticks_with_symbol = ticks.filter("symbol IS NOT NULL")
    slices = Slices(ticks_with_symbol, ["symbol"], order_by)
    return (
        slices.running_max(
            slices.combine(ticks_with_symbol, count=F.lit(1)),
            "newest_ms",
            "timestamp_ms",
        )
        .withColumn("behind_ms", F.expr("newest_ms - timestamp_ms"))
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("ticks"),
            F.expr("sum(if(behind_ms > 0, count, 0)) AS late_ticks"),
            F.expr("sum(if(behind_ms > 1000, count, 0)) AS over_1s"),
            F.expr("sum(if(behind_ms > 60000, count, 0)) AS over_60s"),
            F.max("behind_ms").alias("max_lateness_ms"),
        )
    )


def profile_quality_issues(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count the data quality issues that the producer does not check for, per arrival date and venue."""
    conditions = {
        "ticks": F.lit(True),
        "null_symbols": F.isnull("symbol"),
        "null_prices": F.isnull("price"),
        "null_volumes": F.isnull("volume"),
        "bad_prices": ~is_positive("price"),
        "bad_volumes": ~is_positive("volume"),
        "future_trades": F.expr("trade_ts > received_at"),
    }
    counts = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        ticks.groupBy(*TICK_COLUMNS)
        .count()
        .groupBy(utc_date("received_at").alias("received_date"), "symbol")
        .agg(*counts, F.expr("sum(count - 1) AS repeats"))
        .join(instruments.select("symbol", "venue"), "symbol", "left")
        .groupBy("received_date", "venue")
        .agg(*(F.sum(name).alias(name) for name in (*conditions, "repeats")))
    )


def count_ticks_by_source(topic_ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Return each distinct tick with its ``in_topic`` and ``in_history`` counts. Matching is null-safe."""
    topic_keys = topic_ticks.selectExpr(*TICK_KEY, "true AS sent")
    history_keys = history.selectExpr(*TICK_KEY, "false AS sent")
    counts = F.expr("count_if(sent) AS in_topic"), F.expr(
        "count_if(NOT sent) AS in_history"
    )
    return topic_keys.union(history_keys).groupBy(*TICK_KEY).agg(*counts)


def reconcile(topic_ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Count matched, topic-only and history-only ticks per arrival hour.

    History usually goes back much further than the topic. Ticks outside the topic's time range cannot
    match, so their key columns are nulled out and they collapse to hourly counts before the shuffle.
    """
    topic_ticks = materialize(topic_ticks.select(*TICK_KEY))
    topic_time_range = topic_ticks.selectExpr(
        "struct(min(received_at) AS first, max(received_at) AS last)"
    ).scalar()
    masked_history = history.withColumn("span", topic_time_range).selectExpr(
        *(
            f"if(received_at BETWEEN span.first AND span.last, {name}, NULL) AS {name}"
            for name in TICK_KEY[:-1]
        ),
        "received_at",
    )
    arrival_key = F.when(
        F.isnull("timestamp_ms"), floor_to("received_at", HOUR)
    ).otherwise(F.col("received_at"))
    return (
        count_ticks_by_source(
            topic_ticks, masked_history.withColumn("received_at", arrival_key)
        )
        .withColumn("matched", F.least("in_topic", "in_history"))
        .groupBy(floor_to("received_at", HOUR).alias("hour_start"))
        .agg(
            F.sum("matched").alias("matched_ticks"),
            F.expr("sum(in_topic - matched) AS only_in_topic"),
            F.expr("sum(in_history - matched) AS only_in_history"),
        )
    )


def find_missing_ticks(topic_ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Return the topic's ticks that are missing from history, preserving duplicates as ``EXCEPT ALL`` does."""
    count_diffs = count_ticks_by_source(topic_ticks, history).selectExpr(
        *TICK_KEY, "in_topic - in_history AS missing"
    )
    return with_event_time(
        repeat_rows(count_diffs.filter("missing > 0"), "missing")
    ).select(*TICK_COLUMNS)


def _arrival_spans(ticks: DataFrame, width: timedelta) -> DataFrame:
    """Return each symbol's tick count and first and last arrival time per period of ``width``."""
    return (
        ticks.filter("symbol IS NOT NULL")
        .groupBy("symbol", period_index("received_at", width).alias("period"))
        .agg(
            F.count("*").alias("ticks"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )


def _arrival_delay() -> Column:
    return micros_between("trade_ts", "received_at").alias("delay_us")
