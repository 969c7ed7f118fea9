"""Jobs that validate ``tick_history`` and reconcile it with the subscriptions and the topic."""

from pyspark.sql import DataFrame, SparkSession

from tickweir.operators import moves, quality
from tickweir.operators.wire import split_ticks
from tickweir.sources.dataset import load, load_decoded_records


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify subscribed symbols with no ticks and stored symbols with no subscription."""
    return quality.subscription_coverage(
        _ticks(spark, data_dir), load(spark, data_dir, "subscriptions")
    )


def symbol_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-symbol gaps in ticks, which the watchdog's per-feed timer cannot detect."""
    return quality.symbol_silences(
        _ticks(spark, data_dir), load(spark, data_dir, "subscriptions")
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of trade-to-arrival latency per symbol and day."""
    return quality.exact_delay_percentiles(_ticks(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of trade-to-arrival latency across all symbols, per hour and overall."""
    return quality.approx_delay_percentiles(_ticks(spark, data_dir))


def out_of_order_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and lateness of out-of-order ticks, so consumers can choose a watermark delay."""
    return quality.lateness(_ticks(spark, data_dir))


def tick_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, invalid amounts, future-dated trades and duplicates per day and venue."""
    return quality.profile_quality_issues(
        _ticks(spark, data_dir), load(spark, data_dir, "instruments")
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bad ticks: price outliers relative to the median of neighbouring ticks."""
    return moves.price_spikes(_ticks(spark, data_dir))


def topic_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the history per hour, reporting ticks present in both or in only one."""
    topic_ticks, _ = split_ticks(load_decoded_records(spark, data_dir))
    return quality.reconcile(topic_ticks, _ticks(spark, data_dir))


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tick_history")
