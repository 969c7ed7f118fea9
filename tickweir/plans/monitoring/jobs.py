"""Jobs that read ``scrapes`` and ``metric_samples``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir import commands, schemas
from tickweir.defaults import (
    CURRENT_RANGE,
    DASHBOARD_SPAN,
    OFFSET_METRIC,
    SAMPLE_ALLOWED_LATENESS,
    SAMPLE_MAX_AGE,
    SERIES_RANGE,
    TICK_TOPIC,
)
from tickweir.functions.labels import sorted_label_entries, format_label_set
from tickweir.models import anomalies, forecasts
from tickweir.operators import exposition, hosts, offsets, retention, series, throughput
from tickweir.plans import AS_OF
from tickweir.session import cached, new_work_dir
from tickweir.sources import captures
from tickweir.sources.dataset import load, table_path
from tickweir.sources.stores import sample_store, scrape_quarantine
from tickweir.streaming.dashboard import ClosedThroughputAggregator, Dashboard
from tickweir.streaming.replay import Replay


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw scrape responses into samples labelled with job and instance, without storing them."""
    samples = captures.read_samples(
        spark, table_path(data_dir, "scrapes"), load(spark, data_dir, "scrape_targets")
    )
    return series.serialize_labels(samples)


def collect_samples(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the samples of all targets to one table, and quarantine malformed lines and unknown targets."""
    work_dir = work_dir or new_work_dir(spark, "samples")
    store = sample_store(spark, work_dir, schemas.SCRAPED_SAMPLES)
    scrapes = captures.spread(load(spark, data_dir, "scrapes"))
    with cached(
        exposition.parse_scrapes(scrapes, load(spark, data_dir, "scrape_targets"))
    ) as parsed:
        samples, rejects = exposition.split_samples(parsed)
        store.append(samples)
        scrape_quarantine(spark, work_dir).append(rejects)
    series_col = format_label_set(sorted_label_entries()).alias("series")
    return store.read().select(
        "scrape_id", "line_no", "metric", series_col, "ts", "sample_value"
    )


def sample_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = AS_OF,
    max_age: timedelta = SAMPLE_MAX_AGE,
) -> DataFrame:
    """Store the last 12 hours of samples in two-hour blocks, and return statistics for each block."""
    store = sample_store(spark, work_dir or new_work_dir(spark, "samples"))
    store.replace(
        retention.retain_by_age(_load_samples(spark, data_dir), now, max_age, "ts")
    )
    return hosts.block_stats(store.read())


def sample_archive(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    max_age: timedelta = SAMPLE_MAX_AGE,
    run_interval: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Store the samples, archive the expired ones as five-minute summaries in two runs, and return the archive."""
    work_dir = new_work_dir(spark, "samples")
    sample_store(spark, work_dir).append(_load_samples(spark, data_dir))
    commands.archive(spark, work_dir, now=now - run_interval, max_age=max_age)
    return commands.archive(spark, work_dir, now=now, max_age=max_age)


def time_range(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return the raw samples of all metrics within the dashboard's 24-hour time range."""
    return series.serialize_labels(
        retention.filter_time_range(_load_samples(spark, data_dir), now)
    )


def select_series(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the dashboard's raw input samples: the tick topic's end offsets for the last 24 hours."""
    recent_samples = retention.filter_time_range(
        throughput.select_offsets(_load_samples(spark, data_dir)), now
    )
    return series.serialize_labels(recent_samples).select(
        "series", "ts", "sample_value"
    )


def range_windows(
    spark: SparkSession, data_dir: str, window: timedelta = SERIES_RANGE
) -> DataFrame:
    """Compute the count, min, max and mean of each series over a trailing ten-minute window, at each minute."""
    samples = _load_samples(spark, data_dir)
    summaries = series.aggregate_over_time(
        series.to_series(samples),
        window,
        samples=F.count("*"),
        min_value=F.min("sample_value"),
        max_value=F.max("sample_value"),
        avg_value=F.avg("sample_value"),
    )
    return series.with_series_names(summaries, samples)


def last_over_time(
    spark: SparkSession, data_dir: str, window: timedelta = CURRENT_RANGE
) -> DataFrame:
    """Resample each series to one-minute steps, forward-filling its latest value for up to five minutes."""
    samples = _load_samples(spark, data_dir)
    latest_aggs = {
        "sample_value": series.latest_sample_value(),
        "sampled_at": F.max("sampled_at"),
    }
    return series.with_series_names(
        series.aggregate_over_time(series.to_series(samples), window, **latest_aggs),
        samples,
    )


def increase(
    spark: SparkSession, data_dir: str, window: timedelta = SERIES_RANGE
) -> DataFrame:
    """Compute the increase in message count per tick topic partition over a trailing ten-minute window."""
    samples = throughput.select_offsets(_load_samples(spark, data_dir))
    increases = series.with_series_names(
        series.increase(series.to_series(samples), window), samples
    )
    return increases.selectExpr("series", "ts", "sample_value AS increase")


def per_second(
    spark: SparkSession, data_dir: str, window: timedelta = CURRENT_RANGE
) -> DataFrame:
    """Compute messages per second for each tick topic partition over a trailing five-minute window."""
    samples = throughput.select_offsets(_load_samples(spark, data_dir))
    rates = series.with_series_names(
        series.rate(series.to_series(samples), window), samples
    )
    return rates.selectExpr("series", "ts", "sample_value AS messages_per_second")


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's five- and ten-minute increase at each minute, adjusted for counter resets."""
    samples = series.select_counters(_load_samples(spark, data_dir))
    increases = series.with_series_names(
        series.increases(series.to_series(samples), [CURRENT_RANGE, SERIES_RANGE]),
        samples,
    )
    return increases.selectExpr(
        "metric", "series", "range_s", "ts", "sample_value AS increase"
    )


def sum_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the end offsets of all partitions and instances by topic at each minute."""
    end_offsets = series.to_series(
        series.select_series(_load_samples(spark, data_dir), OFFSET_METRIC), "topic"
    )
    totals = series.sum_by(
        series.last_over_time(end_offsets, CURRENT_RANGE),
        "topic",
        series_count=F.count("*"),
    )
    return totals.withColumnRenamed("sample_value", "total")


def subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's latest and peak five-minute rate over a trailing five-minute window."""
    samples = throughput.select_offsets(_load_samples(spark, data_dir))
    rates = series.subquery(
        series.to_series(samples),
        lambda counters, step: series.rate(counters, CURRENT_RANGE, step),
        CURRENT_RANGE,
        points=F.count("*"),
        last_rate=series.latest_sample_value(),
        peak_rate=F.max("sample_value"),
    )
    return series.with_series_names(rates, samples).drop("metric")


def last_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-missing value of each series, as shown in a stat panel."""
    return series.last_not_null(_load_samples(spark, data_dir))


def current_throughput(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the dashboard's stat panel: the tick topic's latest five-minute rate in messages per second."""
    return throughput.current_throughput(_load_samples(spark, data_dir), now)


def throughput_series(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the dashboard's time series: messages per second over ten minutes, at each minute of the last 24 hours."""
    return throughput.throughput_series(_load_samples(spark, data_dir), now)


def topic_throughput(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Store the topic's per-minute end offsets as samples, and compute the dashboard's time series from them."""
    store = sample_store(spark, work_dir or new_work_dir(spark, "offsets"))
    records = load(spark, data_dir, "topic_records").filter(
        F.col("topic") == TICK_TOPIC
    )
    store.replace(
        offsets.offset_samples(records, now - DASHBOARD_SPAN - SERIES_RANGE, now)
    )
    return throughput.throughput_series(store.read(), now)


def throughput_series_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's time series as samples arrive, and return the full series."""
    work_dir = new_work_dir(spark, "dashboard")
    replay = Replay(
        f"{work_dir}/replay", samples=(_load_samples(spark, data_dir), "ts")
    )
    dashboard = Dashboard(spark, work_dir)
    replay.play(lambda: dashboard.follow_samples(replay.stream("samples")))
    return dashboard.line.read()


def closed_throughput_stream(
    spark: SparkSession, data_dir: str, lateness: timedelta = SAMPLE_ALLOWED_LATENESS
) -> DataFrame:
    """Emit each minute of the dashboard's time series once, five minutes after it ends, using only Spark's state store."""
    work_dir = new_work_dir(spark, "throughput")
    replay = Replay(
        f"{work_dir}/replay", samples=(_load_samples(spark, data_dir), "ts")
    )
    aggregator = ClosedThroughputAggregator(spark, work_dir, lateness=lateness)
    replay.play(lambda: aggregator.start(replay.stream("samples")))
    return aggregator.line.read()


def scrapes_to_dashboard_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the monitoring pipeline end to end from raw scrapes, and return both dashboard panels as of ``now``."""
    work_dir = new_work_dir(spark, "dashboard")
    replay = Replay(
        f"{work_dir}/replay", scrapes=(load(spark, data_dir, "scrapes"), "scraped_at")
    )
    dashboard = Dashboard(spark, work_dir)
    targets = load(spark, data_dir, "scrape_targets")
    replay.play(
        lambda: dashboard.follow_scrapes(
            replay.stream("scrapes"), targets, clock=lambda: now
        )
    )
    return dashboard.panels(now)


def high_throughput_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a broker's throughput stays at or above the dashboard's red threshold."""
    return throughput.high_throughput_episodes(_load_samples(spark, data_dir))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counter resets, which indicate restarted hosts or recreated topics."""
    return hosts.counter_resets(_load_samples(spark, data_dir))


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrape target's outages with their start and recovery times."""
    return hosts.target_outages(_load_samples(spark, data_dir))


def host_cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's CPU usage per five minutes from its per-core, per-mode counters."""
    return hosts.cpu_usage(_load_samples(spark, data_dir))


def host_memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's mean and peak memory usage per hour."""
    return hosts.memory_usage(_load_samples(spark, data_dir))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's series cardinality per block and overall, for sizing the sample store."""
    return hosts.series_cardinality(_load_samples(spark, data_dir))


def disk_fill_forecast(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fit a trend to each file system's free space and forecast when it will be full."""
    return forecasts.disk_fill_forecast(_load_samples(spark, data_dir), now)


def health_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of each instance's throughput, CPU and memory usage, and flag anomalous minutes."""
    return anomalies.detect_health_anomalies(_load_samples(spark, data_dir))


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_samples")
