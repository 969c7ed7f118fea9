"""Health metrics for monitored hosts and for the sample store itself."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import HOUR, SAMPLE_BLOCK
from tickweir.functions.amounts import is_finite
from tickweir.functions.instants import floor_to
from tickweir.functions.labels import get_label, sorted_label_entries
from tickweir.operators.series import (
    SERIES_ID,
    growth,
    select_counters,
    select_series,
    series_slices,
    to_series,
    with_series_names,
)

# Metric names reported by hosts.
CPU_SECONDS = "node_cpu_seconds_total"
MEMORY_TOTAL = "node_memory_MemTotal_bytes"
MEMORY_AVAILABLE = "node_memory_MemAvailable_bytes"
DISK_AVAILABLE = "node_filesystem_avail_bytes"

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def counter_resets(samples: DataFrame) -> DataFrame:
    """Return each counter sample that is lower than the previous one, regardless of the time between them."""
    counters = select_counters(samples)
    resets = (
        series_slices(counters)
        .with_previous(to_series(counters), "sample_value")
        .filter("sample_value < previous.sample_value")
        .selectExpr(
            *SERIES_ID,
            "ts",
            "previous.ts AS previous_ts",
            "previous.sample_value AS value_before",
            "sample_value AS value_after",
        )
    )
    return with_series_names(resets, counters)


def target_outages(samples: DataFrame) -> DataFrame:
    """Return each run of consecutive failed scrapes per target, with the next successful scrape if there is one."""
    scrapes = select_series(samples, "up")
    slices = series_slices(scrapes)
    is_failed = F.col("sample_value") == 0
    success_flag = (~is_failed).cast("int")

    # Keep only failures and the scrapes right after them. A slice's first scrape may follow a failure, so keep it too.
    is_relevant = is_failed | F.lag(is_failed, default=True).over(slices.window)
    relevant_scrapes = (
        slices.assign(to_series(scrapes))
        .withColumn("relevant", is_relevant)
        .filter("relevant")
    )
    failed_at = F.when(is_failed, F.col("ts"))
    outages = (
        slices.running_sum(relevant_scrapes, good_scrapes=success_flag)
        .groupBy(*SERIES_ID, (F.col("good_scrapes") - success_flag).alias("outage"))
        .agg(
            F.min(failed_at).alias("down_at"),
            F.max(failed_at).alias("last_failed_at"),
            F.count(failed_at).alias("failed_scrapes"),
            F.min(F.when(~is_failed, F.col("ts"))).alias("recovered_at"),
        )
        .filter("failed_scrapes > 0")
    )
    return with_series_names(outages, scrapes).drop("metric", "outage")


def cpu_usage(
    samples: DataFrame, period: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute total CPU seconds and the non-idle fraction per host and period."""
    cpu_samples = select_series(samples, CPU_SECONDS).filter(
        get_label("instance").isNotNull() & get_label("mode").isNotNull()
    )
    return (
        series_slices(cpu_samples)
        .with_previous(to_series(cpu_samples, "instance", "mode"), "sample_value")
        .withColumn("seconds", growth(F.col("previous.sample_value")))
        .groupBy("instance", floor_to("ts", period).alias("period_start"))
        .agg(
            F.sum("seconds").alias("cpu_seconds"),
            F.expr("sum(if(mode = 'idle', 0, seconds)) AS busy"),
        )
        .filter("cpu_seconds > 0")
        .selectExpr(
            "instance",
            "period_start",
            "cpu_seconds",
            "busy / cpu_seconds AS busy_share",
        )
    )


def memory_readings(samples: DataFrame) -> DataFrame:
    """Return ``(instance, ts, used_share)`` wherever a host reported both total and available memory."""

    def metric_value(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("sample_value")))

    return (
        samples.filter(
            F.col("metric").isin(MEMORY_TOTAL, MEMORY_AVAILABLE)
            & is_finite("sample_value")
        )
        .groupBy(sorted_label_entries(), get_label("instance").alias("instance"), "ts")
        .agg(
            metric_value(MEMORY_TOTAL).alias("total"),
            metric_value(MEMORY_AVAILABLE).alias("available"),
        )
        .filter("instance IS NOT NULL AND total > 0 AND available IS NOT NULL")
        .selectExpr("instance", "ts", "(total - available) / total AS used_share")
    )


def memory_usage(samples: DataFrame) -> DataFrame:
    """Compute mean and peak memory utilization per host and hour."""
    return (
        memory_readings(samples)
        .groupBy("instance", floor_to("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("used_share").alias("avg_used_share"),
            F.max("used_share").alias("peak_used_share"),
        )
    )


def block_stats(
    samples: DataFrame, block_duration: timedelta = SAMPLE_BLOCK
) -> DataFrame:
    """Compute exact sample and series counts and the time range per block and metric."""
    return samples.groupBy(
        floor_to("ts", block_duration).alias("block_start"), "metric"
    ).agg(
        F.count("*").alias("samples"),
        F.count_distinct(sorted_label_entries()).alias("series_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def series_cardinality(
    samples: DataFrame, block_duration: timedelta = SAMPLE_BLOCK
) -> DataFrame:
    """Estimate series cardinality per metric and block, and per metric overall, with mergeable HyperLogLog sketches."""
    block_sketches = samples.groupBy(
        "metric", floor_to("ts", block_duration).alias("block_start")
    ).agg(
        F.count("*").alias("samples"),
        F.hll_sketch_agg(F.xxhash64(sorted_label_entries()), _HLL_PRECISION).alias(
            "sketch"
        ),
    )
    return block_sketches.groupingSets(
        [("metric", "block_start"), ("metric",)], "metric", "block_start"
    ).agg(
        F.sum("samples").alias("samples"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("series_estimate"),
    )
