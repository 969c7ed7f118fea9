"""Per-period rollups of time series, which can be computed incrementally and merged afterwards."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import ARCHIVE_INTERVAL
from tickweir.functions.instants import floor_to
from tickweir.operators import series
from tickweir.operators.series import SERIES_ID

_SERIES_ID_SCHEMA = ", ".join(f"{id_col} BIGINT" for id_col in SERIES_ID)
LAST_SAMPLES_SCHEMA = f"{_SERIES_ID_SCHEMA}, last_ts TIMESTAMP, last_value DOUBLE"
SUMMARIES_SCHEMA = f"""
    {LAST_SAMPLES_SCHEMA}, metric STRING, labels MAP<STRING, STRING>, period_start TIMESTAMP, samples BIGINT,
    min_value DOUBLE, max_value DOUBLE, total DOUBLE, growth DOUBLE"""


def summarize_samples(
    samples: DataFrame,
    previous_last_samples: DataFrame,
    period: timedelta = ARCHIVE_INTERVAL,
) -> DataFrame:
    """Aggregate a batch of samples per series and period into ``SUMMARIES_SCHEMA`` rows.

    ``previous_last_samples`` holds the state from earlier batches, in ``LAST_SAMPLES_SCHEMA``.

    A counter's ``growth`` is the sum of each sample's increase over the previous sample. The first sample of a
    series contributes zero. So does a late sample that arrives after a newer one was summarized, because the
    increase over that interval has already been counted. ``growth`` is null for gauges.
    """
    lagged_df = series.series_slices(samples).with_previous(
        series.to_series(samples), "sample_value"
    )
    previous_value = F.expr(
        "if(previous.ts > last_ts OR last_ts IS NULL, previous.sample_value, last_value)"
    )
    increase = F.when(
        F.expr("ts > last_ts OR last_ts IS NULL"), series.growth(previous_value)
    )
    summaries = (
        lagged_df.join(previous_last_samples, list(SERIES_ID), "left")
        .select(
            *SERIES_ID,
            "ts",
            "sample_value",
            F.coalesce(increase, F.lit(0.0)).alias("rise"),
        )
        .groupBy(*SERIES_ID, floor_to("ts", period).alias("period_start"))
        .agg(
            F.count("*").alias("samples"),
            F.min("sample_value").alias("min_value"),
            F.max("sample_value").alias("max_value"),
            F.sum("sample_value").alias("total"),
            F.max("ts").alias("last_ts"),
            F.max_by("sample_value", "ts").alias("last_value"),
            F.sum("rise").alias("growth"),
        )
    )
    derived_cols = {
        "labels": F.map_from_entries("entries"),
        "growth": F.when(series.is_counter(), F.col("growth")),
    }
    return (
        summaries.join(series.series_labels(samples), list(SERIES_ID))
        .withColumns(derived_cols)
        .drop("entries")
    )


def last_samples(summaries: DataFrame, previous_last_samples: DataFrame) -> DataFrame:
    """Return each counter's latest sample across ``summaries`` and the previous state, in ``LAST_SAMPLES_SCHEMA``."""
    combined_df = (
        summaries.filter(series.is_counter())
        .select(*previous_last_samples.columns)
        .union(previous_last_samples)
    )
    latest_df = combined_df.groupBy(*SERIES_ID).agg(
        F.max(F.struct("last_ts", "last_value")).alias("last")
    )
    return latest_df.select(*SERIES_ID, "last.*")


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge partial summaries by ``keys``, for example when a series and period span several batches."""
    return summaries.groupBy(*keys).agg(
        F.sum("samples").alias("samples"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.expr("sum(total) / sum(samples) AS avg_value"),
        F.expr("max(struct(last_ts, last_value)).last_value AS last_value"),
        F.sum("growth").alias("growth"),
    )
