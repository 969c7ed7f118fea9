"""Time-based and size-based retention. These operators only select rows; they do not delete data."""

import operator
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import DASHBOARD_SPAN, TOPIC_MAX_AGE, TOPIC_MAX_BYTES
from tickweir.functions.instants import add_duration, utc_date
from tickweir.operators.offsets import PARTITION_KEY, record_sizes
from tickweir.operators.ordered import Slices
from tickweir.session import broadcast_if_small, materialize

_DATE_COLUMN_METADATA_KEY = "tickweir.dateColumn"


def declare_date_partition(df: DataFrame, at: str, date_col: str) -> DataFrame:
    """Record in column metadata that the partition column ``date_col`` is the UTC date of the timestamp ``at``.

    Enables partition pruning in ``filter_time_range`` and ``retain_by_age``. Recomputing ``at`` drops the metadata.
    """
    return df.withMetadata(
        at, {**df.schema[at].metadata, _DATE_COLUMN_METADATA_KEY: date_col}
    )


def filter_time_range(
    df: DataFrame, now: datetime, span: timedelta = DASHBOARD_SPAN, at: str = "ts"
) -> DataFrame:
    """Keep the rows from ``now - span`` to ``now``, inclusive."""
    return _filter_by_time_bound(
        retain_by_age(df, now, span, at), at, operator.le, F.lit(now)
    )


def retain_by_age(
    df: DataFrame, now: datetime, max_age: timedelta, at: str
) -> DataFrame:
    """Keep the rows that are at most ``max_age`` old, including any dated after ``now``."""
    return _filter_by_time_bound(
        df, at, operator.ge, add_duration(F.lit(now), -max_age)
    )


def cumulative_log_sizes(records: DataFrame) -> DataFrame:
    """Return each distinct record's ``size`` and ``depth``, the partition's total size at that offset and above."""
    age_rank_col = {"age_rank": -F.col("record_offset")}
    slices = Slices(records.withColumns(age_rank_col), PARTITION_KEY, ["age_rank"])
    cumulative_sizes = slices.running_sum(
        record_sizes(records).withColumns(age_rank_col), depth="size"
    )
    return cumulative_sizes.select(
        *PARTITION_KEY, "record_offset", "sent_at", "size", "depth"
    )


def retention_report(
    records: DataFrame,
    byte_limits: Sequence[int],
    now: datetime | None = None,
    max_age: timedelta = TOPIC_MAX_AGE,
) -> DataFrame:
    """Summarize what each partition retains under each byte limit, also applying ``max_age`` if ``now`` is given."""
    is_retained = F.col("depth") <= F.col("max_bytes")
    if now is not None:
        is_retained &= F.col("sent_at") >= add_duration(F.lit(now), -max_age)
    return (
        cumulative_log_sizes(records)
        .withColumn(
            "max_bytes",
            F.explode(F.lit(sorted(set(byte_limits))).cast("array<bigint>")),
        )
        .groupBy(*PARTITION_KEY, "max_bytes")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_retained).alias("kept_records"),
            F.sum(F.when(is_retained, F.col("size")).otherwise(0)).alias("kept_bytes"),
            F.count_if(~is_retained).alias("dropped_records"),
            F.min(F.when(is_retained, F.col("record_offset"))).alias(
                "first_kept_offset"
            ),
            F.min(F.when(is_retained, F.col("sent_at"))).alias("oldest_sent_at"),
        )
    )


def filter_retained_records(records: DataFrame, report: DataFrame) -> DataFrame:
    """Return distinct records at or after each partition's ``first_kept_offset``, given a report for one byte limit."""
    start_offsets = broadcast_if_small(
        report.select(*PARTITION_KEY, "first_kept_offset")
    )
    retained = records.join(start_offsets, list(PARTITION_KEY)).filter(
        "record_offset >= first_kept_offset"
    )
    return retained.select(*records.columns).distinct()


def retain_by_size(records: DataFrame, max_bytes: int = TOPIC_MAX_BYTES) -> DataFrame:
    """Keep the newest ``max_bytes`` of each partition. The cutoff is computed from record sizes, without payloads."""
    return filter_retained_records(
        records, materialize(retention_report(records, [max_bytes]))
    )


def peak_retention_usage(
    records: DataFrame,
    max_age: timedelta = TOPIC_MAX_AGE,
    max_bytes: int = TOPIC_MAX_BYTES,
) -> DataFrame:
    """Return each partition's peak size under time-based retention alone, and its fraction of ``max_bytes``.

    A record is added to a running total when it is sent and subtracted when it expires. These events are sliced
    by row count, so a burst on one partition is spread across many tasks.
    """
    event_times = F.array(
        "sent_at", add_duration("sent_at", max_age + timedelta(microseconds=1))
    )
    slices = Slices(
        records.withColumn("sent_at", F.explode(event_times)),
        PARTITION_KEY,
        ["sent_at"],
    )
    deltas = (
        record_sizes(records)
        .select(
            *PARTITION_KEY,
            "size",
            F.posexplode(event_times).alias("expires", "sent_at"),
        )
        .groupBy(*PARTITION_KEY, "sent_at")
        .agg(
            F.expr("sum(if(expires = 1, -size, size)) AS bytes"),
            F.expr("sum(if(expires = 1, -1, 1)) AS records"),
            F.expr("any(expires = 0) AS is_send_time"),
        )
    )
    running_usage = slices.running_sum(
        deltas, peak_bytes="bytes", peak_records="records"
    ).filter("is_send_time")
    peak_sort_key = F.struct(
        -F.col("peak_bytes"),
        F.col("sent_at").alias("peak_at"),
        "peak_bytes",
        "peak_records",
    )
    return (
        running_usage.groupBy(*PARTITION_KEY)
        .agg(F.min(peak_sort_key).alias("peak"))
        .select(*PARTITION_KEY, "peak.peak_bytes", "peak.peak_at", "peak.peak_records")
        .withColumn("budget_share", F.col("peak_bytes") / max_bytes)
    )


def _filter_by_time_bound(
    df: DataFrame, at: str, compare: Callable[[Column, Column], Column], bound: Column
) -> DataFrame:
    """Filter rows by comparing ``at`` with ``bound``, also filtering on the date partition column if declared."""
    filtered = df.filter(compare(F.col(at), bound))
    (time_field,) = df.select(at).schema
    if (
        date_col := time_field.metadata.get(_DATE_COLUMN_METADATA_KEY)
    ) not in df.columns:
        return filtered
    return filtered.filter(
        compare(F.col(date_col), utc_date(bound)) | F.col(date_col).isNull()
    )
