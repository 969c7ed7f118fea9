"""Offset metrics for a log: end offsets, offset gaps, partition skew and consumer lag."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.defaults import HOUR, OFFSET_METRIC, SAMPLE_STEP, TOPIC_MAX_AGE
from tickweir.functions.instants import (
    ceil_to,
    floor_to,
    period_index,
    period_start,
    add_duration,
)
from tickweir.operators.ordered import Slices
from tickweir.operators.temporal import max_as_of
from tickweir.session import broadcast_if_small, materialize

PARTITION_KEY = ("topic", "partition_id")
CONSUMER_KEY = ("consumer_group", *PARTITION_KEY)


def offset_word_index() -> Column:
    """Return the index of the 64-bit bitmap word for a record's offset. Offsets are dense, so bitmaps are compact."""
    return F.shiftright("record_offset", 6)


def offset_bitmask() -> Column:
    """Return the bitmask for a record's offset within the word at ``offset_word_index``."""
    return F.expr("shiftleft(1L, int(record_offset & 63))")


def record_sizes(records: DataFrame) -> DataFrame:
    """Return deduplicated records, with each value replaced by its ``size`` in bytes."""
    size = F.coalesce(F.octet_length("record_value"), F.lit(0)).cast("bigint")
    return records.select(
        *PARTITION_KEY, "record_offset", "sent_at", size.alias("size")
    ).distinct()


def end_offsets(
    records: DataFrame, start: datetime, end: datetime, step: timedelta = SAMPLE_STEP
) -> DataFrame:
    """Return each partition's ``end_offset`` at every multiple of ``step`` from ``start`` to ``end``.

    The end offset is the highest offset sent so far plus one, or 0 before the first record. Records
    are pre-aggregated to one row per partition and step before sorting.
    """
    first_step = period_index(ceil_to(F.lit(start), step), step)
    end_step_exclusive = period_index(F.lit(end), step) + 1
    seen_from = F.least(
        F.greatest(period_index(ceil_to("sent_at", step), step), first_step),
        end_step_exclusive,
    )
    step_window = Window.partitionBy(*PARTITION_KEY).orderBy("seen_from")
    step_ranges = (
        records.groupBy(*PARTITION_KEY, seen_from.alias("seen_from"))
        .agg(F.max("record_offset").alias("highest"))
        .select(
            *PARTITION_KEY,
            "seen_from",
            F.max("highest").over(step_window).alias("highest"),
            F.when(F.row_number().over(step_window) == 1, first_step)
            .otherwise(F.col("seen_from"))
            .alias("opens"),
            (
                F.coalesce(F.lead("seen_from").over(step_window), end_step_exclusive)
                - 1
            ).alias("closes"),
        )
    )
    return (
        step_ranges.filter("opens <= closes")
        .withColumn("step_no", F.explode(F.sequence("opens", "closes")))
        .select(
            *PARTITION_KEY,
            period_start("step_no", step).alias("ts"),
            F.expr("if(step_no < seen_from, 0, highest + 1) AS end_offset"),
        )
    )


def offset_samples(
    records: DataFrame, start: datetime, end: datetime, step: timedelta = SAMPLE_STEP
) -> DataFrame:
    """Return ``end_offsets`` as labelled samples of the counter metric used by the dashboard."""
    return end_offsets(records, start, end, step).select(
        F.lit(OFFSET_METRIC).alias("metric"),
        F.expr("map('topic', topic, 'partition', string(partition_id)) AS labels"),
        "ts",
        F.col("end_offset").cast("double").alias("sample_value"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each partition's records, and when the log resumed."""
    slices = Slices(records, PARTITION_KEY, ["record_offset"])
    return (
        slices.with_previous(slices.combine(records, F.min, sent_at="sent_at"))
        .selectExpr(
            *PARTITION_KEY,
            "previous.record_offset + 1 AS first_missing",
            "record_offset - 1 AS last_missing",
            "record_offset - previous.record_offset - 1 AS missing_records",
            "sent_at AS resumed_at",
        )
        .filter("missing_records > 0")
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Return the busiest partition per topic and hour, with ``skew`` as its record count over the partition mean."""
    partition_loads = (
        record_sizes(records)
        .groupBy(*PARTITION_KEY, floor_to("sent_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("records"), F.sum("size").alias("value_bytes"))
    )
    hourly_stats = partition_loads.groupBy("topic", "hour_start").agg(
        F.sum("records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("*").alias("active_partitions"),
        F.min_by("partition_id", F.struct(-F.col("records"), "partition_id")).alias(
            "busiest_partition"
        ),
        F.max("records").alias("busiest_load"),
    )
    partition_counts = records.groupBy("topic").agg(
        F.count_distinct("partition_id").alias("partitions")
    )
    skew = F.expr("busiest_load / (records / partitions)")
    return (
        hourly_stats.join(partition_counts, "topic")
        .withColumn("skew", skew)
        .drop("busiest_load", "partitions")
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the partition's end offset and the consumer group's lag in records as of each commit."""
    committed_offsets = (
        commits.filter("next_offset IS NOT NULL")
        .groupBy(*CONSUMER_KEY, "committed_at")
        .agg(F.max("next_offset").alias("next_offset"))
    )
    log_offsets = records.selectExpr(
        *PARTITION_KEY, "sent_at AS committed_at", "record_offset + 1 AS end_offset"
    )
    joined = max_as_of(
        committed_offsets, log_offsets, PARTITION_KEY, "committed_at", "end_offset"
    )
    return joined.withColumn(
        "lag_records", F.expr("end_offset - least(next_offset, end_offset)")
    )


def retention_risk(
    commits: DataFrame,
    records: DataFrame,
    now: datetime,
    max_age: timedelta = TOPIC_MAX_AGE,
) -> DataFrame:
    """Count, per consumer group and partition, the records that expired by ``now`` before being committed.

    Offsets are counted with bitmaps, which deduplicates records without an extra shuffle.
    """
    consumers = materialize(commits.select(*CONSUMER_KEY).distinct())
    expired = records.filter(F.col("sent_at") <= add_duration(F.lit(now), -max_age))
    expirations = expired.select(
        *PARTITION_KEY,
        "record_offset",
        add_duration("sent_at", max_age).alias("expires_at"),
    )
    consumer_expirations = expirations.join(
        broadcast_if_small(consumers), list(PARTITION_KEY)
    )
    committed_offsets = commits.withColumnRenamed("committed_at", "expires_at")
    is_missed = F.expr("next_offset IS NULL OR next_offset <= record_offset")
    counts = (
        max_as_of(
            consumer_expirations,
            committed_offsets,
            CONSUMER_KEY,
            "expires_at",
            "next_offset",
        )
        .groupBy(*CONSUMER_KEY, offset_word_index())
        .agg(
            F.bit_or(offset_bitmask()).alias("due"),
            F.bit_or(F.when(is_missed, offset_bitmask())).alias("missed"),
            F.min(F.when(is_missed, F.col("record_offset"))).alias("first_missed"),
        )
        .groupBy(*CONSUMER_KEY)
        .agg(
            F.sum(F.bit_count("due")).alias("due_records"),
            F.sum(F.bit_count("missed")).alias("missed_records"),
            F.min("first_missed").alias("first_missed_offset"),
        )
    )
    return consumers.join(counts, list(CONSUMER_KEY), "left").fillna(
        0, ["due_records", "missed_records"]
    )
