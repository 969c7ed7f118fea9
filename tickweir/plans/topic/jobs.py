"""Jobs that write the topic's records, or read ``topic_records`` and ``consumer_commits``."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir import commands, schemas
from tickweir.defaults import (
    DASHBOARD_SPAN,
    KEYED_PARTITIONS,
    TICK_TOPIC,
    TOPIC_MAX_AGE,
    TOPIC_MAX_BYTES,
)
from tickweir.models import forecasts
from tickweir.operators import offsets, retention, wire
from tickweir.plans import AS_OF
from tickweir.session import materialize, new_work_dir
from tickweir.sources import topic
from tickweir.sources.captures import spread
from tickweir.sources.dataset import load, load_decoded_records, table_path
from tickweir.sources.table import Table


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ticks with the trade time recomputed from the feed's epoch milliseconds."""
    return wire.with_event_time(load(spark, data_dir, "tick_history"))


def with_iso_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ticks with both timestamps formatted as the ISO 8601 UTC strings that consumers see."""
    return wire.with_iso_times(
        load(spark, data_dir, "tick_history"), "trade_ts", "received_at"
    )


def encode_ticks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish the stored ticks to a topic directory, and return each payload with its serialized fields."""
    return wire.parse_wire_fields(_republish_ticks(spark, data_dir, work_dir))


def write_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish the stored ticks to a topic directory, and return the ticks that a consumer decodes from it."""
    ticks, _ = wire.split_ticks(
        wire.decode_records(_republish_ticks(spark, data_dir, work_dir))
    )
    return ticks.select(*schemas.TICK_COLUMNS)


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode the tick topic's records, flagging those that violate the schema."""
    fields = ("timestamp_ms", "symbol", "price", "volume", "received_at")
    return load_decoded_records(spark, data_dir).select(
        "partition_id", "record_offset", "sent_at", "is_tick", *fields
    )


def retain_by_age(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    max_age: timedelta = TOPIC_MAX_AGE,
) -> DataFrame:
    """Apply time-based retention only, and return the retained records with their sizes."""
    return offsets.record_sizes(
        retention.retain_by_age(_records(spark, data_dir), now, max_age, "sent_at")
    )


def retain_by_size(
    spark: SparkSession,
    data_dir: str,
    byte_limits: Sequence[int] = (TOPIC_MAX_BYTES, 1_048_576, 32_768),
) -> DataFrame:
    """Report how much history each partition keeps under size-based retention, for each of ``byte_limits``."""
    return retention.retention_report(_records(spark, data_dir), byte_limits).drop(
        "records"
    )


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = AS_OF,
    max_age: timedelta = TOPIC_MAX_AGE,
    max_bytes: int = TOPIC_MAX_BYTES,
    trial_bytes: int = 2048,
) -> DataFrame:
    """Store the records within both the age and size limits, and report retention for ``max_bytes`` and ``trial_bytes``."""
    records = _records(spark, data_dir)
    report = materialize(
        retention.retention_report(records, [max_bytes, trial_bytes], now, max_age)
    )
    unexpired_records = retention.retain_by_age(records, now, max_age, "sent_at")
    retained_records = retention.filter_retained_records(
        unexpired_records, report.filter(F.col("max_bytes") == max_bytes)
    )
    Table(
        spark,
        f"{work_dir or new_work_dir(spark, 'retention')}/kept_records",
        schemas.RECORDS,
    ).replace(retained_records)
    return report.drop("dropped_records", "oldest_sent_at")


def retention_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each partition's peak 15-minute size, which shows whether the size limit is hit before the age limit."""
    return retention.peak_retention_usage(_records(spark, data_dir))


def offset_samples(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each partition's end offset at each minute of the last 24 hours."""
    return offsets.end_offsets(_records(spark, data_dir), now - DASHBOARD_SPAN, now)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the captured log."""
    return offsets.offset_gaps(_records(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly traffic skew across each topic's partitions."""
    return offsets.partition_skew(_records(spark, data_dir))


def repartition_topic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    partitions: int = KEYED_PARTITIONS,
) -> DataFrame:
    """Copy the ticks to a balanced topic keyed by symbol, and return each written record's old and new partition and offset."""
    work_dir = work_dir or new_work_dir(spark, "keyed")
    repartitioned = commands.repartition(
        spark,
        table_path(data_dir, "topic_records"),
        f"{work_dir}/topic",
        work_dir,
        partitions,
    )
    return repartitioned.select(
        F.col("source_partition").alias("partition_id"),
        F.col("source_offset").alias("record_offset"),
        F.col("record_key").cast("string").alias("symbol"),
        F.col("partition_id").cast("int").alias("new_partition"),
        F.col("record_offset").alias("new_offset"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag behind the log end offset, in records, at each commit."""
    return offsets.consumer_lag(
        load(spark, data_dir, "consumer_commits"), _records(spark, data_dir)
    )


def consumer_retention_risk(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count the records each consumer had not committed when time-based retention would have deleted them."""
    return offsets.retention_risk(
        load(spark, data_dir, "consumer_commits"), _records(spark, data_dir), now
    )


def throughput_forecast(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = datetime(2024, 3, 10, tzinfo=timezone.utc),
) -> DataFrame:
    """Train a model to predict each partition's message count for the next ten minutes, and evaluate it on later hours."""
    return forecasts.throughput_forecast(
        _records(spark, data_dir).filter(F.col("topic") == TICK_TOPIC), test_from
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "topic_records")


def _republish_ticks(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    topic_dir = f"{work_dir or new_work_dir(spark, 'republished')}/topic"
    topic.write_topic(
        wire.encode_ticks(spread(load(spark, data_dir, "tick_history"))), topic_dir
    )
    return topic.read_topic(spark, topic_dir)
