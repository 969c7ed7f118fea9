"""Loaders for a data directory with one Parquet table, ``NAME.parquet``, per dataset the service records."""

from pyspark.sql import DataFrame, SparkSession

from tickweir import schemas
from tickweir.operators.wire import decode_capture, decode_records
from tickweir.sources.captures import spread
from tickweir.sources.topic import read_topic

TABLES = {
    "feed_frames": schemas.FRAMES,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "instruments": schemas.INSTRUMENTS,
    "topic_records": schemas.RECORDS,
    "consumer_commits": schemas.COMMITS,
    "tick_history": schemas.TICKS,
    "price_lookups": schemas.LOOKUPS,
    "scrape_targets": schemas.TARGETS,
    "scrapes": schemas.SCRAPES,
    "metric_samples": schemas.SAMPLES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def load_decoded_records(
    spark: SparkSession, data_dir: str, distinct: bool = True
) -> DataFrame:
    """Read and decode the captured tick topic records, deduplicating them unless ``distinct`` is False."""
    decode = decode_capture if distinct else decode_records
    return decode(spread(read_topic(spark, table_path(data_dir, "topic_records"))))
