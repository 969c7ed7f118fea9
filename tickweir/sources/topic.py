"""Topic readers and writers for a Kafka broker (``kafka://HOST:PORT[,...]``) or a file-backed substitute.

A file-backed topic stores the same records in a Parquet directory. Only a broker assigns partitions and offsets,
so they are null in records published to a directory. Kafka requires Spark's ``spark-sql-kafka-0-10`` package.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweir import schemas
from tickweir.defaults import TICK_TOPIC
from tickweir.operators.wire import decode_capture, decode_records, split_ticks
from tickweir.sources.captures import read_files
from tickweir.sources.files import Folder, new_staging_name

# The producer's batching, retry and timeout settings.
PRODUCER_OPTIONS = {
    "kafka.linger.ms": "50",
    "kafka.batch.size": "32768",
    "kafka.retries": "5",
    "kafka.retry.backoff.ms": "200",
    "kafka.request.timeout.ms": "10000",
    "kafka.max.block.ms": "10000",
}

_BROKER_SCHEME = "kafka://"
_STREAM_METADATA_DIR = "_spark_metadata"


def get_broker_options(address: str) -> dict[str, str] | None:
    """Return the connection options for a broker address, or None for a directory path."""
    if not str(address).startswith(_BROKER_SCHEME):
        return None
    return {"kafka.bootstrap.servers": address.removeprefix(_BROKER_SCHEME)}


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the schema that Spark's Kafka sink expects."""
    return records.selectExpr("topic", "record_key AS key", "record_value AS value")


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return kafka_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS record_offset",
        "key AS record_key",
        "value AS record_value",
        "timestamp AS sent_at",
    )


def write_topic(
    records: DataFrame, target: str, checkpoint: str | None = None
) -> StreamingQuery | None:
    """Append records to their topic. A streaming write requires a checkpoint and returns the running query.

    Streaming is exactly-once to a directory but at-least-once to a broker, where a restart may replay the last batch.
    """
    if records.isStreaming and not checkpoint:
        raise ValueError("Publishing a stream needs a checkpoint folder.")
    if broker_options := get_broker_options(target):
        records = to_kafka_rows(records)
        format = "kafka"
        options = broker_options | PRODUCER_OPTIONS
    else:
        _check_no_mixed_writers(
            Folder(records.sparkSession, target), records.isStreaming
        )
        format = "parquet"
        options = {"path": str(target)}
    if records.isStreaming:
        return records.writeStream.start(
            format=format, checkpointLocation=str(checkpoint), **options
        )
    return records.write.save(format=format, mode="append", **options)


def write_topic_once(records: DataFrame, target: str, batch_name: str) -> None:
    """Append a named batch. Directory writes are atomic and idempotent per name; a broker cannot detect duplicates."""
    if get_broker_options(target):
        return write_topic(records, target)
    folder = Folder(records.sparkSession, target)
    staging_dir = new_staging_name()
    _check_no_mixed_writers(folder, streaming=False)
    records.write.parquet(folder / staging_dir)
    with suppress(FileExistsError):
        folder.publish(staging_dir, batch_name)


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str = TICK_TOPIC,
    streaming: bool = False,
    **options,
) -> DataFrame:
    """Read a topic's records, starting from the earliest retained offset."""
    if broker_options := get_broker_options(source):
        reader = spark.readStream if streaming else spark.read
        options = {
            **broker_options,
            "subscribe": topic,
            "startingOffsets": "earliest",
            **options,
        }
        return from_kafka_rows(reader.load(format="kafka", **options))
    return read_files(
        spark, source, schemas.RECORDS, streaming=streaming, **options
    ).filter(F.col("topic") == topic)


def read_ticks(
    spark: SparkSession, source: str, topic: str = TICK_TOPIC, streaming: bool = False
) -> DataFrame:
    """Read a topic's ticks. Batch reads deduplicate records captured twice; for streams see ``streaming.ledger``."""
    decode = decode_records if streaming else decode_capture
    ticks, _ = split_ticks(decode(read_topic(spark, source, topic, streaming)))
    return ticks


def _check_no_mixed_writers(folder: Folder, streaming: bool) -> None:
    """Reject mixed batch and streaming writes: readers silently skip files missing from a file sink's metadata log."""
    if folder.exists(_STREAM_METADATA_DIR) != streaming and folder.names():
        raise ValueError(f"Streams and batch jobs cannot both publish to {folder.path}")
