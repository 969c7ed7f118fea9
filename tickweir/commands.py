"""Services and maintenance commands for a deployment. Each stores its tables and checkpoints under ``home``.

A topic location is a directory or ``kafka://HOST:PORT``. Services are returned already running.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickweir import schemas
from tickweir.defaults import (
    DAY,
    KEYED_PARTITIONS,
    KEYED_TOPIC,
    SAMPLE_ALLOWED_LATENESS,
    SAMPLE_MAX_AGE,
    STALL_THRESHOLD,
    TICK_TOPIC,
)
from tickweir.operators.wire import decode_capture
from tickweir.sources.archive import SampleArchive
from tickweir.sources.captures import read_files, read_frames, read_samples, spread
from tickweir.sources.export import HistoryExport
from tickweir.sources.keyed_topic import KeyedTopic
from tickweir.sources.stores import TARGET_FILE_BYTES, TickHistory, sample_store
from tickweir.sources.table import Table
from tickweir.sources.topic import get_broker_options, read_topic
from tickweir.streaming.bars import UpdatingBarAggregator
from tickweir.streaming.consumers import Application, HistoryConsumer, PriceConsumer
from tickweir.streaming.dashboard import (
    ClosedThroughputAggregator,
    Dashboard,
    wall_clock,
)
from tickweir.streaming.producer import Producer
from tickweir.streaming.recovery import QuarantineRecovery
from tickweir.streaming.service import Service
from tickweir.streaming.sessions import FeedSessionizer
from tickweir.streaming.watchdog import Watchdog

# Cap the micro-batch size while a service works through a backlog.
FILE_BATCH_OPTIONS = {"maxBytesPerTrigger": str(16 * 2**30)}
BROKER_BATCH_OPTIONS = {"maxOffsetsPerTrigger": str(100_000_000)}


def publish(
    spark: SparkSession,
    source: str,
    target: str,
    home: str,
    topic: str = TICK_TOPIC,
    format: str = "parquet",
    symbols: Sequence[str] | None = None,
    now: datetime | None = None,
) -> dict[str, int]:
    """Publish the ticks from a completed frame capture to a topic."""
    return Producer(spark, home, target, topic, symbols, now).publish(
        spread(read_frames(spark, source, format))
    )


def produce(
    spark: SparkSession,
    source: str,
    target: str,
    home: str,
    topic: str = TICK_TOPIC,
    format: str = "parquet",
    symbols: Sequence[str] | None = None,
    now: datetime | None = None,
) -> Service:
    """Stream ticks to a topic as frame files arrive."""
    return Producer(spark, home, target, topic, symbols, now).start(
        _read_frame_stream(spark, source, format)
    )


def keep_history(
    spark: SparkSession, source: str, home: str, topic: str = TICK_TOPIC
) -> Service:
    """Continuously append ticks from a topic to the history table."""
    return HistoryConsumer(spark, home).start(_read_record_stream(spark, source, topic))


def keep_prices(
    spark: SparkSession, source: str, home: str, topic: str = TICK_TOPIC
) -> Service:
    """Continuously upsert ticks from a topic into the latest-price table."""
    return PriceConsumer(spark, home).start(_read_record_stream(spark, source, topic))


def keep_bars(
    spark: SparkSession, source: str, home: str, topic: str = TICK_TOPIC
) -> Service:
    """Continuously aggregate ticks from a topic into one-minute bars."""
    return UpdatingBarAggregator(spark, home).start(
        _read_record_stream(spark, source, topic)
    )


def keep_sessions(
    spark: SparkSession, source: str, home: str, format: str = "parquet"
) -> Service:
    """Sessionize each feed and update the sessions table as frame files arrive."""
    return FeedSessionizer(spark, home).start(_read_frame_stream(spark, source, format))


def application(
    spark: SparkSession,
    source: str,
    home: str,
    target: str | None = None,
    format: str = "parquet",
    symbols: Sequence[str] | None = None,
    feeds: Sequence[int] = (),
    gap: timedelta = STALL_THRESHOLD,
) -> Service:
    """Run the producer, its watchdog, the history consumer and the price consumer together."""
    app = Application(Producer(spark, home, target, symbols=symbols), gap)
    return app.start(_read_frame_stream(spark, source, format), feeds)


def watch(
    spark: SparkSession,
    source: str,
    home: str,
    format: str = "parquet",
    feeds: Sequence[int] = (),
    gap: timedelta = STALL_THRESHOLD,
) -> Service:
    """Alert when a feed stalls or a listed feed never starts, based on wall-clock time."""
    return Watchdog(spark, home, gap).start_live(
        _read_frame_stream(spark, source, format), feeds
    )


def watch_recorded(
    spark: SparkSession,
    source: str,
    home: str,
    format: str = "parquet",
    gap: timedelta = STALL_THRESHOLD,
) -> Service:
    """Alert on stalls using the arrival times of recorded frames, up to the watermark set by ``announce``."""
    # Leave the batch size unlimited so a watermark is never processed ahead of the files that precede it.
    return Watchdog(spark, home, gap).start(
        read_frames(spark, source, format, streaming=True)
    )


def announce(spark: SparkSession, home: str, until: datetime | None = None) -> None:
    """Tell ``watch-recorded`` that all frames up to an instant, by default the present, have been delivered."""
    Watchdog(spark, home).clock.advance(until or wall_clock())


def monitor(
    spark: SparkSession, source: str, targets: str, home: str, topic: str = TICK_TOPIC
) -> Service:
    """Ingest scrapes, refresh the throughput panels every ten seconds, and archive samples after 12 hours."""
    scrapes = read_files(
        spark, source, schemas.SCRAPES, streaming=True, **FILE_BATCH_OPTIONS
    )
    targets_df = read_files(spark, targets, schemas.TARGETS)
    sample_archive = SampleArchive(spark, f"{home}/sample_archive")
    return Dashboard(spark, home, topic).follow_scrapes(
        scrapes, targets_df, archive=sample_archive
    )


def keep_throughput(
    spark: SparkSession,
    source: str,
    targets: str,
    home: str,
    topic: str = TICK_TOPIC,
    lateness: timedelta = SAMPLE_ALLOWED_LATENESS,
) -> Service:
    """Ingest scrapes and append each minute's throughput once it is final."""
    samples = read_samples(
        spark,
        source,
        read_files(spark, targets, schemas.TARGETS),
        streaming=True,
        **FILE_BATCH_OPTIONS,
    )
    return ClosedThroughputAggregator(spark, home, topic, lateness).start(samples)


def archive(
    spark: SparkSession,
    home: str,
    target: str | None = None,
    now: datetime | None = None,
    max_age: timedelta = SAMPLE_MAX_AGE,
) -> DataFrame:
    """Move expired samples into an archive of five-minute rollups, as ``monitor`` does, and show the archive."""
    sample_archive = SampleArchive(spark, target or f"{home}/sample_archive")
    sample_archive.run(sample_store(spark, home), now or wall_clock(), max_age)
    return sample_archive.read()


def prices(spark: SparkSession, home: str) -> DataFrame:
    """Show each symbol's latest price."""
    return PriceConsumer(spark, home).prices.read().orderBy("symbol")


def ticks(
    spark: SparkSession,
    home: str,
    symbols: Sequence[str] | None = None,
    now: datetime | None = None,
    span: timedelta = DAY,
) -> DataFrame:
    """Show recent ticks from the history table (default: last 24 hours), pruning the scan by date and symbol."""
    now = now or wall_clock()
    return HistoryConsumer(spark, home).history.during(now - span, now, symbols)


def panels(spark: SparkSession, home: str) -> DataFrame:
    """Show the throughput panels maintained by ``monitor``, newest first."""
    return (
        Dashboard(spark, home)
        .panels(wall_clock())
        .orderBy("panel", "ts", ascending=[True, False])
    )


def health(spark: SparkSession, home: str) -> DataFrame:
    """Show the running producer's received, sent and lost counts per feed and minute, newest first."""
    return (
        Producer(spark, home)
        .health()
        .orderBy("minute_start", "feed_id", ascending=[False, True])
    )


def batches(spark: SparkSession, home: str) -> DataFrame:
    """Show the running producer's sent and rejected counts per batch, newest first."""
    return Producer(spark, home).batches().orderBy("finished_at", ascending=False)


def recover(
    spark: SparkSession,
    target: str,
    home: str,
    topic: str = TICK_TOPIC,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Publish recoverable trades from the quarantine, and list all trades recovered so far."""
    recovery = QuarantineRecovery(Producer(spark, home, target, topic, symbols))
    recovery.run()
    return recovery.recovered.read()


def repartition(
    spark: SparkSession,
    source: str,
    target: str,
    home: str,
    partitions: int = KEYED_PARTITIONS,
    topic: str = TICK_TOPIC,
    new_topic: str = KEYED_TOPIC,
) -> DataFrame:
    """Copy a topic's ticks into a new topic directory with balanced, symbol-keyed partitions, and show its records."""
    if f"{target}/".startswith(f"{str(source).rstrip('/')}/"):
        raise ValueError("The new topic must lie outside the old one.")
    keyed_topic = KeyedTopic(spark, target, home, new_topic)
    keyed_topic.fill(spread(read_topic(spark, source, topic)), partitions)
    return keyed_topic.read()


def backfill(
    spark: SparkSession, source: str, home: str, topic: str = TICK_TOPIC
) -> None:
    """Backfill missing ticks into the history table from a topic or capture."""
    HistoryConsumer(spark, home).backfill(
        decode_capture(read_topic(spark, source, topic))
    )


def compact(
    spark: SparkSession, home: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the history table's small files, and show file statistics per date."""
    history = HistoryConsumer(spark, home).history
    history.compact(file_bytes)
    return history.files()


def export(spark: SparkSession, history: str, target: str) -> list[str]:
    """Incrementally export a history table to a plain Parquet directory, and list the dates written."""
    return HistoryExport(spark, target).update(TickHistory(spark, history))


def show(spark: SparkSession, table: str) -> DataFrame:
    """Read any stored table."""
    return Table.open(spark, table).read()


def rewrite(spark: SparkSession, table: str) -> None:
    """Compact the small files of any stored table, such as a quarantine table."""
    Table.open(spark, table).rewrite()


def unused(spark: SparkSession, table: str) -> str:
    """List the files and directories that a table no longer needs."""
    return "\n".join(Table.open(spark, table).unused())


def _read_frame_stream(spark: SparkSession, source: str, format: str) -> DataFrame:
    return read_frames(spark, source, format, streaming=True, **FILE_BATCH_OPTIONS)


def _read_record_stream(spark: SparkSession, source: str, topic: str) -> DataFrame:
    batch_options = (
        BROKER_BATCH_OPTIONS if get_broker_options(source) else FILE_BATCH_OPTIONS
    )
    return read_topic(spark, source, topic, streaming=True, **batch_options)
