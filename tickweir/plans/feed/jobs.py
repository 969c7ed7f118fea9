"""Jobs that read ``feed_frames``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir import commands
from tickweir.defaults import MINUTE, STALL_THRESHOLD, TICK_TOPIC
from tickweir.functions.instants import floor_to
from tickweir.operators import frames, liveness, wire
from tickweir.plans import AS_OF
from tickweir.session import new_work_dir
from tickweir.sources import captures
from tickweir.sources.dataset import load, table_path
from tickweir.sources.stores import frame_quarantine
from tickweir.sources.table import Batch
from tickweir.sources.topic import get_broker_options, read_topic
from tickweir.streaming.consumers import Application
from tickweir.streaming.producer import Producer
from tickweir.streaming.replay import Replay
from tickweir.streaming.sessions import FeedSessionizer
from tickweir.streaming.watchdog import Watchdog

BROKER_SETTING = "spark.tickweir.broker"


def normalize_ticks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return typed ticks for the subscribed symbols, including those before a frame's first invalid element."""
    return frames.normalize_ticks(
        _load_frames(spark, data_dir), load(spark, data_dir, "subscriptions"), now
    )


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured frames the same way the producer does."""
    return captures.read_frames(spark, table_path(data_dir, "feed_frames"))


def stamp_arrival(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fill in each frame's arrival time, which is shared by all of its ticks."""
    return frames.fill_arrival_time(read_frames(spark, data_dir), now)


def parse_frames(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the frames as a JSON Lines capture and classify each as a trade, another message type or corrupt."""
    capture_path = f"{work_dir or new_work_dir(spark, 'capture')}/frames"
    captures.write_frames(read_frames(spark, data_dir), capture_path)
    parsed_df = frames.parse_frames(
        captures.spread(captures.read_frames(spark, capture_path, "json"))
    )
    element_count = F.array_size("data").alias("elements")
    return parsed_df.select(
        "frame_id", "received_at", "corrupt", "frame_type", "is_trade", element_count
    )


def keep_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the capture to trade frames, dropping pings, notices and corrupt frames."""
    frames_df = _load_frames(spark, data_dir)
    return frames.filter_trades(frames.parse_frames(frames_df)).select(
        *frames_df.columns
    )


def explode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode trade frames into one row per element, with its validation error, if any, in ``fault``."""
    trades_df = frames.filter_trades(frames.parse_frames(_load_frames(spark, data_dir)))
    return frames.explode_trades(trades_df).select(
        "frame_id", "received_at", "pos", "fault"
    )


def project_ticks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return typed ticks for all symbols, regardless of subscription."""
    return frames.normalize_ticks(_load_frames(spark, data_dir), now=now)


def split_rejects(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Quarantine every frame and element that the producer rejects, and return them with the rejection reason."""
    quarantine = frame_quarantine(spark, work_dir or new_work_dir(spark, "rejects"))
    quarantine.replace(_build_rejects(spark, data_dir, now))
    return quarantine.read().select("frame_id", "pos", "reason")


def recover_lost_ticks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Publish quarantined trades that were rejected only because of an earlier invalid element or a quoted number.

    Idempotent: rerunning with the same ``work_dir`` completes any unfinished work without publishing duplicates.
    """
    work_dir = work_dir or new_work_dir(spark, "recovery")
    frame_quarantine(spark, work_dir).append(
        _build_rejects(spark, data_dir, now),
        Batch(table_path(data_dir, "feed_frames"), 0),
    )
    return commands.recover(spark, f"{work_dir}/topic", work_dir).drop(
        "trade_ts", "recovery"
    )


def frame_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's fields and value types and when each was first seen, since its schema is not enforced."""
    return frames.profile_schema_drift(_load_frames(spark, data_dir))


def publish_ticks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: str = TICK_TOPIC,
    now: datetime = AS_OF,
) -> DataFrame:
    """Publish all ticks in the capture to a topic directory and return the published records."""
    work_dir = work_dir or new_work_dir(spark, "producer")
    commands.publish(
        spark,
        table_path(data_dir, "feed_frames"),
        f"{work_dir}/topic",
        work_dir,
        topic,
        now=now,
    )
    return _read_published_records(spark, f"{work_dir}/topic", topic)


def publish_to_broker(
    spark: SparkSession,
    data_dir: str,
    broker: str | None = None,
    work_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Publish all ticks in the capture to a Kafka broker and return the record and byte counts.

    Pass the broker as ``kafka://HOST:PORT`` in ``broker`` or the ``spark.tickweir.broker`` setting.
    If neither is set, the job writes to a directory instead and reports ``dry_run`` as true.
    """
    work_dir = work_dir or new_work_dir(spark, "producer")
    target = broker or spark.conf.get(BROKER_SETTING, None) or f"{work_dir}/topic"
    publish_metrics = commands.publish(
        spark, table_path(data_dir, "feed_frames"), target, work_dir, now=now
    )
    return spark.sql(
        "SELECT :topic AS topic, :dry_run AS dry_run, bigint(:records) AS records, bigint(:value_bytes) AS value_bytes",
        {
            "topic": TICK_TOPIC,
            "dry_run": get_broker_options(target) is None,
            **publish_metrics,
        },
    )


def publish_ticks_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish each tick exactly once as frames arrive and return the published records."""
    work_dir = new_work_dir(spark, "producer")
    replay = _create_replay(read_frames(spark, data_dir), work_dir)
    replay.play(
        lambda: commands.produce(
            spark, replay.inbox("frames"), f"{work_dir}/topic", work_dir, now=now
        )
    )
    return _read_published_records(spark, f"{work_dir}/topic", TICK_TOPIC)


def producer_health_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the producer and return its health metrics: received, sent and rejected counts per feed and minute."""
    work_dir = new_work_dir(spark, "producer")
    replay = _create_replay(read_frames(spark, data_dir), work_dir)
    producer = Producer(spark, work_dir, now=now)
    replay.play(lambda: producer.start(replay.stream("frames")))
    return producer.health()


def feed_to_consumers_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the producer, watchdog and consumers together and return each symbol's tick count and latest price."""
    work_dir = new_work_dir(spark, "application")
    replay = _create_replay(read_frames(spark, data_dir), work_dir)
    application = Application(
        Producer(
            spark, work_dir, symbols=load(spark, data_dir, "subscriptions"), now=now
        )
    )
    replay.play(lambda: application.start(replay.stream("frames")))
    history_df = application.history_consumer.history.read()
    prices_df = application.price_consumer.prices.read()
    latest_prices_df = prices_df.selectExpr(
        "symbol", "timestamp_ms AS latest_ms", "price AS latest_price"
    )
    return (
        history_df.groupBy("symbol")
        .agg(F.count("*").alias("history_ticks"))
        .join(latest_prices_df, "symbol", "left")
    )


def supervised_feed_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the application with its watchdog in event time and count the stored ticks and alerts per minute."""
    work_dir = new_work_dir(spark, "application")
    replay = _create_replay(read_frames(spark, data_dir), work_dir)
    application = Application(
        Producer(
            spark, work_dir, symbols=load(spark, data_dir, "subscriptions"), now=now
        )
    )
    watchdog = application.watchdog
    replay.play(
        lambda: application.start_recorded(replay.stream("frames")), watchdog.clock, now
    )
    ticks_df = application.history_consumer.history.read().selectExpr(
        "received_at AS instant", "true AS is_tick"
    )
    events_df = ticks_df.union(watchdog.alerts.read().selectExpr("fired_at", "false"))
    return events_df.groupBy(floor_to("instant", MINUTE).alias("minute_start")).agg(
        F.expr("count_if(is_tick) AS history_ticks"),
        F.expr("count_if(NOT is_tick) AS alerts"),
    )


def detect_stalls(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find heartbeat gaps longer than 60 seconds in each feed, including leading and trailing gaps."""
    return liveness.detect_stalls(
        frames.mark_heartbeats(_load_frames(spark, data_dir)), now
    )


def stall_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the watchdog's alerts for a completed capture in batch mode."""
    return liveness.stall_alerts(
        frames.mark_heartbeats(_load_frames(spark, data_dir)), now
    )


def feed_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's hourly uptime using the watchdog's definition of a stall."""
    return liveness.availability(frames.mark_heartbeats(_load_frames(spark, data_dir)))


def stall_alerts_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the watchdog over the feeds until ``now``, alerting after every 60 seconds without a heartbeat."""
    work_dir = new_work_dir(spark, "watchdog")
    replay = _create_replay(
        read_frames(spark, data_dir).filter(F.col("received_at") <= now), work_dir
    )
    watchdog = Watchdog(spark, work_dir)
    replay.play(lambda: watchdog.start(replay.stream("frames")), watchdog.clock, now)
    return watchdog.alerts.read()


def live_stall_alerts(
    spark: SparkSession,
    data_dir: str,
    stall_threshold: timedelta = STALL_THRESHOLD,
    silences: int = 1,
) -> DataFrame:
    """Run the watchdog in processing time: deliver all captured frames, then idle for ``silences * stall_threshold``.

    This blocks for the whole idle period, one minute by default. The ``watch`` command runs the same service indefinitely.
    """
    work_dir = new_work_dir(spark, "watchdog")
    frames_df = read_frames(spark, data_dir)
    watchdog = Watchdog(spark, work_dir, stall_threshold)
    if not frames_df.isEmpty():
        replay = _create_replay(frames_df, work_dir)
        replay.deliver_all()
        with watchdog.start_live(replay.stream("frames")) as service:
            service.run_for(silences * stall_threshold)
    return watchdog.alerts.read()


def feed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's heartbeats as they arrive. A gap of more than 60 seconds ends a session."""
    work_dir = new_work_dir(spark, "sessions")
    replay = _create_replay(read_frames(spark, data_dir), work_dir)
    sessionizer = FeedSessionizer(spark, work_dir)
    replay.play(lambda: sessionizer.start(replay.stream("frames")))
    return sessionizer.sessions.read()


def _load_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.spread(read_frames(spark, data_dir))


def _build_rejects(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    parsed_df = frames.parse_frames(
        frames.fill_arrival_time(_load_frames(spark, data_dir), now)
    )
    _, rejects_df = frames.split_rejects(parsed_df, "received_at")
    return rejects_df


def _create_replay(frames_df: DataFrame, work_dir: str) -> Replay:
    return Replay(f"{work_dir}/replay", frames=(frames_df, "received_at"))


def _read_published_records(
    spark: SparkSession, topic_dir: str, topic: str
) -> DataFrame:
    return wire.parse_wire_fields(read_topic(spark, topic_dir, topic)).drop("payload")
