"""Jobs that build tables from ``tick_history`` and ``topic_records``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir import commands
from tickweir.defaults import DAY
from tickweir.operators import frames, prices
from tickweir.operators.wire import split_ticks, with_event_time
from tickweir.plans import FIRST_EXPORT, HISTORY_END
from tickweir.schemas import LOG_POSITION_COLUMNS, TICK_COLUMNS
from tickweir.session import materialize, new_work_dir
from tickweir.sources.dataset import load, load_decoded_records
from tickweir.sources.export import HistoryExport
from tickweir.sources.stores import TickHistory, LatestPriceStore
from tickweir.sources.table import Batch
from tickweir.streaming.consumers import HistoryConsumer, PriceConsumer
from tickweir.streaming.replay import Replay

_PRICE_COLUMNS = ("symbol", "price", "volume", "timestamp_ms", "received_at")


def keep_subscribed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored ticks to subscribed symbols."""
    return frames.filter_subscribed(
        load(spark, data_dir, "tick_history"), load(spark, data_dir, "subscriptions")
    )


def write_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the ticks to a history table partitioned by trade date, and return the table."""
    history = TickHistory(
        spark, f"{work_dir or new_work_dir(spark, 'history')}/history"
    )
    history.add(load(spark, data_dir, "tick_history"))
    return history.read().drop(*LOG_POSITION_COLUMNS)


def write_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic as a stream and append each tick to the history table exactly once."""
    work_dir = new_work_dir(spark, "history")
    replay = _create_replay(spark, data_dir, work_dir)
    replay.play(lambda: commands.keep_history(spark, replay.inbox("records"), work_dir))
    history = HistoryConsumer(spark, work_dir).history
    return history.read().select(
        *LOG_POSITION_COLUMNS,
        "trade_date",
        "trade_ts",
        "symbol",
        "price",
        "volume",
        "received_at",
    )


def history_backfill_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the history with missing ticks from the topic, and return counts by date and symbol.

    Idempotent: rerunning in the same ``work_dir`` produces the same table, even after an interruption.
    """
    consumer = HistoryConsumer(spark, work_dir or new_work_dir(spark, "backfill"))
    history = consumer.history
    history.add(
        with_event_time(load(spark, data_dir, "tick_history")), Batch("initial-load", 0)
    )
    initial_parts = set(history.parts())
    consumer.backfill(load_decoded_records(spark, data_dir))

    existing_ticks = history.read_parts(initial_parts).withColumn("added", F.lit(False))
    added_ticks = history.read_parts(set(history.parts()) - initial_parts).withColumn(
        "added", F.lit(True)
    )
    count_exprs = (
        "count_if(NOT added) AS ticks_before",
        "count_if(added) AS ticks_added",
        "count(*) AS ticks_after",
    )
    return (
        existing_ticks.union(added_ticks)
        .groupBy("trade_date", "symbol")
        .agg(*map(F.expr, count_exprs))
    )


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_appends: int = 3,
) -> DataFrame:
    """Load the history in several appends, compact it, and report tick statistics and file counts per date."""
    history = TickHistory(
        spark, f"{work_dir or new_work_dir(spark, 'compaction')}/history"
    )
    history.load_in_parts(load(spark, data_dir, "tick_history"), num_appends)
    files_before = materialize(
        history.files().selectExpr("trade_date", "files AS files_before")
    )
    history.compact()
    files_after = history.files().selectExpr("trade_date", "files AS files_after")
    return (
        _summarize_by_date(history.read())
        .join(files_before, "trade_date")
        .join(files_after, "trade_date")
    )


def history_export(
    spark: SparkSession, data_dir: str, first_export: datetime = FIRST_EXPORT
) -> DataFrame:
    """Export the history as plain files, then export it again after an append and a compaction.

    Returns a per-date summary of what an external reader sees after each export, flagging the dates that export wrote.
    """
    work_dir = new_work_dir(spark, "export")
    ticks = load(spark, data_dir, "tick_history")
    history = TickHistory(spark, f"{work_dir}/history")
    export = HistoryExport(spark, f"{work_dir}/export")

    def run_export(export_no: int) -> DataFrame:
        is_written = (
            F.col("trade_date")
            .cast("string")
            .isin(export.update(history))
            .alias("written")
        )
        return _summarize_by_date(export.read()).select(
            F.lit(export_no).alias("export_no"), "*", is_written
        )

    history.add(ticks.filter(F.col("received_at") < first_export))
    first_summary = materialize(run_export(1))
    history.add(ticks.filter(F.col("received_at") >= first_export))
    history.compact()
    return first_summary.union(run_export(2))


def recent_ticks(
    spark: SparkSession,
    data_dir: str,
    now: datetime = HISTORY_END,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Write the history and read back the last 24 hours of ticks, pruning all other date partitions."""
    work_dir = new_work_dir(spark, "history")
    write_history(spark, data_dir, work_dir)
    return commands.ticks(spark, work_dir, now=now, span=lookback).drop(
        *LOG_POSITION_COLUMNS
    )


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each symbol in the stored history."""
    return prices.latest_price(
        load(spark, data_dir, "tick_history").select(*_PRICE_COLUMNS)
    )


def latest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table that holds the latest price for each symbol."""
    work_dir = new_work_dir(spark, "prices")
    replay = _create_replay(spark, data_dir, work_dir)
    replay.play(lambda: commands.keep_prices(spark, replay.inbox("records"), work_dir))
    return PriceConsumer(spark, work_dir).prices.read().select(*_PRICE_COLUMNS)


def latest_price_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Seed the latest-price table from history, upsert the topic's ticks, and report the outcome per symbol."""
    table = LatestPriceStore(
        spark, f"{work_dir or new_work_dir(spark, 'prices')}/prices"
    )
    price_struct = "struct(price, timestamp_ms, received_at)"
    table.upsert(load(spark, data_dir, "tick_history"))
    prices_before = table.read().selectExpr("symbol", f"{price_struct} AS old")

    # History rows have no offsets, so topic offsets must not break ties between the two sources.
    ticks, _ = split_ticks(load_decoded_records(spark, data_dir, distinct=False))
    table.upsert(ticks.select(*TICK_COLUMNS))
    outcome_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN old = new THEN 'kept' ELSE 'updated' END AS outcome"
    prices_after = table.read().selectExpr("symbol", f"{price_struct} AS new")
    return prices_after.join(prices_before, "symbol", "left").selectExpr(
        "symbol", "new.*", outcome_expr
    )


def _summarize_by_date(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("trade_date").agg(
        F.count("*").alias("ticks"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("trade_ts").alias("first_ts"),
        F.max("trade_ts").alias("last_ts"),
    )


def _create_replay(spark: SparkSession, data_dir: str, work_dir: str) -> Replay:
    return Replay(
        f"{work_dir}/replay",
        records=(load(spark, data_dir, "topic_records"), "sent_at"),
    )
