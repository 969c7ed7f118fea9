"""Test the streaming services with late, duplicate and out-of-order input, and with crashes between writes."""

import threading
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    get_output_row_counts,
    make_record,
    rows,
    run_sql,
    tick,
    make_trade_frame,
)
from tickweir.defaults import DAY
from tickweir.operators import throughput
from tickweir.operators.prices import latest_price, next_price
from tickweir.operators.series import serialize_labels
from tickweir.plans import AS_OF
from tickweir.plans.feed.jobs import live_stall_alerts
from tickweir.sources.archive import SampleArchive
from tickweir.sources.captures import read_files, read_samples
from tickweir.sources.dataset import TABLES, load, table_path
from tickweir.sources.files import Folder
from tickweir.sources.table import Batch, Table
from tickweir.sources.topic import read_ticks, read_topic
from tickweir.streaming import replay
from tickweir.streaming.alerts import PriceMoveAlerter
from tickweir.streaming.bars import ClosedBarAggregator, UpdatingBarAggregator
from tickweir.streaming.consumers import Application, HistoryConsumer, PriceConsumer
from tickweir.streaming.dashboard import Dashboard, wall_clock
from tickweir.streaming.lookups import NextPriceLookup
from tickweir.streaming.producer import Producer
from tickweir.streaming.service import STATE_PARTITIONS_SETTING, Service, foreach_batch
from tickweir.streaming.sessions import FeedSessionizer
from tickweir.streaming.watchdog import Watchdog

SHUFFLED_TABLES = awkward.generate_tables()


class LandingDirectory:
    """A directory that receives Parquet files for one table and exposes them as a streaming source."""

    def __init__(self, spark, base_dir, table):
        self.path = base_dir / f"inbox-{table}"
        self.schema = TABLES[table]
        self.files = 0
        self.path.mkdir()
        self.stream = read_files(spark, self.path, self.schema, streaming=True)

    def deliver(self, data):
        self.files += 1
        awkward.write_parquet_file(
            self.path / f"{self.files}.parquet", self.schema, data
        )

    def feed(self, start, *batches):
        """For each batch, write it as a file, then start, drain and stop the service."""
        for data in batches:
            self.deliver(data)
            with start() as service:
                service.drain()


def split_into_three_batches(table):
    """Split the table's rows into three interleaved batches that each span its full time range."""
    return [SHUFFLED_TABLES[table][i::3] for i in range(3)]


def run_and_count_input_rows(start):
    """Run the service on all available input and return each query's input row count, including re-reads."""
    with start() as service:
        service.drain()
    return [
        sum(progress["numInputRows"] for progress in query.recentProgress)
        for query in service.queries
    ]


def crash_at_commit(monkeypatch, start, table_name, committed=False):
    """Run the service and inject a failure just before it commits to the named table, or just after if `committed`."""
    original_commit = Table.commit

    def failing_commit(table, *args, **kwargs):
        should_fail = table.path.endswith(table_name)
        if committed or not should_fail:
            original_commit(table, *args, **kwargs)
        if should_fail:
            raise OSError("the connection was lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection was lost"
    ):
        patch.setattr(Table, "commit", failing_commit)
        with start() as service:
            service.drain()


def test_history_deduplicates_redelivered_records_across_crashes(
    spark, tmp_path, awkward_dir, monkeypatch
):
    source = LandingDirectory(spark, tmp_path, "topic_records")
    consumer = HistoryConsumer(spark, tmp_path)

    def start():
        return consumer.start(read_topic(spark, source.path, streaming=True))

    for data, table_name in zip(
        split_into_three_batches("topic_records"), ["history", "bad_records", "ledger"]
    ):
        source.deliver(data)
        crash_at_commit(monkeypatch, start, table_name)
        with start() as service:
            service.drain()
    expected = run_sql("write_history_stream", awkward_dir)
    assert_tables_equal(
        consumer.history.read().select(*expected.column_names), expected
    )
    assert (
        consumer.bad_records.read().count()
        == run_sql("read_ticks", awkward_dir).num_rows - expected.num_rows
    )


@pytest.mark.parametrize(("offsets", "copies"), [((0, 1, 2, 3), 1), ((None,) * 4, 4)])
def test_history_reads_each_batch_once_with_or_without_offsets(
    spark, tmp_path, offsets, copies
):
    source = LandingDirectory(spark, tmp_path, "topic_records")
    consumer = HistoryConsumer(spark, tmp_path)
    records = [
        make_record(0, offset, tick("A", second, 1.0))
        for second, offset in enumerate(offsets)
    ]
    for _ in range(2):
        source.deliver(records * 2)
        assert run_and_count_input_rows(lambda: consumer.start(source.stream)) == [8]
    assert consumer.history.read().count() == 4 * copies


def test_history_keeps_malformed_records_and_duplicates_without_offsets(
    spark, tmp_path
):
    source = LandingDirectory(spark, tmp_path, "topic_records")
    consumer = HistoryConsumer(spark, tmp_path)
    # The truncated JSON value is synthetic test data.
    without_offsets = [
        make_record(None, None, value)
        for value in (tick(None, 0, None), b'{"symbol":', b"", None)
    ]
    with_offset = make_record(0, 7, tick("A", 1, 2.0))
    source.feed(
        lambda: consumer.start(source.stream),
        [],
        without_offsets * 2,
        [with_offset] * 2,
        without_offsets,
    )
    assert rows(consumer.history.read(), "symbol", "price") == [(None, None)] * 3 + [
        ("A", 2.0)
    ]
    assert_rows_equal(
        consumer.bad_records.read().select("record_value"),
        [(b'{"symbol":',), (b"",), (None,)] * 3,
    )


def test_late_tick_updates_its_bar_and_duplicate_record_does_not(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickweir.sources.table.APPENDS_BEFORE_FOLDING", 1)
    source = LandingDirectory(spark, tmp_path, "topic_records")
    aggregator = UpdatingBarAggregator(spark, tmp_path)
    first = make_record(0, 63, tick("A", 30, 2.0))
    next_week = make_record(0, 64, tick("A", 604_800, 9.0), 604_800)
    late_records = [
        make_record(0, offset, tick("A", 10, 3.0), 604_801) for offset in (65, 66)
    ]
    source.feed(
        lambda: aggregator.start(source.stream),
        [first, next_week],
        [first, *late_records],
    )
    assert_rows_equal(
        aggregator.read(),
        [
            ("A", at(0), 3.0, 3.0, 2.0, 2.0, 3.0, 3),
            ("A", at(604_800), 9.0, 9.0, 9.0, 9.0, 1.0, 1),
        ],
    )


def test_updating_one_bar_in_a_full_day_writes_one_row(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "topic_records")
    aggregator = UpdatingBarAggregator(spark, tmp_path)
    full_day_records = [
        make_record(0, minute, tick("A", 60 * minute, 1.0)) for minute in range(1440)
    ]
    source.feed(lambda: aggregator.start(source.stream), full_day_records)
    parts_before = set(aggregator.table.parts())
    source.feed(
        lambda: aggregator.start(source.stream),
        [make_record(0, 5000, tick("A", 630, 2.0))],
    )
    assert (
        aggregator.table.read_parts(
            set(aggregator.table.parts()) - parts_before
        ).count()
        == 1
    )
    assert_rows_equal(
        aggregator.read().filter("ticks > 1"),
        [("A", at(600), 1.0, 2.0, 1.0, 2.0, 2.0, 2)],
    )


def test_closed_bars_and_late_ticks_account_for_every_tick(
    spark, tmp_path, awkward_dir, monkeypatch
):
    source = LandingDirectory(spark, tmp_path, "tick_history")
    aggregator = ClosedBarAggregator(spark, tmp_path)
    first, second, third = split_into_three_batches("tick_history")
    source.deliver(first)
    crash_at_commit(monkeypatch, lambda: aggregator.start(source.stream), "open_bars")
    aggregator.clock.finish()
    source.feed(lambda: aggregator.start(source.stream), second, third)
    bars = rows(aggregator.bars.read(), "symbol", "bar_start", "ticks")
    assert len({bar[:2] for bar in bars}) == len(bars)
    aggregated_count = sum(bar[2] for bar in bars)
    late_count = aggregator.late_ticks.read().count()
    assert (
        aggregated_count
        and aggregated_count + late_count
        == run_sql("traded_ticks", awkward_dir).num_rows
    )


def test_bars_close_by_arrival_time_and_late_ticks_are_stored_separately(
    spark, tmp_path
):
    source = LandingDirectory(spark, tmp_path, "tick_history")
    aggregator = ClosedBarAggregator(spark, tmp_path)
    future_tick = tick("B", 9000, 7.0, delay=-8990)
    late_tick = tick("A", 20, 5.0, delay=100)
    source.feed(
        lambda: aggregator.start(source.stream), [tick("A", 5, 1.0), future_tick]
    )
    assert aggregator.bars.read().isEmpty()
    source.feed(
        lambda: aggregator.start(source.stream),
        [tick("A", 10, 2.0, delay=109.999999), late_tick],
    )
    assert_rows_equal(
        aggregator.bars.read(), [("A", at(0), 1.0, 2.0, 1.0, 2.0, 2.0, 2)]
    )
    assert_rows_equal(aggregator.late_ticks.read(), [late_tick])


def test_sessions_are_independent_of_arrival_order(spark, tmp_path, awkward_dir):
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    sessionizer = FeedSessionizer(spark, tmp_path)
    source.feed(
        lambda: sessionizer.start(source.stream),
        *split_into_three_batches("feed_frames"),
    )
    assert_tables_equal(
        sessionizer.sessions.read(), run_sql("feed_sessions_stream", awkward_dir)
    )


def test_watchdog_alerts_are_independent_of_arrival_order(
    spark, tmp_path, awkward_dir, monkeypatch
):
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    watchdog = Watchdog(spark, tmp_path)

    def start():
        return watchdog.start(source.stream.filter(F.col("received_at") <= AS_OF))

    source.feed(start, *split_into_three_batches("feed_frames"))
    watchdog.clock.advance(AS_OF)
    crash_at_commit(monkeypatch, start, "alerts", committed=True)
    source.feed(start, [])
    assert_tables_equal(watchdog.alerts.read(), run_sql("stall_alerts", awkward_dir))


def read_watchdog_state(spark, base_dir):
    return (
        spark.read.format("statestore")
        .load(f"{base_dir}/checkpoints/watchdog")
        .select("value.groupState.*")
    )


def test_replayed_watchdog_alerts_before_and_after_restart(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        replay, "ROWS_PER_CORE", 120 / spark.sparkContext.defaultParallelism
    )
    frames = load(spark, awkward_dir, "feed_frames").filter(
        F.col("received_at") <= AS_OF
    )
    replayer = replay.Replay(f"{tmp_path}/replay", frames=(frames, "received_at"))
    watchdog = Watchdog(spark, tmp_path)
    alert_counts = []

    def start():
        alert_counts.append(watchdog.alerts.read().count())
        if alert_counts[-1]:
            assert (
                read_watchdog_state(spark, tmp_path)
                .filter("size(waiting) > 1")
                .isEmpty()
            )
        return watchdog.start(replayer.stream("frames"))

    replayer.play(start, watchdog.clock, AS_OF)
    expected = run_sql("stall_alerts", awkward_dir)
    assert (
        replayer.deliveries > 2
        and alert_counts[0] == 0
        and expected.num_rows / 4 < alert_counts[1] < expected.num_rows
    )
    assert_tables_equal(watchdog.alerts.read(), expected)


def test_watchdog_keeps_one_state_entry_per_gap_until_clock_advances(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    watchdog = Watchdog(spark, tmp_path)
    heartbeats = [
        (minute, 1, make_trade_frame(), at(60 * minute))
        for minute in range(1440)
        if minute != 700
    ]
    pings = [
        (-minute, 1, '{"type":"ping"}', at(60 * minute + 1))
        for minute in range(1, 1440)
    ]
    source.feed(
        lambda: watchdog.start(source.stream), heartbeats[::2] + pings, heartbeats[1::2]
    )
    assert rows(read_watchdog_state(spark, tmp_path).select(F.size("waiting"))) == [
        (2,)
    ]


def test_price_consumer_writes_only_changed_symbols(spark, tmp_path, monkeypatch):
    source = LandingDirectory(spark, tmp_path, "topic_records")
    consumer = PriceConsumer(spark, tmp_path)
    initial_records = [make_record(0, i, tick(f"S{i}", 10, 1.0)) for i in range(50)]
    newer_record = make_record(0, 50, tick("S1", 20, 2.0))
    late_record = make_record(0, 51, tick("S2", 5, 9.0, delay=99))
    source.feed(lambda: consumer.start(source.stream), initial_records)
    source.deliver([newer_record, late_record, initial_records[3]])
    for committed in (False, True):
        crash_at_commit(
            monkeypatch, lambda: consumer.start(source.stream), "prices", committed
        )
    source.feed(lambda: consumer.start(source.stream), [newer_record, late_record])
    assert (
        Table.open(spark, consumer.prices.path).read().count() == 51
        and len(consumer.prices.parts()) == 2
    )
    assert rows(consumer.prices.read(), "symbol", "price") == sorted(
        (f"S{n}", 1.0 + (n == 1)) for n in range(50)
    )


def test_price_append_cost_does_not_grow_with_batch_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickweir.sources.stores.APPENDS_BEFORE_FOLDING", 4)
    prices = PriceConsumer(spark, tmp_path).prices
    listed_by_batch = {}
    original_names = Folder.names
    prices.upsert(
        spark.createDataFrame(
            [tick(f"S{i}", 0, 0.0) for i in range(50)], TABLES["tick_history"]
        )
    )
    for batch_id in (8, 9, 10, 11, 998, 999, 1000):
        update_df = spark.createDataFrame(
            [tick("S1", batch_id, 1.0 * batch_id)], TABLES["tick_history"]
        ).coalesce(1)
        parts_before, listed_names = set(prices.parts()), listed_by_batch.setdefault(
            batch_id, []
        )
        with monkeypatch.context() as patch:
            patch.setattr(
                Folder,
                "names",
                lambda *args: listed_names.extend(original_names(*args))
                or original_names(*args),
            )
            prices.append(update_df, Batch("writer", batch_id))
        if batch_id in (10, 1000):
            assert prices.read_parts(set(prices.parts()) - parts_before).count() == 1
    assert (
        len(listed_by_batch[1000]) == len(listed_by_batch[10])
        and len(prices.parts()) == 2
    )
    assert rows(prices.read().selectExpr("count(*)", "sum(price)")) == [(50, 1000.0)]


def test_out_of_order_heartbeats_raise_no_false_alerts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(STATE_PARTITIONS_SETTING, 3)
    source = LandingDirectory(session, tmp_path, "feed_frames")
    watchdog = Watchdog(session, tmp_path)
    first, *middle, last = [(i, 1, make_trade_frame(), at(30 * i)) for i in range(61)]
    source.feed(lambda: watchdog.start(source.stream), [first, last], middle)
    watchdog.clock.advance(at(1861))
    source.feed(lambda: watchdog.start(source.stream), [])
    assert_rows_equal(watchdog.alerts.read(), [(1, at(1800), at(1860))])
    assert len(list(tmp_path.glob("checkpoints/watchdog/state/0/[0-9]*"))) == 3


def test_producer_reads_each_frame_once_and_writes_no_duplicates_after_crash(
    spark, tmp_path, monkeypatch
):
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    producer = Producer(spark, tmp_path)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def start():
        return producer.start(source.stream.mapInArrow(count_rows, source.schema))

    # The second frame is intentionally truncated.
    frames = [
        (1, 1, make_trade_frame({"s": "A", "p": 1, "v": 1, "t": 1}), at(0)),
        (2, 1, '{"type":', at(0)),
    ]
    source.feed(start, frames)
    assert rows_read.value == 2
    source.deliver(frames * 2)
    crash_at_commit(monkeypatch, start, "producer_counts")
    with start() as service:
        service.drain()
    assert producer.published().count() == producer.lost_frames.read().count() == 3
    assert rows(producer.batches(), "batch_no", "records", "rejects") == [
        (0, 1, 1),
        (1, 2, 2),
    ]


def test_producer_counts_match_topic_and_quarantine_across_crashes(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tickweir.sources.table.APPENDS_BEFORE_FOLDING", 1)
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    producer = Producer(spark, tmp_path, now=AS_OF)
    crash_points = [
        ("lost_frames", False),
        ("producer_counts", False),
        ("producer_counts", True),
    ]
    for data, crash_point in zip(split_into_three_batches("feed_frames"), crash_points):
        source.deliver(data)
        crash_at_commit(
            monkeypatch, lambda: producer.start(source.stream), *crash_point
        )
        with producer.start(source.stream) as service:
            service.drain()
    assert_tables_equal(
        producer.health(), run_sql("producer_health_stream", awkward_dir)
    )
    totals = producer.health().selectExpr(
        "sum(sent_records)", "sum(lost_elements + lost_frames)"
    )
    assert rows(totals) == [
        (producer.published().count(), producer.lost_frames.read().count())
    ]
    assert rows(producer.batches(), "batch_no") == [(0,), (1,), (2,)]
    assert rows(producer.batches().selectExpr("sum(records)", "sum(rejects)")) == rows(
        totals
    )
    value_bytes = producer.published().selectExpr("sum(octet_length(record_value))")
    assert rows(producer.batches().selectExpr("sum(value_bytes)")) == rows(value_bytes)


def test_producer_report_aggregates_counts_without_rescanning_frames(
    spark, tmp_path, monkeypatch
):
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    producer = Producer(spark, tmp_path, symbols=["A"])
    original_prepare = producer.counts.prepare
    scan_row_counts = []

    def spy_prepare(counts_df):
        counts_df.collect()
        scan_row_counts.extend(
            count
            for plan_node, count in get_output_row_counts(counts_df)
            if "Scan" in plan_node
        )
        return original_prepare(counts_df)

    monkeypatch.setattr(producer.counts, "prepare", spy_prepare)
    frames = [
        (second, 1, make_trade_frame({"s": "A", "p": 1, "v": 1, "t": 1}), at(second))
        for second in range(120)
    ]
    source.feed(lambda: producer.start(source.stream), frames)
    assert scan_row_counts == [2, 2]
    assert rows(producer.health(), "minute_start", "sent_records") == [
        (at(0), 60),
        (at(60), 60),
    ]


def test_producer_counts_empty_batches_and_malformed_and_duplicate_frames(
    spark, tmp_path
):
    symbols = spark.createDataFrame([("A",), ("A",), (None,)], TABLES["subscriptions"])
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    producer = Producer(spark, tmp_path, symbols=symbols, now=at(60))
    trade_frame = make_trade_frame(
        *({"s": symbol, "p": 1, "v": 1, "t": 1} for symbol in ("A", "B", None)), None
    )
    source.feed(
        lambda: producer.start(source.stream),
        [],
        [(1, None, trade_frame, None), (2, 7, None, at(0))] * 2,
    )
    assert_rows_equal(
        producer.health(), [(None, at(60), 2, 2, 2, 0), (7, at(0), 2, 0, 0, 2)]
    )
    assert rows(producer.batches(), "batch_no", "records", "rejects") == [
        (0, 0, 0),
        (1, 2, 4),
    ]


def test_retried_batch_keeps_arrival_time_and_counts_only_subscribed_symbols(
    spark, tmp_path, monkeypatch
):
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    producer = Producer(spark, tmp_path, symbols=["A"])
    source.deliver(
        [
            (
                1,
                7,
                make_trade_frame(
                    *({"s": symbol, "p": 1, "v": 1, "t": 1} for symbol in "AB"), None
                ),
                None,
            )
        ]
    )
    crash_at_commit(monkeypatch, lambda: producer.start(source.stream), "lost_frames")
    source.feed(lambda: producer.start(source.stream), [])
    assert rows(producer.published(), "sent_at") == rows(
        producer.lost_frames.read(), "received_at"
    )
    assert rows(producer.health().drop("minute_start")) == [(7, 1, 1, 1, 0)]


def test_application_alerts_on_stalled_feed_across_restart(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    app = Application(Producer(spark, tmp_path), timedelta(seconds=3))
    source.feed(
        lambda: app.start(source.stream),
        [(1, 7, make_trade_frame({"s": "A", "p": 1, "v": 1, "t": 1}), None)],
    )
    stopped_at = wall_clock()
    with app.start(source.stream) as service:
        service.run_for(app.watchdog.gap)
    alerts = rows(app.watchdog.alerts.read())
    assert len({alert[:2] for alert in alerts}) == 1 and len(set(alerts)) == len(alerts)
    assert alerts[-1][0] == 7 and alerts[-1][1] < stopped_at < alerts[-1][2]
    assert (
        app.history_consumer.history.read().count()
        == app.price_consumer.prices.read().count()
        == 1
    )


def test_each_application_query_reads_its_input_once(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    app = Application(Producer(spark, tmp_path))
    source.deliver(
        [
            (
                1,
                7,
                make_trade_frame(
                    *({"s": symbol, "p": 1, "v": 1, "t": 1} for symbol in "ABC")
                ),
                at(0),
            )
        ]
    )
    assert run_and_count_input_rows(lambda: app.start_recorded(source.stream)) == [
        1,
        3,
        3,
        1,
    ]


def test_replay_restarts_once_and_splits_input_into_even_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        replay, "ROWS_PER_CORE", 201 / spark.sparkContext.defaultParallelism
    )
    times = spark.range(1000).selectExpr(
        "timestamp_seconds(if(id = 0, -1e9, id)) AS at"
    )
    replayer = replay.Replay(f"{tmp_path}/replay", times=(times, "at"))
    start_indices = []
    batch_sizes = []

    def start():
        start_indices.append(len(batch_sizes))
        return foreach_batch(
            replayer.stream("times"),
            lambda df, _: batch_sizes.append(df.count()),
            tmp_path / "checkpoint",
        )

    replayer.play(start)
    assert (
        start_indices == [0, 2]
        and sum(batch_sizes) == 1000
        and batch_sizes == pytest.approx([200] * 5, abs=10)
    )


def test_live_watchdog_alerts_only_on_stalled_feeds(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "feed_frames")
    watchdog = Watchdog(spark, tmp_path, timedelta(seconds=10))
    deadline = time.monotonic() + 120

    def send_heartbeat_and_check_done():
        source.deliver(
            [(0, 1, make_trade_frame(), None), (0, 2, '{"type":"ping"}', None)]
        )
        time.sleep(0.5)
        return time.monotonic() > deadline or {(2,), (3,)} <= set(
            rows(watchdog.alerts.read(), "feed_id")
        )

    with watchdog.start_live(source.stream, expected_feeds=[3]) as service:
        service.run_until(send_heartbeat_and_check_done)
    assert set(rows(watchdog.alerts.read(), "feed_id")) == {(2,), (3,)}


def test_live_watchdog_rearms_for_every_feed(spark, awkward_dir):
    gap = timedelta(seconds=1)
    alerts = rows(live_stall_alerts(spark, awkward_dir, gap, silences=2))
    elapsed_gaps = {
        (feed_id, (fired_at - last_seen) / gap)
        for feed_id, last_seen, fired_at in alerts
    }
    assert elapsed_gaps >= {
        (feed_id, gap_count) for feed_id in range(1, 7) for gap_count in (1, 2)
    }


def test_price_move_alerts_are_not_duplicated_after_crash(spark, tmp_path, monkeypatch):
    source = LandingDirectory(spark, tmp_path, "tick_history")
    alerter = PriceMoveAlerter(spark, tmp_path)
    source.deliver([tick("A", 0, 100.0), tick("A", 1, 102.0), tick("A", 2, 102.9)])
    crash_at_commit(monkeypatch, lambda: alerter.start(source.stream), "anchors")
    source.feed(
        lambda: alerter.start(source.stream),
        [tick("A", 3, 103.1), tick("B", 3, 1.0), tick("B", 4, None)],
    )
    assert_rows_equal(
        alerter.alerts.read(),
        [("A", 1, at(1), 102.0, 100.0), ("A", 2, at(3), 103.1, 102.0)],
    )


def test_lookup_results_are_independent_of_arrival_order(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tickweir.sources.table.APPENDS_BEFORE_FOLDING", 2)
    lookups = LandingDirectory(spark, tmp_path, "price_lookups")
    ticks = LandingDirectory(spark, tmp_path, "tick_history")
    matcher = NextPriceLookup(spark, tmp_path, period=DAY)
    for request_batch, tick_batch in zip(
        split_into_three_batches("price_lookups"),
        split_into_three_batches("tick_history"),
    ):
        lookups.deliver(request_batch)
        ticks.feed(lambda: matcher.start(lookups.stream, ticks.stream), tick_batch)
    assert_tables_equal(matcher.read(), run_sql("next_tick_stream", awkward_dir))


def test_tick_updates_only_immediately_preceding_requests(spark, tmp_path):
    lookups = LandingDirectory(spark, tmp_path, "price_lookups")
    ticks = LandingDirectory(spark, tmp_path, "tick_history")
    matcher = NextPriceLookup(spark, tmp_path, period=DAY)
    lookups.deliver([(minute, None, "A", at(60 * minute)) for minute in range(1440)])
    ticks.feed(
        lambda: matcher.start(lookups.stream, ticks.stream),
        [],
        [tick("A", -(10**6), 1.0), tick("A", 630, 2.0)],
    )
    assert matcher.answers.read().count() == 1440 + 1
    assert rows(matcher.read().dropna(), "lookup_id", "price") == [(10, 2.0)]


def test_lookup_reads_input_once_and_rereads_only_earlier_batches(
    spark, tmp_path, monkeypatch
):
    lookups = LandingDirectory(spark, tmp_path, "price_lookups")
    ticks = LandingDirectory(spark, tmp_path, "tick_history")
    matcher = NextPriceLookup(spark, tmp_path)
    input_file_counts = []

    def spy_next_price(requests, arrivals, max_wait):
        input_file_counts.append(len(arrivals.inputFiles()))
        return next_price(requests, arrivals, max_wait)

    monkeypatch.setattr("tickweir.streaming.lookups.next_price", spy_next_price)
    for i, second in enumerate((30, 40)):
        lookups.deliver([(i, None, "A", at(i))])
        ticks.deliver([tick("A", second, 1.0 + i), tick("B", second, 9.0)])
        assert run_and_count_input_rows(
            lambda: matcher.start(lookups.stream, ticks.stream)
        ) == [3]
    assert input_file_counts == [0, 1]
    assert rows(matcher.read(), "lookup_id", "price") == [(0, 1.0), (1, 1.0)]


def test_lookup_handles_nulls_and_duplicates_in_retried_batch(
    spark, tmp_path, monkeypatch
):
    lookups = LandingDirectory(spark, tmp_path, "price_lookups")
    ticks = LandingDirectory(spark, tmp_path, "tick_history")
    matcher = NextPriceLookup(spark, tmp_path)

    def start():
        return matcher.start(lookups.stream, ticks.stream)

    ticks.feed(start, [])
    assert matcher.read().isEmpty()
    requests = [
        (1, None, "A", at(0)),
        (1, None, "A", at(10)),
        (2, None, None, at(0)),
        (3, None, "A", None),
    ]
    null_timestamp_tick = (*tick("A", 1, 7.0)[:-1], None)
    lookups.deliver(requests * 2)
    ticks.deliver(
        [
            tick("A", 10, 2.0),
            tick("A", 5, None),
            tick(None, 5, 3.0),
            null_timestamp_tick,
        ]
        * 2
    )
    crash_at_commit(monkeypatch, start, "answers")
    ticks.feed(start, [])
    unmatched = [(1, "A", at(10), None, None, None), (2, None, at(0), None, None, None)]
    assert_rows_equal(
        matcher.read(), [(1, "A", at(0), 2.0, at(10), 10_000_000), *unmatched]
    )
    assert rows(matcher.arrivals.read(), "price") == [
        (None,),
        (None,),
        (2.0,),
        (2.0,),
        (7.0,),
        (7.0,),
    ]


def test_late_samples_update_throughput_series(spark, tmp_path, awkward_dir):
    source = LandingDirectory(spark, tmp_path, "metric_samples")
    dashboard = Dashboard(spark, tmp_path)
    late_samples = [
        row
        for row in SHUFFLED_TABLES["metric_samples"]
        if at(14_000) < row[2] < at(14_400)
    ]
    other_samples = [
        row
        for row in SHUFFLED_TABLES["metric_samples"]
        if not at(14_000) < row[2] < at(14_400)
    ]
    source.feed(
        lambda: dashboard.follow_samples(source.stream),
        other_samples[::2],
        other_samples[1::2],
        late_samples,
    )
    assert_tables_equal(
        dashboard.line.read(), run_sql("throughput_series_stream", awkward_dir)
    )


def test_panels_from_scrapes_match_batch_queries_and_old_samples_expire(
    spark, tmp_path, awkward_dir
):
    source = LandingDirectory(spark, tmp_path, "scrapes")
    dashboard = Dashboard(spark, tmp_path)
    targets = load(spark, awkward_dir, "scrape_targets")
    scrapes = SHUFFLED_TABLES["scrapes"]

    def make_start_fn(now):
        return lambda: dashboard.follow_scrapes(
            source.stream, targets, timedelta(seconds=1), clock=lambda: now
        )

    source.feed(make_start_fn(AS_OF), scrapes[::2], scrapes[1::2])
    samples = read_samples(spark, table_path(awkward_dir, "scrapes"), targets)
    panels = dashboard.panels(AS_OF)
    assert_tables_equal(
        panels.filter("panel = 'line'").drop("panel"),
        throughput.throughput_series(samples, AS_OF),
    )
    assert_tables_equal(
        panels.filter("panel = 'current'").drop("panel"),
        throughput.current_throughput(samples, AS_OF),
    )
    assert dashboard.samples.read().count() == samples.count()

    deadline = time.monotonic() + 60
    with make_start_fn(AS_OF + DAY)() as idle_service:
        idle_service.run_until(
            lambda: not dashboard.samples.parts() or time.monotonic() > deadline
        )
    assert dashboard.samples.read().isEmpty()
    source.feed(make_start_fn(AS_OF + DAY), [(999, 1, AS_OF + DAY, "up 1")])
    assert rows(dashboard.samples.read(), "metric") == [("up",)]


def test_dashboard_archives_expired_samples(spark, tmp_path, awkward_dir):
    source = LandingDirectory(spark, tmp_path, "scrapes")
    dashboard = Dashboard(spark, tmp_path)
    archive = SampleArchive(spark, tmp_path / "archive")
    targets = load(spark, awkward_dir, "scrape_targets")
    samples = [("up", {}, at(hour * awkward.HOUR), 1.0) for hour in range(4)]
    dashboard.samples.append(spark.createDataFrame(samples, TABLES["metric_samples"]))
    with dashboard.follow_scrapes(
        source.stream, targets, clock=lambda: at(15 * awkward.HOUR), archive=archive
    ) as idle_service:
        idle_service.drain()
    assert rows(archive.read(), "period_start") + rows(
        dashboard.samples.read(), "ts"
    ) == [row[2:3] for row in samples]
    assert dashboard.samples.read().count() == 2


def test_readers_and_latest_price_support_streaming(spark, tmp_path, awkward_dir):
    records = LandingDirectory(spark, tmp_path, "topic_records")
    scrapes = LandingDirectory(spark, tmp_path, "scrapes")
    records.deliver(SHUFFLED_TABLES["topic_records"])
    scrapes.deliver(SHUFFLED_TABLES["scrapes"])
    samples = read_samples(
        spark, scrapes.path, load(spark, awkward_dir, "scrape_targets"), streaming=True
    )
    streams = {
        "latest_price_stream": (
            latest_price(read_ticks(spark, records.path, streaming=True)),
            "complete",
        ),
        "read_samples": (serialize_labels(samples), "append"),
    }
    for name, (stream, output_mode) in streams.items():
        writer = stream.writeStream.option(
            "checkpointLocation", str(tmp_path / name)
        ).trigger(availableNow=True)
        writer.start(
            format="memory", outputMode=output_mode, queryName=name
        ).awaitTermination()
        expected = run_sql(name, awkward_dir)
        assert_tables_equal(spark.table(name).select(*expected.column_names), expected)


def test_failed_service_start_leaves_no_active_queries(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "subscriptions")
    with pytest.raises(ZeroDivisionError):
        Service.of(
            lambda: foreach_batch(source.stream, print, tmp_path / "checkpoint"),
            lambda: 1 / 0,
        )
    assert not spark.streams.active


def test_stop_waits_for_in_flight_batch(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "subscriptions")
    write_started = threading.Event()
    batch_sizes = []

    def slow_write(df, batch):
        write_started.set()
        time.sleep(1)
        batch_sizes.append(df.count())

    def start():
        return foreach_batch(source.stream, slow_write, tmp_path / "checkpoint")

    source.deliver([("A",)])
    with start():
        assert write_started.wait(60)
    source.feed(start, [("B",), ("C",)])
    assert batch_sizes == [1, 2]
