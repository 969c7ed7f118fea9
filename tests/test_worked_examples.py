"""Test jobs on small synthetic inputs against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_rows_equal,
    at,
    make_record,
    rows,
    tick,
    make_trade_frame,
)
from tickweir.plans.catalog import jobs

ALL_JOBS = jobs()
DAY = date(2024, 3, 10)
TOPIC = "price_ticks"
END = 6 * 3600


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: ALL_JOBS[name](
        spark, awkward.write_tables(tmp_path, tables)
    )


def test_offset_samples(run):
    records = [
        make_record(0, 7, None, 60),
        make_record(0, 9, None, 61),
        make_record(0, 8, None, 200),
        make_record(1, 3, None, -(10**6)),
    ]
    samples = run("offset_samples", topic_records=records)
    early_samples = samples.filter(
        F.col("ts").between(at(0), at(240)) & (F.col("partition_id") == 0)
    )
    assert [
        end_offset for _, end_offset in rows(early_samples, "ts", "end_offset")
    ] == [0, 8, 10, 10, 10]
    assert rows(samples.filter("partition_id = 1"), "end_offset") == [(4,)] * 1441


def test_volume_bars(run):
    # Total volume is 100. Cumulative volume before each tick is 0, 1, 2 and 99, giving bars 0, 0, 1 and 49.
    ticks = [
        tick("A", 0, 5.0, 1.0),
        tick("A", 1, 6.0, 1.0),
        tick("A", 2, 7.0, 97.0),
        tick("A", 3, 8.0, 1.0),
    ]
    bars = [(0, at(0), at(1), 5.0, 6.0, 2.0, 2), (1, at(2), at(2), 7.0, 7.0, 97.0, 1)]
    bars += [(49, at(3), at(3), 8.0, 8.0, 1.0, 1)]
    assert_rows_equal(
        run("volume_bars", tick_history=ticks), [("A", DAY, *bar) for bar in bars]
    )


def test_volume_bars_are_exact_for_extreme_volumes(run):
    volumes_by_symbol = {
        "A": [1e20, 9e20],
        "B": [1e308, 1e308, 1e-9],
        "C": [1e-9, 1e-9],
        "D": [2.0**40, 2.0**40 + 0.25],
    }
    ticks = [
        tick(symbol, second, 1.0, volume)
        for symbol, volumes in volumes_by_symbol.items()
        for second, volume in enumerate(volumes)
    ]
    # For B, one extra volume unit out of 2e314 puts the second tick just below the midpoint.
    expected = {"A": [0, 5], "B": [0, 24, 49], "C": [0, 25], "D": [0, 24]}
    actual = rows(run("volume_bars", tick_history=ticks), "symbol", "bar_no")
    assert actual == [
        (symbol, bar) for symbol, bars in expected.items() for bar in bars
    ]


def test_duplicate_high_volume_ticks_are_distributed_across_bars(run, fine_slices):
    actual = rows(
        run("volume_bars", tick_history=[tick("A", 0, 1.0, 1e200)] * 100),
        "bar_no",
        "ticks",
    )
    assert actual == [(bar, 2) for bar in range(50)]


def test_twap(run):
    # The price is 10 from 3000 to 3300, then 20 for 900 seconds (the higher price wins a timestamp tie).
    ticks = [tick("A", 3000, 10.0), tick("A", 3300, 20.0), tick("A", 3300, 15.0)]
    expected = [("A", at(0), 600_000_000, 15.0), ("A", at(3600), 600_000_000, 20.0)]
    assert_rows_equal(run("twap", tick_history=ticks), expected)


def test_order_flow(run):
    trades = [
        (0, 5.0, 1.0),
        (1, 5.0, 2.0),
        (2, 6.0, 4.0),
        (3, 4.0, 8.0),
        (4000, 4.0, 16.0),
        (4001, 9.0, 0.0),
    ]
    actual = run("order_flow", tick_history=[tick("A", *trade) for trade in trades])
    assert_rows_equal(
        actual, [("A", at(0), 4.0, 8.0, 3.0), ("A", at(3600), 0.0, 16.0, 0.0)]
    )


def test_max_drawdown(run):
    # A has two 50% drawdowns, and the earlier one is reported. B has no drawdown.
    ticks = [
        tick("A", second, price)
        for second, price in enumerate([4.0, 8.0, 8.0, 4.0, 16.0, 8.0])
    ]
    actual = run(
        "max_drawdown", tick_history=[*ticks, tick("B", 0, 1.0), tick("B", 1, 2.0)]
    )
    assert_rows_equal(
        actual, [("A", 0.5, 8.0, at(1), 4.0, at(3)), ("B", 0.0, 1.0, at(0), 1.0, at(0))]
    )


def test_price_spikes(run):
    # The median is 101. The log deviation from it is 0.048 for 106 and 0.058 for 107.
    ticks = [
        tick("A", second, price)
        for second, price in enumerate([100.0, 107.0, 100.0, 106.0, 102.0, 100.0])
    ]
    assert_rows_equal(
        run("price_spikes", tick_history=ticks), [("A", at(1), at(1), 107.0, 101.0)]
    )


def test_price_asof(run):
    ticks = [
        tick("A", 10, 1.0, delay=5),
        tick("A", 20, -2.0),
        tick("A", 12, 3.0, delay=18),
        tick("A", 25, None),
    ]
    lookup_keys = [("A", 14), ("A", 15), ("A", 40), ("a", 40), (None, 40)]
    lookups = [
        (lookup_id, "caller", symbol, at(second))
        for lookup_id, (symbol, second) in enumerate(lookup_keys)
    ]
    actual = rows(
        run("price_asof", tick_history=ticks, price_lookups=lookups),
        "lookup_id",
        "price",
        "received_at",
    )
    assert actual == [
        (0, None, None),
        (1, 1.0, at(15)),
        (2, -2.0, at(20)),
        (3, None, None),
        (4, None, None),
    ]


def test_consumer_lag(run):
    records = [make_record(0, 9, None, 10), make_record(0, 19, None, 20)]
    positions = [(0, 5), (3, 10), (4, 10), (None, 15), (25, 20), (2, 30)]
    commits = [("group", TOPIC, 0, offset, at(second)) for offset, second in positions]
    actual = run("consumer_lag", topic_records=records, consumer_commits=commits)
    expected = [
        (at(5), 0, None, None),
        (at(10), 4, 10, 6),
        (at(20), 25, 20, 0),
        (at(30), 2, 20, 18),
    ]
    assert (
        rows(actual, "committed_at", "next_offset", "end_offset", "lag_records")
        == expected
    )


def test_consumer_retention_risk(run):
    # Offset 0 is committed exactly at expiry, 1 a second late and 2 never. Offset 3 has not expired yet.
    records = [
        make_record(0, offset, None, second)
        for offset, second in enumerate([0, 10, END - 900, END - 899])
    ] * 2
    commits = [
        ("group", TOPIC, 0, offset, at(second))
        for offset, second in [(1, 900), (0, 905), (2, 911)]
    ]
    commits += [("group", TOPIC, 1, None, at(0))]
    actual = run(
        "consumer_retention_risk", topic_records=records, consumer_commits=commits
    )
    assert_rows_equal(
        actual, [("group", TOPIC, 0, 3, 2, 1), ("group", TOPIC, 1, 0, 0, None)]
    )


def test_retention_sizing(run):
    # The first three records span exactly 15 minutes. A later window ties at 7 bytes, so the first is reported.
    messages = [(b"1234", 0), (None, 500), (b"123", 900), (b"1234", 900.000001)]
    records = [
        make_record(0, offset, *message) for offset, message in enumerate(messages)
    ]
    assert_rows_equal(
        run("retention_sizing", topic_records=records * 2),
        [(TOPIC, 0, 7, at(900), 3, 7 / 2**28)],
    )


def test_feed_availability(run):
    # The feed is stalled from 3460 to 7300. A ping does not end the stall.
    frames = [
        (frame_id, 1, make_trade_frame(), at(second))
        for frame_id, second in enumerate([3400, 7300, 7360])
    ]
    frames += [(3, 1, '{"type":"ping"}', at(5000)), (4, 2, make_trade_frame(), at(0))]
    hourly_stats = [
        (0, 200, 140, 0.3),
        (3600, 3600, 3600, 0.0),
        (7200, 160, 100, 0.375),
    ]
    expected = [
        (1, at(start), observed * 10**6, downtime * 10**6, availability)
        for start, observed, downtime, availability in hourly_stats
    ]
    assert_rows_equal(run("feed_availability", feed_frames=frames), expected)
