"""Test recurrences, graph searches and approximations against single-machine reference implementations."""

import bisect
import math
import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest

from tests import awkward
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    get_data_dir,
    rows,
    run_sql,
    tick,
)
from tickweir import schemas
from tickweir.operators import (
    alerts,
    correlation,
    graph,
    hosts,
    markets,
    prices,
    quality,
)
from tickweir.plans.market import jobs


def group_by_symbol(ticks, *sort_columns):
    """Group ticks with a positive, finite price by symbol, as sorted rows of the given columns plus the price."""
    grouped = defaultdict(list)
    for symbol, *values in rows(ticks, "symbol", *sort_columns, "price"):
        if symbol is not None and values[-1] is not None and 0 < values[-1] < math.inf:
            grouped[symbol].append(values)
    return grouped


def compute_reference_alerts(ticks):
    for symbol, arrivals in group_by_symbol(ticks, "received_at", "trade_ts").items():
        anchor_price, alert_no = arrivals[0][-1], 0
        for received_at, _, price in arrivals:
            if abs(math.log(price / anchor_price)) >= 0.01:
                alert_no += 1
                yield symbol, alert_no, received_at, price, anchor_price
                anchor_price = price


@pytest.mark.parametrize("lengths", [(12, 26), (2, 500)])
def test_moving_averages(awkward_ticks, spark, lengths):
    minutely_ticks = [
        tick("FULL", minute * 60, 5.0 + minute % 7) for minute in range(600)
    ]
    ticks = awkward_ticks.union(spark.createDataFrame(minutely_ticks, schemas.TICKS))
    expected = []
    for symbol, trades in group_by_symbol(ticks, "trade_ts", "received_at").items():
        closes = {
            time.replace(second=0, microsecond=0): price for time, _, price in trades
        }
        averages = [
            list(
                accumulate(
                    closes.values(), lambda ema, x: ema + (x - ema) * 2 / (k + 1)
                )
            )
            for k in lengths
        ]
        expected += [(symbol, *row) for row in zip(closes, closes.values(), *averages)]
    assert_rows_equal(prices.exponential_moving_averages(ticks, lengths), expected)


def test_streaming_alerts_match_single_pass_reference(
    spark, awkward_dir, awkward_ticks, fine_slices
):
    assert_rows_equal(
        jobs.price_move_alerts_stream(spark, awkward_dir),
        compute_reference_alerts(awkward_ticks),
    )


@pytest.mark.parametrize("length", [5_000, 60_000], ids=["one slice", "many slices"])
def test_alerts_on_long_low_volatility_random_walk(spark, tmp_path, length):
    rng = random.Random(1)
    log_prices = accumulate(rng.gauss(0, 0.0004) for _ in range(length))
    awkward.write_parquet_file(
        tmp_path / "walk",
        schemas.TICKS,
        [tick("A", n, math.exp(x)) for n, x in enumerate(log_prices)],
    )
    ticks = spark.read.parquet(str(tmp_path / "walk"))
    assert_rows_equal(
        alerts.detect_price_moves(ticks).filter("alert_no > 0"),
        compute_reference_alerts(ticks),
    )


def test_downsampling_bounds_price_error_and_point_count(awkward_ticks):
    downsampled = group_by_symbol(prices.downsample(awkward_ticks), "trade_ts")
    for symbol, trades in group_by_symbol(
        awkward_ticks, "trade_ts", "received_at"
    ).items():
        points, sampled_points = {time: price for time, _, price in trades}, dict(
            downsampled[symbol]
        )
        assert (
            sampled_points.items() <= points.items()
            and {min(points), max(points)} <= sampled_points.keys()
        )
        last_sampled_price = None
        for time, price in points.items():
            last_sampled_price = sampled_points.get(time, last_sampled_price)
            assert abs(price / last_sampled_price - 1) <= 0.005
        bands = [math.floor(math.log(price) / 0.004) for price in points.values()]
        hours = {time.timestamp() // 3600 for time in points}
        assert len(downsampled[symbol]) <= 1 + len(hours) + sum(
            a != b for a, b in pairwise(bands)
        )


def test_cross_rates_use_shortest_path_in_either_direction(spark):
    quotes = {
        "X:AD": 10.0,
        "X:AD2": 11.0,
        "Y:AD": 12.0,
        "X:BA": 3.0,
        "X:BC": 6.0,
        "X:EF": 1.0,
        "X:IDLE": math.nan,
    }
    ticks = [tick(symbol, 5, price) for symbol, price in quotes.items()] + [
        tick("X:AD", 0, 99.0, delay=9)
    ]
    instruments = spark.createDataFrame(awkward.INSTRUMENT_ROWS, schemas.INSTRUMENTS)
    reachable = [
        ("DOLQ", 0, None, 1.0),
        ("A", 1, "X:AD", 10.0),
        ("B", 2, "X:BA", 30.0),
        ("C", 3, "X:BC", 5.0),
    ]
    rates = markets.cross_rates(
        spark.createDataFrame(ticks, schemas.TICKS), instruments, "DOLQ"
    )
    assert_rows_equal(rates, reachable + [(asset, None, None, None) for asset in "EFG"])


def test_connected_components_of_long_chains(spark):
    rng = random.Random(2)
    chains = [rng.sample(range(start, 240, 3), 80) for start in range(3)]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (500, 500),
        (0, 3),
        (3, 0),
    ]
    components = graph.connected_components(
        spark.createDataFrame(edges, "a INT, b INT")
    )
    assert_rows_equal(components, [(node, node % 3) for node in range(3, 240)])


def test_correlated_groups(spark, awkward_dir, awkward_ticks):
    groups = {symbol: {symbol} for symbol in group_by_symbol(awkward_ticks)}
    for a, b, _, coefficient in rows(run_sql("return_correlation", awkward_dir)):
        if coefficient is not None and coefficient >= 0.7:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    assert max(map(len, groups.values())) > 1
    expected = [(symbol, min(group), len(group)) for symbol, group in groups.items()]
    assert_rows_equal(jobs.correlated_symbol_groups(spark, awkward_dir), expected)


def test_correlations_do_not_depend_on_tile_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(correlation, "_BAND_SYMBOLS", 2)
    assert_tables_equal(
        jobs.return_correlation(spark, awkward_dir),
        run_sql("return_correlation", awkward_dir),
    )


def test_constant_returns_have_null_correlation(spark):
    price_fns = {
        "doubling": lambda hour: 2.0**hour,
        "flat": lambda hour: 5.0,
        "lively": lambda hour: 5.0 + hour % 3,
    }
    ticks = [
        tick(symbol, hour * 3600, price_fn(hour))
        for symbol, price_fn in price_fns.items()
        for hour in range(30)
    ]
    actual = correlation.return_correlations(
        spark.createDataFrame(ticks, schemas.TICKS)
    )
    assert rows(actual, "shared_hours", "correlation") == [(29, None)] * 3


def test_approx_delay_percentiles_are_within_rank_error(spark, awkward_ticks):
    ticks = awkward_ticks.union(
        spark.read.parquet(f"{get_data_dir('sf0.01')}/tick_history.parquet")
    )
    delays_by_hour = defaultdict(list)
    for trade_ts, received_at in rows(ticks, "trade_ts", "received_at"):
        for hour in (None, received_at.replace(minute=0, second=0, microsecond=0)):
            bisect.insort(
                delays_by_hour[hour], (received_at - trade_ts) // (at(1e-6) - at(0))
            )
    estimates = rows(quality.approx_delay_percentiles(ticks))
    assert len(estimates) == 3 * len(delays_by_hour)
    for hour, pct, count, delay in estimates:
        lower_rank = bisect.bisect_left(delays_by_hour[hour], delay)
        upper_rank = bisect.bisect_right(delays_by_hour[hour], delay)
        assert count == len(delays_by_hour[hour]) and lower_rank < upper_rank
        assert (
            lower_rank <= (pct / 100 + 0.002) * count
            and upper_rank >= (pct / 100 - 0.002) * count
        )


def test_series_cardinality_estimates_are_within_tolerance(spark):
    labels = "if(id % 2 = 0, map('a', string(id % 20001), 'b', ''), map('b', '', 'a', string(id % 20001))) AS labels"
    many_series = spark.range(60_000).selectExpr(
        "'many' AS metric", labels, "timestamp_seconds(id DIV 50000 * 7200) AS ts"
    )
    single_series = spark.range(3).selectExpr("'one'", "map()", "timestamp_seconds(0)")
    actual = rows(
        hosts.series_cardinality(many_series.union(single_series)),
        "metric",
        "samples",
        "series_estimate",
    )
    expected = [
        ("many", 10_000, 10_000),
        ("many", 50_000, 20_001),
        ("many", 60_000, 20_001),
        *[("one", 3, 1)] * 2,
    ]
    assert actual == [
        (metric, count, pytest.approx(distinct, rel=0.05))
        for metric, count, distinct in expected
    ]
