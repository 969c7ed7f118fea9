"""Validate the models against NumPy reference implementations and on held-out data."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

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
from tickweir.defaults import OFFSET_METRIC
from tickweir.models import anomalies, clusters, direction, factors, forecasts, linear
from tickweir.operators import hosts
from tickweir.plans.market.jobs import TEST_FROM
from tickweir.plans.topic.jobs import throughput_forecast
from tickweir.sources.dataset import load


@pytest.mark.parametrize("block", [4, 4096])
def test_throughput_forecast_matches_least_squares_fit(
    spark, awkward_dir, monkeypatch, block
):
    monkeypatch.setattr("tickweir.models.forecasts.PERIODS_PER_BLOCK", block)
    records = rows(run_sql("read_ticks", awkward_dir), "partition_id", "sent_at")
    counts = Counter(
        (partition, int((sent_at - at(0)).total_seconds() // 600))
        for partition, sent_at in records
    )
    partitions, periods = map(set, zip(*counts))
    examples = {
        (partition, period): [
            1,
            counts[partition, period - 1],
            np.mean([counts[partition, period - lag] for lag in range(1, 7)]),
        ]
        for partition in partitions
        for period in range(min(periods) + 6, max(periods) + 1)
    }
    train_keys = [key for key in examples if key[1] < 0]
    weights = np.linalg.lstsq(
        [examples[key] for key in train_keys], [counts[key] for key in train_keys]
    )[0]
    expected = [
        (
            partition,
            at(period * 600),
            counts[partition, period],
            max(weights @ features, 0.0),
        )
        for (partition, period), features in examples.items()
        if period >= 0
    ]
    assert_rows_equal(throughput_forecast(spark, awkward_dir), expected)
    assert set(
        rows(throughput_forecast(spark, awkward_dir, at(-(10**6))), "predicted")
    ) == {(None,)}


def test_collinear_features_get_minimum_norm_weights(spark):
    train_df = spark.createDataFrame([(4, 4, 10), (4, 4, 12)], "a INT, b INT, y INT")
    weights = linear.fit_exact_least_squares(
        train_df, {"1": Fraction(1), "a": Fraction(1), "b": Fraction(1, 2)}, "y"
    )
    assert weights == pytest.approx(
        np.linalg.pinv([[1, 4, 2]] * 2) @ [10, 12] * [1, 1, 0.5]
    )


def test_volatility_forecast_beats_both_baselines(spark):
    data_dir = get_data_dir("sf0.01")
    returns = run_sql("hourly_returns", data_dir).to_pandas().sort_values("hour_start")
    returns = returns.assign(
        hour_start=returns.hour_start.dt.tz_localize("UTC"),
        truth=returns.log_return.abs(),
    )
    train_groups = returns[returns.hour_start < TEST_FROM].groupby("symbol").truth
    returns = returns.assign(
        previous=returns.groupby("symbol").truth.shift(),
        usual=returns.symbol.map(train_groups.mean()),
    )
    test_set = returns[
        (returns.hour_start >= TEST_FROM)
        & (returns.symbol.map(train_groups.count()) >= 24)
    ]
    test_set = test_set.sort_values(["symbol", "hour_start"])

    forecast_rows = rows(
        forecasts.volatility_forecast(load(spark, data_dir, "tick_history"), TEST_FROM)
    )
    actual, predicted = np.array([row[2:] for row in forecast_rows]).T
    assert (
        len(forecast_rows) >= 500
        and actual == pytest.approx(test_set.truth.to_numpy())
        and (predicted >= 0).all()
    )
    for baseline in (test_set.previous, test_set.usual):
        assert np.abs(actual - predicted).mean() < np.abs(actual - baseline).mean()


def test_volatility_forecast_has_no_lookahead_bias(awkward_ticks):
    cutoff = at(-44 * 3600)
    perturbed_price = F.when(
        F.col("trade_ts") >= cutoff, F.expr("price * (1 + timestamp_ms % 7)")
    ).otherwise(F.col("price"))
    baseline_df, perturbed_df = (
        forecasts.volatility_forecast(ticks_df, TEST_FROM)
        .where(F.col("hour_start") <= cutoff)
        .drop("actual")
        for ticks_df in (
            awkward_ticks,
            awkward_ticks.withColumn("price", perturbed_price),
        )
    )
    assert not baseline_df.isEmpty()
    assert_tables_equal(baseline_df, perturbed_df, tolerance=1e-6)


def test_price_direction_matches_regularized_logistic_regression(
    awkward_dir, awkward_ticks, fine_slices
):
    minute_bars = defaultdict(lambda: defaultdict(list))
    for symbol, _, trade_ts, price in rows(
        run_sql("priced_ticks", awkward_dir), "symbol", "tick_no", "trade_ts", "price"
    ):
        minute_bars[symbol][trade_ts.replace(second=0, microsecond=0)].append(price)
    train_rows, test_rows = [], []
    for symbol, bars in minute_bars.items():
        bars = list(bars.items())
        for (_, prev_bar), (start, bar), (next_start, next_bar) in zip(
            bars, bars[1:], bars[2:]
        ):
            close_position = (bar[-1] - min(bar)) / np.ptp(bar) if np.ptp(bar) else 0.5
            features, went_up = [
                1,
                np.sign(bar[-1] - prev_bar[-1]),
                close_position,
                math.log(len(bar)),
            ], next_bar[-1] > bar[-1]
            train_rows += [[*features, went_up]] * (next_start < TEST_FROM)
            test_rows += [(symbol, start, went_up, features)] * (start >= TEST_FROM)

    x = np.array(train_rows)[:, :-1]
    y = np.array(train_rows)[:, -1]
    weights, penalty = np.zeros(4), np.diag([0, 0.001, 0.001, 0.001])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p - p * p) @ x / len(y) + penalty,
            x.T @ (p - y) / len(y) + penalty @ weights,
        )
    expected = [
        (*row, 1 / (1 + math.exp(-weights @ features))) for *row, features in test_rows
    ]
    assert_rows_equal(
        direction.predict_price_direction(awkward_ticks, TEST_FROM),
        expected,
        tolerance=1e-9,
    )


def test_raises_when_fit_does_not_converge(awkward_ticks, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_PASSES", 1)
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        direction.predict_price_direction(awkward_ticks, TEST_FROM)
    with pytest.raises(RuntimeError, match="did not settle"):
        clusters.cluster_symbols(awkward_ticks)


def test_price_direction_is_null_for_single_class_training_data(spark):
    rising_df = spark.createDataFrame(
        [tick("A", minute * 60, 1.0 + minute) for minute in range(6)], schemas.TICKS
    )
    assert_rows_equal(
        direction.predict_price_direction(rising_df, at(240)),
        [("A", at(240), True, None)],
    )


def test_clustering_cost_is_near_optimal(awkward_dir, awkward_ticks):
    ticks = run_sql("traded_ticks", awkward_dir).to_pandas()
    hourly_prices = ticks.groupby(["symbol", ticks.trade_ts.dt.floor("h")]).price
    features = pd.concat(
        [
            np.log(ticks.groupby("symbol").size()),
            np.log(ticks.price * ticks.volume).groupby(ticks.symbol).mean(),
            np.log(hourly_prices.max() / hourly_prices.min()).groupby("symbol").mean(),
        ],
        axis=1,
    )
    clusters_df = clusters.cluster_symbols(awkward_ticks)
    assert_rows_equal(clusters_df.drop("cluster_no"), features.itertuples())

    points = (features / features.std(ddof=0)).to_numpy()
    labels = [cluster_no for _, cluster_no in rows(clusters_df, "symbol", "cluster_no")]
    memberships = np.eye(4)[
        [labels, *((0, *rest) for rest in product(range(4), repeat=len(points) - 1))]
    ]
    cluster_sums = np.einsum("gpk,pf->gkf", memberships, points)
    costs = (points**2).sum() - (
        (cluster_sums**2).sum(axis=2) / np.maximum(memberships.sum(axis=1), 1)
    ).sum(axis=1)
    assert set(labels) == {0, 1, 2, 3} and costs[0] <= 1.25 * costs.min()


def test_clustering_recovers_synthetic_clusters_at_scale(spark):
    label_expr = "CASE WHEN id < 3000 THEN 0 WHEN id < 4500 THEN 1 WHEN id < 4995 THEN 2 ELSE 3 END AS kind"
    trades_df = (
        spark.range(5000)
        .selectExpr("id", label_expr)
        .selectExpr("*", "explode(sequence(0, if(kind = 1, 9, 1))) AS n")
    )
    value_exprs = (
        "if(kind = 3, 1D + n, 1D) AS price",
        "exp(if(kind = 2, 5, 0) + id % 97 / 97) AS volume",
    )
    ticks_df = trades_df.selectExpr(
        "concat(kind, ':', id) AS symbol",
        "timestamp_seconds(0) AS trade_ts",
        *value_exprs
    )
    label_pairs = {
        (symbol[0], cluster_no)
        for symbol, cluster_no in rows(
            clusters.cluster_symbols(ticks_df), "symbol", "cluster_no"
        )
    }
    assert len(label_pairs) == len({cluster_no for _, cluster_no in label_pairs}) == 4


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    ticks_df = spark.createDataFrame(
        [tick("A", 0, 1.0), tick("B", 0, 1.0), tick("C", 0, 9.0)], schemas.TICKS
    )
    a, b, c = (
        cluster_no
        for _, cluster_no in rows(
            clusters.cluster_symbols(ticks_df), "symbol", "cluster_no"
        )
    )
    assert a == b != c


@pytest.mark.parametrize("subspace", [256, 7], ids=["one pass", "iterated"])
def test_factors_match_principal_components(awkward_dir, awkward_ticks, subspace):
    returns = (
        run_sql("hourly_returns", awkward_dir)
        .to_pandas()
        .pivot(index="hour_start", columns="symbol")
        .log_return
    )
    returns = returns.loc[:, returns.count() >= 24].dropna(how="all").fillna(0)
    eigenvalues, eigenvectors = np.linalg.eigh(returns.corr())
    expected = []
    for factor_no in (1, 2, 3):
        loadings = eigenvectors[:, -factor_no] * np.sign(
            max(eigenvectors[:, -factor_no], key=abs)
        )
        expected += [
            (symbol, factor_no, x, eigenvalues[-factor_no] / len(loadings))
            for symbol, x in zip(returns, loadings)
        ]
    assert_rows_equal(
        factors.market_factors(awkward_ticks, subspace=subspace),
        expected,
        tolerance=1e-6,
    )


def test_factor_model_size_is_independent_of_history_length(spark, monkeypatch):
    shapes = []
    original_sum_over_rows = factors.sum_over_rows

    def sum_over_rows_spy(hourly_rows, contribution, shape):
        shapes.append(shape)
        return original_sum_over_rows(hourly_rows, contribution, shape)

    monkeypatch.setattr(factors, "sum_over_rows", sum_over_rows_spy)
    prices = np.random.default_rng(0).uniform(5, 6, (4, 1000))
    ticks = [
        tick("ABCD"[row], hour * 3600, float(price))
        for (row, hour), price in np.ndenumerate(prices)
    ]
    factors_df = factors.market_factors(
        spark.createDataFrame(ticks, schemas.TICKS)
    ).where("symbol = 'A'")
    eigenvalues = np.linalg.eigvalsh(np.corrcoef(np.diff(np.log(prices))))
    assert_rows_equal(
        factors_df.select("factor_no", "explained_share"),
        [(n, eigenvalues[-n] / 4) for n in (1, 2, 3)],
    )
    assert shapes == [(4, 4)]


def test_factors_are_orthonormal_for_perfectly_correlated_symbols(spark):
    amplitudes = {"A": 1, "B": 1, "flat": 0}
    ticks = [
        tick(symbol, hour * 3600, 5.0 + hour % 3 * amplitude)
        for symbol, amplitude in amplitudes.items()
        for hour in range(30)
    ]
    result = np.array(
        rows(factors.market_factors(spark.createDataFrame(ticks, schemas.TICKS))),
        dtype=object,
    )
    loadings = result[:, 2].astype(float).reshape(2, 2)
    assert loadings.T @ loadings == pytest.approx(np.eye(2))
    assert result[:, 3].astype(float) == pytest.approx([1, 0, 1, 0])


def test_anomaly_flag_is_null_with_too_few_samples_for_baseline(spark):
    signals_df = spark.createDataFrame(
        [("a", "cpu", at(0), 0.5)], ["instance", "signal", "ts", "value"]
    )
    assert rows(
        anomalies.score_signals(signals_df, anomalies.fit_baselines(signals_df)),
        "is_anomaly",
    ) == [(None,)]


def test_flags_only_injected_anomalies(spark):
    samples = []
    offset = 1e6
    idle_seconds = 0.0
    busy_seconds = 0.0
    for minute in range(200):
        cpu_usage = 0.95 if minute == 50 else 0.2 + minute % 5 / 100
        offset += 9000 if minute == 150 else 600 + minute % 7 * 10
        idle_seconds = idle_seconds + 60 * (1 - cpu_usage)
        busy_seconds = busy_seconds + 60 * cpu_usage
        readings = [
            (OFFSET_METRIC, {"topic": "price_ticks"}, offset),
            (hosts.CPU_SECONDS, {"mode": "idle"}, idle_seconds),
            (hosts.CPU_SECONDS, {"mode": "user"}, busy_seconds),
            (hosts.MEMORY_TOTAL, {}, math.nan if minute == 9 else 100.0),
            (hosts.MEMORY_AVAILABLE, {}, 2.0 if minute == 100 else 60.0 + minute % 3),
        ]
        samples += [
            (metric, {"instance": "a", **labels}, at(minute * 60), value)
            for metric, labels, value in readings
        ]
    flagged_df = anomalies.detect_health_anomalies(
        spark.createDataFrame(samples, schemas.SAMPLES)
    ).where("is_anomaly")
    assert rows(flagged_df, "signal", "ts") == [
        ("cpu", at(3000)),
        ("memory", at(6000)),
        ("throughput", at(9000)),
    ]
