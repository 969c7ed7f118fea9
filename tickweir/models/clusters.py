"""K-means clustering of symbols by activity, trade value and price range.

A single k-means run often converges to a poor local optimum. Here multiple runs share each pass over
the symbols, so restarts need no extra Spark jobs, and the lowest-cost run is kept.
"""

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import HOUR
from tickweir.functions.instants import period_index
from tickweir.models.arrays import sum_over_rows
from tickweir.operators.ticks import traded
from tickweir.session import materialize

FEATURES = ("log_ticks", "log_trade_value", "hourly_range")

_SCALED_FEATURES = [f"scaled_{name}" for name in FEATURES]
_MAX_PASSES = 300


def symbol_features(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's log tick count, mean log trade value, and mean hourly log price range."""
    return (
        traded(ticks)
        .groupBy("symbol", period_index("trade_ts", HOUR))
        .agg(
            F.count("*").alias("ticks"),
            F.expr("sum(ln(price) + ln(volume)) AS log_values"),
            F.expr("ln(max(price) / min(price)) AS log_range"),
        )
        .groupBy("symbol")
        .agg(
            F.expr("ln(sum(ticks)) AS log_ticks"),
            F.expr("sum(log_values) / sum(ticks) AS log_trade_value"),
            F.avg("log_range").alias("hourly_range"),
        )
    )


def cluster_symbols(
    ticks: DataFrame, num_clusters: int = 4, num_runs: int = 128, seed: int = 0
) -> DataFrame:
    """Return ``symbol_features`` with a ``cluster_no`` assigned by k-means on the standardized features."""
    symbols = _standardize(materialize(symbol_features(ticks)))
    points = symbols.select(*_SCALED_FEATURES)
    initial_centres = _init_centres(points, num_clusters, num_runs, seed)
    centres = (
        _fit_centres(points, initial_centres)
        if initial_centres.size
        else np.zeros((1, len(_SCALED_FEATURES)))
    )
    distances_sql = ", ".join(
        " + ".join(
            f"pow({column} - {value!r}D, 2)"
            for column, value in zip(_SCALED_FEATURES, centre)
        )
        for centre in centres.tolist()
    )
    nearest_sql = f"int(array_position(array({distances_sql}), array_min(array({distances_sql})))) - 1"
    return symbols.selectExpr("symbol", *FEATURES, f"{nearest_sql} AS cluster_no")


def _standardize(symbols: DataFrame) -> DataFrame:
    """Add a z-score column for each feature, set to 0 if the feature is constant up to rounding error."""
    moments = symbols.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    scaled_columns = {
        scaled_name: (
            (F.col(name) - mean) / stddev
            if stddev and stddev > 1e-12 * abs(mean)
            else F.lit(0.0)
        )
        for scaled_name, name, (mean, stddev) in zip(
            _SCALED_FEATURES, FEATURES, moments
        )
    }
    return symbols.withColumns(scaled_columns)


def _init_centres(
    points: DataFrame, num_clusters: int, num_runs: int, seed: int
) -> np.ndarray:
    """Choose distinct initial centres for each run with k-means++. Each pass samples the next centre for all runs."""
    distance_sql = " + ".join(
        f"pow({column} - centre[{i}], 2)" for i, column in enumerate(_SCALED_FEATURES)
    )
    centres = np.empty((num_runs, 0, len(_SCALED_FEATURES)))
    for cluster_index in range(num_clusters):
        centres_col = F.from_json(
            F.lit(json.dumps(centres.tolist())), "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
        )
        uniform = (
            F.pmod(
                F.xxhash64(*_SCALED_FEATURES, "run", F.lit(cluster_index), F.lit(seed)),
                2**52,
            )
            + 0.5
        ) / 2**52
        sampled_rows = (
            points.select("*", F.posexplode(centres_col).alias("run", "centres"))
            .withColumn(
                "odds",
                F.expr(
                    f"coalesce(array_min(transform(centres, centre -> {distance_sql})), 1)"
                ),
            )
            .where("odds > 0")
            .withColumn("wait", -F.log(uniform) / F.col("odds"))
            .groupBy("run")
            .agg(*(F.min_by(column, "wait") for column in _SCALED_FEATURES))
            .collect()
        )
        if len(sampled_rows) < num_runs:
            break
        centres = np.concatenate(
            [centres, np.array(sorted(sampled_rows))[:, None, 1:]], axis=1
        )
    return centres


def _fit_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Apply Lloyd's algorithm to all runs until the best run with no empty clusters stops improving."""
    best_centres = centres[0]
    best_cost = np.inf
    for _ in range(_MAX_PASSES):
        stats = sum_over_rows(
            points,
            lambda batch: _compute_cluster_stats(batch, centres),
            (*centres.shape[:2], len(_SCALED_FEATURES) + 2),
        )
        sums = stats[..., :-2]
        counts = stats[..., -2:-1]
        costs = stats[..., -1].sum(axis=1)
        costs[(counts == 0).any(axis=(1, 2))] = np.inf
        if costs.min() >= best_cost * (1 - 1e-3):
            return best_centres
        best_centres = centres[costs.argmin()]
        best_cost = costs.min()
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    raise RuntimeError(f"The clusters did not settle in {_MAX_PASSES} passes.")


def _compute_cluster_stats(
    batch: pd.DataFrame, centres_by_run: np.ndarray
) -> np.ndarray:
    """Return the sum, count and total squared distance of the points assigned to each centre of each run."""
    points = batch.to_numpy()
    stats = []
    for centres in centres_by_run:
        distances = _squared_distances(points, centres)
        membership = np.eye(len(centres))[distances.argmin(axis=1)]
        stats.append(
            membership.T @ np.c_[points, np.ones(len(points)), distances.min(axis=1)]
        )
    return np.array(stats)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)
