"""Pairwise correlation and clustering of symbols by their hourly returns."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import HOUR
from tickweir.functions.instants import period_index
from tickweir.operators.graph import connected_components
from tickweir.operators.ordered import with_previous_period
from tickweir.operators.ticks import closes, filter_valid_prices
from tickweir.session import materialize

MIN_HOURS = 24

# Approximate size limits for a band (one side of a tile). Long histories reduce the symbols per band.
_BAND_SYMBOLS = 128
_RETURNS_PER_BAND = 2_000_000


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Return ``(symbol, hour_start, log_return)`` where both an hour and the previous hour have a close."""
    hourly_closes = with_previous_period(
        closes(ticks, HOUR, "hour_start"), ["symbol"], "hour_start", HOUR
    )
    returns = hourly_closes.selectExpr(
        "symbol", "hour_start", "ln(close_price / before.close_price) AS log_return"
    )
    return returns.where("log_return IS NOT NULL")


def return_histories(ticks: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Collect arrays of epoch ``hours`` and ``returns`` for each symbol with at least ``min_hours`` returns."""
    point = F.struct(period_index("hour_start", HOUR).alias("hour"), "log_return")
    return (
        hourly_returns(ticks)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .where(F.size("points") >= min_hours)
        .selectExpr("symbol", "points.hour AS hours", "points.log_return AS returns")
    )


def return_correlations(ticks: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair over their shared hours, requiring ``min_hours``.

    To avoid a self-join on hour, symbols are hashed into buckets (bands) of bounded size. Each pair of
    bands forms one tile of the correlation matrix, computed in a single task with a few matrix products.
    """
    histories = materialize(return_histories(ticks, min_hours))
    num_symbols, max_hours = histories.agg(F.count("*"), F.max(F.size("hours"))).first()
    num_bands = max(
        math.ceil(
            num_symbols * max(1 / _BAND_SYMBOLS, (max_hours or 0) / _RETURNS_PER_BAND)
        ),
        1,
    )
    return (
        histories.withColumn("band", F.pmod(F.xxhash64("symbol"), num_bands))
        .withColumn("other_band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .groupBy(F.least("band", "other_band"), F.greatest("band", "other_band"))
        .applyInPandas(
            lambda tile_key, pdf: _correlate_tile(pdf, *tile_key, min_hours),
            "symbol_a STRING, symbol_b STRING, shared_hours BIGINT, correlation DOUBLE",
        )
    )


def correlated_groups(
    ticks: DataFrame, threshold: float = 0.7, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Group symbols into connected components, where an edge is a correlation of at least ``threshold``."""
    edges = return_correlations(ticks, min_hours).where(
        F.col("correlation") >= threshold
    )
    components = connected_components(
        edges.selectExpr("symbol_a AS a", "symbol_b AS b")
    ).toDF("symbol", "group_symbol")
    group_sizes = components.groupBy("group_symbol").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    return (
        filter_valid_prices(ticks)
        .select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .selectExpr("symbol", "group_symbol", "coalesce(group_size, 1) AS group_size")
    )


def _correlate_tile(
    histories: pd.DataFrame, row_band: int, column_band: int, min_hours: int
) -> pd.DataFrame:
    hours = np.unique(np.concatenate(histories["hours"].tolist()))
    values, present = np.zeros((2, len(histories), len(hours)))
    for index, history in enumerate(histories.itertuples()):
        hour_indices = np.searchsorted(hours, history.hours)
        values[index, hour_indices] = history.returns
        present[index, hour_indices] = 1

    left, right = (
        np.flatnonzero(histories["band"] == band) for band in (row_band, column_band)
    )
    x = values[left]
    y = values[right].T
    has_x = present[left]
    has_y = present[right].T
    shared_hours = has_x @ has_y
    pair_mask = (shared_hours >= min_hours) & (
        (row_band != column_band) | (left[:, None] < right)
    )
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = (
        sums[pair_mask]
        for sums in (
            shared_hours,
            x @ has_y,
            has_x @ y,
            x**2 @ has_y,
            has_x @ y**2,
            x @ y,
        )
    )
    centered_ss_x = sum_xx - sum_x**2 / n
    centered_ss_y = sum_yy - sum_y**2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (sum_xy - sum_x * sum_y / n) / np.sqrt(
            centered_ss_x * centered_ss_y
        )

    # Cancellation makes constant and near-constant series indistinguishable, so recompute those pairs directly.
    rows, columns = np.nonzero(pair_mask)
    pairs = np.stack([left[rows], right[columns]], axis=1)
    for index in np.flatnonzero(
        (centered_ss_x < 1e-6 * sum_xx) | (centered_ss_y < 1e-6 * sum_yy)
    ):
        pair_returns = values[pairs[index]][:, present[pairs[index]].all(axis=0)]
        correlation[index] = (
            np.corrcoef(pair_returns)[0, 1]
            if np.ptp(pair_returns, axis=1).all()
            else np.nan
        )

    symbol_pairs = np.sort(histories["symbol"].to_numpy()[pairs], axis=1)
    return pd.DataFrame(
        {
            "symbol_a": symbol_pairs[:, 0],
            "symbol_b": symbol_pairs[:, 1],
            "shared_hours": n.astype("int64"),
            "correlation": np.clip(correlation, -1, 1),
        }
    )
