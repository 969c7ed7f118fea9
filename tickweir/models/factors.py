"""Market factors: principal components of the correlation matrix of all symbols' hourly returns.

They are computed by subspace iteration, with the data partitioned by hour. Only the model is collected to the
driver: a mean, a scale and one row of the subspace per symbol. Its size does not depend on the length of the history.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.models.arrays import sum_over_rows
from tickweir.operators.correlation import MIN_HOURS, hourly_returns
from tickweir.session import broadcast_if_small, materialize

LOADINGS_SCHEMA = "symbol STRING, factor_no INT, loading DOUBLE, explained_share DOUBLE"

_TOLERANCE = 1e-11
_MAX_PASSES = 300
_MAX_TILE_CELLS = 2**22


def market_factors(
    ticks: DataFrame,
    num_factors: int = 3,
    min_hours: int = MIN_HOURS,
    subspace: int = 256,
) -> DataFrame:
    """Return each symbol's loadings on the leading factors, and each factor's explained variance ratio.

    Missing returns are treated as 0, and symbols with constant returns are excluded. Each loading vector has
    unit norm, and its largest-magnitude entry is positive. A larger ``subspace`` converges in fewer passes.
    """
    returns = materialize(hourly_returns(ticks))
    eligible_symbols = (
        returns.groupBy("symbol").count().where(F.col("count") >= min_hours)
    )
    hours = materialize(
        returns.join(broadcast_if_small(eligible_symbols), "symbol", "left_semi")
        .groupBy("hour_start")
        .agg(F.collect_list(F.struct("symbol", "log_return")).alias("moves"))
    )
    scales = _compute_scaling_stats(hours)
    if scales.empty:
        return ticks.sparkSession.createDataFrame([], LOADINGS_SCHEMA)

    variances, eigenvectors = _leading_components(
        hours, scales, num_factors, max(subspace, num_factors)
    )
    eigenvectors *= np.where(
        eigenvectors.max(axis=0) < -eigenvectors.min(axis=0), -1, 1
    )
    loadings = [
        (symbol, factor_no, loading, variance / len(scales))
        for factor_no, (variance, eigenvector) in enumerate(
            zip(variances.tolist(), eigenvectors.T.tolist()), 1
        )
        for symbol, loading in zip(scales.index, eigenvector)
    ]
    return ticks.sparkSession.createDataFrame(loadings, LOADINGS_SCHEMA)


def _compute_scaling_stats(hours: DataFrame) -> pd.DataFrame:
    """Compute the ``mean`` and centred L2 norm (``length``) of each non-constant symbol's returns over all hours."""
    num_hours = hours.count()
    num_returns = F.count("*")
    observed_mean = F.avg("log_return")
    sum_of_squares = num_returns * (
        F.var_pop("log_return") + observed_mean**2 * (1 - num_returns / num_hours)
    )
    varies = (F.min("log_return") < F.max("log_return")) | (
        (num_returns < num_hours) & (observed_mean != 0)
    )
    scales = (
        hours.select(F.inline("moves"))
        .groupBy("symbol")
        .agg(
            (F.sum("log_return") / num_hours).alias("mean"),
            F.sqrt(sum_of_squares).alias("length"),
            varies.alias("varies"),
        )
    )
    return scales.where("varies").toArrow().to_pandas().set_index("symbol").sort_index()


def _leading_components(
    hours: DataFrame, scales: pd.DataFrame, num_factors: int, subspace_dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues of the correlation matrix, and their eigenvectors as columns."""
    arrays_df = hours.select("moves.symbol", "moves.log_return")
    product = np.random.default_rng(0).normal(
        size=(len(scales), min(subspace_dim, len(scales)))
    )
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(product)[0]
        product = sum_over_rows(
            arrays_df, partial(_partial_correlation_product, scales, basis), basis.shape
        )
        variances, rotation = (
            part[..., ::-1][..., :num_factors]
            for part in np.linalg.eigh(basis.T @ product)
        )
        eigenvectors = basis @ rotation
        if (
            np.abs(product @ rotation - eigenvectors * variances).max()
            <= _TOLERANCE * variances[0]
        ):
            return variances.clip(0), eigenvectors
    raise RuntimeError("The factors did not converge; try a wider subspace.")


def _partial_correlation_product(
    scales: pd.DataFrame, basis: np.ndarray, hours: pd.DataFrame
) -> np.ndarray:
    """Compute one batch's contribution to the product of the correlation matrix and ``basis``."""
    product = np.zeros_like(basis)
    rows_per_tile = max(_MAX_TILE_CELLS // len(scales), 1)
    for start in range(0, len(hours), rows_per_tile):
        tile = hours.iloc[start : start + rows_per_tile]
        values = np.zeros((len(tile), len(scales)))
        for row, hour in zip(values, tile.itertuples()):
            symbol_indices = scales.index.get_indexer(hour.symbol)
            row[symbol_indices[symbol_indices >= 0]] = hour.log_return[
                symbol_indices >= 0
            ]
        values = (values - scales["mean"].to_numpy()) / scales["length"].to_numpy()
        product += values.T @ (values @ basis)
    return product
