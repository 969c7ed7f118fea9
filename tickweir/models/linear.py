"""Linear model fitting from sums of products, aggregated in one pass over the examples per iteration."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

_MAX_PASSES = 200


def weighted_sum_sql(features: Sequence[str], weights: Sequence[float]) -> str:
    """Return a SQL expression for the weighted sum of the features."""
    return " + ".join(
        f"{float(weight)!r}D * ({feature})"
        for feature, weight in zip(features, weights)
    )


def fit_exact_least_squares(
    examples: DataFrame, features: dict[str, Fraction], target: str
) -> list[float] | None:
    """Return the minimum-norm least-squares weights, or None if there are no examples.

    Each feature is an integer expression times an exact scale, which the returned weight includes.
    The sums are also exact, and the conjugate gradient method in rational arithmetic reaches the
    minimum-norm solution in at most one step per feature, so collinear features need no tolerance.
    """
    terms = [f"CAST({term} AS DECIMAL(18, 0))" for term in (*features, target)]
    sums = _sums_of_products(examples, terms, "")
    if sums is None:
        return None
    scales = np.array([*features.values(), Fraction(1)])
    sums = np.vectorize(Fraction)(sums) * np.outer(scales[:-1], scales)
    gram = sums[:, :-1]
    residual = sums[:, -1]
    weights = 0 * residual
    direction = residual
    while squared_norm := residual @ residual:
        step = squared_norm / (direction @ gram @ direction)
        weights = weights + step * direction
        residual = residual - step * (gram @ direction)
        direction = residual + (residual @ residual) / squared_norm * direction
    return [float(weight) for weight in weights * scales[:-1]]


def fit_least_absolute_error(
    examples: DataFrame,
    start: dict[str, float],
    target: str,
    tolerance: float = 1e-4,
    min_error: float = 1e-4,
) -> list[float]:
    """Refine the ``start`` weights by iteratively reweighted least squares until the absolute error converges."""
    features = list(start)
    weights = np.array(list(start.values()), dtype=float)
    loss = np.inf
    for _ in range(_MAX_PASSES):
        error_sql = f"greatest(abs({target} - ({weighted_sum_sql(features, weights)})), {min_error}D) AS error"
        sums = _sums_of_products(
            examples.selectExpr("*", error_sql),
            ["error", *features, target],
            " / error",
        )
        if sums is None or sums[0, 0] > loss * (1 - tolerance):
            return weights.tolist()
        sums = sums.astype(float)
        weights = np.linalg.lstsq(sums[1:, 1:-1], sums[1:, -1], rcond=1e-12)[0]
        loss = sums[0, 0]
    raise RuntimeError(f"The fit did not settle in {_MAX_PASSES} passes.")


def fit_logistic_regression(
    examples: DataFrame,
    penalties: dict[str, float],
    label: str,
    tolerance: float = 1e-11,
) -> list[float]:
    """Fit an L2-regularized logistic regression with Newton's method and return its weights.

    Minimizes the mean log loss plus each feature's penalty times its squared weight. The fit has
    converged only when no gradient component exceeds ``tolerance`` in absolute value.
    """
    features = list(penalties)
    count = examples.count()
    weights = np.zeros(len(features))
    l2_hessian = np.diag([2 * penalty for penalty in penalties.values()])
    for _ in range(_MAX_PASSES):
        scored = examples.selectExpr(
            "*", f"1 / (1 + exp(-({weighted_sum_sql(features, weights)}))) AS chance"
        )
        terms = [f"{feature} * chance * (1 - chance)" for feature in features] + [
            f"(chance - int({label}))"
        ]
        sums = scored.selectExpr(
            *(f"sum({feature} * {term})" for feature in features for term in terms)
        ).first()
        means = np.reshape(sums, (len(features), -1)) / count
        gradient = means[:, -1] + l2_hessian @ weights
        if np.abs(gradient).max() <= tolerance:
            return weights.tolist()
        weights -= np.linalg.solve(means[:, :-1] + l2_hessian, gradient)
    raise RuntimeError(f"The fit did not settle in {_MAX_PASSES} passes.")


def _sums_of_products(
    examples: DataFrame, terms: Sequence[str], weighting_sql: str
) -> np.ndarray | None:
    """Return the matrix of ``sum(a * b)`` for ``a`` in ``terms[:-1]`` and ``b`` in ``terms``, or None without data."""
    sums = examples.selectExpr(
        *(f"sum({a} * {b}{weighting_sql})" for a in terms[:-1] for b in terms)
    ).first()
    return (
        None
        if sums[0] is None
        else np.array(list(sums), dtype=object).reshape(-1, len(terms))
    )
