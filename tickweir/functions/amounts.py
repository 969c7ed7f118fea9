"""Predicates and rounding for floating-point amounts. These rely on Spark ordering NaN above infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweir.functions import to_column


def is_finite(amount: Column | str) -> Column:
    """Return whether the amount is neither NaN nor infinite, or null for null input."""
    amount = to_column(amount)
    return (amount > -math.inf) & (amount < math.inf)


def is_positive(amount: Column | str) -> Column:
    """Return whether the amount is finite and greater than zero, or null for null input."""
    amount = to_column(amount)
    return (amount > 0) & (amount < math.inf)


def is_number(amount: Column | str) -> Column:
    """Return whether the amount is neither null nor NaN."""
    return to_column(amount).isNotNull() & ~F.isnan(amount)


def finite_or_null(amount: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(amount), to_column(amount))


def round_half_up(amount: Column) -> Column:
    """Round to the nearest integer, with ties toward positive infinity, avoiding a slow conversion to decimal."""
    nearest_even = F.rint(amount)
    return nearest_even + F.when(amount - nearest_even == 0.5, 1).otherwise(0)
