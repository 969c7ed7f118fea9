"""Column expressions that use only Spark built-in functions and are independent of the session time zone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def once(value: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, regardless of downstream operations.

    Predicate pushdown inlines a projected expression into every later filter on it, but never inlines a
    generator's input.
    """
    return F.explode(F.array(value))


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct once per row as ``once`` does."""
    return F.inline(F.array(struct))
