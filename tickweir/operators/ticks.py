"""Validity filters and trade ordering for ticks.

Ticks have no unique ID, so identical rows can be distinct trades and are never deduplicated.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.functions.amounts import is_number, is_positive
from tickweir.functions.instants import floor_to

TRADE_ORDER = ("trade_ts", "received_at", "price")


def filter_numeric_prices(ticks: DataFrame) -> DataFrame:
    """Filter to ticks with a symbol and a price that is neither null nor NaN."""
    return ticks.filter(F.col("symbol").isNotNull() & is_number("price"))


def filter_valid_prices(ticks: DataFrame) -> DataFrame:
    """Filter to ticks with a symbol and a finite, positive price."""
    return ticks.filter(F.col("symbol").isNotNull() & is_positive("price"))


def traded(ticks: DataFrame) -> DataFrame:
    """Filter to ticks with a symbol and a finite, positive price and volume."""
    return filter_valid_prices(ticks).filter(is_positive("volume"))


def first_tick() -> Column:
    """Return an aggregate expression for a group's first tick, as a struct of the ``TRADE_ORDER`` columns."""
    return F.min(F.struct(*TRADE_ORDER))


def last_tick() -> Column:
    """Return an aggregate expression for a group's last tick, as a struct of the ``TRADE_ORDER`` columns."""
    return F.max(F.struct(*TRADE_ORDER))


def closes(ticks: DataFrame, duration: timedelta, period_col: str) -> DataFrame:
    """Compute ``close_price`` per symbol and non-empty period of ``duration``, with the period start in ``period_col``."""
    grouped_ticks = filter_valid_prices(ticks).groupBy(
        floor_to("trade_ts", duration).alias(period_col), "symbol"
    )
    return grouped_ticks.agg(last_tick()["price"].alias("close_price"))
