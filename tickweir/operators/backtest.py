"""Backtesting of a moving-average crossover strategy on historical prices.

Bars are built on arrival time and signals execute at the next bar's open, which avoids look-ahead
bias. Windows are partitioned into blocks of bars, so none spans a symbol's unbounded history.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickweir.defaults import MINUTE
from tickweir.functions.instants import floor_to
from tickweir.operators.ordered import Slices
from tickweir.operators.ticks import filter_valid_prices
from tickweir.session import materialize

# The (fast, slow) moving-average window lengths of each setting, in bars.
CROSSOVERS = ((5, 20), (10, 60), (30, 240))
# How far the fast average must exceed the slow one in log price, and the round-trip fee as a fraction.
MARGIN = 0.0001
FEE = 0.002

_BARS_PER_BLOCK = 16_384


def crossover_trades(
    ticks: DataFrame,
    settings: Sequence[tuple[int, int]] = CROSSOVERS,
    margin: float = MARGIN,
    fee: float = FEE,
) -> DataFrame:
    """Backtest holding a symbol while its fast moving average of minute closes is above the slow one.

    Returns one row per symbol, setting and trade. A position still open at the end has a null ``exited_at``
    and is valued at the final close. ``equity`` starts from 1 and compounds this trade and all earlier ones,
    each net of ``fee``. Minutes without ticks are skipped, and duplicate ticks do not affect the result.
    """
    if not settings or not all(0 < fast < slow for fast, slow in settings):
        raise ValueError(
            "Each setting needs a fast average of at least one bar, and a longer slow one."
        )
    if not 0 <= fee < 1:
        raise ValueError("The fee must be at least 0 and less than 1.")
    orders = materialize(
        _generate_orders(_build_numbered_bars(ticks), sorted(set(settings)), margin)
    )
    strategy_keys = ("symbol", "fast_bars", "slow_bars")
    slices = Slices(orders, strategy_keys, ["bar_no"])
    trades = slices.with_previous(orders, "filled_at", "price").filter("NOT buys")
    net_log_return = F.log("price") - F.log("previous.price") + math.log1p(-fee)
    return slices.running_sum(trades, log_equity=net_log_return).selectExpr(
        *strategy_keys,
        "previous.filled_at AS entered_at",
        "previous.price AS entry_price",
        "filled_at AS exited_at",
        "price AS exit_price",
        "exp(log_equity) AS equity",
    )


def _build_numbered_bars(ticks: DataFrame) -> DataFrame:
    """Build one-minute open/close bars by arrival time, with ``bar_no`` from 1 to ``bar_no_total`` per symbol."""
    tick = F.struct("received_at", "trade_ts", "price")
    by_minute = filter_valid_prices(ticks).groupBy(
        floor_to("received_at", MINUTE).alias("bar_start"), "symbol"
    )
    bars = materialize(
        by_minute.agg(
            F.min(tick)["price"].alias("open_price"),
            F.max(tick)["price"].alias("close_price"),
        )
    )
    return Slices(bars, ["symbol"], ["bar_start"]).running_sum(bars, bar_no=F.lit(1))


def _generate_orders(
    bars: DataFrame, settings: Sequence[tuple[int, int]], margin: float
) -> DataFrame:
    """Generate alternating buy and sell orders per setting, closing any open position after the last bar."""
    lengths = {length for setting in settings for length in setting}
    # An order depends on the two preceding signals, so blocks overlap to include those signals' lookback bars.
    block_ids_sql = f"sequence(bar_no DIV {_BARS_PER_BLOCK}, (bar_no + {max(lengths) + 1}) DIV {_BARS_PER_BLOCK})"
    block_window = Window.partitionBy("block", "symbol").orderBy("bar_no")
    bars_with_means = _with_rolling_means(
        bars.withColumn("block", F.explode(F.expr(block_ids_sql))),
        "close_price",
        lengths,
        block_window,
    )

    positions, orders = {}, []
    for fast, slow in settings:
        signal = (
            F.log(F.col(f"mean_{fast}") / F.col(f"mean_{slow}")) > margin
        ).eqNullSafe(True)
        held_col = f"held_{fast}_{slow}"
        was_held_col = f"was_held_{fast}_{slow}"
        positions |= {
            held_col: F.lag(signal, 1, False).over(block_window),
            was_held_col: F.lag(signal, 2, False).over(block_window),
        }
        orders += [
            _order_when(
                f"{held_col} != {was_held_col}",
                f"{fast}, {slow}, bar_no, {held_col}, bar_start, open_price",
            ),
            _order_when(
                f"{held_col} AND bar_no = bar_no_total",
                f"{fast}, {slow}, bar_no + 1, false, NULL, close_price",
            ),
        ]
    deduplicated_bars = bars_with_means.withColumns(positions).filter(
        f"block = bar_no DIV {_BARS_PER_BLOCK}"
    )
    return deduplicated_bars.select(
        "symbol", F.inline(F.array_compact(F.array(*orders)))
    )


def _order_when(condition: str, values: str) -> Column:
    fields = "fast_bars INT, slow_bars INT, bar_no BIGINT, buys BOOLEAN, filled_at TIMESTAMP, price DOUBLE"
    return F.when(
        F.expr(condition), F.expr(f"struct({values})").cast(f"STRUCT<{fields}>")
    )


def _with_rolling_means(
    df: DataFrame, value: str, lengths: Collection[int], window: WindowSpec
) -> DataFrame:
    """Add a trailing mean column ``mean_<length>`` for each length, null until the window is full.

    Sums over 1, 2, 4, ... rows are built by doubling and combined according to the length's binary digits.
    This costs O(log length) per row and needs no subtraction, so an outlier leaves no rounding error
    in later windows.
    """
    widths = [2**power for power in range(max(lengths).bit_length())]
    sums = df.withColumn("sum_1", F.col(value))
    for width in widths[:-1]:
        sums = sums.withColumn(
            f"sum_{2 * width}",
            F.col(f"sum_{width}") + F.lag(f"sum_{width}", width).over(window),
        )

    def rolling_mean(length: int) -> Column:
        partial_sums = (
            F.lag(f"sum_{width}", length % width).over(window)
            for width in widths
            if length & width
        )
        return (sum(partial_sums) / length).alias(f"mean_{length}")

    return sums.select(*df.columns, *map(rolling_mean, lengths))
