"""Per-symbol price operators: point-in-time lookups, resampling and averages over time.

Each window partition covers one time block of a symbol, after its ticks have been aggregated to
one row per minute or per distinct trade time. Blocks skewed by a burst of trade times are split
into slices. Window size therefore does not grow with trade count or history length.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.defaults import HOUR, MINUTE
from tickweir.functions import once
from tickweir.functions.instants import (
    ceil_to,
    micros,
    micros_between,
    period_index,
    add_duration,
)
from tickweir.operators.greatest import filter_max_candidates, max_row_per_key
from tickweir.operators.ordered import SLICE_COLUMN, Slices
from tickweir.operators.temporal import (
    max_as_of,
    overlap_micros,
    trailing_sums,
    explode_periods,
)
from tickweir.operators.ticks import (
    closes,
    last_tick,
    filter_valid_prices,
    filter_numeric_prices,
    traded,
)

MAX_FORWARD_FILL = timedelta(minutes=15)
MAX_WAIT = timedelta(seconds=60)

_RECENCY_ORDER = (
    "timestamp_ms",
    "received_at",
    "partition_id",
    "record_offset",
    "frame_id",
    "pos",
    "price",
    "volume",
)

_STEPS_PER_BLOCK = 1440

# Short enough that the weights within a block stay well clear of overflow for any EMA length above 1.
_EMA_BLOCK = timedelta(hours=4)


def latest_price(ticks: DataFrame, order_by: Sequence[str] | None = None) -> DataFrame:
    """Return each symbol's latest tick with a numeric price. A late-arriving tick never replaces a newer trade.

    By default, ticks are ordered by trade time, arrival time, log or frame position, price and volume, using
    whichever of those columns exist. The result can be merged with more ticks by calling this again.
    """
    order_by = order_by or [name for name in _RECENCY_ORDER if name in ticks.columns]
    return max_row_per_key(
        filter_max_candidates(filter_numeric_prices(ticks), ["symbol"], order_by[0]),
        ["symbol"],
        order_by,
    )


def price_changes(ticks: DataFrame) -> DataFrame:
    """Compute ``latest_price`` on a stream in update mode, emitting only symbols whose latest tick changed.

    Spark would re-emit every symbol in a micro-batch, even for late or redelivered ticks. To avoid that, ticks are
    tagged with the batch timestamp, negated so the first duplicate wins, and only this batch's ticks are emitted.
    """
    batch_marker = -F.unix_micros(F.current_timestamp())
    latest = latest_price(ticks.withColumn("batch_mark", batch_marker))
    return latest.where(F.col("batch_mark") == batch_marker).drop("batch_mark")


def price_as_of(lookups: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of join each lookup to the latest price among the ticks received by ``asked_at``."""
    received_ticks = filter_numeric_prices(ticks).selectExpr(
        "symbol",
        "received_at AS asked_at",
        "struct(timestamp_ms, received_at, price) AS tick",
    )
    joined = max_as_of(
        lookups.select("lookup_id", "symbol", "asked_at"),
        received_ticks,
        ["symbol"],
        "asked_at",
        "tick",
    )
    return joined.select(
        "lookup_id",
        "symbol",
        "asked_at",
        "tick.price",
        "tick.timestamp_ms",
        "tick.received_at",
    )


def next_price(
    lookups: DataFrame, ticks: DataFrame, max_wait: timedelta = MAX_WAIT
) -> DataFrame:
    """Join each lookup to the first price received after it, if that arrives within ``max_wait``.

    This is an as-of join with time and sort order reversed, which avoids a range join between each
    lookup and every tick in its range.
    """
    reversed_lookups = lookups.selectExpr(
        "lookup_id", "symbol", "asked_at", "-unix_micros(asked_at) - 1 AS rewound"
    )
    reversed_ticks = filter_valid_prices(ticks).selectExpr(
        "symbol",
        "-unix_micros(received_at) AS rewound",
        "struct(-unix_micros(received_at) AS arrival, -unix_micros(trade_ts) AS trade, -price AS price) AS negated",
    )
    within_max_wait = F.expr("-negated.arrival - unix_micros(asked_at)") <= micros(
        max_wait
    )
    return (
        max_as_of(reversed_lookups, reversed_ticks, ["symbol"], "rewound", "negated")
        .withColumn("negated", F.when(within_max_wait, F.col("negated")))
        .selectExpr(
            "lookup_id",
            "symbol",
            "asked_at",
            "-negated.price AS price",
            "timestamp_micros(-negated.arrival) AS received_at",
        )
        .withColumn("wait_us", micros_between("asked_at", "received_at"))
    )


def price_grid(
    ticks: DataFrame, step: timedelta = MINUTE, max_carry: timedelta = MAX_FORWARD_FILL
) -> DataFrame:
    """Resample each symbol's last price to multiples of ``step``, forward-filling for less than ``max_carry``."""
    block_width = _STEPS_PER_BLOCK * step
    one_microsecond = timedelta(microseconds=1)
    latest_per_step = (
        filter_valid_prices(ticks)
        .groupBy(ceil_to("trade_ts", step).alias("due_at"), "symbol")
        .agg(last_tick().alias("tick"))
        .withColumn("stale_at", add_duration("tick.trade_ts", max_carry))
        .where("due_at < stale_at")
    )
    replaced_at = F.lead("due_at").over(
        Window.partitionBy("block_start", "symbol").orderBy("due_at")
    )
    fill_intervals = (
        explode_periods(
            latest_per_step, "block_start", "due_at", "stale_at", block_width
        )
        .withColumn("shown_from", F.greatest("due_at", "block_start"))
        .withColumn(
            "shown_until",
            add_duration(
                F.least(
                    replaced_at, "stale_at", add_duration("block_start", block_width)
                ),
                -one_microsecond,
            ),
        )
        .where("shown_from <= shown_until")
    )
    grid = explode_periods(fill_intervals, "ts", "shown_from", "shown_until", step)
    return grid.select("symbol", "ts", "tick.price", "tick.trade_ts")


def rolling_vwap(ticks: DataFrame, span: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Return the tick count, volume and VWAP over the trailing ``span`` at each of a symbol's trade times."""
    amounts = {
        "ticks": F.lit(1),
        "volume": F.col("volume"),
        "value": F.expr("price * volume"),
    }
    sums = trailing_sums(traded(ticks), ["symbol"], "trade_ts", span, **amounts)
    return sums.selectExpr(
        "symbol", "trade_ts", "ticks", "volume", "value / volume AS vwap"
    )


def price_points(ticks: DataFrame) -> DataFrame:
    """Return the last price for each symbol and distinct trade time."""
    return (
        filter_valid_prices(ticks)
        .groupBy("trade_ts", "symbol")
        .agg(last_tick()["price"].alias("price"))
    )


def twap(ticks: DataFrame, max_carry: timedelta = MAX_FORWARD_FILL) -> DataFrame:
    """Return each symbol's hourly time-weighted average price, forward-filling prices for at most ``max_carry``."""
    stale_at = add_duration("trade_ts", max_carry)

    def explode_hours(df: DataFrame) -> DataFrame:
        return explode_periods(df, "hour_start", "trade_ts", stale_at, HOUR)

    return (
        Slices(
            explode_hours(filter_valid_prices(ticks)),
            ["hour_start", "symbol"],
            ["trade_ts"],
        )
        .with_next(explode_hours(price_points(ticks)))
        .withColumn(
            "held_us",
            overlap_micros(
                "trade_ts", F.least("next.trade_ts", stale_at), "hour_start", HOUR
            ),
        )
        .where("held_us > 0")
        .groupBy("symbol", "hour_start")
        .agg(
            F.sum("held_us").alias("covered_us"),
            F.expr("sum(price * held_us) / sum(held_us) AS twap"),
        )
    )


def exponential_moving_averages(
    ticks: DataFrame, lengths: Sequence[int] = (12, 26)
) -> DataFrame:
    """Return each symbol's minute closes with an ``ema_LENGTH`` column per length, computed over its full history.

    The recurrence is linear, so each block of minutes is averaged independently, seeded with its own
    first close. The true initial values are then derived from one row per block and applied as a
    correction that decays geometrically through the block.
    """
    if min(lengths) < 2:
        raise ValueError("A moving average needs a length of at least 2.")
    decay_factors = {f"ema_{length}": (length - 1) / (length + 1) for length in lengths}
    block_window = Window.partitionBy("block", "symbol").orderBy("minute_start")
    minute_closes = (
        closes(ticks, MINUTE, "minute_start")
        .withColumn("block", once(period_index("minute_start", _EMA_BLOCK)))
        .withColumns(
            {
                "place": F.row_number().over(block_window),
                "opening": F.first("close_price").over(block_window),
            }
        )
    )
    for name, decay in decay_factors.items():
        weighted_sum = F.sum(
            F.expr("close_price - opening") / F.pow(decay, "place")
        ).over(block_window)
        minute_closes = minute_closes.withColumn(
            name, F.col("opening") + (1 - decay) * F.pow(decay, "place") * weighted_sum
        )

    def compute_block_starts(name: str) -> Column:
        def advance_ema(start_ema: float, block_end: dict) -> float:
            return (
                block_end[name]
                + (start_ema - block_end["opening"])
                * decay_factors[name] ** block_end["place"]
            )

        # Use a UDF because Spark has no cumulative fold over an array that avoids copying it at every step.
        @F.pandas_udf("ARRAY<DOUBLE>")
        def accumulate_emas(ends_by_symbol: pd.Series) -> pd.Series:
            return ends_by_symbol.map(
                lambda ends: list(
                    accumulate(ends[:-1], advance_ema, initial=ends[0]["opening"])
                )
            )

        return accumulate_emas("ends").alias(f"{name}_start")

    block_state = F.struct("block", "place", "opening", *decay_factors)
    block_starts = (
        minute_closes.groupBy("block", "symbol")
        .agg(F.max(block_state).alias("end"))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list("end")).alias("ends"))
        .select(
            "symbol",
            F.inline(
                F.arrays_zip(
                    F.col("ends.block").alias("block"),
                    *map(compute_block_starts, decay_factors),
                )
            ),
        )
    )
    ema_cols = [
        F.expr(
            f"{name} + ({name}_start - opening) * pow({decay_factors[name]}D, place) AS {name}"
        )
        for name in decay_factors
    ]
    return minute_closes.join(block_starts, ["block", "symbol"]).select(
        "symbol", "minute_start", "close_price", *ema_cols
    )


def downsample(ticks: DataFrame, band_width: float = 0.004) -> DataFrame:
    """Downsample price points to the first of each hour, the last of each symbol, and those that enter a new band.

    Bands are ``band_width`` wide in log price, so every dropped price is within roughly that fraction
    of the most recent retained point.
    """
    band, previous_band = (
        F.floor(F.log(price) / band_width) for price in ("price", "previous.price")
    )
    hour_col = {"hour": period_index("trade_ts", HOUR)}
    slices = Slices(
        filter_valid_prices(ticks).withColumns(hour_col),
        ["hour", "symbol"],
        ["trade_ts"],
    )
    last_trade_times = (
        filter_valid_prices(ticks)
        .groupBy("symbol")
        .agg(F.max("trade_ts").alias("trade_ts"))
        .withColumns(hour_col)
    )
    return (
        slices.with_previous(price_points(ticks).withColumns(hour_col), "price")
        .join(
            slices.assign(last_trade_times).withColumnRenamed("trade_ts", "last_ts"),
            [*slices.keys, SLICE_COLUMN],
            "left",
        )
        .where(~band.eqNullSafe(previous_band) | F.expr("trade_ts = last_ts"))
        .select("symbol", "trade_ts", "price")
    )
