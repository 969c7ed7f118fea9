"""Aggregation of ticks into time bars, volume bars and volume profiles."""

from collections.abc import Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.defaults import DAY, HOUR, MINUTE
from tickweir.functions.amounts import is_positive, round_half_up
from tickweir.functions.instants import floor_to, utc_date
from tickweir.operators.ordered import Slices
from tickweir.operators.ticks import TRADE_ORDER, first_tick, last_tick, traded

BAR_WIDTHS = (MINUTE, 5 * MINUTE, HOUR, DAY)

# Volumes use fixed-point units of one millionth. Those too large for one decimal are split into multi-precision limbs.
_UNITS_PER_VOLUME = 1_000_000
_LIMB_BITS = 60
# Below this volume, a double represents every unit count exactly.
_MAX_SINGLE_LIMB_VOLUME = 2**33


def bar_state_aggregates(order: Sequence[str] = TRADE_ORDER) -> list[Column]:
    """Return the aggregate expressions that reduce ticks to a mergeable bar state."""
    tick = F.struct(*order)
    return [
        F.min(tick).alias("open_tick"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick).alias("close_tick"),
        F.sum("volume").alias("volume"),
        F.count("price").alias("ticks"),
        F.expr("sum(price * volume) AS turnover"),
    ]


def bar_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge bar states produced by ``bar_state_aggregates``."""
    merge_funcs = {
        "open_tick": F.min,
        "high_price": F.max,
        "low_price": F.min,
        "close_tick": F.max,
    }
    merge_funcs |= {"volume": F.sum, "ticks": F.sum, "turnover": F.sum}
    return [merge(name).alias(name) for name, merge in merge_funcs.items()]


def bar_columns() -> list[Column | str]:
    """Return the output columns of a bar state: OHLC prices, volume and tick count."""
    open_price = F.expr("open_tick.price AS open_price")
    close_price = F.expr("close_tick.price AS close_price")
    return [open_price, "high_price", "low_price", close_price, "volume", "ticks"]


def build_time_bars(
    ticks: DataFrame, widths: Sequence[timedelta] = BAR_WIDTHS
) -> DataFrame:
    """Build bars for each width by aggregating ticks once at the smallest width and rolling those bars up."""
    min_width = min(widths)
    if any(width % min_width or width.microseconds for width in widths):
        raise ValueError(
            "Bar widths must be whole seconds and multiples of the narrowest."
        )
    width_seconds = sorted({int(width.total_seconds()) for width in widths})
    rollup_start = F.expr(
        "timestamp_seconds(unix_seconds(bar_start) - pmod(unix_seconds(bar_start), width_s))"
    )
    return (
        traded(ticks)
        .groupBy(floor_to("trade_ts", min_width).alias("bar_start"), "symbol")
        .agg(*bar_state_aggregates())
        .withColumn("width_s", F.explode(F.lit(width_seconds)))
        .groupBy(rollup_start.alias("bar_start"), "symbol", "width_s")
        .agg(*bar_merge_aggregates())
        .select(
            "symbol",
            "width_s",
            "bar_start",
            *bar_columns(),
            F.expr("turnover / volume AS vwap"),
        )
    )


def volume_bars(ticks: DataFrame, num_bars: int = 50) -> DataFrame:
    """Group each symbol's daily ticks into ``num_bars`` bars of roughly equal volume, never splitting a tick.

    A tick is assigned to a bar by the exact cumulative volume before it. Identical ticks may be run-length
    encoded as one row with a count, which is split arithmetically where the run crosses bar boundaries.
    """
    partition_keys = ("symbol", "trade_date")
    sort_keys = (*TRADE_ORDER, "volume")
    trades = traded(ticks).withColumn("trade_date", utc_date("trade_ts"))
    slices = Slices(trades, partition_keys, sort_keys)
    (max_volume,) = trades.agg(F.max("volume")).first()
    limbs = {
        f"limb_{bit}": _volume_limb(bit)
        for bit in range(_LIMB_BITS, int(max_volume or 0).bit_length(), _LIMB_BITS)
    }
    runs = slices.running_sum(
        slices.combine(trades, copies=F.lit(1)).withColumn("units", _volume_units()),
        traded=F.expr("units * copies"),
        **{name: limb * F.col("copies") for name, limb in limbs.items()},
    )
    assigned_runs = (
        _split_runs_multi_limb(runs, limbs, num_bars)
        if limbs
        else _split_runs_across_bars(runs, num_bars)
    )
    return assigned_runs.groupBy(*partition_keys, "bar_no").agg(
        first_tick()["trade_ts"].alias("first_ts"),
        last_tick()["trade_ts"].alias("last_ts"),
        first_tick()["price"].alias("open_price"),
        last_tick()["price"].alias("close_price"),
        F.expr("sum(volume * copies) AS volume"),
        F.sum("copies").alias("ticks"),
    )


def volume_profile(
    ticks: DataFrame, instruments: DataFrame, steps_per_band: int = 50
) -> DataFrame:
    """Aggregate each instrument's daily volume into price bands of ``steps_per_band`` times its tick size."""
    tick_sizes = instruments.where(is_positive("tick_size")).select(
        "symbol", "tick_size"
    )
    band = F.floor(round_half_up(F.expr("price / tick_size")) / steps_per_band)
    return (
        traded(ticks)
        .join(tick_sizes, "symbol")
        .groupBy("symbol", utc_date("trade_ts").alias("trade_date"), band.alias("band"))
        .agg(F.count("*").alias("ticks"), F.sum("volume").alias("volume"))
        .withColumn(
            "volume_share",
            F.col("volume")
            / F.sum("volume").over(Window.partitionBy("symbol", "trade_date")),
        )
    )


def _split_runs_across_bars(runs: DataFrame, num_bars: int) -> DataFrame:
    """Split each run of identical ticks into one row per ``bar_no``, with the ``copies`` that start in that bar."""

    def bar_no_sql(cumulative_units: str) -> str:
        # Decimal division is slow, so use it only when the floating-point estimate is close to a bar boundary.
        estimate = f"{num_bars} * double({cumulative_units}) / double(traded_total)"
        exact = f"{num_bars} * ({cumulative_units}) DIV traded_total"
        return f"int(if(abs({estimate} - rint({estimate})) > 1e-6, floor({estimate}), {exact}))"

    def copies_before_sql(bar_no: str) -> str:
        return f"(({bar_no}) * traded_total - {num_bars} * before - 1) DIV ({num_bars} * units) + 1"

    end_offset = f"if(bar_no = last_bar, copies, {copies_before_sql('bar_no + 1')})"
    start_offset = f"if(bar_no = first_bar, 0, {copies_before_sql('bar_no')})"
    return (
        runs.withColumn("before", F.expr("traded - units * copies"))
        .withColumn("first_bar", F.expr(bar_no_sql("before")))
        .withColumn(
            "last_bar",
            F.expr(f"if(copies = 1, first_bar, {bar_no_sql('traded - units')})"),
        )
        .withColumn("bar_no", F.explode(F.sequence("first_bar", "last_bar")))
        .withColumn("copies", F.expr(f"{end_offset} - {start_offset}"))
        .where("copies > 0")
    )


def _split_runs_multi_limb(
    runs: DataFrame, limbs: dict[str, Column], num_bars: int
) -> DataFrame:
    """Split runs like ``_split_runs_across_bars``, using Python's arbitrary-precision integers for multi-limb days."""

    def split_run(copies: int, *limb_arrays: Sequence) -> list[dict]:
        units, cumulative, total = (
            sum(int(limb) << i * _LIMB_BITS for i, limb in enumerate(array))
            for array in limb_arrays
        )
        units_before = cumulative - units * copies
        splits = []
        while copies:
            bar_no = num_bars * units_before // total
            bar_copies = min(
                copies,
                ((bar_no + 1) * total - num_bars * units_before - 1)
                // (num_bars * units)
                + 1,
            )
            splits.append({"bar_no": bar_no, "copies": bar_copies})
            units_before = units_before + bar_copies * units
            copies = copies - bar_copies
        return splits

    @F.pandas_udf("ARRAY<STRUCT<bar_no INT, copies BIGINT>>")
    def split_runs_udf(
        copies: pd.Series, units: pd.Series, cumulative: pd.Series, total: pd.Series
    ) -> pd.Series:
        return pd.Series(map(split_run, copies.tolist(), units, cumulative, total))

    total_cols = [f"{name}_total" for name in limbs]
    is_multi_limb = F.array_max(F.array(*total_cols)) > 0
    limb_arrays = (
        F.array("units", *limbs.values()),
        F.array("traded", *limbs),
        F.array("traded_total", *total_cols),
    )
    multi_limb_runs = runs.where(is_multi_limb).select(
        *runs.drop("copies").columns, F.inline(split_runs_udf("copies", *limb_arrays))
    )
    return _split_runs_across_bars(runs.where(~is_multi_limb), num_bars).unionByName(
        multi_limb_runs, allowMissingColumns=True
    )


def _volume_units() -> Column:
    """Convert the volume, or its lowest limb, to exact integer units. Every tick counts as at least one unit."""
    volume = F.col("volume")
    single_limb_units = F.greatest(
        round_half_up(volume * _UNITS_PER_VOLUME), F.lit(1)
    ).cast("bigint")
    low_limb_units = _volume_limb(0) + round_half_up(
        volume % 1 * _UNITS_PER_VOLUME
    ).cast("bigint")
    return (
        F.when(volume < _MAX_SINGLE_LIMB_VOLUME, single_limb_units)
        .otherwise(low_limb_units)
        .cast("decimal(27, 0)")
    )


def _volume_limb(bit_offset: int) -> Column:
    """Return the limb of the volume's integer part at ``bit_offset``, in units. Division by a power of two is exact."""
    return (F.col("volume") / 2.0**bit_offset % 2.0**_LIMB_BITS).cast(
        "bigint"
    ).cast("decimal(19, 0)") * _UNITS_PER_VOLUME
