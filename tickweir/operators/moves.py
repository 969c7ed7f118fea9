"""Price movement analytics: spikes, order flow, volatility, drawdowns and rankings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickweir.defaults import HOUR
from tickweir.functions.instants import floor_to, utc_date
from tickweir.operators.ordered import SLICE_COLUMN, Slices
from tickweir.operators.ticks import (
    TRADE_ORDER,
    closes,
    first_tick,
    last_tick,
    filter_valid_prices,
    traded,
)


def price_spikes(
    ticks: DataFrame, radius: int = 10, threshold: float = 0.05
) -> DataFrame:
    """Return ticks whose log price deviates by more than ``threshold`` from the centred rolling median.

    The window covers the tick and ``radius`` ticks on each side. Interior ticks are evaluated within their
    slice, and the few near a slice boundary in a second pass over all boundary rows. Duplicates are capped at
    ``radius + 1`` copies: such a tick is already its own median, and further copies fall outside its
    neighbours' windows, so they cannot affect the result and need not be sorted.
    """
    valid_ticks = filter_valid_prices(ticks)
    slices = Slices(valid_ticks, ["symbol"], TRADE_ORDER)
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(radius + 1))))
    sliced_ticks = (
        slices.assign(slices.combine(valid_ticks, count=F.lit(1)))
        .withColumn("count", copies)
        .drop("count")
    )

    def collect_window_prices(window: WindowSpec) -> Column:
        return F.collect_list("price").over(window.rowsBetween(-radius, radius))

    def is_near_boundary(distance: int) -> Column:
        before, after = (
            F.lag("price", offset).over(slices.window)
            for offset in (distance, -distance)
        )
        return before.isNull() | after.isNull()

    interior_ticks = sliced_ticks.withColumn(
        "near", collect_window_prices(slices.window)
    ).filter(F.size("near") > 2 * radius)
    row_number = F.row_number().over(slices.window)
    boundary_ticks = (
        sliced_ticks.withColumns(
            {
                "place": row_number,
                "at_end": is_near_boundary(radius),
                "needed": is_near_boundary(2 * radius),
            }
        )
        .filter("needed")
        .withColumn(
            "near",
            collect_window_prices(
                Window.partitionBy("symbol").orderBy(SLICE_COLUMN, "place")
            ),
        )
        .filter("at_end")
    )
    return (
        interior_ticks.union(boundary_ticks.select(*interior_ticks.columns))
        # Most windows have too narrow a price range to contain a spike, so filter them out before sorting.
        .filter(F.expr("ln(array_max(near) / array_min(near))") > threshold / 2)
        .select(
            "symbol", *TRADE_ORDER, _median(F.sort_array("near")).alias("local_median")
        )
        .filter(F.expr("abs(ln(price / local_median))") > threshold)
    )


def order_flow(ticks: DataFrame) -> DataFrame:
    """Split each symbol's hourly volume into buys and sells by the tick rule (direction of the last price change).

    Each segment (the part of a slice within one hour) is aggregated independently. Only the volume before its
    first price change depends on earlier ticks, and that is classified afterwards from the segment summaries.
    """
    valid_ticks = traded(ticks)
    slices = Slices(valid_ticks, ["symbol"], TRADE_ORDER)
    segment_keys = ("hour_start", "symbol", SLICE_COLUMN)
    segment_window = Window.partitionBy(*segment_keys).orderBy(*TRADE_ORDER)
    segments = (
        slices.assign(slices.combine(valid_ticks, volume="volume"))
        .withColumn("hour_start", floor_to("trade_ts", HOUR))
        .withColumn(
            "change",
            _price_direction(F.lag("price").over(segment_window), F.col("price")),
        )
        .withColumn("side", F.last("change", ignorenulls=True).over(segment_window))
        .groupBy(*segment_keys)
        .agg(
            F.expr("sum(if(side > 0, volume, 0)) AS bought"),
            F.expr("sum(if(side < 0, volume, 0)) AS sold"),
            F.expr("sum(if(side IS NULL, volume, 0)) AS unsettled"),
            first_tick()["price"].alias("first_price"),
            F.max(F.struct(*TRADE_ORDER, "side")).alias("last"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy(SLICE_COLUMN, "hour_start")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_side = F.last(F.coalesce("last.side", "change"), ignorenulls=True).over(
        preceding_window
    )
    return (
        segments.withColumn(
            "change",
            _price_direction(
                F.lag("last.price").over(symbol_window), F.col("first_price")
            ),
        )
        .withColumn("side", F.coalesce("change", previous_side))
        .groupBy("symbol", "hour_start")
        .agg(
            F.expr("sum(bought + if(side > 0, unsettled, 0)) AS buy_volume"),
            F.expr("sum(sold + if(side < 0, unsettled, 0)) AS sell_volume"),
            F.expr("sum(if(side IS NULL, unsettled, 0)) AS unsided_volume"),
        )
    )


def realized_volatility(
    ticks: DataFrame, period: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute the square root of the summed squared log returns between non-empty periods, per symbol and day."""
    previous_close = F.lag("close_price").over(
        Window.partitionBy("symbol", "trade_date").orderBy("period")
    )
    return (
        closes(ticks, period, "period")
        .withColumn("trade_date", utc_date("period"))
        .withColumn("change", F.log(F.col("close_price") / previous_close))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("change").alias("return_count"),
            F.expr("sqrt(sum(change * change)) AS volatility"),
        )
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Return each symbol's largest peak-to-trough decline, breaking ties by the earliest trough."""
    valid_ticks = filter_valid_prices(ticks)
    slices = Slices(valid_ticks, ["symbol"], TRADE_ORDER)
    peak_sort_key = F.expr("struct(price, -unix_micros(trade_ts) AS earliness)")
    return (
        slices.running_max(slices.combine(valid_ticks), "peak", peak_sort_key)
        .withColumn("change", F.expr("price / peak.price - 1"))
        .groupBy("symbol")
        .agg(F.min(F.struct("change", *TRADE_ORDER, "peak")).alias("trough"))
        .selectExpr(
            "symbol",
            "abs(trough.change) AS drawdown",
            "trough.peak.price AS peak_price",
            "timestamp_micros(-trough.peak.earliness) AS peak_ts",
            "trough.price AS trough_price",
            "trough.trade_ts AS trough_ts",
        )
    )


def top_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` symbols per hour by absolute percentage price change."""
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.abs("price_change").desc(), "symbol"
    )
    return (
        filter_valid_prices(ticks)
        .groupBy(floor_to("trade_ts", HOUR).alias("hour_start"), "symbol")
        .agg(
            first_tick()["price"].alias("open_price"),
            last_tick()["price"].alias("close_price"),
        )
        .filter("open_price != close_price")
        .withColumn("price_change", F.expr("close_price / open_price - 1"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "hour_start", "place", "symbol", "open_price", "close_price", "price_change"
        )
    )


def largest_trades(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` trades by volume per symbol and day. Each task emits only its local ``top_n`` per group."""
    group_keys = ["symbol", "trade_date"]
    valid_ticks = traded(ticks).withColumn("trade_date", utc_date("trade_ts"))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("volume"), *TRADE_ORDER
    )
    return (
        valid_ticks.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(
            valid_ticks.groupBy(*group_keys).agg(F.sum("volume").alias("day_volume")),
            group_keys,
        )
        .selectExpr(
            *group_keys,
            "place",
            "trade_ts",
            "price",
            "volume",
            "volume / day_volume AS volume_share"
        )
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def _price_direction(previous_price: Column, current_price: Column) -> Column:
    """Return 1 for an uptick, -1 for a downtick, and null otherwise."""
    return F.when(current_price > previous_price, 1).when(
        current_price < previous_price, -1
    )
