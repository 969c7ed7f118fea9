"""Cross-instrument analytics: venue spreads, turnover, cross rates and frequent trade sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.defaults import HOUR, MINUTE
from tickweir.functions.amounts import is_positive
from tickweir.functions.instants import floor_to, utc_date
from tickweir.operators.graph import shortest_path_products
from tickweir.operators.ticks import last_tick, filter_valid_prices, traded
from tickweir.session import materialize


def venue_spreads(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the lowest and highest venue close per asset pair, for minutes in which multiple venues traded it."""
    group_keys = ("minute_start", "base_asset", "quote_asset")
    return (
        filter_valid_prices(ticks)
        .withColumn("minute_start", floor_to("trade_ts", MINUTE))
        .join(instruments, "symbol")
        .groupBy(*group_keys, "venue")
        .agg(last_tick()["price"].alias("price"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("venues"),
            F.expr("min_by(venue, struct(price, venue)) AS low_venue"),
            F.min("price").alias("low_price"),
            F.expr("min_by(venue, struct(-price, venue)) AS high_venue"),
            F.max("price").alias("high_price"),
        )
        .filter("venues > 1")
        .selectExpr("base_asset", "quote_asset", "* EXCEPT (base_asset, quote_asset)")
        .withColumn("spread", F.expr("(high_price - low_price) / low_price"))
    )


def turnover_rollup(
    ticks: DataFrame, instruments: DataFrame, cash_asset: str
) -> DataFrame:
    """Roll up turnover in ``cash_asset`` by day, venue and base asset, with subtotals.

    Other quote assets are converted at their volume-weighted average price (VWAP) in ``cash_asset`` for
    the same hour. Ticks whose quote asset has no such rate are counted in ``unvalued_ticks``.
    """
    hourly_totals = materialize(
        traded(ticks)
        .groupBy("symbol", floor_to("trade_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("ticks"),
            F.sum("volume").alias("volume"),
            F.expr("sum(price * volume) AS value"),
        )
        .join(instruments, "symbol")
    )
    is_cash_quoted = F.col("quote_asset") == cash_asset
    rates = (
        hourly_totals.filter(is_cash_quoted)
        .groupBy(F.col("base_asset").alias("quote_asset"), "hour_start")
        .agg(F.expr("sum(value) / sum(volume) AS rate"))
    )
    with_rates = hourly_totals.join(
        rates, ["quote_asset", "hour_start"], "left"
    ).withColumns(
        {
            "rate": F.when(is_cash_quoted, 1.0).otherwise(F.col("rate")),
            "trade_date": utc_date("hour_start"),
        }
    )
    # Spark's rollup emits no grand total for empty input, so add a zero-tick placeholder row to guarantee one.
    placeholder = ticks.sparkSession.sql("SELECT 0L AS ticks")
    return (
        with_rates.unionByName(placeholder, allowMissingColumns=True)
        .rollup("trade_date", "venue", "base_asset")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.expr("sum(if(rate IS NULL, ticks, 0)) AS unvalued_ticks"),
            F.expr("coalesce(sum(value * rate), 0) AS turnover"),
        )
        .filter("ticks > 0 OR grouping(trade_date) = 1")
    )


def cross_rates(ticks: DataFrame, instruments: DataFrame, cash_asset: str) -> DataFrame:
    """Compute each asset's rate in ``cash_asset`` from the latest prices along the shortest path of traded pairs."""
    bidirectional_edges_sql = """inline(array(
        struct(quote_asset AS source, base_asset AS node, symbol AS via, price AS factor),
        struct(base_asset AS source, quote_asset AS node, symbol AS via, 1 / price AS factor)))"""
    latest_prices = (
        filter_valid_prices(ticks)
        .groupBy("symbol")
        .agg(last_tick()["price"].alias("price"))
    )
    rates = shortest_path_products(
        latest_prices.join(instruments, "symbol").selectExpr(bidirectional_edges_sql),
        cash_asset,
    )
    assets = instruments.selectExpr(
        "explode(array(base_asset, quote_asset)) AS node"
    ).distinct()
    return assets.join(rates, "node", "left").toDF(
        "asset", "hops", "via_symbol", "rate"
    )


def frequent_sizes(ticks: DataFrame, k: int = 100) -> DataFrame:
    """Return the heavy-hitter volumes that account for at least ``1 / k`` of a symbol's ticks, with exact counts.

    At most ``k`` volumes can qualify, so each task emits only its top ``k`` per symbol.
    """
    valid_ticks = ticks.filter(F.col("symbol").isNotNull() & is_positive("volume"))
    return (
        valid_ticks.groupBy("symbol", "volume")
        .agg(F.count("*").alias("ticks"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("symbol").orderBy(F.desc("ticks"), "volume")
            ),
        )
        .filter(F.col("place") <= k)
        .join(
            valid_ticks.groupBy("symbol").agg(F.count("*").alias("symbol_ticks")),
            "symbol",
        )
        .filter(F.col("ticks") * k >= F.col("symbol_ticks"))
        .select("symbol", "volume", "symbol_ticks", "ticks")
    )
