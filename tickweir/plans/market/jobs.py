"""Jobs that derive bars, prices, price moves and models from ticks."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickweir import commands
from tickweir.models import clusters, direction, factors, forecasts
from tickweir.operators import backtest, bars, correlation, markets, moves, prices
from tickweir.plans import BASE_CURRENCY
from tickweir.session import new_work_dir
from tickweir.sources.dataset import load
from tickweir.sources.table import Table
from tickweir.streaming.alerts import PriceMoveAlerter
from tickweir.streaming.bars import ClosedBarAggregator, UpdatingBarAggregator
from tickweir.streaming.lookups import NextPriceLookup
from tickweir.streaming.replay import Replay

# Train/test split: price models are trained on trades before this timestamp and evaluated on the rest.
TEST_FROM = datetime(2024, 3, 8, tzinfo=timezone.utc)


def ohlcv_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write OHLCV bars at one-minute, five-minute, hourly and daily intervals."""
    time_bars = bars.build_time_bars(_ticks(spark, data_dir))
    table = Table(
        spark,
        f"{work_dir or new_work_dir(spark, 'bars')}/bars",
        time_bars.schema,
        "width_s",
    )
    table.replace(time_bars)
    return table.read()


def minute_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one-minute bars directly from the topic, updating a stored bar when a late tick arrives."""
    work_dir = new_work_dir(spark, "bars")
    replay = Replay(
        f"{work_dir}/replay",
        records=(load(spark, data_dir, "topic_records"), "sent_at"),
    )
    replay.play(lambda: commands.keep_bars(spark, replay.inbox("records"), work_dir))
    return UpdatingBarAggregator(spark, work_dir).read()


def closed_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit finalized one-minute bars, and separately store ticks that arrive after their bar has closed."""
    work_dir = new_work_dir(spark, "bars")
    replay = Replay(
        f"{work_dir}/replay", ticks=(_ticks(spark, data_dir), "received_at")
    )
    aggregator = ClosedBarAggregator(spark, work_dir)
    replay.play(lambda: aggregator.start(replay.stream("ticks")), aggregator.clock)
    return aggregator.bars.read()


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's trading day into 50 bars of roughly equal volume."""
    return bars.volume_bars(_ticks(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each instrument's daily volume by price band."""
    return bars.volume_profile(
        _ticks(spark, data_dir), load(spark, data_dir, "instruments")
    )


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's price to one-minute intervals, forward-filling for up to 15 minutes."""
    return prices.price_grid(_ticks(spark, data_dir))


def price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each historical price lookup to the latest price known at request time."""
    return prices.price_as_of(
        load(spark, data_dir, "price_lookups"), _ticks(spark, data_dir)
    )


def next_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lookup and tick streams, matching each lookup to the first price in the next 60 seconds."""
    work_dir = new_work_dir(spark, "lookups")
    lookups = load(spark, data_dir, "price_lookups")
    ticks = _ticks(spark, data_dir)
    replay = Replay(
        f"{work_dir}/replay",
        lookups=(lookups, "asked_at"),
        ticks=(ticks, "received_at"),
    )
    matcher = NextPriceLookup(spark, work_dir)
    replay.play(lambda: matcher.start(replay.stream("lookups"), replay.stream("ticks")))
    return matcher.read()


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-minute volume-weighted average price (VWAP) at each trade time."""
    return prices.rolling_vwap(_ticks(spark, data_dir))


def twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP) for each symbol."""
    return prices.twap(_ticks(spark, data_dir))


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each symbol's one-minute closes."""
    return prices.exponential_moving_averages(_ticks(spark, data_dir))


def strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    margin: float = backtest.MARGIN,
    fee: float = backtest.FEE,
) -> DataFrame:
    """Backtest three moving-average crossover settings without look-ahead, returning trades and equity net of fees."""
    return backtest.crossover_trades(_ticks(spark, data_dir), margin=margin, fee=fee)


def price_downsampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's price series to within a 0.5% tolerance, for charts and archives."""
    return prices.downsample(_ticks(spark, data_dir))


def price_move_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a symbol's price has moved 1% since its last alert."""
    work_dir = new_work_dir(spark, "moves")
    replay = Replay(
        f"{work_dir}/replay", ticks=(_ticks(spark, data_dir), "received_at")
    )
    alerter = PriceMoveAlerter(spark, work_dir)
    replay.play(lambda: alerter.start(replay.stream("ticks")))
    return alerter.alerts.read()


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split hourly volume into buys and sells by the last price change (tick rule), since ticks have no trade side."""
    return moves.order_flow(_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute returns."""
    return moves.realized_volatility(_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown over its full history."""
    return moves.max_drawdown(_ticks(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five symbols with the largest price moves in each hour."""
    return moves.top_movers(_ticks(spark, data_dir))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades per symbol and day."""
    return moves.largest_trades(_ticks(spark, data_dir))


def frequent_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade sizes that recur in at least 1% of a symbol's ticks. The counts are exact."""
    return markets.frequent_sizes(_ticks(spark, data_dir)).withColumnRenamed(
        "ticks", "count_estimate"
    )


def venue_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's price spread across venues per minute."""
    return markets.venue_spreads(
        _ticks(spark, data_dir), load(spark, data_dir, "instruments")
    )


def turnover_rollup(
    spark: SparkSession, data_dir: str, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Roll up turnover in ``base_currency`` by day, venue and asset, with subtotals."""
    return markets.turnover_rollup(
        _ticks(spark, data_dir), load(spark, data_dir, "instruments"), base_currency
    )


def asset_cross_rates(
    spark: SparkSession, data_dir: str, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Value each asset in ``base_currency`` using the latest prices along the shortest path of traded pairs."""
    return markets.cross_rates(
        _ticks(spark, data_dir), load(spark, data_dir, "instruments"), base_currency
    )


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of hourly returns between symbols."""
    return correlation.return_correlations(_ticks(spark, data_dir))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are strongly correlated, directly or transitively (connected components)."""
    return correlation.correlated_groups(_ticks(spark, data_dir))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three common factors from hourly returns, with each symbol's factor loadings."""
    return factors.market_factors(_ticks(spark, data_dir))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign symbols to four clusters by activity, trade value and price range."""
    return clusters.cluster_symbols(_ticks(spark, data_dir))


def volatility_forecast(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train a model to predict the size of each symbol's next hourly price move, and evaluate it on later days."""
    return forecasts.volatility_forecast(_ticks(spark, data_dir), test_from)


def price_direction(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train a model to predict the probability that a symbol's next minute bar closes higher, and score later days."""
    return direction.predict_price_direction(_ticks(spark, data_dir), test_from)


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tick_history")
