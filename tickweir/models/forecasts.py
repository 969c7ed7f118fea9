"""Forecasts of message throughput, price volatility, and time until disks are full."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.defaults import DAY, HOUR
from tickweir.functions.instants import (
    floor_to,
    micros,
    micros_between,
    period_index,
    period_start,
)
from tickweir.models.linear import (
    fit_exact_least_squares,
    fit_least_absolute_error,
    weighted_sum_sql,
)
from tickweir.operators.correlation import MIN_HOURS
from tickweir.operators.hosts import DISK_AVAILABLE
from tickweir.operators.offsets import offset_bitmask, offset_word_index
from tickweir.operators.ordered import TimeSlices, exact_medians, with_previous_period
from tickweir.operators.series import (
    SERIES_ID,
    select_series,
    to_series,
    with_series_names,
)
from tickweir.operators.ticks import last_tick, filter_valid_prices
from tickweir.session import broadcast_if_small, materialize

# A close further than this from its hour's mean log price is treated as a bad tick that is expected to revert.
_CLOSE_DEVIATION_THRESHOLD = 0.04

# Caps a symbol's contribution to market volatility at this multiple of its median absolute return.
_MAX_VOLATILITY_RATIO = 4
_RECENT_HOURS = 5

# Each partition's periods are windowed in blocks of this size, each padded with the preceding lookback periods.
PERIODS_PER_BLOCK = 4096


def throughput_forecast(
    records: DataFrame,
    test_from: datetime,
    period: timedelta = timedelta(minutes=10),
    lookback: int = 6,
) -> DataFrame:
    """Return each partition's actual and predicted record count for the periods from ``test_from`` onward.

    A single linear model for all partitions of the topic is trained on earlier periods. Its features are the
    previous count and the mean of the previous ``lookback`` counts. Empty periods count as 0.
    """
    examples = _build_count_features(
        materialize(_period_counts(records, period)), lookback
    )
    examples = examples.withColumn("period_start", period_start("period", period))
    features = {
        "1": Fraction(1),
        "previous": Fraction(1),
        "recent": Fraction(1, lookback),
    }
    is_test = F.col("period_start") >= test_from
    weights = fit_exact_least_squares(examples.filter(~is_test), features, "records")
    prediction_sql = (
        f"greatest({weighted_sum_sql(features, weights)}, 0)"
        if weights
        else "double(NULL)"
    )
    return examples.filter(is_test).selectExpr(
        "partition_id", "period_start", "records", f"{prediction_sql} AS predicted"
    )


def volatility_forecast(
    ticks: DataFrame, test_from: datetime, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Return the actual and predicted absolute hourly log returns from ``test_from`` onward.

    The forecast is a linear combination of the symbol's median absolute return in training, its recent
    median, market-wide volatility in the previous hour, and the expected reversion from an outlier close.
    Returns are heavy-tailed, so the fit minimizes absolute error, using the hours that end by ``test_from``.
    """
    is_train = F.col("hour") < period_index(F.lit(test_from), HOUR)
    examples = materialize(
        _build_volatility_features(
            materialize(_absolute_returns(ticks)), is_train, min_hours
        )
    )
    initial_weights = {"typical": 1, "recent": 0, "market": 0, "rebound": 1}
    weights = fit_least_absolute_error(
        examples.filter(is_train), initial_weights, "actual"
    )
    return examples.select(
        "symbol",
        period_start("hour", HOUR).alias("hour_start"),
        "actual",
        F.expr(
            f"greatest({weighted_sum_sql(initial_weights, weights)}, 0) AS predicted"
        ),
    ).filter(F.col("hour_start") >= test_from)


def disk_fill_forecast(
    samples: DataFrame, now: datetime, horizon: timedelta = DAY
) -> DataFrame:
    """Fit a linear trend to each file system's free bytes, and predict them at ``now + horizon`` and the hours until full."""
    disks = select_series(samples, DISK_AVAILABLE)
    trends = (
        to_series(disks)
        .withColumn("hours", micros_between(F.lit(now), "ts") / micros(HOUR))
        .groupBy(*SERIES_ID)
        .agg(
            F.count("*").alias("samples"),
            F.expr(
                "if(min(sample_value) = max(sample_value), 0, regr_slope(sample_value, hours)) AS bytes_per_hour"
            ),
            F.avg("sample_value").alias("mean_bytes"),
            F.avg("hours").alias("mean_hours"),
        )
        .filter("samples > 1")
        .withColumn("bytes_now", F.expr("mean_bytes - bytes_per_hour * mean_hours"))
        .selectExpr(
            *SERIES_ID,
            "samples",
            "bytes_per_hour",
            f"bytes_now + bytes_per_hour * {horizon / HOUR}D AS predicted_bytes",
            "if(bytes_per_hour < 0, -bytes_now / bytes_per_hour, NULL) AS hours_left",
        )
    )
    return with_series_names(trends, disks).drop("metric")


def _period_counts(records: DataFrame, period: timedelta) -> DataFrame:
    """Count distinct records per partition and period. Offsets are shuffled as bitmaps, 64 per row."""
    return (
        records.groupBy(
            "partition_id",
            period_index("sent_at", period).alias("period"),
            offset_word_index(),
        )
        .agg(F.bit_count(F.bit_or(offset_bitmask())).alias("distinct_offsets"))
        .groupBy("partition_id", "period")
        .agg(F.sum("distinct_offsets").alias("records"))
    )


def _build_count_features(counts: DataFrame, lookback: int) -> DataFrame:
    """Return the count, its lag (``previous``) and rolling sum (``recent``) for each period with a full ``lookback``."""
    min_period, max_period = counts.selectExpr(
        "coalesce(min(period), 0)", "coalesce(max(period), 0)"
    ).first()
    grid = (
        counts.select("partition_id")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({min_period}L, {max_period}L, {PERIODS_PER_BLOCK})) AS block",
        )
        .selectExpr(
            "*",
            f"explode(sequence(block - {lookback}, block + {PERIODS_PER_BLOCK - 1})) AS period",
        )
        .filter(F.col("period") <= max_period)
    )
    window = Window.partitionBy("block", "partition_id").orderBy("period")
    return (
        grid.join(counts, ["partition_id", "period"], "left")
        .fillna(0, "records")
        .withColumn("previous", F.lag("records").over(window))
        .withColumn("recent", F.sum("records").over(window.rowsBetween(-lookback, -1)))
        .filter(F.col("period") >= F.greatest("block", F.lit(min_period + lookback)))
        .drop("block")
    )


def _absolute_returns(ticks: DataFrame) -> DataFrame:
    """Compute each absolute hourly log return (``actual``) and the prior close's deviation from its hour's mean (``stray``)."""
    hourly_bars = (
        filter_valid_prices(ticks)
        .groupBy(floor_to("trade_ts", HOUR).alias("hour_start"), "symbol")
        .agg(last_tick()["price"].alias("close"), F.avg(F.log("price")).alias("level"))
    )
    return with_previous_period(hourly_bars, ["symbol"], "hour_start", HOUR).select(
        "symbol",
        "hour_start",
        period_index("hour_start", HOUR).alias("hour"),
        F.expr("abs(ln(close / before.close)) AS actual"),
        F.expr("abs(ln(before.close) - before.level) AS stray"),
    )


def _build_volatility_features(
    abs_returns: DataFrame, is_train: Column, min_hours: int
) -> DataFrame:
    """Build the features known before each return, for symbols with at least ``min_hours`` training returns."""
    medians = exact_medians(
        abs_returns.filter(is_train & F.col("actual").isNotNull()), ["symbol"], "actual"
    )
    medians = materialize(
        medians.filter(F.col("count") >= min_hours).selectExpr(
            "symbol", "median AS typical"
        )
    )
    eligible_returns = abs_returns.join(broadcast_if_small(medians), "symbol")
    with_history = TimeSlices(["symbol"], "hour_start").with_recent(
        eligible_returns, "last", "actual", _RECENT_HOURS
    )
    with_history = with_history.withColumn(
        "last", F.sort_array(F.array_compact("last"))
    )
    volatility_ratio = F.expr(
        f"avg(if(typical > 0, least(actual / typical, {_MAX_VOLATILITY_RATIO}), NULL)) AS unrest"
    )
    market_volatility = eligible_returns.groupBy(F.expr("hour + 1 AS hour")).agg(
        volatility_ratio
    )
    return with_history.join(market_volatility, "hour", "left").selectExpr(
        "symbol",
        "hour",
        "actual",
        "typical",
        "coalesce((get(last, (size(last) - 1) DIV 2) + get(last, size(last) DIV 2)) / 2, typical) AS recent",
        "typical * coalesce(unrest, 1) AS market",
        f"if(stray > {_CLOSE_DEVIATION_THRESHOLD}, stray, 0) AS rebound",
    )
