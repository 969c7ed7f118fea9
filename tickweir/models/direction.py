"""Predict the probability that a symbol's next minute bar closes higher."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import MINUTE
from tickweir.functions.instants import floor_to
from tickweir.models.linear import weighted_sum_sql, fit_logistic_regression
from tickweir.operators.ordered import TimeSlices
from tickweir.operators.ticks import last_tick, filter_valid_prices
from tickweir.session import materialize

FEATURES = ("last_move", "place_in_range", "log_ticks")


def build_direction_examples(ticks: DataFrame) -> DataFrame:
    """Return the features, ``went_up`` label and ``next_start`` of each minute bar with a previous and a next bar."""
    bars = (
        filter_valid_prices(ticks)
        .groupBy(floor_to("trade_ts", MINUTE).alias("minute_start"), "symbol")
        .agg(
            last_tick()["price"].alias("close"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.log(F.count("*")).alias("log_ticks"),
        )
    )
    return (
        TimeSlices(["symbol"], "minute_start")
        .with_neighbours(bars, "close")
        .select(
            "symbol",
            "minute_start",
            F.expr("signum(close - previous.close) AS last_move"),
            F.expr(
                "if(high = low, 0.5, (close - low) / (high - low)) AS place_in_range"
            ),
            "log_ticks",
            F.expr("next.close > close AS went_up"),
            F.expr("next.minute_start AS next_start"),
        )
        .filter("last_move IS NOT NULL AND went_up IS NOT NULL")
    )


def predict_price_direction(
    ticks: DataFrame, test_from: datetime, l2_penalty: float = 0.0005
) -> DataFrame:
    """Score the bars from ``test_from`` onward with a logistic regression trained on labels known before then.

    The model minimizes the mean log loss plus ``l2_penalty`` times the squared weights. The probability
    is null unless the training set contains both classes.
    """
    examples = materialize(build_direction_examples(ticks))
    train_df = examples.filter(F.col("next_start") < test_from)
    probability_sql = "double(NULL)"
    if train_df.selectExpr("any(went_up) AND NOT every(went_up)").first()[0]:
        penalties = {"1": 0.0, **dict.fromkeys(FEATURES, l2_penalty)}
        probability_sql = f"1 / (1 + exp(-({weighted_sum_sql(penalties, fit_logistic_regression(train_df, penalties, 'went_up'))})))"
    test_df = examples.filter(F.col("minute_start") >= test_from)
    return test_df.selectExpr(
        "symbol", "minute_start", "went_up", f"{probability_sql} AS probability"
    )
