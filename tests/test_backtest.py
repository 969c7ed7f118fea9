"""Test the crossover strategy against hand-computed trades and with different block sizes and input cutoffs."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    get_data_dir,
    run_sql,
    tick,
)
from tickweir import schemas
from tickweir.operators import backtest
from tickweir.sources.dataset import load


def test_trades_fill_at_next_open_and_compound_after_fees(spark):
    # Minute -> (open, close). With 1- and 2-bar moving averages, a close above the previous close is a buy signal.
    bars = {
        0: (10, 10),
        1: (10, 11),
        5: (12, 13),
        6: (14, 12),
        7: (15, 12),
        8: (12, 16),
        9: (20, 10),
    }
    ticks = [
        tick("A", -minute - i, float(price), delay=61 * minute + 2 * i)
        for minute, prices in bars.items()
        for i, price in enumerate(prices)
    ]
    invalid_ticks = [
        tick("A", 130, 0.0),
        tick("A", 190, float("nan")),
        tick(None, 0, 1.0),
        tick(None, 60, 2.0),
    ]
    last_bar_signal_ticks = [tick("B", 0, 1.0), tick("B", 60, 2.0)]
    history_df = spark.createDataFrame(
        ticks * 2 + invalid_ticks + last_bar_signal_ticks, schemas.TICKS
    )
    assert_rows_equal(
        backtest.crossover_trades(history_df, [(1, 2)]),
        [
            ("A", 1, 2, at(300), 12.0, at(420), 15.0, 1.2475),
            ("A", 1, 2, at(540), 20.0, None, 10.0, 1.2475 * 0.499),
        ],
    )


def test_price_outlier_does_not_affect_later_moving_averages(spark):
    prices = [1e200, 1.0, 1.0, 1.0, 1.0, 1.001, 1.0, 1.0]
    history_df = spark.createDataFrame(
        [tick("A", 60 * bar, price) for bar, price in enumerate(prices)], schemas.TICKS
    )
    assert_rows_equal(
        backtest.crossover_trades(history_df, [(1, 3)], fee=0),
        [("A", 1, 3, at(360), 1.0, at(420), 1.0, 1.0)],
    )


def test_blocks_shorter_than_moving_average_window_do_not_affect_result(
    spark, monkeypatch
):
    monkeypatch.setattr(backtest, "_BARS_PER_BLOCK", 100)
    data_dir = get_data_dir("sf0.01")
    assert_tables_equal(
        backtest.crossover_trades(load(spark, data_dir, "tick_history")),
        run_sql("strategy_backtest", data_dir),
    )


def test_later_ticks_do_not_change_closed_trades(awkward_ticks):
    cutoff = at(-60 * 3600)
    closed_trades = (
        backtest.crossover_trades(awkward_ticks.filter(F.col("received_at") < cutoff))
        .dropna()
        .toArrow()
    )
    assert closed_trades.num_rows
    assert_tables_equal(
        backtest.crossover_trades(awkward_ticks).filter(F.col("exited_at") < cutoff),
        closed_trades,
    )


@pytest.mark.parametrize(
    "options",
    [{"settings": []}, {"settings": [(5, 5)]}, {"settings": [(0, 5)]}, {"fee": 1}],
)
def test_rejects_invalid_settings(awkward_ticks, options):
    with pytest.raises(ValueError):
        backtest.crossover_trades(awkward_ticks, **options)
