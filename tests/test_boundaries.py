"""Hand-computed boundary cases for the watchdog, retention policies and range queries."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, make_record, rows, tick
from tickweir import schemas
from tickweir.defaults import CURRENT_RANGE, MINUTE, TOPIC_MAX_AGE
from tickweir.operators import liveness, prices, retention, series

STEADY_SAMPLES = {60: 1060, 120: 1120, 180: 1180, 240: 1240, 300: 1300}

# Case name -> (samples as {second: value}, expected five-minute increase at second 300).
COUNTER_CASES = {
    "steady": (STEADY_SAMPLES, 300),
    "left edge excluded": ({0: 0, **STEADY_SAMPLES}, 300),
    "reset": ({60: 100, 120: 160, 180: 20, 240: 80, 300: 140}, 250),
    "not extended below zero": ({60: 10, 120: 70, 180: 130, 240: 190, 300: 250}, 250),
    "short series": ({120: 1000, 180: 1060}, 120),
    "edge exactly 1.1 spacings away": (
        {66: 1000, 126: 1060, 186: 1120, 246: 1180},
        264,
    ),
    "flat": ({240: 5, 300: 5}, 0),
    "one sample": ({300: 5}, None),
}


def samples(spark, **counters):
    data = [
        ("m", {"case": name}, at(t), float(v))
        for name, values in counters.items()
        for t, v in values.items()
    ]
    return spark.createDataFrame(data, schemas.SAMPLES)


@pytest.fixture(scope="module")
def increases(spark):
    counters_df = series.to_series(
        samples(spark, **{name: values for name, (values, _) in COUNTER_CASES.items()}),
        "case",
    )
    return dict(
        rows(
            series.increase(counters_df, CURRENT_RANGE).filter(F.col("ts") == at(300)),
            "case",
            "sample_value",
        )
    )


@pytest.mark.parametrize("case", COUNTER_CASES)
def test_increase(increases, case):
    assert increases.get(case) == pytest.approx(COUNTER_CASES[case][1])


def test_stale_series_is_forward_filled_for_four_steps(spark):
    rates_df = series.rate(
        series.to_series(samples(spark, steady=STEADY_SAMPLES)), CURRENT_RANGE
    )
    assert rows(rates_df, "ts")[-1] == (at(480),)
    assert rows(series.last_over_time(rates_df, CURRENT_RANGE), "ts")[-1] == (at(720),)


@pytest.mark.parametrize("span, step", [(90, 60), (20, 60), (70, 7)])
def test_range_need_not_be_multiple_of_step(spark, span, step):
    seconds = range(0, 3000, 25)
    gauge_df = series.to_series(samples(spark, gauge=dict.fromkeys(seconds, 1)))
    counts_df = series.aggregate_over_time(
        gauge_df, timedelta(seconds=span), timedelta(seconds=step), n=F.count("*")
    )
    eval_times = [t for t in range(3200) if at(t).timestamp() % step == 0]
    expected = [
        (at(t), n)
        for t in eval_times
        if (n := sum(t - span < second <= t for second in seconds))
    ]
    assert_rows_equal(counts_df.select("ts", "n"), expected)


def test_label_sets_with_ambiguous_string_form_remain_distinct(spark):
    data = [("m", {"a": "1,b=2"}, at(0), 1.0), ("m", {"a": "1", "b": "2"}, at(0), 2.0)]
    gauges_df = series.to_series(spark.createDataFrame(data, schemas.SAMPLES))
    assert rows(series.last_over_time(gauges_df, MINUTE), "sample_value") == [
        (1.0,),
        (2.0,),
    ]


def test_last_not_null_skips_null_and_nan_but_not_infinity(spark):
    data = [
        (at(second), value)
        for second, value in enumerate([1.0, math.inf, None, math.nan])
    ]
    assert_rows_equal(
        series.last_not_null(
            spark.createDataFrame(data, "ts TIMESTAMP, sample_value DOUBLE")
        ),
        [data[1]],
    )


def test_watchdog_timeout_is_exclusive_and_rearms_after_alert(spark):
    events = [(1, at(second), True) for second in (0, 60, 121, 241, 422)] + [
        (1, at(300), False)
    ]
    events_df = spark.createDataFrame(
        events, "feed_id BIGINT, received_at TIMESTAMP, is_beat BOOLEAN"
    )
    expected_stalls = [
        (1, at(start), at(end), (end - start) * 1000)
        for start, end in [(60, 121), (121, 241), (241, 422)]
    ]
    assert_rows_equal(liveness.detect_stalls(events_df, at(482)), expected_stalls)
    assert rows(liveness.stall_alerts(events_df, at(482)), "fired_at") == [
        (at(t),) for t in (120, 181, 301, 361, 421)
    ]


def test_retention_age_limit_is_inclusive(spark):
    records_df = spark.createDataFrame(
        [make_record(0, age, b"", -age) for age in (-5, 899, 900, 901)], schemas.RECORDS
    )
    retained_df = retention.retain_by_age(records_df, at(0), TOPIC_MAX_AGE, "sent_at")
    assert rows(retained_df, "record_offset") == [(-5,), (899,), (900,)]


@pytest.mark.parametrize("budget, kept", [(200, [(2,), (3,)]), (199, [(3,)]), (99, [])])
def test_retention_size_limit_is_inclusive(spark, budget, kept):
    records_df = spark.createDataFrame(
        [make_record(0, offset, b"x" * 100) for offset in (0, 1, 2, 3, 3)],
        schemas.RECORDS,
    )
    assert rows(retention.retain_by_size(records_df, budget), "record_offset") == kept


def test_out_of_order_tick_does_not_replace_latest_price(spark):
    ticks = [
        tick("A", 2, 12.0, delay=1),
        tick("A", 2, 11.0, delay=2),
        tick("A", 1, 13.0, delay=9),
        tick("A", 3, None),
    ]
    assert_rows_equal(
        prices.latest_price(spark.createDataFrame(ticks, schemas.TICKS)), [ticks[1]]
    )


def test_volume_outlier_does_not_affect_vwap_after_leaving_window(spark):
    ticks = [
        tick("A", 10, 1.0, 1e20),
        tick("A", 200, 2.0, 1e-6),
        tick("A", 310, 4.0, 1e-6),
    ]
    last_vwap_df = prices.rolling_vwap(
        spark.createDataFrame(ticks, schemas.TICKS)
    ).filter(F.col("trade_ts") == at(310))
    assert_rows_equal(last_vwap_df, [("A", at(310), 2, 2e-6, 3.0)])
