"""Tests for partition pruning and data skipping when filtering a stored table by time range or symbol."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, at, get_output_row_counts
from tickweir import schemas
from tickweir.defaults import DAY, HOUR
from tickweir.functions.instants import add_duration
from tickweir.operators.retention import retain_by_age, filter_time_range
from tickweir.session import configured
from tickweir.sources.stores import TickHistory, sample_store

NUM_TICKS = 300_000
NOW = at(0) + 4 * DAY + 6 * HOUR


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Write a week of ticks in two appends, cycling through 200 symbols that include null and the empty string."""
    ts_expr = f"timestamp_seconds({at(0).timestamp():.0f} + 2 * id)"
    symbol_expr = (
        "CASE id % 200 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE concat('S', id % 200) END"
    )
    store = TickHistory(spark, tmp_path_factory.mktemp("history"))
    for start in (0, NUM_TICKS // 2):
        ticks_df = spark.range(start, start + NUM_TICKS // 2).selectExpr(
            ts_expr, "id", symbol_expr, "1D", "1D", ts_expr
        )
        store.add(ticks_df.toDF(*schemas.TICK_COLUMNS))
    return store


def count_scanned_rows(df) -> int:
    df.toArrow()
    return sum(count for node, count in get_output_row_counts(df) if node == "Scan")


def test_one_day_range_scans_two_date_partitions(spark, history, capsys):
    recent_df = filter_time_range(history.read(), NOW, at="trade_ts")
    recent_df.explain("formatted")
    (partition_filters,) = re.findall(r"PartitionFilters: .*", capsys.readouterr().out)
    assert ">= 2024-03-13" in partition_filters and "<= 2024-03-14" in partition_filters
    with configured(spark, "spark.sql.parquet.filterPushdown", False):
        assert (
            count_scanned_rows(filter_time_range(history.read(), NOW, at="trade_ts"))
            == 2 * 43_200
        )
        assert (
            count_scanned_rows(retain_by_age(history.read(), NOW, DAY, "trade_ts"))
            == NUM_TICKS - 3 * 43_200
        )
    assert recent_df.count() == 43_201


def test_range_read_lists_only_matching_partitions(history):
    recent_df = history.during(NOW - DAY, NOW)
    assert {path.split("/")[-2] for path in recent_df.inputFiles()} == {
        "trade_date=2024-03-13",
        "trade_date=2024-03-14",
    }
    assert recent_df.count() == 43_201


@pytest.mark.parametrize(
    "now", [at(0) + DAY, at(0) + 2 * DAY - timedelta(microseconds=1)]
)
def test_pruning_keeps_rows_at_midnight_boundary(history, now):
    expected_df = history.read().filter(F.col("trade_ts").between(now - HOUR, now))
    assert_tables_equal(
        filter_time_range(history.read(), now, HOUR, "trade_ts"), expected_df
    )
    assert_tables_equal(history.during(now - HOUR, now), expected_df)


def test_date_pruning_is_skipped_for_modified_timestamp_column(history):
    shifted_df = history.read().withColumn(
        "trade_ts", add_duration("trade_ts", 3 * DAY)
    )
    assert filter_time_range(shifted_df, NOW, at="trade_ts").count() == 43_201


@pytest.mark.parametrize("symbol", ["S7", "", None])
def test_symbol_filter_skips_most_rows_before_compaction(history, symbol):
    ticks_df = history.read().filter(F.col("symbol").eqNullSafe(symbol))
    assert (
        count_scanned_rows(ticks_df) < NUM_TICKS / 20
        and ticks_df.count() == NUM_TICKS / 200
    )


def test_unknown_symbol_scans_no_rows(history):
    assert count_scanned_rows(history.during(at(0), NOW, ["S70x"])) == 0


def test_sample_range_read_opens_only_matching_blocks(spark, tmp_path):
    store = sample_store(spark, tmp_path)
    store.append(
        spark.createDataFrame(
            [("up", {}, at(0) + hour * HOUR, 1.0) for hour in range(12)],
            schemas.SAMPLES,
        )
    )
    samples_df = store.during(at(0) + 3 * HOUR, at(0) + 4 * HOUR)
    assert len(samples_df.inputFiles()) == samples_df.count() == 2
