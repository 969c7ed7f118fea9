"""Check that work stays balanced under key, timestamp or duplicate-row skew, and that scans read only what they need."""

import re
from collections import Counter
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_tables_equal,
    at,
    get_data_dir,
    get_output_row_counts,
    run_sql,
)
from tickweir.defaults import HOUR
from tickweir.operators import greatest, ordered, prices, series
from tickweir.operators.ordered import SLICE_COLUMN, Slices, TimeSlices
from tickweir.operators.retention import peak_retention_usage
from tickweir.operators.temporal import max_as_of
from tickweir.plans.catalog import jobs
from tickweir.session import (
    broadcast_if_small,
    configured,
    get_shared_dir,
    new_work_dir,
)

NUM_ROWS = 600_000

# SQL expressions for (key, second, price). Each case concentrates a third of all rows in one hotspot.
SKEW_CASES = {
    "key": ("if(id % 3 = 0, 0, id % 1000)", "id", "1"),
    "instant": ("if(id % 3 = 0, 0, id % 1000)", "if(id % 3 = 0, 5, id)", "id"),
    "few rows": ("if(id % 3 = 0, -1, id % 1000)", "if(id % 3 = 0, id % 200, id)", "1"),
    "row": ("if(id % 3 = 0, 0, id % 1000)", "if(id % 3 = 0, 5, id)", "1"),
}


def plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def slice_sizes(monkeypatch):
    """Record the row count of every slice assigned during the test."""
    sizes, original_assign = [], Slices.assign

    def assign_spy(slices, df):
        sliced_df = original_assign(slices, df)
        sizes.extend(
            row["count"]
            for row in sliced_df.groupBy(*slices.keys, SLICE_COLUMN).count().collect()
        )
        return sliced_df

    monkeypatch.setattr(Slices, "assign", assign_spy)
    return sizes


@pytest.mark.parametrize("spot", SKEW_CASES)
def test_slice_size_is_bounded_under_skew(spark, spot):
    df = (
        spark.range(NUM_ROWS)
        .selectExpr(*SKEW_CASES[spot])
        .toDF("key", "second", "price")
    )
    slices = Slices(df, ["key"], ["second", "price"])
    grouped = slices.assign(slices.combine(df, copies=F.lit(1))).groupBy(
        "key", SLICE_COLUMN
    )
    max_size, total = (
        grouped.agg(F.count("*").alias("n"), F.sum("copies").alias("c"))
        .agg(F.max("n"), F.sum("c"))
        .first()
    )
    assert max_size < NUM_ROWS / 30
    assert total == NUM_ROWS


def test_sliced_running_aggregates_and_lag_match_window_functions(spark, fine_slices):
    columns = (
        "id % 7 % 4 AS key",
        "id * 7919 % 3001 AS place",
        "nullif(id % 97, 5) AS amount",
    )
    df = spark.range(3000).selectExpr(*columns)
    slices = Slices(df, ["key"], ["place"])
    window = Window.partitionBy("key").orderBy("place")
    sums = {
        "sum": F.sum("place").over(window),
        "sum_total": F.sum("place").over(Window.partitionBy("key")),
    }
    assert_tables_equal(
        slices.running_sum(df, sum="place").drop(SLICE_COLUMN), df.withColumns(sums)
    )
    expected_max_df = df.withColumn("top", F.max("amount").over(window))
    assert_tables_equal(
        slices.running_max(df, "top", "amount").drop(SLICE_COLUMN), expected_max_df
    )
    previous = F.lag(F.struct("place", "amount")).over(window).cast("string")
    actual_df = slices.with_previous(df, "amount").select(
        "place", F.col("previous").cast("string")
    )
    assert_tables_equal(actual_df, df.select("place", previous.alias("previous")))


def test_sliced_reverse_sum_and_lead_match_window_functions(spark, fine_slices):
    df = spark.range(3000).selectExpr(
        "id % 7 % 4 AS key", "id * 7919 % 3001 AS place", "id % 97 AS amount"
    )
    slices = Slices(df, ["key"], ["place"])
    window = Window.partitionBy("key").orderBy("place")
    sums = {
        "head": F.sum("place").over(window),
        "tail": F.sum("amount").over(window.orderBy(F.desc("place"))),
    }
    actual_df = slices.sums_both_ways(
        df, {"head": F.col("place")}, {"tail": F.col("amount")}
    )
    assert_tables_equal(actual_df.drop(SLICE_COLUMN), df.withColumns(sums))
    lag_lead_cols = F.lag("amount").over(window).alias("before"), F.lead("amount").over(
        window
    ).alias("after")
    actual_df = slices.with_neighbours(df, "amount").select(
        "place", "previous.amount", "next.amount"
    )
    assert_tables_equal(
        actual_df.toDF("place", "before", "after"), df.select("place", *lag_lead_cols)
    )


def test_weekly_slices_handle_gaps_and_null_keys(spark):
    # Every third block of 25,000 minutes is missing, so some weeks are empty.
    minutes_df = spark.range(120_000).filter("id DIV 25000 % 3 != 1")
    df = minutes_df.selectExpr(
        "if(id % 9 = 0, NULL, 'busy') AS key", "timestamp_seconds(id * 60) AS ts", "id"
    )
    slices = TimeSlices(["key"], "ts")
    window = Window.partitionBy("key").orderBy("ts")
    assert (
        slices.assign(df).groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        <= 7 * 24 * 60
    )
    lag_lead_cols = F.lag("id").over(window).alias("before"), F.lead("id").over(
        window
    ).alias("after")
    actual_df = slices.with_neighbours(df, "id").selectExpr(
        "id", "previous.id AS before", "next.id AS after"
    )
    assert_tables_equal(actual_df, df.select("id", *lag_lead_cols))


@pytest.fixture
def hours(spark):
    """Return a year of hourly rows: a hot key with gaps, a null key, and a sparse key whose last five rows span many weeks."""
    key_expr = (
        "CASE WHEN id % 401 = 0 THEN 'rare' WHEN id % 50 > 2 THEN 'busy' END AS key"
    )
    return spark.range(-4000, 4760).selectExpr(
        key_expr, "timestamp_seconds(id * 3600) AS ts", "id"
    )


def test_previous_period_is_found_across_slices(hours):
    actual_df = ordered.with_previous_period(hours, ["key"], "ts", HOUR).selectExpr(
        "id", "before.id AS before"
    )
    expected_df = hours.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy("ts")).alias("before")
    )
    assert_tables_equal(actual_df, expected_df.filter("before = id - 1"))


def test_recent_values_are_carried_across_slices(hours):
    actual_df = TimeSlices(["key"], "ts").with_recent(hours, "recent", "id", 5)
    recent = F.reverse(
        F.collect_list("id").over(
            Window.partitionBy("key").orderBy("ts").rowsBetween(-5, -1)
        )
    )
    assert dict(actual_df.select("id", "recent").collect()) == dict(
        hours.select("id", recent).collect()
    )


def test_medians_are_exact_with_bounded_slice_size(spark, monkeypatch, slice_sizes):
    monkeypatch.setattr(ordered, "MAX_UNCUT_ROWS", 1000)
    key_expr = "if(id % 3 = 0, -1, int(sqrt(id))) AS key"
    df = spark.range(30_000).selectExpr(
        key_expr, "double(id * 7919 % if(id % 3 = 0, 20011, 6)) AS amount"
    )
    expected_df = df.groupBy("key").agg(
        F.median("amount").alias("median"), F.count("*").alias("count")
    )
    assert_tables_equal(ordered.exact_medians(df, ["key"], "amount"), expected_df)
    assert max(slice_sizes) < 1000


@pytest.mark.parametrize(
    "name", ["detect_stalls", "feed_availability", "high_throughput_episodes"]
)
def test_time_slices_and_their_summary_share_one_scan(spark, name):
    result_df = jobs()[name](spark, get_data_dir("sf0.01"))
    assert result_df.toArrow().num_rows
    assert [node for node, _ in get_output_row_counts(result_df)].count("Scan") == 1


@pytest.mark.parametrize(
    "operator", [prices.rolling_vwap, prices.twap, prices.downsample]
)
def test_price_operators_split_hot_symbol_into_slices(
    spark, monkeypatch, slice_sizes, operator
):
    # A third of the ticks fall in the last second before the hour, each with a distinct timestamp.
    ts_expr = "timestamp_micros(if(id % 3 = 0, 3599000000 + id, id * 600000))"
    symbol_expr = "string(if(id % 3 = 0, 0, id % 20)) AS symbol"
    value_exprs = "100D + id * 7919 % 13 / 10D AS price", "1D + id % 5 AS volume"
    ticks_df = spark.range(30_000).selectExpr(
        f"{ts_expr} AS trade_ts", f"{ts_expr} AS received_at", symbol_expr, *value_exprs
    )
    unsliced_result = operator(ticks_df).toArrow()
    assert max(slice_sizes) >= 10_000
    slice_sizes.clear()
    monkeypatch.setattr(ordered, "MAX_UNCUT_ROWS", 1000)
    assert_tables_equal(operator(ticks_df), unsliced_result)
    assert max(slice_sizes) < 1000


def test_max_as_of_preserves_duplicate_probe_rows(spark):
    probes_df = spark.range(60_000).selectExpr("1 AS key", "5 AS second")
    events_df = spark.range(10).selectExpr(
        "1 AS key", "int(id) AS second", "id AS amount"
    )
    joined_df = max_as_of(probes_df, events_df, ["key"], "second", "amount")
    assert joined_df.groupBy("amount").count().collect() == [(5, 60_000)]


def test_peak_retention_usage_splits_hot_partition_into_slices(spark, monkeypatch):
    sizes = []
    original_running_sum = Slices.running_sum

    def running_sum_spy(slices, df, **sum_cols):
        sizes.extend(
            row["count"]
            for row in slices.assign(df)
            .groupBy(*slices.keys, SLICE_COLUMN)
            .count()
            .collect()
        )
        return original_running_sum(slices, df, **sum_cols)

    monkeypatch.setattr(Slices, "running_sum", running_sum_spy)
    position_exprs = (
        "'t' AS topic",
        "if(id % 3 = 0, -1, id % 100) AS partition_id",
        "id AS record_offset",
    )
    payload_exprs = (
        "binary('x') AS record_value",
        "timestamp_millis(if(id % 3 = 0, id, id * 1000)) AS sent_at",
    )
    peaks_df = peak_retention_usage(
        spark.range(NUM_ROWS).selectExpr(*position_exprs, *payload_exprs)
    )
    assert peaks_df.filter("partition_id = -1").first().peak_bytes == NUM_ROWS // 3
    assert sizes and max(sizes) < sum(sizes) / 30


def write_counters(data_dir, num_hosts: int) -> str:
    """Write four hours of per-minute samples for one counter per host and return the data directory."""
    samples = [
        (
            "requests_total",
            {"instance": str(i // 240)},
            at(i % 240 * 60),
            float(i * 7919 % 100_003),
        )
        for i in range(num_hosts * 240)
    ]
    return awkward.write_tables(data_dir, {"metric_samples": samples})


@pytest.mark.parametrize("name", ["counter_increase", "range_windows"])
def test_range_job_task_size_stays_bounded_as_series_count_grows(
    spark, tmp_path_factory, monkeypatch, name
):
    monkeypatch.setattr(series, "TASK_BYTES", 4000, raising=False)
    max_task_rows = []
    for num_hosts in (40, 160):
        data_dir = write_counters(tmp_path_factory.mktemp("counters"), num_hosts)
        result = (
            jobs()[name](spark, data_dir)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
        max_task_rows.append(max(Counter(result["task"].to_pylist()).values()))
        assert_tables_equal(result.drop_columns("task"), run_sql(name, data_dir))
    assert max_task_rows[1] < 2 * max_task_rows[0]
    assert max_task_rows[1] < result.num_rows / 16


@pytest.mark.parametrize(
    "name, scans",
    [("read_ticks", 1), ("topic_history_reconcile", 1), ("counter_increase", 2)],
)
def test_expensive_inputs_are_not_rescanned(spark, capsys, name, scans):
    assert (
        len(
            re.findall(
                r"\(\d+\) Scan parquet",
                plan(jobs()[name](spark, get_data_dir("sf0.001")), capsys),
            )
        )
        == scans
    )


@pytest.mark.parametrize("name", ["latest_price", "last_not_null"])
def test_only_max_candidate_rows_are_sorted(spark, name):
    result_df = jobs()[name](spark, get_data_dir("sf0.01"))
    num_rows = result_df.toArrow().num_rows
    node_counts = get_output_row_counts(result_df)
    sort_input_counts = [
        count
        for (node, _), (_, count) in zip(node_counts, node_counts[1:])
        if node == "SortAggregate"
    ]
    assert (
        max(sort_input_counts)
        < 2 * num_rows
        < max(count for _, count in node_counts) / 10
    )


@pytest.mark.parametrize("max_peaks", [1, 1000])
def test_keys_without_broadcast_max_keep_their_max_row(spark, monkeypatch, max_peaks):
    monkeypatch.setattr(greatest, "MAX_PEAKS", max_peaks)
    key_expr = "element_at(array('a', 'a', 'b', NULL, repeat('long', 99), 'unset'), int(id % 6 + 1)) AS key"
    input_df = spark.range(600).selectExpr(
        key_expr, "if(id % 6 = 5 OR id = 598, NULL, id % 7) AS lead", "id"
    )
    candidates_df = greatest.filter_max_candidates(input_df, ["key"], "lead")
    assert candidates_df.count() < 450
    assert_tables_equal(
        *(
            greatest.max_row_per_key(df, ["key"], ["lead"])
            for df in (candidates_df, input_df)
        )
    )


def test_well_formed_frames_are_parsed_once(spark, capsys):
    plan_text = plan(jobs()["normalize_ticks"](spark, get_data_dir("sf0.001")), capsys)
    assert (
        plan_text.count(
            "from_json(StructField(type,StringType,true), StructField(data,ArrayType"
        )
        == 1
    )
    assert "Python" not in plan_text


def test_throughput_series_pushes_down_metric_and_time_filters(spark, capsys):
    plan_text = plan(
        jobs()["throughput_series"](spark, get_data_dir("sf0.001")), capsys
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan_text)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(metric",
            "GreaterThanOrEqual(ts",
            "LessThanOrEqual(ts",
        )
    )


@pytest.mark.parametrize(
    "name", ["offset_samples", "offset_gaps", "consumer_lag", "consumer_retention_risk"]
)
def test_offset_jobs_prune_record_value_column(spark, capsys, name):
    assert "record_value" not in plan(
        jobs()[name](spark, get_data_dir("sf0.001")), capsys
    )


@pytest.mark.parametrize(
    "name", ["largest_trades", "frequent_trade_sizes", "top_movers"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, capsys, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        plan(jobs()[name](spark, get_data_dir("sf0.001")), capsys),
    )


@pytest.mark.parametrize(
    "name",
    ["price_asof", "symbol_silences", "consumer_lag", "range_windows", "price_grid"],
)
def test_time_range_jobs_avoid_nested_loop_and_cartesian_joins(
    spark, capsys, fine_slices, name
):
    assert not re.search(
        "NestedLoop|Cartesian",
        plan(jobs()[name](spark, get_data_dir("sf0.001")), capsys),
    )


def test_broadcast_hint_applies_only_below_size_limit(spark, capsys):
    for max_bytes, expect_hint in [(10_000, True), (100, False)]:
        broadcast_if_small(spark.range(100), max_bytes).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint


def test_overlapping_config_overrides_restore_original_value(spark):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_override:
        first_override.enter_context(configured(session, conf_key, 32))
        with configured(session, conf_key, 32):
            first_override.close()
    assert session.conf.get(conf_key) == "0"


def test_work_dir_is_under_checkpoint_dir(spark):
    assert new_work_dir(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
