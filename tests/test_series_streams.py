"""Test that streaming range queries match their batch results up to the watermark."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, assert_tables_equal, at, rows
from tests.test_streaming import SHUFFLED_TABLES, LandingDirectory, crash_at_commit
from tickweir.defaults import DAY, MINUTE, OFFSET_METRIC
from tickweir.operators import series, throughput
from tickweir.sources.dataset import load
from tickweir.sources.table import Table
from tickweir.streaming.dashboard import ClosedThroughputAggregator
from tickweir.streaming.service import STATE_PARTITIONS_SETTING, append_results

SUMMARY_AGGREGATES = {
    "samples": "count(*)",
    "growth": "sum(growth)",
    "newest": "max(sampled_at)",
}


def summaries(span: timedelta, step: timedelta):
    def query(samples):
        aggregates = {
            name: F.expr(sql_expr) for name, sql_expr in SUMMARY_AGGREGATES.items()
        }
        return series.aggregate_over_time(
            series.to_series(samples), span, step, **aggregates
        )

    return query


QUERIES = {
    "ranges between steps": summaries(timedelta(seconds=150), MINUTE),
    "ranges shorter than a step": summaries(MINUTE, 5 * MINUTE),
    "increases": lambda samples: series.increases(
        series.to_series(samples), [5 * MINUTE, 10 * MINUTE]
    ),
    "ranges of rates": throughput.carried_rate,
}


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(STATE_PARTITIONS_SETTING, 2)
    return isolated_session


def offset(second: float, value: float) -> tuple:
    return OFFSET_METRIC, [("topic", "price_ticks")], at(second), value


@pytest.mark.parametrize("name", QUERIES)
def test_out_of_order_stream_matches_batch_across_restarts(
    session, tmp_path, awkward_dir, name
):
    source = LandingDirectory(session, tmp_path, "metric_samples")
    batches = [[], []]
    for i, sample in enumerate(SHUFFLED_TABLES["metric_samples"]):
        batches[sample[2] + i % 5 * MINUTE > at(16_200)].append(sample)
    watermark_sample = OFFSET_METRIC, [("topic", "price_ticks")], at(0) + DAY, 0.0
    results = QUERIES[name](source.stream)
    table = Table(session, tmp_path / "results", results.schema)
    source.feed(
        lambda: append_results(results, table, tmp_path / "state"),
        batches[0],
        [*batches[1], watermark_sample],
    )
    assert len(table.parts()) > 1
    assert_tables_equal(
        table.read(), QUERIES[name](load(session, awkward_dir, "metric_samples"))
    )


def test_closed_window_is_written_once_and_its_state_is_evicted(
    session, tmp_path, monkeypatch
):
    source = LandingDirectory(session, tmp_path, "metric_samples")
    aggregator = ClosedThroughputAggregator(session, tmp_path, lateness=MINUTE)
    source.deliver(
        [offset(60 * minute, 6000.0 + 600 * minute) for minute in range(101)]
    )
    crash_at_commit(
        monkeypatch,
        lambda: aggregator.start(source.stream),
        "closed_throughput",
        committed=True,
    )
    source.feed(lambda: aggregator.start(source.stream), [])
    rows_before = rows(aggregator.line.read())
    assert [row[1] for row in rows_before] == [
        at(60 * minute) for minute in range(1, 100)
    ]

    source.deliver([offset(60 * 99, 1e9), offset(60 * 101, 6000.0 + 600 * 101)])
    with aggregator.start(source.stream) as service:
        service.drain()
        progress_reports = service.queries[0].recentProgress
    assert_rows_equal(
        aggregator.line.read(), [*rows_before, ("price_ticks", at(6000), 10.0)]
    )
    assert (
        sum(
            op.numRowsDroppedByWatermark
            for report in progress_reports
            for op in report.stateOperators
        )
        == 1
    )
    assert sum(op.numRowsTotal for op in progress_reports[-1].stateOperators) <= 11
