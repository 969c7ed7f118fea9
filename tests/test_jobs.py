"""Check that jobs match their reference SQL, where they have one, and that every job handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    FINE_SLICE_WIDTH,
    assert_tables_equal,
    get_data_dir,
    rows,
    run_sql,
)
from tickweir.operators import ordered
from tickweir.plans.catalog import jobs, load_sql

ALL_JOBS = jobs()
JOBS_WITH_SQL = [name for name in ALL_JOBS if load_sql(name)]

# These jobs split large keys into slices. The recorded data is too small to trigger that at the default threshold.
SLICED_JOBS = """
    consumer_lag consumer_retention_risk counter_resets detect_stalls feed_availability high_throughput_episodes
    host_cpu_usage ingest_latency max_drawdown offset_gaps order_flow out_of_order_ticks price_asof price_spikes
    retain_by_size retention_sizing return_correlation rolling_vwap strategy_backtest symbol_silences target_outages
    twap volume_bars
""".split()

EMPTY_INPUT_RESULTS = {
    "publish_to_broker": [("price_ticks", True, 0, 0)],
    "turnover_rollup": [(None, None, None, 0, 0, 0.0)],
}


def run_selected_jobs(
    request, spark, data_dir, job_names, max_uncut_rows=ordered.MAX_UNCUT_ROWS
):
    """Run the jobs that the selected tests need and return their completed futures by job name.

    Jobs run concurrently because a single job cannot saturate the cores.
    """
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    selected_names = {test.callspec.params["name"] for test in dependent_tests}

    def run_job(name):
        return ALL_JOBS[name](spark.newSession(), data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(ordered, "MAX_UNCUT_ROWS", max_uncut_rows)
        if not max_uncut_rows:
            patch.setattr(ordered, "SLICE_WIDTH", FINE_SLICE_WIDTH)
        return {
            name: pool.submit(run_job, name)
            for name in job_names
            if name in selected_names
        }


@pytest.fixture(scope="module")
def on_recorded_data(request, spark):
    return run_selected_jobs(request, spark, get_data_dir("sf0.001"), JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def in_slices(request, spark):
    return run_selected_jobs(
        request, spark, get_data_dir("sf0.01"), SLICED_JOBS, max_uncut_rows=0
    )


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    return run_selected_jobs(
        request, spark, awkward_dir, JOBS_WITH_SQL, max_uncut_rows=0
    )


@pytest.fixture(scope="module")
def on_no_data(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir, ALL_JOBS)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_recorded_data(on_recorded_data, name):
    assert_tables_equal(
        on_recorded_data[name].result(), run_sql(name, get_data_dir("sf0.001"))
    )


@pytest.mark.parametrize("name", SLICED_JOBS)
def test_matches_sql_when_sliced(in_slices, name):
    assert_tables_equal(in_slices[name].result(), run_sql(name, get_data_dir("sf0.01")))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_data(on_awkward_data, awkward_dir, name):
    expected = run_sql(name, awkward_dir)
    assert expected.num_rows
    assert_tables_equal(on_awkward_data[name].result(), expected)


@pytest.mark.parametrize("name", ALL_JOBS)
def test_handles_empty_input(on_no_data, name):
    assert rows(on_no_data[name].result()) == EMPTY_INPUT_RESULTS.get(name, [])
