"""Test that archiving expiring samples never loses or double-counts data, regardless of cutoffs or interruptions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    rows,
    writing_tasks,
)
from tickweir import schemas
from tickweir.defaults import HOUR, SAMPLE_MAX_AGE
from tickweir.operators.series import serialize_labels
from tickweir.sources.archive import SampleArchive
from tickweir.sources.dataset import load
from tickweir.sources.files import Folder
from tickweir.sources.stores import sample_store


def add(store, *samples: tuple[float, float]) -> None:
    counter_rows = [
        ("requests_total", {"code": "200"}, at(second), value)
        for second, value in samples
    ]
    store.append(store.spark.createDataFrame(counter_rows, schemas.SAMPLES).coalesce(1))


def test_incremental_runs_with_mid_period_cutoffs_match_single_run(
    spark, tmp_path, awkward_dir, fine_slices
):
    samples_df = load(spark, awkward_dir, "metric_samples")
    archives = []
    for name, cutoffs in {
        "once": [18_123],
        "often": [14_400, 14_520, 14_000, 18_123, 18_123],
    }.items():
        store = sample_store(spark, tmp_path / name)
        store.append(samples_df)
        archives.append(SampleArchive(spark, tmp_path / name / "archive"))
        for cutoff in cutoffs:
            archives[-1].run(store, at(cutoff) + SAMPLE_MAX_AGE)
        retained_df = serialize_labels(samples_df.filter(F.col("ts") >= at(18_123)))
        assert_tables_equal(serialize_labels(store.read()), retained_df, tolerance=0)
        assert spark.read.parquet(store.path).count() == retained_df.count()
    assert_tables_equal(archives[1].read(), archives[0].read())


def test_sample_and_summary_writes_use_no_execution_memory(spark, tmp_path):
    store = sample_store(spark, tmp_path)
    archive = SampleArchive(spark, tmp_path / "archive")
    with writing_tasks(spark, tmp_path / "log") as task_metrics:
        add(store, *((minute * 60, float(minute)) for minute in range(360)))
        archive.run(store, at(0) + 4 * HOUR, HOUR)
    # All samples, three hours of summaries, the counter's last sample, and the retained rows of the cutoff partition.
    assert sum(n_written for n_written, _ in task_metrics) == 360 + 36 + 1 + 60
    assert max(peak_memory for _, peak_memory in task_metrics) == 0


def test_large_archive_is_merged_in_parallel(spark, tmp_path, monkeypatch):
    store = sample_store(spark, tmp_path)
    archive = SampleArchive(spark, tmp_path / "archive")
    add(store, *((minute * 60, float(minute)) for minute in range(2000)))
    archive.run(store, at(0) + 48 * HOUR, HOUR)
    expected = archive.read().toArrow()
    monkeypatch.setattr("tickweir.sources.archive.TASK_BYTES", 100, raising=False)
    partitioned = archive.read().withColumn("task", F.spark_partition_id()).toArrow()
    assert_tables_equal(partitioned.drop_columns("task"), expected)
    assert (
        max(Counter(partitioned["task"].to_pylist()).values()) < expected.num_rows / 16
    )


def test_counter_increase_uses_last_archived_sample(spark, tmp_path):
    store = sample_store(spark, tmp_path)
    archive = SampleArchive(spark, tmp_path / "archive")
    add(
        store,
        (0, 10.0),
        (60, 12.0),
        (60, 15.0),
        (60, None),
        (90_000, 18.0),
        (90_060, 4.0),
        (99_000, 7.0),
    )
    unexpired_parts = store.parts([store.period_of(at(99_000))])
    for now in (at(3700), at(94_000)):
        archive.run(store, now, HOUR)
    expected = [
        (at(0), 2, 10.0, 15.0, 12.5, 15.0, 5.0),
        (at(90_000), 2, 4.0, 18.0, 11.0, 4.0, 7.0),
    ]
    assert_rows_equal(
        archive.read(),
        [("requests_total", "code=200", *summary) for summary in expected],
    )
    assert store.parts() == unexpired_parts


@pytest.mark.parametrize(
    "step",
    ["runs/", "summaries/period", "last_samples/_applied", "/samples/period_no=237505"],
)
def test_rerun_completes_interrupted_run_and_keeps_late_sample(
    spark, tmp_path, monkeypatch, step
):
    store = sample_store(spark, tmp_path)
    archive = SampleArchive(spark, tmp_path / "archive")
    original_publish = Folder.publish

    def failing_publish(folder, staging_path, name):
        if step in folder / name:
            raise InterruptedError
        original_publish(folder, staging_path, name)

    add(store, (0, 1.0), (120, 3.0), (7200, 6.0), (7300, 10.0), (9000, 15.0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", failing_publish)
        archive.run(store, at(7250) + HOUR, HOUR)
    add(store, (60, 2.0))
    archive.run(store, at(8000) + HOUR, HOUR)
    expected = [(at(0), 3, 3.0, 2.0), (at(7200), 2, 10.0, 7.0)]
    assert (
        rows(archive.read(), "period_start", "samples", "last_value", "growth")
        == expected
    )
    assert rows(store.read(), "ts") == [(at(9000),)]
