"""Tests for stored tables: atomic commits, idempotent writes and lossless maintenance."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    rows,
    run_sql,
    tick,
    writing_tasks,
)
from tickweir import schemas
from tickweir.defaults import SAMPLE_MAX_AGE
from tickweir.plans.catalog import jobs
from tickweir.sources import captures
from tickweir.sources.dataset import load
from tickweir.sources.files import Folder
from tickweir.sources.stores import (
    BatchStateStore,
    TickHistory,
    LatestPriceStore,
    sample_store,
)
from tickweir.sources.table import RETAINED_VERSIONS, Batch, LowVolumeTable, Table

ALL_JOBS = jobs()


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", "id BIGINT, part BIGINT", "part")


@pytest.fixture
def history(spark, tmp_path, awkward_ticks):
    tick_history = TickHistory(spark, tmp_path / "history")
    tick_history.load_in_parts(awkward_ticks.repartition(3), 3)
    return tick_history


def make_range_df(spark, *bounds):
    return spark.range(*bounds, numPartitions=1).withColumn("part", F.col("id") % 2)


def interrupt(*_, **__):
    raise InterruptedError


def test_batch_is_applied_once_per_query(spark, table):
    for batch in (Batch("a", 0), Batch("a", 0), Batch("b", 0)):
        table.append(make_range_df(spark, 1), batch)
    assert_rows_equal(table.read(), [(0, 0)] * 2)


def test_partition_overwrite_preserves_other_partitions_and_existing_readers(
    spark, table
):
    table.append(make_range_df(spark, 4))
    snapshot_df = table.read()
    odd_parts = table.parts([1])
    table.replace(make_range_df(spark, 10, 11), [0])
    assert_rows_equal(table.read(), [(1, 1), (3, 1), (10, 0)])
    assert table.parts([1]) == odd_parts and snapshot_df.count() == 4
    assert [path.split("/")[-2] for path in table.unused() if "/_" not in path] == [
        "part=0"
    ]


def test_plain_append_uses_native_spark_write(spark, table, tmp_path, monkeypatch):
    for operation in ("publish", "publish_text", "create"):
        monkeypatch.setattr(Folder, operation, interrupt)
    table.append(make_range_df(spark, 2))
    table.append(make_range_df(spark, 2, 3))
    assert_rows_equal(spark.read.parquet(table.path), [(0, 0), (1, 1), (2, 0)])
    assert {path.parent.name for path in tmp_path.rglob("*.parquet")} == {
        "part=0",
        "part=1",
    }
    assert (
        not list(tmp_path.rglob("*.json")) and not (tmp_path / "table/_drafts").exists()
    )


def test_directory_listings_do_not_grow_with_overwrite_count(spark, table, monkeypatch):
    staged_path = table.stage(make_range_df(spark, 1))
    listing_counts = []
    original_names = Folder.names

    def count_listed_names(folder, name=""):
        listing_counts[-1] += len(original_names(folder, name))
        return original_names(folder, name)

    monkeypatch.setattr(Folder, "names", count_listed_names)
    for batch_id in range(60):
        listing_counts.append(0)
        shutil.copytree(
            f"{table.path}/{staged_path}", f"{table.path}/{staged_path}-copy"
        )
        table.commit(f"{staged_path}-copy", table.parts(), Batch("writer", batch_id))
    assert listing_counts[-1] == listing_counts[10] and rows(table.read()) == [(0, 0)]
    assert len(list(Path(table.path, "part=0").iterdir())) == RETAINED_VERSIONS + 1
    assert table.has_applied(Batch("writer", 3)) and not table.has_applied(
        Batch("writer", 60)
    )


def test_state_store_returns_previous_batch_state(spark, tmp_path):
    state_store = BatchStateStore(spark, tmp_path, "id BIGINT")
    for batch_id in (0, 1, 1, 2, 3):
        batch = Batch("writer", batch_id)
        state_store.hand_on(
            state_store.before(batch).union(
                spark.range(batch_id, batch_id + 1, numPartitions=1)
            ),
            batch,
        )
    for path in state_store.unused():
        shutil.rmtree(path)
    assert len(state_store.partitions()) == 2
    assert rows(state_store.before(Batch("writer", 4))) == [(0,), (1,), (2,), (3,)]


def test_staged_rows_are_not_visible_to_readers(spark, table):
    staged_path = table.stage(make_range_df(spark, 2))
    assert table.read().isEmpty() and table.unused() == [
        str(Path(table.path, staged_path).parent)
    ]


def test_repeated_appends_write_no_metadata(spark, table, tmp_path):
    def get_metadata_bytes():
        return sum(path.stat().st_size for path in tmp_path.rglob("*.json"))

    staged_path = table.stage(make_range_df(spark, 1))
    for batch_id in range(100):
        shutil.copytree(
            f"{table.path}/{staged_path}", f"{table.path}/{staged_path}-copy"
        )
        table.commit(f"{staged_path}-copy", batch=Batch("writer", batch_id))
    assert get_metadata_bytes() == 0 and table.read().count() == 100


def test_file_count_is_independent_of_task_count(spark, table):
    table.append(make_range_df(spark, 1000).repartition(32))
    assert len(table.read().inputFiles()) == 2


def test_retry_completes_overwrite_interrupted_between_partitions(
    spark, table, monkeypatch
):
    table.append(make_range_df(spark, 2))
    original_publish = Folder.publish
    updated_df = table.read().withColumn("id", F.col("id") + 10)

    def fail_on_second_partition(folder, staged_path, name):
        (interrupt if name.startswith("part=1") else original_publish)(
            folder, staged_path, name
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", fail_on_second_partition)
        table.replace(updated_df, batch=Batch("writer", 0))
    table.replace(
        table.read().withColumn("id", F.col("id") + 10), batch=Batch("writer", 0)
    )
    assert_rows_equal(table.read(), [(10, 0), (11, 1)])


def test_deleting_unused_directories_preserves_table_state(spark, table):
    table.append(make_range_df(spark, 4), Batch("writer", 0))
    table.rewrite()
    table.replace(make_range_df(spark, 0), [1])
    for path in table.unused():
        shutil.rmtree(path)
    table.append(make_range_df(spark, 4), Batch("writer", 0))
    assert_rows_equal(table.read(), [(0, 0), (2, 0)])


def test_conflicting_overwrite_is_rejected(spark, table):
    table.append(make_range_df(spark, 2))
    stale_parts = table.parts()
    table.replace(make_range_df(spark, 2))
    with pytest.raises(RuntimeError, match="Another writer"):
        table.commit(removed=stale_parts)


def test_concurrent_writers_can_create_and_append_to_table(spark, table):
    def append(writer_id):
        batch = Batch(f"writer {writer_id}", 0) if writer_id % 3 == 0 else None
        Table(spark, table.path, table.schema, "part").append(
            make_range_df(spark, 2 * writer_id, 2 * writer_id + 2), batch
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append, range(12)))
    assert_rows_equal(table.read(), [(row_id, row_id % 2) for row_id in range(24)])


def test_low_volume_table_skips_empty_appends_and_can_be_compacted(spark, tmp_path):
    rejects = LowVolumeTable(spark, tmp_path, "id BIGINT")
    for count in (1, 0, 2):
        rejects.append(spark.range(count))
    assert len(rejects.parts()) == 2
    rejects.rewrite()
    assert len(rejects.parts()) == 1 and rows(rejects.read()) == [(0,), (0,), (1,)]


def test_table_can_be_opened_by_path(spark, table, tmp_path):
    table.append(make_range_df(spark, 3))
    assert_rows_equal(Table.open(spark, tmp_path / "table").read([0]), [(0, 0), (2, 0)])
    with pytest.raises(FileNotFoundError):
        Table.open(spark, tmp_path / "other")


def test_json_capture_round_trips_frames(spark, tmp_path, awkward_dir):
    frames = load(spark, awkward_dir, "feed_frames")
    captures.write_frames(frames, tmp_path)
    assert_tables_equal(captures.read_frames(spark, tmp_path, "json"), frames)


def test_compaction_preserves_rows_and_is_idempotent(history, awkward_ticks):
    history.load_in_parts(awkward_ticks, 3)
    history.compact()
    compacted_parts = history.parts()
    assert_tables_equal(
        history.read().select(*schemas.TICK_COLUMNS), awkward_ticks, tolerance=0
    )
    assert set(rows(history.files(), "files")) == {(1,)}
    history.compact()
    assert history.parts() == compacted_parts


def test_external_readers_can_read_history_before_and_after_compaction(
    spark, history, awkward_ticks
):
    history.add(awkward_ticks)
    for step in (
        lambda: None,
        history.compact,
        lambda: history.add(awkward_ticks),
        history.compact,
    ):
        step()
        count = history.read().count()
        assert (
            spark.read.parquet(history.path).count()
            == pyarrow.dataset.dataset(history.path).count_rows()
            == count
        )
    assert count == 3 * awkward_ticks.count()


def test_compaction_sizes_files_by_row_count(history, awkward_ticks):
    history.compact(file_rows=1500)
    file_counts, tick_counts = zip(*rows(history.files(), "files", "ticks"))
    assert max(file_counts) <= 3 and sum(tick_counts) == awkward_ticks.count()


def test_compaction_aborts_on_row_count_mismatch(history, monkeypatch):
    parts_before = history.parts()
    original_stage = history.stage
    monkeypatch.setattr(
        history,
        "stage",
        lambda ticks: original_stage(ticks.where("symbol IS NOT NULL")),
    )
    with pytest.raises(RuntimeError, match="row counts"):
        history.compact()
    assert history.parts() == parts_before


def test_compaction_preserves_concurrent_appends(
    spark, tmp_path, history, awkward_ticks, monkeypatch
):
    original_stage = history.stage

    def stage_with_concurrent_append(ticks):
        TickHistory(spark, tmp_path / "history").add(awkward_ticks.limit(5))
        return original_stage(ticks)

    monkeypatch.setattr(history, "stage", stage_with_concurrent_append)
    history.compact()
    assert history.read().count() == awkward_ticks.count() + 5


def test_compaction_report(spark, awkward_dir):
    ticks_by_date = (
        run_sql("write_history", awkward_dir).to_pandas().groupby("trade_date")
    )
    time_bounds = [
        bound.dt.tz_localize("UTC")
        for bound in (ticks_by_date.trade_ts.min(), ticks_by_date.trade_ts.max())
    ]
    report = ALL_JOBS["history_compaction"](spark, awkward_dir)
    expected = zip(
        ticks_by_date.groups,
        ticks_by_date.size(),
        ticks_by_date.symbol.nunique(),
        *time_bounds,
    )
    assert_rows_equal(report.drop("files_before", "files_after"), expected)
    assert all(
        1 == after <= before
        for before, after in rows(report, "files_before", "files_after")
    )


def test_backfill_is_resumable_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TickHistory, "backfill", interrupt)
        ALL_JOBS["history_backfill_merge"](spark, awkward_dir, tmp_path)
    initial_parts = TickHistory(spark, tmp_path / "history").parts()

    expected = run_sql("history_backfill_merge", awkward_dir)
    assert_tables_equal(
        ALL_JOBS["history_backfill_merge"](spark, awkward_dir, tmp_path), expected
    )
    rerun_df = ALL_JOBS["history_backfill_merge"](spark, awkward_dir, tmp_path)
    assert_rows_equal(
        rerun_df,
        [(day, symbol, after, 0, after) for day, symbol, _, _, after in rows(expected)],
    )
    assert set(initial_parts) <= set(TickHistory(spark, tmp_path / "history").parts())
    bad_record_count = rows(run_sql("read_ticks", awkward_dir), "is_tick").count(
        (False,)
    )
    assert (
        Table.open(spark, tmp_path / "bad_records").read().count() == bad_record_count
    )


def test_history_supports_min_and_max_dates(spark, tmp_path):
    timestamps_df = spark.createDataFrame(
        [(-62_135_596_800_000,), (253_402_300_799_999,)], "timestamp_ms BIGINT"
    )
    ticks = timestamps_df.selectExpr(
        "timestamp_millis(timestamp_ms)",
        "timestamp_ms",
        "''",
        "1D",
        "1D",
        "timestamp_millis(0)",
    )
    history = TickHistory(spark, tmp_path)
    for _ in range(2):
        history.backfill(ticks.toDF(*schemas.TICK_COLUMNS))
    assert rows(history.read(), "trade_date", "symbol") == [
        (date.min, ""),
        (date.max, ""),
    ]


def test_duplicate_or_stale_upsert_leaves_price_unchanged(spark, tmp_path):
    table = LatestPriceStore(spark, tmp_path)
    latest_tick = tick("A", 5, 2.0)
    for ticks in ([latest_tick], [latest_tick], [tick("A", 1, 9.0, delay=60)]):
        table.upsert(spark.createDataFrame(ticks, schemas.TICKS))
    assert_rows_equal(table.read(), [(None, None, *latest_tick)])


def test_sample_retention_is_idempotent_and_expires_whole_blocks(
    spark, awkward_dir, tmp_path
):
    first_run, second_run = (
        ALL_JOBS["sample_retention"](spark, awkward_dir, tmp_path) for _ in range(2)
    )
    assert_tables_equal(first_run, second_run)
    store = sample_store(spark, tmp_path)
    unexpired_count = store.read().where(F.col("ts") >= at(4 * awkward.HOUR)).count()
    store.expire(at(17 * awkward.HOUR), SAMPLE_MAX_AGE)
    assert 0 < store.read().count() == unexpired_count


def test_sample_retention_writes_blocks_without_buffering(spark, awkward_dir, tmp_path):
    with writing_tasks(spark, tmp_path / "log") as tasks:
        blocks = ALL_JOBS["sample_retention"](spark, awkward_dir, tmp_path)
    assert (
        sum(written for written, _ in tasks) == blocks.agg(F.sum("samples")).first()[0]
    )
    assert max(buffered for _, buffered in tasks) == 0


def test_more_series_increase_task_count_not_task_size(
    spark, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(
        "tickweir.sources.stores.SAMPLE_TASK_BYTES", 4000, raising=False
    )
    # Simulate clock skew that spreads samples over more blocks than a task can keep files open for.
    future_samples = [
        ("up", {"instance": "fast"}, at(block * 2 * awkward.HOUR), 1.0)
        for block in range(Table.open_files + 8)
    ]
    max_task_rows = []
    for num_hosts in (80, 320):
        samples = future_samples + [
            (
                "requests_total",
                {"instance": str(i % num_hosts)},
                at(i // num_hosts * 60),
                float(i * 7919 % 100_003),
            )
            for i in range(num_hosts * 120)
        ]
        data_dir = awkward.write_tables(
            tmp_path_factory.mktemp("samples"), {"metric_samples": samples}
        )
        home = tmp_path_factory.mktemp("home")
        with writing_tasks(spark, home / "log") as tasks:
            blocks = ALL_JOBS["sample_retention"](spark, data_dir, home)
        max_task_rows.append(max(written for written, _ in tasks))
        assert_tables_equal(blocks, run_sql("sample_retention", data_dir))
        store = sample_store(spark, home)
        assert_tables_equal(store.read(), load(spark, data_dir, "metric_samples"))
        assert len(store.read().inputFiles()) < len(tasks) + len(store.periods())
    assert max_task_rows[1] < 2 * max_task_rows[0]
    assert max_task_rows[1] < len(samples) / 16


def test_duplicate_samples_are_distributed_across_write_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tickweir.sources.stores.SAMPLE_TASK_BYTES", 1000, raising=False
    )
    sample = spark.createDataFrame(
        [("up", {"instance": "a"}, at(0), None)], schemas.SAMPLES
    )
    spark.range(0, 8000, 1, 8).crossJoin(F.broadcast(sample)).drop("id").write.parquet(
        str(tmp_path / "copies")
    )
    with writing_tasks(spark, tmp_path / "log") as tasks:
        sample_store(spark, tmp_path).append(
            spark.read.parquet(str(tmp_path / "copies")).repartition(8)
        )
    assert sum(written for written, _ in tasks) == 8000
    assert max(written for written, _ in tasks) < 8000 / 3


def test_topic_retention_report_matches_stored_records(spark, awkward_dir, tmp_path):
    report = ALL_JOBS["topic_retention"](
        spark, awkward_dir, tmp_path, max_bytes=3000
    ).where("max_bytes = 3000")
    retained_counts = (
        Table.open(spark, tmp_path / "kept_records")
        .read()
        .groupBy("topic", "partition_id")
        .count()
    )
    assert_rows_equal(
        retained_counts,
        rows(report.where("kept_records > 0"), "topic", "partition_id", "kept_records"),
    )


def test_malformed_lines_and_unknown_targets_are_quarantined(spark, tmp_path):
    # The malformed line is synthetic test data.
    long_label = r"a\"" * 50_000
    body = f'# note\nup{{a=1}} 1\nup{{a="{long_label}"}} 1'
    scrapes = [(1, 1, at(0), body), (2, 9, at(0), "up 1"), (3, 1, at(0), None)]
    data_dir = awkward.write_tables(
        tmp_path, {"scrapes": scrapes, "scrape_targets": [(1, "job", "host.invalid:1")]}
    )
    assert rows(
        ALL_JOBS["collect_samples"](spark, data_dir, tmp_path), "scrape_id", "line_no"
    ) == [(1, 3)]
    expected = [(1, 2, "bad_line", "up{a=1} 1"), (2, None, "unknown_target", "up 1")]
    assert_rows_equal(Table.open(spark, tmp_path / "bad_lines").read(), expected)
