"""Tests for repartitioning the tick topic by symbol: no data loss, one partition per symbol, balance and ordering."""

from collections import Counter, defaultdict

import pytest

from tests import awkward
from tests.support import at, get_data_dir, make_record, rows, run_sql, tick
from tickweir import commands, schemas
from tickweir.defaults import KEYED_TOPIC
from tickweir.operators.keying import assign_partitions
from tickweir.plans.topic.jobs import repartition_topic
from tickweir.sources import keyed_topic
from tickweir.sources.stores import record_quarantine
from tickweir.sources.topic import read_ticks


def assert_valid_partition_layout(spark, data_dir, num_partitions):
    repartitioned = rows(repartition_topic(spark, data_dir, partitions=num_partitions))
    assert [row[:3] for row in repartitioned] == rows(
        run_sql("topic_ticks", data_dir), "partition_id", "record_offset", "symbol"
    )
    source_rows = rows(
        run_sql("read_ticks", data_dir), "partition_id", "record_offset", "sent_at"
    )
    sent_at = {row[:2]: row[2] for row in source_rows}
    partition_logs = defaultdict(list)
    for partition, offset, _, new_partition, new_offset in repartitioned:
        partition_logs[new_partition].append(
            (sent_at[partition, offset], partition, offset, new_offset)
        )
    symbol_counts = Counter(row[2] for row in repartitioned)
    assert len({row[2:4] for row in repartitioned}) == len(symbol_counts)
    assert set(partition_logs) <= set(range(num_partitions))
    for log in partition_logs.values():
        assert [entry[-1] for entry in sorted(log)] == list(range(len(log)))
        assert len(log) <= len(repartitioned) / num_partitions + max(
            symbol_counts.values()
        )


def test_partition_layout_on_recorded_data(spark):
    assert_valid_partition_layout(spark, get_data_dir("sf0.01"), 16)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_partition_layout_on_sliced_edge_case_data(
    spark, awkward_dir, fine_slices, partitions
):
    assert_valid_partition_layout(spark, awkward_dir, partitions)


def test_hot_symbol_gets_dedicated_partition_and_no_partition_is_empty(spark):
    counts_df = spark.range(301).selectExpr(
        "string(id) AS symbol", "if(id = 0, 3000, 10) AS ticks"
    )
    partition_by_symbol = dict(rows(assign_partitions(counts_df, 16)))
    assert partition_by_symbol["0"] == 0
    assert Counter(partition_by_symbol.values()) == {
        0: 1,
        **dict.fromkeys(range(1, 16), 20),
    }


def test_repartition_can_rerun_after_failure_but_not_after_success(
    spark, tmp_path, monkeypatch
):
    # The truncated record value is synthetic.
    ticks = [
        make_record(0, offset, tick(symbol, 0, 1.0), -offset)
        for offset, symbol in enumerate(["A", "A", "", None])
    ]
    excluded_records = [
        make_record(1, 0, b'{"symbol":'),
        make_record(0, 0, tick("B", 0, 1.0), topic="other"),
    ]
    source = tmp_path / "old"
    target = tmp_path / "new"
    awkward.write_parquet_file(
        source / "1.parquet", schemas.RECORDS, (ticks + excluded_records) * 2
    )
    source_snapshot = {path: path.read_bytes() for path in source.iterdir()}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(keyed_topic, "write_topic_once", lambda *_: 1 / 0)
        commands.repartition(spark, source, target, tmp_path)

    written_df = commands.repartition(spark, source, target, tmp_path, partitions=2)
    expected = [
        (offset, key, *ticks[offset][4:])
        for offset, key in enumerate([b"A", b"A", b"", None])
    ]
    assert (
        rows(written_df, "source_offset", "record_key", "record_value", "sent_at")
        == expected
    )
    assert read_ticks(spark, target, KEYED_TOPIC).count() == 4
    assert rows(record_quarantine(spark, tmp_path).read()) == [
        (1, 0, at(0), b'{"symbol":')
    ]
    assert {path: path.read_bytes() for path in source.iterdir()} == source_snapshot
    with pytest.raises(FileExistsError):
        commands.repartition(spark, source, target, tmp_path)
    with pytest.raises(ValueError):
        commands.repartition(spark, source, source / "inside", tmp_path)


def test_identical_records_without_offsets_are_not_deduplicated(spark, tmp_path):
    awkward.write_parquet_file(
        tmp_path / "old/1.parquet",
        schemas.RECORDS,
        [make_record(None, None, tick("A", 0, 1.0))] * 3,
    )
    written_df = commands.repartition(
        spark, tmp_path / "old", tmp_path / "new", tmp_path
    )
    assert rows(written_df, "partition_id", "record_offset") == [(0, 0), (0, 1), (0, 2)]
