"""Test the tick history export as seen by a consumer that reads every Parquet file directly."""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_tables_equal, at, rows, tick
from tickweir import schemas
from tickweir.sources import export
from tickweir.sources.export import HistoryExport
from tickweir.sources.files import Folder
from tickweir.sources.stores import TickHistory


@pytest.fixture
def history(spark, tmp_path, awkward_ticks):
    tick_history = TickHistory(spark, tmp_path / "history")
    tick_history.add(awkward_ticks)
    return tick_history


def files(export_dir) -> dict:
    return {path: path.stat().st_mtime_ns for path in export_dir.rglob("*.parquet")}


def assert_exported(export_dir, history) -> None:
    actual = pa.concat_tables(pq.ParquetFile(path).read() for path in files(export_dir))
    assert_tables_equal(
        actual, history.read().select(*schemas.TICK_COLUMNS), tolerance=0
    )


def test_writes_only_date_partitions_with_new_ticks(spark, tmp_path, history):
    export_dir = tmp_path / "export"
    assert HistoryExport(spark, export_dir).update(history) == history.partitions()
    mtimes_before = files(export_dir)
    history.add(
        spark.createDataFrame(
            [tick("", -3 * 86_400, None, delay=900_000), tick(None, 0, 1.0)],
            schemas.TICKS,
        )
    )
    assert HistoryExport(spark, export_dir).update(history) == [
        "2024-03-07",
        "2024-03-10",
    ]
    mtimes_after = files(export_dir)
    assert {
        path.parent.name for path, _ in mtimes_before.items() - mtimes_after.items()
    } == {"trade_date=2024-03-07"}
    history.compact()
    assert (
        HistoryExport(spark, export_dir).update(history) == []
        and files(export_dir) == mtimes_after
    )
    assert_exported(export_dir, history)


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_rerun_completes_interrupted_export(
    spark, tmp_path, history, awkward_ticks, monkeypatch, renames
):
    exporter = HistoryExport(spark, tmp_path / "export")
    original_publish = Folder.publish
    allowed_renames = iter(range(renames))
    exporter.update(history)
    history.add(awkward_ticks)

    def failing_publish(folder, staging_path, name):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_publish(folder, staging_path, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", failing_publish)
        exporter.update(history)
    exporter.update(history)
    assert_exported(tmp_path / "export", history)


def test_row_count_mismatch_publishes_no_files(spark, tmp_path, history, monkeypatch):
    monkeypatch.setattr(
        export,
        "by_date_and_symbol",
        lambda ticks_df: ticks_df.filter("symbol IS NOT NULL"),
    )
    with pytest.raises(RuntimeError, match="row counts"):
        HistoryExport(spark, tmp_path / "export").update(history)
    assert not files(tmp_path / "export")


def test_rejects_target_from_another_history_or_inside_source(spark, tmp_path, history):
    HistoryExport(spark, tmp_path / "export").update(history)
    with pytest.raises(ValueError, match="not from this history"):
        HistoryExport(spark, tmp_path / "export").update(
            TickHistory(spark, tmp_path / "other")
        )
    with pytest.raises(ValueError, match="outside"):
        HistoryExport(spark, tmp_path / "history/export").update(history)


def test_extreme_timestamps_round_trip_when_session_uses_int96(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    timestamps = [datetime(year, 6, 1, tzinfo=timezone.utc) for year in (1, 9999)]
    history = TickHistory(session, tmp_path / "history")
    history.add(
        session.createDataFrame(
            [(ts, 0, "A", 1.0, 1.0, at(0)) for ts in timestamps], schemas.TICKS
        )
    )
    HistoryExport(session, tmp_path / "export").update(history)
    assert rows(pq.read_table(tmp_path / "export"), "trade_ts") == [
        (ts,) for ts in timestamps
    ]
