"""End-to-end CLI tests, from a text capture to the stored tables."""

import signal

import pytest

from tests import awkward
from tests.support import assert_tables_equal, at, rows, make_trade_frame
from tickweir import cli, schemas
from tickweir.plans.catalog import jobs
from tickweir.plans.feed.jobs import detect_stalls
from tickweir.sources.table import Table
from tickweir.streaming.service import Service


@pytest.fixture
def run(spark, monkeypatch):
    """Run a CLI command in the test session. A service gets a simulated SIGTERM after processing all available input."""
    original_run_until = Service.run_until
    signal_handlers = {}

    def drain_and_terminate(service, should_stop):
        monkeypatch.setattr(Service, "run_until", original_run_until)
        service.drain()
        signal_handlers[signal.SIGTERM]()
        original_run_until(service, should_stop)

    monkeypatch.setattr(cli, "get_session", lambda master, settings: spark)
    monkeypatch.setattr(signal, "signal", signal_handlers.__setitem__)
    monkeypatch.setattr(Service, "run_until", drain_and_terminate)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def capture(tmp_path):
    # The second message is intentionally truncated.
    trades = (
        {"s": symbol, "p": price, "v": 1, "t": price}
        for symbol, price in [("A", 1), ("A", 2), ("B", 3)]
    )
    (tmp_path / "capture").mkdir()
    (tmp_path / "capture" / "1.txt").write_text(
        make_trade_frame(*trades) + '\n{"type":\n'
    )
    return tmp_path / "capture"


def test_application_runs_until_sigterm(spark, run, capture, tmp_path, capsys):
    home_dir = tmp_path / "home"
    run("application", capture, home_dir, "--format", "text", "--symbols", "A")
    assert not spark.streams.active
    assert rows(Table.open(spark, home_dir / "history").read(), "symbol", "price") == [
        ("A", 1.0),
        ("A", 2.0),
    ]
    assert rows(Table.open(spark, home_dir / "prices").read(), "symbol", "price") == [
        ("A", 2.0)
    ]
    run("show", home_dir / "lost_frames")
    assert "bad_json" in capsys.readouterr().out
    run("health", home_dir, "--output", tmp_path / "health")
    assert rows(spark.read.parquet(str(tmp_path / "health")).drop("minute_start")) == [
        (0, 2, 2, 0, 1)
    ]
    run("batches", home_dir, "--output", tmp_path / "batches")
    assert rows(
        spark.read.parquet(str(tmp_path / "batches")), "batch_no", "records", "rejects"
    ) == [(0, 2, 1)]


def test_recovered_ticks_are_written_to_keyed_topic(spark, run, capture, tmp_path):
    home_dir = tmp_path / "home"
    topic_dir = tmp_path / "topic"
    (capture / "2.txt").write_text(
        (make_trade_frame({"s": "B", "p": "4", "v": 1, "t": 4}) + "\n") * 2
    )
    run("publish", capture, topic_dir, home_dir, "--format", "text")
    run("recover", topic_dir, home_dir)
    run(
        "repartition",
        topic_dir,
        tmp_path / "keyed",
        home_dir,
        "--partitions",
        2,
        "--output",
        tmp_path / "written",
    )
    written_rows = rows(
        spark.read.parquet(str(tmp_path / "written")), "partition_id", "record_key"
    )
    assert written_rows == [(0, b"B")] * 3 + [(1, b"A")] * 2


def test_publish_backfill_and_compact(spark, run, capture, tmp_path):
    home_dir = tmp_path / "home"
    topic_dir = tmp_path / "topic"
    run("publish", capture, topic_dir, home_dir, "--format", "text", "--topic", "trial")
    run("backfill", topic_dir, home_dir, "--topic", "trial")
    run("compact", home_dir, "--output", tmp_path / "files")
    assert rows(spark.read.parquet(str(tmp_path / "files")), "files", "ticks") == [
        (1, 3)
    ]


def test_export_and_query_recent_ticks(spark, run, capture, tmp_path, capsys):
    home_dir = tmp_path / "home"
    topic_dir = tmp_path / "topic"
    run("publish", capture, topic_dir, home_dir, "--format", "text")
    run("backfill", topic_dir, home_dir)
    run("export", home_dir / "history", tmp_path / "export")
    assert (
        "1970-01-01" in capsys.readouterr().out
        and spark.read.parquet(str(tmp_path / "export")).count() == 3
    )
    run(
        "ticks",
        home_dir,
        "--symbols",
        "B",
        "--now",
        "1970-01-01T12:00",
        "--output",
        tmp_path / "recent",
    )
    assert rows(spark.read.parquet(str(tmp_path / "recent")), "symbol", "price") == [
        ("B", 3.0)
    ]


def test_recorded_feed_raises_alerts_up_to_announced_time(spark, run, tmp_path):
    awkward.write_parquet_file(
        tmp_path / "inbox/1.parquet",
        schemas.FRAMES,
        [(1, 7, make_trade_frame(), at(0))],
    )
    run("announce", tmp_path, "--until", "2024-03-10T00:02:30")
    run("watch-recorded", tmp_path / "inbox", tmp_path)
    assert rows(Table.open(spark, tmp_path / "stall_alerts").read(), "fired_at") == [
        (at(60),),
        (at(120),),
    ]


def test_job_accepts_parameters_as_cli_options(spark, run, awkward_dir, tmp_path):
    run(
        "job",
        "detect_stalls",
        awkward_dir,
        "--now",
        "2024-03-10T05:00",
        "--output",
        tmp_path / "stalls",
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "stalls")),
        detect_stalls(spark, awkward_dir, at(5 * 3600)),
    )


def test_help_lists_every_job(run, capsys):
    with pytest.raises(SystemExit):
        run("job", "--help")
    assert set(jobs()) <= set(capsys.readouterr().out.split())
