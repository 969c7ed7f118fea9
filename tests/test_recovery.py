"""Tests for recovering ticks from quarantine. All malformed frames here are synthetic."""

import json

import pytest

from tests.support import assert_rows_equal, at, rows, run_sql, make_trade_frame
from tickweir import commands, schemas
from tickweir.plans.feed.jobs import recover_lost_ticks
from tickweir.sources.files import Folder
from tickweir.sources.topic import read_ticks
from tickweir.streaming.producer import Producer
from tickweir.streaming.recovery import QuarantineRecovery


def trade(**overrides):
    return {"s": "A", "p": 1, "v": 1, "t": 1} | overrides


def publish(producer, *payloads, first_id=0):
    frames = [
        (frame_id, 1, text, at(0)) for frame_id, text in enumerate(payloads, first_id)
    ]
    producer.publish(producer.spark.createDataFrame(frames, schemas.FRAMES))


def prices(producer):
    return [
        price for (price,) in rows(read_ticks(producer.spark, producer.target), "price")
    ]


def test_only_valid_json_numbers_are_unquoted(spark, tmp_path):
    recoverable = [
        trade(p="-2.5e1"),
        trade(t="7", v="0"),
        trade(s=5, p=None),
        trade(s=None),
        trade(s="9", c="1"),
    ]
    bad_prices = [
        " 1",
        "1\n",
        "+1",
        "01",
        "1.",
        ".5",
        "1,5",
        "0x1",
        "1d",
        "NaN",
        "Infinity",
        "null",
        "",
        "١",
        True,
        [1],
    ]
    bad_timestamps = ["1.0", "1e3", 1.0, None, "253402300800000", "9" * 30]
    malformed = [
        {"s": "A", "P": 1, "v": 1, "t": 1},
        {"p": 1, "v": 1, "t": 1},
        json.dumps(trade()),
        [trade()],
        None,
        3,
    ]
    unrecoverable = [
        *(trade(p=price) for price in bad_prices),
        *(trade(t=ts) for ts in bad_timestamps),
        *malformed,
    ]
    producer = Producer(spark, tmp_path)
    frame_without_data = json.dumps(trade(type="trade"))
    publish(
        producer,
        make_trade_frame(trade(), *recoverable, *unrecoverable),
        frame_without_data,
        frame_without_data + " junk",
    )
    recovery = QuarantineRecovery(producer)
    recovery.run()
    assert_rows_equal(
        recovery.recovered.read().select(
            "pos", "timestamp_ms", "symbol", "price", "volume", "repaired"
        ),
        [
            (1, 1, "A", -25.0, 1.0, True),
            (2, 7, "A", 1.0, 0.0, True),
            (3, 1, "5", None, 1.0, False),
            (4, 1, None, 1.0, 1.0, False),
            (5, 1, "9", 1.0, 1.0, False),
        ],
    )
    assert producer.published().count() == 1 + len(recoverable)
    assert producer.lost_frames.read().count() == len(unrecoverable) + 2


@pytest.mark.parametrize(
    "step",
    ["recovered_ticks/rec", "topic/recovery-", "recovery/sent", "lost_frames/swap"],
)
def test_rerun_after_crash_publishes_no_duplicates(spark, tmp_path, monkeypatch, step):
    producer = Producer(spark, tmp_path)
    original_publish = Folder.publish

    def failing_publish(folder, staging_path, name):
        if step in folder / name:
            raise OSError("the connection was lost")
        original_publish(folder, staging_path, name)

    publish(producer, make_trade_frame(trade(), None, trade(p=2), trade(p=2)))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection was lost"
    ):
        patch.setattr(Folder, "publish", failing_publish)
        QuarantineRecovery(producer).run()
    publish(producer, make_trade_frame(trade(p="3")), first_id=1)
    producer.lost_frames.rewrite()
    for _ in range(2):
        QuarantineRecovery(producer).run()
    assert prices(producer) == [1, 2, 2, 3]
    assert rows(producer.lost_frames.read()) == [(0, 1, "missing_key", "null", at(0))]


def test_ticks_of_unlisted_symbols_stay_in_quarantine(spark, tmp_path):
    producer = Producer(spark, tmp_path, symbols=["A"])
    publish(producer, make_trade_frame(trade(p="2"), trade(s="B", p="3")))
    QuarantineRecovery(producer).run()
    assert prices(producer) == [2]
    assert rows(producer.lost_frames.read(), "pos", "reason") == [(1, "bad_type")]


def test_recovery_job_is_idempotent(spark, awkward_dir, tmp_path):
    recovered_counts = [
        recover_lost_ticks(spark, awkward_dir, str(tmp_path)).count() for _ in range(2)
    ]
    published_count = read_ticks(spark, tmp_path / "topic").count()
    assert [*recovered_counts, published_count] == [
        run_sql("recover_lost_ticks", awkward_dir).num_rows
    ] * 3


def test_identical_elements_from_separate_text_captures_are_both_recovered(
    spark, tmp_path
):
    state_dir = str(tmp_path / "home")
    topic_dir = str(tmp_path / "topic")
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "frames.txt").write_text(make_trade_frame(trade(p="2")))
        commands.publish(
            spark, tmp_path / name, topic_dir, state_dir, format="text", now=at(0)
        )
        commands.recover(spark, topic_dir, state_dir)
    assert rows(read_ticks(spark, topic_dir), "price") == [(2.0,), (2.0,)]
