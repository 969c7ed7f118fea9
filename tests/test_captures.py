"""Test frame ID assignment for text captures. All captures are synthetic."""

import pytest

from tests.support import rows
from tickweir.session import configured
from tickweir.sources import captures

FILES = {
    "plain.txt": "".join(f"line {number % 50}\n" for number in range(3000)),
    "mixed.txt": "﻿one\r\ntwo é\rthree\n\n\nno line break at the end",
    "blank.txt": "\n\n",
    "empty.txt": "",
    "deeper/plain.txt": "line 0\r\n",
}


@pytest.fixture
def capture(tmp_path):
    (tmp_path / "capture/deeper").mkdir(parents=True)
    for name, text in FILES.items():
        (tmp_path / "capture" / name).write_bytes(text.encode())
    return tmp_path / "capture"


def test_frame_ids_are_consecutive_within_each_file(spark, capture):
    frames = rows(captures.read_frames(spark, capture, "text"), "frame_id", "raw")
    lines_by_file = {}
    for i, (frame_id, raw) in enumerate(frames):
        lines_by_file.setdefault(frame_id - i, []).append(raw)
    assert sorted(lines_by_file.values()) == sorted(
        text.lstrip("﻿").splitlines() for text in FILES.values() if text
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_frame_ids_are_stable_when_files_are_split_across_partitions(
    spark, capture, monkeypatch, whole_file_bytes
):
    expected = rows(captures.read_frames(spark, capture, "text"))
    monkeypatch.setattr(captures, "WHOLE_FILE_BYTES", whole_file_bytes)
    with configured(spark, "spark.sql.files.maxPartitionBytes", 2000):
        frames_df = captures.read_frames(spark, capture, "text")
    assert frames_df.rdd.getNumPartitions() > 10 and rows(frames_df) == expected


def test_streaming_frame_ids_match_batch(spark, capture, tmp_path):
    writer = captures.read_frames(
        spark, capture, "text", streaming=True
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "frames"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert rows(captures.read_frames(spark, tmp_path / "frames")) == rows(
        captures.read_frames(spark, capture, "text")
    )
