"""Tests for frame parsing. The malformed messages here are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, at, rows, make_trade_frame
from tickweir import schemas
from tickweir.operators import frames

VALID_TRADE_JSON = '{"s":"X:AD","p":42000.5,"v":0.25,"t":1704067200123}'

# Maps frame text to (tick count, reject reasons, is heartbeat). G is a placeholder for a valid trade element.
CASES = {
    '{"type":"trade","data":[G,G]}': (2, [], True),
    ' {\n"data":[G], "type":"trade"}\r\n': (1, [], True),
    '{"type":"trade","data":[{"s":"X","p":7,"v":1e-05,"t":5,"c":null,"fault":"own"}]}': (
        1,
        [],
        True,
    ),
    '{"type":"trade","data":[{"s":null,"p":null,"v":-1,"t":5}]}': (1, [], True),
    '{"type":"trade","data":[{"s":"X","p":"old","p":1,"v":1,"t":5}]}': (1, [], True),
    '{"type":"trade","data":[G],"sealed_at":"2024-01-01"}': (1, [], True),
    '{"sealed_at":1700000000000,"type":"trade","data":[G],"flaw":"own"}': (1, [], True),
    '{"type":"trade","data":[{"s":"A","p":1,"v":1,"t":1}],"sealed_at":74} junk}': (
        0,
        ["bad_json"],
        False,
    ),
    '{"type":"trade","data":[{"s":"A","p":{"a":1,"a":2},"v":1,"t":1},G]}': (
        1,
        ["bad_type"],
        True,
    ),
    '{"type":"trade","data":[]}': (0, [], True),
    '{"type":"ping"}': (0, [], False),
    '{"type":"TRADE","data":[G]}': (0, [], False),
    '{"data":[G]}': (0, [], False),
    "{ }": (0, [], False),
    '{"type":"trade"}': (0, ["no_data"], False),
    '{"data":G,"type":"trade"}': (0, ["no_data"], False),
    '{"type":"trade","data":[G],"data":3}': (0, ["no_data"], False),
    '{"type":"trade","data":"[]"}': (0, ["no_data"], False),
    '{"type":"trade","data":[G': (0, ["bad_json"], False),
    '{"type":"trade","data":[G]} trailing': (0, ["bad_json"], False),
    '{"type":"trade","data":[G]}}': (0, ["bad_json"], False),
    '{"type":"trade","data":[G]}{"type":"ping"}': (0, ["bad_json"], False),
    '{"type":"trade","data":[G],}': (0, ["bad_json"], False),
    '{"type":"trade","data":[G,]}': (0, ["bad_json"], False),
    '{"type":"trade","data":[{"s":"X","p":NaN,"v":1,"t":5}]}': (0, ["bad_json"], False),
    '[{"type":"trade","data":[G]}]': (0, ["bad_json"], False),
    "{'type':'trade','data':[]}": (0, ["bad_json"], False),
    "null": (0, ["bad_json"], False),
    "}": (0, ["bad_json"], False),
    "": (0, ["bad_json"], False),
    '{"type":"trade","data":[G,{"s":"X","P":1,"v":1,"t":5},G]}': (
        1,
        ["missing_key", "after_bad_element"],
        False,
    ),
    '{"type":"trade","data":[G,7]}': (1, ["missing_key"], False),
    '{"type":"trade","data":[G,null]}': (1, ["missing_key"], False),
    '{"type":"trade","data":[[G]]}': (0, ["missing_key"], False),
    make_trade_frame(VALID_TRADE_JSON): (0, ["missing_key"], False),
    '{"type":"trade","data":[{"s":"X","p":1,"v":1,"t":null},G]}': (
        0,
        ["bad_time", "after_bad_element"],
        False,
    ),
    '{"type":"trade","data":[{"s":"X","p":"1","v":1,"t":5.0}]}': (
        0,
        ["bad_time"],
        False,
    ),
    '{"type":"trade","data":[{"s":"X","p":1,"v":1,"t":253402300800000}]}': (
        0,
        ["bad_time"],
        False,
    ),
    '{"type":"trade","data":[{"s":"X","p":1,"v":1,"t":99999999999999999999}]}': (
        0,
        ["bad_time"],
        False,
    ),
    '{"type":"trade","data":[G,{"s":"X","p":"1.5","v":1,"t":5},G]}': (
        2,
        ["bad_type"],
        True,
    ),
    '{"type":"trade","data":[{"s":"X","p":1,"v":"NaN","t":5}]}': (
        0,
        ["bad_type"],
        True,
    ),
}


def capture(spark, *payloads, received_at=at(0)):
    return spark.createDataFrame(
        [(frame_id, 1, text, received_at) for frame_id, text in enumerate(payloads)],
        schemas.FRAMES,
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    frames_df = capture(spark, *(text.replace("G", VALID_TRADE_JSON) for text in CASES))
    ticks = rows(frames.normalize_ticks(frames_df), "frame_id")
    rejects = rows(frames.split_rejects(frames.parse_frames(frames_df))[1])
    heartbeats = dict(
        rows(
            frames.mark_heartbeats(frames_df.withColumn("feed_id", frames_df.frame_id)),
            "feed_id",
            "is_beat",
        )
    )
    return {
        text: (
            ticks.count((frame_id,)),
            [reject[2] for reject in rejects if reject[0] == frame_id],
            heartbeats[frame_id],
        )
        for frame_id, text in enumerate(CASES)
    }


@pytest.mark.parametrize("text", CASES)
def test_frame_outcome(outcomes, text):
    assert outcomes[text] == CASES[text]


def test_null_received_at_defaults_to_run_time(spark):
    frames_df = capture(
        spark, make_trade_frame(*[json.loads(VALID_TRADE_JSON)] * 2), received_at=None
    )
    assert rows(frames.normalize_ticks(frames_df, now=at(9)), "pos", "received_at") == [
        (0, at(9)),
        (1, at(9)),
    ]
    first, second = rows(frames.normalize_ticks(frames_df), "received_at")
    assert first == second != (None,)


def test_normalize_ticks_filters_by_symbol_list(spark):
    frames_df = capture(
        spark,
        make_trade_frame(
            *({"s": symbol, "p": 1, "v": 1, "t": 1} for symbol in ("A", "a", 7, None))
        ),
    )
    assert rows(frames.normalize_ticks(frames_df, ["A", "A", "7"]), "symbol") == [
        ("7",),
        ("A",),
    ]


def test_rejects_preserve_raw_text(spark):
    _, rejects_df = frames.split_rejects(
        frames.parse_frames(capture(spark, "oops", make_trade_frame({"s": "X"}, None)))
    )
    expected = [
        (0, None, "bad_json", "oops"),
        (1, 0, "missing_key", '{"s":"X"}'),
        (1, 1, "after_bad_element", "null"),
    ]
    assert_rows_equal(rejects_df, expected)


def test_schema_drift_counts_last_value_of_duplicate_key(spark):
    text = '{"type":"trade","data":[{"a":1,"A":[],"a":"1"},{"a":1e3,"":{},"b":true},"{\\"a\\":1}",[{"a":1}],7]}'
    drift_df = frames.profile_schema_drift(capture(spark, text)).select(
        "field_name", "value_kind", "elements"
    )
    field_types = [
        ("a", "string"),
        ("a", "number"),
        ("A", "array"),
        ("", "object"),
        ("b", "boolean"),
    ]
    assert_rows_equal(drift_df, [(*field_type, 1) for field_type in field_types])


def test_schema_drift_handles_duplicate_key_in_nested_object(spark):
    text = r'{"type":"trade","data":[{"s":"1","p":null,"v":-1e3,"\"":"\\","n":false,"l":["x"],"c":{"a":1,"a":2}},"x"]}'
    drift_df = frames.profile_schema_drift(capture(spark, text)).select(
        "field_name", "value_kind"
    )
    field_types = {
        "s": "string",
        "p": "null",
        "v": "number",
        '"': "string",
        "n": "boolean",
        "l": "array",
        "c": "object",
    }
    assert_rows_equal(drift_df, field_types.items())


NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
VALUES = st.none() | st.booleans() | NUMBERS | st.text('a"\\é')
TRADE = {
    "s": st.text("aé"),
    "p": VALUES,
    "v": NUMBERS,
    "t": st.integers(-(10**14), 10**15),
}
ELEMENTS = (
    VALUES
    | st.dictionaries(st.sampled_from("spvtx"), VALUES)
    | st.fixed_dictionaries(TRADE)
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(ELEMENTS, max_size=4), min_size=20, max_size=30))
def test_each_element_is_accepted_or_rejected_exactly_once(spark, data_arrays):
    frames_df = capture(spark, *(make_trade_frame(*data) for data in data_arrays))
    accepted_df, rejects_df = frames.split_rejects(frames.parse_frames(frames_df))
    positions_df = accepted_df.select("frame_id", "pos").union(
        rejects_df.select("frame_id", "pos")
    )
    assert_rows_equal(
        positions_df,
        [
            (frame_id, pos)
            for frame_id, data in enumerate(data_arrays)
            for pos in range(len(data))
        ],
    )
