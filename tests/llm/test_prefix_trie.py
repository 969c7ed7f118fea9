"""Test the burst trie against a reference implementation. All inline conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm import direct
from tests.llm.samples import documents, load_recorded_rows
from tests.support import get_data_dir, rows
from tickweir.llm import jobs, prefix_trie

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def generate_branching_conversations(
    seed: int, count: int, max_turns: int
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that each extend a random prefix of an earlier one. Some are duplicates or empty."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(count - 1):
        prefix = rng.choice(conversations)[: rng.randrange(max_turns + 1)]
        suffix = [
            (rng.choice("ua"), rng.choice(["", "é", "ok"]))
            for _ in range(rng.choice([0, 1, 2, max_turns]))
        ]
        conversations.append((prefix + suffix)[:max_turns])
    return dict(zip(rng.sample(range(-9000, 9000), count), conversations))


def build_trie(spark, conversations: dict, **sizes: int) -> prefix_trie.Trie:
    turns = [
        (conv_id, 2 * i, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    random.Random(0).shuffle(turns)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id BIGINT"
    )
    return prefix_trie.build(
        documents(spark, turns, TURNS_SCHEMA), conv_ids_df, **sizes
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"container_turns": 1}, {"container_turns": 3, "tier_depth": 3}]
)
def test_matches_reference_regardless_of_container_size_and_tier_depth(spark, sizes):
    conversations = generate_branching_conversations(1, 300, 9)
    assert rows(
        prefix_trie.summarize_trie(build_trie(spark, conversations, **sizes))
    ) == direct.build_reference_trie(conversations)


def test_merges_head_nodes_across_shards(spark, no_broadcasts, fine_slices):
    conversations = generate_branching_conversations(2, 120, 6) | dict.fromkeys(
        range(10_000, 30_000, 100), [("u", "hi"), ("a", "ok")]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert rows(
        prefix_trie.summarize_trie(
            build_trie(session, conversations, container_turns=40)
        )
    ) == direct.build_reference_trie(conversations)


def test_only_oversized_containers_burst(spark):
    oversized_rows = [
        (conv_id, 0, b"", b"a" * 16 + bytes([conv_id]) * 32, [1, 1, 1])
        for conv_id in range(1, 7)
    ]
    within_limit_rows = [
        (conv_id, 0, b"", b"b" * 16 + bytes([conv_id]) * 32, [1, 1, 1])
        for conv_id in (0, 7)
    ]
    schema = "conv_id BIGINT, tier BIGINT, origin BINARY, path BINARY, sizes ARRAY<INT>"
    heads = dict(
        rows(
            prefix_trie._burst_containers(
                spark.createDataFrame(oversized_rows + within_limit_rows, schema), 5
            ),
            "conv_id",
            "heads",
        )
    )
    assert heads == {0: [0], 7: [0], **dict.fromkeys(range(1, 7), [0, 1])}


def test_handles_long_conversations(spark):
    long_conversation = [("u", str(i % 7)) for i in range(1024)]
    conversations = {
        5: long_conversation,
        3: long_conversation[:256],
        4: long_conversation[:700] + [("a", "no")] * 300,
        9: long_conversation,
    }
    trie = build_trie(spark, conversations)
    assert rows(prefix_trie.summarize_trie(trie)) == direct.build_reference_trie(
        conversations
    )
    assert rows(trie.endings) == [(3, 3, 256), (4, 4, 1000), (5, 5, 1024), (9, 5, 1024)]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "é" * 3_000_000
    turns = [
        (1, 0, "u", long_text),
        (1, None, None, None),
        (1, 0, "u", long_text),
        (2, 1, "", ""),
        (2, 2, "u", long_text),
    ]
    turns += [(None, 0, "u", "lost"), (3, 0, "ab", "c"), (4, 0, "a", "bc")]
    expected = {
        1: [("", ""), *[("u", long_text)] * 2],
        2: [("", ""), ("u", long_text)],
        3: [("ab", "c")],
        4: [("a", "bc")],
    }
    assert rows(
        prefix_trie.summarize_trie(
            prefix_trie.build(documents(spark, turns, TURNS_SCHEMA))
        )
    ) == direct.build_reference_trie(expected)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    turns = [(1, 0, "u", "x"), (1, 0, "u", "y"), (2, 0, "u", "y"), (2, 0, "u", "x")]
    nodes_df = prefix_trie.build(documents(spark, turns, TURNS_SCHEMA)).nodes
    assert rows(nodes_df, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


def test_empty_conversations_return_only_root_and_empty_input_returns_no_rows(spark):
    assert rows(
        prefix_trie.summarize_trie(build_trie(spark, {7: [], 8: []}))
    ) == direct.build_reference_trie({7: [], 8: []})
    assert rows(prefix_trie.summarize_trie(build_trie(spark, {}))) == []


def test_job_matches_reference_on_recorded_conversations(spark):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        load_recorded_rows("conversations", "conv_id", "turn", "role", "text")
    ):
        conversations[conv_id].append((role, text))
    assert rows(
        jobs.share_prefixes(spark, get_data_dir("sf0.001"))
    ) == direct.build_reference_trie(conversations)
