"""Test substring deduplication against a brute-force index of all windows. All texts defined here are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.direct import sha256
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    documents,
    generate_text,
    load_recorded_rows,
)
from tests.support import assert_rows_equal, get_data_dir
from tickweir.llm import jobs, recompression, substrings
from tickweir.llm.batches import split_words


def deduplicate_brute_force(docs: list[tuple], window: int = 13) -> list[tuple]:
    tokenized = [
        (
            doc_id,
            float("inf") if doc_id is None else doc_id,
            WORD_PATTERN.findall(text or ""),
        )
        for doc_id, text in docs
    ]
    min_rank_by_window, result = {}, []
    for doc_id, rank, words in sorted(tokenized, key=lambda doc: doc[1]):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                min_rank_by_window.setdefault(
                    tuple(words[start : start + window]), rank
                )
                < rank
            ):
                removed_positions.update(range(start, start + window))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, deduplicated_text, len(words), len(removed_positions)))
    return result


def generate_overlapping_documents(
    seed: int, count: int, vocabulary: int
) -> list[tuple]:
    """Generate documents with shuffled IDs from random words, runs, periodic patterns and excerpts of earlier texts."""
    rng, texts = random.Random(seed), [["w0"]]
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(6)):
            random_words = [
                f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(1, 30))
            ]
            source = rng.choice(texts)
            excerpt = source[rng.randrange(len(source) + 1) :][
                : rng.choice([12, 13, 14, 80])
            ]
            words += rng.choice(
                [
                    random_words,
                    random_words[: rng.randrange(1, 4)] * rng.randrange(20),
                    excerpt,
                    excerpt,
                ]
            )
        texts.append(words)
    return list(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


def check(spark, docs: list[tuple], window: int = 13) -> None:
    assert_rows_equal(
        substrings.remove_repeated_spans(documents(spark, docs), window).drop("spans"),
        deduplicate_brute_force(docs, window),
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abcde", max_size=25), min_size=5, max_size=5), st.integers(1, 20)
)
def test_identical_windows_get_same_anchor_regardless_of_context(parts, window):
    texts = [parts[1] + parts[0] + parts[2], parts[3] + parts[0] + parts[4], parts[0]]
    anchors = recompression.anchors(split_words(pa.array(map(" ".join, texts))), window)
    anchor_by_window, n_windows = {}, 0
    for anchor_hash, text_index, first_start, end in zip(*anchors):
        for start in range(first_start, end):
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][start : start + window], anchor_hash
                )
                == anchor_hash
            )
            n_windows += 1
    assert n_windows == sum(max(len(text) - window + 1, 0) for text in texts)


def test_adjacent_windows_share_anchors_and_distant_windows_do_not():
    anchors = recompression.anchors(
        split_words(pa.array([generate_text(20_000, 1)])), 13
    )
    assert len(anchors.name) < 0.45 * 20_000 and len(set(anchors.name)) > 0.99 * len(
        anchors.name
    )


def test_long_shared_passage_compresses_to_same_high_level_symbols():
    texts = [
        f"{generate_text(50, seed)} {generate_text(1000, 0)} {generate_text(50, seed + 5)}"
        for seed in (1, 2)
    ]
    first, second = (
        recompression.recompress(split_words(pa.array([text])), 10) for text in texts
    )
    shared_weights = [
        weight
        for symbol_hash, weight in zip(first.names, first.weights)
        if symbol_hash in second.names
    ]
    assert sum(shared_weights) > 900 and len(shared_weights) < 100


@pytest.mark.parametrize(
    ("vocabulary", "window"), [(2, 13), (1000, 13), (30, 1), (5, 50)]
)
def test_matches_brute_force(spark, vocabulary, window):
    check(spark, generate_overlapping_documents(window, 250, vocabulary), window)


def test_edge_cases_without_broadcast_joins(spark, no_broadcasts):
    duplicates = [
        (None, generate_text(80, 9)),
        (20, "la " * 13),
        (21, "la " * 12),
        (22, generate_text(60, 12)),
        (-11, generate_text(20, 10)),
    ]
    check(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *duplicates,
            (23, generate_text(80, 9).upper()),
            (24, generate_text(80, 9).replace(" ", "\t ")),
        ],
    )


def test_hash_collisions_do_not_affect_result(spark, monkeypatch):
    original_of = recompression.Level.of

    def build_colliding_level(words):
        return original_of(words)._replace(names=original_of(words).names % 3)

    monkeypatch.setattr(recompression.Level, "of", staticmethod(build_colliding_level))
    check(spark, generate_overlapping_documents(3, 120, 1000))


def test_handles_large_document_and_high_frequency_passage(spark):
    long_text = generate_text(900_000, 1)
    passage = generate_text(60, 2)
    docs_with_passage = [
        (doc_id, f"{generate_text(9, doc_id)} {passage}") for doc_id in range(6, 600)
    ]
    check(
        spark,
        [(5, f"{long_text} {passage}"), (4, long_text[-5000:]), *docs_with_passage],
    )


def test_spans_report_removed_word_ranges(spark):
    passage = generate_text(200, 1)
    docs_df = documents(
        spark, [(1, passage), (2, f"a b {passage} c {generate_text(13, 1)}")]
    )
    spans = {
        row.doc_id: list(map(tuple, row.spans))
        for row in substrings.remove_repeated_spans(docs_df).collect()
    }
    assert spans == {1: [], 2: [(2, 202), (203, 216)]}


def test_empty_input_returns_no_rows(spark):
    check(spark, [])


def test_job_matches_brute_force_on_recorded_documents(spark):
    expected = deduplicate_brute_force(
        load_recorded_rows("documents", "doc_id", "text", scale="sf0.01")
    )
    digests = [
        (doc_id, n_words, n_removed, sha256(text))
        for doc_id, text, n_words, n_removed in expected
    ]
    assert_rows_equal(
        jobs.remove_repeated_passages(spark, get_data_dir("sf0.01")), digests
    )
