import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    ascii_lower,
    documents,
    generate_text,
    load_recorded_rows,
)
from tests.support import assert_rows_equal, get_data_dir
from tickweir.llm import golay, jobs, simhash


def compute_reference_fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def compute_reference_components(docs: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, fingerprint, component_id)`` rows using brute-force pairwise comparison."""
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in docs
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    component_ids = {
        fp: min(
            (n for n, other in docs_with_id if other in components[fp]), default=None
        )
        for fp in fingerprints
    }
    return [(doc_id, fp, component_ids[fp]) for doc_id, fp in doc_fingerprints]


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_golay_code_is_perfect_and_corrects_three_errors():
    errors = golay.generate_error_patterns(3)
    assert sorted(golay.compute_syndromes(errors)) == list(range(2048))
    indices = np.arange(4096)
    codewords = indices << 11 | golay.compute_syndromes(indices << 11)
    assert np.bitwise_count(codewords[1:]).min() == 7
    assert (
        golay.FuzzyHash(3).decode(codewords[::37, None] ^ errors) == indices[::37, None]
    ).all()


def test_fingerprints_within_three_bits_share_a_key_that_reports_the_pair():
    fuzzy_hash = golay.FuzzyHash(3)
    flip_masks = np.array(
        [
            signed(sum(1 << bit for bit in bits))
            for n in range(4)
            for bits in combinations(range(64), n)
        ]
    )
    for fp in [0, -1, *np.random.default_rng(0).integers(-(2**63), 2**63, 2)]:
        keys, neighbors = fuzzy_hash.keys(fp ^ flip_masks)
        is_shared = np.isin(keys, fuzzy_hash.keys(np.array([fp]))[0])
        reported = neighbors[is_shared][
            fuzzy_hash.reports(keys[is_shared], neighbors[is_shared] ^ fp)
        ]
        assert len(np.unique(reported)) == len(flip_masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = golay.FuzzyHash(3).keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) - len(np.unique(keys)) < 30


@pytest.mark.parametrize(("max_distance", "tile_size"), [(1, 1024), (3, 4), (5, 1024)])
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, max_distance, tile_size
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < 400:
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = documents(
        spark, [(fp,) for fp in fingerprints], "fingerprint BIGINT"
    )
    edges = simhash.build_similarity_edges(
        fingerprints_df, max_distance, tile_size
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_edge_cases_match_brute_force(spark, no_broadcasts):
    docs = EDGE_CASE_DOCUMENTS + [
        (100 + n, f"{generate_text(400, 0)} {generate_text(n, n)}") for n in range(20)
    ]
    actual_df = simhash.near_duplicates(documents(spark, docs)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, signed(fp), component_id)
            for doc_id, fp, component_id in compute_reference_components(docs)
        ],
    )


def test_job_matches_brute_force_on_recorded_documents(spark):
    expected = compute_reference_components(
        load_recorded_rows("documents", "doc_id", "text", scale="sf0.01")
    )
    actual_df = jobs.group_near_duplicates(spark, get_data_dir("sf0.01"))
    assert_rows_equal(
        actual_df,
        [(doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected],
    )


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_text(5000, 1)
    other_text = generate_text(50, 2)
    expected = [
        (1, long_text),
        (3, other_text),
        (None, generate_text(50, 3)),
        (5, None),
        (5, "alone"),
    ]
    docs_df = documents(
        spark,
        [
            (2, long_text + " more"),
            (None, long_text),
            (4, other_text.upper()),
            (6, ""),
            *expected,
            *expected[1:3],
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
