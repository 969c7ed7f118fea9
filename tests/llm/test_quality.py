from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    documents,
    generate_text,
    load_recorded_rows,
)
from tests.support import assert_rows_equal, get_data_dir, rows
from tickweir.llm import jobs, quality

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_host_documents(
    host: str | None, n_good: int, n_bad: int, first_id: int
) -> list[tuple]:
    return [
        (first_id + n, generate_text(60 if n < n_good else 5, first_id + n), host)
        for n in range(n_good + n_bad)
    ]


def test_edge_case_counts_match_reference(spark):
    # The last document has enough distinct trigrams to cause hash collisions.
    texts = [
        *EDGE_CASE_DOCUMENTS,
        (20, "a a a"),
        (21, "a a a a"),
        (22, "a b c x a b c A b c"),
        (23, generate_text(300_000, 1)),
    ]
    evaluated_df = quality.evaluate_documents(
        documents(spark, [(*row, None) for row in texts], SCHEMA)
    )
    assert_rows_equal(
        evaluated_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *compute_reference_counts(text)) for doc_id, text in texts],
    )


def test_job_matches_reference_and_keeps_high_quality_documents(spark):
    evaluated_df = jobs.judge_quality(spark, get_data_dir("sf0.001"))
    counts = {
        doc_id: compute_reference_counts(text)
        for doc_id, text in load_recorded_rows("documents", "doc_id", "text")
    }
    expected = [
        (doc_id, *n, n[0] < 50 or 100 * n[4] > 50 * n[0])
        for doc_id, n in counts.items()
    ]
    assert_rows_equal(
        evaluated_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )

    results_by_id = {row.doc_id: row for row in evaluated_df.collect()}
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
    high_quality_rows = [
        results_by_id[doc_id]
        for doc_id, label in load_recorded_rows("labels", "doc_id", "quality")
        if label
    ]
    assert (
        np.mean([row.kept for row in high_quality_rows if not row.base_failed]) > 0.95
    )


def test_each_rule_fails_just_past_its_threshold(spark):
    words = generate_text(100, 1, vocabulary=10**9).split()
    cases = [
        (" ".join(words[:50]), []),
        (" ".join(words[:49]), ["short"]),
        (" ".join(words[:75] + words[:25]), []),
        (" ".join(words[:74] + words[:26]), ["repetitive"]),
        (" ".join(words) + "#" * 25, []),
        (" ".join(words) + "#" * 26, ["symbols"]),
        (" ".join(words) + "\nmenu" * 3, []),
        (" ".join(words) + "\nmenu" * 4, ["duplicate_lines"]),
        (" ".join(words).upper(), ["capitals"]),
    ]
    evaluated_df = quality.evaluate_documents(
        documents(spark, [(n, text, None) for n, (text, _) in enumerate(cases)], SCHEMA)
    )
    expected = [
        (n, failed_rules, not failed_rules) for n, (_, failed_rules) in enumerate(cases)
    ]
    assert rows(evaluated_df, "doc_id", "failed_rules", "kept") == expected


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 40, 4000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert quality.fit_prior(
        spark.createDataFrame(host_stats, ["n_docs", "n_failed"])
    ) == pytest.approx((2, 8), rel=0.15)


@pytest.mark.parametrize("hosts", [[], [(5, 2)], [(5, 0), (7, 0)], [(1, 1), (1, 0)]])
def test_fit_prior_falls_back_to_uniform_when_variance_cannot_be_estimated(
    spark, hosts
):
    assert quality.fit_prior(
        spark.createDataFrame(hosts, "n_docs INT, n_failed INT")
    ) == (1, 1)


def test_host_filter_drops_low_quality_hosts_but_not_small_ones(spark, no_broadcasts):
    baseline = [
        row
        for n in range(20)
        for row in make_host_documents(f"site{n}.example", 18, 2, 100 * n)
    ]
    spam = make_host_documents(
        "https://WWW.Spam.example:8080/a?b", 3, 20, 5000
    ) + make_host_documents("spam.example", 3, 20, 5100)
    small_host = make_host_documents("small.example", 1, 2, 6000)
    null_host = make_host_documents(None, 1, 30, 7000)
    null_ids = [(None, generate_text(60, 1), "site0.example")] * 2 + [
        (None, None, "site0.example")
    ]
    docs_df = documents(
        spark, baseline + spam + small_host + null_host + null_ids, SCHEMA
    )

    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [
        row
        for row in baseline + small_host + null_host + null_ids
        if compute_reference_counts(row[1])[0] == 60
    ]
    assert_rows_equal(filtered_df.select("doc_id", "text", "source"), expected)


def test_mirrored_document_is_kept_only_for_high_quality_host(spark):
    baseline = [
        row
        for n in range(5)
        for row in make_host_documents(f"site{n}.example", 18, 2, 100 * n)
    ]
    mirrored = [
        (doc_id, generate_text(60, 1), host)
        for doc_id in (9000, None)
        for host in ("site0.example", "spam.example")
    ]
    filtered_df = quality.filter_by_quality(
        documents(
            spark,
            baseline + make_host_documents("spam.example", 0, 40, 5000) + mirrored,
            SCHEMA,
        )
    )
    actual_df = filtered_df.filter("doc_id IS NULL OR doc_id = 9000").select(
        "doc_id", "source"
    )
    assert_rows_equal(actual_df, [(9000, "site0.example"), (None, "site0.example")])


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_by_quality(documents(spark, [], SCHEMA)).collect() == []
