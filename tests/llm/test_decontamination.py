import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    generate_text,
    load_recorded_rows,
)
from tests.support import assert_rows_equal, get_data_dir, rows
from tickweir.llm import decontamination, jobs

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_reference_scanner(items: list[tuple], ngram_size: int = 10, slop: int = 0):
    """Build a brute-force scanner that returns a text's word count, matched word count and matched item IDs."""
    ngrams_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngrams_by_first_word[words[i]].add(
                (
                    "" if item_id is None else str(item_id),
                    tuple(words[i : i + ngram_size]),
                )
            )

    def scan(text: str | None) -> tuple[int, int, list[str]]:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, ngram in ngrams_by_first_word.get(word, ()):
                lookahead = iter(
                    enumerate(words[start : start + len(ngram) + slop], start)
                )
                positions = [
                    next((i for i, candidate in lookahead if candidate == target), None)
                    for target in ngram
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    matched_ids.add(item_id)
        return len(words), len(hit_positions), sorted(matched_ids)

    return scan


def test_edge_case_rows_match_reference_scan(spark):
    passage = " ".join(tokenize(generate_text(40_000, 8))[-30:])
    items = [
        (10, passage.upper()),
        (9, passage),
        (9, passage),
        (3, "la " * 40),
        (4, "two, words!"),
        (5, None),
    ]
    items += [
        (6, "?!"),
        (None, "漢字"),
        (7, "é É"),
        (8, "one two"),
        (11, generate_text(80, 9)),
        (12, generate_text(60, 12)),
    ]
    scan = make_reference_scanner(items)
    report_df = decontamination.measure_contamination(
        documents(spark, EDGE_CASE_DOCUMENTS), documents(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(
        report_df.drop("spans"),
        [(doc_id, *scan(text)) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_small_vocabulary_texts_match_reference_scan(spark, slop, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_CANDIDATES", 3000)
    docs = [(n, generate_text(n, n, vocabulary=5)) for n in range(80)]
    items = [(n, generate_text(3 + n, 100 + n, vocabulary=5)) for n in range(8)]
    scan = make_reference_scanner(items, 5, slop)
    report_df = decontamination.measure_contamination(
        documents(spark, docs), documents(spark, items, ITEMS_SCHEMA), 5, slop
    )
    assert_rows_equal(
        report_df.drop("spans"), [(doc_id, *scan(text)) for doc_id, text in docs]
    )


def test_persisted_index_finds_exact_and_slop_matches_for_any_segment_and_block_size(
    spark, tmp_path
):
    docs_df = documents(
        spark,
        [
            (1, "x a b c d y"),
            (2, "a x b c; c b a"),
            (3, "x a b"),
            (4, "c d p q"),
            (5, "a x x b c"),
        ],
    )
    items_df = documents(spark, [(1, "A b c d"), (2, "p q")], ITEMS_SCHEMA)
    for size_bytes in (1, 2**20):
        decontamination.build_index(
            docs_df, f"{tmp_path}/{size_bytes}", segment_bytes=size_bytes
        )
        index_df = decontamination.open_index(spark, f"{tmp_path}/{size_bytes}")
        matches_df = decontamination.find_matches(
            index_df, items_df, window=3, slop=1, block_bytes=size_bytes
        )
        actual = rows(
            matches_df, "doc_id", "item_id", "start", "end", "n_windows", "n_exact"
        )
        assert actual == [
            (1, "1", 1, 5, 2, 2),
            (2, "1", 0, 4, 1, 0),
            (4, "2", 2, 4, 1, 1),
        ]


def test_multiple_item_blocks_scan_index_once_without_collecting_to_driver(
    spark, monkeypatch
):
    texts = [(n, f"question {n} has answer {n}") for n in range(20)]
    index_df = decontamination.build_index(documents(spark, texts))
    items_df = documents(spark, texts, ITEMS_SCHEMA)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with monkeypatch.context() as patch:
        for cls, method_name in [
            (type(items_df), "toLocalIterator"),
            (type(spark.sparkContext), "broadcast"),
        ]:
            patch.setattr(
                cls,
                method_name,
                lambda *_: pytest.fail("The items passed through the caller's process"),
            )
        matches_df = decontamination.find_matches(
            index_df.mapInArrow(count_rows_read, index_df.schema),
            items_df,
            block_bytes=30,
        )
    assert rows_read.value == index_df.count()
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "start", "end"),
        [(n, str(n), 0, 5) for n, _ in texts],
    )


def test_finds_all_matches_when_benchmark_needs_multiple_passes(spark):
    texts = [(n, f"question {n} has answer {n}") for n in range(20)]
    index_df = decontamination.build_index(documents(spark, texts))
    items_df = documents(spark, texts, ITEMS_SCHEMA)
    assert rows(
        decontamination.find_matches(index_df, items_df, block_bytes=6), "doc_id"
    ) == [(n,) for n, _ in texts]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, "another text"), (None, "fine"), (2, None)]
    docs_df = documents(
        spark, [(1, "the leaked answer"), (None, "Leaked answer!"), *clean_rows]
    )
    result_df = decontamination.drop_contaminated(
        docs_df, documents(spark, [(1, "leaked answer")], ITEMS_SCHEMA)
    )
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_tables_and_null_texts(spark):
    text_rows = [(1, "some words")]
    null_rows = [(1, None)]
    for docs, items, expected in [
        ([], text_rows, []),
        (text_rows, [], [(2, 0)]),
        (null_rows, null_rows, [(0, 0)]),
    ]:
        report_df = decontamination.measure_contamination(
            documents(spark, docs), documents(spark, items, ITEMS_SCHEMA)
        )
        assert rows(report_df, "n_words", "n_hit") == expected


def test_job_matches_reference_scan_on_recorded_documents(spark):
    scan = make_reference_scanner(
        load_recorded_rows("benchmark", "item_id", "text", scale="sf0.01")
    )
    expected = []
    for doc_id, text in load_recorded_rows(
        "documents", "doc_id", "text", scale="sf0.01"
    ):
        n_words, n_hit, item_ids = scan(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.find_contamination(spark, get_data_dir("sf0.01")), expected)
