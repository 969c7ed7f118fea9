import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    ascii_lower,
    documents,
    load_recorded_rows,
)
from tests.support import assert_rows_equal, get_data_dir
from tickweir.llm import jobs, language_model, lexicon
from tickweir.llm.hmm import Parameters, SequenceBatch
from tickweir.llm.language_model import END, FIRST_WORD, WEIGHT_DTYPE


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(word.encode() for word in WORD_PATTERN.findall(ascii_lower(text))), None]


def compute_reference_counts(docs: list[tuple]) -> tuple[Counter, list[tuple]]:
    """Return training token counts and expected output up to ``base_score`` for ``(doc_id, held_out, text)`` rows."""
    counts = Counter(
        token for _, held_out, text in docs if not held_out for token in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, held_out, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                sum(n > 0 for n in token_counts),
                total,
                base_score,
            )
        )
    return counts, expected


def get_word_emissions(
    corpus: lexicon.Corpus, model: language_model.Model
) -> dict[bytes, np.ndarray]:
    """Return the per-state emission probabilities of each frequent word."""
    shards = corpus.shards.select("shard", "words").join(model.words, "shard").collect()
    weights = np.frombuffer(
        b"".join(shard.weights for shard in shards), WEIGHT_DTYPE
    ).reshape(-1, len(model.totals))
    return dict(
        zip((word for shard in shards for word in shard.words), weights / model.totals)
    )


@pytest.mark.parametrize("chunk", [1, 2, 5])
def test_forward_backward_matches_brute_force_path_enumeration(chunk):
    rng = np.random.default_rng(0)
    model = Parameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    texts = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 1], [0, 0, 2, 1]]
    likelihoods = []
    counts = Parameters(*map(np.zeros_like, model))
    for text in texts:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transition[step] for step in pairwise(path))
            * model.emission[path, text].prod()
            for path in product(range(3), repeat=len(text))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            for table, indices in zip(
                counts, ([path[0]], pairwise(path), zip(path, text))
            ):
                for index in indices:
                    table[index] += probability / likelihoods[-1]

    sequences = SequenceBatch(
        np.concatenate(texts), np.array([len(text) for text in texts]), chunk
    )
    np.testing.assert_allclose(
        sequences.log10_likelihoods(model), np.log10(likelihoods)
    )
    for actual, expected in zip(sequences.expected_counts(model), counts):
        np.testing.assert_allclose(actual, expected)


def test_edge_case_scores_match_reference_forward_algorithm(spark):
    docs = [
        (doc_id, doc_id in (5, 6, 2**62), text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    docs_df = documents(spark, docs, "doc_id BIGINT, held_out BOOLEAN, text STRING")
    corpus = lexicon.encode(docs_df, min_count=12, block_tokens=100)
    model = language_model.train(corpus, n_states=3, iterations=1)

    counts, expected = compute_reference_counts(docs)
    emissions = {None: model.common.emission[:, END]} | get_word_emissions(
        corpus, model
    )
    assert emissions.keys() == {None} | {word for word in counts if counts[word] >= 12}
    suffix_totals = np.ones(END)
    for word in counts.keys() - emissions.keys():
        suffix_totals[word[-1]] += counts[word] + 1

    def get_emission_probs(token: bytes | None) -> np.ndarray:
        if token in emissions:
            return emissions[token]
        return (
            model.common.emission[:, token[-1]]
            * (counts[token] + 1)
            / suffix_totals[token[-1]]
        )

    def compute_log_likelihood(text: str | None) -> float:
        state_probs, total = model.common.start, 0
        for token in tokenize(text):
            joint = state_probs * get_emission_probs(token)
            state_probs = joint / joint.sum() @ model.common.transition
            total = total + math.log10(joint.sum())
        return total

    unseen_words = [b"unseen" + bytes([suffix]) for suffix in range(END)]
    assert sum(map(get_emission_probs, [*counts, *unseen_words])) == pytest.approx(
        [1, 1, 1]
    )
    scored_df = language_model.compute_likelihoods(corpus, model).drop("perplexity")
    assert_rows_equal(
        scored_df,
        [
            (*row, compute_log_likelihood(text))
            for row, (_, _, text) in zip(expected, docs)
        ],
    )


def test_distributed_em_iteration_matches_single_batch(spark):
    docs = [
        (doc_id, False, text)
        for doc_id, text in load_recorded_rows("documents", "doc_id", "text")
    ]
    corpus = lexicon.encode(
        documents(
            spark, docs, "doc_id BIGINT, held_out BOOLEAN, text STRING"
        ).repartition(5)
    )
    initial_model = language_model.train(corpus, n_states=2, iterations=0)
    updated_model, (counts, _) = language_model.run_em_iteration(
        corpus, initial_model
    ), compute_reference_counts(docs)
    symbol_ids = {
        word: i
        for i, word in enumerate(
            sorted(get_word_emissions(corpus, initial_model)), FIRST_WORD
        )
    }

    def collect_parameters(model: language_model.Model) -> Parameters:
        word_emissions = [
            probabilities
            for _, probabilities in sorted(get_word_emissions(corpus, model).items())
        ]
        return model.common._replace(
            emission=np.column_stack([model.common.emission, *word_emissions])
        )

    texts = [
        [symbol_ids.get(token, token[-1] if token else END) for token in tokenize(text)]
        for _, _, text in docs
    ]
    expected = SequenceBatch(
        np.concatenate(texts), np.array(list(map(len, texts)))
    ).expected_counts(collect_parameters(initial_model))
    symbol_counts = np.bincount(np.concatenate(texts))
    pseudocounts = (
        1,
        1,
        (symbol_counts + 1)
        / (symbol_counts + 1).sum()
        * np.count_nonzero(symbol_counts)
        / 2,
    )
    assert corpus.blocks.count() == 5 and corpus.n_tokens == counts.total()
    for actual, sums, prior in zip(
        collect_parameters(updated_model), expected, pseudocounts
    ):
        np.testing.assert_allclose(
            actual,
            (sums + prior) / (sums + prior).sum(axis=-1, keepdims=True),
            rtol=1e-6,
        )


def test_models_all_frequent_words_without_collecting_or_broadcasting_vocabulary(
    spark, monkeypatch
):
    words = [f"w{n:05d}" for n in range(70_000)]
    docs = [
        (start, False, " ".join(words[start : start + 100]))
        for start in range(0, len(words), 100)
    ] * 3
    docs_df = documents(spark, docs, "doc_id BIGINT, held_out BOOLEAN, text STRING")
    original_collect = type(docs_df).collect
    collected = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs_df),
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        for cls, method_name in [
            (type(docs_df), "toArrow"),
            (type(spark.sparkContext), "broadcast"),
        ]:
            patch.setattr(
                cls,
                method_name,
                lambda *_: pytest.fail("The vocabulary left the executors"),
            )
        corpus = lexicon.encode(docs_df)
        model = language_model.train(corpus, n_states=1, iterations=1)
    assert max(len(repr(rows)) for rows in collected) < 20_000
    emissions = get_word_emissions(corpus, model)
    assert sorted(emissions) == [word.encode() for word in words]
    np.testing.assert_allclose(list(emissions.values()), 3 / corpus.n_tokens, rtol=1e-3)


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark,
):
    docs = load_recorded_rows("documents", "doc_id", "text")
    _, expected = compute_reference_counts(
        [
            (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
            for doc_id, text in docs
        ]
    )
    scored = jobs.score_documents(spark, get_data_dir("sf0.001")).toArrow()
    assert_rows_equal(scored.drop_columns(["score", "perplexity"]), expected)
    held_out = scored.filter(scored["held_out"]).to_pandas()
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.15


def test_score_handles_empty_training_set_and_empty_input(spark):
    scored_df = language_model.score(
        documents(spark, [(1, "two words"), (2, None)]), F.lit(True), iterations=1
    )
    log_prob = math.log10(1 / FIRST_WORD)
    assert_rows_equal(
        scored_df.drop("perplexity"),
        [(1, True, 3, 0, 0, 0.0, 3 * log_prob), (2, True, 1, 0, 0, 0.0, log_prob)],
    )
    assert language_model.score(documents(spark, []), iterations=1).collect() == []
