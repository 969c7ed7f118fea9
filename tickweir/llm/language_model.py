"""Score documents with a hidden Markov language model trained on the corpus using Baum-Welch.

Each frequent word has its own symbol, so the model grows with the vocabulary. Rare words are emitted in two steps:
first the symbol for the suffix class (the last byte), then the word within that class, weighted by its corpus count.

Word emission weights stay in a sharded DataFrame. In each iteration, every document block receives the weights for
only its own words, and its expected counts are shuffled back to the shards. Only fixed-size aggregates are collected
to the driver.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.llm import lexicon
from tickweir.llm.batches import slice_by_size, expand_run_indices, sizes_to_offsets
from tickweir.llm.hmm import Parameters, SequenceBatch
from tickweir.llm.lexicon import Corpus, unpack_binary_column
from tickweir.llm.tables import eager_shuffle_cleanup, materialize

# Symbols below END are the suffix classes of rare words. Each block numbers its frequent words from FIRST_WORD.
END = lexicon.NUM_SUFFIX_CLASSES
FIRST_WORD = lexicon.NUM_SUFFIX_CLASSES + 1
WEIGHT_DTYPE = np.float32

_TOKENS_PER_CHUNK = 2**19
_STAY, _TILT = 0.99, 0.5
_EMISSIONS_SCHEMA = "shard BIGINT, counts BINARY, weights BINARY, totals ARRAY<DOUBLE>, common ARRAY<DOUBLE>"


class Model(NamedTuple):
    """A distributed HMM. ``common`` holds the start, transition, and suffix class and END emission probabilities.

    ``words`` has one row per shard with the packed ``weights`` of its words, one per word and state. Dividing a
    weight by the state's entry in ``totals`` gives the word's emission probability.
    """

    common: Parameters
    words: DataFrame
    totals: np.ndarray


def score(
    docs: DataFrame,
    held_out: Column | None = None,
    n_states: int = 8,
    iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Train on all ``(doc_id, text)`` rows for which ``held_out`` is not true, and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an END token is appended. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities
    of the text: ``base_score`` from an add-one unigram model and ``score`` from the HMM, with its ``perplexity``.

    Null or empty text consists of the END token only. Very long text is scored in exactly chained chunks, without
    truncation. Duplicate rows are each trained on and scored, and null IDs are passed through. With no training rows,
    all symbols are equally likely. Other columns are ignored, and empty input produces empty output.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    corpus = lexicon.encode(
        docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    )
    return compute_likelihoods(corpus, train(corpus, n_states, iterations, seed))


def train(corpus: Corpus, n_states: int, iterations: int, seed: int = 0) -> Model:
    """Train the model with Baum-Welch.

    Emissions are initialized from randomly perturbed word frequencies and self-transition probabilities start high,
    so the states diverge within a few iterations.
    """

    def initialize_emissions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            pa.table(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            perturbations = _generate_perturbations(
                shard["words"][0].as_py(), n_states, seed
            )
            yield from _build_emission_row(
                shard,
                (unpack_binary_column(shard["counts"], np.int64)[:, None] + 1)
                * perturbations,
                [],
            ).to_batches()

    emissions_df = materialize(
        corpus.shards.mapInArrow(initialize_emissions, _EMISSIONS_SCHEMA), "emissions"
    )
    perturbations = np.random.default_rng(seed).lognormal(
        sigma=_TILT, size=(n_states, FIRST_WORD)
    )
    transition = _STAY * np.eye(n_states) + (1 - _STAY) / n_states
    model = _build_model(
        Parameters(
            np.ones(n_states),
            transition,
            (_get_common_counts(corpus) + 1) * perturbations,
        ),
        emissions_df,
    )
    for _ in range(iterations):
        model = run_em_iteration(corpus, model)
    return model


def run_em_iteration(corpus: Corpus, model: Model) -> Model:
    """Run one Baum-Welch iteration: sum the expected counts over all training blocks and re-estimate the model."""
    n_states = len(model.totals)
    n_shards = corpus.n_shards
    # Add one pseudocount per observed symbol, split across the states, to avoid zero probabilities.
    n_observed_symbols = max(
        corpus.frequent_words + np.count_nonzero(_get_common_counts(corpus)), 1
    )
    smoothing = (
        n_observed_symbols
        / n_states
        / (corpus.n_tokens + corpus.frequent_words + FIRST_WORD)
    )

    def e_step(block: _BlockModel) -> pa.Table:
        block_counts = Parameters(*map(np.zeros_like, block.model))
        for _, sequences in block.pieces():
            for acc, batch_counts in zip(
                block_counts, sequences.expected_counts(block.model)
            ):
                acc += batch_counts
        counts_by_shard = np.split(
            block_counts.emission[:, FIRST_WORD:].T,
            sizes_to_offsets(list(map(len, block.slots)))[1:],
        )
        common = np.column_stack(
            [
                block_counts.start,
                block_counts.transition,
                block_counts.emission[:, :FIRST_WORD],
            ]
        )
        # Hash-partition the non-word counts across the shards too, so they are not all aggregated in a single task.
        return pa.table(
            {
                "shard": [
                    *block.shards,
                    xxhash.xxh3_64_intdigest(str(block.number).encode()) % n_shards,
                ],
                "block": [block.number] * len(counts_by_shard),
                "slots": [*(slots.tobytes() for slots in block.slots), b""],
                "expected": [
                    counts.astype(WEIGHT_DTYPE).tobytes() for counts in counts_by_shard
                ],
                "common": [b""] * len(block.shards) + [common.tobytes()],
            }
        )

    def m_step(partial_counts: pa.Table, shard: pa.Table) -> pa.Table:
        partial_counts = partial_counts.sort_by("block")
        word_counts = unpack_binary_column(shard["counts"], np.int64)
        slots = unpack_binary_column(partial_counts["slots"], np.int32)
        expected = unpack_binary_column(
            partial_counts["expected"], WEIGHT_DTYPE
        ).reshape(-1, n_states)
        emission_counts = np.column_stack(
            [
                np.bincount(slots, state_counts, len(word_counts))
                for state_counts in expected.T
            ]
        )
        common = (
            unpack_binary_column(partial_counts["common"], np.float64)
            .reshape(-1, n_common)
            .sum(axis=0)
        )
        return _build_emission_row(
            shard, emission_counts + smoothing * (word_counts[:, None] + 1), common
        )

    n_common = n_states * (1 + n_states + FIRST_WORD)
    train_corpus = corpus._replace(
        blocks=corpus.blocks.filter("NOT held_out"),
        codes=corpus.codes.filter("NOT held_out"),
    )
    schema = "shard BIGINT, block BIGINT, slots BINARY, expected BINARY, common BINARY"
    partial_counts_df = _map_blocks(
        train_corpus, model._replace(words=model.words.drop("counts")), e_step, schema
    )
    with eager_shuffle_cleanup(partial_counts_df.sparkSession):
        cogrouped_shards = partial_counts_df.groupBy("shard").cogroup(
            corpus.shards.drop("words").groupBy("shard")
        )
        emissions_df = materialize(
            cogrouped_shards.applyInArrow(m_step, _EMISSIONS_SCHEMA), "emissions"
        )
    common_counts = lexicon.sum_array_column(emissions_df, "common", n_common).reshape(
        n_states, -1
    )
    start, transition, emission = np.split(common_counts, [1, 1 + n_states], axis=1)
    emission = emission + smoothing * (_get_common_counts(corpus) + 1)
    return _build_model(
        Parameters(start[:, 0] + 1, transition + 1, emission), emissions_df
    )


def compute_likelihoods(corpus: Corpus, model: Model) -> DataFrame:
    """Score a corpus with a model that was trained on it. See ``score`` for the output columns."""
    # Rare words use add-one smoothing within their suffix class, reserving probability mass for one unseen word.
    suffix_totals = corpus.rare_tokens + corpus.rare_words + 1
    n_docs = corpus.n_docs

    def score_block(block: _BlockModel) -> pa.Table:
        counts, suffixes = lexicon.decode_rare_codes(block.codes)
        is_rare = block.codes < 0
        doc_idx = np.repeat(np.arange(len(block.lengths)), block.lengths)
        counts = counts.astype(np.int64)
        counts[~is_rare] = unpack_binary_column(block.received["counts"], np.int64)[
            block.codes[~is_rare]
        ]

        def sum_by_document(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                doc_idx, word_values[block.tokens], len(block.lengths)
            ).astype(np.float64)

        scores = sum_by_document(
            np.where(is_rare, np.log10((counts + 1) / suffix_totals[suffixes]), 0)
        )
        for batch_docs, sequences in block.pieces():
            scores[batch_docs] += sequences.log10_likelihoods(block.model)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": np.full(len(scores), block.held_out),
                "n_tokens": block.lengths + 1,
                "n_known": sum_by_document(counts > 0).astype(np.int64) + (n_docs > 0),
                "log_counts": sum_by_document(np.log10(counts + 1))
                + np.log10(n_docs + 1),
                "score": scores,
            }
        )

    schema = "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, score DOUBLE"
    log_total = np.log10(corpus.n_tokens + corpus.n_distinct + 1).item()
    return _map_blocks(corpus, model, score_block, schema).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(corpus.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
    )


class _BlockModel:
    """A document block with the model restricted to its vocabulary. Frequent word codes are block-local indices."""

    def __init__(
        self,
        row: pa.Table,
        shard_rows: pa.Table,
        common: Parameters,
        totals: np.ndarray,
    ):
        self.number = row["block"][0].as_py()
        self.held_out = row["held_out"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.received = shard_rows.sort_by("shard")
        self.shards = self.received["shard"].to_pylist()
        codes_by_shard = (
            np.frombuffer(codes, np.int32)
            for codes in self.received["codes"].to_pylist()
        )
        self.slots = [codes[codes >= 0] for codes in codes_by_shard]
        codes = unpack_binary_column(self.received["codes"], np.int32)
        codes = np.where(codes < 0, codes, np.cumsum(codes >= 0, dtype=np.int32) - 1)
        self.lengths, self.tokens, self.codes = lexicon.read_block(row, codes)
        weights = unpack_binary_column(self.received["weights"], WEIGHT_DTYPE).reshape(
            -1, len(totals)
        )
        self.model = common._replace(
            emission=np.ascontiguousarray(
                np.hstack([common.emission, (weights / totals).T])
            )
        )

    def pieces(self) -> Iterator[tuple[np.ndarray, SequenceBatch]]:
        """Yield batches of document indices and their symbol sequences.

        Documents are bucketed by length because the longest sequence sets the number of time steps in a batch.
        """
        word_symbols = np.where(
            self.codes < 0,
            lexicon.decode_rare_codes(self.codes)[1],
            self.codes + FIRST_WORD,
        )
        symbols = np.insert(
            word_symbols[self.tokens], sizes_to_offsets(self.lengths)[1:], END
        )
        lengths = self.lengths + 1
        length_order = np.argsort(lengths, kind="stable")
        offsets = sizes_to_offsets(lengths)
        for batch_slice in slice_by_size(lengths[length_order], _TOKENS_PER_CHUNK):
            batch_docs = length_order[batch_slice]
            doc_idx, position = expand_run_indices(lengths[batch_docs])
            yield batch_docs, SequenceBatch(
                symbols[offsets[batch_docs][doc_idx] + position], lengths[batch_docs]
            )


def _map_blocks(
    corpus: Corpus,
    model: Model,
    block_fn: Callable[[_BlockModel], pa.Table],
    schema: str,
) -> DataFrame:
    """Join each block with its word weights (and counts, if the model has them), then apply ``block_fn`` to it."""
    common, totals = model.common, model.totals
    column_dtypes = {
        "weights": np.dtype((WEIGHT_DTYPE, (len(totals),))),
        "counts": np.int64,
    }
    column_dtypes = {
        name: dtype
        for name, dtype in column_dtypes.items()
        if name in model.words.columns
    }

    def lookup_word_values(code_rows: pa.Table, shard: pa.Table) -> pa.Table:
        codes_by_block = [
            np.frombuffer(codes, np.int32) for codes in code_rows["codes"].to_pylist()
        ]
        for name, dtype in column_dtypes.items():
            values = unpack_binary_column(shard[name], dtype)
            packed = [values[codes[codes >= 0]].tobytes() for codes in codes_by_block]
            code_rows = code_rows.append_column(name, pa.array(packed, pa.binary()))
        return code_rows

    cogrouped_shards = (
        corpus.codes.drop("held_out")
        .groupBy("shard")
        .cogroup(model.words.groupBy("shard"))
    )
    word_values_df = cogrouped_shards.applyInArrow(
        lookup_word_values,
        f"shard BIGINT, block BIGINT, codes BINARY, {' BINARY, '.join(column_dtypes)} BINARY",
    )
    cogrouped_blocks = corpus.blocks.groupBy("block").cogroup(
        word_values_df.groupBy("block")
    )
    return cogrouped_blocks.applyInArrow(
        lambda row, shard_rows: block_fn(_BlockModel(row, shard_rows, common, totals)),
        schema,
    )


def _build_emission_row(
    shard: pa.Table, weights: np.ndarray, common: np.ndarray | list
) -> pa.Table:
    """Build the emission table row for a shard, which may have no words."""
    weights = weights.astype(WEIGHT_DTYPE)
    double_list_type = pa.list_(pa.float64())
    return pa.table(
        {
            "shard": pa.array(shard["shard"].to_pylist() or [None], pa.int64()),
            "counts": [b"".join(shard["counts"].to_pylist())],
            "weights": [weights.tobytes()],
            "totals": pa.array(
                [weights.sum(axis=0, dtype=np.float64)], double_list_type
            ),
            "common": pa.array([common], double_list_type),
        }
    )


def _build_model(weights: Parameters, emissions_df: DataFrame) -> Model:
    totals = weights.emission.sum(axis=1) + lexicon.sum_array_column(
        emissions_df, "totals", len(weights.start)
    )
    start, transition = (
        counts / counts.sum(axis=-1, keepdims=True) for counts in weights[:2]
    )
    emissions_df = emissions_df.filter("shard IS NOT NULL").select(
        "shard", "counts", "weights"
    )
    return Model(
        Parameters(start, transition, weights.emission / totals[:, None]),
        emissions_df,
        totals,
    )


def _get_common_counts(corpus: Corpus) -> np.ndarray:
    return np.append(corpus.rare_tokens, corpus.n_docs)


def _generate_perturbations(words: list[bytes], n_states: int, seed: int) -> np.ndarray:
    """Generate log-normal factors from word hashes, so they do not depend on how the corpus is partitioned."""
    seeds = range(seed * n_states, (seed + 1) * n_states)
    hashes = np.fromiter(
        (
            xxhash.xxh64_intdigest(word, state_seed)
            for word in words
            for state_seed in seeds
        ),
        np.uint64,
    )
    radius, angle = (hashes.view(np.uint32).reshape(-1, 2).T + 0.5) / 2**32
    return np.exp(
        _TILT * np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)
    ).reshape(-1, n_states)
