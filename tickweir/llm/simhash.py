"""Near-duplicate detection with SimHash fingerprints, using Golay-code keys to generate candidate pairs."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.llm import tables
from tickweir.llm.batches import slice_by_size, expand_run_indices, pieces, split_words
from tickweir.llm.golay import FuzzyHash
from tickweir.llm.tables import (
    among,
    join_lookup,
    document_key_columns,
    materialize,
    without,
)
from tickweir.operators.graph import connected_components
from tickweir.session import broadcast_if_small

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 3, 42

_CHUNK_BYTES = 2**20
_MAX_COMPARISONS = 2**20


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` for each row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles. Text shorter than ``shingle_words`` forms one shingle, and blank or null text has the
    fingerprint 0. Long text is never truncated or sampled.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _CHUNK_BYTES):
            simhashes = _majority_bits(
                *_shingle_hashes(batch["text"], shingle_words), len(batch)
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(simhashes)
            )

    schema = "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT"
    return docs.select(*document_key_columns(), "text").mapInArrow(
        fingerprint_batches, schema
    )


def build_similarity_edges(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = 1024
) -> DataFrame:
    """Return ``(a, b)`` edges that connect distinct fingerprints within Hamming distance ``max_distance``.

    Fingerprints that share a key are compared exactly. A hot key is split into parts of about ``tile_size``, and each
    pair of parts is compared independently. Tasks emit a spanning forest, which has the same connected components as
    the full set of matching pairs.
    """
    fuzzy_hash = FuzzyHash(max_distance)

    def generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(fuzzy_hash.keys(batch["fingerprint"].to_numpy())),
                ["key", "fingerprint"],
            )

    keyed_df = distinct_df.select("fingerprint").mapInArrow(
        generate_keys, "key BIGINT, fingerprint BIGINT"
    )
    shared_keys_df = keyed_df.groupBy("key").count().filter("count > 1")
    part_counts_df = materialize(
        shared_keys_df.select(
            "key", F.ceil(F.col("count") / tile_size).cast("int").alias("parts")
        ),
        "shared-keys",
    )
    tiles_df = (
        keyed_df.join(
            broadcast_if_small(part_counts_df, tables.MAX_BROADCAST_BYTES), "key"
        )
        .withColumn("part", F.pmod(F.hash("fingerprint"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("key", F.least("part", "other"), F.greatest("part", "other"))
        .agg(
            F.expr("collect_list(fingerprint) FILTER (WHERE part <= other) AS lows"),
            F.expr("collect_list(fingerprint) FILTER (WHERE part >= other) AS highs"),
        )
    )
    return tiles_df.select("key", "lows", "highs").mapInArrow(
        lambda batches: (_verify(batch, fuzzy_hash) for batch in batches),
        "a BIGINT, b BIGINT",
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return the ``fingerprints`` columns plus ``component_id`` and ``is_first`` per row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the minimum
    ``doc_id`` in the connected component, and is null only if all its ids are null. ``is_first`` marks the document
    with that id, breaking ties by lowest text hash. Blank texts are linked like any others. Duplicate input rows
    produce duplicate output rows. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_words), "fingerprints")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        ),
        "classes",
    )
    roots_df = connected_components(
        build_similarity_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    labeled_df = materialize(labeled_df, "roots")
    clusters_df = (
        labeled_df.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("n").alias("n"))
        .filter("n > 1")
    )
    canonical_df = join_lookup(
        labeled_df.select("fingerprint", "root"), clusters_df.drop("n"), "root"
    ).dropna(subset="first")
    canonical_key = F.coalesce("first", sort_key)
    return join_lookup(
        fingerprints_df, canonical_df.drop("root"), "fingerprint"
    ).select(
        *fingerprints_df.columns,
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component: its ``is_first`` document, with all columns."""
    counts_df = (
        near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc_id", "text_hash", "is_first")
        .count()
    )
    duplicates_df = materialize(
        counts_df.filter("count > 1 OR NOT is_first"), "surplus"
    )
    unique_df = without(docs, duplicates_df)
    repeated_canonical_df = duplicates_df.filter("is_first")
    if repeated_canonical_df.isEmpty():
        return unique_df
    copies_df = among(docs, repeated_canonical_df).select(
        *document_key_columns(), F.struct("*").alias("row")
    )
    deduplicated_df = copies_df.groupBy("doc_id", "text_hash").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the index of its source text."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    text_idx, positions = expand_run_indices(
        np.where(word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0)
    )
    starts = words.offsets[text_idx] + positions
    columns = (
        words.values.take(
            pa.array(starts + offset, mask=offset >= word_counts[text_idx])
        )
        for offset in range(shingle_words)
    )
    shingles = pc.binary_join_element_wise(
        *columns, b" ", null_handling="skip"
    ).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        ),
        text_idx,
    )


def _majority_bits(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using byte histograms to count eight bits at once."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=n_texts * 256).reshape(
            n_texts, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=n_texts)[:, None]
    )
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _verify(tiles: pa.RecordBatch, fuzzy_hash: FuzzyHash) -> pa.RecordBatch:
    """Check the Hamming distance of each tile's candidate pairs and return a spanning forest of the matches."""
    keys = tiles["key"].to_numpy()
    lows, highs = (tiles[side].flatten().to_numpy() for side in ("lows", "highs"))
    tile_idx, _ = expand_run_indices(tiles["lows"].value_lengths().to_numpy())
    n_highs = tiles["highs"].value_lengths().to_numpy()
    high_offsets = np.cumsum(n_highs) - n_highs
    nodes = np.union1d(lows, highs)
    roots = np.arange(len(nodes))
    for chunk in slice_by_size(n_highs[tile_idx], _MAX_COMPARISONS):
        low_idx, high_idx = expand_run_indices(n_highs[tile_idx[chunk]])
        pair_tile_idx = tile_idx[chunk][low_idx]
        a = lows[chunk][low_idx]
        b = highs[high_offsets[pair_tile_idx] + high_idx]
        matches = np.flatnonzero(
            (np.bitwise_count((a ^ b).view(np.uint64)) <= fuzzy_hash.max_distance)
            & (a != b)
        )
        matches = matches[
            fuzzy_hash.reports(keys[pair_tile_idx[matches]], a[matches] ^ b[matches])
        ]
        roots = _union_components(
            roots,
            np.searchsorted(nodes, a[matches]),
            np.searchsorted(nodes, b[matches]),
        )
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots][is_non_root]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges ``(a, b)`` and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
