"""Exact substring deduplication: remove passages repeated from earlier documents, using recompression symbols.

1. Each window of words gets an anchor hash from its interior symbols, and is unique if no other text has that anchor.
2. The remaining candidates are recompressed further and split into pieces at high-level symbols. Copies of a long
   repeat yield the same pieces, which are compared by text and removed whole from all but their first document.
3. At the boundaries of repeats, distinct pieces still share windows. These are found by hash and verified individually.

Hashes only generate candidates, which are verified against the text, so collisions cost time but never affect results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.llm import recompression, tables
from tickweir.llm.batches import (
    TokenizedTexts,
    expand_run_indices,
    sizes_to_offsets,
    pieces,
    split_words,
)
from tickweir.llm.tables import (
    join_lookup,
    document_key_columns,
    eager_shuffle_cleanup,
    materialize,
)
from tickweir.session import broadcast_if_small, get_shuffle_partitions

WINDOW_WORDS = 13
# Text size per bucket. Its anchors, about a million, are compared in one call.
BUCKET_TEXT_BYTES = 16 * 2**20

# After this many rounds a symbol spans about 18 words.
_PIECE_ROUNDS = 10
# Per-batch limits on the text a task recompresses and on the approximate total size of the window strings it builds.
_BATCH_BYTES, _PHRASE_BYTES = 2 * 2**20, 8 * 2**20
_MAX_RANK = 2**63 - 1
_POSTING_DTYPES = {
    "name": np.uint32,
    "key": np.int64,
    "start": np.int32,
    "count": np.int32,
}


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove spans repeated from earlier documents and return ``(doc_id, text, n_words, n_removed, spans)``.

    A word is removed if it lies in ``window`` consecutive words that also occur in a document with a lower ``doc_id``.
    Text is tokenized on ASCII whitespace and compared exactly, without normalization. ``text`` is the remaining words
    joined by single spaces, and ``spans`` lists the removed word ranges as zero-based, end-exclusive ``(start, end)``.

    Null or empty text has no words, and text shorter than the window loses none. Repeats within one document are kept.
    Rows with the same id are not deduplicated against each other, and each gets a result. Null ids sort last. A
    very long text is processed whole by one task, at about 150 bytes per word. Other columns are ignored, and empty
    input returns no rows.
    """
    spans_df = find_repeated_spans(docs, window).select(
        F.struct("doc_id", "text_hash").alias("document"), "spans"
    )
    texts_df = docs.select(F.struct(*document_key_columns()).alias("document"), "text")
    joined_df = texts_df.join(
        broadcast_if_small(spans_df, tables.MAX_BROADCAST_BYTES), "document", "left"
    )
    schema = "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start INT, end INT>>"
    return joined_df.selectExpr(
        "document.doc_id", "text", "coalesce(spans, array()) AS spans"
    ).mapInArrow(_remove_spans, schema)


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(doc_id, text_hash, spans)`` for each distinct document that ``remove_repeated_spans`` would shorten."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    texts_df = docs.select(rank.alias("key"), *document_key_columns(), "text")
    piece_id = F.unhex(F.sha2("text", 256)).alias("piece")
    with eager_shuffle_cleanup(docs.sparkSession):
        pieces_df = materialize(
            _pieces(
                _with_candidate_spans(texts_df, recompression.anchors, window), window
            ),
            "pieces",
        )
        distinct_df = pieces_df.groupBy("text").agg(F.min(rank).alias("owner"))
        distinct_df = materialize(
            distinct_df.withColumn("key", F.monotonically_increasing_id()),
            "distinct-pieces",
        )
        boundary_candidates_df = _with_candidate_spans(
            distinct_df, recompression.whole_windows, window
        )
        piece_lookup_df = distinct_df.select("key", piece_id, "owner").join(
            _find_repeated_windows(boundary_candidates_df, window), "key", "left"
        )

        joined_df = join_lookup(
            pieces_df.select("doc_id", "text_hash", "offset", "length", piece_id),
            piece_lookup_df,
            "piece",
        )
        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.col("length").alias("end"))
        )
        removed_spans_df = joined_df.withColumn(
            "span",
            F.explode(
                F.when(rank > F.col("owner"), full_span).otherwise(F.col("spans"))
            ),
        )
        bounds = F.expr("offset + span.start"), F.expr("offset + span.end")
        return materialize(
            _merge_spans(removed_spans_df, ["doc_id", "text_hash"], *bounds), "repeats"
        )


def _with_candidate_spans(
    texts_df: DataFrame,
    anchor_fn: Callable[[TokenizedTexts, int], recompression.Anchors],
    window: int,
) -> DataFrame:
    """Return the texts that share an anchor with another key, adding the ``spans`` in which those windows start.

    Texts with the same ``key`` also get each other's spans, which only adds extra candidates.
    """
    (n_bytes,) = texts_df.select(F.sum(F.octet_length("text"))).first()
    n_buckets = max(
        (n_bytes or 0) // BUCKET_TEXT_BYTES,
        get_shuffle_partitions(texts_df.sparkSession),
    )

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _BATCH_BYTES):
            anchors = anchor_fn(split_words(batch["text"], lower=False), window)
            if len(anchors.name):
                yield _postings(anchors, batch["key"].to_numpy(), n_buckets)

    schema = "bucket BIGINT, " + ", ".join(f"{name} BINARY" for name in _POSTING_DTYPES)
    postings_df = texts_df.select("key", "text").mapInArrow(generate_postings, schema)
    shared_anchors_df = postings_df.groupBy("bucket").applyInArrow(
        _find_shared_anchors, "key BIGINT, start INT, end INT"
    )
    candidates_df = materialize(
        _merge_spans(shared_anchors_df, ["key"], F.col("start"), F.col("end")),
        "suspects",
    )
    return texts_df.join(
        broadcast_if_small(candidates_df, tables.MAX_BROADCAST_BYTES), "key"
    )


def _postings(
    anchors: recompression.Anchors, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's anchors into one row of binary columns per hash bucket.

    A hash shared by several keys in the batch is sent to its bucket once, without windows. Its windows are already
    candidates, so they go to a negative bucket chosen by key. This avoids skew when a passage occurs in every document.
    """
    shared_hashes = _hashes_with_multiple_keys(anchors.name, keys[anchors.text])
    hashes = np.concatenate([anchors.name, shared_hashes])
    key, start, count = (
        np.pad(values, (0, len(shared_hashes)))
        for values in (keys[anchors.text], anchors.first, anchors.end - anchors.first)
    )
    bucket = (hashes >> np.uint64(32)).astype(np.int64) % n_buckets
    candidate_idx = np.flatnonzero(_is_in(anchors.name, shared_hashes))
    bucket[candidate_idx] = -1 - key[candidate_idx] % (2**31 - 1) % n_buckets

    order = np.argsort(bucket.astype(np.min_scalar_type(-n_buckets)), kind="stable")
    bucket = bucket[order]
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(order)]])
    columns = {"bucket": bucket[bounds[:-1]]}
    for (name, dtype), values in zip(
        _POSTING_DTYPES.items(), (hashes, key, start, count)
    ):
        packed = values.astype(dtype)[order]
        buffers = [
            None,
            pa.py_buffer((bounds * packed.itemsize).astype(np.int32)),
            pa.py_buffer(packed),
        ]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return pa.record_batch(columns)


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return the window ranges in one bucket whose anchor also occurs under another key."""
    hashes, key, start, count = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in _POSTING_DTYPES.items()
    )
    is_candidate = count > 0
    if bucket["bucket"][0].as_py() >= 0:
        is_candidate &= _is_in(
            hashes,
            np.concatenate(
                [_hashes_with_multiple_keys(hashes, key), hashes[count == 0]]
            ),
        )
    return pa.table(
        {
            "key": key[is_candidate],
            "start": start[is_candidate],
            "end": start[is_candidate] + count[is_candidate],
        }
    )


def _hashes_with_multiple_keys(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    duplicate_idx = np.flatnonzero(
        _is_in(hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    duplicate_idx = duplicate_idx[np.argsort(hashes[duplicate_idx])]
    hashes = hashes[duplicate_idx]
    keys = keys[duplicate_idx]
    return np.unique(hashes[1:][(hashes[1:] == hashes[:-1]) & (keys[1:] != keys[:-1])])


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(False)


def _pieces(candidates_df: DataFrame, window: int) -> DataFrame:
    """Split candidate passages into one row per high-level symbol, with the text of all windows that start in it."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _BATCH_BYTES):
            words = split_words(batch["text"], lower=False)
            row_idx, start, end = _flatten_spans(batch["spans"])
            n_windows = np.maximum(
                np.minimum(end, np.diff(words.offsets)[row_idx] - window + 1) - start, 0
            )
            passage_idx, positions = expand_run_indices(n_windows)
            window_starts = (words.offsets[row_idx] + start)[passage_idx] + positions
            symbols = recompression.recompress(
                TokenizedTexts(
                    words.values.take(window_starts), sizes_to_offsets(n_windows)
                ),
                _PIECE_ROUNDS,
            )

            row_idx = row_idx[passage_idx[symbols.starts]]
            piece_starts = window_starts[symbols.starts]
            lengths = np.diff(symbols.starts, append=len(window_starts)) + window - 1
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "text_hash": batch["text_hash"].take(row_idx),
                "offset": (piece_starts - words.offsets[row_idx]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "text": _extract_excerpts(words, piece_starts, lengths),
            }
            yield pa.record_batch(columns)

    return candidates_df.mapInArrow(
        split_passages,
        "doc_id BIGINT, text_hash BIGINT, offset INT, length INT, text STRING",
    )


def _find_repeated_windows(candidates_df: DataFrame, window: int) -> DataFrame:
    """Return ``(key, spans)`` for the candidate windows whose exact text occurs in a piece with an earlier owner.

    A window with an earlier owner in the same batch is resolved map-side and emitted with a null phrase. This limits
    skew, since even the most frequent phrase is shuffled only for its earliest owner in each batch.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PHRASE_BYTES // window):
            words = split_words(batch["text"], lower=False)
            row_idx, start, end = _flatten_spans(batch["spans"])
            span_idx, positions = expand_run_indices(end - start)
            row_idx = row_idx[span_idx]
            start = start[span_idx] + positions
            phrases = _extract_excerpts(
                words, words.offsets[row_idx] + start, np.full(len(row_idx), window)
            )
            phrase_ids = phrases.dictionary_encode().indices.to_numpy()
            owner = batch["owner"].to_numpy()[row_idx]
            batch_min_owner = np.full(len(row_idx), _MAX_RANK)
            np.minimum.at(batch_min_owner, phrase_ids, owner)
            unresolved_phrases = pc.if_else(
                pa.array(owner == batch_min_owner[phrase_ids]), phrases, None
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_idx),
                    "start": start,
                    "owner": owner,
                    "phrase": unresolved_phrases,
                }
            )

    windows_df = candidates_df.mapInArrow(
        extract_phrases, "key BIGINT, start BIGINT, owner BIGINT, phrase STRING"
    )
    is_resolved = F.col("phrase").isNull()
    min_owner = F.min("owner").over(
        Window.partitionBy("phrase", F.when(is_resolved, F.col("key")))
    )
    repeated_df = windows_df.withColumn("earliest", min_owner).filter(
        is_resolved | F.expr("earliest < owner")
    )
    return _merge_spans(
        repeated_df, ["key"], F.expr("int(start)"), F.expr(f"int(start) + {window}")
    )


def _merge_spans(
    df: DataFrame, keys: list[str], start: Column, end: Column
) -> DataFrame:
    """Merge each key's adjacent or overlapping intervals into sorted ``spans``. Text length bounds the array size.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    spans = F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias(
        "spans"
    )
    return (
        df.groupBy(*keys)
        .agg(spans)
        .selectExpr(
            *keys, "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
        )
        .selectExpr(
            *keys,
            "filter(starts, (at, i) -> i = 0 OR at > ends[i - 1]) AS start",
            "filter(ends, (at, i) -> i = size(ends) - 1 OR at < starts[i + 1]) AS end",
        )
        .select(*keys, F.arrays_zip("start", "end").alias("spans"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = split_words(batch["text"], lower=False)
        row_idx, start, end = _flatten_spans(batch["spans"])
        span_idx, positions = expand_run_indices(end - start)
        keep_mask = np.ones(len(words.values), bool)
        keep_mask[(words.offsets[row_idx] + start)[span_idx] + positions] = False
        remaining_words = TokenizedTexts(
            words.values.filter(keep_mask), sizes_to_offsets(keep_mask)[words.offsets]
        )
        n_words = np.diff(words.offsets)
        counts = {
            "n_words": n_words,
            "n_removed": n_words - np.diff(remaining_words.offsets),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": _join_words(remaining_words),
                **counts,
                "spans": batch["spans"],
            }
        )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a list column."""
    row_idx, _ = expand_run_indices(spans.value_lengths().to_numpy())
    start, end = spans.flatten().flatten()
    return row_idx, start.to_numpy(), end.to_numpy()


def _extract_excerpts(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.StringArray:
    excerpt_idx, positions = expand_run_indices(lengths)
    return _join_words(
        TokenizedTexts(
            words.values.take(starts[excerpt_idx] + positions),
            sizes_to_offsets(lengths),
        )
    )


def _join_words(words: TokenizedTexts) -> pa.StringArray:
    word_lists = pa.ListArray.from_arrays(words.offsets.astype(np.int32), words.values)
    return pc.binary_join(word_lists, b" ").view(pa.string())
