"""Detect benchmark contamination in training documents using a positional inverted index.

The index is a table of segments, each holding the postings for a few megabytes of whole documents. It is partitioned
by document rather than by term, so building and searching it need no shuffle and frequent words cause no skew.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweir.llm.batches import (
    MAX_CHUNK_BYTES,
    slice_by_size,
    expand_run_indices,
    sizes_to_offsets,
    pieces,
    split_words,
)
from tickweir.llm.tables import document_key_columns, materialize, without
from tickweir.session import new_work_dir

WINDOW_WORDS = 10

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_DOCUMENT_SCHEMA = "row_id BIGINT, doc_id BIGINT, text_hash BIGINT, n_words BIGINT"
# Positions are word offsets across all documents in a segment, stored as 32-bit integers sorted by (term, position).
_SEGMENT_SCHEMA = f"docs ARRAY<STRUCT<{_DOCUMENT_SCHEMA}>>, terms ARRAY<BINARY>, frequencies ARRAY<INT>, positions BINARY"
_MATCH_SCHEMA = f"{_DOCUMENT_SCHEMA}, item_id STRING, start BIGINT, end BIGINT, n_windows BIGINT, n_exact BIGINT"
_POSITION_DTYPE = np.dtype("<u4")
# Segments are large rows, so the Parquet writer must check its buffered size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_MAX_CANDIDATES = 2**19
# Each hash bucket ("share") of items should fit in one pass over the index, with headroom for uneven bucket sizes.
_BLOCKS_PER_SHARE, _BLOCKS_PER_PASS = 30, 32
_MAX_BUFFERED_SEGMENTS = 8


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = MAX_CHUNK_BYTES
) -> DataFrame:
    """Index ``(doc_id, text)`` rows and write the postings to ``path``, defaulting to the shared work directory.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words.
    Each row is a separate document with its own ``row_id``, even if its ``doc_id`` is null or duplicated. A text
    larger than ``segment_bytes`` is not split and gets its own segment.
    """
    path = path or new_work_dir(docs.sparkSession, "postings")
    keyed_df = docs.select(
        F.monotonically_increasing_id().alias("row_id"), *document_key_columns(), "text"
    )
    segments_df = keyed_df.mapInArrow(
        lambda batches: map(
            _build_index_segment, pieces(batches, "text", segment_bytes)
        ),
        _SEGMENT_SCHEMA,
    )
    segments_df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``build_index``."""
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(path)


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Find the spans of indexed documents that match a window of any ``(item_id, text)`` row.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches where its
    words appear in order with at most ``slop`` other words between them, so 0 means exact phrase matching.
    Overlapping matches of the same item are merged into one row containing the document columns, ``item_id`` as a
    string, the word positions ``start`` and ``end`` (exclusive), the match count ``n_windows`` and the exact match
    count ``n_exact``.

    Items are split into blocks of about ``block_bytes``. Each task decodes its segments once and searches them for
    up to 32 blocks, which Spark ships with the task; only larger benchmark suites need additional passes. An item
    with no words matches nothing, and a null ``item_id`` is treated as an empty string.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        for first_row in islice(rows, 1):
            segments = map(_IndexSegment, chain([first_row], rows))
            while buffered_segments := list(islice(segments, _MAX_BUFFERED_SEGMENTS)):
                for block in first_row["blocks"].flatten():
                    windows = _ItemWindows(block.values, window)
                    for segment in buffered_segments:
                        yield from _SegmentSearch(segment, windows, slop).spans()

    is_first_in_partition = F.monotonically_increasing_id() % 2**33 == 0
    pass_dfs = (
        index.withColumn("blocks", F.when(is_first_in_partition, blocks_df.scalar()))
        for blocks_df in _split_into_passes(items, block_bytes)
    )
    return materialize(
        reduce(
            DataFrame.union,
            (df.mapInArrow(search_partition, _MATCH_SCHEMA) for df in pass_dfs),
        ),
        "matches",
    )


def measure_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words inside any match), ``spans`` and sorted ``item_ids`` per row.

    Duplicate documents produce duplicate rows, while item IDs are deduplicated. Other columns are ignored. Empty
    ``items`` produces no hits, and empty ``docs`` produces no rows.
    """
    index = build_index(docs)
    hits_df = (
        find_matches(index, items, window, slop)
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    spans, item_ids = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    report_df = index.select(F.inline("docs")).join(hits_df, "row_id", "left")
    return report_df.select(
        "doc_id",
        "n_words",
        _count_covered_positions(spans).alias("n_hit"),
        spans,
        item_ids,
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that match any window of an item, preserving all columns."""
    return without(docs, find_matches(build_index(docs), items, window, slop))


def _build_index_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"], separators=_SEPARATORS)
    encoded = words.values.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
    docs = batch.drop_columns("text").append_column(
        "n_words", pa.array(np.diff(words.offsets))
    )
    list_columns = {
        "docs": pa.StructArray.from_arrays(docs.columns, docs.column_names),
        "terms": encoded.dictionary,
        "frequencies": pa.array(np.bincount(term_ids), pa.int32()),
    }
    segment = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(
        {**segment, "positions": pa.array([postings.astype(_POSITION_DTYPE).tobytes()])}
    )


def _split_into_passes(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Return a single-row DataFrame of item blocks per pass. Excluding its last item, a block is under ``max_bytes``.

    Items are hashed into buckets of a few blocks each and numbered per bucket to avoid a single-task global sort.
    """
    string_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("item_id", "text")
    )
    distinct_df = materialize(items.select(*string_cols).distinct(), "items")
    item_bytes = F.octet_length("item_id").cast("long") + F.octet_length("text")
    (total_bytes,) = distinct_df.select(F.sum(item_bytes)).first()
    bucket = F.pmod(
        F.xxhash64("item_id", "text"),
        F.lit((total_bytes or 0) // (_BLOCKS_PER_SHARE * max_bytes) + 1),
    )
    byte_offset = (
        F.sum(item_bytes).over(Window.partitionBy("share").orderBy("item_id", "text"))
        - item_bytes
    )
    grouped_df = (
        distinct_df.withColumn("share", bucket)
        .withColumn("number", F.floor(byte_offset / max_bytes))
        .groupBy("share", "number")
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )
    pass_name = F.expr(f"concat_ws('-', share, number DIV {_BLOCKS_PER_PASS}) AS pass")
    blocks_df = materialize(grouped_df.select(pass_name, "items"), "item-blocks")
    pass_names = [name for (name,) in blocks_df.select("pass").distinct().collect()]
    return [
        blocks_df.filter(F.col("pass") == name).agg(F.collect_list("items"))
        for name in pass_names or [""]
    ]


class _ItemWindows:
    """The distinct windows of each item in a block, sorted by item. Short windows are padded with their last word."""

    def __init__(self, items: pa.StructArray, window_size: int):
        words = split_words(items.field("text"), separators=_SEPARATORS)
        encoded = words.values.dictionary_encode()
        word_counts = np.diff(words.offsets)
        item_idx, starts = expand_run_indices(
            np.where(word_counts > 0, np.maximum(word_counts - window_size + 1, 1), 0)
        )
        offsets = np.minimum(np.arange(window_size), word_counts[item_idx, None] - 1)
        term_ids = encoded.indices.to_numpy()[
            (words.offsets[item_idx] + starts)[:, None] + offsets
        ]
        distinct_windows = np.unique(
            np.column_stack([item_idx.astype(np.int32), term_ids]), axis=0
        )
        self.item_ids = items.field("item_id")
        self.vocabulary = encoded.dictionary
        self.item = distinct_windows[:, 0].astype(np.int64)
        self.terms = distinct_windows[:, 1:]
        self.length = np.minimum(word_counts[self.item], window_size)


class _IndexSegment:
    """A decoded index segment. Postings are packed as ``term_id << 32 | position``, so the whole array is sorted."""

    def __init__(self, row: pa.RecordBatch):
        self.terms = row["terms"].flatten()
        self.frequencies = row["frequencies"].flatten().to_numpy()
        positions = np.frombuffer(row["positions"][0].as_buffer(), _POSITION_DTYPE)
        self.postings = np.append(
            np.repeat(np.arange(len(self.terms)) << 32, self.frequencies) | positions,
            2**62,
        )
        self.docs = pa.RecordBatch.from_struct_array(row["docs"].flatten())


class _SegmentSearch:
    """Phrase search over one segment, restricted to windows whose terms all occur in that segment."""

    def __init__(self, segment: _IndexSegment, windows: _ItemWindows, slop: int):
        frequencies = segment.frequencies
        self._postings = segment.postings
        self._docs = segment.docs
        self._list_starts = sizes_to_offsets(frequencies)
        self._doc_starts = sizes_to_offsets(self._docs["n_words"].to_numpy())
        self._item_ids = windows.item_ids
        self._slop = slop

        term_ids = (
            pc.index_in(windows.vocabulary, segment.terms)
            .fill_null(-1)
            .to_numpy()[windows.terms]
        )
        has_all_terms = (term_ids >= 0).all(axis=1)
        self._terms = term_ids[has_all_terms].astype(np.int64)
        self._item = windows.item[has_all_terms]
        self._length = windows.length[has_all_terms]
        self._rarest_first = np.minimum(
            frequencies[self._terms].argsort(axis=1), self._length[:, None] - 1
        )
        self._n_candidates = frequencies[self._terms].min(axis=1).astype(np.int64) * (
            slop + 1
        )

    def spans(self) -> Iterator[pa.RecordBatch]:
        """Yield matching spans, processing items in chunks to bound the number of candidates."""
        item_starts = sizes_to_offsets(np.unique(self._item, return_counts=True)[1])
        for item_slice in slice_by_size(
            np.diff(sizes_to_offsets(self._n_candidates)[item_starts]), _MAX_CANDIDATES
        ):
            windows = np.arange(
                item_starts[item_slice.start], item_starts[item_slice.stop]
            )
            chunks = slice_by_size(self._n_candidates[windows], _MAX_CANDIDATES)
            window, start, end = np.hstack(
                [self._verify(*self._intersect(windows[chunk])) for chunk in chunks]
            )
            if len(window):
                yield self._merge(window, start, end)

    def _intersect(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate ``(window, start)`` pairs by intersecting offset-shifted posting lists, rarest first."""
        run_idx, candidate_idx = expand_run_indices(self._n_candidates[windows])
        window, (posting_idx, shift) = windows[run_idx], np.divmod(
            candidate_idx, self._slop + 1
        )
        offset = self._rarest_first[window, 0]
        position = (
            self._postings[self._list_starts[self._terms[window, offset]] + posting_idx]
            & 0xFFFFFFFF
        )
        start = np.maximum(position - offset - shift, 0)
        for offsets in self._rarest_first.T[1:]:
            expected = start + offsets[window]
            within_slop = (
                self._next(self._terms[window, offsets[window]], expected)
                <= expected + self._slop
            )
            window = window[within_slop]
            start = start[within_slop]
        return np.divmod(np.unique(window << 32 | start), 2**32)

    def _verify(self, window: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return ``(window, start, end)`` for candidates whose terms are in order, within slop and in one document."""
        end, length = start + 1, self._length[window]
        for offset in range(1, self._terms.shape[1]):
            end = np.where(
                offset < length, self._next(self._terms[window, offset], end) + 1, end
            )
        doc_end = self._doc_starts[np.searchsorted(self._doc_starts, start, "right")]
        first_term_matches = self._next(self._terms[window, 0], start) == start
        return np.stack([window, start, end])[
            :,
            first_term_matches
            & (end <= np.minimum(start + length + self._slop, doc_end)),
        ]

    def _next(self, term_id: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``position``, or a sentinel past the end of all documents."""
        next_posting = self._postings[
            np.searchsorted(self._postings, term_id << 32 | position)
        ]
        return np.minimum(next_posting - (term_id << 32), 2**31)

    def _merge(
        self, window: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.RecordBatch:
        order = np.lexsort([start, self._item[window]])
        window = window[order]
        start = start[order]
        end = end[order]
        item_idx = self._item[window]
        running_max_end = np.maximum.accumulate(item_idx << 32 | end)
        group_starts = np.flatnonzero(
            np.append(True, (item_idx << 32 | start)[1:] >= running_max_end[:-1])
        )
        doc_idx = np.searchsorted(self._doc_starts, start[group_starts], "right") - 1
        spans = {
            "item_id": self._item_ids.take(item_idx[group_starts]),
            "start": start[group_starts] - self._doc_starts[doc_idx],
            "end": np.maximum.reduceat(end, group_starts) - self._doc_starts[doc_idx],
            "n_windows": np.diff(group_starts, append=len(window)),
            "n_exact": np.add.reduceat(
                end - start == self._length[window], group_starts, dtype=np.int64
            ),
        }
        return pa.record_batch(
            {
                **dict(zip(self._docs.column_names, self._docs.take(doc_idx).columns)),
                **spans,
            }
        )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            (acc["n"] + end - F.greatest(acc["end"], span["start"])).alias("n"),
            end.alias("end"),
        )

    return F.aggregate(spans, F.expr("named_struct('n', 0L, 'end', 0L)"), merge_span)[
        "n"
    ]
