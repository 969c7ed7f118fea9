"""Helpers for tokenizing Arrow batches within a task and splitting them into size-bounded chunks."""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNK_BYTES = 4 * 2**20

_ROWS_PER_BATCH = 4096


class TokenizedTexts(NamedTuple):
    """Flattened words of several texts, as bytes. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.BinaryArray
    offsets: np.ndarray


def split_words(
    texts: pa.Array, lower: bool = True, separators: bytes = b""
) -> TokenizedTexts:
    """Split on ASCII whitespace and extra ASCII ``separators``, optionally lowercasing A-Z. Nulls yield no words."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    if lower:
        texts = pc.ascii_lower(texts)
    if separators:
        _, offsets, data = texts.buffers()
        normalized = data.to_pybytes().translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        texts = pa.StringArray.from_buffers(
            len(texts), offsets, pa.py_buffer(normalized), offset=texts.offset
        )
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.values.view(pa.binary())
    is_word = byte_lengths(tokens) > 0
    return TokenizedTexts(
        tokens.filter(is_word),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]
        # Arrow's pool retains freed memory; release it so that NumPy allocations don't add to it.
        pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of the batches as dicts."""
    return (row for batch in batches for row in batch.to_pylist())


def iter_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Lazily group rows into record batches."""
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``sizes``. Each sums to at most ``limit`` or holds a single element."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, with the total length appended."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]
