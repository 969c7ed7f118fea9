"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Each sequence is a bin. The algorithm
keeps partially filled bins spread across all fill levels, so that most documents fill the rest of some bin exactly.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.llm.batches import iter_batches, iter_rows, pieces
from tickweir.llm.tokens import TOKEN_ID_DTYPE, Encoder, default_tokenizer_file

SEQUENCE_TOKENS = 2048

_PIECE_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = (
    ", ".join(f"{name} BIGINT" for name in _PIECE_INT_COLUMNS) + ", ids BINARY"
)
_PIECE_ARROW_SCHEMA = pa.schema(
    {**dict.fromkeys(_PIECE_INT_COLUMNS, pa.int64()), "ids": pa.binary()}
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``, with its sequence id and offset."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    sequence_id: int
    offset: int
    ids: bytes


class Move(NamedTuple):
    """A transfer of the ``donor`` bin's tokens from ``start`` onward to ``offset`` in the ``receiver`` bin."""

    donor: int
    start: int
    receiver: int
    offset: int


class FillLevelIndex:
    """The ids of partially filled bins, indexed by fill level. Empty and full bins are not tracked."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._windows = [array("q") for _ in range(capacity)]
        self._numbers = count()

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding ``length`` tokens minimizes the sum of squared bin counts.

        Ties go to the highest level. Level 0 means opening a new bin.
        """
        max_level = self.capacity - length
        counts = self.counts[: max_level + 1]
        removal_cost = np.where(counts > 0, 1 - 2 * counts, 2**30)
        insertion_cost = 1 + 2 * self.counts[length:]
        removal_cost[0] = insertion_cost[-1] = 0
        return max_level - int((removal_cost + insertion_cost)[::-1].argmin())

    def place(self, length: int) -> tuple[int, int]:
        """Allocate space for ``length`` tokens and return the bin id and the offset within that bin."""
        level = self.best_level(length)
        bin_id = self._take(level) if level else next(self._numbers)
        if level + length < self.capacity:
            self._windows[level + length].append(bin_id)
            self.counts[level + length] += 1
        return bin_id, level

    def drain(self, min_gap: int) -> Iterator[Move]:
        """Close all bins, yielding moves that fill gaps of at least ``min_gap`` from the ends of the emptiest bins."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts)[::-1].tolist()
        bin_ids = [self._take(level) for level in levels]
        for n_visited, (bin_id, level) in enumerate(zip(bin_ids, levels), 1):
            while self.capacity - level >= min_gap and len(levels) > n_visited:
                n_moved = min(self.capacity - level, levels[-1])
                levels[-1] -= n_moved
                yield Move(bin_ids[len(levels) - 1], levels[-1], bin_id, level)
                level += n_moved
                if not levels[-1]:
                    levels.pop()

    def _take(self, level: int) -> int:
        self.counts[level] -= 1
        return self._windows[level].pop()


def place_documents(
    documents: Iterable[tuple[int | None, bytes]], fill_index: FillLevelIndex
) -> Iterator[Piece]:
    """Split a stream of ``(doc_id, ids)`` into pieces, yielding each as soon as it is assigned to a bin."""
    for doc_id, ids in documents:
        doc_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
        for start in range(0, doc_tokens, fill_index.capacity):
            length = min(fill_index.capacity, doc_tokens - start)
            piece_ids = ids[
                start
                * TOKEN_ID_DTYPE.itemsize : (start + length)
                * TOKEN_ID_DTYPE.itemsize
            ]
            yield Piece(
                doc_id, start, length, doc_tokens, *fill_index.place(length), piece_ids
            )


def apply_moves(piece: Piece, moves: Iterable[Move]) -> Iterator[Piece]:
    """Apply the moves out of a piece's bin in order and yield the resulting pieces."""
    for move in moves:
        n_kept = max(move.start - piece.offset, 0)
        if n_kept < piece.length:
            target = move.receiver, move.offset + piece.offset + n_kept - move.start
            head = piece.ids[: n_kept * TOKEN_ID_DTYPE.itemsize]
            tail = piece.ids[n_kept * TOKEN_ID_DTYPE.itemsize :]
            yield Piece(
                piece.doc_id,
                piece.start + n_kept,
                piece.length - n_kept,
                piece.doc_tokens,
                *target,
                tail,
            )
            piece = piece._replace(length=n_kept, ids=head)
    if piece.length:
        yield piece


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
    min_gap: int = 16,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids``. Every token belongs to exactly one piece. A document is
    split only if it is longer than a sequence, or to fill a gap of at least ``min_gap`` that remains at the end of
    its partition. Set ``min_gap`` to ``capacity`` to disable gap filling.

    Each partition is packed independently in ``doc_id`` order, so there is no shuffle and task retries produce the
    same sequences. Pieces that may still be split are buffered compressed, using less memory than the partition's
    size in Parquet. Sequence ids are unique but not consecutive.

    A null or empty text produces only ``end_id``, and a very long text spans multiple sequences. Null document ids
    and duplicate rows are packed like any other row. Extra columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or min_gap < 1:
        raise ValueError("capacity and min_gap must be positive")
    definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    # Workers reuse broadcast values across tasks, so the encoder stored here and its word cache are reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        cache = tokenizer_broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["definition"])
        for batch in pieces(batches, "text"):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), cache["encoder"].encode(batch["text"])
            ):
                yield doc_id, ids + end_bytes

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill_index = FillLevelIndex(capacity)
        buffered = []
        for batch in iter_batches(
            place_documents(tokenize(batches), fill_index), _PIECE_ARROW_SCHEMA
        ):
            fills_bin = (
                batch["offset"].to_numpy() + batch["length"].to_numpy() == capacity
            )
            yield batch.filter(fills_bin)
            splittable = batch.filter(~fills_bin).serialize()
            buffered.append(
                (pa.compress(splittable, "zstd", asbytes=True), len(splittable))
            )
        pending = (
            pa.ipc.read_record_batch(pa.decompress(*entry, "zstd"), _PIECE_ARROW_SCHEMA)
            for entry in buffered
        )
        yield from _apply_planned_moves(pending, fill_index.drain(min_gap))

    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), "text"
    ).sortWithinPartitions("doc_id", "text")
    packed = sorted_docs.mapInArrow(pack_partition, _PIECE_SCHEMA)
    return packed.withColumn(
        "sequence_id",
        F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("sequence_id"),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, piece_offsets, ids)`` rows.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, which fits a shorter batch exactly.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_tokens = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = F.rpad(
        ids,
        padded_tokens * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        padded.alias("ids"),
    )


def _apply_planned_moves(
    batches: Iterable[pa.RecordBatch], moves: Iterable[Move]
) -> Iterator[pa.RecordBatch]:
    """Apply moves to batches of pieces, passing through pieces whose bin is not a donor."""
    moves_by_donor = defaultdict(list)
    for move in moves:
        moves_by_donor[move.donor].append(move)
    for batch in batches:
        is_donor = np.array(
            [bin_id in moves_by_donor for bin_id in batch["sequence_id"].to_pylist()],
            bool,
        )
        yield batch.filter(~is_donor)
        donor_pieces = (Piece(**row) for row in iter_rows([batch.filter(is_donor)]))
        yield from iter_batches(
            (
                new
                for old in donor_pieces
                for new in apply_moves(old, moves_by_donor[old.sequence_id])
            ),
            _PIECE_ARROW_SCHEMA,
        )
