"""Partition a corpus by document and by word, so neither its text nor its vocabulary has to fit on one node.

A block is a group of documents whose tokens are dictionary-encoded against the block's own vocabulary. A shard is a
hash partition of the global vocabulary. For each (block, shard) pair, a row of codes maps the block's words to their
indices in the shard. Per-word counts and weights are exchanged as packed arrays using these mappings.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickweir.llm.batches import sizes_to_offsets, pieces, split_words
from tickweir.llm.tables import eager_shuffle_cleanup, materialize

BLOCK_TOKENS = 2**23
SHARD_TEXT_BYTES = 32 * 2**20
# Giving rarer words their own symbols would let a model memorize individual documents.
MIN_WORD_COUNT = 3
NUM_SUFFIX_CLASSES = 256

_BLOCKS_SCHEMA = "block BIGINT, held_out BOOLEAN, doc_ids ARRAY<BIGINT>, lengths BINARY, tokens BINARY, word_shards BINARY"
_ENCODED_SCHEMA = f"{_BLOCKS_SCHEMA}, shard BIGINT, words ARRAY<BINARY>, counts BINARY"
_SHARDS_SCHEMA = "shard BIGINT, words ARRAY<BINARY>, counts BINARY, sums ARRAY<BIGINT>"
_SHARDED_SCHEMA = f"{_SHARDS_SCHEMA}, block BIGINT, held_out BOOLEAN, codes BINARY"


class Corpus(NamedTuple):
    """An encoded corpus: the block, shard and code tables, plus fixed-size aggregates of the training tokens.

    ``shards`` holds the sorted frequent ``words`` and their ``counts``. In ``codes``, a frequent word is its index
    within the shard, and a rare word is a negative value that encodes its count and suffix class (its last byte).
    ``rare_tokens`` and ``rare_words`` are indexed by suffix class.
    """

    blocks: DataFrame
    shards: DataFrame
    codes: DataFrame
    n_shards: int
    n_docs: int
    frequent_tokens: int
    frequent_words: int
    rare_tokens: np.ndarray
    rare_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including one end-of-document token per document."""
        return self.frequent_tokens + int(self.rare_tokens.sum()) + self.n_docs

    @property
    def n_distinct(self) -> int:
        """The number of distinct training tokens, including the end-of-document token."""
        return self.frequent_words + int(self.rare_words.sum()) + (self.n_docs > 0)


def encode(
    docs: DataFrame, min_count: int = MIN_WORD_COUNT, block_tokens: int = BLOCK_TOKENS
) -> Corpus:
    """Encode and materialize ``(doc_id, held_out, text)`` rows as a corpus. Word counts exclude held-out rows."""
    spark = docs.sparkSession
    n_bytes, n_docs = docs.select(
        F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))
    ).first()
    n_shards = max(
        (n_bytes or 0) // SHARD_TEXT_BYTES, spark.sparkContext.defaultParallelism
    )
    encoded_schema, sharded_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_ENCODED_SCHEMA, _SHARDED_SCHEMA)
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, (held_out, parts) in enumerate(
            _group_into_blocks(batches, block_tokens)
        ):
            for columns in _encode_block(parts, n_shards):
                yield _build_record_batch(
                    encoded_schema, columns, block=block_idx, held_out=held_out
                )

    def aggregate_shard(partial_counts: pa.Table) -> pa.Table:
        shard_id = partial_counts["shard"][0].as_py()
        return pa.Table.from_batches(
            _build_record_batch(sharded_schema, columns, shard=shard_id)
            for columns in _build_shard(partial_counts, min_count)
        )

    block_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")
    encoded_df = (
        docs.select("doc_id", "held_out", "text")
        .mapInArrow(encode_partition, _ENCODED_SCHEMA)
        .withColumn("block", block_id)
    )
    with eager_shuffle_cleanup(spark):
        encoded_df = materialize(encoded_df, "blocks")
        partial_counts_df = encoded_df.where("shard IS NOT NULL").select(
            "shard", "block", "held_out", "words", "counts"
        )
        sharded_df = materialize(
            partial_counts_df.groupBy("shard").applyInArrow(
                aggregate_shard, _SHARDED_SCHEMA
            ),
            "shards",
        )
    vocabulary_df = sharded_df.where("block IS NULL").select(
        "shard", "words", "counts", "sums"
    )
    sums = sum_array_column(vocabulary_df, "sums", 2 + 2 * NUM_SUFFIX_CLASSES)
    return Corpus(
        encoded_df.where("shard IS NULL").drop("shard", "words", "counts"),
        vocabulary_df.drop("sums"),
        sharded_df.where("block IS NOT NULL").select(
            "shard", "block", "held_out", "codes"
        ),
        n_shards,
        n_docs,
        *sums[:2].tolist(),
        *sums[2:].reshape(2, NUM_SUFFIX_CLASSES),
    )


def read_block(
    block: pa.Table, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's document lengths, its token IDs, and ``codes`` reordered to be indexed by token ID.

    ``codes`` holds one arbitrary value per word in the block's vocabulary, ordered by shard.
    """
    lengths, tokens, word_shards = (
        _decompress_integers(block[name][0])
        for name in ("lengths", "tokens", "word_shards")
    )
    codes_by_word = np.empty_like(codes)
    codes_by_word[np.argsort(word_shards, kind="stable")] = codes
    return lengths.astype(np.int64), tokens, codes_by_word


def decode_rare_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode rare word codes into training counts and suffix classes (last bytes)."""
    return np.divmod(-1 - codes, NUM_SUFFIX_CLASSES)


def unpack_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the non-null rows of a binary column and deserialize them as an array of ``dtype``."""
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype)


def sum_array_column(df: DataFrame, column: str, length: int) -> np.ndarray:
    """Return the element-wise sum of an array column."""
    totals = dict(
        df.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col")).collect()
    )
    return np.array([totals.get(pos, 0) for pos in range(length)])


class _BlockPart(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    words: pa.DictionaryArray


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[bool, list[_BlockPart]]]:
    """Yield ``(held_out, parts)`` for each block. Held-out documents go in separate blocks, which training skips."""
    pending_parts = {False: [], True: []}
    for batch in pieces(batches, "text"):
        for held_out in pc.unique(batch["held_out"]).to_pylist():
            docs = batch.filter(pc.equal(batch["held_out"], held_out))
            words, parts = split_words(docs["text"]), pending_parts[held_out]
            parts.append(
                _BlockPart(
                    docs["doc_id"],
                    np.diff(words.offsets),
                    words.values.dictionary_encode(),
                )
            )
            if (
                sum(len(part.words) + len(part.lengths) for part in parts)
                >= block_tokens
            ):
                yield held_out, parts
                pending_parts[held_out] = []
    yield from ((held_out, parts) for held_out, parts in pending_parts.items() if parts)


def _encode_block(parts: list[_BlockPart], n_shards: int) -> Iterator[dict]:
    """Yield the columns of the block row, followed by the columns of its per-shard word count rows."""
    merged = pa.concat_arrays(
        [part.words.dictionary for part in parts]
    ).dictionary_encode()
    id_mappings = np.split(
        merged.indices.to_numpy(),
        sizes_to_offsets([len(part.words.dictionary) for part in parts])[1:-1],
    )
    tokens = np.concatenate(
        [
            mapping[part.words.indices.to_numpy()]
            for mapping, part in zip(id_mappings, parts)
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, merged.dictionary.to_numpy(False)), np.uint64
    )
    word_shards = (hashes % np.uint64(n_shards)).astype(np.uint32)
    yield {
        "doc_ids": [pa.concat_arrays([part.doc_ids for part in parts]).to_pylist()],
        "lengths": [
            _compress_integers(np.concatenate([part.lengths for part in parts]))
        ],
        "tokens": [_compress_integers(tokens)],
        "word_shards": [_compress_integers(word_shards)],
    }
    if len(tokens):
        order, (shard_ids, sizes) = np.argsort(word_shards, kind="stable"), np.unique(
            word_shards, return_counts=True
        )
        yield {
            "shard": shard_ids.astype(np.int64),
            "words": pa.ListArray.from_arrays(
                sizes_to_offsets(sizes).astype(np.int32), merged.dictionary.take(order)
            ),
            "counts": _pack_runs(np.bincount(tokens).astype(np.uint32)[order], sizes),
        }


def _build_shard(partial_counts: pa.Table, min_count: int) -> Iterator[dict]:
    """Yield the columns of the shard's vocabulary row, followed by the columns of its per-block code rows."""
    word_lists = partial_counts["words"].combine_chunks()
    merged = word_lists.flatten().dictionary_encode()
    sizes = word_lists.value_lengths().to_numpy()
    words = merged.dictionary
    word_ids = merged.indices.to_numpy()
    train_counts = unpack_binary_column(
        partial_counts["counts"], np.uint32
    ) * np.repeat(~partial_counts["held_out"].to_numpy(), sizes)
    counts = np.bincount(word_ids, train_counts).astype(np.int64)
    suffixes = _get_last_bytes(words)

    frequent_ids = np.flatnonzero(counts >= min_count)
    is_rare = (counts > 0) & (counts < min_count)
    frequent_ids = frequent_ids[pc.sort_indices(words.take(frequent_ids))]
    codes = -1 - (counts * NUM_SUFFIX_CLASSES + suffixes)
    codes[frequent_ids] = np.arange(len(frequent_ids))
    counts_by_suffix = (
        np.bincount(suffixes[is_rare], weights, NUM_SUFFIX_CLASSES)
        for weights in (counts[is_rare], None)
    )
    yield {
        "words": pa.ListArray.from_arrays(
            [0, len(frequent_ids)], words.take(frequent_ids)
        ),
        "counts": [counts[frequent_ids].tobytes()],
        "sums": [
            np.concatenate(
                [[counts[frequent_ids].sum(), len(frequent_ids)], *counts_by_suffix]
            ).astype(np.int64)
        ],
    }
    block_columns = {
        name: partial_counts[name].combine_chunks() for name in ("block", "held_out")
    }
    yield {
        **block_columns,
        "codes": _pack_runs(codes.astype(np.int32)[word_ids], sizes),
    }


def _build_record_batch(
    schema: pa.Schema, columns: dict, **constants
) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling the remaining schema fields with ``constants`` or nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(name, [constants.get(name)] * n_rows) for name in schema.names],
        schema=schema,
    )


def _pack_runs(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    return [run.tobytes() for run in np.split(values, sizes_to_offsets(sizes)[1:-1])]


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress integers with zstd and prepend the raw size. Byte-shuffle first, as the high bytes are mostly zero."""
    byte_planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_integers(value: pa.BinaryScalar) -> np.ndarray:
    data = value.as_buffer()
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return np.column_stack(byte_planes.reshape(4, -1)).view("<u4").ravel()


def _get_last_bytes(words: pa.BinaryArray) -> np.ndarray:
    _, offsets, data = words.buffers()
    return np.frombuffer(data, np.uint8)[
        np.frombuffer(offsets, np.int32)[1 : len(words) + 1] - 1
    ]
