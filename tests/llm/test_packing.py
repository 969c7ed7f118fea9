import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, load_recorded_rows
from tests.support import get_data_dir
from tickweir.llm import jobs, packing, tokens
from tickweir.llm.packing import FillLevelIndex, Piece, apply_moves, place_documents


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Tokenizer.from_file(tokens.default_tokenizer_file()).to_str())


def counting(length: int) -> bytes:
    return np.arange(length, dtype="<u4").tobytes()


def pack_lengths(lengths: list[int], capacity: int, min_gap: int) -> list[Piece]:
    fill_index = FillLevelIndex(capacity)
    moves_by_donor = defaultdict(list)
    pieces = list(place_documents(enumerate(map(counting, lengths)), fill_index))
    for move in fill_index.drain(min_gap):
        moves_by_donor[move.donor].append(move)
    return [
        new_piece
        for piece in pieces
        for new_piece in apply_moves(piece, moves_by_donor[piece.sequence_id])
    ]


def get_sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squared_counts(lengths):
    def compute_placement_cost(level: int, length: int) -> int:
        counts = fill_index.counts.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return int((counts[1:12] ** 2).sum())

    fill_index = FillLevelIndex(12)
    for length in lengths:
        candidates = [
            level
            for level in range(12 - length + 1)
            if level == 0 or fill_index.counts[level]
        ]
        assert fill_index.best_level(length) == min(
            candidates,
            key=lambda level: (compute_placement_cost(level, length), -level),
        )
        fill_index.place(length)


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=40), st.integers(1, 16))
def test_every_token_is_packed_exactly_once(lengths, min_gap):
    pieces = pack_lengths(lengths, 16, min_gap)
    assert all(0 < length <= 16 for length in get_sequence_lengths(pieces))
    ids_by_doc = defaultdict(bytes)
    for piece in sorted(pieces):
        assert piece.start * 4 == len(
            ids_by_doc[piece.doc_id]
        ) and piece.length * 4 == len(piece.ids)
        ids_by_doc[piece.doc_id] += piece.ids
    assert ids_by_doc == dict(enumerate(map(counting, lengths)))


def test_packing_without_splitting_leaves_little_padding():
    lengths = random.Random(0).choices(range(1, 65), k=5000)
    pieces = pack_lengths(lengths, 100, min_gap=100)
    assert len(pieces) == len(lengths)
    assert sum(lengths) > 0.99 * 100 * len(get_sequence_lengths(pieces))


def test_partial_sequences_stay_open_until_filled():
    pieces = pack_lengths([1100] * 9000 + [948] * 9000, 2048, min_gap=16)
    assert len(pieces) == 18_000 and get_sequence_lengths(pieces) == [2048] * 9000


def test_splits_documents_that_cannot_fit_together_to_fill_sequences():
    assert (
        get_sequence_lengths(pack_lengths([60] * 1000, 100, min_gap=1)) == [100] * 600
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [0, 2**20])
def test_encoder_matches_tokenizer_regardless_of_cache_size(name, memory, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", memory)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokens.Encoder(tokenizer.to_str())
    texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    expected = [
        np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
        ).tobytes()
        for text in texts
    ]
    for batch_slice in (slice(0, 3), slice(8, None), slice(None)):
        assert encoder.encode(pa.array(texts)[batch_slice]) == expected[batch_slice]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aSt1é.,'!#| \n\u0301\u00a0", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts)) == [
        ids_of(text)[:-1].tobytes() for text in texts
    ]


def test_packing_and_assembly_preserve_edge_case_documents(spark, ids_of):
    packed_df = packing.pack(documents(spark, EDGE_CASE_DOCUMENTS), capacity=96)
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4"))
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert actual == Counter(
        (doc_id, len(ids), i, token)
        for doc_id, ids in encoded
        for i, token in enumerate(ids)
    )
    assert max(get_sequence_lengths(pieces)) == 96

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 96, pad_id=7).collect()
    }
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == [7] * (
            0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        packing.assemble_sequences(packing.pack(documents(spark, []))).collect() == []
    )


def test_job_packs_all_recorded_documents_with_little_padding(spark, ids_of):
    pieces = jobs.pack_documents(spark, get_data_dir("sf0.001")).collect()
    encoded = {
        doc_id: ids_of(text)
        for doc_id, text in load_recorded_rows("documents", "doc_id", "text")
    }
    packed_token_counts = Counter()
    for piece in sorted(pieces):
        ids = encoded[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    sequence_lengths = get_sequence_lengths(pieces)
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.995 * 2048 * (
        len(sequence_lengths) - 1
    )
