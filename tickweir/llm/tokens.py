"""Encode texts as little-endian uint32 token ids, the layout that trainers memory-map."""

import json
import os
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickweir.llm.batches import sizes_to_offsets, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 512
_PUNCTUATION = ".,:;!?#$%&*"


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes text using a ``tokenizers`` JSON definition, without adding special tokens.

    A vocabulary with an end-of-word suffix discards whitespace, so a text's ids are the concatenated ids
    of its words. In that case each distinct word is encoded once and cached, after separating any punctuation
    that the tokenizer would split off anyway. Other vocabularies encode one text at a time.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = bool(json.loads(definition)["model"].get("end_of_word_suffix"))
        self._marks = "".join(filter(self._splits_off, _PUNCTUATION))
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Null texts produce no tokens."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in _decode_utf8(texts)
            )
            return [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        words = split_words(_space_punctuation(texts, self._marks), lower=False)
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _splits_off(self, char: str) -> bool:
        unspaced_ids, spaced_ids = (
            self._tokenizer.encode(f"word{sep}{char}more").ids for sep in ("", " ")
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return unspaced_ids == spaced_ids and not any(
            char in token.content for token in added_tokens
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        # Probe the small batch with the cached words, to avoid building a hash table over the much larger cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        chunks = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, chunks)])
        if self._words.nbytes + self._ids.nbytes < _MAX_REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        encoding = self._tokenizer.encode(
            _decode_utf8(words), is_pretokenized=True, add_special_tokens=False
        )
        sizes = (
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            * TOKEN_ID_DTYPE.itemsize
        )
        buffers = sizes_to_offsets(sizes).astype(np.int32), np.array(
            encoding.ids, TOKEN_ID_DTYPE
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )


def _space_punctuation(texts: pa.Array, punctuation: str) -> pa.StringArray:
    """Insert a space before each ``punctuation`` character that directly follows an ASCII letter."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_punct, is_letter = (
        np.isin(range(256), list(chars.encode()))
        for chars in (punctuation, ascii_letters)
    )
    positions = np.flatnonzero(is_punct[data[1:]]) + 1
    positions = positions[is_letter[data[positions - 1]]]
    buffers = (offsets + np.searchsorted(positions, offsets)).astype(
        np.int32
    ), np.insert(data, positions, ord(" "))
    return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _decode_utf8(values: pa.Array) -> list[str]:
    raw = values.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in raw]
