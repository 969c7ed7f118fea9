"""Bucket keys for finding 64-bit fingerprints within a small Hamming distance, using the (23, 12) Golay code.

The code is perfect: every 23-bit word decodes to the unique codeword within three bits of it, whose upper 12 bits
are its index. Nearby words decode to the same or to neighbouring codewords. Each word therefore gets several keys,
each pairing its own index with the index of a nearby word, so that two nearby words always share a key.

Twelve bits alone would produce oversized buckets, so the pigeonhole principle is applied twice. Fingerprints within
``d`` bits match exactly in one of ``d + 1`` blocks. The bits outside that block contain two 23-bit segments, one
of which has at most ``d // 2`` errors. Each (block, segment) combination defines a hash table, whose keys combine
the block's bits with the segment's codeword indices.
"""

from itertools import combinations, pairwise

import numpy as np

from tickweir.llm.batches import expand_run_indices, sizes_to_offsets

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator polynomial of the code.
GENERATOR_POLYNOMIAL = 0b110001110101

_TABLE_SHIFT = 48


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each 23-bit word modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def generate_error_patterns(max_errors: int) -> np.ndarray:
    """Return every 23-bit word with at most ``max_errors`` bits set."""
    bit_combinations = (
        bits
        for n in range(max_errors + 1)
        for bits in combinations(range(WORD_BITS), n)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])


class FuzzyHash:
    """Generates bucket keys for finding all fingerprint pairs within Hamming distance ``max_distance``."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= 7:
            raise ValueError("max_distance must be between 0 and 7")
        self.max_distance = max_distance
        self._radius = max_distance // 2
        n_blocks = max(max_distance + 1, 4)
        block_bounds = pairwise(64 * block // n_blocks for block in range(n_blocks + 1))
        self._tables = [
            (start, end - start, end + offset)
            for start, end in block_bounds
            for offset in (0, WORD_BITS)
        ]

        correctable_errors = generate_error_patterns(3)
        self._errors = correctable_errors[
            np.argsort(compute_syndromes(correctable_errors))
        ]
        # The code is linear, so the XOR deltas from a word's index to its neighbours' depend only on its syndrome.
        neighbour_masks = generate_error_patterns(self._radius)
        index_deltas = [
            np.unique(self.decode(error ^ neighbour_masks)) for error in self._errors
        ]
        self._steps = np.concatenate(index_deltas)
        self._step_starts = sizes_to_offsets([len(deltas) for deltas in index_deltas])

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each 23-bit word."""
        return (words ^ self._errors[compute_syndromes(words)]) >> CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all bucket keys and a parallel array of the fingerprint each key belongs to."""
        keys, key_fingerprints = [], []
        for table_id, (block_start, block_bits, segment_start) in enumerate(
            self._tables
        ):
            segments = _extract_bits(fingerprints, segment_start, WORD_BITS)
            syndromes = compute_syndromes(segments)
            row_idx, delta_idx = expand_run_indices(
                np.diff(self._step_starts)[syndromes]
            )
            codeword_idx = self.decode(segments)[row_idx]
            neighbour_idx = (
                codeword_idx
                ^ self._steps[self._step_starts[syndromes[row_idx]] + delta_idx]
            )
            index_pairs = np.minimum(
                codeword_idx, neighbour_idx
            ) << INDEX_BITS | np.maximum(codeword_idx, neighbour_idx)
            block_values = _extract_bits(fingerprints, block_start, block_bits)[row_idx]
            keys.append(
                table_id << _TABLE_SHIFT | block_values << 2 * INDEX_BITS | index_pairs
            )
            key_fingerprints.append(fingerprints[row_idx])
        return np.concatenate(keys), np.concatenate(key_fingerprints)

    def reports(self, keys: np.ndarray, xor_masks: np.ndarray) -> np.ndarray:
        """Return whether each key belongs to the first table guaranteed to match a pair with the given XOR mask."""
        table_matches = [
            (_extract_bits(xor_masks, block_start, block_bits) == 0)
            & (
                np.bitwise_count(_extract_bits(xor_masks, segment_start, WORD_BITS))
                <= self._radius
            )
            for block_start, block_bits, segment_start in self._tables
        ]
        return np.argmax(table_matches, axis=0) == keys >> _TABLE_SHIFT


def _extract_bits(values: np.ndarray, start: int, n_bits: int) -> np.ndarray:
    """Extract ``n_bits`` bits of each 64-bit value from bit ``start`` upwards, wrapping around after bit 63."""
    values, start = values.view(np.uint64), start % 64
    return (values >> start | values << (64 - start) % 64).view(np.int64) & (
        1 << n_bits
    ) - 1
