"""Recompression: iteratively replace runs and pairs of symbols with new symbols, consistently across the corpus.

Each round first collapses every run of one symbol. It then pseudo-randomly labels each symbol as left or right based on
its hash, and merges each left symbol with a right symbol that follows it. Only the boundary symbols of a substring can
merge with its context, so equal substrings get the same interior symbols. See Jeż,
"Recompression: a simple and powerful technique for word equations" (2016).

Symbols are identified by content hash, so tasks need no shared dictionary. A run's hash excludes its length, since a
substring may begin or end inside the run. Equal hashes therefore indicate candidate matches that must be verified.
"""

from typing import NamedTuple

import numpy as np
import xxhash

from tickweir.llm.batches import TokenizedTexts, expand_run_indices, sizes_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CORE_ROUNDS = 12


class Level(NamedTuple):
    """The symbols of a batch of texts after some number of rounds. ``names`` holds the symbol hashes."""

    names: np.ndarray
    # Number of words each symbol represents, counting each run once.
    weights: np.ndarray
    # Index of each symbol's first word in the flattened word array.
    starts: np.ndarray
    opens_text: np.ndarray

    @staticmethod
    def of(words: TokenizedTexts) -> "Level":
        """Build the base level, with one symbol per word."""
        encoded = words.values.dictionary_encode()
        n_words = len(words.values)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        is_text_start = np.zeros(n_words + 1, bool)
        is_text_start[words.offsets] = True
        return Level(
            hashes[encoded.indices.to_numpy()],
            np.ones(n_words, np.int32),
            np.arange(n_words),
            is_text_start[:-1],
        )

    def shrink_runs(self) -> tuple["Level", np.ndarray]:
        """Collapse each run into one symbol. Return the new level and a mask of the run starts in this level."""
        is_run_start = self.opens_text.copy()
        is_run_start[1:] |= (self.names[1:] != self.names[:-1]) | (
            self.weights[1:] != self.weights[:-1]
        )
        return Level(*(values[is_run_start] for values in self)), is_run_start

    def left_halves(self, round_no: int) -> np.ndarray:
        """Return a mask of the symbols labelled left in the given round."""
        return _mix_bits(self.names + np.uint64(round_no)).view(np.int64) < 0

    def join_pairs(self, is_left: np.ndarray) -> tuple["Level", np.ndarray]:
        """Merge left-right pairs. Return the new level and a mask of where its symbols start in this level."""
        pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:] & ~self.opens_text[1:])
        is_start = np.ones(len(is_left), bool)
        is_start[pair_starts + 1] = False
        kept_idx = np.flatnonzero(is_start)
        merged_idx = pair_starts - np.arange(len(pair_starts))
        next_level = Level(*(values[kept_idx] for values in self))
        next_level.names[merged_idx] = _combine_hashes(
            self.names[pair_starts],
            self.names[pair_starts + 1],
            self.weights[pair_starts + 1],
        )
        next_level.weights[merged_idx] += self.weights[pair_starts + 1]
        return next_level, is_start


class Anchors(NamedTuple):
    """Runs of consecutive windows with the same anchor hash. A run's windows start in ``[first, end)`` of a text."""

    name: np.ndarray
    text: np.ndarray
    first: np.ndarray
    end: np.ndarray


def recompress(words: TokenizedTexts, n_rounds: int) -> Level:
    """Run ``n_rounds`` of recompression. Each round reduces the symbol count by about a quarter."""
    level = Level.of(words)
    for round_no in range(n_rounds):
        level, _ = level.shrink_runs()
        level, _ = level.join_pairs(level.left_halves(round_no))
    return level


def anchors(words: TokenizedTexts, window: int) -> Anchors:
    """Compute an anchor hash for every sliding window of words. Equal windows get equal anchors in any context.

    A window's core consists of the symbols that its context cannot affect. The core is tracked up to the highest
    level at which it still spans half of the window, and the anchor hashes its leading symbols over that span.
    """
    text_idx, positions = expand_run_indices(
        np.maximum(np.diff(words.offsets) - window + 1, 0)
    )
    hashes = np.empty(len(text_idx), np.uint64)
    min_weight = (window + 1) // 2
    active_windows = np.arange(len(text_idx))
    first = words.offsets[text_idx] + positions
    level, last = Level.of(words), first + window - 1
    for round_no in range(_MAX_CORE_ROUNDS):
        level, is_start = level.shrink_runs()
        parent = np.cumsum(is_start) - 1
        first, last = parent[first], parent[last]
        is_left = level.left_halves(round_no)
        weight_offsets = sizes_to_offsets(level.weights)
        # A leading right symbol or a trailing left symbol may merge with a symbol outside the window.
        inner_first = first + ~is_left[first]
        inner_last = last - is_left[last]
        can_advance = (
            weight_offsets[inner_last + 1] - weight_offsets[inner_first] >= min_weight
        ) & (round_no < _MAX_CORE_ROUNDS - 1)
        finished = np.flatnonzero(~can_advance)
        advancing = np.flatnonzero(can_advance)
        hashes[active_windows[finished]] = _prefix_hashes(
            level, first[finished], last[finished], min_weight
        )
        if not len(advancing):
            break
        level, is_start = level.join_pairs(is_left)
        parent = np.cumsum(is_start) - 1
        active_windows = active_windows[advancing]
        first = parent[inner_first[advancing]]
        last = parent[inner_last[advancing]]
    return _stretches(hashes, text_idx, positions)


def whole_windows(words: TokenizedTexts, window: int) -> Anchors:
    """Like ``anchors``, but hash every word in the window. This yields more hashes but few false positives."""
    text_idx, positions = expand_run_indices(
        np.maximum(np.diff(words.offsets) - window + 1, 0)
    )
    first = words.offsets[text_idx] + positions
    return _stretches(
        _prefix_hashes(Level.of(words), first, first + window - 1, window),
        text_idx,
        positions,
    )


def _stretches(
    hashes: np.ndarray, text_idx: np.ndarray, positions: np.ndarray
) -> Anchors:
    is_run_start = positions == 0
    is_run_start[1:] |= hashes[1:] != hashes[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return Anchors(
        _mix_bits(hashes[run_starts]),
        text_idx[run_starts],
        positions[run_starts],
        positions[run_starts] + np.diff(run_starts, append=len(text_idx)),
    )


def _prefix_hashes(
    level: Level, first: np.ndarray, last: np.ndarray, min_weight: int
) -> np.ndarray:
    """Hash the shortest prefix of each ``[first, last]`` range that reaches ``min_weight``, or else the whole range."""
    hashes = level.names[first]
    active_idx = np.arange(len(first))
    weights = level.weights[first]
    while len(incomplete := np.flatnonzero((weights < min_weight) & (first < last))):
        active_idx = active_idx[incomplete]
        first = first[incomplete] + 1
        last = last[incomplete]
        hashes[active_idx] = _combine_hashes(
            hashes[active_idx], level.names[first], level.weights[first]
        )
        weights = weights[incomplete] + level.weights[first]
    return hashes


def _combine_hashes(
    left: np.ndarray, right: np.ndarray, right_weights: np.ndarray
) -> np.ndarray:
    """Combine hashes as a polynomial over the word hashes, so the result is independent of merge order."""
    powers = np.cumprod(np.full(right_weights.max(initial=1), _HASH_MULTIPLIER))
    return left * powers[right_weights - 1] + right


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    return values
