"""Scaled forward-backward algorithm for a hidden Markov model, vectorized over a batch of sequences.

Notation follows Rabiner, "A Tutorial on Hidden Markov Models" (1989).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tickweir.llm.batches import expand_run_indices, sizes_to_offsets

CHUNK_SYMBOLS = 8192


class Parameters(NamedTuple):
    """HMM probabilities or expected counts. ``transition`` and ``emission`` have one row per state."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class SequenceBatch:
    """Non-empty sequences packed in time-major order, longest first, so each time step is a contiguous slice.

    Long sequences are split into chunks that are processed in parallel. Each chunk's boundary conditions come from
    the products of the other chunks' transition and emission matrices, so the results match the unsplit sequence.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, chunk_size: int = CHUNK_SYMBOLS
    ):
        sequence_idx, chunk_idx = expand_run_indices(-(-lengths // chunk_size))
        chunk_lengths = np.minimum(
            lengths[sequence_idx] - chunk_idx * chunk_size, chunk_size
        )
        order = np.argsort(-chunk_lengths, kind="stable")
        active_counts = len(chunk_lengths) - np.cumsum(np.bincount(chunk_lengths))[:-1]
        step, rank = expand_run_indices(active_counts)
        self._owner = sequence_idx[order][rank]
        self._is_first = chunk_idx[order] == 0
        self._symbols = symbols[
            sizes_to_offsets(chunk_lengths)[order][rank] + step
        ].astype(np.intp)
        self._bounds = sizes_to_offsets(active_counts).tolist()
        # (previous, next) ranks for each pair of consecutive chunks of a sequence, in input order.
        ranks = np.argsort(order)
        continuation_idx = np.flatnonzero(chunk_idx)
        self._links = np.column_stack(
            [ranks[continuation_idx - 1], ranks[continuation_idx]]
        )

    def log10_likelihoods(self, model: Parameters) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalized over all state paths."""
        emission_probs = model.emission.take(self._symbols, axis=1)
        _, scales = self._forward(
            model, emission_probs, self._across_chunks(model, emission_probs)[0]
        )
        return np.bincount(self._owner, np.log10(scales))

    def expected_counts(self, model: Parameters) -> Parameters:
        """Return the expected start, transition and emission counts given the sequences (the E-step)."""
        emission_probs = model.emission.take(self._symbols, axis=1)
        start_probs, suffix_probs = self._across_chunks(model, emission_probs)
        posterior, scales = self._forward(model, emission_probs, start_probs)
        emission_probs /= scales
        # A chunk with a successor has full length, so it ends at the last time step.
        end_idx, backward_message = (
            self._bounds[-2] + self._links[:, 0],
            suffix_probs[:, self._links[:, 0]],
        )
        backward_message /= (
            posterior[:, end_idx] * (model.transition @ backward_message)
        ).sum(axis=0)
        transition_weights = np.zeros_like(model.transition)

        def backward_step(
            positions: np.ndarray | slice, backward_message: np.ndarray
        ) -> None:
            """Accumulate transition weights, then multiply ``emission_probs`` and ``posterior`` (alpha) by beta."""
            transition_weights[:] += posterior[:, positions] @ backward_message.T
            beta = model.transition @ backward_message
            posterior[:, positions] *= beta
            emission_probs[:, positions] *= beta

        backward_step(end_idx, backward_message)
        for (end, start), (_, prev_start) in pairwise(pairwise(reversed(self._bounds))):
            backward_step(
                slice(prev_start, prev_start + end - start),
                emission_probs[:, start:end],
            )
        emission = np.array(
            [
                np.bincount(self._symbols, state_probs, model.emission.shape[1])
                for state_probs in posterior
            ]
        )
        return Parameters(
            posterior[:, np.flatnonzero(self._is_first)].sum(axis=1),
            transition_weights * model.transition,
            emission,
        )

    def _across_chunks(
        self, model: Parameters, emission_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's initial state distribution and the per-state relative likelihood of all later chunks."""
        n_states = len(model.start)
        linked_chunks = np.unique(self._links)
        start_probs = np.repeat(model.start[:, None], len(self._is_first), axis=1)
        suffix_probs = np.ones_like(start_probs)
        products = np.tile(np.eye(n_states), (len(linked_chunks), 1, 1))
        for start, end in pairwise(self._bounds if len(linked_chunks) else ()):
            active_chunks = linked_chunks[: linked_chunks.searchsorted(end - start)]
            joint = (
                products[: len(active_chunks)]
                * emission_probs[:, start + active_chunks].T[:, None, :]
            )
            products[: len(active_chunks)] = (
                joint / joint.sum(axis=(1, 2), keepdims=True) @ model.transition
            )
        product_by_chunk = dict(zip(linked_chunks, products))
        for prev_chunk, next_chunk in self._links:
            start_probs[:, next_chunk] = _normalize(
                start_probs[:, prev_chunk] @ product_by_chunk[prev_chunk]
            )
        for prev_chunk, next_chunk in self._links[::-1]:
            suffix_probs[:, prev_chunk] = _normalize(
                product_by_chunk[next_chunk] @ suffix_probs[:, next_chunk]
            )
        return start_probs, suffix_probs

    def _forward(
        self, model: Parameters, emission_probs: np.ndarray, prior: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return alpha, normalized at each time step, and the scaling factors, whose product is the likelihood."""
        alpha = np.empty_like(emission_probs)
        scales = np.empty(emission_probs.shape[1])
        transition_t = model.transition.T.copy()
        for start, end in pairwise(self._bounds):
            joint = prior[:, : end - start] * emission_probs[:, start:end]
            joint /= np.add.reduce(joint, out=scales[start:end])
            alpha[:, start:end] = joint
            prior = transition_t @ joint
        return alpha, scales


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()
