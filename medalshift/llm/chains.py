"""Forward, forward-backward and Viterbi algorithms for linear-chain models, vectorized over a chunk of sequences.

Arrays have one row per state and one column per element, with the columns in ``TimeMajorOrder``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from medalshift.llm.arrays import lengths_to_offsets, concat_ranges


class TimeMajorOrder:
    """Time-major layout for variable-length sequences: all first elements, then all second elements, and so on.

    Longer sequences come first within each time step, so a step and its predecessors are both contiguous slices.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        ranks = np.empty(len(lengths), np.int64)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        bounds = lengths_to_offsets(active_counts)
        self._columns = bounds[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)
        self._bounds = bounds.tolist()
        self.first = slice(0, self._bounds[1])

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder ``values`` from sequence-major to time-major order."""
        time_major = np.empty_like(values)
        time_major[self._columns] = values
        return time_major

    def restore(self, time_major: np.ndarray) -> np.ndarray:
        """Restore sequence-major order; the inverse of ``arrange``."""
        return time_major[self._columns]

    def steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned ``(previous, current)`` column slices for each time step after the first."""
        time_steps = range(1, len(self._bounds) - 1)
        for t in reversed(time_steps) if backwards else time_steps:
            prev_start, start, stop = self._bounds[t - 1 : t + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)


class Expectations(NamedTuple):
    """Per-element state marginals, expected transition counts and the log partition function."""

    marginals: np.ndarray
    moves: np.ndarray
    log_total: float


def forward(
    order: TimeMajorOrder,
    initial: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward weights, normalized to sum to 1 at each element, and the scaling factors.

    Scaling prevents underflow. The product of a sequence's scaling factors is the total weight of all its state paths.
    """
    alpha = emissions.copy()
    scales = np.empty(emissions.shape[1], emissions.dtype)
    transitions_t = np.ascontiguousarray(transitions.T)

    def update_alpha(curr: slice, prior: np.ndarray) -> None:
        weights = alpha[:, curr]
        weights *= prior
        weights /= np.add.reduce(weights, axis=0, out=scales[curr])

    update_alpha(order.first, initial[:, None])
    for prev, curr in order.steps():
        update_alpha(curr, transitions_t @ alpha[:, prev])
    return alpha, scales


def forward_backward(
    order: TimeMajorOrder,
    initial: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
) -> Expectations:
    """Compute posterior state marginals and expected transition counts. Modifies ``emissions`` in place."""
    alpha, scales = forward(order, initial, transitions, emissions)
    beta = np.ones_like(alpha)
    pairwise_sums = np.zeros(transitions.shape)
    emissions /= scales
    for prev, curr in order.steps(backwards=True):
        weighted_beta = emissions[:, curr] * beta[:, curr]
        beta[:, prev] = transitions @ weighted_beta
        pairwise_sums += alpha[:, prev] @ weighted_beta.T
    alpha *= beta
    return Expectations(
        alpha, pairwise_sums * transitions, float(np.log(scales).sum(dtype=np.float64))
    )


def viterbi(order: TimeMajorOrder, scores: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the state paths that maximize the sum of ``scores`` minus ``penalty`` per state change.

    Ties prefer staying in the same state, then the lowest state index. Modifies ``scores`` in place.
    """
    for prev, curr in order.steps():
        prev_scores = scores[:, prev]
        scores[:, curr] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores, axis=0), -penalty
        )
    states = scores.argmax(axis=0)
    columns = np.arange(scores.shape[1])
    keep_state = scores - scores.max(axis=0) >= -penalty
    for prev, curr in order.steps(backwards=True):
        np.copyto(
            states[prev], states[curr], where=keep_state[states[curr], columns[prev]]
        )
    return states
