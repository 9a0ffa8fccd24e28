"""Tests for the forward-backward and Viterbi algorithms against brute-force enumeration of state paths."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from medalshift.llm.chains import TimeMajorOrder, forward_backward, viterbi

LENGTHS = np.array([2, 0, 5, 1, 5, 3])
SEQUENCES = [
    np.arange(start, stop)
    for start, stop in pairwise([0, *np.cumsum(LENGTHS)])
    if stop > start
]
STATES = 3


@pytest.mark.parametrize("seed", range(3))
def test_forward_backward_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    order = TimeMajorOrder(LENGTHS)
    start = rng.random(STATES)
    transitions = rng.random((STATES, STATES))
    emissions = rng.random((LENGTHS.sum(), STATES))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    log_likelihood = 0.0
    for indices in SEQUENCES:
        paths = [list(path) for path in product(range(STATES), repeat=len(indices))]
        weights = [
            start[p[0]]
            * transitions[p[:-1], p[1:]].prod()
            * emissions[indices, p].prod()
            for p in paths
        ]
        log_likelihood += np.log(sum(weights))
        for path, posterior in zip(paths, weights / sum(weights), strict=True):
            marginals[indices, path] += posterior
            for transition in pairwise(path):
                transition_counts[transition] += posterior

    result = forward_backward(
        order, start, transitions, order.arrange(emissions).T.copy()
    )
    assert order.restore(result.marginals.T) == pytest.approx(marginals)
    assert result.moves == pytest.approx(transition_counts)
    assert result.log_total == pytest.approx(log_likelihood)


@pytest.mark.parametrize("penalty", [0.0, 0.3, 10.0])
def test_viterbi_finds_the_best_path(penalty):
    scores = np.random.default_rng(0).random((LENGTHS.sum(), STATES))
    order = TimeMajorOrder(LENGTHS)
    decoded = order.restore(viterbi(order, order.arrange(scores).T.copy(), penalty))
    for indices in SEQUENCES:
        path_scores = {
            path: scores[indices, path].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(STATES), repeat=len(indices))
        }
        assert tuple(decoded[indices]) == max(path_scores, key=path_scores.get)
