"""Kernels for computations with no Spark built-in. Each runs inside a task on a bounded amount of data.

This module imports nothing else from the package and is pickled by value, so executors need only NumPy
and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# NumPy's hypergeometric sampler only supports populations smaller than this.
HYPERGEOMETRIC_LIMIT = 10**9


def allocate_draws(
    seed: int, draws: np.ndarray, sizes: np.ndarray, replace: bool
) -> Iterator[np.ndarray]:
    """Allocate each resample's ``draws`` across population partitions, yielding one array of counts per partition.

    Each count is sampled conditionally on the previous ones, so the joint distribution is exactly multinomial with
    ``replace`` and multivariate hypergeometric without.
    """
    rng = np.random.default_rng(seed % 2**64)
    population = int(sizes.sum())
    for size in sizes.tolist():
        if replace:
            counts = rng.binomial(draws, size / population)
        else:
            counts = _sample_hypergeometric(rng, draws, size, population)
        yield counts
        draws = draws - counts
        population = population - size


def _sample_hypergeometric(
    rng: np.random.Generator, draws: np.ndarray, size: int, population: int
) -> np.ndarray:
    """Sample exact hypergeometric counts from an arbitrarily large population containing ``size`` good items.

    Sampling without replacement takes a prefix of a random permutation. A Bernoulli(0.5) trial per item selects the
    head of that permutation, which is either fully sampled or contains all the draws, so each iteration roughly halves
    the remaining population.
    """
    n_good = np.full_like(draws, size)
    n_bad = np.full_like(draws, population - size)
    counts = np.zeros_like(draws)
    while (n_good + n_bad).max() >= HYPERGEOMETRIC_LIMIT:
        head_good = rng.binomial(n_good, 0.5)
        head_bad = rng.binomial(n_bad, 0.5)
        is_head_sampled = head_good + head_bad <= draws
        counts = counts + is_head_sampled * head_good
        draws = draws - is_head_sampled * (head_good + head_bad)
        n_good = np.where(is_head_sampled, n_good - head_good, head_good)
        n_bad = np.where(is_head_sampled, n_bad - head_bad, head_bad)
    return counts + rng.hypergeometric(n_good, n_bad, draws)


def link_to_lowest(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node in its connected component within each chunk of ``(high, low)`` edges.

    Batches are buffered into a chunk until it has at least ``edges_at_once`` edges.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= edges_at_once:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = pa.chunked_array(edges["high"].chunks + edges["low"].chunks).unique().sort()
    high, low = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("high", "low")
    )
    parents = np.arange(len(nodes), dtype=high.dtype)
    while len(high):
        np.minimum.at(parents, high, low)
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        high_roots = parents[high]
        low_roots = parents[low]
        unmerged = high_roots != low_roots
        high = np.maximum(high_roots, low_roots)[unmerged]
        low = np.minimum(high_roots, low_roots)[unmerged]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(parents[non_roots])], schema=edges.schema
    )
