"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from medalshift.functions.kernels import link_to_lowest
from medalshift.operators.relational import lookup
from medalshift.sources.scratch import materialize_as_parquet

EDGES_PER_TASK = 500_000


def connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Implements the large-star/small-star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), which shortens paths geometrically and never increases the
    edge count. Before each iteration, tasks contract their local edges, so most graphs converge in a few iterations
    and a node keeps at most one smaller neighbour per task. Edges of high-degree nodes are salted.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = edges.filter("high > low").distinct()
    contract_partition = partial(link_to_lowest, edges_at_once=edges_per_task)
    while True:
        edges = materialize_as_parquet(edges)
        num_partitions = edges.count() // edges_per_task + 1
        edges = materialize_as_parquet(
            edges.coalesce(num_partitions).mapInArrow(contract_partition, edges.schema)
        )
        if _has_converged(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_loose")
    )
    return nodes.filter("is_loose").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = materialize_as_parquet(
        _lowest_neighbours(edges).withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(_lowest_neighbours(edges), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
