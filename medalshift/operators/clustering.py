"""K-means clustering of region-event pairs by their medal rates over time."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from medalshift.functions.aggregates import exact_sum
from medalshift.functions.columns import constant
from medalshift.operators.panel import RATES, medal_rates, named, pivot_by_period
from medalshift.sources.scratch import materialize

log = logging.getLogger(__name__)

STARTS = 24
MAX_PASSES = 200

# Centroids of each active k-means run, keyed by run id.
CentroidsByRun = dict[int, np.ndarray]
STARTS_TYPE = "array<struct<start: int, centres: array<array<double>>>>"


def medal_rate_trajectories(totals: DataFrame) -> DataFrame:
    """Return the three medal rates, across sports, of each non-null region-event pair with entries in every period."""
    event_totals = pivot_by_period(named(totals), ["region", "event"])
    return medal_rates(event_totals).dropna(subset=RATES)


def k_means(
    points: DataFrame, columns: Sequence[str] = RATES, k: int = 4, seed: int = 0
) -> DataFrame:
    """Add a ``cluster`` column with ``k`` non-empty clusters, or fewer if there are fewer distinct points.

    A single k-means run can converge to a poor local optimum, and MLlib's result depends on the partitioning.
    Multiple k-means++ runs are therefore fitted together, sharing each pass over the data, and the lowest-cost run
    is used. Only centroid-level data is collected to the driver. The result depends only on the points and ``seed``.
    """
    points = materialize(points)
    weighted_points = materialize(
        points.groupBy(*columns).agg(count("*").alias("weight"))
    )
    initial_centroids = _init_centroids(weighted_points, columns, k, seed)
    if not initial_centroids:
        return points.withColumn("cluster", lit(0))
    centroids = np.array(
        sorted(
            _fit_best_centroids(weighted_points, columns, initial_centroids).tolist()
        )
    )
    return _with_nearest_centroid(points, columns, {0: centroids}).select(
        *points.columns, "nearest.cluster"
    )


def _init_centroids(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> CentroidsByRun:
    """Initialize each run with k-means++, sampling points in proportion to weight times squared distance.

    Weighted sampling draws an exponential variate per point, with that product as its rate, and takes the minimum.
    """
    runs: CentroidsByRun = {}
    weighted = points.withColumns(
        {"start": explode(lit(list(range(STARTS)))), "odds": col("weight")}
    )
    for step in range(k):
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), lit(step), "start", *columns), 12)
            + 0.5
        ) / 2.0**52
        sampled_point = F.min(struct(-ln(uniform) / col("odds"), *columns))
        for run_id, (_, *point) in (
            weighted.filter("odds > 0").groupBy("start").agg(sampled_point).collect()
        ):
            runs[run_id] = np.array([*runs.get(run_id, []), point])
        if not runs:
            break
        weighted = _with_nearest_centroid(points, columns, runs).withColumn(
            "odds", expr("weight * nearest.distance")
        )
    return runs


def _fit_best_centroids(
    points: DataFrame, columns: Sequence[str], active_runs: CentroidsByRun
) -> np.ndarray:
    """Refine each run with Lloyd's algorithm and return the centroids with the lowest cost.

    A run stops when an iteration would reduce its cost by less than 0.1% or produce an empty cluster.
    """
    results: dict[int, tuple[float, np.ndarray]] = {}
    for _ in range(MAX_PASSES):
        cluster_sums = (
            _with_nearest_centroid(points, columns, active_runs)
            .groupBy("start", "nearest.cluster")
            .agg(
                F.sum("weight"),
                *[
                    exact_sum(expr(f"weight * {name}"))
                    for name in ("nearest.distance", *columns)
                ],
            )
        )
        totals = np.array(sorted(cluster_sums.collect()), dtype=float)
        improving_runs = {}
        for run_id, centroids in active_runs.items():
            clusters = totals[totals[:, 0] == run_id]
            if len(clusters) == len(centroids):
                sizes = clusters[:, [2]]
                cost = clusters[:, 3].sum()
                results[run_id], means = (cost, centroids), clusters[:, 4:] / sizes
                if (sizes * (means - centroids) ** 2).sum() > cost / 1000 + 1e-18:
                    improving_runs[run_id] = means
        if not (active_runs := improving_runs):
            break
    else:
        log.warning(
            "%d of the k-means starts were still improving after %d passes",
            len(active_runs),
            MAX_PASSES,
        )
    return results[min(sorted(results), key=lambda run_id: results[run_id][0])][1]


def _with_nearest_centroid(
    points: DataFrame, columns: Sequence[str], runs: CentroidsByRun
) -> DataFrame:
    """Return one row per point and run, with the ``nearest`` centroid's squared ``distance`` and ``cluster``."""
    run_records = [
        {"start": run_id, "centres": centroids.tolist()}
        for run_id, centroids in runs.items()
    ]
    candidates = []
    for cluster in range(len(run_records[0]["centres"])):
        diffs = [
            f"({column} - centres[{cluster}][{axis}])"
            for axis, column in enumerate(columns)
        ]
        candidates.append(
            f"struct({' + '.join(f'{d} * {d}' for d in diffs)} AS distance, {cluster} AS cluster)"
        )
    points_by_run = points.select("*", inline(constant(run_records, STARTS_TYPE)))
    return points_by_run.withColumn(
        "nearest", expr(f"array_min(array({', '.join(candidates)}))")
    )
