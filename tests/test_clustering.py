"""Tests for k-means clustering, including comparison with the brute-force optimum."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from medalshift.operators import clustering
from medalshift.operators.clustering import k_means
from medalshift.queries import estimates
from medalshift.queries.common_sql import STUDY
from medalshift.session import configured
from tests.support import assert_matches_sql, create_df, rows

RATE_COLUMNS = ["rate_pre", "rate_pivot", "rate_post"]
TRAJECTORIES_SQL = f"""{STUDY}, pooled AS (
    SELECT region, event, period, sum(medals) / sum(entries) AS rate
    FROM totals WHERE region IS NOT NULL AND event IS NOT NULL GROUP BY ALL HAVING sum(entries) > 0
)
SELECT region, event, max(rate) FILTER (period = 'pre') AS rate_pre,
       max(rate) FILTER (period = 'pivot') AS rate_pivot, max(rate) FILTER (period = 'post') AS rate_post
FROM pooled GROUP BY ALL HAVING count(*) = 3"""


def run_clustering(spark, points, **options) -> tuple[np.ndarray, np.ndarray]:
    points_df = create_df(
        spark,
        ", ".join(f"{name} double" for name in RATE_COLUMNS),
        np.array(points, dtype=float).tolist(),
    )
    result = k_means(points_df, **options).toPandas()
    return result[RATE_COLUMNS].to_numpy(), result.cluster.to_numpy()


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("seed", range(3))
def test_inertia_is_near_optimal(spark, seed):
    points, labels = run_clustering(spark, np.random.default_rng(seed).random((8, 3)))
    min_inertia = min(
        compute_inertia(points, np.array([0, *other_labels]))
        for other_labels in product(range(4), repeat=7)
    )
    assert set(labels) == {0, 1, 2, 3}
    assert compute_inertia(points, labels) <= 1.1 * min_inertia


def test_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points, labels = run_clustering(
        spark, [(0, 0, 0)] * 5 + [(1 / 3, 0, 0)] * 3 + [(1 / 3, 0, 1e-12)]
    )
    assert set(labels) == {0, 1, 2}
    assert (
        len(
            {
                (*point, label)
                for point, label in zip(points.tolist(), labels, strict=True)
            }
        )
        == 3
    )


@pytest.mark.parametrize("scale", [1e-4, 1, 1e3])
def test_single_outlier_gets_its_own_cluster(spark, scale):
    random = np.random.default_rng(0)
    true_labels = np.append(random.integers(3, size=5000), 3)
    points = np.array([(0, 0, 0), (1, 0, 0), (0, 1, 1), (50, 0, 0)])[
        true_labels
    ] + random.normal(0, 0.1, (5001, 3))
    assert compute_inertia(
        *run_clustering(spark, points * scale)
    ) <= 1.01 * compute_inertia(points * scale, true_labels)


def test_logs_non_convergence_at_max_passes(spark, monkeypatch, caplog):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    run_clustering(spark, np.random.default_rng(0).random((50, 3)))
    assert "still improving" in caplog.text


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_trajectory_clusters_are_independent_of_partitioning(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result_df = estimates.trajectory_clusters(spark, data_dir)
    assert_matches_sql(result_df.drop("cluster"), TRAJECTORIES_SQL, data_dir)
    assert {row.cluster for row in result_df.collect()} == {0, 1, 2, 3}
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"},
    ):
        assert sorted(rows(estimates.trajectory_clusters(spark, data_dir))) == sorted(
            rows(result_df)
        )
