"""Compare the bootstrap and permutation test with exhaustive resampling of small samples."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pytest

from medalshift.functions.kernels import allocate_draws
from medalshift.operators.resampling import bootstrap_growth, permutation_test
from medalshift.queries import estimates
from medalshift.queries.common_sql import STUDY
from medalshift.session import configured
from tests.support import assert_rows, create_df, rows, run_sql

BLOC = "USSR/Ex-Soviet"
COHORT = ["China", "Japan", "Malaysia", "South Korea", "Taiwan"]
GAINS_SQL = f"""{STUDY}
SELECT region, sum(rate_post - 0.8 * rate_pre - 0.2 * rate_pivot) AS gain
FROM rates GROUP BY region, event HAVING gain IS NOT NULL"""


def create_gains_df(spark, gains: dict[str, list[float]]):
    return create_df(
        spark,
        "region string, gain double",
        [(region, gain) for region in gains for gain in gains[region]],
    )


@pytest.mark.parametrize("block_size", [1, 1000])
def test_bootstrap_matches_exhaustive_resampling(spark, block_size):
    gains = {
        "one": [0.3],
        "two": [-1.0, 2.0],
        "alike": [0.1] * 4,
        "six": [0.0, 0.0, -0.8, 0.25, 0.5, 3.0],
    }
    result = rows(
        bootstrap_growth(create_gains_df(spark, gains), block_size=block_size)
    )
    assert len(result) == len(gains)
    for region, event_count, growth, std_error, ci_low, ci_high in result:
        totals = np.array(
            [sum(resample) for resample in product(gains[region], repeat=event_count)]
        )
        bounds = np.quantile(totals, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf")
        assert (event_count, growth) == (
            len(gains[region]),
            pytest.approx(sum(gains[region])),
        )
        assert std_error == pytest.approx(totals.std(), rel=0.1, abs=1e-9)
        assert bounds[0] - 1e-9 <= ci_low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= ci_high <= bounds[3] + 1e-9


@pytest.mark.parametrize("block_size", [2, 1000])
def test_permutation_test_matches_exact_test(spark, block_size):
    gains = {
        BLOC: [1.0, 0.5, 0.0, 0.9],
        "Japan": [0.0, -0.2],
        "Norway": [0.0, 0.0, 0.1, -0.4, 0.5, -1.0, 0.3, 0.7],
    }
    result = {
        row[0]: row[1:]
        for row in rows(
            permutation_test(create_gains_df(spark, gains), block_size=block_size)
        )
    }
    for hypothesis, group in (("bloc", gains[BLOC]), ("cohort", gains["Japan"])):
        pooled, size = group + gains["Norway"], len(group)
        mean_diffs = np.array(
            [
                sum(sample) / size - (sum(pooled) - sum(sample)) / 8
                for sample in combinations(pooled, size)
            ]
        )
        assert result[hypothesis][:3] == pytest.approx((size, 8, mean_diffs[0]))
        assert result[hypothesis][3] == pytest.approx(
            (abs(mean_diffs) >= abs(mean_diffs[0]) - 1e-9).mean(), abs=0.03
        )


def test_permutation_test_returns_nulls_when_either_group_is_empty(spark):
    assert_rows(
        permutation_test(create_gains_df(spark, {BLOC: [0.5, 0.5], "Norway": [0.5]})),
        [("bloc", 2, 1, 0.0, 1.0), ("cohort", 0, 1, None, None)],
    )
    assert_rows(
        permutation_test(create_gains_df(spark, {BLOC: [0.5]})),
        [("bloc", 1, 0, None, None), ("cohort", 0, 0, None, None)],
    )


@pytest.mark.parametrize("scale", [10, 10**10])
@pytest.mark.parametrize("replace", [True, False])
def test_allocated_draws_have_expected_total_mean_and_variance(scale, replace):
    sizes = np.array([3, 1, 6]) * scale
    draws = np.full(20_000, 4 * scale)
    counts = np.array(list(allocate_draws(-5, draws, sizes, replace)))
    probs = sizes / sizes.sum()
    finite_population_correction = 1 if replace else 6 * scale / (10 * scale - 1)
    assert (counts.sum(axis=0) == draws).all()
    assert counts.mean(axis=1) == pytest.approx(4 * scale * probs, rel=0.01)
    assert counts.var(axis=1) == pytest.approx(
        4 * scale * probs * (1 - probs) * finite_population_correction, rel=0.05
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_growth_confidence_matches_analytical_standard_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    gains = run_sql(GAINS_SQL, data_dir).to_pandas().groupby("region").gain
    result = (
        estimates.growth_confidence(spark, data_dir)
        .toPandas()
        .set_index("region")
        .sort_index()
    )
    assert result.events.to_dict() == gains.size().to_dict()
    assert np.allclose(result.growth, gains.sum(), rtol=0, atol=1e-9)
    assert np.allclose(
        result.std_error,
        np.sqrt(gains.var(ddof=0) * gains.size()),
        rtol=0.15,
        atol=1e-9,
    )


def test_significance_matches_numpy_permutation_test(spark, medium_dir):
    gains = run_sql(GAINS_SQL, medium_dir).to_pandas()
    control = gains.gain[~gains.region.isin([BLOC, *COHORT])]
    for hypothesis, *actual, p_value in rows(
        estimates.hypothesis_significance(spark, medium_dir)
    ):
        group = gains.gain[
            gains.region.isin([BLOC] if hypothesis == "bloc" else COHORT)
        ]
        permuted = np.random.default_rng(0).permuted(
            np.tile([*group, *control], (10_000, 1)), axis=1
        )
        mean_diffs = permuted[:, : len(group)].mean(axis=1) - permuted[
            :, len(group) :
        ].mean(axis=1)
        observed_diff = group.mean() - control.mean()
        assert actual == pytest.approx([len(group), len(control), observed_diff])
        assert p_value == pytest.approx(
            (abs(mean_diffs) >= abs(observed_diff) - 1e-9).mean(), abs=0.03
        )


@pytest.mark.parametrize(
    "query", [estimates.growth_confidence, estimates.hypothesis_significance]
)
def test_results_are_deterministic_across_partition_counts(spark, awkward_dir, query):
    expected = sorted(rows(query(spark, awkward_dir)))
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"},
    ):
        assert sorted(rows(query(spark, awkward_dir))) == expected
