"""Correlation and regression on data with known solutions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from medalshift.operators.regression import (
    correlate,
    fit_baseline_weights,
    fit_least_squares,
    fit_poisson,
)
from medalshift.queries import panel_sql, statistics
from tests.support import assert_rows, create_df, rows, run_sql

POINTS_SCHEMA = "x double, y double"
RATES_SCHEMA = "sport string, rate_pre double, rate_pivot double, rate_post double"


@pytest.mark.parametrize(
    ("points", "line", "correlation"),
    [
        ([(0.0, 1.0), (1.0, 3.0), (5.0, 11.0), (9.0, None)], (3, 2.0, 1.0, 1.0), 1.0),
        (
            [(float(x), math.log(7)) for x in range(50)],
            (50, 0.0, math.log(7), 1.0),
            None,
        ),
        (
            [(math.log(7), float(y)) for y in range(50)] + [(3.0, None)],
            (50, None, None, None),
            None,
        ),
        ([(1.0, 2.0)], (1, None, None, None), None),
    ],
    ids=["a line", "constant y", "constant x", "one point"],
)
def test_least_squares_fit_and_correlation(spark, points, line, correlation):
    points_df = create_df(spark, POINTS_SCHEMA, points).repartition(7)
    assert_rows(fit_least_squares(points_df, "y", "x"), [line])
    assert_rows(correlate(points_df, [("x", "y")]), [(correlation,)])


def test_baseline_weights_are_fitted_clamped_or_defaulted(spark):
    data = [
        ("mixed", 1.0, 0.0, 0.3),
        ("mixed", 0.0, 1.0, 0.7),
        ("beyond", 1.0, 0.0, 2.0),
        (None, 0.5, 0.5, 1.0),
    ]
    expected = [
        ("mixed", 2, 0.3, 0.0, 0.25),
        ("beyond", 1, 1.0, 1.0, 1.44),
        (None, 1, 0.8, 0.25, 0.25),
    ]
    assert_rows(
        fit_baseline_weights(
            create_df(spark, RATES_SCHEMA, [*data, ("gap", None, 1.0, 1.0)])
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 3), (2, 12), (4, 48), (0, 5)], (3, math.log(3), 2.0)),
        ([(1, 2), (5, 2), (9, 2)], (3, math.log(2), 0.0)),
        ([(1, 0), (2, 3), (4, 0)], (3, 0.0, 0.0)),
        ([(1, 0), (2, 0)], (2, None, None)),
        ([(3, 1), (3, 2)], (2, None, None)),
        ([(1, 0), (2, 0), (3, 4)], (3, None, None)),
        ([(1, 4), (2, 0)], (2, None, None)),
    ],
    ids=[
        "power law",
        "flat",
        "medals in the middle",
        "no medals",
        "one size",
        "only largest",
        "only smallest",
    ],
)
def test_poisson_fit(spark, points, expected):
    assert_rows(
        fit_poisson(create_df(spark, "entries bigint, medals bigint", points)),
        [expected],
        tolerance=1e-6,
    )


def assert_at_likelihood_maximum(
    fit_df, entries: np.ndarray, medals: np.ndarray
) -> None:
    (count, intercept, slope), x = rows(fit_df)[0], np.log(entries)
    predicted = np.exp(intercept + slope * x)
    assert count == len(entries)
    assert (predicted.sum(), predicted @ x) == pytest.approx(
        (medals.sum(), medals @ x), rel=1e-6
    )


def test_poisson_fit_on_period_totals(spark, medium_dir):
    totals = (
        run_sql(panel_sql.PERIOD_TOTALS, medium_dir).to_pandas().query("entries > 0")
    )
    fit_df = statistics.poisson_medal_fit(spark, medium_dir)
    assert_at_likelihood_maximum(
        fit_df, totals.entries.to_numpy(), totals.medals.to_numpy()
    )


@pytest.mark.parametrize("medals", [0, 10**12])
def test_poisson_fit_with_extreme_outlier(spark, medals):
    points = [(size, size // 4) for size in range(1, 40)] + [(10**12, medals)]
    fit_df = fit_poisson(create_df(spark, "entries bigint, medals bigint", points))
    assert_at_likelihood_maximum(fit_df, *np.array(points, dtype=float).T)
