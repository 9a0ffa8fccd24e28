"""Compare sketch estimates with exact counts and ranks."""

from __future__ import annotations

import pytest

from medalshift.operators.sketches import (
    athlete_sketches,
    estimate_period_athletes,
    rate_quantiles,
)
from medalshift.queries import descriptive_sql, estimates, panel_sql
from medalshift.queries.common_sql import STUDY, period
from tests.support import rows, run_sql

PERIOD_ATHLETES_SQL = f"""{STUDY}
SELECT region, sport, period, count(DISTINCT athlete_id)
FROM (SELECT *, unnest([{period()}, 'all']) AS period FROM fact WHERE athlete_id IS NOT NULL AND year IS NOT NULL)
GROUP BY ALL"""


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that the keys match and each estimate (last column) is off by at most 2 plus 5% of the exact count."""
    actual, expected = (
        {row[:-1]: row[-1] for row in result} for result in (estimated, exact)
    )
    assert len(estimated) == len(exact) and actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= 2 + 0.05 * count for key, count in expected.items()
    )


def assert_quantiles(result, totals) -> None:
    totals_with_rates = (
        totals.query("entries > 0")
        .eval("rate = medals / entries")
        .fillna({"sport": "none"})
    )
    rates_by_group = dict(list(totals_with_rates.groupby(["period", "sport"]).rate))
    assert result.count() == len(rates_by_group)
    for period_name, sport, count, *quantiles in rows(result):
        rates = rates_by_group[period_name, "none" if sport is None else sport]
        assert count == len(rates)
        for probability, value in zip((0.5, 0.75, 0.9, 0.99), quantiles, strict=True):
            assert (rates == value).any()
            assert (
                (rates < value).mean() - 0.005
                <= probability
                <= (rates <= value).mean() + 0.005
            )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_athletes_per_region_and_year(spark, data_dir):
    exact = rows(run_sql(descriptive_sql.REGION_YEAR_TOTALS, data_dir))
    assert_close_counts(rows(estimates.approx_region_athletes(spark, data_dir)), exact)


def test_athletes_per_period(spark, data_dir):
    exact = rows(run_sql(PERIOD_ATHLETES_SQL, data_dir))
    assert_close_counts(rows(estimates.approx_period_athletes(spark, data_dir)), exact)


def test_sketches_have_bounded_size_and_deduplicate_athletes_across_years(spark):
    fact = spark.range(400_000).selectExpr(
        "'Norway' AS region",
        "'Skating' AS sport",
        "id % 300000 AS athlete_id",
        "IF(id < 200000, 1980, 1984) AS year",
    )
    sketches = athlete_sketches(fact)
    assert max(len(row.athletes) for row in sketches.collect()) < 17_000
    exact = [
        ("Norway", "Skating", period_name, 300_000) for period_name in ("pre", "all")
    ]
    assert_close_counts(rows(estimate_period_athletes(sketches)), exact)


def test_rate_quantiles(spark, data_dir):
    totals = run_sql(panel_sql.PERIOD_TOTALS, data_dir).to_pandas()
    assert_quantiles(estimates.approx_rate_quantiles(spark, data_dir), totals)


def test_rate_quantiles_for_group_exceeding_sketch_capacity(spark):
    totals = spark.range(300_000).selectExpr(
        "'pre' AS period",
        "'Skating' AS sport",
        "pmod(hash(id), 1000) AS medals",
        "id % 997 AS entries",
    )
    assert_quantiles(rate_quantiles(totals), totals.toPandas())
