"""Validate Bradley-Terry ratings against brute-force pairwise comparisons."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from medalshift.operators import strength as strength_module
from medalshift.operators.strength import region_strength
from medalshift.queries import estimates, storage_sql
from tests.support import assert_rows, create_fact_df, rows, run_sql

RESULTS = [
    ("A", 1988, "Sprint", 1),
    ("A", 1988, "Sprint", 1),
    ("A", 1988, "Sprint", 9),
    ("B", 1988, "Sprint", 2),
    ("C", 1988, "Sprint", 2),
    ("Alone", 1992, "Sprint", 5),
    (None, 1988, "Sprint", 3),
    ("Undated", None, "Sprint", 1),
]


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_expected_wins_match_observed_wins_per_region(spark, request, data):
    data_dir = request.getfixturevalue(data)
    contests = defaultdict(dict)
    for row in run_sql(storage_sql.ENRICHED_FACT, data_dir).to_pylist():
        if None not in (row["region"], row["year"], row["event"]):
            best, result = contests[row["year"], row["event"]], (
                row["gold"],
                row["silver"],
                row["bronze"],
            )
            best[row["region"]] = max(best.get(row["region"], result), result)
    comparisons = [
        (a, b)
        for best in contests.values()
        for a, b in permutations(best, 2)
        if best[a] > best[b]
    ]
    wins = Counter(winner for winner, _ in comparisons)
    losses = Counter(loser for _, loser in comparisons)

    ratings = estimates.region_strength(spark, data_dir).toArrow()
    regions = {region for best in contests.values() for region in best}
    assert_rows(
        ratings.drop_columns("strength"),
        [(region, wins[region], losses[region]) for region in regions],
    )

    strengths = dict(rows(ratings.select(["region", "strength"])))
    expected_wins = {
        region: 2 * strength / (strength + 1) for region, strength in strengths.items()
    }
    for pair in comparisons:
        for region in pair:
            expected_wins[region] += strengths[region] / (
                strengths[pair[0]] + strengths[pair[1]]
            )
    assert expected_wins == pytest.approx(
        {region: wins[region] + 1 for region in regions}, abs=1e-7
    )


def test_ties_are_ignored_and_region_without_comparisons_has_unit_strength(spark):
    ratings = {
        row[0]: row[1:] for row in rows(region_strength(create_fact_df(spark, RESULTS)))
    }
    assert ratings.keys() == {"A", "B", "C", "Alone"}
    assert ratings["A"][:2] == (2, 0) and ratings["A"][2] > 1
    assert ratings["B"] == pytest.approx(ratings["C"])
    assert ratings["Alone"] == pytest.approx((0, 0, 1.0))


def test_fit_converges_within_30_passes(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(strength_module, "MAX_PASSES", 30)
    assert estimates.region_strength(spark, medium_dir).count() > 30


def test_fit_converges_on_long_chain_of_comparisons(spark):
    results = [
        (f"R{event % 8 + place}", 1988, f"Event {event}", place)
        for event in range(400)
        for place in (1, 2)
    ]
    ratings = (
        region_strength(create_fact_df(spark, results)).orderBy("strength").collect()
    )
    assert [row.region for row in ratings] == [f"R{rank}" for rank in range(9, 0, -1)]
    assert ratings[4].strength == pytest.approx(1)
