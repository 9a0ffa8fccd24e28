"""Validate reports on 20 synthetic entries against results calculated by hand, independently of Spark and SQL."""

from __future__ import annotations

from dataclasses import replace

import pytest

from medalshift import Study, StudyConfig, Weights
from medalshift.config import MedalLabels
from medalshift.operators import regression, teams
from tests.support import assert_rows, create_entries_df, make_entry, create_df, rows

BLOC = "USSR/Ex-Soviet"

ENTRIES = [
    make_entry(1, "URS", 1972, "Hockey M", "Gold", sport="Hockey"),
    make_entry(2, "URS", 1972, "Hockey M", "Gold", sport="Hockey"),
    make_entry(1, "URS", 1976, "Hockey M", sport="Hockey"),
    make_entry(2, "URS", 1976, "Hockey M", sport="Hockey"),
    make_entry(3, "URS", 1988, "Hockey M", "Gold", sport="Hockey"),
    make_entry(4, "UKR", 2002, "Hockey M", sport="Hockey"),
    make_entry(5, "JPN", 1972),
    make_entry(6, "JPN", 1988, medal=None),
    make_entry(7, "JPN", 1998, medal="Gold"),
    make_entry(7, "JPN", 2002),
    make_entry(7, "JPN", 2002, "Mile", "Bronze"),
    make_entry(8, "NOR", 1984, "Relay", "Silver", sport="Skiing"),
    make_entry(8, "NOR", 1988, "Relay", sport="Skiing"),
    make_entry(9, "NOR", 1994, "Relay", "Bronze", sport="Skiing"),
    make_entry(10, "CHN", 2002, medal="Gold"),
    make_entry(11, "ZZZ", 1972, medal="Silver"),
    make_entry(12, "UNK", 1988),
    make_entry(13, "UNK", 2002, medal="Gold"),
    make_entry(14, "NOR", 1988, "Sculls", "Gold", sport="Rowing", games="1988 Summer"),
    make_entry(15, "NOR", 1968, "Relay", "Gold", sport="Skiing"),
]
REGIONS = {
    "URS": "Russia",
    "UKR": "Ukraine",
    "JPN": "Japan",
    "NOR": "Norway",
    "CHN": "China",
    "UNK": None,
}
TEAM_SIZES = [("Hockey M", 22.0), ("Hockey M", 21.0), ("Relay", 3.5)]


@pytest.fixture(scope="module")
def inputs(spark):
    regions_df = create_df(spark, "noc string, region string", REGIONS.items())
    return (
        create_entries_df(spark, ENTRIES),
        regions_df,
        create_df(spark, "event string, team_size double", TEAM_SIZES),
    )


@pytest.fixture(scope="module")
def study(inputs):
    return Study.from_entries(*inputs)


def test_excludes_summer_and_early_editions(study):
    assert study.fact.count() == 18


def test_leaderboard_counts_every_team_member_and_keeps_null_region(study):
    assert_rows(
        study.medal_leaderboard(),
        [(BLOC, 3), ("Japan", 2), ("Norway", 2), (None, 2), ("China", 1)],
    )


@pytest.mark.parametrize(
    ("k", "regions"), [(2, {BLOC, "Japan"}), (4, {BLOC, "Japan", "Norway"})]
)
def test_top_regions_breaks_ties_by_name_and_counts_null_region_toward_limit(
    study, k, regions
):
    top_regions_df = replace(
        study, config=StudyConfig(top_regions=k)
    ).top_regions_by_year()
    assert {row.region for row in top_regions_df.collect()} == regions


def test_athlete_snapshots(study):
    expected = [
        ("China", 0, 0, 1, 1.0),
        ("Japan", 1, 1, 1, 0.5),
        (None, 1, 1, 1, 0.5),
        (BLOC, 2, 1, 1, 1 / 3),
        ("Norway", 0, 1, 0, 0.0),
    ]
    assert_rows(study.athlete_snapshot_change(), expected)


def test_gold_by_sport(study):
    expected = [
        ("Hockey", BLOC, 2, 1, 0),
        ("Skating", "China", 0, 0, 1),
        ("Skating", None, 0, 0, 1),
    ]
    assert_rows(study.gold_by_sport(), expected)


def test_event_with_tied_gold_is_classified_as_team_event_unless_excluded(study):
    assert_rows(study.team_events(), [("Hockey M",), ("Sprint",)])
    assert_rows(
        replace(study, config=StudyConfig(not_team_events=("Sprint",))).team_events(),
        [("Hockey M",)],
    )


def test_team_sizes_are_truncated_and_default_to_one(study):
    expected = [
        ("Hockey M", 22),
        ("Hockey M", 21),
        ("Relay", 3),
        ("Sprint", 1),
        ("Mile", 1),
    ]
    assert_rows(teams.event_team_sizes(study.fact, study.team_sizes), expected)


def test_log_medals_is_null_for_groups_without_medals(study):
    log_medals = [
        row.log_medals for row in regression.log_points(study.period_totals).collect()
    ]
    assert (len(log_medals), log_medals.count(None)) == (14, 5)


def test_balanced_panel_excludes_groups_with_missing_periods_and_null_region(study):
    expected = [
        (BLOC, "Hockey", "Hockey M", 2, 4, 1, 1, 0, 1),
        ("Japan", "Skating", "Sprint", 0, 1, 0, 1, 1, 2),
        ("Norway", "Skiing", "Relay", 1, 1, 0, 1, 1, 1),
    ]
    assert_rows(study.balanced_panel, expected)


def test_event_with_two_team_sizes_is_double_counted_unless_largest_size_only(study):
    non_bloc_rows = [("Japan", 0.0, 0.5, 0.5), ("Norway", 1.0, 1.0, 0.2)]
    assert_rows(study.medal_growth(), [*non_bloc_rows, (BLOC, 3.0, 0.0, -1.2)])
    largest_size_study = replace(study, config=StudyConfig(largest_size_only=True))
    assert_rows(
        largest_size_study.medal_growth(), [*non_bloc_rows, (BLOC, 1.5, 0.0, -0.6)]
    )


def test_relative_growth(study):
    assert_rows(study.bloc_relative_growth(), [(BLOC, -2.0)])
    assert_rows(study.cohort_relative_growth(), [("Japan", 4999.0)])


def test_participation_growth(study):
    assert_rows(
        study.entry_growth_index(), [("Japan", 1.0), ("Norway", 0.5), (BLOC, 5 / 11)]
    )
    assert_rows(
        study.entry_shift(),
        [(BLOC, 10, 2, 2, -2.4), ("Norway", 2, 1, 1, 0.0), ("Japan", 2, 1, 2, 0.5)],
    )


def test_deviation_ratio_is_null_when_deviations_sum_to_zero(study):
    assert rows(study.deviation_ratio())[0][2:] == (0.0, 0.0, None)


def test_bloc_and_cohort_summary_reports(study):
    assert_rows(study.bloc_medals_before_after(), [(BLOC, "Hockey", 6, 0)])
    assert_rows(study.bloc_pooled_rates(), [(BLOC, "Hockey", 0.5, 1.0, 0.0)])
    assert_rows(study.cohort_period_totals(), [(0, 1, 0, 1, 1, 2)])


def test_team_adjusted_medals(study):
    expected = [
        ("Japan", 2.0),
        (None, 2.0),
        ("China", 1.0),
        ("Norway", 2 / 3),
        (BLOC, 3 / 22),
    ]
    assert_rows(teams.team_adjusted_medals(study.fact, study.team_sizes), expected)


def test_medal_labels_bloc_and_weights_are_configurable(inputs):
    config = StudyConfig(
        medal_labels=MedalLabels(gold="Bronze", silver="Silver", bronze="Tin"),
        bloc_members=("Norway", "Japan"),
        bloc_label="O'Pair",
        weights=Weights(0.5, 0.5),
    )
    assert_rows(
        Study.from_entries(*inputs, config).medal_growth(), [("O'Pair", 1.0, 1.0, 0.5)]
    )


def test_event_with_multiple_sports_yields_cartesian_product_across_periods(
    spark, inputs
):
    sports_by_year = {1984: ["A", "B"], 1988: [None], 1992: ["A", "C", "D"]}
    entries = [
        make_entry(1, year=year, sport=sport)
        for year, sports in sports_by_year.items()
        for sport in sports
    ]
    panel_df = Study.from_entries(
        create_entries_df(spark, entries), inputs[1]
    ).balanced_panel
    assert_rows(panel_df, [("Norway", None, "Sprint", 0, 1, 0, 1, 0, 1)] * 6)


def test_period_without_athlete_ids_is_retained_with_null_rate(spark, inputs):
    entries = [
        make_entry(None, year=1984, medal="Gold"),
        make_entry(1, year=1988),
        make_entry(1, year=1992, medal="Gold"),
    ]
    study = Study.from_entries(create_entries_df(spark, entries), inputs[1])
    assert_rows(study.medal_rates, [("Norway", "Skating", "Sprint", None, 0.0, 1.0)])
    assert_rows(study.medal_growth(), [("Norway", None, 1.0, None)])


def test_uses_built_in_team_sizes_by_default(spark, inputs):
    entries = [
        make_entry(1, year=year, event="Ice Hockey Men's Ice Hockey")
        for year in (1984, 1988, 1992)
    ]
    sized_panel_df = Study.from_entries(
        create_entries_df(spark, entries), inputs[1]
    ).sized_panel
    assert_rows(sized_panel_df.select("team_size"), [(21,), (22,)])
