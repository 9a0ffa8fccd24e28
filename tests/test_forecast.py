"""Tests for the medal forecast on a held-out edition."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from medalshift.operators.forecast import predict_medal_probabilities
from medalshift.queries import estimates
from medalshift.queries.common import read_fact
from medalshift.queries.common_sql import STUDY
from tests.support import assert_rows, create_fact_df, rows, run_sql

ENTRY_COUNTS_SQL = f"""{STUDY}
SELECT region, event, count(*) AS entry_rows, max(medals) AS won, year
FROM scored WHERE region IS NOT NULL AND event IS NOT NULL GROUP BY ALL"""


def test_forecast_beats_historical_win_rate_by_entry_count(spark, medium_dir):
    entry_counts = run_sql(ENTRY_COUNTS_SQL, medium_dir).to_pandas()
    history = entry_counts[entry_counts.year < 2002]
    held_out = entry_counts[entry_counts.year == 2002].drop(columns="year")
    result_df = estimates.medal_forecast(spark, medium_dir)
    assert_rows(result_df.drop("chance"), held_out.itertuples(index=False))

    forecast = result_df.toPandas()
    baseline = forecast.entry_rows.map(history.groupby("entry_rows").won.mean()).fillna(
        history.won.mean()
    )
    assert forecast.chance.between(0, 1).all()
    assert ((forecast.chance - forecast.won) ** 2).mean() < 0.95 * (
        (baseline - forecast.won) ** 2
    ).mean()


def test_no_target_leakage_from_forecast_year_or_later(spark, awkward_dir):
    fact_df = read_fact(spark, awkward_dir)
    flipped_df = fact_df.withColumns(
        {
            "gold": expr("IF(year >= 1998, 1 - gold - silver - bronze, gold)"),
            **{
                medal: expr(f"IF(year >= 1998, 0, {medal})")
                for medal in ("silver", "bronze")
            },
        }
    )
    before, after = (
        sorted(rows(predict_medal_probabilities(df, 1998).drop("won")))
        for df in (fact_df, flipped_df)
    )
    assert len({row[-1] for row in before}) > 10
    assert after == before


@pytest.mark.parametrize(
    ("places", "chance"), [([], None), ([9, 9], 0.0), ([1, 9, 9, 9], 0.25)]
)
def test_handles_sparse_or_empty_history(spark, places, chance):
    history = [(f"R{i}", 1998, "Sprint", place) for i, place in enumerate(places)]
    fact_df = create_fact_df(
        spark,
        [
            *history,
            ("New", 2002, "Mile", 1),
            ("New", 2002, "Mile", 7),
            (None, 2002, "Mile", 2),
        ],
    )
    assert_rows(
        predict_medal_probabilities(fact_df, 2002), [("New", "Mile", 2, 1, chance)]
    )


def test_handles_constant_features_and_perfect_separation(spark):
    results = [
        (region, year, f"Event {i}", place)
        for region, place in (("Always", 1), ("Never", 9))
        for year in (1992, 1994, 1998, 2002)
        for i in range(40)
    ]
    for forecast in predict_medal_probabilities(
        create_fact_df(spark, results), 2002
    ).collect():
        assert forecast.chance == pytest.approx(forecast.won, abs=0.1)


def test_probabilities_are_stable_with_one_extra_historical_win(spark):
    def predict_probabilities(num_wins: int) -> list[float]:
        year_events = [
            (1994 + i % 2 * 4, f"Event {i // 2}") for i in range(num_wins)
        ] + [(2002, "Event 0")]
        results = [
            (region, *year_event, place)
            for region, place in (("Always", 1), ("Never", 9))
            for year_event in year_events
        ]
        return [
            row.chance
            for row in predict_medal_probabilities(create_fact_df(spark, results), 2002)
            .orderBy("region")
            .collect()
        ]

    before = predict_probabilities(69)
    after = predict_probabilities(70)
    assert (
        before == pytest.approx(after, abs=0.01) and before[0] > 0.8 > 0.2 > before[1]
    )
