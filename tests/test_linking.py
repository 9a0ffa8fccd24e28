"""Connected components, committee lineage and event linking. All event names are synthetic."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from medalshift.operators.graph import connected_components
from medalshift.operators.lineage import committee_components
from medalshift.operators.renames import build_event_links
from medalshift.queries import growth, linking
from medalshift.session import configured
from tests import datasets
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_entries_df,
    make_entry,
    create_df,
)

YEARS = (1972, 1976, 1980, 1984, 1988, 1992)


def make_event_entries(event: str, years, athlete_ids=(None, None)) -> list[tuple]:
    return [
        make_entry(athlete_id, year=year, event=event, sport="Ice Racing")
        for year in years
        for athlete_id in athlete_ids
    ]


def test_connected_components_resolves_long_chains_split_across_tasks(spark):
    nodes = Random(3).sample(range(1000), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (5000, 5000),
        (nodes[0], None),
    ]
    small_batch_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with configured(spark, small_batch_conf):
        components = connected_components(
            create_df(spark, "a int, b int", edges), edges_per_task=20
        )
    assert_rows(
        components,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_noc_codes_are_linked_by_shared_non_null_athlete_ids(spark):
    nocs_by_athlete = {
        1: ["b", "Z"],
        2: ["b", "É", "b "],
        None: ["b", "M", "N"],
        3: ["N", None],
        4: [None],
    }
    entries = create_entries_df(
        spark,
        [
            make_entry(athlete_id, noc)
            for athlete_id in nocs_by_athlete
            for noc in nocs_by_athlete[athlete_id]
        ],
    )
    component_rows = [(noc, "Z", 4) for noc in ("Z", "b", "b ", "É")]
    assert_rows(
        committee_components(entries), [*component_rows, ("M", "M", 1), ("N", "N", 1)]
    )


@pytest.fixture(scope="module")
def links(spark) -> dict[str, tuple]:
    entry_rows = [
        *make_event_entries("Ice Racing Men's 1,500 metres", YEARS, range(20)),
        *make_event_entries("ice racing mens 1500 m ", [1980]),
        *make_event_entries("Ice Racing Men's 15.00 metres", [1976, 1980, 1984]),
        *make_event_entries("Ice Racing Women's 3 x 5 kilometres Relay", [1972]),
        *make_event_entries("Ice Racing Women's 4 x 5 kilometres Relay", [1976, 1980]),
        *make_event_entries("Ice Racing Women's 4 x 6 kilometres Relay", [1984]),
        *make_event_entries(
            "Ice Racing Women's 4 x 7.5 kilometres Relay", [1988, 1992]
        ),
        *make_event_entries("ICE RACING WOMEN'S 3 X 5 KM RELAY", [1972], [None]),
        *make_event_entries(
            "Ice Racing Mixed Lakeside Dash", [1972, 1976], range(100, 130)
        ),
        *make_event_entries("Ice Racing Mixed Lakeside Dash", [1992], [None]),
        *make_event_entries(
            "Ice Racing Mixed Lakeside Knockout", YEARS[2:], range(128, 140)
        ),
        *make_event_entries("Ice Racing Open Slalome", YEARS[:3]),
        *make_event_entries("Ice Racing Open Slalom", YEARS[3:]),
        *make_event_entries("Ice Racing Junior Chase", YEARS[:4], [200, 201]),
        *make_event_entries("Ice Racing Junior Pursuit", YEARS[4:], [201, 202]),
        *make_event_entries("Ice Racing Senior Chase", YEARS[:4]),
        *make_event_entries("Ice Racing Senior Pursuit", YEARS[4:]),
        *make_event_entries("Ice Racing Men's Hill Climb", YEARS[:5]),
        *make_event_entries("Ice Racing Women's Hill Climb", YEARS[5:]),
        *make_event_entries("Ice Racing Pairs 10 kilometres", YEARS[:4]),
        *make_event_entries("Ice Racing Pairs 20 kilometres", YEARS[3:]),
        *make_event_entries("Ice Racing Youth 100 metres", YEARS[:2]),
        *make_event_entries("Ice Racing Youth 200 metres", YEARS[:2]),
        *make_event_entries("Ice Racing Youth 150 metres", YEARS[2:]),
        *make_event_entries(None, YEARS),
    ]
    link_rows = build_event_links(create_entries_df(spark, entry_rows)).collect()
    assert len({row.event for row in link_rows}) == len(link_rows)
    return {
        event: (name.removeprefix("Ice Racing "), link_type, shared_athletes)
        for event, name, link_type, shared_athletes, *_ in link_rows
    }


def test_case_punctuation_units_and_typos_are_classified_as_respelled(links):
    assert links["ice racing mens 1500 m "] == ("Men's 1,500 metres", "respelled", None)
    assert links["Ice Racing Open Slalome"] == ("Open Slalom", "respelled", 0)


def test_chained_distance_changes_resolve_to_latest_name(links):
    latest_name = "Women's 4 x 7.5 kilometres Relay"
    for distance in ("3 x 5", "4 x 5", "4 x 6"):
        assert links[f"Ice Racing Women's {distance} kilometres Relay"] == (
            latest_name,
            "new_distance",
            0,
        )
    assert links["ICE RACING WOMEN'S 3 X 5 KM RELAY"] == (
        latest_name,
        "respelled",
        None,
    )


def test_rename_is_detected_despite_outlier_record(links):
    assert links["Ice Racing Mixed Lakeside Dash"] == (
        "Mixed Lakeside Knockout",
        "renamed",
        2,
    )


def test_linking_dissimilar_names_requires_shared_athletes(links):
    assert links["Ice Racing Junior Chase"] == ("Junior Pursuit", "renamed", 1)
    assert "Ice Racing Senior Chase" not in links


def test_different_categories_overlapping_events_and_ambiguous_successors_are_not_linked(
    links,
):
    assert len(links) == 8


def test_events_replaced_at_pivot_year_are_linked_to_successors(spark, medium_dir):
    # In this dataset, an event and its successor share their first four words (sport, category and name).
    expected_sql = """
        WITH spans AS (
            SELECT event, string_split(event, ' ')[:4] AS stem, min(games[:4]) AS began, max(games[:4]) AS ended
            FROM entries GROUP BY event HAVING count(*) > 20
        )
        SELECT old.event, new.event AS canonical_event
        FROM spans AS old LEFT JOIN spans AS new ON new.stem = old.stem AND new.began = '1988'
        WHERE old.ended = '1984'"""
    successor_links = linking.match_renamed_events(spark, medium_dir).filter(
        "link <> 'respelled'"
    )
    assert_matches_sql(
        successor_links.select("event", "canonical_event"), expected_sql, medium_dir
    )


def test_links_all_known_renames_without_false_positives(spark):
    names = [f"{first}{second}dal" for first in "BKMST" for second in "aeiou"]
    expected_links = [
        (f"Ice Racing Open {name} Dash", f"Ice Racing Open {name} Knockout")
        for name in names
    ]
    renamed_rows = [
        row
        for old, new in expected_links
        for row in make_event_entries(old, YEARS[:3])
        + make_event_entries(new, YEARS[3:])
    ]
    non_matching_rows = [
        *make_event_entries("Ice Racing Men's Team Jump", YEARS[:3], [1, 2]),
        *make_event_entries("Ice Racing Men's Team Sprint", YEARS[3:], [3, 4]),
        *make_event_entries("Ice Racing Youth Dash Uphill", YEARS[:2]),
        *make_event_entries("Ice Racing Youth Dash Backwards", YEARS[2:]),
        *make_event_entries("Ice Racing Women's 5 km", YEARS[:3], range(100, 140)),
        *make_event_entries("Ice Racing Women's 5 km", YEARS[3:], [100]),
        *make_event_entries("Ice Racing Women's 30 km", YEARS[3:], range(100, 140)),
        *make_event_entries("Ice Racing Open कल", YEARS),
        *make_event_entries("Ice Racing Open काल", YEARS),
    ]
    assert_rows(
        build_event_links(
            create_entries_df(spark, renamed_rows + non_matching_rows)
        ).select("event", "canonical_event"),
        expected_links,
    )


def test_linked_event_is_retained_in_panel(spark, tmp_path):
    entries = [
        make_entry(1, year=1984, event="Skating Men's 500 metres"),
        make_entry(1, year=1988, event="Skating Men's 600 metres", medal="Gold"),
        make_entry(2, year=1988, event="skating men's 600 metres"),
        make_entry(1, year=1992, event="Skating Men's 600 metres", medal="Gold"),
    ]
    data_dir = datasets.write_tables(
        tmp_path, {"entries": entries, "regions": [("NOR", "Norway")]}
    )
    assert_rows(growth.medal_growth_region(spark, data_dir), [])
    assert_rows(
        linking.linked_medal_growth(spark, data_dir), [("Norway", 0.5, 1.0, 0.9)]
    )
