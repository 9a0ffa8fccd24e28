"""Compare each built-in query with its reference SQL on typical, edge-case and empty input."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from medalshift.queries.index import all_queries
from medalshift.session import configured
from tests.support import assert_matches_sql, rows, get_reference_sql

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if get_reference_sql(name)]

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "poisson_medal_fit": [(0, None, None)],
    "hypothesis_significance": [
        ("bloc", 0, 0, None, None),
        ("cohort", 0, 0, None, None),
    ],
}

# A leading minus means descending with nulls last; otherwise ascending with nulls first.
SORT_ORDERS = {
    "medal_leaderboard": ["-total_medals"],
    "top_regions_by_year": ["region", "year"],
    "athlete_snapshot_change": ["-change_ratio"],
    "gold_by_sport": ["sport", "-gold_2002"],
    "medal_growth_region": ["-medal_growth"],
    "medal_growth_sport": ["-medal_growth"],
    "bloc_relative_growth_sport": ["-medal_growth"],
    "cohort_relative_growth": ["-medal_growth"],
    "cohort_relative_growth_sport": ["-medal_growth"],
    "entry_growth_index": ["-entry_growth"],
    "bloc_medals_before_after": ["sport"],
    "entry_shift": ["entry_shift"],
    "athlete_growth": ["-growth_ratio"],
    "sport_standings": ["sport", "-medals"],
}


@pytest.fixture(scope="class", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="class")
def results(spark, request, data_dir) -> dict[str, Future]:
    """Return a future per selected query. Queries run concurrently because they mostly wait when the input is small."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


class TestAgainstSql:
    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_same_columns_and_rows(self, results, data_dir, name):
        assert_matches_sql(results[name].result(), get_reference_sql(name), data_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
def test_query_without_reference_sql_handles_empty_input(spark, empty_dir, name):
    assert sorted(
        rows(QUERIES[name](spark, empty_dir))
    ) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, [])


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_report_is_ordered(spark, awkward_dir, name):
    def get_sort_key(row) -> list:
        values = [
            (key.startswith("-"), row[key.lstrip("-")]) for key in SORT_ORDERS[name]
        ]
        return [
            (value is None, -(value or 0)) if descending else (value is not None, value)
            for descending, value in values
        ]

    sort_keys = [
        get_sort_key(row) for row in QUERIES[name](spark, awkward_dir).collect()
    ]
    assert len(sort_keys) > 2
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name",
    [
        "medal_growth_region",
        "stream_daily_updates",
        "merge_entry_updates",
        "reload_edition",
        "ols_by_year",
    ],
)
def test_result_does_not_depend_on_session_settings(spark, awkward_dir, name):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    with configured(spark, conf_overrides):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )


def test_preview_returns_ten_medal_rate_rows(spark, awkward_dir):
    preview = Counter(rows(QUERIES["limit_preview"](spark, awkward_dir)))
    assert preview.total() == 10
    assert preview <= Counter(rows(QUERIES["medal_rates"](spark, awkward_dir)))
