"""Tests for incremental study maintenance with out-of-order, repeated and interrupted runs."""

from __future__ import annotations

import pytest

from medalshift import CurrentStudy
from medalshift.operators import relational
from medalshift.queries.common import unpack_entry_files, unpack_region_files
from medalshift.queries.maintenance_sql import STUDY_UPKEEP
from medalshift.sources.csv_files import REGION_LAYOUT, read_csv
from medalshift.sources.inputs import SCHEMAS, read_table
from medalshift.sources.journal import Journal
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    create_df,
    generate_entries_df,
    measured,
    reopened,
    rows,
    stop,
)


def test_out_of_order_interrupted_and_repeated_runs_match_full_rebuild(
    spark, warehouse, awkward_dir, monkeypatch
):
    input_dfs = [
        read_table(spark, awkward_dir, name)
        for name in ("entries", "regions", "team_sizes")
    ]
    updates_df = read_table(spark, awkward_dir, "entry_updates")
    entry_files = unpack_entry_files(spark, awkward_dir)
    study = CurrentStudy.create(warehouse, *input_dfs)
    study.replace_lookup(
        read_csv(spark, unpack_region_files(spark, awkward_dir), REGION_LAYOUT)
    )
    rows_before_failure = rows(study.fact())

    with monkeypatch.context() as patch:
        patch.setattr(Journal, "add", stop)
        with pytest.raises(Stopped):
            study.add_files(entry_files)
        with pytest.raises(Stopped):
            CurrentStudy(warehouse).correct(updates_df.filter("update_id % 2 = 1"))
    study = CurrentStudy(reopened(warehouse))
    assert_rows(study.fact(), rows_before_failure)

    study.add_files(entry_files, files_per_load=2)
    study.correct(updates_df.filter("update_id % 2 = 0"))
    study = CurrentStudy.create(reopened(warehouse), *input_dfs)
    study.add_files(entry_files)

    region_counts_df = (
        study.fact().groupBy("region").count().withColumnRenamed("count", "row_count")
    )
    assert_matches_sql(
        region_counts_df, f"SELECT region, row_count FROM ({STUDY_UPKEEP})", awkward_dir
    )
    growth_sql = f"SELECT region, medal_growth FROM ({STUDY_UPKEEP}) WHERE medal_growth IS NOT NULL"
    assert_matches_sql(
        study.medal_growth().select("region", "medal_growth").dropna(),
        growth_sql,
        awkward_dir,
    )


def test_opening_missing_study_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="no study"):
        CurrentStudy(warehouse)


def test_large_study_is_created_and_recomputed_without_shuffling_entries(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(relational, "GATHER_LIMIT_BYTES", 0, raising=False)
    regions_df = create_df(spark, SCHEMAS["regions"], [("NOR", "Norway")])
    team_sizes_df = create_df(spark, SCHEMAS["team_sizes"], [])
    with measured(spark) as metrics:
        study = CurrentStudy.create(
            warehouse, generate_entries_df(spark, 9_000), regions_df, team_sizes_df
        )
        study.replace_lookup(regions_df.replace("Norway", "Norge"))
    assert metrics["shuffled"] < 100
    assert_rows(study.fact().groupBy("region").count(), [("Norge", 9_000)])
