"""End-to-end tests for the study pipeline: CSV inputs, views, restarts and the CLI."""

from __future__ import annotations

import json

import pytest

from medalshift import StudyConfig, cli, reopen_study
from medalshift.operators import fact
from medalshift.plans import views
from medalshift.plans.deliveries import append_new_files
from medalshift.plans.full_run import run_study
from medalshift.sources.inputs import read_table
from tests import datasets
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    make_entry,
    get_reference_sql,
    stop,
)


@pytest.fixture
def inputs(spark, awkward_dir):
    return [
        read_table(spark, awkward_dir, name)
        for name in ("entries", "regions", "team_sizes")
    ]


@pytest.fixture
def sources(tmp_path) -> tuple[str, str]:
    datasets.write_entry_file(
        tmp_path / "inbox" / "first.csv", [make_entry(1, year=1992, medal="Gold")]
    )
    (tmp_path / "regions.csv").write_text("NOC,region\nNOR,Norway\n")
    return str(tmp_path / "inbox"), str(tmp_path / "regions.csv")


def test_reopen_rejects_incomplete_or_missing_study(
    spark, warehouse, sources, tmp_path, monkeypatch
):
    monkeypatch.setattr(views, "publish_views", stop)
    with pytest.raises(Stopped):
        run_study(warehouse, *sources)
    for location in (warehouse.root, str(tmp_path / "nowhere")):
        with pytest.raises(FileNotFoundError, match="no finished study"):
            reopen_study(spark, location)


def test_cli_runs_study_and_appends_only_new_files(spark, tmp_path, capsys):
    initial_entries = [
        make_entry(1, year=1984),
        make_entry(1, year=1988, medal="Gold"),
        make_entry(1, year=1992, medal="Gold"),
    ]
    datasets.write_entry_file(tmp_path / "inbox" / "first.csv", initial_entries)
    datasets.write_entry_file(
        tmp_path / "inbox" / "late.csv", [make_entry(2, year=1994)]
    )
    (tmp_path / "regions.csv").write_text("NOC,region,notes\nNOR,Norway,\n")
    (tmp_path / "sizes.csv").write_text("event,team_size\nSprint,2\nSprint,3.5\n")
    (tmp_path / "study.json").write_text(
        json.dumps({"weights": {"pre": 0.25, "pivot": 0.75}, "cohort": ["Norway"]})
    )
    common_args = [
        f"--regions={tmp_path}/regions.csv",
        f"--output={tmp_path}/out",
        "--database=from_command_line",
        "--infer-layout",
    ]

    study_args = [
        f"--team-sizes={tmp_path}/sizes.csv",
        f"--config={tmp_path}/study.json",
    ]
    cli.main(
        ["study", f"--entries={tmp_path}/inbox/first.csv", *study_args, *common_args]
    )
    cli.main(["append", f"--entries={tmp_path}/inbox", *common_args])

    assert "Appended 1 new files" in capsys.readouterr().out
    assert_rows(
        spark.table("from_command_line.report_medal_growth_region"),
        [("Norway", 2.0, 2.0, 0.5)],
    )
    assert spark.table("from_command_line.entry_medals").count() == 4
    cli.main(
        [
            "sql",
            f"--study={tmp_path}/out/from_command_line.db",
            "TABLE from_command_line.medal_leaderboard",
        ]
    )
    assert "Norway" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "medal_leaderboard" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "medal_leaderboard",
            f"--data-dir={awkward_dir}",
            f"--output={tmp_path}/result",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        get_reference_sql("medal_leaderboard"),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"editions": []},
        {"snapshot_years": [1988, 1988]},
        {"edition_counts": {"pre": 0}},
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        StudyConfig.from_dict(wrong)
