"""Command-line interface: run a study, append new files to it, query it with SQL, or run a predefined query."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql.functions import desc

from medalshift.config import DEFAULTS, StudyConfig
from medalshift.plans.deliveries import append_new_files
from medalshift.plans.full_run import reopen_study, run_study
from medalshift.queries.index import all_queries
from medalshift.session import build_session
from medalshift.sources.csv_files import REGION_LAYOUT, CsvFormat
from medalshift.sources.team_sizes import read_team_sizes
from medalshift.sources.warehouse import DEFAULT_DATABASE, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("medalshift").setLevel(logging.INFO)
    arguments.command(arguments)


def _run_study_command(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.output, arguments.database)
    reports = run_study(
        warehouse,
        arguments.entries,
        arguments.regions,
        (
            read_team_sizes(warehouse.spark, arguments.team_sizes, arguments.delimiter)
            if arguments.team_sizes
            else None
        ),
        arguments.config,
        CsvFormat(arguments.delimiter, arguments.infer_layout),
        cache_fact=not arguments.no_cache,
    )
    reports["medal_growth_region"].orderBy(desc("medal_growth")).show(truncate=False)
    print(f"Stored {len(reports)} reports in {warehouse.root}")


def _run_append_command(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.output, arguments.database)
    csv_format = CsvFormat(arguments.delimiter, arguments.infer_layout)
    regions = csv_format.read(warehouse.spark, arguments.regions, REGION_LAYOUT)
    appended_count = append_new_files(
        warehouse, arguments.entries, regions, arguments.config, csv_format
    )
    print(f"Appended {appended_count} new files")


def _sql(arguments: argparse.Namespace) -> None:
    reopen_study(build_session(), arguments.study).spark.sql(arguments.statement).show(
        truncate=80
    )


def _run_query_command(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=80)


def _run_list_command(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:30}{query.__doc__.splitlines()[0]}"
            for name, query in all_queries().items()
        )
    )


def _load_config(path: str) -> StudyConfig:
    try:
        return StudyConfig.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--entries", required=True, help="CSV file or folder of entries"
    )
    common_parser.add_argument(
        "--regions", required=True, help="CSV file of committee codes and their regions"
    )
    common_parser.add_argument(
        "--output", required=True, help="folder that holds the study's database"
    )
    common_parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="name of that database"
    )
    common_parser.add_argument(
        "--config",
        type=_load_config,
        default=DEFAULTS,
        help="JSON file of StudyConfig settings",
    )
    common_parser.add_argument(
        "--delimiter", default=",", help="field separator of the CSV files"
    )
    common_parser.add_argument(
        "--infer-layout", action="store_true", help="find the columns by their headings"
    )

    parser = argparse.ArgumentParser(prog="medalshift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    study = subparsers.add_parser(
        "study", parents=[common_parser], help="build all tables, views and reports"
    )
    study.add_argument(
        "--team-sizes",
        help="CSV file of events and team sizes, in place of the built-in list",
    )
    study.add_argument(
        "--no-cache",
        action="store_true",
        help="do not cache the fact table for the reports",
    )
    study.set_defaults(command=_run_study_command)

    append = subparsers.add_parser(
        "append", parents=[common_parser], help="add new entry files to the fact table"
    )
    append.set_defaults(command=_run_append_command)

    sql = subparsers.add_parser(
        "sql", help="reopen a stored study and run a SQL statement on it"
    )
    sql.add_argument(
        "statement", help="such as: SELECT * FROM medalshift.medal_leaderboard"
    )
    sql.add_argument(
        "--study",
        required=True,
        help="the study's output folder, or its <database>.db folder",
    )
    sql.set_defaults(command=_sql)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data-dir", required=True, help="folder of the Parquet input tables"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; else the first rows are shown",
    )
    query.set_defaults(command=_run_query_command)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_run_list_command
    )
    return parser
