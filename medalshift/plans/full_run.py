"""Run the study end to end, from raw CSV files to tables, views and reports, or reopen a stored study."""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from medalshift.config import DEFAULTS, StudyConfig
from medalshift.plans import deliveries, tables, views
from medalshift.plans.study import Study
from medalshift.sources import files
from medalshift.sources.csv_files import DEFAULT_CSV_FORMAT, REGION_LAYOUT, CsvFormat
from medalshift.sources.journal import Journal
from medalshift.sources.scratch import materialize
from medalshift.sources.team_sizes import literal_team_sizes
from medalshift.sources.warehouse import DEFAULT_DATABASE, Warehouse, schema_to_ddl

# Reports end in small stages, so run several concurrently to keep the cluster busy.
CONCURRENT_REPORTS = 6
REPORT_PREFIX = "report_"


def run_study(
    warehouse: Warehouse,
    entries_path: str,
    regions_path: str,
    team_sizes: DataFrame | None = None,
    config: StudyConfig = DEFAULTS,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    cache_fact: bool = True,
) -> dict[str, DataFrame]:
    """Rebuild the tables, publish the views and store every report as ``report_<name>``.

    Args:
        warehouse: Target warehouse. A rerun overwrites the previous output.
        entries_path: Path to the entry CSV files, with headers.
        regions_path: Path to the committee-to-region lookup CSV, with a header.
        team_sizes: Athletes per team. Defaults to the built-in list of Winter team events.
        config: Study configuration.
        csv_format: CSV format of both sources.
        cache_fact: Cache the fact table for reports and later queries. Disable if it exceeds cluster memory.

    Returns:
        The stored reports, keyed by name. Row order is not guaranteed.
    """
    spark = warehouse.spark
    # Use one listing for both the read and the manifest, so files arriving mid-run are left for the next append.
    file_listing = deliveries.list_source_files(spark, entries_path).toArrow()
    entries = deliveries.read_files(spark, file_listing, csv_format)
    regions = csv_format.read(spark, regions_path, REGION_LAYOUT)
    sizes = literal_team_sizes(spark) if team_sizes is None else team_sizes
    return store_study(
        warehouse,
        entries,
        regions,
        sizes,
        config,
        cache_fact,
        spark.createDataFrame(file_listing),
    )


def store_study(
    warehouse: Warehouse,
    entries: DataFrame,
    regions: DataFrame,
    team_sizes: DataFrame,
    config: StudyConfig = DEFAULTS,
    cache_fact: bool = True,
    source_files: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Like ``run_study``, but takes DataFrames. The entries' ``source_files`` are recorded in the manifest."""
    journal = _journal(warehouse.spark, warehouse.root)
    journal.add({"finished": False})
    tables.rebuild_tables(warehouse, entries, regions, team_sizes, config)
    if source_files is not None:
        deliveries.record_loaded_files(warehouse, source_files)
    if cache_fact:
        warehouse.cache(tables.FACT, eager=True)
    views.publish_views(warehouse, config)
    reports = store_reports(
        warehouse,
        Study(
            tables.stored_fact(warehouse), warehouse.table(tables.TEAM_SIZES), config
        ),
    )

    table_names = [tables.SLICE, *[REPORT_PREFIX + name for name in reports]]
    schemas = {
        name: schema_to_ddl(warehouse.table(name).schema) for name in table_names
    }
    journal.add({"finished": True, "config": config.to_dict(), "schemas": schemas})
    return reports


def reopen_study(spark: SparkSession, location: str) -> Warehouse:
    """Register a stored study's tables, views and reports in this session, without reading or writing rows.

    ``location`` is the study's ``<database>.db`` directory, or its parent if the database has the default name.
    Raises ``FileNotFoundError`` if the last run did not finish or any table is missing.
    """
    root = location.rstrip("/")
    root = files.to_absolute_path(
        spark, root if root.endswith(".db") else f"{root}/{DEFAULT_DATABASE}.db"
    )
    state = _journal(spark, root).latest()
    if not (state and state["finished"]):
        raise FileNotFoundError(f"{location} holds no finished study")
    warehouse = Warehouse(spark, *root.removesuffix(".db").rsplit("/", 1))
    schemas = state["schemas"] | {tables.TEAM_SIZES: tables.TEAM_SIZE_SCHEMA}
    if missing := [
        name for name in (*schemas, tables.FACT) if not warehouse.is_stored(name)
    ]:
        raise FileNotFoundError(
            f"{location} holds no finished study: it lacks {', '.join(missing)}"
        )

    for name, schema in schemas.items():
        warehouse.declare(name, schema)
    tables.declare_fact(warehouse)
    views.publish_views(warehouse, StudyConfig.from_dict(state["config"]))
    return warehouse


def store_reports(warehouse: Warehouse, study: Study) -> dict[str, DataFrame]:
    """Write all of a study's reports. Shared intermediate tables are computed once and checkpointed."""
    futures = {}
    with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
        for name, build_report in (
            dataclasses.replace(study, share=materialize).reports().items()
        ):
            # Wrap on each iteration so every report gets its own copy of the caller's job properties.
            write_table = inheritable_thread_target(warehouse.spark)(warehouse.replace)
            futures[name] = pool.submit(
                write_table, REPORT_PREFIX + name, build_report()
            )
    return {name: future.result() for name, future in futures.items()}


def _journal(spark: SparkSession, root: str) -> Journal:
    return Journal(spark, f"{root}/_study")
