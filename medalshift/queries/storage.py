"""Queries that build the study's stored tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from medalshift.operators.relational import union_all
from medalshift.plans import tables, views
from medalshift.plans.full_run import (
    REPORT_PREFIX,
    reopen_study,
    run_study,
    store_study,
)
from medalshift.queries.common import (
    unpack_entry_files,
    read_fact,
    read_slice,
    unpack_region_files,
)
from medalshift.sources import files
from medalshift.sources.inputs import read_table
from medalshift.sources.scratch import materialize
from medalshift.sources.warehouse import Warehouse

# Stored reports excluded from the inventory: the leaderboard (already listed as a view) and the supplementary OLS fits.
UNLISTED_REPORTS = ("medal_leaderboard", "ols_pooled", "ols_by_year")


def study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on the entry and region CSV files and return medal growth by region."""
    reports = run_study(
        Warehouse.scratch(spark, "study"),
        entries_path=unpack_entry_files(spark, data_dir),
        regions_path=unpack_region_files(spark, data_dir),
        team_sizes=read_table(spark, data_dir, "team_sizes"),
    )
    return reports["medal_growth_region"].orderBy(desc("medal_growth"))


def edition_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, cache and return the entries filtered to the study's editions."""
    warehouse = Warehouse.scratch(spark, "slice")
    tables.store_slice(warehouse, read_table(spark, data_dir, "entries"))
    return warehouse.cache(tables.SLICE)


def enriched_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, cache and return the fact table: the study's entries enriched with medal flags and region."""
    warehouse = Warehouse.scratch(spark, "fact")
    tables.store_fact(warehouse, read_fact(spark, data_dir))
    warehouse.cache(tables.FACT)
    return tables.stored_fact(warehouse)


def team_size_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained team sizes into a table with an explicit schema and return it."""
    return tables.store_team_sizes(
        Warehouse.scratch(spark, "team_sizes"),
        read_table(spark, data_dir, "team_sizes"),
    )


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact and team size tables, publish the views over them, and return each view's row count."""
    warehouse = Warehouse.scratch(spark, "views")
    tables.store_team_sizes(warehouse, read_table(spark, data_dir, "team_sizes"))
    tables.store_fact(warehouse, read_fact(spark, data_dir))
    return views.count_view_rows(warehouse, views.publish_views(warehouse))


def create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table and view row counts after a create, a create-if-absent with new definitions, and a replace."""
    warehouse = Warehouse.scratch(spark, "selection")
    entries = read_table(spark, data_dir, "entries")

    def create_and_count(
        attempt: str, df: DataFrame, medal: str, replace: bool = False
    ) -> DataFrame:
        table = (warehouse.replace if replace else warehouse.create_if_absent)(
            "selection", df
        )
        query = (
            f"SELECT * FROM {warehouse.qualified('selection')} WHERE medal = '{medal}'"
        )
        warehouse.create_view("medallists", query, replace)
        view_row_count = warehouse.table("medallists").agg(count("*")).scalar()
        counts = table.agg(
            lit(attempt).alias("attempt"), count("*").alias("table_rows")
        )
        return materialize(counts.withColumn("view_rows", view_row_count))

    return union_all(
        [
            create_and_count("first", entries.filter("games = '1988 Winter'"), "Gold"),
            create_and_count("again", entries, "Silver"),
            create_and_count("replace", entries, "Silver", replace=True),
        ]
    )


def reopen_stored_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a study, reopen it from its files alone, and return the row count of each table, view and report."""
    original_warehouse = Warehouse.scratch(spark, "reopened")
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("entries", "regions", "team_sizes")
    ]
    report_names = [
        name
        for name in store_study(original_warehouse, *inputs)
        if name not in UNLISTED_REPORTS
    ]
    original_warehouse.forget_all()

    warehouse = reopen_study(spark, original_warehouse.root)
    catalog_objects = [
        *[
            (name, "table", name)
            for name in (tables.SLICE, tables.FACT, tables.TEAM_SIZES)
        ],
        *[(name, "view", name) for name in views.view_names()],
        *[(name, "report", REPORT_PREFIX + name) for name in report_names],
    ]
    count_queries = [
        f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS row_count FROM {warehouse.qualified(registered_name)}"
        for name, kind, registered_name in catalog_objects
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def drop_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate a table, returning its state and a sibling table's row count at each stage.

    Also covers dropping a table that is no longer registered in the catalog.
    """
    warehouse = Warehouse.scratch(spark, "dropped")
    target_table = "results"
    sibling_table = "results_regions"

    def capture_state(stage: str) -> DataFrame:
        row_count = (
            warehouse.table(target_table).count()
            if warehouse.exists(target_table)
            else None
        )
        state = warehouse.table(sibling_table).agg(
            lit(stage).alias("stage"),
            lit(row_count).cast("long").alias("table_rows"),
            lit(files.exists(spark, warehouse.folder(target_table))).alias("has_files"),
            count("*").alias("neighbour_rows"),
        )
        return materialize(state)

    warehouse.replace(target_table, read_table(spark, data_dir, "entries"))
    warehouse.replace(sibling_table, read_table(spark, data_dir, "regions"))
    states = [capture_state("stored")]
    warehouse.drop(target_table)
    warehouse.drop(target_table)
    states.append(capture_state("dropped"))
    warehouse.create_if_absent(target_table, read_slice(spark, data_dir))
    states.append(capture_state("recreated"))
    warehouse.forget(target_table)
    warehouse.drop(target_table)
    states.append(capture_state("dropped_later"))
    warehouse.create_if_absent(target_table, read_fact(spark, data_dir))
    return union_all([*states, capture_state("recreated_later")])
