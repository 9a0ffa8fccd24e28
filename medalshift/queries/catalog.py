"""Example catalog operations: temp views, warehouse tables, caching and persistent views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from medalshift.functions.columns import has_medal
from medalshift.plans.tables import TEAM_SIZES, store_team_sizes
from medalshift.queries.common import read_slice
from medalshift.sources.inputs import read_table
from medalshift.sources.team_sizes import literal_team_sizes
from medalshift.sources.warehouse import Warehouse, register_temp_view


def entries_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the entries as a temp view and count rows per edition in SQL."""
    register_temp_view(read_table(spark, data_dir, "entries"), "all_entries")
    return spark.sql(
        "SELECT games, count(*) AS entry_rows FROM all_entries GROUP BY games"
    )


def scan_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full entries table through a temp view."""
    return register_temp_view(read_table(spark, data_dir, "entries"), "all_entries")


def stored_medallists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of the study's medal-winning entries if it does not exist."""
    return Warehouse.scratch(spark, "recipe").create_if_absent(
        "medallists", _read_medallists(spark, data_dir)
    )


def replaced_medallists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold medallist names, overwrite with all medallist names, then drop and recreate the table with all columns."""
    warehouse = Warehouse.scratch(spark, "recipe")
    medallists = _read_medallists(spark, data_dir)
    warehouse.replace(
        "medallists", medallists.filter("medal = 'Gold'").select("athlete_name")
    )
    warehouse.replace("medallists", medallists.select("athlete_name"))
    warehouse.drop("medallists")
    return warehouse.create_if_absent("medallists", medallists)


def extended_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input team sizes into a table with a declared schema, then append the hardcoded sizes."""
    warehouse = Warehouse.scratch(spark, "recipe")
    store_team_sizes(warehouse, read_table(spark, data_dir, "team_sizes"))
    warehouse.insert(TEAM_SIZES, literal_team_sizes(spark))
    return warehouse.table(TEAM_SIZES)


def cached_medal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and eagerly cache the medallists table, then count rows per sport and medal."""
    warehouse = Warehouse.scratch(spark, "recipe")
    warehouse.replace("medallists", _read_medallists(spark, data_dir))
    return (
        warehouse.cache("medallists", eager=True)
        .groupBy("sport", "medal")
        .agg(count("*").alias("medals"))
    )


def golds_through_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold medals per committee using nested persistent views."""
    warehouse = Warehouse.scratch(spark, "recipe")
    warehouse.replace("medallists", _read_medallists(spark, data_dir))
    warehouse.create_view(
        "champions",
        f"SELECT * FROM {warehouse.qualified('medallists')} WHERE medal = 'Gold'",
    )
    committee_golds_sql = f"SELECT noc, count(*) AS golds FROM {warehouse.qualified('champions')} GROUP BY noc"
    warehouse.create_view("committee_golds", committee_golds_sql, replace=True)
    return warehouse.table("committee_golds")


def _read_medallists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_slice(spark, data_dir).filter(has_medal())
