"""Queries that update stored tables with new source files and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    to_date,
    unix_date,
)

from medalshift.functions.columns import has_medal, medal_indicator
from medalshift.operators.panel import period_totals
from medalshift.plans import deliveries, refresh
from medalshift.plans.stored_entries import StoredEntries
from medalshift.plans.tables import store_fact, stored_fact
from medalshift.plans.upkeep import CurrentStudy
from medalshift.queries.common import unpack_entry_files, read_fact, unpack_region_files
from medalshift.sources.csv_files import ENTRY_LAYOUT, REGION_LAYOUT, read_csv
from medalshift.sources.inputs import read_table
from medalshift.sources.warehouse import Warehouse


def append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new source files to the fact table and return its row and medal counts per year and region.

    Simulates an incremental load: the first run sees only the first file, and the second sees all files.
    """
    warehouse = Warehouse.scratch(spark, "deliveries")
    store_fact(warehouse, read_fact(spark, data_dir))
    source_dir = unpack_entry_files(spark, data_dir)
    first_file = (
        deliveries.list_source_files(spark, source_dir)
        .orderBy("file_name")
        .limit(1)
        .toArrow()
    )
    for source_paths in (deliveries.get_escaped_paths(first_file), [source_dir]):
        deliveries.append_new_files(
            warehouse, source_paths, read_table(spark, data_dir, "regions")
        )
    grouped = stored_fact(warehouse).groupBy("year", "region")
    return grouped.agg(
        count("*").alias("row_count"), F.sum(medal_indicator()).alias("medals")
    )


def merge_entry_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the entries table and return the merged table."""
    entries_table = StoredEntries(Warehouse.scratch(spark, "merge"))
    entries_table.merge(
        read_table(spark, data_dir, "entry_updates"),
        initial=read_table(spark, data_dir, "entries"),
    )
    return entries_table.read()


def refresh_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the period totals, refresh them from the update feed, and return the changed rows."""
    totals_table = refresh.totals_table(Warehouse.scratch(spark, "refresh"))
    totals_table.upsert(period_totals(read_fact(spark, data_dir)))
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("entries", "entry_updates", "regions")
    ]
    return refresh.refresh_period_totals(totals_table, *inputs)


def reload_edition(
    spark: SparkSession, data_dir: str, games: str = "1988 Winter"
) -> DataFrame:
    """Write the entries, overwrite one edition from the source CSV files, and return counts per edition."""
    entries_table = StoredEntries(Warehouse.scratch(spark, "reload"))
    entries_table.store(read_table(spark, data_dir, "entries"))
    entries_table.reload_edition(
        read_csv(spark, unpack_entry_files(spark, data_dir), ENTRY_LAYOUT), games
    )
    return (
        entries_table.read()
        .groupBy("games")
        .agg(
            count("*").alias("row_count"),
            count_if(has_medal()).alias("medals"),
            count_distinct("athlete_id").alias("athletes"),
        )
    )


def lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table with the new NOC lookup and return the regions whose row or medal counts changed."""
    warehouse = Warehouse.scratch(spark, "lookup")
    store_fact(warehouse, read_fact(spark, data_dir))
    new_regions = read_csv(spark, unpack_region_files(spark, data_dir), REGION_LAYOUT)
    return refresh.refresh_lookup(
        warehouse, read_table(spark, data_dir, "entries"), new_regions
    )


def study_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates, new files and a new lookup to a stored study, and summarise it per region.

    The updates are split into two batches by ``sent_at`` date, applied before and after the file load.
    """
    warehouse = Warehouse.scratch(spark, "upkeep")
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("entries", "regions", "team_sizes")
    ]
    CurrentStudy.create(warehouse, *inputs)
    updates = read_table(spark, data_dir, "entry_updates")
    sent_day = unix_date(to_date("sent_at"))
    is_first_batch = sent_day <= (updates.agg(avg(sent_day)).first()[0] or 0)

    CurrentStudy(warehouse).correct(updates.filter(is_first_batch))
    CurrentStudy(warehouse).add_files(unpack_entry_files(spark, data_dir))
    CurrentStudy(warehouse).correct(updates.filter(~is_first_batch))
    study = CurrentStudy(warehouse)
    study.replace_lookup(
        read_csv(spark, unpack_region_files(spark, data_dir), REGION_LAYOUT)
    )

    totals = (
        study.fact()
        .groupBy("region")
        .agg(count("*").alias("row_count"), F.sum(medal_indicator()).alias("medals"))
    )
    growth = study.medal_growth()
    return totals.join(growth, totals.region == growth.region, "left").select(
        totals["*"], "medal_growth"
    )
