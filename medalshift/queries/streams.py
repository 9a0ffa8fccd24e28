"""Queries that run a streaming job over all available data and return its sink table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from medalshift.config import DEFAULTS
from medalshift.operators.fact import FACT_COLUMNS, build_fact, filter_editions
from medalshift.plans.study import BY_REGION_SPORT, growth_from_totals
from medalshift.queries.common import unpack_entry_files
from medalshift.sources.csv_files import ENTRY_LAYOUT, stream_csv
from medalshift.sources.inputs import read_table, stream_table
from medalshift.sources.warehouse import Warehouse
from medalshift.streaming import entries, updates


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source CSV files into the fact table and return it."""
    entry_stream = stream_csv(spark, unpack_entry_files(spark, data_dir), ENTRY_LAYOUT)
    fact_stream = build_fact(entry_stream, read_table(spark, data_dir, "regions"))
    return _catch_up(entries.ingest_fact, fact_stream, entries.LIVE_FACT).select(
        *FACT_COLUMNS
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medal leaderboard by region, computed from the entry stream."""
    return _catch_up(
        entries.keep_leaderboard, _fact_stream(spark, data_dir), entries.LEADERBOARD
    )


def stream_medal_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medal growth per region and sport from period totals maintained by a streaming job."""
    totals = _catch_up(
        entries.keep_period_totals, _fact_stream(spark, data_dir), entries.PERIOD_TOTALS
    )
    return growth_from_totals(
        totals, read_table(spark, data_dir, "team_sizes"), BY_REGION_SPORT
    )


def stream_region_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct athlete counts per region and year, computed from the entry stream."""
    counts = _catch_up(
        entries.keep_region_athletes,
        _fact_stream(spark, data_dir),
        entries.REGION_ATHLETES,
    )
    return counts.drop("batch_id")


def stream_team_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running gold medal count for each sport, event and year with at least two golds."""
    filtered_entries = filter_editions(stream_table(spark, data_dir, "entries"))
    gold_entries = filtered_entries.filter(col("medal") == DEFAULTS.medal_labels.gold)
    return _catch_up(entries.watch_team_events, gold_entries, entries.TEAM_EVENTS).drop(
        "reported_in"
    )


def stream_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid update for each entry."""
    update_stream = stream_table(spark, data_dir, "entry_updates")
    latest_updates = _catch_up(
        updates.keep_latest_updates, update_stream, updates.LATEST_UPDATES
    )
    return latest_updates.select(
        "athlete_id", "games", "event", "update_id", "kind", "noc", "medal"
    )


def stream_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct updates, removals and late updates per decision date and sport."""
    update_stream = stream_table(spark, data_dir, "entry_updates")
    return _catch_up(
        updates.keep_daily_updates, update_stream, updates.DAILY_UPDATES
    ).drop("batch_id")


def _fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact(
        stream_table(spark, data_dir, "entries"), read_table(spark, data_dir, "regions")
    )


def _catch_up(
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
    stream: DataFrame,
    sink_table: str,
) -> DataFrame:
    warehouse = Warehouse.scratch(stream.sparkSession, sink_table)
    job(stream, warehouse).awaitTermination()
    return warehouse.table(sink_table)
