"""Descriptive queries on medals and participation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.config import StudyConfig
from medalshift.operators import descriptive, fact
from medalshift.queries.common import read_fact


def entry_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study entry with its medal count."""
    return fact.entry_medals(read_fact(spark, data_dir))


def medal_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total medals across the study's editions."""
    return descriptive.leaderboard(entry_medals(spark, data_dir))


def top_regions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly medal counts for the top ten regions overall."""
    return descriptive.top_regions_by_year(entry_medals(spark, data_dir))


def athlete_snapshot_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's distinct athletes in 1972, 1988 and 2002, and rank regions by growth."""
    return descriptive.athlete_snapshots(read_fact(spark, data_dir))


def gold_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold counts per sport for regions that won gold in 1972, 1988 or 2002."""
    return descriptive.gold_snapshots(read_fact(spark, data_dir))


def dominant_region_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the most golds per sport in each of 1972, 1988 and 2002."""
    return descriptive.dominant_regions(read_fact(spark, data_dir))


def region_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count medals and distinct athletes per region and year."""
    return descriptive.medals_and_athletes(read_fact(spark, data_dir))


def bloc_member_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the bloc's results by period and member region."""
    return descriptive.member_breakdown(
        read_fact(spark, data_dir, StudyConfig(bloc_members=()))
    )


def medal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up medals, entries and distinct athletes at the event, sport, region and grand total levels."""
    return descriptive.medal_rollup(read_fact(spark, data_dir))


def edition_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each edition's ranked medal table, counting team medals once."""
    return descriptive.edition_medal_table(read_fact(spark, data_dir))


def athlete_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count debutants, returning athletes, incoming transfers and final appearances per region and year."""
    return descriptive.athlete_turnover(read_fact(spark, data_dir))
