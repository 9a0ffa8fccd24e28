"""Queries on team events and their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.operators import growth, teams
from medalshift.plans.study import Study
from medalshift.queries.common import read_fact, read_slice


def team_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that awarded multiple gold medals in at least one year."""
    return teams.team_events(read_fact(spark, data_dir))


def event_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event in the study with each of its listed team sizes, defaulting to 1."""
    study = Study.from_folder(spark, data_dir)
    return teams.event_team_sizes(study.fact, study.team_sizes)


def derived_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the team size of each team event from its gold-medal squads."""
    return teams.derive_team_sizes(read_slice(spark, data_dir))


def team_adjusted_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medals per region, normalised by team size so that a team medal counts approximately once."""
    study = Study.from_folder(spark, data_dir)
    return teams.team_adjusted_medals(study.fact, study.team_sizes)


def team_adjusted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth in team-adjusted medals per edition for each region and sport."""
    study = Study.from_folder(spark, data_dir)
    return growth.team_adjusted_growth(study.period_totals, study.team_sizes)


def team_adjusted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team-adjusted medal growth ranked per region, with bloc and cohort rollups overall and by sport."""
    return growth.growth_by_level(team_adjusted_growth(spark, data_dir))
