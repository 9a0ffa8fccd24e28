"""Queries on medal and participation growth after the pivot year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.config import (
    WINTER_YEARS,
    EditionCounts,
    StudyConfig,
    Weights,
    editions_of,
)
from medalshift.operators import growth
from medalshift.plans.study import BY_REGION_SPORT, Study
from medalshift.queries.common import read_fact

SUMMER_STUDY = StudyConfig(
    editions=editions_of("Summer", range(1980, 2005, 4)),
    pivot_year=1992,
    edition_counts=EditionCounts(3, 3),
    weights=Weights(0.75, 0.25),
    bloc_members=(),
    snapshot_years=(1980, 1992, 2004),
    largest_size_only=True,
)


def medal_growth_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by medal rate growth, the study's primary metric."""
    return Study.from_folder(spark, data_dir).medal_growth()


def medal_growth_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's sports by medal rate growth."""
    return Study.from_folder(spark, data_dir).medal_growth(BY_REGION_SPORT)


def bloc_relative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bloc's medal growth relative to its own baseline."""
    return Study.from_folder(spark, data_dir).bloc_relative_growth()


def bloc_relative_growth_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bloc's relative medal growth per sport."""
    return Study.from_folder(spark, data_dir).bloc_relative_growth(BY_REGION_SPORT)


def cohort_relative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort member's medal growth relative to its own baseline."""
    return Study.from_folder(spark, data_dir).cohort_relative_growth()


def cohort_relative_growth_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort member's relative medal growth per sport."""
    return Study.from_folder(spark, data_dir).cohort_relative_growth(BY_REGION_SPORT)


def entry_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by an index of growth in entries per edition."""
    return Study.from_folder(spark, data_dir).entry_growth_index()


def entry_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by the deviation of post-period entries from the baseline."""
    return Study.from_folder(spark, data_dir).entry_shift()


def open_panel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medal growth per region on the unbalanced panel, including new regions and new or discontinued events."""
    return growth.open_panel_growth(Study(read_fact(spark, data_dir)).period_rows)


def athlete_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by growth in distinct athletes (rather than entries) per edition."""
    return growth.athlete_growth(Study(read_fact(spark, data_dir)).region_years)


def group_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the medal rate difference-in-differences for the bloc and the cohort against all other regions."""
    return growth.difference_in_differences(
        Study(read_fact(spark, data_dir)).period_rows
    )


def pivot_year_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank growth using each edition except the first and last as the pivot, to check whether 1988 stands out."""
    return Study.from_folder(spark, data_dir).pivot_year_sweep(WINTER_YEARS[1:-1])


def summer_study_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth per region and sport with the study configured for Summer editions and a 1992 pivot."""
    return Study.from_folder(spark, data_dir, SUMMER_STUDY).medal_growth(
        BY_REGION_SPORT
    )


def medal_change_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's medal change into participation, success rate and event mix effects."""
    return growth.decompose_medal_change(Study.from_folder(spark, data_dir).period_rows)
