"""Queries that compare the periods before, during and after 1988."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.operators.panel import attrition
from medalshift.plans.study import Study
from medalshift.queries.common import read_fact


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medal and entry counts per period, region, sport and event."""
    return Study(read_fact(spark, data_dir)).period_totals


def balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the region-event pairs present in all three periods."""
    return Study(read_fact(spark, data_dir)).balanced_panel


def sized_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced panel joined to every team size of each event."""
    return Study.from_folder(spark, data_dir).sized_panel


def medal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medals per entry in each period for every row of ``sized_panel``."""
    return Study.from_folder(spark, data_dir).medal_rates


def limit_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary rows of the medal rates. Rates are still computed over the full input."""
    return medal_rates(spark, data_dir).limit(n)


def entries_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average entries per edition in each period for every row of ``sized_panel``."""
    return Study.from_folder(spark, data_dir).entries_per_edition()


def panel_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, entries and medals that the balanced panel keeps or drops, by region and period coverage."""
    return attrition(Study(read_fact(spark, data_dir)).period_rows)


def bloc_medals_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bloc's medal counts per sport, up to and including the pivot year and after it."""
    return Study.from_folder(spark, data_dir).bloc_medals_before_after()


def bloc_pooled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bloc's pooled medals per entry for each sport and period."""
    return Study.from_folder(spark, data_dir).bloc_pooled_rates()


def cohort_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's total medals and entries in each period."""
    return Study(read_fact(spark, data_dir)).cohort_period_totals()


def cohort_medals_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medal counts per cohort region and sport in each period."""
    return Study(read_fact(spark, data_dir)).cohort_medals_by_sport()
