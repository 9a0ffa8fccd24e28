"""Correlation and regression queries relating medals to participation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.operators import regression
from medalshift.plans.study import Study
from medalshift.queries.common import read_fact


def corr_medals_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between medal and athlete counts across all regions and years."""
    return Study(read_fact(spark, data_dir)).corr_medals_athletes()


def cohort_trend_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between year, medal count and athlete count for the cohort."""
    return Study(read_fact(spark, data_dir)).cohort_trend_corr()


def log_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-transformed period totals used as regression input."""
    return regression.log_points(Study(read_fact(spark, data_dir)).period_totals)


def deviation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means and summed deviations of the log-transformed totals, with floating-point noise removed."""
    return Study(read_fact(spark, data_dir)).deviation_ratio()


def ols_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled OLS regression of log medals on log entries."""
    return Study(read_fact(spark, data_dir)).ols_pooled()


def ols_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of medals on athletes across regions for each year."""
    return Study(read_fact(spark, data_dir)).ols_by_year()


def poisson_medal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression of medals on entries, including groups with zero medals."""
    return regression.fit_poisson(Study(read_fact(spark, data_dir)).period_totals)


def fit_baseline_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the pre-period and pivot rates that best predict post-period rates for each sport."""
    return regression.fit_baseline_weights(
        Study.from_folder(spark, data_dir).medal_rates
    )
