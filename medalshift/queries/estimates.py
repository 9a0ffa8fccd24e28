"""Approximate and model-based queries. These have no reference SQL and are tested against brute-force results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.config import WINTER_YEARS
from medalshift.operators import clustering, forecast, resampling, sketches, strength
from medalshift.plans.study import Study
from medalshift.queries.common import read_fact
from medalshift.sources.warehouse import Warehouse


def approx_region_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medal counts and approximate distinct athlete counts per region and year."""
    return sketches.estimate_athletes(read_fact(spark, data_dir))


def approx_period_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly athlete sketches to a table and use them to estimate distinct athletes per period."""
    yearly_sketches = sketches.athlete_sketches(read_fact(spark, data_dir))
    return sketches.estimate_period_athletes(
        Warehouse.scratch(spark, "sketches").replace(
            "athlete_sketches", yearly_sketches
        )
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medal rate quantiles across region-event pairs for each period and sport."""
    return sketches.rate_quantiles(Study(read_fact(spark, data_dir)).period_totals)


def growth_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's medal growth with a bootstrap standard error and 95% confidence interval."""
    return resampling.bootstrap_growth(
        resampling.event_gains(Study.from_folder(spark, data_dir).medal_rates)
    )


def hypothesis_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a permutation test of whether bloc and cohort growth differ significantly from that of other regions."""
    return resampling.permutation_test(
        resampling.event_gains(Study.from_folder(spark, data_dir).medal_rates)
    )


def region_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's opponent-adjusted strength."""
    return strength.region_strength(read_fact(spark, data_dir))


def medal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 2002 medal probabilities per region and event with a model trained on earlier editions."""
    return forecast.predict_medal_probabilities(
        read_fact(spark, data_dir), WINTER_YEARS[-1]
    )


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group region-event pairs into four k-means clusters by medal rate trajectory, such as rising or declining."""
    return clustering.k_means(
        clustering.medal_rate_trajectories(
            Study(read_fact(spark, data_dir)).period_rows
        )
    )
