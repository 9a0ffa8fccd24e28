"""Approximate aggregations using bounded-size, mergeable sketches, for when exact results shuffle too much data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from medalshift.config import DEFAULTS
from medalshift.functions.columns import medal_indicator, period_of, ratio

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_athletes(
    fact: DataFrame,
    group_cols: Sequence[str] = ("region", "year"),
    lg_config_k: int = HLL_LG_CONFIG_K,
) -> DataFrame:
    """Return exact medal and approximate distinct athlete counts per group, shuffling sketches instead of IDs."""
    return fact.groupBy(*group_cols).agg(
        F.sum(medal_indicator()).alias("medals"),
        hll_sketch_estimate(hll_sketch_agg("athlete_id", lg_config_k)).alias(
            "athletes_estimate"
        ),
    )


def athlete_sketches(fact: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Build a serialized HyperLogLog sketch of athlete IDs for each region, sport and year."""
    valid_entries = fact.filter("athlete_id IS NOT NULL AND year IS NOT NULL")
    return valid_entries.groupBy("region", "sport", "year").agg(
        hll_sketch_agg("athlete_id", lg_config_k).alias("athletes")
    )


def estimate_period_athletes(
    sketches: DataFrame, pivot_year: int = DEFAULTS.pivot_year
) -> DataFrame:
    """Estimate distinct athletes per period and across ``all`` years by merging yearly sketches.

    Unlike summing yearly counts, merging sketches does not double-count athletes who competed in several years.
    """
    period_sketches = sketches.withColumn(
        "period", explode(array(period_of(pivot_year), lit("all")))
    )
    estimate = hll_sketch_estimate(hll_union_agg("athletes"))
    return period_sketches.groupBy("region", "sport", "period").agg(
        estimate.alias("athletes_estimate")
    )


def rate_quantiles(
    totals: DataFrame,
    group_cols: Sequence[str] = ("period", "sport"),
    percentiles: Sequence[int] = (50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of medals per entry for each group.

    Each ``p<n>`` is an observed rate with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx(
        ratio("medals", "entries"), [p / 100 for p in percentiles], accuracy
    )
    summary = (
        totals.filter("entries > 0")
        .groupBy(*group_cols)
        .agg(count("*").alias("n_values"), quantiles.alias("q"))
    )
    return summary.selectExpr(
        *group_cols, "n_values", *[f"q[{i}] AS p{p}" for i, p in enumerate(percentiles)]
    )
