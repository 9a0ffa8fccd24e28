"""Bradley-Terry ratings of region strength, estimated from pairwise comparisons."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, explode_outer, expr

from medalshift.functions.columns import constant
from medalshift.functions.solver import Loss, minimize
from medalshift.sources.scratch import materialize

TOLERANCE = 1e-11
MAX_PASSES = 500
# There are far fewer pairwise results than entries, so coalesce them into fewer partitions for the iterative fit.
DUELS_PER_TASK = 1_000_000


def head_to_head(fact: DataFrame) -> DataFrame:
    """Count how often each ``winner`` region placed above each ``loser`` in the same year and event.

    Entries are first reduced to each region's best result, so the collected arrays hold at most one element per
    region. Only medallists can win, and wins are partially aggregated before the shuffle. Every region appears
    as a loser, with 0 wins and a null winner if necessary.
    """
    best_results = (
        fact.dropna(subset=["region", "year", "event"])
        .groupBy("year", "event", "region")
        .agg(expr("max(3 * gold + 2 * silver + bronze) AS result"))
    )
    contests = best_results.groupBy("year", "event").agg(
        expr("collect_list(struct(region, result)) AS field")
    )
    pairs = (
        contests.withColumn(
            "podium", expr("filter(field, entrant -> entrant.result > 0)")
        )
        .select("podium", explode("field").alias("entrant"))
        .select("entrant", explode_outer("podium").alias("medallist"))
    )
    return pairs.groupBy(
        expr("medallist.region AS winner"), expr("entrant.region AS loser")
    ).agg(expr("count_if(medallist.result > entrant.result) AS wins"))


def region_strength(fact: DataFrame) -> DataFrame:
    """Return each region's wins, losses and maximum-likelihood ``strength``.

    A beats B with probability ``strength_a / (strength_a + strength_b)``. As regularization, every region gets one
    win and one loss against a dummy opponent of strength 1, which keeps the ratings finite and unique. The driver
    holds only the model, one parameter per region. Each iteration is one aggregation, and a few dozen suffice.
    """
    spark = fact.sparkSession
    pairwise_wins = materialize(head_to_head(fact))
    outcomes = pairwise_wins.selectExpr(
        "stack(2, winner, wins, 0L, loser, 0L, wins) AS (region, wins, losses)"
    )
    win_loss_totals = (
        outcomes.dropna()
        .groupBy("region")
        .agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    )

    regions = win_loss_totals.select("region").toArrow().sort_by("region")["region"]
    region_indices = spark.createDataFrame(
        pa.table({"region": regions, "number": np.arange(len(regions))})
    )
    indexed_wins = (
        pairwise_wins.filter("wins > 0")
        .join(region_indices.toDF("winner", "winner_number"), "winner")
        .join(region_indices.toDF("loser", "loser_number"), "loser")
        .selectExpr("winner_number AS winner", "loser_number AS loser", "wins")
    )
    materialized = materialize(indexed_wins)
    coalesced = materialized.coalesce(materialized.count() // DUELS_PER_TASK + 1)
    solution = minimize(
        partial(_negative_log_likelihood, coalesced),
        np.zeros(len(regions)),
        TOLERANCE,
        MAX_PASSES,
    )
    if not solution.converged:
        raise ArithmeticError(f"the ratings did not settle in {MAX_PASSES} passes")
    strengths = spark.createDataFrame(
        pa.table(
            {"region": regions, "strength": np.exp(_center_ratings(solution.point))}
        )
    )
    return win_loss_totals.join(strengths, "region")


def _negative_log_likelihood(duels: DataFrame, log_ratings: np.ndarray) -> Loss:
    """Compute the negative log-likelihood, including the dummy opponent term, at the optimal rating offset."""
    ratings = constant(log_ratings.tolist(), "array<double>")
    probabilities = duels.withColumn(
        "upset", 1 / (1 + exp(ratings[col("winner")] - ratings[col("loser")]))
    )
    outcomes = probabilities.selectExpr(
        "wins", "upset", "stack(2, winner, -1, loser, 1) AS (number, side)"
    )
    totals = outcomes.groupBy("number").agg(
        expr("sum(-wins * ifnull(log1p(-upset), double('-inf'))) / 2"),
        expr("sum(side * wins * upset)"),
        expr("sum(wins * upset * (1 - upset))"),
    )
    sums = np.zeros((len(log_ratings), 3))
    for region_index, *values in totals.collect():
        sums[region_index] = values

    centered = _center_ratings(log_ratings)
    penalty_gradient = np.tanh(centered / 2)
    loss = (
        sums[:, 0].sum()
        + (np.logaddexp(0, centered) + np.logaddexp(0, -centered)).sum()
    )
    return Loss(
        loss, sums[:, 1] + penalty_gradient, sums[:, 2] + (1 - penalty_gradient**2) / 2
    )


def _center_ratings(log_ratings: np.ndarray) -> np.ndarray:
    """Shift the log ratings so that the dummy opponent's expected win rate is 50%.

    Real comparisons are invariant to this offset, so it is found locally by bisection with no extra Spark passes.
    """
    low = -log_ratings.max(initial=0)
    high = -log_ratings.min(initial=0)
    for _ in range(64):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if np.tanh((log_ratings + mid) / 2).sum() < 0 else (low, mid)
        )
    return log_ratings + low
