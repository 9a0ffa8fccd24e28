"""Predict medal probabilities per region and event with a model trained on earlier editions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    ln,
    log1p,
    zeroifnull,
)

from medalshift.functions.aggregates import sum_where
from medalshift.functions.columns import constant, medal_indicator
from medalshift.operators.panel import named
from medalshift.operators.relational import lookup
from medalshift.sources.scratch import materialize_as_parquet

FEATURES = (
    "share_odds",
    "size_odds",
    "log_rows",
    "log_field",
    "region_form",
    "sport_form",
    "event_form",
)
RECORD_KEY = ("region", "sport", "year", "entry_rows")

# Weak normal prior (standard deviation 5) on each feature weight. Keeps the fit finite with little training data.
L2_PENALTY = 1 / 5**2
MAX_STEP_SIZE = 4.0
MAX_NEWTON_STEPS = 100


def predict_medal_probabilities(fact: DataFrame, year: int) -> DataFrame:
    """Return the entry count, outcome (``won``) and medal probability (``chance``) per region and event in ``year``.

    Fits a logistic regression on the region's share of the event's entries and its past performance overall, in
    the sport and in the event. The model may use entry lists from ``year``, but no medals from that year or later.
    If the training labels are all 1 or all 0, that value is the probability. With no training data it is null.
    """
    participations = materialize_as_parquet(_build_participation_features(fact, year))
    features = materialize_as_parquet(
        lookup(
            participations,
            materialize_as_parquet(_build_history_features(participations, year)),
            RECORD_KEY,
        )
    )
    probability = _fit_logistic_regression(features.filter(col("year") < year))
    scoring_df = features.filter(col("year") == year)
    return scoring_df.select(
        "region", "event", "entry_rows", "won", probability.alias("chance")
    )


def _build_participation_features(fact: DataFrame, last_year: int) -> DataFrame:
    """Build event-level features with one row per participation (region, event and year).

    ``par`` is the baseline medal probability if the three medals were assigned to entries at random. It is a decimal
    so that sums do not depend on row order. The later steps reuse a single partitioning by event, in which each
    event has one row per region and year.
    """
    by_sport = (
        named(fact.filter(col("year") <= last_year))
        .groupBy("region", "event", "year", "sport")
        .agg(count("*").alias("entry_rows"), F.max(medal_indicator()).alias("won"))
        .repartition("event")
    )
    participations = by_sport.groupBy("event", "year", "region").agg(
        F.sum("entry_rows").alias("entry_rows"),
        F.max("won").alias("won"),
        expr("ifnull(min(sport), '') AS sport"),
    )
    event_window = Window.partitionBy("event", "year")
    no_medal_prob = F.pow(
        1 - col("entry_rows") / F.sum("entry_rows").over(event_window), 3
    )
    with_baseline = participations.withColumns(
        {
            "par": (0.98 - 0.96 * no_medal_prob).cast("decimal(7,6)"),
            "log_field": ln(count("*").over(event_window)),
        }
    )
    return with_baseline.withColumns(
        {
            "share_odds": expr("ln(par) - ln(1 - par)"),
            "log_rows": ln("entry_rows"),
            "event_form": _historical_log_win_ratio("region", "event"),
        }
    )


def _build_history_features(participations: DataFrame, year: int) -> DataFrame:
    """Build the features shared by many participations, pre-aggregating so that the windows run over fewer rows.

    These are the region's past performance overall and per sport, and the log-odds of a medal by entry count
    before ``year``.
    """
    totals = participations.groupBy(*RECORD_KEY).agg(
        count("*").alias("starts"), F.sum("won").alias("won"), F.sum("par").alias("par")
    )
    wins, losses = (
        sum_where(col("year") < year, expr(count_expr)).over(
            Window.partitionBy("entry_rows")
        )
        for count_expr in ("won", "starts - won")
    )
    return totals.select(
        *RECORD_KEY,
        _historical_log_win_ratio("region").alias("region_form"),
        _historical_log_win_ratio("region", "sport").alias("sport_form"),
        (log1p(wins) - log1p(losses)).alias("size_odds"),
    )


def _historical_log_win_ratio(*keys: str) -> Column:
    """Return the log ratio of actual to expected wins in prior years, smoothed toward 0 by adding 2 to each."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(expr("bigint(year)"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    actual_wins, expected_wins = (
        zeroifnull(F.sum(name).over(window)) + 2 for name in ("won", "par")
    )
    return ln(actual_wins) - ln(expected_wins)


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit an L2-regularized logistic regression and return its predicted probability as a column expression.

    Uses Newton's method, with one aggregation per iteration.
    """
    positive_rate = training_df.agg(avg("won")).first()[0]
    if positive_rate in (None, 0, 1):
        return lit(positive_rate).cast("double")
    inputs = ["1D", *FEATURES]
    log_odds = " + ".join(
        f"weights[{index}] * {name}" for index, name in enumerate(inputs)
    )
    probability = expr(f"1 / (1 + exp(-({log_odds})))")
    upper = np.triu_indices(len(inputs))
    sum_exprs = [f"sum((won - chance) * {name})" for name in inputs]
    sum_exprs += [
        f"sum(chance * (1 - chance) * {inputs[row]} * {inputs[column]})"
        for row, column in zip(*upper)
    ]

    weights, penalties = np.zeros(len(inputs)), np.array(
        [0, *[L2_PENALTY] * len(FEATURES)]
    )
    for _ in range(MAX_NEWTON_STEPS):
        weighted = training_df.withColumn(
            "weights", explode(constant([weights.tolist()], "array<array<double>>"))
        )
        totals = np.array(
            weighted.withColumn("chance", probability).selectExpr(*sum_exprs).first()
        )
        hessian = np.zeros((len(inputs), len(inputs)))
        hessian[upper] = hessian.T[upper] = totals[len(inputs) :]
        step = np.linalg.solve(
            hessian + np.diag(penalties), totals[: len(inputs)] - penalties * weights
        )
        weights = weights + step / max(1, np.abs(step).max() / MAX_STEP_SIZE)
        if np.abs(step).max() < 1e-5:
            # Round the weights for reproducibility, since their last digits depend on task completion order.
            terms = [
                f"{weight!r}D * {name}"
                for weight, name in zip(weights.round(9).tolist(), inputs, strict=True)
            ]
            return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
    raise ArithmeticError(f"the forecast did not settle in {MAX_NEWTON_STEPS} steps")
