"""Correlation and regression of medals against participation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    ln,
    regr_sxx,
    regr_sxy,
    regr_syy,
    when,
)

from medalshift.config import DEFAULTS
from medalshift.functions.aggregates import correlation, has_multiple_values
from medalshift.functions.columns import ratio
from medalshift.operators.panel import GROUP, RATES
from medalshift.sources.scratch import materialize


def correlate(
    df: DataFrame,
    column_pairs: Sequence[tuple[str, str]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute a ``corr_<x>_<y>`` column for each column pair, using rows where both values are non-null."""
    return df.groupBy(*group_cols).agg(
        *[correlation(x, y).alias(f"corr_{x}_{y}") for x, y in column_pairs]
    )


def log_points(totals: DataFrame) -> DataFrame:
    """Return the natural log of each period's medal and entry counts, or null where a count is 0."""
    return totals.selectExpr(
        *GROUP, "ln(medals) AS log_medals", "ln(entries) AS log_entries"
    )


def deviation_ratio(
    df: DataFrame, y: str, x: str, tolerance: float = 1e-9
) -> DataFrame:
    """Compute ``sum(y - mean(y)) / sum(x - mean(x))``. For a regression slope, use ``fit_least_squares``.

    Deviations from a mean sum to zero, so any remainder is floating-point error. Sums within ``tolerance``
    per row are reported as 0, which makes the ratio null rather than an arbitrary number.
    """

    def deviation_sum(name: str) -> Column:
        total = F.sum(name) - count(name) * avg(name)
        return when(F.abs(total) <= count("*") * tolerance, 0.0).otherwise(total)

    sums = df.agg(
        avg(y).alias("mean_y"),
        avg(x).alias("mean_x"),
        deviation_sum(y).alias("dev_sum_y"),
        deviation_sum(x).alias("dev_sum_x"),
    )
    return sums.withColumn("ratio", ratio("dev_sum_y", "dev_sum_x"))


def fit_least_squares(
    df: DataFrame, y: str, x: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` per group in a single pass over rows where both values are non-null.

    The fit is null unless ``x`` has at least two distinct values. A constant ``y`` gives slope 0 and ``r2`` 1.
    """
    moments = (
        df.dropna(subset=[x, y])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_pairs"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            regr_sxx(y, x).alias("sxx"),
            regr_sxy(y, x).alias("sxy"),
            regr_syy(y, x).alias("syy"),
            has_multiple_values(x).alias("x_varies"),
            has_multiple_values(y).alias("y_varies"),
        )
    )
    fitted = moments.withColumn(
        "slope", expr("IF(x_varies, IF(y_varies, try_divide(sxy, sxx), 0), NULL)")
    )
    return fitted.selectExpr(
        *group_cols,
        "n_pairs",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "IF(x_varies, IF(y_varies, least(try_divide(sxy * sxy, sxx * syy), 1), 1), NULL) AS r2",
    )


def fit_baseline_weights(
    rates: DataFrame,
    group_cols: Sequence[str] = ("sport",),
    default_weight: float = DEFAULTS.weights.pre,
) -> DataFrame:
    """Fit each group's ``pre`` weight so the weighted average of the pre and pivot rates best predicts ``post``.

    The mean squared error is quadratic in the weight, so three moments give both its minimum on [0, 1] and its
    value at ``default_weight``. Falls back to ``default_weight`` if the pre and pivot rates are always equal.
    """
    moments = (
        rates.dropna(subset=RATES)
        .selectExpr(
            *group_cols, "rate_pre - rate_pivot AS x", "rate_post - rate_pivot AS y"
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            *[expr(f"avg({a} * {b}) AS {a}{b}") for a, b in ("xx", "xy", "yy")],
        )
    )

    def mean_squared_error(weight: Column) -> Column:
        return greatest(
            col("yy") - 2 * weight * col("xy") + weight * weight * col("xx"), lit(0.0)
        )

    best_weight = when(
        col("xx") > 0, expr("least(greatest(try_divide(xy, xx), 0), 1)")
    ).otherwise(default_weight)
    default_mse = mean_squared_error(lit(default_weight))
    return moments.withColumn("weight_pre", best_weight).select(
        *group_cols,
        "n_rows",
        "weight_pre",
        least(mean_squared_error(col("weight_pre")), default_mse).alias("mse_fitted"),
        default_mse.alias("mse_default"),
    )


def fit_poisson(totals: DataFrame) -> DataFrame:
    """Fit ``medals ~ Poisson(exp(intercept + slope * ln(entries)))``, keeping groups without medals.

    Rows are pre-aggregated by entry count, which leaves the likelihood unchanged and lets the solver iterate
    over a small histogram. The coefficients are null if the likelihood has no unique finite maximum.
    """
    histogram = materialize(
        totals.filter("entries > 0")
        .groupBy("entries")
        .agg(count("*").alias("points"), avg("medals").alias("mean_medals"))
    )
    bounds = histogram.selectExpr(
        "ifnull(sum(points), 0) AS n_points",
        "min(entries) AS smallest",
        "max(entries) AS largest",
        "min(IF(mean_medals > 0, entries, NULL)) AS smallest_winner",
        "max(IF(mean_medals > 0, entries, NULL)) AS largest_winner",
    )
    intercept, slope = (
        _fit_poisson_coefficients(histogram)
        if _has_finite_mle(bounds.first())
        else (None, None)
    )
    return bounds.select(
        "n_points",
        lit(intercept).cast("double").alias("intercept"),
        lit(slope).cast("double").alias("slope"),
    )


def _has_finite_mle(bounds: Row) -> bool:
    """Check that a finite MLE exists. The slope diverges if all medals are at one extreme of the entry counts."""
    if bounds.smallest_winner is None:
        return False
    return (
        bounds.smallest < bounds.largest_winner
        and bounds.smallest_winner < bounds.largest
    )


def _fit_poisson_coefficients(histogram: DataFrame) -> tuple[float, float]:
    assembler = VectorAssembler(inputCols=["log_entries"], outputCol="features")
    estimator = GeneralizedLinearRegression(
        family="poisson",
        labelCol="mean_medals",
        weightCol="points",
        maxIter=200,
        tol=1e-8,
    )
    model = estimator.fit(
        assembler.transform(histogram.withColumn("log_entries", ln("entries")))
    )
    return float(model.intercept), float(model.coefficients[0])
