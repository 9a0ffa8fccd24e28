"""Aggregate expressions. All support partial aggregation, so no task has to collect an entire group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regr_sxx, regr_sxy, regr_syy, sqrt, try_divide, when

from medalshift.functions.columns import as_column


def sum_where(condition: Column, measure: Column | str) -> Column:
    """Sum ``measure`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, as_column(measure)).otherwise(0))


def exact_sum(measure: Column | str) -> Column:
    """Sum doubles as decimals with scale 18, so the result is bit-identical regardless of row order."""
    return F.sum(as_column(measure).cast("decimal(38,18)")).cast("double")


def has_multiple_values(measure: Column | str) -> Column:
    """Check whether the group has at least two distinct values, avoiding the floating-point error of a variance."""
    return F.min(measure) < F.max(measure)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    Returns null for fewer than two such rows or a constant measure, where Spark's ``corr`` raises in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    is_defined = has_multiple_values(when(y.isNotNull(), x)) & has_multiple_values(
        when(x.isNotNull(), y)
    )
    return when(
        is_defined, try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    )
