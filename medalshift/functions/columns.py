"""Row-level expressions. All use built-in Spark functions and none raises in ANSI mode."""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, lit, try_divide, when

from medalshift.config import DEFAULTS, EDITION_PATTERN, MedalLabels, Weights


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return expressions unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(*conditions: Column) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def flag(*conditions: Column) -> Column:
    """Return 1 if all conditions are true, and 0 if any is false or null."""
    return when(all_of(*conditions), 1).otherwise(0)


def recode(column: Column | str, members: Sequence[str], label: str) -> Column:
    """Replace values in ``members`` with ``label``, leaving other values and nulls unchanged."""
    value = as_column(column)
    return when(value.isin(*members), label).otherwise(value) if members else value


def ratio(
    numerator: Column | str, denominator: Column | str, smoothing: float = 0.0
) -> Column:
    """Return ``numerator / (denominator + smoothing)`` as a double, or null if the divisor is 0."""
    return try_divide(
        numerator,
        as_column(denominator) + float(smoothing) if smoothing else denominator,
    )


def baseline(
    pre: Column | str, pivot: Column | str, weights: Weights = DEFAULTS.weights
) -> Column:
    """Return the weighted sum of ``pre`` and ``pivot`` that the ``post`` period is compared with."""
    return as_column(pre) * float(weights.pre) + as_column(pivot) * float(weights.pivot)


def gain(measure: str, weights: Weights = DEFAULTS.weights) -> Column:
    """Return ``<measure>_post`` minus the baseline of ``<measure>_pre`` and ``<measure>_pivot``."""
    return col(f"{measure}_post") - baseline(
        f"{measure}_pre", f"{measure}_pivot", weights
    )


def period_of(pivot_year: int) -> Column:
    """Map ``year`` to ``pre``, ``pivot`` or ``post``. A null year maps to null."""
    year = col("year")
    return (
        when(year < pivot_year, "pre")
        .when(year == pivot_year, "pivot")
        .when(year > pivot_year, "post")
    )


def medal_indicator() -> Column:
    """Return 1 if the fact row has a medal, otherwise 0."""
    return expr("gold + silver + bronze")


def has_medal(labels: MedalLabels = DEFAULTS.medal_labels) -> Column:
    """Check whether the ``medal`` column matches one of the medal labels."""
    return col("medal").isin(*labels)


def has_valid_edition() -> Column:
    """Check whether the ``games`` column is a well-formed edition label."""
    return col("games").rlike(rf"\A{EDITION_PATTERN}\z")


def parse_strict_integer(column: Column | str, data_type: str) -> Column:
    """Parse a string of digits with an optional sign as ``data_type``, returning null on other input or overflow.

    This is stricter than a plain cast, which also accepts surrounding whitespace.
    """
    value = as_column(column)
    return when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast(data_type))


def constant(value: list, data_type: str) -> Column:
    """Encode a list of any size or depth as a single literal, keeping its values out of Spark's generated code."""
    return from_json(lit(json.dumps(value)), data_type)
