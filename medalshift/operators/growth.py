"""Growth metrics for results and participation after the pivot year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, inline, when, zeroifnull

from medalshift.config import DEFAULTS, PERIODS, EditionCounts, Weights
from medalshift.functions.columns import baseline, gain, period_of, ratio
from medalshift.operators.panel import (
    PANEL_MEASURES,
    RATES,
    medal_rates,
    named,
    pivot_by_period,
)
from medalshift.operators.relational import filter_by_values, sum_by
from medalshift.operators.teams import adjust_medals_by_team_size


def absolute_growth(
    rates: DataFrame, by: Sequence[str], weights: Weights = DEFAULTS.weights
) -> DataFrame:
    """Rank groups by their summed ``post`` medal rates minus the weighted baseline.

    ``rate_before`` is the unweighted sum of the two earlier periods, so growth is not ``rate_after - rate_before``.
    """
    growth = sum_by(rates, by, RATES).select(
        *by,
        F.expr("rate_pre + rate_pivot AS rate_before"),
        F.expr("rate_post AS rate_after"),
        gain("rate", weights).alias("medal_growth"),
    )
    return growth.orderBy(desc("medal_growth"))


def relative_growth(
    rates: DataFrame,
    by: Sequence[str],
    weights: Weights = DEFAULTS.weights,
    smoothing: float = DEFAULTS.rate_smoothing,
) -> DataFrame:
    """Rank groups by the growth of the ``post`` rate relative to its baseline, summed over their events.

    An event with no medals contributes -1. With a zero baseline the denominator is just ``smoothing``, so an event's
    first medal dominates the sum.
    """
    change = (
        ratio("rate_post", baseline("rate_pre", "rate_pivot", weights), smoothing) - 1
    )
    return (
        rates.groupBy(*by)
        .agg(F.sum(change).alias("medal_growth"))
        .orderBy(desc("medal_growth"))
    )


def entry_growth_index(
    per_edition: DataFrame,
    by: Sequence[str] = ("region",),
    weights: Weights = DEFAULTS.weights,
    smoothing: float = DEFAULTS.entry_smoothing,
) -> DataFrame:
    """Rank groups by the summed ratio of ``post`` to baseline entries per edition.

    The index grows with the number of events.
    """
    index = ratio("avg_post", baseline("avg_pre", "entries_pivot", weights), smoothing)
    return (
        per_edition.groupBy(*by)
        .agg(F.sum(index).alias("entry_growth"))
        .orderBy(desc("entry_growth"))
    )


def entry_shift(
    panel: DataFrame,
    by: Sequence[str] = ("region",),
    weights: Weights = DEFAULTS.weights,
) -> DataFrame:
    """Compute ``1 - baseline / entries_post`` per group, sorted with the largest decline first.

    The totals are not averaged per edition, so constant participation scores 0.15 with the default config.
    """
    shift = 1 - ratio(baseline("entries_pre", "entries_pivot", weights), "entries_post")
    totals = sum_by(panel, by, [f"entries_{period}" for period in PERIODS])
    entries_before = F.expr("entries_pre + entries_pivot AS entries_before")
    shifts = totals.select(
        *by, entries_before, "entries_pivot", "entries_post", shift.alias("entry_shift")
    )
    return shifts.orderBy("entry_shift")


def medals_before_after(panel: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum medals up to and including the pivot year, and after it, sorted by the grouping keys."""
    totals = panel.groupBy(*by).agg(
        F.expr("sum(medals_pre + medals_pivot) AS medals_before"),
        F.expr("sum(medals_post) AS medals_after"),
    )
    return totals.orderBy(*by)


def pooled_rates(panel: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's medals per entry as a ratio of sums, which gives larger events more weight."""
    return medal_rates(sum_by(panel, by, PANEL_MEASURES))


def open_panel_growth(
    totals: DataFrame, weights: Weights = DEFAULTS.weights
) -> DataFrame:
    """Compute medal growth per region over all its events, using a rate of 0 for periods with no entries."""
    events = pivot_by_period(named(totals), ["region", "event"])
    flagged_events = events.selectExpr(
        "*",
        "coalesce(medals_pre, medals_pivot) IS NULL AS is_new",
        "medals_post IS NULL AS has_ended",
    )
    return (
        medal_rates(flagged_events)
        .fillna(0.0, RATES)
        .groupBy("region")
        .agg(
            count("*").alias("events"),
            count_if("is_new").alias("new_events"),
            count_if("has_ended").alias("ended_events"),
            F.sum(gain("rate", weights)).alias("medal_growth"),
        )
    )


def team_adjusted_growth(
    totals: DataFrame,
    team_sizes: DataFrame,
    counts: EditionCounts = DEFAULTS.edition_counts,
    weights: Weights = DEFAULTS.weights,
    by: Sequence[str] = ("region", "sport"),
    members: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each group's growth in medals per edition, counting a team medal approximately once.

    If ``members`` is given, only those regions are included. An empty ``by`` aggregates them into a single row.
    """
    filtered_totals = (
        totals if members is None else filter_by_values(totals, "region", members)
    )
    averages = pivot_by_period(
        adjust_medals_by_team_size(filtered_totals, team_sizes), by, ["medals"]
    ).select(
        *by,
        (zeroifnull("medals_pre") / counts.pre).alias("avg_pre"),
        zeroifnull("medals_pivot").alias("avg_pivot"),
        (zeroifnull("medals_post") / counts.post).alias("avg_post"),
    )
    return averages.withColumn("growth", gain("avg", weights))


def growth_by_level(
    adjusted_growth: DataFrame,
    bloc_label: str = DEFAULTS.bloc_label,
    cohort: Sequence[str] = DEFAULTS.cohort,
    weights: Weights = DEFAULTS.weights,
) -> DataFrame:
    """Aggregate and rank ``team_adjusted_growth`` at the ``region``, ``group`` and ``group_sport`` levels.

    ``level`` distinguishes grouping-set nulls from nulls in the data. All levels sum to the same total.
    """
    with_group = adjusted_growth.withColumn(
        "region_group", region_group(bloc_label, cohort)
    )
    grouping_sets = [
        ["region_group", "region"],
        ["region_group"],
        ["region_group", "sport"],
    ]
    totals = with_group.groupingSets(
        grouping_sets, "region_group", "region", "sport"
    ).agg(
        F.expr(
            "CASE grouping_id() WHEN 1 THEN 'region' WHEN 2 THEN 'group_sport' ELSE 'group' END AS level"
        ),
        *[F.sum(f"avg_{period}").alias(f"avg_{period}") for period in PERIODS],
    )
    with_growth = totals.select(
        "level", *totals.drop("level").columns, gain("avg", weights).alias("growth")
    )
    return with_growth.orderBy("level", desc("growth"))


def decompose_medal_change(
    totals: DataFrame,
    counts: EditionCounts = DEFAULTS.edition_counts,
    weights: Weights = DEFAULTS.weights,
) -> DataFrame:
    """Decompose each region's change in medals per edition into four additive components.

    For events entered in both the baseline and ``post`` periods, ``from_participation`` is the change in entries at
    the baseline medal rate and ``from_success`` is the effect of the rate change. For any other event, the whole
    change is attributed to ``from_events_left`` or ``from_events_taken_up``.
    """
    events = pivot_by_period(named(totals), ["region", "event"]).fillna(
        0, PANEL_MEASURES
    )
    (medals_before, medals_after), (entries_before, entries_after) = (
        (
            baseline(col(f"{name}_pre") / counts.pre, f"{name}_pivot", weights),
            col(f"{name}_post") / counts.post,
        )
        for name in ("medals", "entries")
    )
    change = medals_after - medals_before
    rate_before = ratio(medals_before, entries_before)
    is_dropped = entries_after == 0
    is_retained = (entries_before > 0) & (entries_after > 0)
    components = {
        "medal_change": change,
        "from_participation": when(
            is_retained, (entries_after - entries_before) * rate_before
        ),
        "from_success": when(is_retained, medals_after - entries_after * rate_before),
        "from_events_taken_up": when(~is_retained & ~is_dropped, change),
        "from_events_left": when(is_dropped, change),
    }
    return events.groupBy("region").agg(
        *[zeroifnull(F.sum(expr)).alias(name) for name, expr in components.items()]
    )


def athlete_growth(
    region_years: DataFrame,
    pivot_year: int = DEFAULTS.pivot_year,
    counts: EditionCounts = DEFAULTS.edition_counts,
    weights: Weights = DEFAULTS.weights,
    smoothing: float = DEFAULTS.entry_smoothing,
) -> DataFrame:
    """Rank regions by the ratio of ``post`` to baseline distinct athletes per edition. Includes new regions."""
    with_period = region_years.filter("year IS NOT NULL").withColumn(
        "period", period_of(pivot_year)
    )
    averages = pivot_by_period(with_period, ["region"], ["athletes"]).select(
        "region",
        (zeroifnull("athletes_pre") / counts.pre).alias("avg_pre"),
        zeroifnull("athletes_pivot").alias("athletes_pivot"),
        (zeroifnull("athletes_post") / counts.post).alias("avg_post"),
    )
    growth = ratio(
        "avg_post", baseline("avg_pre", "athletes_pivot", weights), smoothing
    )
    return averages.withColumn("growth_ratio", growth).orderBy(desc("growth_ratio"))


def region_group(
    bloc_label: str = DEFAULTS.bloc_label, cohort: Sequence[str] = DEFAULTS.cohort
) -> Column:
    """Classify each row's region as ``bloc``, ``cohort`` or ``other``."""
    region = col("region")
    return (
        when(region == bloc_label, "bloc")
        .when(region.isin(list(cohort)), "cohort")
        .otherwise("other")
    )


def difference_in_differences(
    totals: DataFrame,
    bloc_label: str = DEFAULTS.bloc_label,
    cohort: Sequence[str] = DEFAULTS.cohort,
    weights: Weights = DEFAULTS.weights,
) -> DataFrame:
    """Compute the difference in differences of bloc and cohort medal rates, with all other regions as the control."""
    with_group = totals.filter("region IS NOT NULL").withColumn(
        "region_group", region_group(bloc_label, cohort)
    )
    rates = medal_rates(pivot_by_period(with_group, ["region_group"]))
    # At most three rows remain, so collecting them into one array is safe.
    collected = rates.withColumn("rate_change", gain("rate", weights)).agg(
        F.expr("collect_list(struct(*)) AS groups"),
        F.expr("max(IF(region_group = 'other', rate_change, NULL)) AS control"),
    )
    with_control = collected.select(inline("groups"), "control")
    return with_control.withColumn(
        "excess_change", F.expr("rate_change - control")
    ).drop("control")
