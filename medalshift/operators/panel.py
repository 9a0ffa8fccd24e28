"""Aggregate totals before, in and after the pivot year, and reshape them into wide-format panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, inline

from medalshift.config import DEFAULTS, PERIODS, EditionCounts
from medalshift.functions.columns import period_of, ratio
from medalshift.operators.relational import sum_by

GROUP = ("region", "sport", "event")
TOTALS_KEY = ("period", *GROUP)
MEASURES = ("medals", "entries")
PANEL_MEASURES = tuple(
    f"{measure}_{period}" for period in PERIODS for measure in MEASURES
)
RATES = tuple(f"rate_{period}" for period in PERIODS)


def period_rows(fact: DataFrame, pivot_year: int = DEFAULTS.pivot_year) -> DataFrame:
    """Return each fact row's period, medal count and entry count (1 if it has an athlete id, otherwise 0).

    The columns match those of ``period_totals``. Downstream aggregations accept either, and passing these
    unaggregated rows saves a shuffle.
    """
    return (
        _select_measures(fact)
        .select(period_of(pivot_year).alias("period"), "*")
        .drop("year")
    )


def period_totals(fact: DataFrame, pivot_year: int = DEFAULTS.pivot_year) -> DataFrame:
    """Sum medals and entries per period, region, sport and event in a single scan. Supports streaming."""
    return sum_by(period_rows(fact, pivot_year), TOTALS_KEY, MEASURES)


def lasting_events(totals: DataFrame) -> DataFrame:
    """Return one row per non-null region-event pair present in all three periods, as input to ``balanced_panel``.

    The ``sports`` array holds the totals for each sport the event was recorded under. It almost always has one
    element, and its size is bounded by the number of sports regardless of entry count. This aggregation avoids a
    three-way self-join and its two extra scans.
    """
    grouped = pivot_by_period(named(totals), GROUP).groupBy("region", "event")
    is_balanced = " AND ".join(f"count(entries_{period}) > 0" for period in PERIODS)
    sports = f"collect_list(struct(sport, {', '.join(PANEL_MEASURES)}))"
    return (
        grouped.agg(expr(f"{sports} AS sports"), expr(f"{is_balanced} AS lasts"))
        .filter("lasts")
        .drop("lasts")
    )


def balanced_panel(events: DataFrame) -> DataFrame:
    """Explode the output of ``lasting_events`` into a wide panel of the three periods, preserving extra columns.

    The sport comes from the pivot period and is not matched across periods, so an event recorded under several sports
    yields the Cartesian product of its per-period totals. Any joins on the event should happen before this step.
    """
    extra_columns = [
        name for name in events.columns if name not in ("region", "event", "sports")
    ]
    for period in PERIODS:
        exploded = events.selectExpr("*", f"explode(sports) AS in_{period}")
        events = exploded.filter(f"in_{period}.entries_{period} IS NOT NULL")
    measures = [
        f"in_{period}.{measure}_{period}" for period in PERIODS for measure in MEASURES
    ]
    return events.selectExpr(
        "region", "in_pivot.sport", "event", *measures, *extra_columns
    )


def aggregate_events_by_pivot(fact: DataFrame, pivot_years: Sequence[int]) -> DataFrame:
    """Return one row per non-null region-event pair with its period totals for each pivot year.

    The result is the input to ``build_panels_by_pivot``. All pivot years are nested in one row, so they need only
    one scan and two shuffles, the same as a single panel.
    """
    years = [f"{year:d}" for year in sorted(set(pivot_years))]

    def build_totals_expr(year: str) -> str:
        sum_exprs = [
            f"sum(IF(year {comparison} {year}, {measure}, NULL)) AS {measure}_{period}"
            for period, comparison in zip(PERIODS, "<=>", strict=True)
            for measure in MEASURES
        ]
        return f"struct(sport, {', '.join(sum_exprs)}) AS at_{year}"

    totals_by_pivot = expr(
        f"struct({', '.join(map(build_totals_expr, years))}) AS split"
    )
    per_sport = named(_select_measures(fact)).groupBy(*GROUP).agg(totals_by_pivot)
    events = per_sport.groupBy("region", "event").agg(
        collect_list("split").alias("splits")
    )
    pivot_structs = ", ".join(
        f"struct({year} AS pivot_year, splits.at_{year} AS sports)" for year in years
    )
    return events.selectExpr("region", "event", f"array({pivot_structs}) AS pivots")


def build_panels_by_pivot(events: DataFrame) -> DataFrame:
    """Build a ``balanced_panel`` for each ``pivot_year`` in the output of ``aggregate_events_by_pivot``."""
    return balanced_panel(events.select("*", inline("pivots")).drop("pivots"))


def named(df: DataFrame) -> DataFrame:
    """Drop rows with a null region or event, since they cannot be tracked across periods."""
    return df.filter("region IS NOT NULL AND event IS NOT NULL")


def pivot_by_period(
    totals: DataFrame, by: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Pivot to one row per group with ``<measure>_<period>`` sums. All groups are kept; missing periods are null."""
    sum_exprs = [
        expr(f"sum(IF(period = '{period}', {measure}, NULL)) AS {measure}_{period}")
        for period in PERIODS
        for measure in measures
    ]
    return totals.groupBy(*by).agg(*sum_exprs)


def medal_rates(panel: DataFrame) -> DataFrame:
    """Replace the panel's measures with medals per entry for each period, or null where there are no entries."""
    rates = {
        f"rate_{period}": ratio(f"medals_{period}", f"entries_{period}")
        for period in PERIODS
    }
    return panel.withColumns(rates).drop(*PANEL_MEASURES, "team_size")


def entries_per_edition(
    panel: DataFrame, counts: EditionCounts = DEFAULTS.edition_counts
) -> DataFrame:
    """Average entries over the editions held in each period, whether or not the region attended them."""
    return panel.select(
        *GROUP,
        (col("entries_pre") / counts.pre).alias("avg_pre"),
        "entries_pivot",
        (col("entries_post") / counts.post).alias("avg_post"),
    )


def attrition(totals: DataFrame) -> DataFrame:
    """Summarize the events that the balanced panel keeps and drops, by region and period presence pattern.

    ``pattern`` has a 1 or 0 for each period in order: ``001`` is an event entered only after the pivot year, and
    ``110`` is one no longer entered after it.
    """
    pattern_expr = " || ".join(
        f"IF(medals_{period} IS NULL, '0', '1')" for period in PERIODS
    )
    total_exprs = [
        expr(
            " + ".join(f"ifnull(sum({measure}_{period}), 0)" for period in PERIODS)
        ).alias(measure)
        for measure in MEASURES
    ]
    return (
        pivot_by_period(totals, ["region", "event"])
        .withColumn("pattern", expr(pattern_expr))
        .withColumn(
            "kept", expr("pattern = '111' AND region IS NOT NULL AND event IS NOT NULL")
        )
        .groupBy("region", "pattern", "kept")
        .agg(count("*").alias("events"), *total_exprs)
    )


def _select_measures(fact: DataFrame) -> DataFrame:
    measures = [
        "gold + silver + bronze AS medals",
        "int(athlete_id IS NOT NULL) AS entries",
    ]
    return fact.filter("year IS NOT NULL").selectExpr("year", *GROUP, *measures)
