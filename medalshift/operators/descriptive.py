"""Descriptive medal and participation reports built from the fact table.

Windows and collected lists only run over aggregates with one row per region or per year, never over raw entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    desc,
    expr,
    inline,
    lag,
    lead,
    lit,
    rank,
    struct,
    when,
)

from medalshift.config import DEFAULTS
from medalshift.functions.columns import medal_indicator, period_of, ratio
from medalshift.operators.relational import filter_by_values, pivot_sum, top_k

MEDAL_TYPES = ("gold", "silver", "bronze")


def medal_totals(fact: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Count medals by type and in total for each group with at least one medal. Supports streaming."""
    sum_exprs = [F.sum(medal_type).alias(medal_type) for medal_type in MEDAL_TYPES]
    return (
        fact.filter(medal_indicator() > 0)
        .groupBy(*by)
        .agg(*sum_exprs)
        .withColumn("total_medals", medal_indicator())
    )


def leaderboard(medals: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Rank groups with at least one medal by descending total. Accepts rows or aggregates with a ``medals`` column."""
    totals = (
        medals.filter("medals > 0")
        .groupBy(*by)
        .agg(F.sum("medals").alias("total_medals"))
    )
    return totals.orderBy(desc("total_medals"))


def top_regions_by_year(medals: DataFrame, k: int = DEFAULTS.top_regions) -> DataFrame:
    """Return yearly medal totals for the top ``k`` regions, including years they entered without winning.

    The null region can count toward ``k`` but is excluded from the output. Each region's few yearly totals are
    collected into an array before ranking, which avoids a second scan.
    """
    yearly_totals = medals.groupBy("region", "year").agg(
        F.sum("medals").alias("total_medals")
    )
    region_totals = yearly_totals.groupBy("region").agg(
        F.sum("total_medals").alias("overall"),
        collect_list(struct("year", "total_medals")).alias("years"),
    )
    top_regions = top_k(
        region_totals.filter("overall > 0"), "overall", k, tiebreak="region"
    )
    return (
        top_regions.filter("region IS NOT NULL")
        .select("region", inline("years"))
        .orderBy("region", "year")
    )


def athlete_snapshots(
    fact: DataFrame,
    years: Sequence[int] = DEFAULTS.snapshot_years,
    smoothing: float = DEFAULTS.snapshot_smoothing,
) -> DataFrame:
    """Count distinct athletes per region in each of ``years``, with the ratio of the last count to the smoothed first.

    Entries with a null id count as one athlete. Regions that appear only in other years are kept with zero counts;
    their rows are deduplicated to one per region before the shuffle.
    """
    is_snapshot_year = col("year").isin(list(years))
    athletes = fact.select(
        "region",
        *[
            when(is_snapshot_year, col(name)).alias(name)
            for name in ("year", "athlete_id")
        ],
    ).distinct()
    counts = pivot_sum(
        athletes,
        ["region"],
        "year",
        {f"athletes_{year}": year for year in years},
        lit(1),
    )
    change_ratio = ratio(f"athletes_{years[-1]}", f"athletes_{years[0]}", smoothing)
    return counts.withColumn("change_ratio", change_ratio).orderBy(desc("change_ratio"))


def gold_snapshots(
    fact: DataFrame, years: Sequence[int] = DEFAULTS.snapshot_years
) -> DataFrame:
    """Count gold medals per sport and region in each of ``years``, for regions with at least one."""
    golds = filter_by_values(fact, "year", years).filter("gold = 1")
    counts = pivot_sum(
        golds,
        ["sport", "region"],
        "year",
        {f"gold_{year}": year for year in years},
        lit(1),
    )
    return counts.orderBy("sport", desc(f"gold_{years[-1]}"))


def dominant_regions(
    fact: DataFrame, years: Sequence[int] = DEFAULTS.snapshot_years
) -> DataFrame:
    """Return the region with the most gold medals per sport and year, and its share of them. Ties are kept."""
    golds = filter_by_values(fact, "year", years).filter(
        "gold = 1 AND sport IS NOT NULL AND region IS NOT NULL"
    )
    counts = golds.groupBy("sport", "year", "region").agg(count("*").alias("golds"))
    window = Window.partitionBy("sport", "year")
    with_shares = counts.withColumns(
        {
            "gold_share": ratio("golds", F.sum("golds").over(window)),
            "most": F.max("golds").over(window),
        }
    )
    return with_shares.filter("golds = most").drop("most")


def medals_and_athletes(
    fact: DataFrame, by: Sequence[str] = ("region", "year")
) -> DataFrame:
    """Return the medal total and exact distinct athlete count per group.

    The distinct count shuffles on both group and athlete, so a large region is spread across all tasks.
    """
    return fact.groupBy(*by).agg(
        F.sum(medal_indicator()).alias("medals"),
        count_distinct("athlete_id").alias("athletes"),
    )


def member_breakdown(
    unmerged_fact: DataFrame,
    members: Sequence[str] = DEFAULTS.bloc_members,
    pivot_year: int = DEFAULTS.pivot_year,
) -> DataFrame:
    """Return each member's totals and share of the group's medals per period.

    Expects a fact table built without merging the bloc.
    """
    member_rows = filter_by_values(unmerged_fact, "region", members).filter(
        "year IS NOT NULL"
    )
    totals = member_rows.groupBy(
        period_of(pivot_year).alias("period"), col("region").alias("member")
    ).agg(
        F.sum(medal_indicator()).alias("medals"),
        count("athlete_id").alias("entries"),
        count_distinct("athlete_id").alias("athletes"),
    )
    return totals.withColumn(
        "medal_share",
        ratio("medals", F.sum("medals").over(Window.partitionBy("period"))),
    )


def medal_rollup(fact: DataFrame) -> DataFrame:
    """Roll up medals, entries and distinct athletes to event, sport, region and grand total.

    ``level`` distinguishes rollup nulls from nulls in the data.
    """
    level_expr = "CASE grouping_id() WHEN 0 THEN 'event' WHEN 1 THEN 'sport' WHEN 3 THEN 'region' ELSE 'total' END"
    totals = fact.rollup("region", "sport", "event").agg(
        expr(level_expr).alias("level"),
        F.sum(medal_indicator()).alias("medals"),
        count("athlete_id").alias("entries"),
        count_distinct("athlete_id").alias("athletes"),
    )
    return totals.select(
        "level", "region", "sport", "event", "medals", "entries", "athletes"
    )


def edition_medal_table(fact: DataFrame) -> DataFrame:
    """Build each year's ranked medal table. Medals are deduplicated per NOC and event, so a team medal counts once."""
    medal_rows = fact.filter(medal_indicator() > 0).dropna(
        subset=["year", "region", "event"]
    )
    distinct_medals = medal_rows.select(
        "year", "region", "noc", "event", *MEDAL_TYPES
    ).distinct()
    rank_window = Window.partitionBy("year").orderBy(
        *[desc(medal_type) for medal_type in MEDAL_TYPES]
    )
    totals = medal_totals(distinct_medals, ["year", "region"])
    return totals.select(
        "year", "region", *MEDAL_TYPES, rank().over(rank_window).alias("place")
    )


def athlete_turnover(fact: DataFrame) -> DataFrame:
    """Count new, returning, transferred and departing athletes per region and year.

    ``debutants`` have no earlier appearance, ``returners`` represented this region in their most recent earlier year,
    and the rest are ``arrivals``. ``leavers`` never appear for the region again. Entries are deduplicated first, so
    an athlete's window partition has at most one row per region and year.
    """
    appearances = fact.select("athlete_id", "region", "year").dropna().distinct()
    ranked = appearances.withColumn(
        "number", dense_rank().over(Window.partitionBy("athlete_id").orderBy("year"))
    )
    athlete_region_window = Window.partitionBy("athlete_id", "region").orderBy("year")
    with_lag_lead = ranked.withColumns(
        {
            "previous": lag("number").over(athlete_region_window),
            "following": lead("number").over(athlete_region_window),
        }
    )
    return with_lag_lead.groupBy("region", "year").agg(
        expr("count(*) AS athletes"),
        expr("count_if(number = 1) AS debutants"),
        expr("count_if(previous = number - 1) AS returners"),
        expr(
            "count_if(number > 1 AND previous IS DISTINCT FROM number - 1) AS arrivals"
        ),
        expr("count_if(following IS NULL) AS leavers"),
    )
