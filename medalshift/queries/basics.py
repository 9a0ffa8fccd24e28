"""Basic queries, each demonstrating one transformation used to build the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, ifnull, lit, ln

from medalshift.config import DEFAULTS, PERIODS, StudyConfig
from medalshift.functions.columns import baseline, flag, medal_indicator, ratio, recode
from medalshift.operators import relational
from medalshift.operators.descriptive import medal_totals, medals_and_athletes
from medalshift.operators.panel import MEASURES, period_rows, pivot_by_period
from medalshift.operators.regression import correlate
from medalshift.operators.teams import listed_sizes, with_team_size
from medalshift.queries.common import read_fact, read_slice
from medalshift.sources.inputs import read_table
from medalshift.sources.scratch import materialize_as_parquet

# Filters and projections


def start_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the athlete, committee, edition and event of each entry, using readable aliases."""
    entries = read_table(spark, data_dir, "entries")
    return entries.selectExpr(
        "athlete_name AS athlete", "noc AS committee", "games AS edition", "event"
    )


def cohort_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fact table to the cohort's regions."""
    return relational.filter_by_values(
        read_fact(spark, data_dir), "region", DEFAULTS.cohort
    )


def later_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's gold medal entries after the pivot year."""
    is_gold = col("medal") == DEFAULTS.medal_labels.gold
    return read_slice(spark, data_dir).filter(
        is_gold & (col("year") > DEFAULTS.pivot_year)
    )


def medal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each entry's medal, keeping the original column."""
    medals = read_table(spark, data_dir, "entries").select("athlete_id", "medal")
    return relational.one_hot_encode(medals, "medal", DEFAULTS.medal_labels._asdict())


def snapshot_gold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one gold medal flag per snapshot year for each fact row."""
    is_gold = col("gold") == 1
    flags = [
        flag(is_gold, col("year") == year).alias(f"gold_{year}")
        for year in DEFAULTS.snapshot_years
    ]
    return read_fact(spark, data_dir).select("athlete_id", "sport", "region", *flags)


def reported_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original region and the reporting region of each study entry."""
    unmerged_fact = read_fact(spark, data_dir, StudyConfig(bloc_members=()))
    reporting_region = recode("region", DEFAULTS.bloc_members, DEFAULTS.bloc_label)
    return unmerged_fact.select(
        "athlete_id", "noc", "region", reporting_region.alias("reported_as")
    )


def best_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly totals into each region's year count and maximum yearly medal count."""
    yearly_totals = _aggregate_totals(read_fact(spark, data_dir), "region", "year")
    return yearly_totals.groupBy("region").agg(
        count("*").alias("years"), F.max("medals").alias("most_medals")
    )


# Joins and unions


def entry_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entry's region across all editions; unmatched committees get null."""
    entries = read_table(spark, data_dir, "entries").select(
        "noc", "athlete_id", "games"
    )
    return relational.lookup(entries, read_table(spark, data_dir, "regions"), ["noc"])


def sized_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join event totals to team sizes, defaulting missing sizes to 1."""
    return with_team_size(
        _aggregate_totals(read_fact(spark, data_dir), "event"),
        read_table(spark, data_dir, "team_sizes"),
    )


def lasting_sports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the region-sport pairs present in all three periods."""
    join_keys = ["region", "sport"]
    return relational.inner_join_all(
        _period_tables(read_fact(spark, data_dir), join_keys), join_keys
    )


def listed_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join event totals to team sizes, returning one row per event and listed size."""
    team_sizes = listed_sizes(read_table(spark, data_dir, "team_sizes"))
    return _aggregate_totals(read_fact(spark, data_dir), "event").join(
        team_sizes, "event"
    )


def years_of_gold_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals for regions with at least one gold medal in any year."""
    fact = read_fact(spark, data_dir)
    gold_regions = fact.filter("gold = 1").select("region").distinct()
    return _aggregate_totals(fact, "region", "year").join(
        gold_regions, "region", "left_semi"
    )


def medals_against_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's totals with the means across all regions."""
    mean_exprs = {"mean_medals": avg("medals"), "mean_entries": avg("entries")}
    return relational.with_global_aggregates(
        _aggregate_totals(read_fact(spark, data_dir), "region"), mean_exprs
    )


def stacked_sport_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-sport totals of the three periods."""
    unioned = relational.union_all(
        _period_tables(read_fact(spark, data_dir), ["sport"])
    )
    return unioned.toDF("sport", *MEASURES)


# Aggregations


def medals_by_sport_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count medals per region, sport and year."""
    return (
        read_fact(spark, data_dir)
        .groupBy("region", "sport", "year")
        .agg(F.sum(medal_indicator()).alias("medals"))
    )


def entries_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries with a non-null athlete ID per region and sport."""
    return (
        read_fact(spark, data_dir)
        .groupBy("region", "sport")
        .agg(count("athlete_id").alias("entries"))
    )


def athletes_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count medals and distinct athletes per sport."""
    return medals_and_athletes(read_fact(spark, data_dir), ["sport"])


def programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct events held at each edition."""
    return (
        read_table(spark, data_dir, "entries")
        .select("games", "sport", "event")
        .distinct()
    )


def snapshot_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each region's medal counts into one column per snapshot year."""
    year_by_column = {f"medals_{year}": year for year in DEFAULTS.snapshot_years}
    return relational.pivot_sum(
        read_fact(spark, data_dir),
        ["region"],
        "year",
        year_by_column,
        medal_indicator(),
    )


def strong_sports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region-sport pairs with more than one gold or at least ten medals."""
    return medal_totals(read_fact(spark, data_dir), ["region", "sport"]).filter(
        "gold > 1 OR total_medals >= 10"
    )


def bloc_sport_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals per region and sport, then filter to the bloc."""
    return _aggregate_totals(read_fact(spark, data_dir), "region", "sport").filter(
        col("region") == DEFAULTS.bloc_label
    )


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total medals, total entries and the mean entry year across the study."""
    return read_fact(spark, data_dir).agg(
        F.sum(medal_indicator()).alias("medals"),
        count("athlete_id").alias("entries"),
        avg("year").alias("mean_year"),
    )


def correlation_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between regional medal and entry counts for each sport."""
    return correlate(
        _aggregate_totals(read_fact(spark, data_dir), "sport", "region"),
        [("medals", "entries")],
        ["sport"],
    )


def region_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medals per entry and golds minus bronzes for each region."""
    medals_per_entry = ratio(F.sum(medal_indicator()), count("athlete_id")).alias(
        "medals_per_entry"
    )
    gold_surplus = (F.sum("gold") - F.sum("bronze")).alias("gold_surplus")
    return (
        read_fact(spark, data_dir).groupBy("region").agg(medals_per_entry, gold_surplus)
    )


# Ranking


def sport_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per sport and region, ordered by sport and descending medal count."""
    return _aggregate_totals(read_fact(spark, data_dir), "sport", "region").orderBy(
        "sport", desc("medals")
    )


def most_decorated(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` athletes by medal count."""
    medals = medal_totals(
        read_fact(spark, data_dir).filter("athlete_id IS NOT NULL"), ["athlete_id"]
    )
    return relational.top_k(medals, "total_medals", k, tiebreak="athlete_id")


# Derived columns


def medal_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's weighted medal baseline; null if the pre or pivot period is missing."""
    period_medals = pivot_by_period(
        period_rows(read_fact(spark, data_dir)), ["region"], ["medals"]
    )
    return period_medals.select(
        "region", baseline("medals_pre", "medals_pivot").alias("baseline")
    )


def entries_per_medal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's raw and smoothed entries per medal; the raw ratio is null for zero medals."""
    return _aggregate_totals(read_fact(spark, data_dir), "region").select(
        "region",
        ratio("entries", "medals").alias("plain"),
        ratio("entries", "medals", 0.1).alias("smoothed"),
    )


def log_yearly_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the natural log of each region's yearly medal count; null for zero medals."""
    yearly_totals = _aggregate_totals(read_fact(spark, data_dir), "region", "year")
    return yearly_totals.select("region", "year", ln("medals").alias("log_medals"))


def filled_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's medal, filling nulls with ``NA``."""
    entries = read_table(spark, data_dir, "entries")
    return entries.select(
        "athlete_id", "games", ifnull("medal", lit("NA")).alias("medal")
    )


def _aggregate_totals(fact: DataFrame, *group_cols: str) -> DataFrame:
    return fact.groupBy(*group_cols).agg(
        F.sum(medal_indicator()).alias("medals"), count("athlete_id").alias("entries")
    )


def _period_tables(fact: DataFrame, group_cols: list[str]) -> list[DataFrame]:
    """Return one totals DataFrame per period, with period-suffixed measures, scanning the fact table once."""
    totals = materialize_as_parquet(
        relational.sum_by(period_rows(fact), ["period", *group_cols], MEASURES)
    )
    return [
        totals.filter(col("period") == period).selectExpr(
            *group_cols, *[f"{name} AS {name}_{period}" for name in MEASURES]
        )
        for period in PERIODS
    ]
