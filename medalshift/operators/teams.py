"""Team event detection and team size lookups.

The team size lookup grows with the number of events, so it has no broadcast hint. It is joined only to rows
already aggregated by event, where even the most frequent join key has at most one row per region and sport.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    struct,
)

from medalshift.config import DEFAULTS
from medalshift.functions.columns import medal_indicator


def find_multi_gold_events(golds: DataFrame) -> DataFrame:
    """Return the (sport, event, year) groups with more than one row in ``golds``. Supports streaming input."""
    return (
        golds.groupBy("sport", "event", "year")
        .agg(count("*").alias("golds"))
        .filter("golds > 1")
    )


def team_events(fact: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Return events that awarded multiple golds in any year. Ties also match; use ``exclude`` to omit them."""
    events = find_multi_gold_events(fact.filter("gold = 1")).select("event").distinct()
    event = col("event")
    return (
        events.filter(event.isNull() | ~event.isin(list(exclude)))
        if exclude
        else events
    )


def listed_sizes(
    team_sizes: DataFrame,
    default: int = DEFAULTS.default_team_size,
    largest_only: bool = False,
) -> DataFrame:
    """Return each event's distinct integer team sizes, or only the largest. Null sizes become ``default``."""
    int_size = coalesce(col("team_size").cast("int"), lit(default))
    sizes = team_sizes.select("event", int_size.alias("team_size"))
    if largest_only:
        return sizes.groupBy("event").agg(F.max("team_size").alias("team_size"))
    return sizes.distinct()


def with_team_size(
    df: DataFrame,
    team_sizes: DataFrame,
    default: int = DEFAULTS.default_team_size,
    largest_only: bool = False,
) -> DataFrame:
    """Add ``team_size``, using ``default`` for unmatched events. Rows fan out if an event has multiple sizes."""
    joined = df.join(listed_sizes(team_sizes, default, largest_only), "event", "left")
    return joined.select(
        *df.columns, coalesce("team_size", lit(default)).alias("team_size")
    )


def event_team_sizes(
    fact: DataFrame,
    team_sizes: DataFrame,
    default: int = DEFAULTS.default_team_size,
    largest_only: bool = False,
) -> DataFrame:
    """Return one row per event and team size for all events in the fact table."""
    return with_team_size(
        fact.select("event").distinct(), team_sizes, default, largest_only
    )


def adjust_medals_by_team_size(totals: DataFrame, team_sizes: DataFrame) -> DataFrame:
    """Divide each event's ``medals`` by its largest team size (at least 1), so a team medal counts about once."""
    sized_totals = with_team_size(totals, team_sizes, largest_only=True)
    return sized_totals.withColumn(
        "medals", expr("medals / greatest(team_size, 1)")
    ).drop("team_size")


def team_adjusted_medals(
    fact: DataFrame, team_sizes: DataFrame, by: Sequence[str] = ("region",)
) -> DataFrame:
    """Sum medals per group, counting each team medal about once. Groups without medals get 0."""
    totals = fact.groupBy(*by, "event").agg(F.sum(medal_indicator()).alias("medals"))
    return (
        adjust_medals_by_team_size(totals, team_sizes)
        .groupBy(*by)
        .agg(F.sum("medals").alias("adjusted_medals"))
    )


def derive_team_sizes(
    entries: DataFrame, gold_label: str = DEFAULTS.medal_labels.gold
) -> DataFrame:
    """Infer each event's team size as the most common size of its winning squads, taking the larger on a tie.

    A squad is the distinct gold medallists of one committee in one year, so duplicate rows and golds shared
    between committees do not inflate the size. Events usually won by a single athlete are excluded.
    """
    squad_key = ["event", "year", "noc"]
    winners = entries.filter(col("medal") == gold_label).dropna(
        subset=["athlete_id", *squad_key]
    )
    squads = winners.groupBy(*squad_key).agg(count_distinct("athlete_id").alias("size"))
    frequencies = squads.groupBy("event", "size").agg(count("*").alias("squads"))
    events = frequencies.groupBy("event").agg(
        max_by("size", struct("squads", "size")).alias("team_size"),
        F.sum("squads").alias("squads"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
    )
    return events.filter("team_size > 1")
