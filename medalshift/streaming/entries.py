"""Streaming jobs that maintain tables from the fact rows that ``build_fact`` derives from incoming entries.

Each job returns its running query. When restarted on the same warehouse, it resumes without data loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from medalshift.config import DEFAULTS
from medalshift.functions.columns import all_of
from medalshift.operators import descriptive, panel, teams
from medalshift.sources.updatable import KeyedTable
from medalshift.sources.warehouse import Warehouse
from medalshift.streaming.runtime import (
    SMALL_STATE_PARTITIONS,
    start_upsert_stream,
    start_distinct_count_stream,
    start_update_stream,
    build_checkpointed_writer,
)

LIVE_FACT = "live_fact"
LEADERBOARD = "live_leaderboard"
PERIOD_TOTALS = "live_period_totals"
REGION_ATHLETES = "live_region_athletes"
TEAM_EVENTS = "live_team_events"


def ingest_fact(
    fact: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append the fact stream to ``live_fact``.

    Readers see only committed micro-batches and need ``REFRESH TABLE`` to pick up those added since their last read.
    """
    writer = build_checkpointed_writer(
        fact, warehouse, LIVE_FACT, interval
    ).partitionBy("year")
    return writer.toTable(
        warehouse.qualified(LIVE_FACT), "parquet", path=warehouse.folder(LIVE_FACT)
    )


def keep_leaderboard(
    fact: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each region's medal counts, by type and in total, in ``live_leaderboard``."""
    return start_upsert_stream(
        descriptive.medal_totals(fact),
        warehouse,
        LEADERBOARD,
        ["region"],
        interval,
        SMALL_STATE_PARTITIONS,
    )


def keep_period_totals(
    fact: DataFrame,
    warehouse: Warehouse,
    pivot_year: int = DEFAULTS.pivot_year,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the period totals, the input to every growth report, in ``live_period_totals``."""
    return start_upsert_stream(
        panel.period_totals(fact, pivot_year),
        warehouse,
        PERIOD_TOTALS,
        panel.TOTALS_KEY,
        interval,
    )


def keep_region_athletes(
    fact: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the exact count of distinct athletes per region and year in ``live_region_athletes``."""
    athletes_df = fact.filter("athlete_id IS NOT NULL").select(
        "region", "year", "athlete_id"
    )
    aggregations = {"athletes": count("*")}
    return start_distinct_count_stream(
        athletes_df,
        warehouse,
        REGION_ATHLETES,
        ["region", "year"],
        aggregations,
        interval,
    )


def watch_team_events(
    golds: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each (sport, event, year) into ``live_team_events`` as soon as it has a second gold medal.

    Each key has one row: ``reported_in`` keeps the first batch ID, while later gold medals increment ``golds``.
    """
    keys = ["sport", "event", "year"]
    multi_gold_df = teams.find_multi_gold_events(golds)
    table = KeyedTable(
        warehouse,
        TEAM_EVENTS,
        multi_gold_df.selectExpr("*", "0L AS reported_in").schema,
        keys,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read()
        joined_df = batch_df.join(
            existing_df,
            all_of(*[batch_df[key].eqNullSafe(existing_df[key]) for key in keys]),
            "left",
        )
        table.upsert(
            joined_df.select(
                batch_df["*"],
                coalesce("reported_in", lit(batch_id)).alias("reported_in"),
            )
        )

    return start_update_stream(multi_gold_df, table, upsert_batch, interval)
