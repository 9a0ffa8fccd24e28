"""Streaming jobs that consume the corrections feed, whose messages may be late, out of order or redelivered."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from medalshift.operators.corrections import UPDATE_KEY, get_latest_updates
from medalshift.sources.warehouse import Warehouse
from medalshift.streaming.runtime import (
    start_upsert_stream,
    start_distinct_count_stream,
)

LATEST_UPDATES = "latest_updates"
DAILY_UPDATES = "daily_updates"
WATERMARK_DELAY = timedelta(hours=24)


def keep_latest_updates(
    updates: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest update per key into ``latest_updates``. An older decision never overwrites a newer one."""
    return start_upsert_stream(
        get_latest_updates(updates), warehouse, LATEST_UPDATES, UPDATE_KEY, interval
    )


def keep_daily_updates(
    updates: DataFrame,
    warehouse: Warehouse,
    late_after: timedelta = WATERMARK_DELAY,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain distinct counts of updates, removals and late updates by decision date and sport in ``daily_updates``."""
    messages_df = updates.filter("decided_at IS NOT NULL").select(
        "update_id",
        "sport",
        col("decided_at").cast("date").alias("decided_day"),
        expr("kind = 'remove' AS is_removal"),
        (col("sent_at") - col("decided_at") > late_after).alias("is_late"),
    )
    counts = {
        "updates": count("*"),
        "removals": count_if("is_removal"),
        "late_updates": count_if("is_late"),
    }
    return start_distinct_count_stream(
        messages_df,
        warehouse,
        DAILY_UPDATES,
        ["decided_day", "sport"],
        counts,
        interval,
    )
