"""Apply a feed of corrections to the entries and diff the resulting totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from medalshift.operators.relational import anti_join
from medalshift.sources.inputs import ENTRY_COLUMNS

# Join key that matches an update to the entry it corrects.
UPDATE_KEY = ("athlete_id", "games", "event")


def is_valid_update() -> Column:
    """Return whether an update has a supported ``kind``, a complete key and a ``decided_at``. Never null."""
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in ("kind", *UPDATE_KEY, "decided_at")
    )
    return expr(f"{not_null_condition} AND kind IN ('put', 'remove')")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per key by ``decided_at``, breaking ties by highest id. Supports streaming.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in updates.columns if name not in UPDATE_KEY]
    latest = max_by(struct(*value_columns), struct("decided_at", "update_id"))
    # Spark sorts by the grouping keys for this aggregate. Putting event first keeps its long strings adjacent, so
    # shuffle data and stored output compress better. In streaming, the checkpoint fixes the key order.
    keys = UPDATE_KEY if updates.isStreaming else ("event", "games", "athlete_id")
    return (
        updates.filter(is_valid_update())
        .groupBy(*keys)
        .agg(latest.alias("winner"))
        .select(*UPDATE_KEY, "winner.*")
    )


def filter_newer_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` updates newer than any ``existing`` one for their key. Both have one row per key."""
    version = struct("decided_at", "update_id")
    joined = incoming.join(
        existing.select(*UPDATE_KEY, version.alias("earlier")), list(UPDATE_KEY), "left"
    )
    return joined.filter(col("earlier").isNull() | (version > col("earlier"))).drop(
        "earlier"
    )


def apply_updates(entries: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Merge ``latest_updates`` into the entries: delete all rows with a matching key, then insert one per ``put``.

    This operation is idempotent.
    """
    unchanged = anti_join(entries, latest_updates.select(*UPDATE_KEY), UPDATE_KEY)
    return unchanged.select(*ENTRY_COLUMNS).union(
        latest_updates.filter("kind = 'put'").select(*ENTRY_COLUMNS)
    )


def diff_totals(
    old: DataFrame, new: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the groups whose summed measures differ, with ``<measure>_old`` and ``<measure>_new`` columns.

    A group missing from one side has nulls for that side. A union and a single aggregation replace a
    full outer join, so null keys match and neither input needs to be pre-aggregated.
    """
    sides = [
        df.selectExpr(
            *keys, *[f"{measure} AS {measure}_{suffix}" for measure in measures]
        )
        for suffix, df in (("old", old), ("new", new))
    ]
    combined = sides[0].unionByName(sides[1], allowMissingColumns=True)
    totals = combined.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in combined.columns if name not in keys]
    )
    return totals.filter(
        " OR ".join(
            f"{measure}_old IS DISTINCT FROM {measure}_new" for measure in measures
        )
    )
