"""Refresh stored results after their inputs are corrected, and report what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from medalshift.config import DEFAULTS, StudyConfig
from medalshift.functions.columns import medal_indicator
from medalshift.operators.corrections import (
    apply_updates,
    diff_totals,
    get_latest_updates,
)
from medalshift.operators.fact import build_fact
from medalshift.operators.panel import MEASURES, TOTALS_KEY, period_rows
from medalshift.operators.relational import repartition_for_write, filter_by_values
from medalshift.plans.deliveries import reenrich_appended_loads
from medalshift.plans.tables import FACT, FACT_PARTITIONS, stored_fact
from medalshift.sources.scratch import materialize, materialize_as_parquet
from medalshift.sources.updatable import KeyedTable
from medalshift.sources.warehouse import Warehouse

PERIOD_TOTALS = "period_totals"
TOTAL_CHANGES = "period_total_changes"


def totals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the keyed table that stores the period totals."""
    schema = "period string, region string, sport string, event string, medals bigint, entries bigint"
    return KeyedTable(warehouse, PERIOD_TOTALS, StructType.fromDDL(schema), TOTALS_KEY)


def refresh_period_totals(
    totals: KeyedTable,
    entries: DataFrame,
    updates: DataFrame,
    regions: DataFrame,
    config: StudyConfig = DEFAULTS,
) -> DataFrame:
    """Recompute ``totals`` from ``entries`` with ``updates`` applied, and return the groups that changed.

    Only changed groups are written. All groups are recomputed, with partial aggregation before the shuffle, so it
    does not matter how stale the stored totals are or whether an earlier merge or refresh applied the updates.
    """
    latest_updates = materialize_as_parquet(
        get_latest_updates(filter_by_values(updates, "games", config.editions))
    )
    corrected = apply_updates(
        filter_by_values(entries, "games", config.editions), latest_updates
    )
    new_rows = period_rows(build_fact(corrected, regions, config), config.pivot_year)

    changes = totals.warehouse.replace(
        TOTAL_CHANGES, diff_totals(totals.read(), new_rows, TOTALS_KEY, MEASURES)
    )
    updated_totals = changes.withColumnsRenamed(
        {f"{measure}_new": measure for measure in MEASURES}
    )
    totals.upsert(updated_totals, delete_where=col("entries").isNull())
    return changes


def refresh_lookup(
    warehouse: Warehouse,
    entries: DataFrame,
    regions: DataFrame,
    config: StudyConfig = DEFAULTS,
) -> DataFrame:
    """Rebuild the fact table with a new lookup, and return the regions whose row or medal counts changed.

    ``entries`` is the input of the initial load. Files appended since then are re-enriched too and remain in the
    manifest. The rebuild does not depend on the existing fact rows, so a failed run is safe to retry.
    """
    old_totals = materialize(_region_totals(stored_fact(warehouse)))
    regions = materialize_as_parquet(regions)
    rebuilt_fact = repartition_for_write(build_fact(entries, regions, config), "year")
    warehouse.overwrite_partition(FACT, FACT_PARTITIONS, 0, rebuilt_fact)
    reenrich_appended_loads(warehouse, regions, config)
    new_totals = _region_totals(stored_fact(warehouse))
    changes = diff_totals(
        old_totals, new_totals, ["region"], ["rows", "medals"]
    ).fillna(0)
    return changes.select("region", "rows_old", "rows_new", "medals_old", "medals_new")


def _region_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("region").agg(
        count("*").alias("rows"), F.sum(medal_indicator()).alias("medals")
    )
