"""The entries table for all editions, and the jobs that append to it and merge corrections."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from medalshift.config import EDITION_PATTERN
from medalshift.functions.columns import has_valid_edition
from medalshift.operators.corrections import (
    UPDATE_KEY,
    apply_updates,
    is_valid_update,
    filter_newer_updates,
    get_latest_updates,
)
from medalshift.operators.relational import repartition_for_write, anti_join
from medalshift.sources.inputs import ENTRY_COLUMNS, ENTRY_SCHEMA
from medalshift.sources.updatable import KeyedTable, Partition, PartitionedTable
from medalshift.sources.warehouse import Warehouse, schema_to_ddl

ENTRIES = "entries"
DECISIONS = "entry_decisions"
INVALID_UPDATES = "unusable_updates"

DECISION_SCHEMA = f"update_id bigint, kind string, {ENTRY_SCHEMA}, decided_at timestamp_ntz, merge_id int"


class StoredEntries:
    """The ``entries`` table: all ingested rows with every merged correction applied.

    The latest update per key, including deletes, is kept in ``entry_decisions``, so the result does not depend on
    the order of loads and corrections or on how the feed is batched. The rows cannot be rebuilt from another source,
    and live data is never modified in place. Rows are partitioned by edition, with all malformed labels grouped together.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.table = PartitionedTable(warehouse, ENTRIES, ENTRY_SCHEMA)
        self._decisions = KeyedTable(
            warehouse, DECISIONS, StructType.fromDDL(DECISION_SCHEMA), UPDATE_KEY
        )

    @property
    def loads(self) -> int:
        """The number of loads appended so far."""
        return self.table.progress.get("loads", 0)

    def read(self) -> DataFrame:
        """Return all stored entries."""
        return self.table.read().select(*ENTRY_COLUMNS)

    def store(self, entries: DataFrame) -> None:
        """Overwrite the table with ``entries``, applying any recorded corrections."""
        self.table.write(
            _repartition_by_edition(apply_updates(entries, self._decisions.read())),
            self.table.parts(),
        )

    def append(self, entries: DataFrame) -> None:
        """Append rows as the next load without rewriting any file. Keys with a recorded correction are skipped."""
        uncorrected = anti_join(
            entries, self._decisions.read().select(*UPDATE_KEY), UPDATE_KEY
        )
        self.table.write(
            _repartition_by_edition(uncorrected, self.loads + 1), loads=self.loads + 1
        )

    def merge(self, updates: DataFrame, initial: DataFrame | None = None) -> None:
        """Apply updates that supersede those recorded for their key, rewriting only the affected editions.

        ``updates`` can be any subset of the feed, and merging is idempotent. Invalid updates are quarantined in
        ``unusable_updates``. Updates are recorded before they are applied, so the next merge completes an interrupted
        one. If nothing has been stored yet, the merge starts from ``initial``, which avoids writing it twice.
        """
        merge_id = self.table.progress.get("merges", 0) + 1
        self._set_aside(updates.filter(~is_valid_update()))
        update_columns = [
            name for name in self._decisions.columns if name != "merge_id"
        ]
        newer_updates = filter_newer_updates(
            get_latest_updates(updates.select(*update_columns)), self._decisions.read()
        )
        self._decisions.upsert(newer_updates.withColumn("merge_id", lit(merge_id)))
        pending = self._decisions.read().filter(col("merge_id") == merge_id)

        if initial is not None and self.table.generation == 0:
            entries, affected_partitions = initial, set()
        else:
            affected_partitions = self._parts_of(
                [
                    row.edition
                    for row in pending.select(_edition_partition_column())
                    .distinct()
                    .collect()
                ]
            )
            entries = self.table.read(affected_partitions)
        self.table.write(
            _with_partition_columns(apply_updates(entries, pending)),
            affected_partitions,
            merges=merge_id,
        )

    def reload_edition(self, entries: DataFrame, games: str) -> None:
        """Overwrite one edition with its rows in ``entries``, even if there are none. Other editions are untouched."""
        if not re.fullmatch(EDITION_PATTERN, games):
            raise ValueError(f"{games!r} is not an edition such as '1988 Winter'")
        edition_entries, updates = (
            df.filter(col("games") == games) for df in (entries, self._decisions.read())
        )
        self.table.write(
            _with_partition_columns(apply_updates(edition_entries, updates)),
            self._parts_of([games]),
        )

    def _parts_of(self, editions: Collection[str]) -> set[Partition]:
        return {
            partition
            for partition in self.table.parts()
            if partition.edition in editions
        }

    def _set_aside(self, invalid_updates: DataFrame) -> None:
        self.warehouse.declare(INVALID_UPDATES, schema_to_ddl(invalid_updates.schema))
        existing_ids = (
            self.warehouse.table(INVALID_UPDATES).select("update_id").distinct()
        )
        self.warehouse.insert(
            INVALID_UPDATES, anti_join(invalid_updates, existing_ids, ["update_id"])
        )


def _edition_partition_column() -> Column:
    """Return the ``edition`` partition column. Only 20,000 labels are valid, which bounds the partitions per load."""
    return when(has_valid_edition(), col("games")).otherwise("other").alias("edition")


def _with_partition_columns(entries: DataFrame, load_id: int = 0) -> DataFrame:
    return entries.select(
        *ENTRY_COLUMNS, lit(load_id).alias("load_id"), _edition_partition_column()
    )


def _repartition_by_edition(entries: DataFrame, load_id: int = 0) -> DataFrame:
    """Repartition by edition to avoid small files: loads mix editions, so each task would write a file per edition."""
    return repartition_for_write(_with_partition_columns(entries, load_id), "edition")
