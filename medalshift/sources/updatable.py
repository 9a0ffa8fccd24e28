"""Parquet tables that support crash-safe, in-place updates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, concat_ws, lit
from pyspark.sql.types import StructType

from medalshift.session import configured
from medalshift.sources import files
from medalshift.sources.journal import Journal
from medalshift.sources.partitioned import build_overwrite_writer
from medalshift.sources.warehouse import Warehouse, schema_to_ddl, to_sql_literal

GENERATION_MARKER = "_generation_"
COMPACTION_THRESHOLD = 16

# Rare editions produce many small files. Spark's default 4 MB open cost would skew the real work onto a few tasks.
BALANCED_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


class DoubleBufferedTable:
    """A table that can be safely overwritten by a query that reads from it.

    Writes alternate between two directories. A rewrite fills the inactive one and then commits it with a generation
    marker, so a failed job leaves the live data intact and the files alone identify the current generation.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self._schema = schema
        self._partition_by = list(partition_by)
        files.make_folder(warehouse.spark, warehouse.folder(name))
        self.generation = max(self._marked_generations(), default=0)
        self._point_catalog()

    @property
    def live_folder(self) -> str:
        """The data directory of the current generation."""
        return self._folder(self.generation)

    @property
    def is_new(self) -> bool:
        """Whether nothing has been written to the table yet."""
        return not files.list_names(self.warehouse.spark, self.live_folder)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        return self.warehouse.table(self.name)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        folder = self._folder(self.generation + 1)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(folder, partitionBy=self._partition_by or None)
        files.touch(
            self.warehouse.spark, f"{folder}/{GENERATION_MARKER}{self.generation + 1}"
        )
        self.generation += 1
        self._point_catalog()

    def _folder(self, generation: int) -> str:
        return (
            f"{self.warehouse.folder(self.name)}/{'odd' if generation % 2 else 'even'}"
        )

    def _marked_generations(self) -> list[int]:
        names = [
            name
            for parity in (0, 1)
            for name in files.list_names(self.warehouse.spark, self._folder(parity))
        ]
        return [
            int(name.removeprefix(GENERATION_MARKER))
            for name in names
            if name.startswith(GENERATION_MARKER)
        ]

    def _point_catalog(self) -> None:
        self.warehouse.forget(self.name)
        self.warehouse.declare(
            self.name, self._schema, self._partition_by, self.live_folder
        )


class Partition(NamedTuple):
    """Partition key identifying one edition within one load."""

    load_id: int
    edition: str


class PartitionedTable:
    """A table that atomically adds or replaces any set of partitions without rewriting the others.

    Each partition alternates between two slots. A write fills the inactive slots and then commits a journal entry
    listing the live ones, so a failed job never exposes a partial write. The caller's ``progress`` counters are
    committed in the same entry, which keeps them consistent with the data.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        warehouse.require_undropped(name)
        self.warehouse = warehouse
        self.name = name
        self._schema = f"{schema}, slot int, load_id int, edition string"
        self._journal = Journal(warehouse.spark, f"{warehouse.folder(name)}/_journal")
        state = self._journal.latest() or {"generation": 0, "progress": {}, "parts": []}
        self.generation: int = state["generation"]
        self.progress: dict[str, int] = state["progress"]
        self._live = {
            Partition(*partition): (slot, generation)
            for *partition, slot, generation in state["parts"]
        }
        self._point_catalog()

    def parts(self, written_after: int = 0) -> set[Partition]:
        """Return the non-empty partitions, optionally only those written after the given generation."""
        return {
            partition
            for partition, (_, generation) in self._live.items()
            if generation > written_after
        }

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return the current rows, including ``load_id`` and ``edition``, optionally filtered to ``partitions``."""
        df = self.warehouse.table(self.name).drop("slot")
        return df if partitions is None else df.filter(_is_in_partitions(partitions))

    def write(
        self, df: DataFrame, replacing: Collection[Partition] = (), **progress: int
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``replacing``."""
        first_slot_partitions = {
            partition for partition, (slot, _) in self._live.items() if slot == 0
        }
        observation = Observation()
        output_df = df.withColumn(
            "slot", _is_in_partitions(first_slot_partitions).cast("int")
        )
        writer = build_overwrite_writer(
            output_df.observe(
                observation, collect_set(_partition_name()).alias("parts")
            ),
            "dynamic",
        )
        with configured(self.warehouse.spark, BALANCED_SCAN_SETTINGS):
            writer.parquet(
                self.warehouse.folder(self.name),
                partitionBy=["slot", *Partition._fields],
            )
        written_partitions = [
            Partition(int(load_id), edition)
            for load_id, edition in (
                name.split("/", 1) for name in observation.get["parts"]
            )
        ]

        generation = self.generation + 1
        progress = self.progress | progress
        live_partitions = {
            partition: metadata
            for partition, metadata in self._live.items()
            if partition not in replacing
        }
        live_partitions |= {
            partition: (int(partition in first_slot_partitions), generation)
            for partition in written_partitions
        }
        manifest = [
            [*partition, *metadata] for partition, metadata in live_partitions.items()
        ]
        self._journal.add(
            {"generation": generation, "progress": progress, "parts": manifest}
        )
        self.generation, self.progress, self._live = (
            generation,
            progress,
            live_partitions,
        )
        self._point_catalog()

    def _point_catalog(self) -> None:
        self.warehouse.forget(self.name)
        self.warehouse.declare(
            self.name, self._schema, ["slot", *Partition._fields], resume=False
        )
        if self._live:
            partition_specs = " ".join(
                f"PARTITION (slot = {slot}, load_id = {partition.load_id}, edition = {to_sql_literal(partition.edition)})"
                for partition, (slot, _) in self._live.items()
            )
            self.warehouse.spark.sql(
                f"ALTER TABLE {self.warehouse.qualified(self.name)} ADD {partition_specs}"
            )


def _partition_name() -> Column:
    return concat_ws("/", *Partition._fields)


def _is_in_partitions(partitions: Collection[Partition]) -> Column:
    return _partition_name().isin(
        [f"{partition.load_id}/{partition.edition}" for partition in partitions]
    )


class KeyedTable:
    """A merge-on-read table with one row per key, including null keys. Upsert cost scales with the changed rows.

    Each upsert writes one ``version`` partition of ``<name>_versions``. The ``<name>`` view merges version 0 with
    the latest change for each key, and after ``compact_after`` upserts the result is compacted into version 0.
    Upserts are idempotent, so a completed or interrupted upsert is safe to retry.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)
        self.columns = schema.fieldNames()
        self._compact_after = compact_after
        self._versions = DoubleBufferedTable(
            warehouse,
            f"{name}_versions",
            f"{schema_to_ddl(schema)}, is_deleted boolean, version int",
            ["version"],
        )
        warehouse.create_view(name, self._overlay_query(), replace=True)

    def read(self) -> DataFrame:
        """Return the current rows."""
        if self._next_version() > 1:
            return self.warehouse.table(self.name)
        return (
            self._versions.read()
            .filter("version = 0 AND NOT is_deleted")
            .select(*self.columns)
        )

    def upsert(self, df: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert ``df``, treating rows that match ``delete_where`` as deletes. Keys in ``df`` must be unique."""
        version = self._next_version()
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        changes_df = df.select(*self.columns, is_deleted.alias("is_deleted"))
        changes_df.write.parquet(f"{self._versions.live_folder}/version={version}")
        self.warehouse.spark.catalog.recoverPartitions(
            self.warehouse.qualified(self._versions.name)
        )
        if version >= self._compact_after:
            self._versions.rewrite(
                self.read().selectExpr("*", "false AS is_deleted", "0 AS version")
            )

    def _next_version(self) -> int:
        names = files.list_names(self.warehouse.spark, self._versions.live_folder)
        return max(
            (
                int(name.split("=")[1]) + 1
                for name in names
                if name.startswith("version=")
            ),
            default=0,
        )

    def _overlay_query(self) -> str:
        versions_table = self.warehouse.qualified(self._versions.name)
        columns = ", ".join(self.columns)
        return f"""
            WITH newest AS (
                SELECT max_by(struct({columns}, is_deleted), version) AS change
                FROM {versions_table} WHERE version > 0 GROUP BY {", ".join(self.keys)}
            ), changes AS (SELECT change.* FROM newest)
            SELECT {columns} FROM {versions_table} AS base
            LEFT ANTI JOIN changes ON {" AND ".join(f"base.{key} <=> changes.{key}" for key in self.keys)}
            WHERE version = 0 AND NOT is_deleted
            UNION ALL
            SELECT {columns} FROM changes WHERE NOT is_deleted"""
