"""Incrementally maintain a stored study so it matches a full rebuild as files, corrections and lookups arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from medalshift.config import DEFAULTS, StudyConfig
from medalshift.operators.fact import FACT_COLUMNS, FACT_SCHEMA, build_fact_from_slice
from medalshift.operators.relational import repartition_for_write, filter_by_values
from medalshift.plans import deliveries
from medalshift.plans.stored_entries import StoredEntries
from medalshift.plans.study import Study
from medalshift.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat
from medalshift.sources.inputs import SCHEMAS
from medalshift.sources.journal import Journal
from medalshift.sources.updatable import (
    Partition,
    PartitionedTable,
    DoubleBufferedTable,
)
from medalshift.sources.warehouse import Warehouse

REGIONS = "current_regions"
TEAM_SIZES = "current_team_sizes"
FILES = "current_files"
FACT = "current_fact"
GROWTH = "current_growth"

GROWTH_SCHEMA = (
    "region string, rate_before double, rate_after double, medal_growth double"
)


class CurrentStudy:
    """A warehouse's ``entries``, ``current_fact`` and ``current_growth`` tables and their dependencies.

    Each update method is one run that needs only its own input and refreshes the fact table and report. Runs are
    idempotent and may execute in any order. A failed run loses no stored rows: its input is committed atomically,
    and the next run refreshes any stale tables.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        settings = _settings_journal(warehouse).latest()
        if settings is None:
            raise FileNotFoundError(f"{warehouse.root} holds no study to keep current")
        self.warehouse = warehouse
        self.config = StudyConfig.from_dict(settings)
        self._entries = StoredEntries(warehouse)
        self._regions, self._team_sizes = _lookup_tables(warehouse)
        self._fact = PartitionedTable(warehouse, FACT, FACT_SCHEMA)
        self._growth = DoubleBufferedTable(warehouse, GROWTH, GROWTH_SCHEMA)

    @classmethod
    def create(
        cls,
        warehouse: Warehouse,
        entries: DataFrame,
        regions: DataFrame,
        team_sizes: DataFrame,
        config: StudyConfig = DEFAULTS,
    ) -> CurrentStudy:
        """Create the study if it does not exist. An existing study is kept, including all later updates."""
        if _settings_journal(warehouse).latest() is None:
            StoredEntries(warehouse).store(entries)
            stored_regions, stored_sizes = _lookup_tables(warehouse)
            stored_regions.rewrite(regions.select("noc", "region"))
            stored_sizes.rewrite(
                team_sizes.select("event", col("team_size").cast("int"))
            )
            _settings_journal(warehouse).add(config.to_dict())
        study = cls(warehouse)
        study._catch_up()
        return study

    def fact(self) -> DataFrame:
        """Return the stored fact table."""
        return self._fact.read().select(*FACT_COLUMNS)

    def medal_growth(self) -> DataFrame:
        """Return the stored report of medal growth by region."""
        return self._growth.read()

    def add_files(
        self,
        source_paths: str | list[str],
        csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
        files_per_load: int = deliveries.FILES_PER_LOAD,
    ) -> None:
        """Ingest the entry files in ``source_paths`` whose names have not been loaded before."""
        spark = self.warehouse.spark
        self.warehouse.declare(
            FILES, "file_name string, path string, load_id int", ["load_id"]
        )

        def read_manifest() -> DataFrame:
            """Return only the files of committed loads, since files are recorded before their entries are written."""
            return self.warehouse.table(FILES).filter(
                col("load_id") <= self._entries.loads
            )

        for batch in deliveries.iter_new_file_batches(
            deliveries.list_source_files(spark, source_paths),
            read_manifest,
            files_per_load,
        ):
            self.warehouse.overwrite_partition(
                FILES,
                ["load_id"],
                self._entries.loads + 1,
                spark.createDataFrame(batch),
            )
            self._entries.append(deliveries.read_files(spark, batch, csv_format))
        self._catch_up()

    def correct(self, updates: DataFrame) -> None:
        """Merge a batch from the correction feed. Its corrections also apply to late-arriving rows."""
        self._entries.merge(updates)
        self._catch_up()

    def replace_lookup(self, regions: DataFrame) -> None:
        """Overwrite the stored region lookup with a new version."""
        self._regions.rewrite(regions.select("noc", "region"))
        self._catch_up()

    def _catch_up(self) -> None:
        """Recompute the fact partitions whose entries or lookup have changed, then refresh the report."""
        entries = self._entries.table
        source_generations = self._fact.progress
        has_same_lookup = source_generations.get("regions") == self._regions.generation
        changed_partitions = entries.parts(
            written_after=source_generations["entries"] if has_same_lookup else 0
        )
        changed_entries = filter_by_values(
            entries.read(changed_partitions), "games", self.config.editions
        ).drop("games")
        self._fact.write(
            repartition_for_write(
                build_fact_from_slice(
                    changed_entries, self._regions.read(), self.config
                ),
                *Partition._fields,
            ),
            replacing=changed_partitions | (self._fact.parts() - entries.parts()),
            entries=entries.generation,
            regions=self._regions.generation,
        )
        self._growth.rewrite(
            Study(self.fact(), self._team_sizes.read(), self.config).medal_growth()
        )


def _settings_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.root}/_current_settings")


def _lookup_tables(
    warehouse: Warehouse,
) -> tuple[DoubleBufferedTable, DoubleBufferedTable]:
    regions = DoubleBufferedTable(warehouse, REGIONS, SCHEMAS["regions"])
    return regions, DoubleBufferedTable(
        warehouse, TEAM_SIZES, "event string, team_size int"
    )
