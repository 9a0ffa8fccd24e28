"""Incremental, exactly-once ingestion of entry files into the fact table.

Each load writes one ``load_id`` partition and then records its files in a manifest. A load that fails between
these steps is not recorded, so the next one reuses its ID and overwrites its partition. Rows are also staged
before the region lookup join, so they can be re-enriched with a new lookup later.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace

from medalshift.config import DEFAULTS, StudyConfig
from medalshift.operators.fact import build_fact_from_slice, filter_editions
from medalshift.operators.relational import repartition_for_write
from medalshift.plans.tables import FACT, FACT_PARTITIONS, declare_fact
from medalshift.sources.csv_files import (
    ENTRY_LAYOUT,
    FILE_FOLDER_PREFIX,
    DEFAULT_CSV_FORMAT,
    CsvFormat,
)
from medalshift.sources.partitioned import build_overwrite_writer
from medalshift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MANIFEST_TABLE = "loaded_files"
FILES_PER_LOAD = 10_000


def append_new_files(
    warehouse: Warehouse,
    source_paths: str | list[str],
    regions: DataFrame,
    config: StudyConfig = DEFAULTS,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    files_per_load: int = FILES_PER_LOAD,
) -> int:
    """Append the files in ``source_paths`` whose names have not been loaded, and return the file count.

    Files already in the manifest are not read. A backlog is processed in batches of ``files_per_load``.
    """
    declare_fact(warehouse)
    appended_count = 0
    for batch in iter_new_file_batches(
        list_source_files(warehouse.spark, source_paths),
        lambda: loaded_files(warehouse),
        files_per_load,
    ):
        load_id = _get_last_load_id(warehouse) + 1
        entries = filter_editions(
            read_files(warehouse.spark, batch, csv_format), config.editions
        )
        entries.write.parquet(
            staging_path := f"{_slices_folder(warehouse)}/load_id={load_id}",
            mode="overwrite",
        )
        fact = build_fact_from_slice(
            warehouse.spark.read.schema(entries.schema).parquet(staging_path),
            regions,
            config,
        )
        warehouse.overwrite_partition(
            FACT, FACT_PARTITIONS, load_id, repartition_for_write(fact, "year")
        )
        # Write a single file per load so the manifest update is atomic.
        record_loaded_files(
            warehouse, warehouse.spark.createDataFrame(batch).coalesce(1), load_id
        )
        log.info("Load %d added %d files", load_id, batch.num_rows)
        appended_count += batch.num_rows
    return appended_count


def list_source_files(spark: SparkSession, source_paths: str | list[str]) -> DataFrame:
    """Return the ``file_name`` and ``path`` of each source file, listed once without reading its contents.

    A ``file_name=<name>`` directory of part files counts as one file.
    """
    part_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source_paths)
    )
    path = regexp_replace("path", f"(/{FILE_FOLDER_PREFIX}[^/]+)/[^/]+$", "$1")
    name = regexp_extract(path, f"/(?:{FILE_FOLDER_PREFIX})?([^/]+)$", 1)
    return part_files.select(name.alias("file_name"), path.alias("path")).distinct()


def iter_new_file_batches(
    source_files: DataFrame, read_manifest: Callable[[], DataFrame], files_per_load: int
) -> Iterator[pa.Table]:
    """Yield batches of ``source_files`` not yet in the manifest. The caller must record each batch there.

    Files are identified by name, so two new files with the same name raise ``ValueError`` to avoid losing one.
    """
    files_by_name = source_files.groupBy("file_name").agg(
        F.min("path").alias("path"), F.max("path").alias("other_path")
    )
    while True:
        batch = (
            files_by_name.join(read_manifest(), "file_name", "left_anti")
            .limit(files_per_load)
            .toArrow()
        )
        for duplicate in batch.filter(
            pc.field("path") != pc.field("other_path")
        ).to_pylist():
            raise ValueError(
                f"{duplicate['path']} and {duplicate['other_path']} have the same name; rename or withdraw one"
            )
        if batch.num_rows:
            yield batch.drop_columns("other_path")
        if batch.num_rows < files_per_load:
            return


def get_escaped_paths(file_listing: pa.Table) -> list[str]:
    """Return the paths in ``file_listing`` with glob characters escaped for Spark's readers."""
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for path in file_listing["path"].to_pylist()
    ]


def read_files(
    spark: SparkSession,
    file_listing: pa.Table,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Read entries from exactly the files in ``file_listing``."""
    return csv_format.read(spark, get_escaped_paths(file_listing), ENTRY_LAYOUT)


def reenrich_appended_loads(
    warehouse: Warehouse, regions: DataFrame, config: StudyConfig = DEFAULTS
) -> None:
    """Rebuild the fact rows of all appended loads with a new region lookup. The manifest is unchanged."""
    if last_load_id := _get_last_load_id(warehouse):
        staged = warehouse.spark.read.parquet(_slices_folder(warehouse)).filter(
            col("load_id") <= last_load_id
        )
        fact = repartition_for_write(
            build_fact_from_slice(staged, regions, config), *FACT_PARTITIONS
        )
        build_overwrite_writer(fact, "dynamic").parquet(
            warehouse.folder(FACT), partitionBy=FACT_PARTITIONS
        )
        warehouse.spark.catalog.refreshTable(warehouse.qualified(FACT))


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the manifest of files loaded into the fact table, with their load IDs."""
    _create_manifest_table(warehouse)
    return warehouse.table(MANIFEST_TABLE)


def record_loaded_files(
    warehouse: Warehouse, files: DataFrame, load_id: int = 0
) -> None:
    """Add files from ``list_source_files`` to the manifest. The default ``load_id`` denotes a full rebuild."""
    _create_manifest_table(warehouse)
    warehouse.insert(MANIFEST_TABLE, files.withColumn("load_id", lit(load_id)))


def _create_manifest_table(warehouse: Warehouse) -> None:
    """Re-register the manifest on every call, since a rebuild deletes it along with the fact table's directory."""
    folder = f"{warehouse.folder(FACT)}/_ledger/files"
    warehouse.forget(MANIFEST_TABLE)
    warehouse.declare(
        MANIFEST_TABLE, "file_name string, path string, load_id int", folder=folder
    )


def _slices_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.folder(FACT)}/_ledger/slices"


def _get_last_load_id(warehouse: Warehouse) -> int:
    return loaded_files(warehouse).selectExpr("ifnull(max(load_id), 0)").first()[0]
