"""Queries that read the raw CSV sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.queries.common import unpack_entry_files, unpack_region_files
from medalshift.sources.csv_files import (
    ENTRY_LAYOUT,
    MULTILINE,
    REGION_LAYOUT,
    infer_csv,
    read_any_csv,
    read_csv,
    write_csv,
)
from medalshift.sources.inputs import read_table
from medalshift.sources.scratch import new_scratch_path
from medalshift.sources.warehouse import register_temp_view


def load_entries_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw entry CSVs as typed rows into temp view ``delivered_entries``, keeping malformed records."""
    return register_temp_view(
        read_csv(spark, unpack_entry_files(spark, data_dir), ENTRY_LAYOUT),
        "delivered_entries",
    )


def csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw committee lookup into temp view ``delivered_regions``, with all columns as strings."""
    return register_temp_view(
        read_csv(spark, unpack_region_files(spark, data_dir), REGION_LAYOUT),
        "delivered_regions",
    )


def csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the entries through multiline CSV with schema inference into temp view ``exported_entries``."""
    export_dir = new_scratch_path(spark, "exported_entries")
    write_csv(read_table(spark, data_dir, "entries"), export_dir, ENTRY_LAYOUT)
    return register_temp_view(
        infer_csv(spark, export_dir, ENTRY_LAYOUT, **MULTILINE), "exported_entries"
    )


def csv_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the update feed through CSV without a layout into temp view ``exported_updates``."""
    updates = read_table(spark, data_dir, "entry_updates")
    export_dir = new_scratch_path(spark, "exported_updates")
    write_csv(updates.select(*sorted(updates.columns)), export_dir)
    inferred_df = read_any_csv(spark, export_dir, **MULTILINE)
    # Restore the source types: schema inference picks the narrowest type that fits, and string for all-null columns.
    typed_df = inferred_df.select(
        *[inferred_df[field.name].cast(field.dataType) for field in updates.schema]
    )
    return register_temp_view(typed_df, "exported_updates")
