"""Input helpers shared by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.config import DEFAULTS, StudyConfig
from medalshift.operators.fact import build_fact, filter_editions
from medalshift.sources.csv_files import (
    ENTRY_LAYOUT,
    REGION_LAYOUT,
    Layout,
    unpack_lines,
)
from medalshift.sources.inputs import read_table
from medalshift.sources.scratch import new_scratch_path


def read_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries, filtered to the study's editions."""
    return filter_editions(read_table(spark, data_dir, "entries"))


def read_fact(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Build the fact table of study entries enriched with medal flags and regions."""
    return build_fact(
        read_table(spark, data_dir, "entries"),
        read_table(spark, data_dir, "regions"),
        config,
    )


def unpack_entry_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the CSV files archived in ``entry_lines`` to a new scratch directory and return its path."""
    return _unpack_csv_files(spark, data_dir, "entry_lines", ENTRY_LAYOUT)


def unpack_region_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the CSV file archived in ``region_lines`` to a new scratch directory and return its path."""
    return _unpack_csv_files(spark, data_dir, "region_lines", REGION_LAYOUT)


def _unpack_csv_files(
    spark: SparkSession, data_dir: str, table: str, layout: Layout
) -> str:
    output_dir = new_scratch_path(spark, table)
    unpack_lines(read_table(spark, data_dir, table), output_dir, layout)
    return output_dir
