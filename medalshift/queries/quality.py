"""Queries that run data quality checks on the report inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.operators import quality
from medalshift.plans.quarantine import quarantine_entries, quarantine_lines
from medalshift.queries.common import read_fact, read_slice
from medalshift.sources.inputs import read_table
from medalshift.sources.warehouse import Warehouse


def csv_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed CSV lines that a permissive read would pad, truncate or parse with nulls."""
    return quarantine_lines(
        Warehouse.scratch(spark, "quarantine"),
        read_table(spark, data_dir, "entry_lines"),
    )


def entries_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, null and distinct counts and the maximum length for each column of the entries table."""
    return quality.profile_columns(read_table(spark, data_dir, "entries"))


def entry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid entries separately, and return the invalid ones with their rejection reason."""
    entries = read_table(spark, data_dir, "entries")
    regions = read_table(spark, data_dir, "regions")
    return quarantine_entries(Warehouse.scratch(spark, "validation"), entries, regions)


def repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find athletes with duplicate entries for the same event and edition."""
    return quality.find_duplicate_entries(read_table(spark, data_dir, "entries"))


def region_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each NOC in the study for a missing region or duplicate lookup rows that would fan out the join."""
    return quality.audit_region_lookup(
        read_slice(spark, data_dir), read_table(spark, data_dir, "regions")
    )


def team_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the manually maintained team sizes against the team events detected in the data."""
    return quality.audit_team_sizes(
        read_fact(spark, data_dir), read_table(spark, data_dir, "team_sizes")
    )
