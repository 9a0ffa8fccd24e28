"""Batch and streaming readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTRY_TYPES = {
    "athlete_id": "bigint",
    "athlete_name": "string",
    "noc": "string",
    "games": "string",
    "year": "int",
    "sport": "string",
    "event": "string",
    "medal": "string",
}
ENTRY_COLUMNS = tuple(ENTRY_TYPES)
ENTRY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENTRY_TYPES.items()
)
LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

SCHEMAS = {
    "entries": ENTRY_SCHEMA,
    "regions": "noc string, region string",
    "team_sizes": "event string, team_size decimal(4,1)",
    "entry_lines": LINE_SCHEMA,
    "region_lines": LINE_SCHEMA,
    "entry_updates": (
        f"update_id bigint, kind string, {ENTRY_SCHEMA}, decided_at timestamp_ntz, sent_at timestamp_ntz"
    ),
}

# Maximum input size per micro-batch. Limits the work lost to a failure when a stream starts on a large backlog.
BYTES_PER_BATCH = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. The explicit schema avoids a Spark job to read the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving files from ``<data_dir>/<name>.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # A plain path must be a directory, whereas a glob can match either a directory or a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
