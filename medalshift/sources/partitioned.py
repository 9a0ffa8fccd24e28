"""Helpers for writing large tables partitioned by year or edition without a shuffle or sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_WRITERS = 64

# Keep row groups small because every open file buffers one. Names and events exceed Parquet's dictionary size
# limit, after which only the compression codec keeps them compact.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 1024**2)}


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task write to several partitions concurrently instead of sorting and spilling its rows.

    An existing session limit is respected. Otherwise the limit is set and never restored: Spark reads it at both
    planning and execution time, so resetting it could break a write in another thread.
    """
    if spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(MAX_CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)


def build_overwrite_writer(df: DataFrame, partition_mode: str) -> DataFrameWriter:
    """Build a Parquet writer that overwrites all partitions (``static``) or only those in ``df`` (``dynamic``)."""
    enable_concurrent_writers(df.sparkSession)
    return df.write.mode("overwrite").options(
        partitionOverwriteMode=partition_mode, **PARQUET_OPTIONS
    )
