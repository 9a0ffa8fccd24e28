"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from medalshift import session
from medalshift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or the context's own checkpoint folder.

    Only a local session falls back on a temporary folder. On a cluster that would scatter files over the
    executors' disks, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            files.to_absolute_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(f"file:{_get_local_temp_dir().name}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{unique_name(prefix)}"


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, for use as a directory or database name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the scratch directory, truncating its lineage."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the scratch directory as Parquet and read it back.

    This costs more to write than ``materialize``, but provides size statistics and scan pruning. The upstream
    shuffle files are never read again, so Spark is configured to clean them up immediately.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    with session.configured(frame.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="medalshift-", ignore_cleanup_errors=True)
