"""Parquet tables and persistent views in a single Spark catalog database."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from medalshift.sources import files, scratch
from medalshift.sources.partitioned import (
    enable_concurrent_writers,
    build_overwrite_writer,
)

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "medalshift"
COMPLETE_MARKER = "_SUCCESS"
DROPPED_MARKER = "_DROPPED"


class Warehouse:
    """A catalog database whose tables are stored in ``<location>/<database>.db/<table>``.

    Nothing else in ``location`` is read or written. Concurrent writes to the same table are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str = DEFAULT_DATABASE
    ) -> None:
        self.spark = spark
        self.database = _validate_identifier(database)
        self.root = files.to_absolute_path(spark, f"{location}/{database}.db")
        if spark.catalog.databaseExists(database):
            existing_location = files.to_absolute_path(
                spark, unquote(spark.catalog.getDatabase(database).locationUri)
            )
            if existing_location != self.root:
                raise ValueError(
                    f"the database {database} exists at {existing_location}; choose another name"
                )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch.get_scratch_root(spark), scratch.unique_name(prefix))

    def qualified(self, name: str) -> str:
        """Return the database-qualified name for use in SQL."""
        return f"{self.database}.{_validate_identifier(name)}"

    def folder(self, name: str) -> str:
        """Return the table's storage directory."""
        return f"{self.root}/{_validate_identifier(name)}"

    def exists(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def is_stored(self, name: str) -> bool:
        """Return whether the table's files are complete and not marked as dropped, regardless of catalog state."""
        return self._has_marker(name, COMPLETE_MARKER) and not self._has_marker(
            name, DROPPED_MARKER
        )

    def table(self, name: str) -> DataFrame:
        """Return a table or view as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Save ``df`` as a table, replacing any existing definition and data.

        The table directory is overwritten, so orphaned files left by a failed run without a catalog entry
        neither block the rebuild nor appear in the result.
        """
        self.forget(name)
        files.make_folder(self.spark, self.folder(name))
        build_overwrite_writer(df, "static").saveAsTable(
            self.qualified(name),
            "parquet",
            partitionBy=list(partition_by) or None,
            path=self.folder(name),
        )
        log.info("Stored %s", self.qualified(name))
        return self.table(name)

    def create_if_absent(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` unless the table exists, either in the catalog or as complete files from an earlier session."""
        if self.exists(name):
            return self.table(name)
        if self.is_stored(name):
            return self.spark.catalog.createTable(
                self.qualified(name), self.folder(name), "parquet"
            )
        return self.replace(name, df)

    def declare(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        folder: str | None = None,
        resume: bool = True,
    ) -> None:
        """Register an external table over its directory unless it is already in the catalog.

        Existing files become the table's data, which lets a job resume in a session with an empty catalog. Pass
        ``resume=False`` when the caller will overwrite the table or add its partitions explicitly.
        """
        if self.exists(name):
            return
        if resume:
            self.require_undropped(name)
        folder = folder or self.folder(name)
        files.make_folder(self.spark, folder)
        # Only the table definition determines partitioning, regardless of session config or unexpected subdirectories.
        table_clauses = (
            f"PARTITIONED BY ({', '.join(partition_by)}) OPTIONS (partitionOverwriteMode 'static')"
            if partition_by
            else "OPTIONS (recursiveFileLookup 'true')"
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({schema}) USING parquet {table_clauses} LOCATION {to_sql_literal(folder)}"
        )
        if resume and partition_by and files.list_names(self.spark, folder):
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def insert(self, name: str, df: DataFrame, overwrite: bool = False) -> None:
        """Insert ``df`` into an existing table, matching columns by name and coercing them to the table's types."""
        df.select(*self.table(name).columns).write.insertInto(
            self.qualified(name), overwrite
        )

    def overwrite_partition(
        self, name: str, partition_by: Sequence[str], value: str | int, df: DataFrame
    ) -> None:
        """Replace all rows whose first partition column equals ``value`` with ``df``, even if ``df`` is empty.

        Files in other partitions are left untouched.
        """
        enable_concurrent_writers(self.spark)
        static_column, *dynamic_columns = partition_by
        partition_spec = ", ".join([f"{static_column} = {{value}}", *dynamic_columns])
        self.spark.sql(
            f"INSERT OVERWRITE {self.qualified(name)} PARTITION ({partition_spec}) SELECT * FROM {{rows}}",
            value=value,
            rows=df.select(
                *[
                    column
                    for column in self.table(name).columns
                    if column != static_column
                ]
            ),
        )

    def drop(self, name: str) -> None:
        """Permanently drop a table if it exists, along with its cached data and files.

        The directory is deleted only if this process created it. A pre-existing one may contain unrelated files,
        so it is marked as dropped and kept until its owner removes it or the table is overwritten.
        """
        self.forget(name)
        files.remove_folder_if_owned(self.spark, self.folder(name))
        if files.exists(self.spark, self.folder(name)):
            files.touch(self.spark, f"{self.folder(name)}/{DROPPED_MARKER}")
            log.warning(
                "Dropped %s; the files of an earlier run remain in %s",
                self.qualified(name),
                self.folder(name),
            )

    def require_undropped(self, name: str) -> None:
        """Refuse to go on from files that a dropped table left behind."""
        if self._has_marker(name, DROPPED_MARKER):
            raise FileExistsError(
                f"{self.folder(name)} holds the files of a dropped table; remove it to start anew"
            )

    def forget(self, name: str) -> None:
        """Remove a table from the catalog and cache, keeping its files so it can be registered again."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def forget_all(self) -> None:
        """Unregister all tables and views but keep their files, as in a new session without a persistent catalog."""
        for view in (
            self.spark.sql(f"SHOW VIEWS IN {self.database}")
            .filter("NOT isTemporary")
            .collect()
        ):
            self.drop_view(view.viewName)
        for table in (
            self.spark.sql(f"SHOW TABLES IN {self.database}")
            .filter("NOT isTemporary")
            .collect()
        ):
            self.forget(table.tableName)

    def cache(self, name: str, eager: bool = False) -> DataFrame:
        """Cache a table in executor memory, eagerly or on first use. Lost blocks are re-read from its files."""
        self.spark.sql(f"CACHE {'' if eager else 'LAZY '}TABLE {self.qualified(name)}")
        return self.table(name)

    def create_view(self, name: str, query: str, replace: bool = False) -> None:
        """Create a persistent view. An existing view is left unchanged unless ``replace`` is set."""
        if replace:
            self.drop_view(name)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}")

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def _has_marker(self, name: str, marker: str) -> bool:
        return files.exists(self.spark, f"{self.folder(name)}/{marker}")


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(_validate_identifier(name))
    return df.sparkSession.sql(f"SELECT * FROM {name}")


def schema_to_ddl(schema: StructType) -> str:
    """Convert ``schema`` to a DDL column list."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_identifier(name: str) -> str:
    """Validate ``name`` as a SQL identifier and directory name, preventing SQL injection and path traversal."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name
