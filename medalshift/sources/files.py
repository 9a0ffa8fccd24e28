"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible store."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Directories created by this process. It never deletes any others.
_OWN_FOLDERS: set[str] = set()


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, since the catalog and the writers resolve relative paths differently."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file and directory names directly under ``folder``, or an empty list if it is missing."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        _OWN_FOLDERS.add(folder)


def remove_folder_if_owned(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder`` only if ``make_folder`` created it in this process."""
    if folder in _OWN_FOLDERS:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)
        _OWN_FOLDERS.discard(folder)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = _get_filesystem_and_path(
        spark, f"{file}.{uuid.uuid4().hex}.draft"
    )
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, _get_filesystem_and_path(spark, file)[1]):
        raise OSError(f"could not create {file}")


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _get_filesystem_and_path(spark, file)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty marker file."""
    file_system, path = _get_filesystem_and_path(spark, file)
    file_system.createNewFile(path)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
