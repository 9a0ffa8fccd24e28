"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medalshift import Warehouse
from medalshift.operators.fact import FACT_SCHEMA
from medalshift.queries.index import all_queries
from medalshift.sources.inputs import ENTRY_COLUMNS, ENTRY_SCHEMA


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def stop(*_args, **_options):
    raise Stopped


def create_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_entry(
    athlete_id, noc="NOR", year=1988, event="Sprint", medal="NA", **overrides
) -> tuple:
    """Build an entry row for a Winter Games edition."""
    values = {
        "athlete_name": f"A{athlete_id}",
        "games": f"{year} Winter",
        "sport": "Skating",
        **overrides,
    }
    values |= {
        "athlete_id": athlete_id,
        "noc": noc,
        "year": year,
        "event": event,
        "medal": medal,
    }
    return tuple(values[name] for name in ENTRY_COLUMNS)


def create_entries_df(spark: SparkSession, data: Iterable[tuple]) -> DataFrame:
    return create_df(spark, ENTRY_SCHEMA, data)


def generate_entries_df(spark: SparkSession, num_athletes: int) -> DataFrame:
    """Generate one entry per athlete in two partitions, each mixing rows from three editions."""
    return (
        spark.range(num_athletes, numPartitions=2)
        .selectExpr(
            "id",
            "concat('A', id)",
            "'NOR'",
            "concat(1984 + id % 3 * 4, ' Winter')",
            "int(1984 + id % 3 * 4)",
            "'Skating'",
            "'Sprint'",
            "'NA'",
        )
        .toDF(*ENTRY_COLUMNS)
    )


def create_fact_df(spark: SparkSession, results: Iterable[tuple]) -> DataFrame:
    """Build a fact DataFrame from ``(region, year, event, place)`` rows, where places 1 to 3 win a medal."""
    data = [
        (
            i,
            None,
            region,
            year,
            "Skating",
            event,
            int(place == 1),
            int(place == 2),
            int(place == 3),
            region,
        )
        for i, (region, year, event, place) in enumerate(results)
    ]
    return create_df(spark, FACT_SCHEMA, data)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as a list of tuples, preserving row order."""
    return list(
        zip(
            *[column.to_pylist() for column in _to_arrow_table(result).columns],
            strict=True,
        )
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows = sorted(rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:20],
        expected_rows[:20],
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        matches = [
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), (actual_row, expected_row)


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a built-in query, or None if it has none."""
    module_name = f"{all_queries()[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    actual: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``statement``."""
    actual_table = _to_arrow_table(actual)
    expected_table = run_sql(statement, data_dir)
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected_table.schema.names,
        expected_table.schema.types,
    )
    assert_rows(actual_table, rows(expected_table))


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def reopened(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from its files, simulating a new session without a persistent catalog."""
    warehouse.forget_all()
    return Warehouse(
        warehouse.spark, os.path.dirname(warehouse.root), warehouse.database
    )


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(directory).rglob("*.parquet")
    }


def get_job_group_metrics(spark: SparkSession, job_group: str) -> Counter:
    """Return a job group's total shuffle rows and bytes, and its maximum per-task peak memory and shuffle rows."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    group_metrics = Counter()
    context.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(job_group)
    assert job_ids
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = context.statusStore().taskList(stage_id, 0, 1_000)
        for task_metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if task_metrics.isDefined():
                shuffle_rows = task_metrics.get().shuffleWriteMetrics().recordsWritten()
                group_metrics["shuffled"] += shuffle_rows
                group_metrics["shuffled_bytes"] += (
                    task_metrics.get().shuffleWriteMetrics().bytesWritten()
                )
                group_metrics |= Counter(
                    task_shuffled=shuffle_rows,
                    task_memory=task_metrics.get().peakExecutionMemory(),
                )
    return group_metrics


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with ``get_job_group_metrics`` for the jobs run in the block."""
    job_group, metrics = uuid.uuid4().hex, Counter()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    metrics.update(get_job_group_metrics(spark, job_group))


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> list:
    return [
        (False, 0) if value is None else (True, _round_for_sort(value)) for value in row
    ]


def _round_for_sort(value):
    return float(f"{value + 3e-8:.6f}") if isinstance(value, float) else value


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
