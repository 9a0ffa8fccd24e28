"""Generic DataFrame transformations shared by the other operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    desc,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from medalshift.functions.aggregates import sum_where
from medalshift.functions.columns import flag
from medalshift.session import configured
from medalshift.sources.scratch import materialize, materialize_as_parquet

BROADCAST_LIMIT_BYTES = 8 * 1024**2

# Hot keys are detected by sampling. Missing one affects performance, not correctness.
SAMPLE_SHARE = 0.01
MAX_HOT_KEYS = 100
ROWS_PER_SALT = 100_000
MAX_SALTS = 4_096
STREAM_SALTS = 16

# Up to this input size, a shuffle is cheap and avoids writing one tiny file per task and partition.
GATHER_LIMIT_BYTES = 32 * 1024**2

# Compressed input per task for high-cardinality aggregations, which need about ten times as much memory.
SMALL_TASK_BYTES = 16 * 1024**2
UNKNOWN_BYTES = 2**63 - 1

# Number of 64-bit cells in the Bloom filter, which is broadcast as a table of at most this many rows.
FILTER_CELLS = 2**22


def filter_by_values(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows whose ``column`` exactly matches one of ``values``. Nulls never match."""
    return rows.filter(col(column).isin(list(values)))


def one_hot_encode(
    rows: DataFrame, column: str, values_by_name: Mapping[str, object]
) -> DataFrame:
    """Add a 0/1 indicator column for each listed value. Unlisted values and nulls are encoded as all zeros."""
    source_col = col(column)
    return rows.withColumns(
        {name: flag(source_col == value) for name, value in values_by_name.items()}
    )


def sum_by(
    rows: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per group, keeping their column names. Returns a single row if ``group_cols`` is empty."""
    return rows.groupBy(*group_cols).agg(
        *[expr(f"sum({measure}) AS {measure}") for measure in measures]
    )


def pivot_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    column: str,
    values_by_name: Mapping[str, object],
    measure: Column,
) -> DataFrame:
    """Pivot on the listed values of ``column`` and sum ``measure`` per group, using 0 where no rows match."""
    pivot_col = col(column)
    sums = [
        sum_where(pivot_col == value, measure).alias(name)
        for name, value in values_by_name.items()
    ]
    return rows.groupBy(*group_cols).agg(*sums)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the lookup ``table`` to ``rows``, a large DataFrame whose join keys may be skewed.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A small table is broadcast to avoid a shuffle.
    Otherwise each hot key is salted across several tasks, and only the lookup rows for those keys are
    replicated. The salt is derived from the input partition ID, so it spreads even exact duplicates and is
    stable across task retries.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    if rows.isStreaming:
        # A stream cannot be sampled in advance, so treat every key as potentially hot.
        rows, table = (
            df.withColumn("_salts", lit(STREAM_SALTS)) for df in (rows, table)
        )
    else:
        hot_keys = broadcast(materialize(_find_hot_keys(rows, keys)))
        rows, table = (
            df.join(hot_keys, xxhash64(*keys) == col("_hash"), "left")
            for df in (rows, table)
        )
    temp_cols = ("_hash", "_salts")
    salted = rows.withColumn(
        "_salt", expr("spark_partition_id() % ifnull(_salts, 1)")
    ).drop(*temp_cols)
    replicated = table.withColumn(
        "_salt", expr("explode(sequence(0, ifnull(_salts, 1) - 1))")
    ).drop(*temp_cols)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys are not in ``table``, optimized for the case where few rows match.

    A table too large to broadcast is reduced to a Bloom filter. Rows that the filter rules out skip the shuffle,
    and only possible matches are joined.
    """
    if is_broadcastable(table):
        return lookup(rows, table, keys, "left_anti").select(*rows.columns)
    key_hash = f"xxhash64({', '.join(keys)})"
    cell_index = expr(f"{key_hash} & {FILTER_CELLS - 1}")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    # Materialize the filter, or hot key detection and the join would each shuffle all keys to rebuild it.
    bloom_filter = materialize_as_parquet(
        table.groupBy(cell_index.alias("_cell")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
    )
    probed = rows.join(broadcast(bloom_filter), cell_index == col("_cell"), "left")
    may_match = expr(f"({bitmask}) & ~ifnull(_bits, 0) = 0")
    false_positives = lookup(
        probed.filter(may_match).select(*rows.columns), table, keys, "left_anti"
    )
    return probed.filter(~may_match).select(*rows.columns).unionByName(false_positives)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the broadcast limit, or False if it is unknown."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= BROADCAST_LIMIT_BYTES


def estimate_source_bytes(table: DataFrame) -> int:
    """Estimate the total size of the files ``table`` reads. The result is very large if any source size is unknown."""
    sources = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def repartition_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance small inputs by ``partition_cols`` before a partitioned write. Large inputs are not shuffled."""
    return (
        rows.hint("rebalance", *partition_cols)
        if estimate_source_bytes(rows) <= GATHER_LIMIT_BYTES
        else rows
    )


def materialize_in_small_partitions(df: DataFrame) -> DataFrame:
    """Materialize the small result of a high-cardinality aggregation, scaling the task count with the input size.

    By default, Spark grows the tasks instead, along with their hash tables. A Parquet row group is never split.
    """
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    min_partitions = (
        2 * source_bytes // SMALL_TASK_BYTES if source_bytes < UNKNOWN_BYTES else 0
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": SMALL_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
        "spark.sql.shuffle.partitions": max(
            min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    }
    with configured(spark, {key: str(value) for key, value in settings.items()}):
        return materialize(df)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return hashes of the most frequent keys in a sample, including null keys, with the salt count each needs."""
    sample_counts = (
        rows.sample(SAMPLE_SHARE, seed=0)
        .groupBy(xxhash64(*keys).alias("_hash"))
        .count()
    )
    num_salts = least(
        ceil(col("count") / (SAMPLE_SHARE * ROWS_PER_SALT)), lit(MAX_SALTS)
    )
    hot_keys = sample_counts.select("_hash", num_salts.alias("_salts")).filter(
        "_salts > 1"
    )
    return top_k(hot_keys, "_salts", MAX_HOT_KEYS, tiebreak="_hash")


def inner_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join all ``dfs`` on ``keys``, keeping only non-null keys present in every DataFrame."""
    return reduce(lambda left, right: left.join(right, list(keys)), dfs)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column position, keeping duplicates and using the first DataFrame's column names."""
    return reduce(DataFrame.union, dfs)


def top_k(rows: DataFrame, measure: str, k: int, tiebreak: str) -> DataFrame:
    """Return the ``k`` rows with the largest ``measure``, breaking ties by ascending ``tiebreak``, nulls last.

    Each task keeps only its local top ``k``, which avoids a full sort.
    """
    return rows.orderBy(desc(measure), asc_nulls_last(tiebreak)).limit(k)


def with_global_aggregates(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add global aggregates to every row, using a single scalar subquery instead of a join."""
    global_aggregates = rows.agg(
        struct(*[value.alias(name) for name, value in aggregates.items()])
    )
    return rows.withColumn("_overall", global_aggregates.scalar()).select(
        *rows.columns, "_overall.*"
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a CPU-intensive step on a small dataset.

    Adaptive query execution sizes partitions by bytes, so it would coalesce such a step into too few tasks.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)
