"""Shared helpers for starting streaming queries and writing micro-batches exactly once.

No job sets a watermark, because results and corrections must be processed however late they arrive. State is
therefore retained indefinitely, in RocksDB on the executors' disks and backed by the checkpoint in the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from medalshift.session import configured
from medalshift.sources.updatable import KeyedTable
from medalshift.sources.warehouse import Warehouse

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Adaptive query execution cannot coalesce the partitions of a stateful query. Aggregates with one row per region,
# year or day use this partition count to avoid creating thousands of state stores and files.
SMALL_STATE_PARTITIONS = 4
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_QUERY_START_LOCK = Lock()


def build_checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, name: str, interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that resumes from the checkpoint of the job ``name``.

    It triggers a micro-batch every ``interval`` (e.g. ``"1 minute"``) or, if unset, processes available data and stops.
    """
    writer = df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_update_stream(
    agg_df: DataFrame,
    table: KeyedTable,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` with the changed rows of ``agg_df`` and the batch ID.

    The state partition count is ``partitions`` if given, then the session's shuffle partitions if explicitly set,
    then the default parallelism. It cannot change after the job's first run.
    """
    spark = agg_df.sparkSession
    defaults = {
        **STATE_STORE_SETTINGS,
        SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
    }
    writer = (
        build_checkpointed_writer(agg_df, table.warehouse, table.name, interval)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    # A query copies the session config at startup, so the overrides are only needed while it starts.
    with _QUERY_START_LOCK:
        settings = {
            key: spark.conf.get(key, None) or default
            for key, default in defaults.items()
        }
        with configured(
            spark,
            settings | ({SHUFFLE_PARTITIONS: str(partitions)} if partitions else {}),
        ):
            return writer.start()


def start_upsert_stream(
    agg_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into the table ``name``. Replaying a batch is idempotent."""
    table = KeyedTable(warehouse, name, agg_df.schema, keys)
    return start_update_stream(
        agg_df, table, lambda batch_df, _: table.upsert(batch_df), interval, partitions
    )


def start_distinct_count_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    counts: Mapping[str, Column],
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``counts`` of a large stream's distinct rows in the table ``name``, grouped by low-cardinality keys.

    Each stored row records the ID of the last batch applied to it, so replayed batches are not double-counted.
    """

    def compute_increments(batch_df: DataFrame, batch_id: int) -> DataFrame:
        counts_df = batch_df.groupBy(*keys).agg(
            *[count.alias(column) for column, count in counts.items()]
        )
        return counts_df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    table = KeyedTable(warehouse, name, compute_increments(df, 0).schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = table.read().withColumn("stored_batch", col("batch_id"))
        combined_df = compute_increments(batch_df, batch_id).unionByName(
            stored_df, allowMissingColumns=True
        )
        totals_df = combined_df.groupBy(*keys).agg(
            *[F.sum(column).alias(column) for column in counts],
            *[F.max(column).alias(column) for column in ("batch_id", "stored_batch")],
        )
        table.upsert(
            totals_df.filter("batch_id IS DISTINCT FROM stored_batch").coalesce(
                SMALL_STATE_PARTITIONS
            )
        )

    return start_update_stream(deduplicate_stream(df), table, upsert_batch, interval)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first batch that contains it.

    Rows are looked up in the state store one at a time, whereas an aggregation would hold all of a task's rows in memory.
    Each Arrow batch is deduplicated before the shuffle so that heavily duplicated rows do not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
