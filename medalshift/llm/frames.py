"""DataFrame helpers for running NumPy kernels on bounded chunks of documents and for building row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from medalshift.llm.arrays import run_start_mask, lengths_to_offsets
from medalshift.operators.relational import lookup
from medalshift.sources.scratch import unique_name, materialize_as_parquet

# Input size per kernel call. A kernel's working arrays are tens of times larger.
CHUNK_BYTES = 1024**2
# Spark's default allows batches of up to 64 MiB, and each task holds several off-heap copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2

Kernel = Callable[..., Sequence[np.ndarray | pa.Array]]


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Build a document key that handles null or duplicate ``doc_id``. Only rows with equal id and text share it."""
    return concat_ws(
        ":", col("doc_id").cast("string"), xxhash64(sanitize_text()).cast("string")
    )


def filter_by_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep documents whose key is (``left_semi``) or is not (``left_anti``) in the ``row_key`` of ``keys_df``."""
    join_key = unique_name("key")
    distinct_keys = materialize_as_parquet(
        keys_df.select(col("row_key").alias(join_key)).distinct()
    )
    packed_df = documents.select(
        row_key().alias(join_key), struct("*").alias("document")
    )
    return lookup(packed_df, distinct_keys, [join_key], how).select("document.*")


def chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each. A single value is never split, even if oversized."""
    return _chunk_slices(_byte_lengths(values), chunk_bytes)


def chunks_by_length(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> list[np.ndarray]:
    """Like ``chunks``, but return row indices grouped by similar length, for kernels that process rows in lockstep."""
    sizes = _byte_lengths(values)
    order = np.argsort(-sizes, kind="stable")
    return [
        order[chunk_slice] for chunk_slice in _chunk_slices(sizes[order], chunk_bytes)
    ]


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``df.mapInArrow`` with a bounded batch size."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    by_length: bool = False,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` without a shuffle, replacing existing columns with the same names.

    ``kernel`` takes one Arrow array per input and returns one array per new column. It is called on chunks, sized
    by the first input. The other columns stay in the JVM.
    """
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def apply_kernel(chunk: pa.StructArray) -> pa.StructArray:
        results = zip(kernel(*chunk.flatten()), fields, strict=True)
        return pa.StructArray.from_arrays(
            [_to_arrow_array(values).cast(field.type) for values, field in results],
            fields=fields,
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            if by_length:
                chunk_indices = chunks_by_length(batch.field(0), chunk_bytes)
                results = pa.concat_arrays(
                    [apply_kernel(batch.take(indices)) for indices in chunk_indices]
                )
                yield results.take(np.argsort(np.concatenate(chunk_indices)))
            else:
                yield from (
                    apply_kernel(batch[chunk_slice])
                    for chunk_slice in chunks(batch.field(0), chunk_bytes)
                )
        # The Python worker is reused across tasks, so release memory that the executor needs for shuffles.
        pa.default_memory_pool().release_unused()

    result = arrow_udf(process_batches, output_schema)(struct(*inputs))
    rename_map = {unique_name(name): name for name in output_schema.names}
    # Use a generator instead of a projection so that a downstream filter does not evaluate the kernel again.
    result_df = df.select("*", inline(array(result)).alias(*rename_map))
    return result_df.drop(*output_schema.names).withColumnsRenamed(rename_map)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch limit unless already configured. Spark reads it at execution time, so it must stay set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _to_arrow_array(values: np.ndarray | pa.Array) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    return pc.binary_length(values).to_numpy()


def _chunk_slices(sizes: np.ndarray, chunk_bytes: int) -> Iterator[slice]:
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )
