"""ORC storage for token ids, in document order.

ORC run-length encodes the ids and stores them in stripes that tasks read independently. Row indexes and a Bloom
filter on ``doc_id`` let readers skip files, stripes and row groups that cannot contain a requested document.

A store is a directory with two tables. ``documents`` has one file per shard (a range of document ids). ``shards``
records how many tokens precede each shard; it is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import json
import sys
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from medalshift.llm.arrays import (
    get_bytes_and_offsets,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from medalshift.llm.frames import (
    with_kernel_columns,
    chunks,
    map_batches,
    sanitize_text,
)
from medalshift.operators.relational import lookup, estimate_source_bytes

DOCUMENT_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, tokens_before long"

SHARD_INPUT_BYTES = 96 * 1024**2
ENCODE_BYTES = 4 * 1024**2
LIBRARY_CALL_BYTES = 4 * 1024
REMEMBERED_WORDS = 1_500_000


class OrcLayout(NamedTuple):
    """Physical layout of a store: shard count, stripe size in bytes and rows per index entry.

    If ``shards`` is not set, the shard count is estimated from the input size.
    """

    shards: int | None = None
    stripe_bytes: int = 16 * 1024**2
    index_stride: int = 1_000
    bloom_error: float = 0.01

    def options(self) -> dict[str, str | int | float]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


DEFAULT_LAYOUT = OrcLayout()


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = DEFAULT_LAYOUT,
) -> None:
    """Encode each text without truncation, append ``end_id``, and write a new store at ``path`` sorted by ``doc_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to be readable on the driver. Null or empty text
    is stored as just ``end_id``. Ids sort ascending with nulls first; rows with duplicate ids are all kept, ordered
    by text hash. Extra columns are ignored, and empty input gives an empty store. An existing store is never
    overwritten.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        layout.shards or _estimate_shard_count(documents), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encode = partial(
        _encode_shard, definition=Path(tokenizer_file).read_text("utf-8"), end_id=end_id
    )
    encoded = map_batches(sorted_texts, encode, DOCUMENT_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    encoded.write.options(**layout.options()).orc(f"{path}/documents")

    shards = (
        _read_stored_documents(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    tokens_before = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shards.withColumn("tokens_before", tokens_before).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which uses the indexes for data skipping.
    """
    shards = (
        spark.read.schema(SHARD_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "tokens_before")
    )
    joined = lookup(_read_stored_documents(spark, path), shards, ["shard"])
    return joined.selectExpr(
        "doc_id", "tokens_before + offset AS start", "n_tokens", "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of each row's ``ids`` as little-endian unsigned 32-bit integers."""
    return with_kernel_columns(
        tokens, [col("ids")], _compute_checksums, "ids_crc32 long"
    )


class WordCachingEncoder:
    """A tokenizer wrapper that caches token ids per word without changing the output.

    A plain byte-level tokenizer never merges a non-whitespace character with the whitespace after it, so texts can
    safely be split there. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts."""
        if not self._by_word:
            encoded = [self._library_ids(text) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(encoded), np.int32), np.array(
                [len(ids) for ids in encoded]
            )
        words, counts = _split_before_whitespace(texts)
        words = words.dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        return ids.flatten().to_numpy(), segment_sums(
            pc.list_value_length(ids).to_numpy().astype(np.int64), counts
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, concatenating them only where the boundary is a safe split point."""
        data, offsets = get_bytes_and_offsets(words)
        boundaries = offsets[1:-1]
        is_batch_full = np.diff(offsets[:-1] // LIBRARY_CALL_BYTES) > 0
        batch_ends = boundaries[
            is_batch_full | ~_is_split_point(data, boundaries)
        ].tolist()
        strings = (
            data[start:stop].tobytes().decode()
            for start, stop in pairwise([0, *batch_ends, len(data)])
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._library_ids, strings)), np.int32
        )
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _is_plain_byte_level(definition: dict) -> bool:
    """Check whether token characters map one-to-one to input bytes and words are encoded independently."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))):
        *leading, last = space.encode()
        is_suffix[leading[-1] if leading else slice(None), last] = True
    return is_suffix


SPACE_ENDINGS = _whitespace_suffix_table()


def _is_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position holds a space or line feed preceded by a non-whitespace character."""
    is_space = (data[positions] == ord(" ")) | (data[positions] == ord("\n"))
    return (
        is_space
        & ~SPACE_ENDINGS[
            data.take(positions - 2, mode="clip"), data.take(positions - 1, mode="clip")
        ]
    )


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, each with its leading whitespace, and the per-text word counts."""
    data, offsets = get_bytes_and_offsets(texts)
    candidates = np.flatnonzero(data <= ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _is_split_point(data, candidates)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _encode_shard(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = WordCachingEncoder(definition)
    tokens_written = 0
    for batch in batches:
        for chunk in chunks(batch["text"], ENCODE_BYTES):
            ids, counts = encoder.encode(batch["text"][chunk])
            ids_with_eos = to_list_array(
                np.insert(ids, lengths_to_offsets(counts)[1:], end_id), counts + 1
            )
            offsets = tokens_written + lengths_to_offsets(counts + 1)
            columns = {
                "doc_id": batch["doc_id"][chunk],
                "offset": offsets[:-1],
                "n_tokens": counts + 1,
                "ids": ids_with_eos,
            }
            yield pa.record_batch(columns)
            tokens_written = offsets[-1]


def _compute_checksums(ids: pa.ListArray) -> tuple:
    values = ids.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(
        pc.list_value_length(ids).fill_null(0).to_numpy()
    ).tolist()
    return (
        np.array(
            [zlib.crc32(values[start:stop]) for start, stop in pairwise(offsets)],
            np.int64,
        ),
    )


def _estimate_shard_count(documents: DataFrame) -> int:
    """Estimate shards from the input size, at least one per core; use the shuffle partition count if it is unknown."""
    spark = documents.sparkSession
    input_bytes = estimate_source_bytes(documents)
    if input_bytes >= sys.maxsize // 1024:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        input_bytes // SHARD_INPUT_BYTES + 1, spark.sparkContext.defaultParallelism
    )


def _read_stored_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{DOCUMENT_SCHEMA}, shard int").orc(f"{path}/documents")
