"""Detect benchmark contamination in documents with a prefix-filtered containment join.

Each sliding window of a benchmark item is a set of positional shingles. A document span that meets the containment
threshold must include one of the window's rarest shingles (its prefix), so only prefix shingles are joined with the
documents. Length and position filters prune candidates where the window cannot fit, and the remaining candidates are
verified word by word against a span of the window's length.

Neither side of the join has to be small. Tasks receive only a Bloom filter of bounded size, which filters out nearly
all of the corpus before the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    zip_with,
)

from medalshift.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from medalshift.llm.frames import (
    with_kernel_columns,
    chunks,
    filter_by_key,
    map_batches,
    row_key,
    sanitize_text,
)
from medalshift.llm.words import ALPHANUMERIC, Words, hash_shingles, split_words
from medalshift.operators.relational import lookup
from medalshift.sources.scratch import materialize_as_parquet

# Maximum Bloom filter size, in 64-bit cells (32 MiB). Overfilling adds false positives but never loses matches.
MAX_FILTER_CELLS = 2**22
# Offsets of the hash bits that select a shingle's four bits within a cell. The low-order bits select the cell.
FILTER_SHIFTS = (40, 46, 52, 58)

WINDOWS = "windows array<struct<passage: string, tokens: array<long>>>"
PROBES = "n_words long, probes array<struct<token: long, position: long, lead: int, context: string>>"


class MatchConfig(NamedTuple):
    """Match criteria. ``containment`` is the fraction of a window's shingles that must match by position.

    A value of 1 requires a verbatim match regardless of shingle size. Lower values tolerate word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0


VERBATIM = MatchConfig()


class ShingleBloomFilter(NamedTuple):
    """A Bloom filter of shingle hashes, with no false negatives and few false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, tokens: DataFrame) -> ShingleBloomFilter:
        """Build a filter from the ``token`` column, aggregating the bits in Spark."""
        n_cells = min(2 ** (8 * tokens.count()).bit_length(), MAX_FILTER_CELLS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
            for shift in FILTER_SHIFTS
        )
        cell_masks = (
            tokens.groupBy(expr(f"token & {n_cells - 1}"))
            .agg(expr(f"bit_or({mask_expr})"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells)

    def passing(self, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of the ``tokens`` that may be in the filter."""
        cells = self.cells[tokens & (len(self.cells) - 1)]
        candidates = np.flatnonzero(cells)
        masks = reduce(
            np.bitwise_or,
            [1 << ((tokens[candidates] >> shift) & 63) for shift in FILTER_SHIFTS],
        )
        return candidates[cells[candidates] & masks == masks]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = VERBATIM
) -> DataFrame:
    """Find occurrences of ``benchmark`` (``item_id``, ``text``) windows in each row of ``documents``.

    Returns ``doc_id``, ``row_key``, ``n_words``, ``n_hit`` (number of words covered by any match), ``spans`` (matched
    ranges as word offsets, ``start`` inclusive and ``end`` exclusive) and the sorted, distinct ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. An item shorter than a
    window is treated as a single window. Null and empty texts in either input have no words, and texts are never
    truncated. Items with a null id count toward matches but are omitted from ``item_ids``. Rows with a null or
    duplicate ``doc_id`` are processed independently. Extra columns are ignored. An empty benchmark produces no
    matches, and empty ``documents`` produces no rows.
    """
    if (
        not 0 < matching.containment <= 1
        or not 1 <= matching.shingle_words <= matching.window_words
    ):
        raise ValueError(
            "containment must be in (0, 1], and a shingle between one word and a window long"
        )
    texts = documents.select(
        "doc_id", row_key().alias("row_key"), sanitize_text().alias("text")
    )
    items = with_kernel_columns(
        benchmark.select("item_id", "text"),
        [sanitize_text()],
        partial(_build_windows, matching=matching),
        WINDOWS,
    )
    item_windows = materialize_as_parquet(
        items.select("item_id", inline("windows")).distinct()
    )
    windows = (
        item_windows.drop("item_id")
        .distinct()
        .withColumn("length", F.size(split("passage", " ")))
    )
    windows = materialize_as_parquet(
        windows.withColumn("shingle", least("length", lit(matching.shingle_words)))
    )
    sizes = [row.shingle for row in windows.select("shingle").distinct().collect()] or [
        matching.shingle_words
    ]

    prefixes = materialize_as_parquet(
        _prefixes(
            windows, _count_corpus_shingles(texts, windows, sizes), matching.containment
        )
    )
    probe_kernel = partial(
        _build_probes,
        wanted=ShingleBloomFilter.of(prefixes),
        sizes=sizes,
        matching=matching,
    )
    doc_probes = with_kernel_columns(texts, [col("text")], probe_kernel, PROBES).drop(
        "text"
    )
    doc_probes = materialize_as_parquet(
        doc_probes.withColumn("row", monotonically_increasing_id())
    )
    candidates = lookup(
        doc_probes.select("row", "n_words", inline("probes")),
        prefixes,
        ["token"],
        "inner",
    )
    matches = materialize_as_parquet(_verified(candidates))

    item_matches = lookup(
        matches.select("row", "passage").distinct(),
        item_windows.drop("tokens"),
        ["passage"],
        "inner",
    )
    item_ids = item_matches.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    contamination = materialize_as_parquet(_merge_spans(matches).join(item_ids, "row"))
    return lookup(doc_probes.drop("probes"), contamination, ["row"]).select(
        "doc_id",
        "row_key",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = VERBATIM
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    contaminated = find_contamination(documents, benchmark, matching).filter(
        "n_hit > 0"
    )
    return filter_by_key(documents, contaminated, "left_anti")


def _count_corpus_shingles(
    texts: DataFrame, windows: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    bloom_filter = ShingleBloomFilter.of(
        windows.select(explode("tokens").alias("token"))
    )

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                shingles = _filter_shingles(
                    split_words(batch["text"][chunk], ALPHANUMERIC), bloom_filter, sizes
                )
                yield pa.record_batch(
                    list(np.unique(shingles.token, return_counts=True)),
                    ["token", "count"],
                )

    counts = map_batches(texts.select("text"), count_shingles, "token long, count long")
    return materialize_as_parquet(
        counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _prefixes(windows: DataFrame, counts: DataFrame, containment: float) -> DataFrame:
    """Select each window's prefix: its ``k + 1`` rarest shingles, where a match may miss at most ``k``."""
    numer, denom = Fraction(containment).limit_denominator(1_000_000).as_integer_ratio()
    with_threshold = windows.withColumn(
        "needed", expr(f"(bigint(size(tokens)) * {numer} + {denom - 1}) div {denom}")
    )
    tokens = with_threshold.select(
        "passage",
        "length",
        "shingle",
        "needed",
        posexplode("tokens").alias("place", "token"),
    )
    by_frequency = Window.partitionBy("passage").orderBy(
        asc_nulls_first("count"), "token", "place"
    )
    ranked = lookup(tokens, counts, ["token"]).withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.filter("rank <= (length - shingle + 1) - needed + 1").drop(
        "count", "rank"
    )


def _verified(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window, aligned on the shared shingle, is in bounds and meets the containment threshold."""
    aligned = candidates.withColumn("start", expr("position - place")).withColumn(
        "end", expr("start + length")
    )
    in_bounds = aligned.filter(
        "length <= n_words AND start >= 0 AND end <= n_words AND place <= lead"
    )
    span_words = expr(
        "slice(split(context, ' '), greatest(lead - place, 0) + 1, length)"
    )
    compared = in_bounds.withColumn(
        "same", zip_with(span_words, split("passage", " "), Column.eqNullSafe)
    )
    overlap_expr = "size(filter(sequence(1, length - shingle + 1), i -> array_min(slice(same, i, shingle))))"
    return compared.filter(f"{overlap_expr} >= needed").select(
        "row", "passage", "start", "end"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans and count the words they cover."""
    by_position = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = matches.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_span_id = with_start_flag.withColumn(
        "span", count_if("opens").over(by_position)
    )
    spans = with_span_id.groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("row").agg(
        expr("sum(end - start) AS n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )


class _Shingles(NamedTuple):
    text: np.ndarray
    position: np.ndarray
    size: np.ndarray
    token: np.ndarray


def _filter_shingles(
    words: Words, wanted: ShingleBloomFilter, sizes: Sequence[int]
) -> _Shingles:
    """Return the shingles of the given ``sizes`` that pass the Bloom filter, ordered by text index."""
    hashes, parts = words.hashes(), []
    for size in sizes:
        tokens, counts = hash_shingles(hashes, words.counts, size)
        tokens = tokens.view(np.int64)
        offsets = lengths_to_offsets(counts)
        hits = wanted.passing(tokens)
        text_indices = np.searchsorted(offsets, hits, side="right") - 1
        parts.append(
            np.stack(
                [
                    text_indices,
                    hits - offsets[text_indices],
                    np.full(len(hits), size),
                    tokens[hits],
                ]
            )
        )
    columns = np.concatenate(parts, axis=1)
    return _Shingles(*columns[:, np.argsort(columns[0], kind="stable")])


def _build_probes(
    texts: pa.Array,
    wanted: ShingleBloomFilter,
    sizes: Sequence[int],
    matching: MatchConfig,
) -> tuple:
    """Return each text's word count and candidate prefix shingles, with the context words a window could cover."""
    words = split_words(texts, ALPHANUMERIC)
    hits = _filter_shingles(words, wanted, sizes)
    margin = np.where(
        hits.size == matching.shingle_words, matching.window_words - hits.size, 0
    )
    start = np.maximum(hits.position - margin, 0)
    stop = np.minimum(hits.position + hits.size + margin, words.counts[hits.text])
    context = _extract_passages(
        words, lengths_to_offsets(words.counts)[hits.text] + start, stop - start
    )
    probes = to_struct_array(
        token=hits.token,
        position=hits.position,
        lead=hits.position - start,
        context=context,
    )
    return words.counts, to_list_array(
        probes, np.bincount(hits.text, minlength=len(texts))
    )


def _build_windows(texts: pa.Array, matching: MatchConfig) -> tuple:
    """Build each benchmark item's sliding windows, with their passage text and shingle hashes."""
    words = split_words(texts, ALPHANUMERIC)
    counts = np.maximum(words.counts - matching.window_words + 1, words.counts > 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
    lengths = np.repeat(np.minimum(words.counts, matching.window_words), counts)
    sizes = np.minimum(lengths, matching.shingle_words)
    hashes = words.hashes()
    token_sizes = np.repeat(sizes, lengths - sizes + 1)
    tokens = np.empty(len(token_sizes), np.uint64)
    for size in np.unique(sizes).tolist():
        mask = sizes == size
        tokens[token_sizes == size], _ = hash_shingles(
            hashes[concat_ranges(starts[mask], lengths[mask])], lengths[mask], size
        )
    token_lists = to_list_array(tokens.view(np.int64), lengths - sizes + 1)
    return (
        to_list_array(
            to_struct_array(
                passage=_extract_passages(words, starts, lengths), tokens=token_lists
            ),
            counts,
        ),
    )


def _extract_passages(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract the given word ranges as strings joined by single spaces."""
    return pc.binary_join(
        to_list_array(
            words.spellings(concat_ranges(starts, lengths)).cast(pa.string()), lengths
        ),
        " ",
    )
