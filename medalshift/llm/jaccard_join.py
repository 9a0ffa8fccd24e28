"""Exact Jaccard self-join on word shingles, using vertical partitioning.

Shingles are ordered by hash, and the hash range is partitioned into fragments. Each document's set is split into one
segment per fragment; the overlap of two sets is counted per fragment and summed per pair (Rong et al., "Fast and
Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017). Three filters prune the candidate pairs
without introducing false negatives:

1. Deduplication: documents with identical sets are joined as a single set.
2. Unique-shingle filter: a set is dropped if its leading fragments already have too many shingles unique to it.
3. Prefix filter: matching sets must share a rare shingle, early enough in both to reach the required overlap.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from medalshift.llm.arrays import (
    run_start_mask,
    to_binary_array,
    mix64,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from medalshift.llm.frames import (
    with_kernel_columns,
    filter_by_key,
    row_key,
    sanitize_text,
)
from medalshift.llm.words import hash_shingles, split_words
from medalshift.operators.graph import connected_components
from medalshift.operators.relational import lookup
from medalshift.sources.scratch import unique_name, materialize_as_parquet

# Bits per shingle hash. This leaves room in a long for the shingle's frequency bucket.
HASH_BITS = 57
# Approximate block size for spreading skewed keys across tasks: sets sharing a frequent shingle, or a hub's pairs.
BLOCK_SETS = 1_000
# Sample one in this many sets to detect shingles that occur in more than a block of sets.
SETS_PER_POLL = 100


class JaccardJoin:
    """Find documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle counts as one
    shingle. Null, empty and blank texts have no shingles and never match. Texts are never truncated.
    Rows with a null or duplicate ``doc_id`` are processed normally, extra columns are ignored, and empty input
    gives empty results. The constructor eagerly reads the documents and writes the index to the shared folder.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        fragments: int = 8,
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1 or fragments < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and shingle words and fragments at least 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = documents.select(
            "doc_id", row_key().alias("row_key"), sanitize_text().alias("text")
        )
        # Use enough leading fragments for a set of mostly unique shingles to fail the unique-shingle filter.
        leading = max(1, math.ceil(1.75 * (1 - threshold) * fragments))
        summary_kernel = partial(
            _summarise_shingle_sets,
            size=shingle_words,
            fragments=fragments,
            leading=leading,
        )
        summaries = with_kernel_columns(
            texts,
            [col("text")],
            summary_kernel,
            "size long, digest binary, leading array<long>",
        )
        summaries = materialize_as_parquet(
            summaries.drop("text").withColumn("row", monotonically_increasing_id())
        )
        self._members = materialize_as_parquet(_assign_set_ids(summaries))

        first_rows = materialize_as_parquet(
            self._members.filter("row = set_id AND size > 0").select("row")
        )
        candidate_sets = self._linkable(
            lookup(summaries, first_rows, ["row"], "left_semi")
        )
        candidate_texts = lookup(
            texts, candidate_sets, ["row_key"], "inner"
        ).dropDuplicates(["set_id"])
        segment_kernel = partial(_segments, size=shingle_words, fragments=fragments)
        sets = with_kernel_columns(
            candidate_texts,
            [col("text")],
            segment_kernel,
            "segments array<array<long>>",
        )
        segments = sets.select(
            "set_id", "size", posexplode("segments").alias("fragment", "segment")
        )
        self._segments = materialize_as_parquet(segments.filter(F.size("segment") > 0))
        self._prefixes = materialize_as_parquet(
            self._rarest_shingles(candidate_sets.select("set_id", "size"))
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

        Cost scales with the number of documents even for a very large group of near-duplicates, because sets already
        known to be connected are not compared. ``component_id`` is null only if every id in the group is null.
        """
        return self._grouped().selectExpr(
            "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
        )

    def links(self) -> DataFrame:
        """Return every matching pair of distinct sets as ``doc_id``, ``other_id`` and ``similarity``.

        A set is identified by its smallest id; see ``membership``. Output is quadratic in near-duplicate group size.
        """
        postings = self._prefixes.withColumn("component", col("set_id"))
        matches = self._verified(
            materialize_as_parquet(_cross_component_pairs(postings))
        )
        representatives = self._set_names()
        matches_with_ids = matches.join(
            representatives.toDF("left", "one"), "left"
        ).join(representatives.toDF("right", "other"), "right")
        sorted_ids = array_sort(array("one", "other"))
        return matches_with_ids.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id``, the smallest id with the same shingle set."""
        return lookup(self._members, self._set_names(), ["set_id"]).select(
            "doc_id", "representative_id"
        )

    def surplus(self) -> DataFrame:
        """Return ``row_key`` for all but each group's first row; ``repeats_first`` flags the same id and text as it."""
        duplicates = self._grouped().filter("row != first.row")
        return duplicates.selectExpr(
            "row_key", "row_key = first.row_key AS repeats_first"
        )

    def _grouped(self) -> DataFrame:
        members = materialize_as_parquet(
            _with_components(self._members, self._components())
        )
        sort_key = struct(
            col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "row"
        )
        first_rows = members.groupBy("component").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
        first_rows = materialize_as_parquet(first_rows.filter("rows > 1").drop("rows"))
        return lookup(members, first_rows, ["component"]).withColumn(
            "first", coalesce("first", sort_key)
        )

    def _components(self) -> DataFrame:
        """Find components by matching each set against its tokens' hubs, then checking only cross-component pairs."""
        hub_pairs = materialize_as_parquet(_hub_candidate_pairs(self._prefixes))
        components = connected_components(
            self._verified(hub_pairs).select("left", "right")
        )
        remaining_pairs = _cross_component_pairs(
            _with_components(self._prefixes, components)
        )
        remaining_pairs = materialize_as_parquet(
            remaining_pairs.join(hub_pairs, ["left", "right"], "left_anti")
        )
        new_edges = materialize_as_parquet(
            self._verified(remaining_pairs).select("left", "right")
        )
        return (
            components
            if new_edges.isEmpty()
            else connected_components(new_edges.union(components))
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that meet the threshold, summing their overlap across all fragments.

        To handle skew, a set with many pairs is salted by the other set's id, and only its segments are replicated.
        """
        endpoints = pairs.select(
            explode(array("left", "right")).alias("set_id")
        ).groupBy("set_id")
        salt_counts = materialize_as_parquet(
            endpoints.agg(ceil(count("*") / BLOCK_SETS).alias("salts"))
        )
        segments = lookup(self._segments, salt_counts, ["set_id"], "inner").selectExpr(
            "set_id", "explode(sequence(0, salts - 1))", "size", "fragment", "segment"
        )
        for side, other_side in (("left", "right"), ("right", "left")):
            pairs = lookup(pairs, salt_counts.toDF(side, "salts"), [side], "inner")
            pairs = pairs.withColumn(
                f"{side}_salt", pmod(xxhash64(other_side), "salts")
            ).drop("salts")
        left, right = (
            segments.toDF(
                side, f"{side}_salt", f"{side}_size", "fragment", f"{side}_segment"
            )
            for side in ("left", "right")
        )
        segment_pairs = pairs.join(left, ["left", "left_salt"]).join(
            right, ["right", "right_salt", "fragment"]
        )
        pair_overlaps = segment_pairs.groupBy(
            "left", "right", expr("left_size + right_size").alias("sizes")
        ).agg(
            F.sum(F.size(array_intersect("left_segment", "right_segment"))).alias(
                "overlap"
            )
        )
        overlap = col("overlap")
        union_size = expr("sizes - overlap")
        matches = pair_overlaps.filter(
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
        return matches.select(
            "left", "right", (overlap / union_size).alias("similarity")
        )

    def _linkable(self, sets: DataFrame) -> DataFrame:
        """Keep sets that can still reach the minimum overlap without the unique shingles in their leading fragments."""
        by_shingle = sets.select("row", explode("leading").alias("shingle")).groupBy(
            "shingle"
        )
        unique_shingles = by_shingle.agg(
            F.min("row").alias("row"), count("*").alias("holders")
        ).filter("holders = 1")
        sets_with_counts = sets.drop("leading").join(
            unique_shingles.groupBy("row").count(), "row", "left"
        )
        candidate_sets = sets_with_counts.filter(
            expr("size - ifnull(count, 0)") >= self._least_overlap()
        )
        return materialize_as_parquet(
            candidate_sets.select("row_key", col("row").alias("set_id"), "size")
        )

    def _rarest_shingles(self, sizes: DataFrame) -> DataFrame:
        """Return each set's prefix: the shingles (``token``) that could be the rarest one it shares with a match.

        In that case only shingles from that position on can overlap, so ``reach`` bounds the other set's size.
        """
        token = shiftleft(ceil(log2("holders")), HASH_BITS).bitwiseOR(col("shingle"))
        set_tokens = (
            _with_shingle_frequencies(self._segments)
            .filter("holders > 1")
            .groupBy("set_id")
        )
        set_tokens = set_tokens.agg(
            sort_array(collect_list(token)).alias("tokens")
        ).join(sizes, "set_id")
        prefix_length = greatest(
            F.size("tokens") - self._least_overlap() + 1, lit(0)
        ).cast("int")
        prefixes = set_tokens.select(
            "set_id",
            "size",
            F.size("tokens").alias("shared"),
            F.slice("tokens", 1, prefix_length),
        )
        prefixes = prefixes.toDF("set_id", "size", "shared", "prefix")
        postings = prefixes.select(
            "set_id", "size", "shared", posexplode("prefix").alias("place", "token")
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        max_size_expr = f"bigint(shared - place) * {numerator + denominator} div {numerator} - size AS reach"
        return postings.selectExpr("token", "set_id", "size", max_size_expr)

    def _least_overlap(self) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")

    def _set_names(self) -> DataFrame:
        return materialize_as_parquet(
            self._members.groupBy("set_id").agg(
                F.min("doc_id").alias("representative_id")
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``JaccardJoin`` group, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Rows without words are never grouped or dropped.
    """
    duplicate_keys = materialize_as_parquet(
        JaccardJoin(documents, shingle_words, threshold).surplus()
    )
    unique_documents = filter_by_key(documents, duplicate_keys, "left_anti")
    exact_duplicate_keys = duplicate_keys.filter("repeats_first")
    if exact_duplicate_keys.isEmpty():
        return unique_documents
    dedup_key = unique_name("key")
    exact_duplicates = filter_by_key(
        documents, exact_duplicate_keys, "left_semi"
    ).withColumn(dedup_key, row_key())
    return unique_documents.union(
        exact_duplicates.dropDuplicates([dedup_key]).drop(dedup_key)
    )


def _assign_set_ids(summaries: DataFrame) -> DataFrame:
    """Assign each row the first row with the same shingle set as its ``set_id``. Empty sets each get their own id."""
    by_digest = summaries.filter("size > 0").groupBy("digest")
    duplicate_sets = by_digest.agg(
        F.min("row").alias("set_id"), count("*").alias("rows")
    ).filter("rows > 1")
    joined_df = lookup(
        summaries.drop("leading"),
        materialize_as_parquet(duplicate_sets.drop("rows")),
        ["digest"],
    )
    return joined_df.select(
        "row", "doc_id", "row_key", "size", coalesce("set_id", "row").alias("set_id")
    )


def _with_shingle_frequencies(segments: DataFrame) -> DataFrame:
    """Return each ``shingle`` of each set with its frequency across sets (``holders``), using a single shuffle.

    Very frequent shingles use a sampled estimate to avoid sending all their rows to one task. The frequency only
    determines the shingle ordering, and any ordering produces the same matches.
    """
    postings = segments.select("set_id", explode("segment").alias("shingle"))
    sample_counts = (
        postings.filter(pmod(xxhash64("set_id"), lit(SETS_PER_POLL)) == 0)
        .groupBy("shingle")
        .count()
    )
    estimates = sample_counts.select(
        "shingle", (col("count") * SETS_PER_POLL).alias("estimate")
    )
    joined_df = lookup(
        postings,
        materialize_as_parquet(estimates.filter(col("estimate") >= BLOCK_SETS)),
        ["shingle"],
    )
    shingle_window = Window.partitionBy(
        "shingle", when(col("estimate").isNotNull(), col("set_id"))
    )
    return joined_df.withColumn(
        "holders", coalesce("estimate", count("*").over(shingle_window))
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = lookup(rows, components.toDF("set_id", "component"), ["set_id"])
    return joined_df.withColumn("component", coalesce("component", "set_id"))


def _hub_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each set containing a token with that token's hub: the set with the highest ``reach / size`` ratio."""
    hub_rank = struct(expr("reach / size AS room"), "set_id", "size", "reach")
    hubs = prefixes.groupBy("token").agg(
        F.max(hub_rank).alias("other"), count("*").alias("holders")
    )
    hubs = materialize_as_parquet(
        hubs.filter("holders > 1").select(
            "token", col("other").dropFields("room").alias("other")
        )
    )
    return _filter_candidate_pairs(
        lookup(prefixes, hubs, ["token"], "inner").filter("set_id != other.set_id")
    )


def _cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Generate candidate pairs of sets that share a token but belong to different components.

    At least one set of each pair is outside the token's largest component, which avoids self-joining that component.
    """
    component_stats = postings.groupBy("token", "component").agg(
        count("*").alias("sets"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    token_stats = component_stats.groupBy("token").agg(
        max_by("component", "sets").alias("main"),
        ceil(F.sum("sets") / BLOCK_SETS).alias("blocks"),
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
        count("*").alias("components"),
    )
    candidates = lookup(
        postings,
        materialize_as_parquet(token_stats.filter("components > 1")),
        ["token"],
        "inner",
    )
    candidates = materialize_as_parquet(
        candidates.filter("reach >= smallest AND size <= furthest")
    )
    salted_df = candidates.withColumn("block", pmod(xxhash64("set_id"), "blocks"))
    replicated_df = candidates.filter("component != main").select(
        "token",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        struct("set_id", "size", "reach", "component").alias("other"),
    )
    unique_pair_condition = (
        "component != other.component AND (component = main OR set_id < other.set_id)"
    )
    return _filter_candidate_pairs(
        salted_df.join(replicated_df, ["token", "block"]).filter(unique_pair_condition)
    )


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    candidates = pairs.filter("size <= other.reach AND other.size <= reach")
    id_columns = ("set_id", "other.set_id")
    return candidates.select(
        least(*id_columns).alias("left"), greatest(*id_columns).alias("right")
    ).distinct()


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the number of hashes per text."""
    words = split_words(texts)
    hashes, counts = hash_shingles(words.hashes(), words.counts, size)
    hashes >>= np.uint64(64 - HASH_BITS)
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = run_start_mask(hashes, segment_ids(counts))
    return hashes[is_first_occurrence], segment_sums(is_first_occurrence, counts)


def _fragment_ids(hashes: np.ndarray, fragments: int) -> np.ndarray:
    return hashes.view(np.int64) // (2**HASH_BITS // fragments + 1)


def _summarise_shingle_sets(
    texts: pa.Array, size: int, fragments: int, leading: int
) -> tuple:
    """Return each text's set size, a 128-bit digest of the set, and its shingles in the leading fragments."""
    hashes, sizes = _shingle_sets(texts, size)
    mixed_hashes = mix64(hashes)
    digests = np.column_stack(
        [segment_sums(mixed_hashes, sizes), segment_sums(mix64(mixed_hashes), sizes)]
    ).ravel()
    is_leading = _fragment_ids(hashes, fragments) < leading
    leading_shingles = to_list_array(
        hashes[is_leading].view(np.int64), segment_sums(is_leading, sizes)
    )
    return (
        sizes,
        to_binary_array(digests, 2 * np.arange(len(sizes) + 1)),
        leading_shingles,
    )


def _segments(texts: pa.Array, size: int, fragments: int) -> tuple:
    hashes, sizes = _shingle_sets(texts, size)
    segment_indices = segment_ids(sizes) * fragments + _fragment_ids(hashes, fragments)
    segments = to_list_array(
        hashes.view(np.int64),
        np.bincount(segment_indices, minlength=len(sizes) * fragments),
    )
    return (to_list_array(segments, np.full(len(sizes), fragments)),)
