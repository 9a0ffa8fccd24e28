"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from medalshift.llm import jaccard_join
from medalshift.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from medalshift.llm.queries import similar_document_groups
from medalshift.llm.queries_sql import SIMILAR_DOCUMENT_GROUPS
from medalshift.operators import relational
from tests.llm.corpus import documents, create_edge_case_documents, prose, spaced_words
from tests.support import assert_matches_sql, assert_rows, rows


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate clusters of texts by mutating earlier variants, so that many pairs fall near any threshold."""
    rng = Random(0)
    texts = [None, "", "one", "ONE", "one two", "a b c a b c", "b c a b c a"]
    for size in (12, 20, 40, 80, 160):
        variants = [prose(rng, size).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            pos = rng.randrange(size)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                ["x", "y", *words], k=rng.randrange(3)
            )
            variants.append(words[rng.choice([0, 0, 1, 2]) :])
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(spark, size, threshold, fragments):
    texts = generate_near_duplicate_texts()
    shingle_sets = [
        frozenset(
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        )
        for words in map(spaced_words, texts)
    ]
    edges, components = [], list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and (
            similarity := Fraction(len(set_a & set_b), len(set_a | set_b))
        ) >= Fraction(str(threshold)):
            edges.append((a, b, float(similarity)))
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]

    join = JaccardJoin(documents(spark, texts), size, threshold, fragments)
    assert_rows(
        join.groups(),
        zip(range(len(texts)), map(len, shingle_sets), components, strict=True),
    )
    assert_rows(join.membership(), enumerate(canonical_ids))
    assert_rows(
        join.links(),
        [
            edge
            for edge in edges
            if edge[0] in canonical_ids and edge[1] in canonical_ids
        ],
    )


@pytest.mark.parametrize(
    ("size", "threshold", "fragments"), [(3, 0.9, 8), (5, 0.8, 8), (1, 0.5, 3)]
)
def test_links_and_groups_match_brute_force(spark, size, threshold, fragments):
    assert_matches_brute_force(spark, size, threshold, fragments)


def test_matches_brute_force_with_shuffle_joins_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 3)
    monkeypatch.setattr(jaccard_join, "SETS_PER_POLL", 2)
    assert_matches_brute_force(spark, 2, 0.85, 16)


def test_similar_document_groups_matches_sql(spark, medium_dir):
    assert_matches_sql(
        similar_document_groups(spark, medium_dir), SIMILAR_DOCUMENT_GROUPS, medium_dir
    )


@pytest.mark.parametrize(
    ("own_words", "groups"), [(1, 1), (15, 600)], ids=["linked", "just too different"]
)
def test_large_cluster_of_similar_texts_avoids_all_pairs_comparison(
    spark, monkeypatch, own_words, groups
):
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    shared_prefix = prose(Random(0), 100)
    texts = [
        " ".join([shared_prefix, *[f"{doc_id}-{i}" for i in range(own_words)]])
        for doc_id in range(600)
    ]
    assert (
        JaccardJoin(documents(spark, texts))
        .groups()
        .select("component_id")
        .distinct()
        .count()
        == groups
    )
    assert sum(candidate_counts) < len(texts)


def test_drops_only_the_duplicate_from_edge_case_rows(spark):
    input_df = create_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows(deduplicated_df, set(rows(input_df)))


def test_empty_input_has_no_groups(spark):
    assert JaccardJoin(documents(spark, [])).groups().collect() == []
