"""Tests for benchmark decontamination against a brute-force reference. All benchmark items here are synthetic."""

from __future__ import annotations

import math
import re
from random import Random

import pytest

from medalshift.llm import decontamination
from medalshift.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from medalshift.llm.queries import benchmark_contamination
from medalshift.llm.queries_sql import BENCHMARK_CONTAMINATION
from medalshift.operators import relational
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_ROWS,
    OTHER,
    VERY_LONG,
    documents,
    create_edge_case_documents,
)
from tests.support import assert_matches_sql, assert_rows, create_df, rows


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def compute_brute_force_contamination(texts, items, matching):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    def is_contained(window, candidate):
        size = min(len(window), matching.shingle_words)
        shingle_matches = [
            window[i : i + size] == candidate[i : i + size]
            for i in range(len(window) - size + 1)
        ]
        return sum(shingle_matches) >= math.ceil(
            matching.containment * len(shingle_matches)
        )

    windows = [
        (item_id, words[start : start + matching.window_words])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - matching.window_words + 1, 1))
    ]
    for doc_id, words in enumerate(map(tokenize, texts)):
        occurrences = [
            (item_id, range(start, start + len(window)))
            for item_id, window in windows
            for start in range(len(words) - len(window) + 1)
            if is_contained(window, words[start : start + len(window)])
        ]
        hit_positions = sorted(
            {pos for _, positions in occurrences for pos in positions}
        )
        yield doc_id, len(words), len(hit_positions), hit_positions, sorted(
            {item_id for item_id, _ in occurrences} - {None}
        )


def assert_matches_brute_force(spark, matching):
    rng = Random(0)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "7"]) + rng.choice(" ,\n_")
            for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(num_words))
        for item_id, num_words in enumerate([2, 3, 4, 6, 9, 10, 11, 25])
    ]
    items += [
        items[-1],
        (20, items[-1][1]),
        (None, "only this"),
        (21, "lone"),
        (22, None),
        (23, "?"),
    ]
    texts = [generate_text(rng.randrange(40)) for _ in range(40)] + [
        "Only this",
        "lone",
        "alone",
        items[-7][1][:30],
    ]
    texts += [
        f"{generate_text(offset)}{item} {generate_text(3)}"
        for offset, (_, item) in enumerate(items[:8])
    ]

    results = (
        find_contamination(documents(spark, texts), benchmark(spark, items), matching)
        .orderBy("doc_id")
        .collect()
    )
    hits = [[pos for span in row.spans for pos in range(*span)] for row in results]
    actual = [
        (row.doc_id, row.n_words, row.n_hit, hit, row.item_ids)
        for row, hit in zip(results, hits, strict=True)
    ]
    assert actual == list(compute_brute_force_contamination(texts, items, matching))


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(window_words=8, shingle_words=2, containment=0.5)],
)
def test_hits_match_brute_force(spark, matching):
    assert_matches_brute_force(spark, matching)


def test_hits_match_brute_force_when_benchmark_exceeds_broadcast_and_filter_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    assert_matches_brute_force(spark, MatchConfig())


def test_benchmark_contamination_matches_sql(spark, medium_dir):
    result = benchmark_contamination(spark, medium_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_matches_sql(result, BENCHMARK_CONTAMINATION, medium_dir)


def test_edge_case_rows_are_filtered_by_text_not_doc_id(spark):
    input_df = create_edge_case_documents(spark)
    clean_df = drop_contaminated(
        input_df, benchmark(spark, [(1, OTHER), (2, VERY_LONG[-200:])])
    )
    assert clean_df.columns == input_df.columns
    assert_rows(
        clean_df, [row for row in rows(input_df) if row[1] not in (OTHER, VERY_LONG)]
    )


def test_handles_empty_benchmark_or_documents(spark):
    result_df = find_contamination(
        create_edge_case_documents(spark), benchmark(spark, [])
    )
    assert_rows(
        result_df.select("doc_id", "n_hit"),
        [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, OTHER)])
        ).collect()
        == []
    )
