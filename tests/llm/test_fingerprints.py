"""Tests for paragraph sketch subtraction and peeling against exact set differences."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import lit

from medalshift.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    fingerprint_documents,
    paragraph_digest,
    build_sketch,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents
from tests.support import create_df, rows


def text_of(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def versions(spark, pairs):
    return create_df(spark, "old string, new string", pairs)


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = Random(0)
    pool_sizes = [3, 12, 40, 300] * 25
    pairs = [
        [set(rng.choices(range(size), k=rng.randrange(size))) for _ in range(2)]
        for size in pool_sizes
    ]
    paragraphs_df = documents(spark, [text_of([number]) for number in range(300)])
    digests = dict(rows(paragraphs_df.select("doc_id", paragraph_digest("text"))))

    diff_df = compare_versions(
        versions(spark, [tuple(map(text_of, pair)) for pair in pairs]), "old", "new"
    )
    diffs = [row.difference for row in diff_df.collect()]
    for (old, new), diff in zip(pairs, diffs, strict=True):
        assert diff.removed == sorted(digests[number] for number in old - new)
        assert diff.added == sorted(digests[number] for number in new - old)
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)
    assert len({diff.width for diff in diffs}) > 2


def test_sketch_width_scales_with_diff_size_not_text_length(spark):
    long_text = text_of(range(20_000))
    pairs = [
        (long_text, text_of(range(2, 20_001))),
        (long_text, text_of(range(10_000, 30_000))),
    ]
    small_diff, large_diff = (
        row.difference
        for row in compare_versions(versions(spark, pairs), "old", "new").collect()
    )
    assert (len(small_diff.removed), len(small_diff.added), small_diff.width) == (
        2,
        1,
        DEFAULT_WIDTH,
    )
    assert (len(large_diff.removed), len(large_diff.added), large_diff.likeness) == (
        10_000,
        10_000,
        1 / 3,
    )


def test_compares_stored_fingerprints_without_source_text(spark):
    pairs_df = versions(
        spark,
        [(text_of(range(500)), text_of(range(start, 503))) for start in (0, 2, 400)],
    )
    fingerprints_df = pairs_df.select(
        *[
            fingerprint(build_sketch(column)).alias(column)
            for column in pairs_df.columns
        ]
    )
    text_diffs = [
        row.difference for row in compare_versions(pairs_df, "old", "new").collect()
    ]
    assert [
        row[0]
        for row in fingerprints_df.select(compare_fingerprints("old", "new")).collect()
    ] == [*text_diffs[:2], None]
    invalid_df = versions(spark, [(None, ",,"), (",,", ",,,,,")]).select(
        compare_fingerprints("old", "new")
    )
    assert rows(invalid_df) == [(None,), (None,)]


def test_fingerprint_ignores_paragraph_spacing_order_and_duplicates(spark):
    texts = ["One.\nTwo.", " Two.\r\n\n\nOne.\nTwo.\n", "One.\nTwo!"]
    original, equivalent, changed = (
        row.fingerprint
        for row in fingerprint_documents(documents(spark, texts)).collect()
    )
    assert original == equivalent != changed


def test_edge_case_rows_with_equal_text_have_equal_fingerprints(spark):
    fingerprints_df = fingerprint_documents(
        create_edge_case_documents(spark).withColumn("fingerprint", lit(1))
    )
    results = rows(
        compare_versions(fingerprints_df, "text", "text").select(
            "fingerprint", "difference.likeness"
        )
    )
    texts = [(text or "").strip() for _, text in EDGE_CASE_ROWS]
    assert (
        len(set(zip(results, texts, strict=True)))
        == len(set(results))
        == len(set(texts))
    )
    assert all(
        similarity == 1 and len(serialized) < 2_000
        for serialized, similarity in results
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark, small_dir):
    fingerprints_df = fingerprint_documents(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    plan = (
        compare_versions(fingerprints_df, "text", "lang")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Exchange" not in plan
