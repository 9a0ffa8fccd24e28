"""Tests for the line-level quality model, using synthetic prose and junk text and held-out labels."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, size

from medalshift.llm import line_quality
from medalshift.llm.line_quality import (
    FEATURES,
    UNDECIDED,
    fit_chains,
    fit_line_model,
    line_marginals,
    score_quality,
)
from medalshift.llm.queries import document_quality
from medalshift.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)
from tests.support import create_df


def junk(random: Random, words: int) -> str:
    return prose(random, words).upper().replace(" ", "!!! $$ ")


def labels(spark, label_rows):
    return create_df(spark, "doc_id long, quality int", label_rows)


@pytest.fixture(scope="module")
def examples(spark):
    random = Random(0)
    quality_labels = [int(random.random() < 0.7) for _ in range(300)]
    texts = [
        (prose if quality else junk)(random, random.randrange(5, 90))
        for quality in quality_labels
    ]
    return documents(spark, texts), labels(
        spark, [*enumerate(quality_labels), (0, None), (None, 1), (999, 0)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_line_model(*examples)


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    predictions_df = document_quality(spark, medium_dir).filter("held_out")
    labeled_df = predictions_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    recalls = (
        labeled_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    random = Random(7)
    good_lines = prose(random, 48).split("\n")
    bad_lines = junk(random, 36).split("\n")
    [row] = score_quality(
        documents(spark, ["\n".join([*good_lines, " ", *bad_lines])]), model
    ).collect()
    assert [(line.number, round(line.good)) for line in row.lines] == [
        (n, n < 5) for n in (1, 2, 3, 4, 6, 7, 8)
    ]
    assert row.score == pytest.approx(
        np.average(
            [line.good for line in row.lines],
            weights=[*map(len, good_lines + bad_lines)],
        )
    )


def test_ambiguous_line_uses_context_beyond_adjacent_lines():
    random = np.random.default_rng(0)
    true_labels = np.repeat(random.integers(2, size=300), 10)
    model = fit_chains(
        random.normal(0.4 * true_labels[:, None], size=(3_000, FEATURES)),
        true_labels,
        np.full(100, 30),
        1.0,
    )
    assert np.trace(model.transitions) > np.trace(model.transitions[::-1])
    features = np.repeat(
        [0.8, 0.2, 0.2, 0.2, 0.8, -0.4, 0.2, 0.2, 0.2, -0.4], FEATURES
    ).reshape(-1, FEATURES)
    marginals = line_marginals(features, np.array([5, 5]), model)
    assert marginals[2] > 0.7 > 0.3 > marginals[7]


@pytest.mark.parametrize(
    ("bound", "most_lines"),
    [({"max_lines": 100}, 100), ({"max_documents": 20}, 20 * 8)],
)
def test_training_sample_respects_size_limits(examples, monkeypatch, bound, most_lines):
    monkeypatch.setattr(line_quality, "fit_chains", lambda features, *_: len(features))
    assert 40 < fit_line_model(*examples, **bound) <= most_lines


def test_scores_every_edge_case_row(spark, model):
    results = (
        score_quality(create_edge_case_documents(spark), model)
        .select("doc_id", "score", size("lines"))
        .collect()
    )
    assert [row.doc_id for row in results] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row[1:] for row in results[:3]] == [(0.0, 0)] * 3
    assert all(0 <= row.score <= 1 for row in results) and results[-2].score > 0.5
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "listed", [[], [(5, 1), (5, 1), (1, 0)]], ids=["no labels", "lines of one label"]
)
def test_falls_back_to_neutral_model_when_a_class_is_missing(spark, listed):
    assert (
        fit_line_model(create_edge_case_documents(spark), labels(spark, listed))
        is UNDECIDED
    )
    assert (
        score_quality(documents(spark, ["Any\ntext"]), UNDECIDED).first().score == 0.5
    )
