"""Tests for the hidden Markov language model, using naive reference implementations and held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from medalshift.llm.markov_model import (
    END,
    NUM_SPELLING_CLASSES,
    fit_markov_model,
    score_texts,
    encode_symbols,
)
from medalshift.llm.queries import markov_scores
from medalshift.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
    spaced_words,
)
from tests.support import assert_rows, rows

TRAINING_TEXTS = [
    f"{prose(Random(seed), 150, language)} {language} {language}"
    for language in ("ka", "pl")
    for seed in range(20)
]


def tokenize_text(text):
    return [*spaced_words(text), None]


def compute_unigram_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in texts:
        token_counts = [counts[token] for token in tokenize_text(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )


@pytest.fixture(scope="module")
def model(spark):
    return fit_markov_model(
        documents(spark, TRAINING_TEXTS), states=4, common_words=100
    )


def test_markov_scores_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_dir
):
    texts = rows(
        read_corpus_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    training_texts = [
        text for doc_id, text in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scores = markov_scores(spark, medium_dir).toArrow()
    assert_rows(
        scores.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        compute_unigram_scores(texts, training_texts),
    )
    assert set(scores["train_tokens"].to_pylist()) == {
        sum(len(tokenize_text(text)) for text in training_texts)
    }
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert len(held_out) == len(texts) - len(training_texts)
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_score_matches_forward_algorithm_log_likelihood(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize_text(text))
    start_probs, transitions, emissions = model.parameters
    texts = ["", "ka unseen PL", f"{TRAINING_TEXTS[0][:90]} {TRAINING_TEXTS[-1][:90]}"]
    for text, row in zip(
        texts,
        score_texts(documents(spark, texts), model).orderBy("doc_id").collect(),
        strict=True,
    ):
        forward_probs = start_probs
        for token, symbol in zip(
            tokenize_text(text),
            encode_symbols(pa.array([text]), model.lexicon)[0],
            strict=True,
        ):
            forward_probs = (
                forward_probs
                * emissions[:, symbol]
                * (counts[token] + 1)
                / model.lexicon.mass[symbol]
            ) @ transitions
        assert row.score == pytest.approx(math.log10(forward_probs.sum()))


def test_emissions_sum_to_one_per_state_over_known_and_unknown_words(model):
    counts = Counter(word for text in TRAINING_TEXTS for word in spaced_words(text))
    symbols, _ = encode_symbols(pa.array([" ".join(counts)]), model.lexicon)
    mass = np.bincount(
        symbols, [count + 1 for count in [*counts.values(), len(TRAINING_TEXTS)]]
    )
    mass[:NUM_SPELLING_CLASSES] += 1
    assert len(mass) > END + 1
    assert model.parameters.emissions @ (mass / model.lexicon.mass) == pytest.approx(1)


def test_model_penalizes_frequent_language_switches(spark, model):
    ka_words, pl_words = (
        prose(Random(99), 40, language).split() for language in ("ka", "pl")
    )
    interleaved_words = [
        word for pair in zip(ka_words, pl_words, strict=True) for word in pair
    ]
    scored_df = score_texts(
        documents(spark, [" ".join(ka_words + pl_words), " ".join(interleaved_words)]),
        model,
    )
    grouped_row, interleaved_row = scored_df.orderBy("doc_id").collect()
    assert grouped_row.base_score == pytest.approx(interleaved_row.base_score)
    assert grouped_row.score > interleaved_row.score + 20


def test_training_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit_markov_model(
        documents(spark, TRAINING_TEXTS).repartition(5), states=4, common_words=100
    )
    for actual, expected in zip(
        repartitioned_model.parameters, model.parameters, strict=True
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-3)


def test_fits_and_scores_edge_case_rows(spark):
    edge_case_df = create_edge_case_documents(spark)
    scores = score_texts(
        edge_case_df, fit_markov_model(edge_case_df, iterations=1)
    ).toArrow()
    assert_rows(
        scores.drop_columns("score"),
        compute_unigram_scores(EDGE_CASE_ROWS, [text for _, text in EDGE_CASE_ROWS]),
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_handles_empty_scoring_or_training_data(spark, model):
    assert score_texts(documents(spark, []), model).collect() == []
    uniform_model = fit_markov_model(documents(spark, []), iterations=1)
    assert_rows(
        score_texts(documents(spark, ["a b"]), uniform_model),
        [(0, 3, 0, 0.0, -3 * math.log10(NUM_SPELLING_CLASSES + 1))],
    )
