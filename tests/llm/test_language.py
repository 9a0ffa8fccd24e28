"""Tests for language identification on synthetic languages and held-out documents."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import expr

from medalshift.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from medalshift.llm.queries import document_languages
from medalshift.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    create_edge_case_documents,
    prose,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (prose(Random(seed), 200, language), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_model(
        create_df(
            spark,
            "text string, lang string",
            [*labelled, ("Unlabelled", None), (None, "ka")],
        )
    )


def run_language_identification(spark, model, *texts, **options):
    return identify_languages(documents(spark, texts), model, **options).collect()


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).filter("held_out")
    eval_df = predictions_df.join(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert eval_df.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.98


def test_segments_mixed_language_text_into_spans(spark, model):
    segments = [
        (prose(Random(9), words, language), language)
        for words, language in [(9, "ka"), (40, "pl"), (7, "zh")]
    ]
    text = " \N{GRINNING FACE} ".join(segment for segment, _ in segments)
    [row] = run_language_identification(spark, model, text)
    assert [
        (f"{text[span.start : span.end]}.", span.lang) for span in row.spans
    ] == segments
    letter_counts = [sum(map(str.isalpha, segment)) for segment, _ in segments]
    assert (row.lang_pred, row.score) == (
        "pl",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_switch_penalty_suppresses_loanword_span_but_not_script_change(spark, model):
    loanword_text = "Karito munesho yaka gruwigst tomuri shone karine"
    mixed_script_text = "Karito munesho yaka жибаку tomuri shone"
    assert [
        len(row.spans)
        for row in run_language_identification(
            spark, model, loanword_text, mixed_script_text
        )
    ] == [1, 3]
    assert [
        span.lang
        for span in run_language_identification(
            spark, model, loanword_text, switch_penalty=1.0
        )[0].spans
    ] == ["ka", "pl", "ka"]


def test_unknown_script_gets_known_language_with_zero_score(spark, model):
    [row] = run_language_identification(spark, model, "漢字 漢")
    assert row.lang_pred in SYLLABLES and row.score == 0
    assert drop_unidentified(
        documents(spark, ["漢字 漢", "Karito munesho"]), model
    ).collect() == [(1, "Karito munesho")]


def test_combining_marks_attach_to_preceding_letter_in_same_document(spark, model):
    accent = "\N{COMBINING ACUTE ACCENT}"
    accented_row, no_letters_row = run_language_identification(
        spark, model, f"karito{accent}{accent}", f"{accent} 1{accent}", "", ""
    )[:2]
    assert (accented_row.spans, no_letters_row.lang_pred) == ([(0, 8, "ka")], "und")


def test_every_edge_case_row_gets_a_prediction(spark, model):
    results = (
        identify_languages(create_edge_case_documents(spark), model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    expected = [
        (doc_id, "ka" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [row[:2] for row in results] == expected
    assert all(
        0.9 < row.score <= 1 if row.lang_pred == "ka" else row.score == 0
        for row in results
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = create_edge_case_documents(spark).limit(0)
    assert identify_languages(empty_df, model).collect() == []
    empty_model = fit_language_model(empty_df)
    assert run_language_identification(spark, empty_model, "Karito") == [
        (0, "Karito", "und", 0.0, [])
    ]
    assert drop_unidentified(
        documents(spark, ["Karito", "12"]), empty_model
    ).collect() == [(0, "Karito")]
