"""End-to-end pipeline tests on a synthetic corpus with test cases injected for every stage."""

from __future__ import annotations

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run
from medalshift.llm.tables import PIECE_MODEL_FILE, SCHEMAS, tokenizer_path
from medalshift.sources.scratch import materialize_as_parquet
from tests.llm.corpus import create_edge_case_documents, prose
from tests.support import create_df

CLEAN_TEXTS = {
    doc_id: prose(Random(100 + doc_id), 150, "pl" if doc_id % 2 else "ka")
    for doc_id in range(60)
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    benchmark_text = prose(Random(0), 20)
    bad_texts = {
        doc_id: prose(Random(doc_id), 80).replace(" ", "### ")
        for doc_id in range(200, 230)
    }
    bad_texts |= {
        300: "404 ... 404",
        301: "漢字の文章です。",
        302: CLEAN_TEXTS[0],
        303: CLEAN_TEXTS[1].replace(".", " plost.", 1),
    }
    bad_texts[304] = f"{prose(Random(1), 96)}\n{benchmark_text}"
    languages = {doc_id: "pl" if doc_id % 2 else "ka" for doc_id in range(40)}
    tables = {
        "documents": [
            (n, text, languages.get(n), "web", len(text))
            for n, text in (CLEAN_TEXTS | bad_texts).items()
        ],
        "labels": [
            (n, int(n in CLEAN_TEXTS), 0) for n in [*range(40), *range(200, 220)]
        ],
        "benchmark": [(1, benchmark_text)],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, data in tables.items():
        create_df(spark, SCHEMAS[name], data).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_drops_bad_documents_and_encodes_all_clean_documents(spark, corpus_dir):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))
    assert sorted(
        (row.doc_id, tokenizer.decode(row.ids))
        for row in run(spark, corpus_dir).collect()
    ) == [*CLEAN_TEXTS.items()]


def test_every_stage_handles_edge_cases_and_preserves_schema(spark, corpus_dir):
    input_df = materialize_as_parquet(create_edge_case_documents(spark))
    input_rows = input_df.collect()
    *filtered_dfs, encoded_df = (
        materialize_as_parquet(stage(spark, input_df, corpus_dir))
        for _, stage in STAGES
    )
    assert encoded_df.count() == len(input_rows)
    for df in filtered_dfs:
        output_rows = set(df.collect())
        assert df.dtypes == input_df.dtypes and {
            row for row in input_rows if row.doc_id == 5
        } <= output_rows <= set(input_rows)


def test_every_stage_handles_empty_input(spark, corpus_dir):
    df = materialize_as_parquet(create_edge_case_documents(spark).limit(0))
    for _, stage in STAGES:
        df = materialize_as_parquet(stage(spark, df, corpus_dir))
        assert df.isEmpty()
