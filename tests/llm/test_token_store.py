"""Tests for the ORC token store: tokenizer parity, file layout and predicate pushdown."""

from __future__ import annotations

import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from medalshift.llm import token_store
from medalshift.llm.queries import stored_token_ids
from medalshift.llm.tables import BYTE_TOKENIZER_FILE, read_corpus_table, tokenizer_path
from medalshift.llm.token_store import (
    OrcLayout,
    WordCachingEncoder,
    read_tokens,
    write_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)
from tests.support import assert_rows, create_df, rows

WHITESPACE_CHARS = [
    " ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
TEXT_FRAGMENTS = st.sampled_from(
    [
        *WHITESPACE_CHARS,
        " ",
        " ",
        "the",
        "à",
        "é",
        "'",
        "s",
        "ll",
        "7",
        ".",
        "\0",
        "漢",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordCachingEncoder(tokenizer.to_str())


def assert_encoder_matches_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert_encoder_matches_tokenizer(encoder, tokenizer, texts)


def test_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED_WORDS", 10)
    for seed in range(3):
        assert_encoder_matches_tokenizer(
            encoder, tokenizer, [prose(Random(seed), 2_000)]
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    uncased_tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    assert_encoder_matches_tokenizer(
        WordCachingEncoder(uncased_tokenizer.to_str()),
        uncased_tokenizer,
        ["Two  Words\n", ""],
    )


def test_stored_token_ids_reports_offset_length_and_checksum(
    spark, small_dir, tokenizer
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        rows(read_corpus_table(spark, small_dir, "documents").select("doc_id", "text"))
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    assert_rows(stored_token_ids(spark, small_dir), expected)


def test_orc_files_are_sorted_striped_and_indexed_for_data_skipping(spark, tmp_path):
    random = Random(0)
    even_ids_df = create_df(
        spark,
        "doc_id long, text string",
        [(2 * n, prose(random, 12)) for n in reversed(range(20_000))],
    )
    layout = OrcLayout(stripe_bytes=16 * 1024, index_stride=1_000)
    write_tokens(
        even_ids_df,
        str(tmp_path),
        tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
        layout._replace(shards=2),
    )

    orc_files = [
        orc.ORCFile(path) for path in sorted(Path(tmp_path, "documents").glob("*.orc"))
    ]
    assert len(orc_files) == 2 and all(
        file.nstripes > 1 and file.row_index_stride == 1_000 for file in orc_files
    )
    assert [
        n for file in orc_files for n in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(0, 40_000, 2))

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = spark.read.orc(f"{tmp_path}/documents").filter(
            f"doc_id = {doc_id}"
        )
        assert len(filtered_df.collect()) == 1 - doc_id % 2
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The odd ID falls within a row group's min/max range, so only the Bloom filter can skip that group.
    assert 1 <= count_scanned_rows(5_000) <= 1_000 and count_scanned_rows(5_001) == 0
    plan = (
        read_tokens(spark, str(tmp_path))
        .filter("doc_id = 5000")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,5000)" in plan


def test_stores_all_edge_case_rows_with_contiguous_offsets(spark, tmp_path, tokenizer):
    write_tokens(
        create_edge_case_documents(spark),
        str(tmp_path),
        tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    stored_rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(n for n, _ in EDGE_CASE_ROWS if n is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *[row.n_tokens for row in stored_rows[:-1]]]
    ).tolist()
    assert sorted(row.ids for row in stored_rows) == sorted(
        [*tokenizer.encode(text or "").ids, 2] for _, text in EDGE_CASE_ROWS
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path), tokenizer_path(BYTE_TOKENIZER_FILE), 2
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            documents(spark, ["new"]),
            str(tmp_path),
            tokenizer_path(BYTE_TOKENIZER_FILE),
            2,
        )
