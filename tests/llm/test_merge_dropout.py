"""Tests for SentencePiece encoding with merge dropout (BPE-dropout): library parity and round trips."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from medalshift.llm import merge_dropout
from medalshift.llm.merge_dropout import (
    SPACE_MARK,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from medalshift.llm.queries import sampled_pieces
from medalshift.llm.tables import PIECE_MODEL_FILE, read_corpus_table, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    create_edge_case_documents,
    prose,
)
from tests.support import create_df, rows

TEXTS = [
    *[prose(Random(0), 200, language) for language in SYLLABLES],
    "",
    " ",
    "  The  internationalisation\tof 1,024 naïve ﬁgures\r\n",
    "漢字かな \N{GRINNING FACE} \N{EGYPTIAN HIEROGLYPH A001} \0 <s> <0x41>",
    f"{' ' * 150}{'=' * 200} {'understanding' * 30}",
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))


def collect_token_ids(encoded_df):
    return [ids for _, ids in sorted(rows(encoded_df.select("doc_id", "ids")))]


def test_ids_match_sentencepiece_without_dropout(spark, small_dir, model, library):
    texts = (
        TEXTS
        + read_corpus_table(spark, small_dir, "documents").toArrow()["text"].to_pylist()
    )
    assert collect_token_ids(
        encode_pieces(documents(spark, texts), model, dropout=0)
    ) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1.0])
def test_round_trip_is_lossless_with_dropout(spark, model, library, dropout):
    texts = [*TEXTS, f"{SPACE_MARK}a {SPACE_MARK} b"]
    results = decode_pieces(
        encode_pieces(documents(spark, texts), model, dropout), model
    ).collect()
    assert (
        [row.decoded for row in results]
        == [library.decode(row.ids) for row in results]
        == texts
    )
    assert all(row.lossless for row in results)


def test_merge_skip_rate_matches_dropout(spark, model):
    # Each " a" has one candidate merge and encodes to two pieces if that merge is skipped.
    [ids] = collect_token_ids(
        encode_pieces(documents(spark, [" ".join("a" * 20_000)]), model, dropout=0.25)
    )
    assert len(ids) / 20_000 == pytest.approx(1.25, abs=0.015)


def test_sampling_depends_on_seed_and_row_but_not_partitioning(spark, model):
    duplicates_df = documents(spark, TEXTS[:1] * 4)
    baseline_ids = collect_token_ids(encode_pieces(duplicates_df, model, seed=1))
    assert (
        collect_token_ids(encode_pieces(duplicates_df.repartition(3), model, seed=1))
        == baseline_ids
    )
    assert (
        len(
            {
                tuple(ids)
                for ids in baseline_ids
                + collect_token_ids(encode_pieces(duplicates_df, model, seed=2))
            }
        )
        == 8
    )


def test_vectorized_merge_matches_heap_merge(model, monkeypatch):
    def encode():
        return merge_dropout.encode_chunk(
            pa.array(TEXTS), np.arange(len(TEXTS), dtype=np.uint64), model, 0.3
        )[0]

    vectorized_ids = encode()
    monkeypatch.setattr(merge_dropout, "WIDTHS", (1,))
    assert encode().tolist() == vectorized_ids.tolist()


def test_edge_case_rows_round_trip(spark, model):
    decoded_df = decode_pieces(
        encode_pieces(create_edge_case_documents(spark), model), model
    )
    assert rows(decoded_df.select("doc_id", "decoded", "lossless")) == [
        (doc_id, text or "", True) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_decode_handles_missing_special_and_invalid_ids(spark, model, library):
    invalid_byte_id = library.piece_to_id("<0xFF>")
    word_ids = library.encode("word")
    id_lists = [
        None,
        [],
        [library.bos_id(), *word_ids, library.eos_id()],
        [None, -1, 10**6],
        [invalid_byte_id],
    ]
    decoded_df = decode_pieces(
        create_df(spark, "ids array<int>", [(ids,) for ids in id_lists]), model
    )
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "word",
        replacement_char * 3,
        replacement_char,
    ]


def test_sampled_pieces_is_lossless(spark, small_dir, library):
    texts = dict(
        rows(read_corpus_table(spark, small_dir, "documents").select("doc_id", "text"))
    )
    assert {
        row.doc_id: library.decode(row.ids)
        for row in sampled_pieces(spark, small_dir).collect()
    } == texts
