"""Built-in jobs that apply each operator to a whole corpus. Every job takes ``(spark, data_dir)``.

Jobs that train a model hold out part of the corpus, selected by a checksum of the document id, so that results can
be evaluated on unseen documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
)

from medalshift.llm.decontamination import find_contamination
from medalshift.llm.jaccard_join import JaccardJoin
from medalshift.llm.language import fit_language_model, identify_languages
from medalshift.llm.licenses import known_digests, known_licenses, scan_licenses
from medalshift.llm.line_quality import fit_line_model, score_quality
from medalshift.llm.markov_model import fit_markov_model, score_texts
from medalshift.llm.merge_dropout import encode_pieces, load_piece_model
from medalshift.llm.tables import (
    BYTE_TOKENIZER_FILE,
    PIECE_MODEL_FILE,
    read_corpus_table,
    tokenizer_path,
)
from medalshift.llm.token_store import read_tokens, with_checksum, write_tokens
from medalshift.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from medalshift.sources.scratch import new_scratch_path

SAMPLE_URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
EOS_TOKEN_ID = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, using a model trained on two thirds of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        expr("n_hit > 0 AS contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on the rule matching its URL or one of its aliases."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_rules_df(spark, SAMPLE_URL_RULES),
    )
    return verdicts.drop("url")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids with 10% BPE-dropout, and report whether the round trip is lossless."""
    model = load_piece_model(tokenizer_path(PIECE_MODEL_FILE))
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a hidden Markov model trained on six sevenths of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_markov_model(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return score_texts(documents, model).select(*columns)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).groups()


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC, then read them back and return each document's offset, length and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path(BYTE_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return with_checksum(read_tokens(spark, store_path)).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document and its lines, using a model trained on two thirds of the document labels."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    scored = score_quality(
        documents, fit_line_model(documents, labels.filter(~held_out))
    )
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "lines"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licence texts and notices that each document matches or quotes."""
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"),
        known_licenses(spark),
        known_digests(spark),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
