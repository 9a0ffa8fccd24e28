"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes the full output of
the previous stage. All stages but the last only filter rows and preserve the schema of ``docs``. Empty input produces
empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from medalshift.llm.decontamination import drop_contaminated
from medalshift.llm.jaccard_join import drop_near_duplicates
from medalshift.llm.language import drop_unidentified, fit_language_model
from medalshift.llm.line_quality import drop_low_quality, fit_line_model
from medalshift.llm.merge_dropout import encode_pieces, load_piece_model
from medalshift.llm.tables import PIECE_MODEL_FILE, read_corpus_table, tokenizer_path
from medalshift.sources.scratch import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is not recognized by a model trained on the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` or id are still classified
    by their text, and duplicate rows are preserved.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with mostly low-quality lines, using a model trained on the ``labels`` table.

    Null, empty and blank texts are dropped. Rows without a label or id are still classified by their text, and
    duplicate rows are preserved.
    """
    return drop_low_quality(
        docs, fit_line_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Null ids sort last, and duplicate rows are reduced to one. Texts with no words are not clustered and are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or an entire shorter item.

    Null and empty texts are kept. Rows with a null or duplicate id are checked independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` with merge dropout, and flag whether they decode losslessly.

    Null and empty texts produce no tokens, and duplicate rows get identical ids. Only ``doc_id`` is carried over from
    the input.
    """
    encoded = encode_pieces(docs, load_piece_model(tokenizer_path(PIECE_MODEL_FILE)))
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
