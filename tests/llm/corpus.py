"""Test documents for the text operators. All texts, words and languages are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tests.support import create_df

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne", "sho", "ya"],
    "pl": ["plo", "st", "ble", "gru", "wig", "ch", "ü"],
    "zh": ["жи", "ба", "ку", "ло", "ще", "да"],
}
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score",
    "ids",
    "row",
    "row_key",
    "size",
    "count",
    "digest",
    "lines",
    "document",
    "spans",
    "a.b c",
)


def prose(random: Random, words: int, language: str = "ka") -> str:
    """Generate random text with one sentence of up to 12 words per line."""
    tokens = [
        "".join(random.choices(SYLLABLES[language], k=random.randint(2, 5)))
        for _ in range(words)
    ]
    return "\n".join(
        f"{' '.join(tokens[start : start + 12]).capitalize()}."
        for start in range(0, words, 12)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


ORDINARY = prose(Random(1), 60)
OTHER = prose(Random(2), 60)
VERY_LONG = prose(Random(3), 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "12 34 ?!"),
    (5, ORDINARY),
    (5, ORDINARY),
    (5, OTHER),
    (None, prose(Random(4), 60)),
    (None, None),
    (-(2**63), VERY_LONG),
    (2**63 - 1, "Kari\0 \N{GRINNING FACE} " + "tomu" * 5_000),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with a mostly null ``lang`` column and ``CONFLICTING_COLUMNS``."""
    extra_columns = {
        name: lit(None if i % 2 else "extra").cast("string")
        for i, name in enumerate(CONFLICTING_COLUMNS)
    }
    df = create_df(spark, "doc_id long, text string", EDGE_CASE_ROWS)
    return df.withColumns({"lang": when(col("doc_id") == 5, "ka"), **extra_columns})
