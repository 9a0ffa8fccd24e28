"""License detection by canonical digest, using only built-in Spark functions.

Each text is canonicalized to remove differences in case, punctuation, whitespace, copyright lines and equivalent
spellings. Its SHA-256 digest is then hash-joined to the digests of known license texts. Only exact matches count,
so a license with a modified or added clause is never mistaken for the original.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from medalshift.llm.frames import row_key, sanitize_text
from medalshift.llm.license_texts import (
    FULL_TEXT_DIGESTS,
    TERMS_DIGESTS,
    full_license_texts,
    license_names,
    notice_prefixes,
)
from medalshift.operators.relational import lookup
from medalshift.sources.scratch import materialize_as_parquet

# Matches a line starting with a copyright notice, up to any phrase on it that reserves rights or grants a license.
COPYRIGHT_LINE = (
    r"\n[^\p{L}\p{N}\n(©]*+(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+(?:\d{4}|copyright))"
    r"[^\n]*?(?=\n|\z|all rights reserved|(?:available|distributed|licen[cs]ed|published|released) under)"
)
NON_WORD_PATTERN = r"[^\p{L}\p{N}\n]++"

# Maps spelling variants to their canonical form. Entries have no spaces because they apply after spaces are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
CANONICAL_RIGHTS_RESERVED = "allrightsreserved"

# Multi-paragraph spans are prefiltered by hashing a prefix of this length into a fixed number of buckets.
PREFIX_LENGTH = 24
NUM_PREFIX_BUCKETS = 2**16
# Canonical text has no spaces, so a space is a safe delimiter between the paragraphs of a span.
PARAGRAPH_BREAK = " "


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog of ``license_id`` and ``text``. Append your own rows to detect more licenses."""
    names = [
        (license_id, name)
        for license_id, aliases in license_names().items()
        for name in aliases
    ]
    prefixed_df = _create_license_df(spark, names, "text").withColumn(
        "opening", explode(lit(notice_prefixes()))
    )
    notices_df = prefixed_df.select("license_id", concat_ws(" ", "opening", "text"))
    return _create_license_df(spark, full_license_texts(), "text").union(notices_df)


def known_digests(spark: SparkSession) -> DataFrame:
    """Return the ``license_id`` and ``digest`` of long licenses, such as Apache, GNU and Mozilla."""
    return _create_license_df(
        spark, [*FULL_TEXT_DIGESTS.items(), *TERMS_DIGESTS.items()], "digest"
    )


def scan_licenses(
    documents: DataFrame,
    catalog: DataFrame,
    digests: DataFrame | None = None,
    max_paragraphs: int = 8,
) -> DataFrame:
    """Find the licenses in ``catalog`` (``license_id``, ``text``) that each document matches or contains.

    Looks up the full text, and also each paragraph and line to detect embedded notices. Spans of up to
    ``max_paragraphs`` paragraphs that share a prefix with a catalog text are looked up too, to detect licenses in
    source file headers. Returns ``doc_id``, the ``digest`` of the full text, the ``text_license`` matching the full
    text (ties are broken alphabetically), and a sorted array of all ``licenses`` found.

    ``digests`` (``license_id``, ``digest``) adds licenses known only by the digest from an earlier scan. Rows with
    a null or a non-hexadecimal digest are ignored.

    A text that is null, empty or has no letters or digits gets the digest of the empty string and no license. Texts
    are never truncated. Rows are deduplicated on ``doc_id``, which may be null, and text. Extra columns are ignored,
    as are catalog rows with a null ID or empty canonical text. Empty input returns no rows.
    """
    if max_paragraphs < 1:
        raise ValueError("a quotation has at least one paragraph")
    canonical_df = catalog.select(
        "license_id",
        _normalize_passage(_canonicalize_lines(sanitize_text())).alias("passage"),
    )
    canonical_df = canonical_df.filter(
        col("license_id").isNotNull() & (col("passage") != "")
    )
    lookup_df = canonical_df.select(
        "license_id", _hash_passage(col("passage")).alias("digest")
    )
    if digests is not None:
        lookup_df = lookup_df.union(
            digests.select("license_id", unhex("digest").alias("digest")).dropna()
        )
    lookup_df = materialize_as_parquet(lookup_df.distinct())
    prefix_buckets = (
        canonical_df.select(_prefix_bucket(col("passage")))
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )

    lines_df = documents.select(
        "doc_id",
        row_key().alias("row_key"),
        _canonicalize_lines(sanitize_text()).alias("lines"),
    )
    passages_df = _candidate_units(lines_df, prefix_buckets, max_paragraphs).withColumn(
        "passage", _normalize_passage(col("unit"))
    )
    # Unlike a projection, a generator guarantees that each digest is computed only once.
    hashed_df = passages_df.withColumn(
        "digest", explode(array(_hash_passage(col("passage"))))
    )
    is_full_text = col("place") == 0
    matches_df = lookup(hashed_df, lookup_df, ["digest"]).filter(
        is_full_text | col("license_id").isNotNull()
    )
    summary_df = matches_df.groupBy("doc_id", "row_key").agg(
        lower(F.hex(F.min(when(is_full_text, col("digest"))))).alias("digest"),
        F.min(when(is_full_text, col("license_id"))).alias("text_license"),
        sort_array(collect_set("license_id")).alias("licenses"),
    )
    return summary_df.drop("row_key")


def _create_license_df(
    spark: SparkSession, rows: list[tuple[str, str]], value_column: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), ["license_id", value_column])
    )


def _canonicalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines, and keep only letters, digits and newlines."""
    without_copyright = regexp_replace(
        concat(lit("\n"), lower(text)), COPYRIGHT_LINE, "\n"
    )
    without_spaces = replace(replace(without_copyright, lit("&"), lit("and")), lit(" "))
    return regexp_replace(without_spaces, NON_WORD_PATTERN, "")


def _candidate_units(
    texts: DataFrame, prefix_buckets: list[int], max_paragraphs: int
) -> DataFrame:
    """Explode the canonical ``lines`` into one row per candidate ``unit``. The full text has ``place`` 0."""
    paragraphs = col("paragraphs")
    unit = col("unit")

    def has_license_prefix(index: Column) -> Column:
        # Take extra characters, since newlines and "all rights reserved" are removed and spellings may get shorter.
        prefix = substring(element_at(paragraphs, index), 1, 4 * PREFIX_LENGTH)
        return _prefix_bucket(_normalize_passage(prefix)).isin(prefix_buckets)

    def build_span(start: Column) -> Column:
        return array_join(F.slice(paragraphs, start, max_paragraphs), PARAGRAPH_BREAK)

    spans = transform(
        F.filter(sequence(lit(1), size(paragraphs)), has_license_prefix), build_span
    )
    units = array_distinct(
        concat(array("lines"), paragraphs, split("lines", "\n"), spans)
    )
    # Treat a standalone "all rights reserved" line as a paragraph break, like the copyright line before it.
    cleaned_lines = replace(
        "lines", lit(f"\n{CANONICAL_RIGHTS_RESERVED}\n"), lit("\n\n")
    )
    paragraphs_df = texts.withColumn("paragraphs", split(cleaned_lines, "\n\n+"))
    exploded_df = paragraphs_df.select(
        "doc_id", "row_key", posexplode(units).alias("place", "unit")
    )

    truncated_spans = [
        substring_index(unit, PARAGRAPH_BREAK, i + 1) for i in range(max_paragraphs)
    ]
    span_candidates = array(
        *[replace(span, lit(PARAGRAPH_BREAK)) for span in truncated_spans]
    )
    candidates = when(unit.contains(PARAGRAPH_BREAK), span_candidates).otherwise(
        array(unit)
    )
    return exploded_df.withColumn("unit", explode(candidates))


def _prefix_bucket(passage: Column) -> Column:
    prefix = substring(
        replace(passage, lit(CANONICAL_RIGHTS_RESERVED)), 1, PREFIX_LENGTH
    )
    return pmod(xxhash64(prefix), lit(NUM_PREFIX_BUCKETS))


def _normalize_passage(lines: Column) -> Column:
    """Concatenate canonical lines and normalize spelling variants."""
    passage = replace(lines, lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        passage = replace(passage, lit(variant), lit(canonical))
    return passage


def _hash_passage(passage: Column) -> Column:
    """Hash a passage, ignoring "all rights reserved" as part of the copyright line unless it is the only content."""
    stripped = replace(passage, lit(CANONICAL_RIGHTS_RESERVED))
    return unhex(
        sha2(
            when(passage == CANONICAL_RIGHTS_RESERVED, passage).otherwise(stripped), 256
        )
    )
