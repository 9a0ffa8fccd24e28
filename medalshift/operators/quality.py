"""Data quality checks for records that the pipeline would silently drop, double-count or misparse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from medalshift.config import DEFAULTS, MedalLabels
from medalshift.functions.aggregates import has_multiple_values
from medalshift.functions.columns import (
    has_valid_edition,
    has_medal,
    parse_strict_integer,
)
from medalshift.operators.corrections import UPDATE_KEY
from medalshift.operators.relational import materialize_in_small_partitions, lookup
from medalshift.sources.csv_files import ENTRY_LAYOUT, header_line
from medalshift.sources.inputs import ENTRY_COLUMNS, ENTRY_TYPES
from medalshift.sources.scratch import materialize_as_parquet

NO_MEDAL = "NA"

# Matches a single quoted or unquoted CSV field.
CSV_FIELD_PATTERN = r'(?>(?:"[^"]*+")++|[^,]*+)'

# Fast path: eight fields whose integers are too short to overflow. Nearly every line matches and skips parsing.
WELL_FORMED_ROW_PATTERN = rf"\A[0-9]{{0,18}}(?:,{CSV_FIELD_PATTERN}){{3}},[0-9]{{0,9}}(?:,{CSV_FIELD_PATTERN}){{3}}\z"


def damaged_lines(lines: DataFrame) -> DataFrame:
    """Return raw entry lines that a permissive read pads, truncates or nulls, with the first error as ``reason``."""
    line = col("line")
    candidates = lines.filter(
        ~line.rlike(WELL_FORMED_ROW_PATTERN)
        & (trim(line) != "")
        & (line != header_line(ENTRY_LAYOUT))
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),"))

    def is_invalid_integer(name: str) -> Column:
        text = regexp_replace(fields[ENTRY_COLUMNS.index(name)], r'\A"([^"]*)"\z', "$1")
        return (text != "") & parse_strict_integer(text, ENTRY_TYPES[name]).isNull()

    reason = (
        when(F.size(fields) < len(ENTRY_COLUMNS), "too_few_fields")
        .when(F.size(fields) > len(ENTRY_COLUMNS), "too_many_fields")
        .when(is_invalid_integer("athlete_id"), "bad_id")
        .when(is_invalid_integer("year"), "bad_year")
    )
    return candidates.withColumn("reason", reason).filter("reason IS NOT NULL")


def profile_columns(df: DataFrame) -> DataFrame:
    """Eagerly compute each column's row count, null count, exact distinct count and max length in one scan."""
    column_names = df.columns
    unpivoted = df.select(*[col(name).cast("string") for name in column_names]).unpivot(
        [], column_names, "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("copies")
    )
    # Add a zero-count row per column so that empty input still produces a profile.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(column_names)), lit(None).cast("string"), lit(0)
    )
    return materialize_in_small_partitions(
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(IF(value IS NULL, copies, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
        )
    )


def with_rejection_reason(
    entries: DataFrame,
    regions: DataFrame,
    medal_labels: MedalLabels = DEFAULTS.medal_labels,
) -> DataFrame:
    """Add a ``reason`` column with each entry's first validation failure, or null if the entry is valid."""
    known_nocs = regions.select("noc").distinct().withColumn("is_listed", lit(True))
    null_check = " OR ".join(
        f"{name} IS NULL"
        for name in ("athlete_id", "noc", "games", "year", "sport", "event")
    )
    reason = (
        when(expr(null_check), "missing_value")
        .when(~has_valid_edition(), "bad_games")
        .when(expr("year <> try_cast(left(games, 4) AS int)"), "year_mismatch")
        .when(~col("medal").isin(*medal_labels, NO_MEDAL), "odd_medal")
        .when(col("is_listed").isNull(), "unknown_noc")
    )
    return lookup(entries, known_nocs, ["noc"]).select(
        *ENTRY_COLUMNS, reason.alias("reason")
    )


def find_duplicate_entries(
    entries: DataFrame, medal_labels: MedalLabels = DEFAULTS.medal_labels
) -> DataFrame:
    """Find athletes with multiple entries in the same event and edition, and count the resulting surplus medals.

    ``copies`` is the row count and ``versions`` the distinct row count, so one version means exact duplicates. The
    first pass shuffles only key hashes. Full rows are then compared only where a hash occurs more than once.
    """
    hashed = entries.dropna(subset=UPDATE_KEY).withColumn(
        "key_hash", xxhash64(*UPDATE_KEY)
    )
    duplicate_hashes = materialize_as_parquet(
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    candidates = lookup(hashed, duplicate_hashes, ["key_hash"], "left_semi")
    versions = candidates.groupBy(*ENTRY_COLUMNS).agg(count("*").alias("copies"))
    medal_count = F.sum(when(has_medal(medal_labels), col("copies")))
    key_counts = versions.groupBy(*UPDATE_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        zeroifnull(medal_count - 1).alias("surplus_medals"),
    )
    return key_counts.filter("copies > 1")


def audit_region_lookup(
    entries: DataFrame,
    regions: DataFrame,
    medal_labels: MedalLabels = DEFAULTS.medal_labels,
) -> DataFrame:
    """Report whether each NOC code in use maps to exactly one region, along with its entry and medal counts."""
    entry_counts = entries.groupBy("noc").agg(
        count("*").alias("entry_rows"),
        count_if(has_medal(medal_labels)).alias("medals"),
    )
    lookup_counts = regions.groupBy("noc").agg(
        count("*").alias("listings"), count("region").alias("named")
    )
    status = """CASE WHEN listings IS NULL THEN 'unlisted'
                     WHEN listings > 1 THEN 'repeated'
                     WHEN named = 0 THEN 'no_region'
                     ELSE 'ok' END"""
    return entry_counts.join(lookup_counts, "noc", "left").selectExpr(
        "noc",
        "ifnull(listings, 0) AS lookup_rows",
        f"{status} AS status",
        "entry_rows",
        "medals",
    )


def audit_team_sizes(
    fact: DataFrame,
    team_sizes: DataFrame,
    default_size: int = DEFAULTS.default_team_size,
) -> DataFrame:
    """Reconcile the team size lookup with detected team events, meaning those with multiple golds in a year."""
    gold_counts = fact.groupBy("sport", "event", "year").agg(
        F.sum("gold").alias("golds")
    )
    observed_events = gold_counts.groupBy("event").agg(
        expr("max(golds) > 1 AS is_detected")
    )
    size = col("team_size").cast("int")
    lookup_events = team_sizes.groupBy("event").agg(
        count_distinct(size).alias("sizes"),
        has_multiple_values(coalesce(size, lit(default_size))).alias("is_conflicting"),
    )
    status = """CASE WHEN sizes IS NULL THEN 'unlisted'
                     WHEN is_detected IS NULL THEN 'not_held'
                     WHEN is_conflicting THEN 'conflict'
                     WHEN NOT is_detected THEN 'not_detected'
                     ELSE 'ok' END"""
    return (
        lookup_events.join(observed_events, "event", "full")
        .filter("event IS NOT NULL AND (sizes IS NOT NULL OR is_detected)")
        .selectExpr("event", "ifnull(sizes, 0) AS listed_sizes", f"{status} AS status")
    )
