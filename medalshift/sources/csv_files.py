"""Readers and writers for CSV, the source format of the entries and the NOC region lookup."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    size,
    trim,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from medalshift.functions.columns import parse_strict_integer
from medalshift.sources.inputs import BYTES_PER_BATCH

# Quotes inside a quoted field are escaped by doubling. By default Spark expects a backslash and drops NUL characters.
QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

MULTILINE = {"multiLine": True, "lineSep": "\n"}
LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
MAX_HEADER_VARIANTS = 100
LOCAL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so a single task has to read each file in full.
ROWS_PER_FILE = 200_000

# Matches a time followed by any suffix, which can only be a time zone.
TIMEZONE_SUFFIX_PATTERN = r"\d:[\d:.]++\s*+\S"

# Prefix of a partition directory whose part files make up one logical file.
FILE_FOLDER_PREFIX = "file_name="


class Field(NamedTuple):
    """Mapping from a CSV header name to a DataFrame column name and type."""

    heading: str
    name: str
    data_type: str = "string"


Layout = Sequence[Field]

ENTRY_LAYOUT: Layout = (
    Field("ID", "athlete_id", "bigint"),
    Field("Name", "athlete_name"),
    Field("NOC", "noc"),
    Field("Games", "games"),
    Field("Year", "year", "int"),
    Field("Sport", "sport"),
    Field("Event", "event"),
    Field("Medal", "medal"),
)
REGION_LAYOUT: Layout = (Field("NOC", "noc"), Field("region", "region"))


def header_line(layout: Layout, delimiter: str = ",") -> str:
    """Return the header line for ``layout``."""
    return delimiter.join(field.heading for field in layout)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    layout: Layout,
    delimiter: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read single-line CSV records with a splittable scan, mapping fields to ``layout`` by position.

    Malformed records are kept: missing fields and invalid numbers become null, and extra fields are dropped.
    Only lines that are empty, all spaces or identical to a header are skipped. Lines may end in LF or CRLF.
    With ``header``, the first block of every file is validated up front. A mismatched header raises an error,
    since all fields of that file would be misread; see ``infer_csv``.
    """
    text_df = spark.read.text(path, **LINE_OPTIONS)
    return _cast_fields(
        _parse_records(
            text_df,
            _find_header_variants(text_df, layout, delimiter) if header else [],
            delimiter,
        ),
        layout,
    )


def stream_csv(
    spark: SparkSession,
    path: str,
    layout: Layout,
    delimiter: str = ",",
    header: bool = True,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the CSV files that arrive in ``path``, parsing them like ``read_csv``.

    A stream cannot identify the first line of a file, so it fails on any line that contains all the expected
    header names in different positions.
    """
    text_df = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch).text(
        path, **LINE_OPTIONS
    )
    records_df = _parse_records(
        text_df, [header_line(layout, delimiter)] if header else [], delimiter
    )
    return _cast_fields(
        (
            records_df.filter(_assert_no_mismatched_header(layout))
            if header
            else records_df
        ),
        layout,
    )


def read_any_csv(
    spark: SparkSession,
    path: str | list[str],
    delimiter: str = ",",
    header: bool = True,
    infer_types: bool = True,
    **options: str | bool,
) -> DataFrame:
    """Read all columns of CSV files that share a schema. Without a header, columns are named ``_c0``, ``_c1``, etc.

    Types are inferred from the full data, and timestamps without a time zone stay without one. Disabling
    ``infer_types`` reads every column as a string and saves a scan. ``options`` are passed to Spark's CSV reader.
    """
    reader = spark.read.options(**{**_line_options(delimiter, header), **options})
    schema = reader.csv(path, inferSchema=infer_types).schema
    timestamp_fields = [field for field in schema if field.dataType == TimestampType()]
    if timestamp_fields:
        raw_df = reader.csv(
            path, StructType([StructField(name, StringType()) for name in schema.names])
        )
        raw_columns = [
            raw_df[f"`{field.name.replace('`', '``')}`"] for field in timestamp_fields
        ]
        for field, has_timezone in zip(
            timestamp_fields,
            raw_df.agg(
                *[
                    bool_or(column.rlike(TIMEZONE_SUFFIX_PATTERN))
                    for column in raw_columns
                ]
            ).first(),
        ):
            field.dataType = TimestampType() if has_timezone else TimestampNTZType()
    return reader.csv(path, schema, enforceSchema=False)


def infer_csv(
    spark: SparkSession,
    path: str | list[str],
    layout: Layout,
    delimiter: str = ",",
    **options: str | bool,
) -> DataFrame:
    """Read CSV files of unknown schema, matching columns by header name and inferring types from the full data.

    The files may have more columns than ``layout``, in any order. Lossy inference is overridden: string fields
    stay strings even if every value looks like ``007``, and numeric columns with malformed values are parsed
    value by value. ``options`` are passed to Spark's CSV reader.
    """
    reader = spark.read.options(**{**_line_options(delimiter, header=True), **options})
    numeric_headings = {
        field.heading.lower() for field in layout if field.data_type != "string"
    }
    schema = StructType(
        [
            (
                inferred
                if inferred.name.lower() in numeric_headings
                and isinstance(inferred.dataType, IntegralType)
                else StructField(inferred.name, StringType())
            )
            for inferred in reader.csv(path, inferSchema=True).schema
        ]
    )
    headings_to_parse = numeric_headings & {
        field.name.lower() for field in schema if field.dataType == StringType()
    }
    columns = [
        (
            parse_strict_integer(field.heading, field.data_type).alias(field.name)
            if field.heading.lower() in headings_to_parse
            else col(field.heading).try_cast(field.data_type).alias(field.name)
        )
        for field in layout
    ]
    return reader.csv(path, schema, enforceSchema=False).select(*columns)


class CsvFormat(NamedTuple):
    """Format options for input CSV files. ``infer_layout`` allows extra columns and any column order."""

    delimiter: str = ","
    infer_layout: bool = False

    def read(
        self, spark: SparkSession, path: str | list[str], layout: Layout
    ) -> DataFrame:
        """Read the ``layout`` columns from the files at ``path``."""
        return (infer_csv if self.infer_layout else read_csv)(
            spark, path, layout, self.delimiter
        )


DEFAULT_CSV_FORMAT = CsvFormat()


def write_csv(
    df: DataFrame, path: str, layout: Layout | None = None, delimiter: str = ","
) -> None:
    """Write CSV files with headers to a new directory, preserving whitespace, quotes, line breaks and microseconds.

    Without a ``layout``, all columns are written under their own names. Values with line breaks must be read back
    with the ``MULTILINE`` options. Each file holds at most ``ROWS_PER_FILE`` rows, regardless of partition size.
    """
    if layout:
        df = df.select(*[field.name for field in layout]).toDF(
            *[field.heading for field in layout]
        )
    writer = df.write.options(
        **QUOTING, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer = writer.options(
        timestampNTZFormat=LOCAL_TIME_FORMAT, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, sep=delimiter, header=True, lineSep="\n")


def unpack_lines(lines_df: DataFrame, path: str, layout: Layout) -> None:
    """Restore CSV files under ``path`` from a table of archived lines (``file_name``, ``line``).

    Each file becomes a ``file_name=<name>`` directory of part files that each start with the header. Every task
    writes the lines it read, which avoids a shuffle and spreads a large file across many tasks.
    """
    header = header_line(layout)
    body_df = lines_df.filter(col("line") != header).select(
        "file_name", col("line").alias(header)
    )
    # The lines are already CSV-encoded. With newline as the only special character, the writer has nothing to
    # escape. It still quotes lines that contain a carriage return, which only adds blank lines around them.
    passthrough_options = {
        "sep": "\n",
        "quote": "\n",
        "comment": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    body_df.write.mode("append").partitionBy("file_name").options(
        **passthrough_options
    ).csv(path, header=True)


def _line_options(delimiter: str, header: bool) -> dict[str, str | bool]:
    return {
        **QUOTING,
        "sep": delimiter,
        "header": header,
        "mode": "PERMISSIVE",
        "recursiveFileLookup": True,
    }


def _strip_carriage_return() -> Column:
    return expr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )


def _find_header_variants(
    text_df: DataFrame, layout: Layout, delimiter: str
) -> list[str]:
    """Validate the file headers and return their variants, which may differ in quoting, case or trailing columns."""
    lines_df = text_df.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path", _strip_carriage_return()
    )
    numbered_df = lines_df.filter("trim(line) != ''").withColumn(
        "number", monotonically_increasing_id()
    )
    # Aggregating one row ID per file is much cheaper than aggregating its text, so keep text only for possible headers.
    is_header_candidate = lower("line").contains(layout[-1].heading.lower())
    candidates_df = numbered_df.groupBy(
        "file_path", when(is_header_candidate, col("line")).alias("line")
    ).min("number")
    first_lines_df = candidates_df.groupBy("file_path").agg(
        min_by("line", "min(number)").alias("line")
    )
    variants = (
        first_lines_df.groupBy("line")
        .agg(F.min("file_path"))
        .take(MAX_HEADER_VARIANTS + 1)
    )

    expected_headings = [field.heading.lower() for field in layout]
    for line, file in variants:
        is_valid = [name.strip('"') for name in (line or "").lower().split(delimiter)][
            : len(layout)
        ] == expected_headings
        if not is_valid or len(variants) > MAX_HEADER_VARIANTS:
            raise ValueError(
                f"the header does not conform to {header_line(layout, delimiter)!r} in {file}"
            )
    return [header_line(layout, delimiter), *[line for line, _ in variants]]


def _parse_records(text_df: DataFrame, headers: list[str], delimiter: str) -> DataFrame:
    """Split each non-blank, non-header line into a ``fields`` array, leaving quotes in place."""
    escaped_delimiter = re.escape(delimiter)
    unquoted_pattern = f"[^{escaped_delimiter}]*+" if len(delimiter) == 1 else ".*?"
    field_pattern = lit(f'(?s)((?:"[^"]*+")++|{unquoted_pattern}){escaped_delimiter}')
    lines_df = text_df.select(_strip_carriage_return()).filter(
        (trim("line") != "") & ~col("line").isin(headers)
    )
    # Unlike a projection, a generator blocks predicate pushdown, so a downstream filter does not re-parse the line.
    fields = explode(
        array(regexp_extract_all(concat("line", lit(delimiter)), field_pattern, 1))
    )
    return lines_df.select(fields.alias("fields"))


def _unquote_sql(field: str) -> str:
    return f"""IF(startswith({field}, '"') AND endswith({field}, '"'),
                  replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _assert_no_mismatched_header(layout: Layout) -> Column:
    """Return a predicate that fails the job on a header with misplaced columns and is otherwise true."""
    expected_headings = lit([field.heading.lower() for field in layout])
    values = expr(f"transform(fields, field -> lower({_unquote_sql('field')}))")
    is_mismatched = (size(array_except(expected_headings, values)) == 0) & (
        F.slice(values, 1, len(layout)) != expected_headings
    )
    error = raise_error(f"a header does not conform to {header_line(layout)!r}")
    is_header_candidate = lower(array_join("fields", "")).contains(
        layout[-1].heading.lower()
    )
    return when(is_header_candidate & is_mismatched, error).otherwise(True)


def _cast_fields(records_df: DataFrame, layout: Layout) -> DataFrame:
    select_exprs = [
        f"nullif({_unquote_sql(f'get(fields, {index})')}, '') AS {field.name}"
        for index, field in enumerate(layout)
    ]
    numeric_columns = {
        field.name: parse_strict_integer(field.name, field.data_type)
        for field in layout
        if field.data_type != "string"
    }
    return records_df.selectExpr(*select_exprs).withColumns(numeric_columns)
