"""Tests for reading and writing CSV. All names and malformed lines are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from medalshift.queries import loading
from medalshift.session import configured
from medalshift.sources.csv_files import (
    ENTRY_LAYOUT,
    MULTILINE,
    REGION_LAYOUT,
    infer_csv,
    read_any_csv,
    read_csv,
    stream_csv,
    unpack_lines,
    write_csv,
)
from medalshift.sources.inputs import ENTRY_TYPES
from tests.datasets import MALFORMED_LINES, ENTRY_HEADER
from tests.support import (
    assert_rows,
    create_entries_df,
    make_entry,
    create_df,
    generate_entries_df,
    rows,
)


def write_csv_lines(tmp_path, *lines: str, ending: str = "\n") -> str:
    path = tmp_path / "input.csv"
    path.write_bytes(ending.join(lines).encode())
    return str(path)


def test_malformed_rows_are_padded_truncated_or_nulled_but_not_dropped(spark, tmp_path):
    lines = [
        ENTRY_HEADER,
        '1,"Ann ""Fast"", Jr",NOR,1988 Winter,1988,Skating,"Relay, 5,000 m",NA',
        "2,Short",
        "",
        "  ",
        ENTRY_HEADER,
        'NA,"", nor ,1988 Winter,19??,Skating,Sprint,Gold,surplus',
    ]
    expected = [
        (
            1,
            'Ann "Fast", Jr',
            "NOR",
            "1988 Winter",
            1988,
            "Skating",
            "Relay, 5,000 m",
            "NA",
        ),
        (2, "Short", None, None, None, None, None, None),
        (None, None, " nor ", "1988 Winter", None, "Skating", "Sprint", "Gold"),
    ]
    assert_rows(
        read_csv(spark, write_csv_lines(tmp_path, *lines), ENTRY_LAYOUT), expected
    )


def test_supports_custom_delimiter_no_header_and_crlf(spark, tmp_path):
    path = write_csv_lines(tmp_path, "007;Bond, the", "NOC;region", ending="\r\n")
    regions_df = read_csv(spark, path, REGION_LAYOUT, delimiter=";", header=False)
    assert_rows(regions_df, [("007", "Bond, the"), ("NOC", "region")])


def run_csv_stream(spark, tmp_path):
    writer = stream_csv(spark, f"{tmp_path}/*.csv", REGION_LAYOUT).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{tmp_path}/out")


def test_batch_and_stream_skip_only_blank_lines_and_exact_headers(spark, tmp_path):
    path = write_csv_lines(
        tmp_path,
        "NOC,region",
        "\t",
        '"NOC","region"',
        "NOC,region,notes",
        'A,"B\rC"',
        " ",
        "NOC,region",
    )
    expected = [("\t", None), ("NOC", "region"), ("NOC", "region"), ("A", "B\rC")]
    assert_rows(read_csv(spark, path, REGION_LAYOUT), expected)
    assert_rows(run_csv_stream(spark, tmp_path), expected)


def test_header_validation_ignores_quotes_and_case(spark, tmp_path):
    path = write_csv_lines(
        tmp_path,
        '\N{BYTE ORDER MARK}"noc","Region","notes"',
        "NOR,Norway,",
        ending="\r\n",
    )
    assert_rows(read_csv(spark, path, REGION_LAYOUT), [("NOR", "Norway")])


@pytest.mark.parametrize("first_line", ["region,NOC", "code,country"])
def test_rejects_mismatched_header(spark, tmp_path, first_line):
    with pytest.raises(ValueError, match="header does not conform"):
        read_csv(
            spark,
            write_csv_lines(tmp_path, first_line, "NOC,region", "Norway,NOR"),
            REGION_LAYOUT,
        )


def test_stream_fails_on_reordered_columns(spark, tmp_path):
    write_csv_lines(tmp_path, "region,NOC", "Norway,NOR")
    with pytest.raises(StreamingQueryException, match="header does not conform"):
        run_csv_stream(spark, tmp_path)


def test_read_any_csv_returns_inferred_types_or_strings(spark, tmp_path):
    lines = [
        "big;local.time;zoned;note",
        "5000000000;2024-03-10T02:30:00.000001;2024-03-10T02:30:00Z;NA",
        "7;;;007",
    ]
    path = write_csv_lines(tmp_path, *lines)
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        inferred_df = read_any_csv(spark, path, delimiter=";")
        assert [dtype for _, dtype in inferred_df.dtypes] == [
            "bigint",
            "timestamp_ntz",
            "timestamp",
            "string",
        ]
        assert_rows(
            inferred_df.drop("zoned"),
            [
                (5_000_000_000, datetime(2024, 3, 10, 2, 30, 0, 1), "NA"),
                (7, None, "007"),
            ],
        )
    strings_df = read_any_csv(
        spark, path, delimiter=";", header=False, infer_types=False
    )
    assert_rows(
        strings_df,
        [tuple(field or None for field in line.split(";")) for line in lines],
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (loading.load_entries_csv, "delivered_entries"),
        (loading.csv_strings, "delivered_regions"),
        (loading.csv_inferred, "exported_entries"),
        (loading.csv_all_columns, "exported_updates"),
    ],
)
def test_load_query_registers_temp_view(spark, awkward_dir, query, name):
    spark.catalog.dropTempView(name)
    loaded_rows = rows(query(spark, awkward_dir))
    assert_rows(spark.sql(f"SELECT * FROM {name}"), loaded_rows)


def test_infer_csv_selects_columns_by_header_name(spark, tmp_path):
    lines = [
        '"Medal","ID","Name","Age","noc","Games","Year","City","Sport","Event"',
        'NA,5000000000,"Ann",NA,"NOR","1988 Winter",1988,"Town","Skating","Sprint"',
        '"Gold",2,"Bo",24,"NOR","1988 Winter",19??,"Town","Skating","Sprint"',
    ]
    entries_df = infer_csv(spark, write_csv_lines(tmp_path, *lines), ENTRY_LAYOUT)
    assert entries_df.dtypes == list(ENTRY_TYPES.items())
    assert_rows(
        entries_df.select("athlete_id", "year", "medal"),
        [(5_000_000_000, 1988, "NA"), (2, None, "Gold")],
    )


def test_infer_csv_preserves_strings_that_look_like_numbers_or_dates(spark, tmp_path):
    input_rows = [
        make_entry(
            1, "007", event="2024-02-01", medal="true", athlete_name="1.50", sport="1e3"
        ),
        (None,) * 8,
    ]
    write_csv(create_entries_df(spark, input_rows), str(tmp_path / "out"), ENTRY_LAYOUT)
    assert_rows(infer_csv(spark, str(tmp_path / "out"), ENTRY_LAYOUT), input_rows)


def test_unpack_lines_writes_header_and_verbatim_lines_to_part_files(spark, tmp_path):
    archive_df = create_df(
        spark,
        "file_name string, line string",
        [("a.csv", line) for line in MALFORMED_LINES],
    )
    unpack_lines(archive_df, str(tmp_path / "out"), ENTRY_LAYOUT)
    parts = [
        path.read_bytes().decode().split("\n")[:-1]
        for path in tmp_path.glob("out/file_name=a.csv/*.csv")
    ]
    assert {lines[0] for lines in parts} == {ENTRY_HEADER}
    line_counts = Counter(line for lines in parts for line in lines[1:] if line)
    assert line_counts == Counter(
        line for line in MALFORMED_LINES if line not in ("", ENTRY_HEADER)
    )


def test_single_partition_export_can_be_read_in_parallel(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    num_rows = 450_000
    write_csv(
        generate_entries_df(spark, num_rows).coalesce(1), output_dir, ENTRY_LAYOUT
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        partition_ids_df = infer_csv(
            spark, output_dir, ENTRY_LAYOUT, **MULTILINE
        ).selectExpr("spark_partition_id() AS task")
        rows_per_partition = [
            count for _, count in rows(partition_ids_df.groupBy("task").count())
        ]
    assert sum(rows_per_partition) == num_rows
    assert max(rows_per_partition) < num_rows / 2
