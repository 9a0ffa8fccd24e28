"""Tests for license detection. All copyright holders and works here are fictional."""

from __future__ import annotations

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from medalshift.llm.license_texts import (
    APACHE_HEADER,
    BSD_CLAUSES,
    BSD_DISCLAIMER,
    BSD_GRANT,
    MIT,
)
from medalshift.llm.licenses import known_digests, known_licenses, scan_licenses
from medalshift.llm.queries import document_licenses
from medalshift.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ORDINARY,
    OTHER,
    VERY_LONG,
    documents,
    create_edge_case_documents,
)
from tests.support import assert_rows, create_df, rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Location of the standard license texts on Debian-based systems, and the file names of the most common ones.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "GPL-3.0-only": "GPL-3",
    "LGPL-3.0-only": "LGPL-3",
    "MPL-2.0": "MPL-2.0",
}


def run_license_scan(spark, texts):
    result_df = scan_licenses(
        documents(spark, texts), known_licenses(spark), known_digests(spark)
    )
    return result_df.orderBy("doc_id").collect()


def test_detects_license_across_formatting_and_spelling_variants(spark):
    variants = [
        MIT,
        f"Copyright (c) 2019-2024 Ann Example <ann@example.org>\n\n{MIT}".replace(
            "\n", "\r\n"
        ),
        textwrap.indent(
            f"© Example Ltd.\nAll rights reserved.\n{textwrap.fill(MIT.upper(), 31)}",
            " * ",
        ),
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”"),
    ]
    results = run_license_scan(
        spark, [*variants, f"The MIT License (MIT)\n\nCopyright 2020 Bo\n\n{MIT}"]
    )
    assert {row.text_license for row in results} == {"MIT"}
    assert len({row.digest for row in results[:-1]}) == 1


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(),
    reason="this system has no copies of the published licences",
)
def test_long_license_matches_by_digest_unless_wording_changes(spark):
    expected = {}
    for license_id, file_name in SYSTEM_LICENSE_FILES.items():
        text = (SYSTEM_LICENSE_DIR / file_name).read_text("utf-8")
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(
            f"Copyright 2024 Example Ltd.\n{text.upper()}", "# "
        )
        expected |= dict.fromkeys([text, without_appendix, commented], license_id)
        expected[text.replace(" not ", " ", 1)] = None
    assert [row.text_license for row in run_license_scan(spark, expected)] == list(
        expected.values()
    )


def test_custom_digest_identifies_license_without_reference_text(spark):
    (reference_row,) = run_license_scan(spark, ["Use it, whilst you may."])
    custom_digests = [
        ("LicenseRef-Own", reference_row.digest),
        (None, reference_row.digest),
        ("null", None),
        ("garbled", "xyz"),
    ]
    digests_df = spark.createDataFrame(
        custom_digests, "license_id string, digest string"
    )
    result_df = scan_licenses(
        documents(spark, ["USE IT WHILE YOU MAY", ORDINARY, None]),
        known_licenses(spark),
        digests_df,
    )
    assert_rows(
        result_df.select("doc_id", "licenses"),
        [(0, ["LicenseRef-Own"]), (1, []), (2, [])],
    )


def test_modified_clause_matches_different_license_or_none(spark):
    disclaimer = BSD_DISCLAIMER.replace("HOLDER OR", "OWNER OR")
    bsd = ["\n".join([BSD_GRANT, *BSD_CLAUSES[:count], disclaimer]) for count in (2, 3)]
    altered = [
        f"{MIT} No use on Sundays.",
        MIT.replace("free of charge", "for a fee"),
        MIT[:-20],
    ]
    assert [row.licenses for row in run_license_scan(spark, bsd + altered)] == [
        ["BSD-2-Clause"],
        ["BSD-3-Clause"],
        [],
        [],
        [],
    ]


def test_notice_matches_only_as_full_line_or_paragraph(spark):
    expected = {
        f"{ORDINARY}\nReleased under the MIT licence\n{OTHER}\nLicensed under CC BY-SA 4.0.": [
            "CC-BY-SA-4.0",
            "MIT",
        ],
        f"{textwrap.indent(APACHE_HEADER, '# ')}\n#\n{ORDINARY}": ["Apache-2.0"],
        f"// SPDX-License-Identifier: GPL-2.0-or-later\n{ORDINARY}": [
            "GPL-2.0-or-later"
        ],
        f"{ORDINARY}\nCopyright 2021 Example Ltd. All rights reserved.": [
            ALL_RIGHTS_RESERVED
        ],
        f"{ORDINARY}\nThis is not released under the MIT License.": [],
    }
    actual = [
        (row.text_license, row.licenses) for row in run_license_scan(spark, expected)
    ]
    assert actual == [(None, license_ids) for license_ids in expected.values()]


def test_detects_multi_paragraph_license_in_source_file_header(spark):
    def make_source_file(*paragraphs):
        header = textwrap.indent("\n\n".join(paragraphs), " * ", lambda _: True)
        return f"/* a.c\n * Copyright 2024 Example Ltd. All rights reserved.\n{header}\n */\n{ORDINARY}\n\n{OTHER}"

    clauses = [f"{number}. {clause}" for number, clause in enumerate(BSD_CLAUSES, 1)]
    grant, condition, disclaimer = re.split(r"(?=The\s+above|THE\s+SOFTWARE\s+IS)", MIT)
    expected = {
        make_source_file(grant, condition, disclaimer): ["MIT"],
        make_source_file(*re.split(r"(https?:\S+)", APACHE_HEADER)): ["Apache-2.0"],
        make_source_file(BSD_GRANT, *clauses, BSD_DISCLAIMER): ["BSD-3-Clause"],
        make_source_file(
            BSD_GRANT, *clauses[:2], BSD_DISCLAIMER, grant, condition, disclaimer
        ): ["BSD-2-Clause", "MIT"],
        make_source_file(grant, condition, "No use on Sundays.", disclaimer): [],
        make_source_file(grant, disclaimer): [],
    }
    actual = [
        (row.text_license, row.licenses) for row in run_license_scan(spark, expected)
    ]
    assert actual == [
        (None, sorted([*license_ids, ALL_RIGHTS_RESERVED]))
        for license_ids in expected.values()
    ]


def test_built_in_licenses_have_unique_digests(spark):
    catalog_df = known_licenses(spark)
    result_df = scan_licenses(
        catalog_df.selectExpr("license_id AS doc_id", "text"), catalog_df
    )
    assert result_df.filter("text_license IS DISTINCT FROM doc_id").collect() == []


def test_scans_edge_case_rows_with_custom_catalog(spark):
    catalog = [
        ("B", OTHER),
        ("A", OTHER),
        ("A", OTHER),
        ("Last", VERY_LONG.split("\n")[-1]),
    ]
    catalog += [(None, ORDINARY), ("Void", None)]
    result = scan_licenses(
        create_edge_case_documents(spark),
        create_df(spark, "license_id string, text string", catalog),
    ).toArrow()
    matches = {OTHER: ("A", ["A", "B"]), VERY_LONG: (None, ["Last"])}
    assert_rows(
        result.drop_columns("digest"),
        [(n, *matches.get(text, (None, []))) for n, text in set(EDGE_CASE_ROWS)],
    )
    assert result["digest"].to_pylist().count(hashlib.sha256().hexdigest()) == 4


def test_handles_empty_documents_or_catalog(spark):
    assert run_license_scan(spark, []) == []
    assert (
        scan_licenses(documents(spark, [MIT]), known_licenses(spark).limit(0))
        .first()
        .licenses
        == []
    )


def test_document_licenses_detects_notices_without_python_udfs(spark, medium_dir):
    result_df = document_licenses(spark, medium_dir)
    licenses_by_doc = {row.doc_id: row.licenses for row in result_df.collect()}
    keywords = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public License",
    }
    keywords |= {ALL_RIGHTS_RESERVED: "All rights reserved", "MIT": "MIT License"}
    texts = rows(
        read_corpus_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    mentioned = {
        (doc_id, name)
        for doc_id, text in texts
        for name, keyword in keywords.items()
        if keyword in text
    }
    detected = {
        (doc_id, name) for doc_id, names in licenses_by_doc.items() for name in names
    }
    assert (
        len(licenses_by_doc) == len(texts)
        and detected <= mentioned
        and len(detected) > 0.9 * len(mentioned)
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
