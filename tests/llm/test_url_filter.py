"""Tests for URL rule matching and propagation to aliases. All URLs and pages are synthetic."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from medalshift.llm.queries import SAMPLE_URL_RULES, url_verdicts
from medalshift.llm.url_filter import apply_url_rules, resolve_url, create_rules_df
from tests.support import assert_rows, create_df, rows


def pages(spark, *page_rows):
    return create_df(
        spark,
        "page_id long, url string, html string",
        [(page_id, *page) for page_id, page in enumerate(page_rows)],
    )


def build_html_with_canonical_url(url):
    return f'<html><head><link rel="stylesheet" href="/a.css"><LINK href="{url}" REL=Canonical></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.org/es/x?q=/a#b": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://a.com/de/?to=http://b.com/fr/": ("a.com", "/de/", "com/de/", "block"),
        "http://É.com.net/de/": ("É.com.net", "/de/", None, "allow"),
        "http://tie.net/a": ("tie.net", "/a", "tie.net/a", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("block", "Tie.net", "/a"),
        ("allow", "tie.net", "/a"),
        ("block", None, ""),
        ("drop", "net", "/"),
    ]
    verdicts_df = apply_url_rules(
        pages(spark, *[(url, None) for url in expected]),
        create_rules_df(spark, [*SAMPLE_URL_RULES, *edge_case_rules]),
    )
    assert {
        row[0]: row[1:]
        for row in rows(verdicts_df.select("url", "host", "path", "rule", "verdict"))
    } == expected


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        (
            "http://a.net/1",
            build_html_with_canonical_url("https://example.org/es/1#top"),
            "block",
        ),
        (
            "http://a.net/x/2",
            "<meta content='0; URL=../1' http-equiv='Refresh'>",
            "block",
        ),
        ("http://b.net/3", None, "block"),
        (
            "http://shop.com/de/4",
            build_html_with_canonical_url("//c.net/5?a=1&amp;b=2"),
            "block",
        ),
        ("https://c.net/5?a=1&b=2", "", "block"),
        ("https://c.net/5", "", "allow"),
        (
            "http://d.net/6",
            f"<!-- {build_html_with_canonical_url('/1')} --><script>'{build_html_with_canonical_url('http://a.net/1')}'</script>",
            "allow",
        ),
        (
            "http://e.net/7",
            build_html_with_canonical_url("http://shop.com/fr/8"),
            "allow",
        ),
        ("http://shop.com/fr/8", build_html_with_canonical_url("/de/9"), "allow"),
        ("http://shop.com/de/9", build_html_with_canonical_url("9"), "block"),
        (None, build_html_with_canonical_url("http://example.org/es/1"), "allow"),
    ]
    hops = [
        "http://b.net/3",
        *[f"http://hop.net/{i}" for i in range(30)],
        "http://a.net/x/2",
    ]
    redirects_df = create_df(
        spark,
        "source string, target string",
        [*zip(hops, hops[1:]), (None, hops[0]), (hops[0], None)],
    )
    verdicts_df = apply_url_rules(
        pages(spark, *[case[:2] for case in cases]),
        create_rules_df(spark, SAMPLE_URL_RULES),
        redirects_df,
    )
    results = verdicts_df.orderBy("page_id").collect()
    assert [row.verdict for row in results] == [verdict for *_, verdict in cases]
    assert {(row.rule, row.alias_rule, row.alias_group) for row in results[:3]} == {
        (None, "example.org/es/", "a.net/1")
    }


def test_resolve_url_matches_urljoin(spark):
    hrefs = [
        "g",
        "./g/",
        "/g",
        "//g/h",
        "?y",
        "g?y/../z#s",
        "",
        ".",
        "..",
        "../../../g",
        "a/./b/../c",
        "ftp://x/y",
    ]
    cases = [
        (base, href) for base in ("http://a/b/c/d?q", "https://a") for href in hrefs
    ]
    resolved_df = create_df(spark, "base string, href string", cases).select(
        resolve_url(col("base"), col("href"))
    )
    assert rows(resolved_df) == [(urljoin(*case),) for case in cases]


def test_returns_one_row_per_edge_case_page(spark):
    long_page = (
        None,
        f"http://{'a.' * 20_000}net/",
        "<p <meta " * 100_000 + build_html_with_canonical_url("http://x.com/de/"),
    )
    edge_case_df = create_df(
        spark,
        "page_id long, url string, html string",
        [long_page, long_page, (1, "://", "<!--")],
    )
    conflicting_columns_df = edge_case_df.withColumns(
        {name: lit("extra") for name in ("host", "rule", "verdict", "address")}
    )
    verdicts_df = apply_url_rules(
        conflicting_columns_df, create_rules_df(spark, SAMPLE_URL_RULES * 2)
    )
    assert_rows(
        verdicts_df.select("page_id", "verdict"),
        [(None, "block"), (None, "block"), (1, "allow")],
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            pages(spark), create_rules_df(spark, SAMPLE_URL_RULES)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(
            pages(spark, ("http://a.com/de/", "")), create_rules_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_applies_rules_to_every_page(spark, medium_dir):
    results = url_verdicts(spark, medium_dir).collect()
    assert len(results) == spark.read.parquet(f"{medium_dir}/pages.parquet").count()
    for row in results:
        matching_rules = [
            (host + path, action)
            for action, host, path in SAMPLE_URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        fallback = (None, "block" if row.alias_rule else "allow")
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=fallback
        )
