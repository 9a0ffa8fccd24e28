"""URL filtering with allow and block rules, propagating blocks to aliases.

Redirects and canonical links indicate that two URLs serve the same page. Their connected components form alias
groups. A block on one member propagates to members with no matching rule, unless any member is explicitly allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from medalshift.llm.frames import sanitize_text
from medalshift.operators.graph import connected_components
from medalshift.operators.relational import lookup
from medalshift.sources.scratch import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

# Also match comments and scripts, so that tags inside them are skipped.
TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
CANONICAL_TAG_PATTERN = r"""(?is)\Alink(?:\s.*)?\srel\s*=\s*["']?\s*canonical\b"""
REFRESH_TAG_PATTERN = r"""(?is)\Ameta(?:\s.*)?\shttp-equiv\s*=\s*["']?\s*refresh\b"""
CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']+)"""
REFRESH_TARGET_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?+["']?([^\s"']+)"""
)


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(action, host, path)`` tuples."""
    columns = [
        pa.array([rule[field] for rule in rules], pa.string()) for field in range(3)
    ]
    return spark.createDataFrame(pa.table(columns, ["action", "host", "path"]))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked by ``rules``.

    A rule (``action``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix. The longest
    match takes precedence, and allow rules win ties. Alias links come from the pages' canonical and meta refresh
    tags, and from the ``source`` and ``target`` URLs in ``redirects`` (e.g. a crawler log). Links may pass through
    URLs that are not in ``pages``, and they ignore the scheme and fragment.

    The output columns are ``page_id``, ``url``, ``host``, ``path``, ``rule`` (the direct match), ``verdict``,
    ``alias_rule`` (the inherited block rule) and ``alias_group`` (the group's minimum address, if the URL has links).

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases and is allowed. Null or empty
    HTML yields no links, and HTML is never truncated. Rules and redirects containing nulls are ignored, as are
    actions other than ``allow`` and ``block``. Duplicate pages are preserved and extra columns are ignored. Empty
    ``rules`` allow everything, and empty ``pages`` give an empty result.
    """
    url = sanitize_text("url")
    targets = transform(
        _extract_hrefs(sanitize_text("html")), lambda href: resolve_url(url, href)
    )
    parsed_pages = materialize_as_parquet(
        pages.select("page_id", "url", *_parse_url(url), targets.alias("targets"))
    )
    links = parsed_pages.select(url.alias("source"), explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(
            redirects.select(
                sanitize_text("source"),
                resolve_url(sanitize_text("source"), col("target")),
            )
        )
    endpoints = [
        struct(*_parse_url(col(name))).alias(name) for name in ("source", "target")
    ]
    links = materialize_as_parquet(
        links.select(*endpoints).filter("source.address != target.address").distinct()
    )

    nodes = (
        links.select(inline(array("source", "target")))
        .withColumn("path", _path_or_root(col("path")))
        .distinct()
    )
    host_paths = (
        parsed_pages.select("host", "path")
        .union(nodes.select("host", "path"))
        .distinct()
    )
    rule_matches = materialize_as_parquet(_match_longest_rules(host_paths, rules))
    aliases = materialize_as_parquet(
        _propagate_block_rules(lookup(nodes, rule_matches, ["host", "path"]), links)
    )

    joined = lookup(
        lookup(parsed_pages, rule_matches, ["host", "path"]), aliases, ["address"]
    )
    joined = joined.withColumn(
        "alias_rule", when(col("rule").isNull(), col("alias_rule"))
    )
    verdict = coalesce(
        "action", when(col("alias_rule").isNotNull(), BLOCK), lit(ALLOW)
    ).alias("verdict")
    return joined.select(
        "page_id", "url", "host", "path", "rule", verdict, "alias_rule", "alias_group"
    )


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL."""
    scheme, origin = regexp_extract(base, r"\A(.*?:)//", 1), regexp_extract(
        base, r"\A.*?://[^/?#]*", 0
    )
    path = regexp_extract(href, r"\A[^?#]*", 0)
    base_dir = regexp_extract(_path_or_root(_extract_path(base)), r"(?s)\A.*/", 0)
    absolute_path = when(path.startswith("/"), path).otherwise(concat(base_dir, path))
    return (
        when(href.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), concat(scheme, href))
        .when(href.startswith("?"), concat(origin, _extract_path(base), href))
        .when(path == "", base)
        .otherwise(
            concat(
                origin,
                _remove_dot_segments(absolute_path),
                substr(href, length(path) + 1),
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, r"(?s)\A(.*)/", 1)
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def _extract_hrefs(html: Column) -> Column:
    """Extract the target URLs of a page's canonical and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        canonical = when(
            tag.rlike(CANONICAL_TAG_PATTERN),
            regexp_extract(tag, CANONICAL_TARGET_PATTERN, 1),
        )
        href = canonical.when(
            tag.rlike(REFRESH_TAG_PATTERN),
            regexp_extract(tag, REFRESH_TARGET_PATTERN, 1),
        )
        return replace(href, lit("&amp;"), lit("&"))

    return array_compact(
        transform(regexp_extract_all(html, lit(TAG_PATTERN), 1), extract_target)
    )


def _extract_path(url: Column) -> Column:
    return regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def _path_or_root(path: Column) -> Column:
    return when(path == "", "/").otherwise(path)


def _parse_url(url: Column) -> list[Column]:
    """Parse a URL into ``host``, ``path`` and ``address`` (the join key for links, null if there is no host)."""
    host = translate(
        regexp_extract(url, r"://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    query = regexp_extract(url, r"://[^?#]*+([^#]*)", 1)
    address = when(host != "", concat(host, _path_or_root(_extract_path(url)), query))
    return [
        host.alias("host"),
        _extract_path(url).alias("path"),
        address.alias("address"),
    ]


def _match_longest_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each distinct ``host`` and ``path`` with a match.

    Only host suffixes and path prefixes that could match a rule are generated, then equi-joined to the rules. This
    avoids a per-host cross join of URLs and rules, which would be costly for hosts with many rules.
    """
    domain = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    valid_rules = rules.filter(
        col("action").isin(ALLOW, BLOCK) & (col("host") != "") & col("path").isNotNull()
    )
    valid_rules = materialize_as_parquet(
        valid_rules.select(
            "action", domain.alias("domain"), col("path").alias("prefix")
        ).distinct()
    )
    max_labels = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = materialize_as_parquet(
        valid_rules.select("domain", length("prefix").alias("length")).distinct()
    )

    host_suffixes = array_distinct(
        array(*[substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    candidates = lookup(
        host_paths.withColumn("domain", explode(host_suffixes)),
        prefix_lengths,
        ["domain"],
        "inner",
    )
    matches = lookup(
        candidates.withColumn("prefix", left("path", "length")),
        valid_rules,
        ["domain", "prefix"],
        "inner",
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.action")


def _propagate_block_rules(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``alias_group`` of each linked ``address`` and, for blocked groups, the blocking ``alias_rule``."""
    components = connected_components(
        links.select(col("source.address").alias("from"), "target.address")
    )
    members = lookup(nodes, components.toDF("address", "alias_group"), ["address"])
    members = materialize_as_parquet(
        members.withColumn("alias_group", coalesce("alias_group", "address"))
    )
    matches_by_group = members.filter(col("action").isNotNull()).groupBy("alias_group")
    blocked = matches_by_group.agg(
        F.min("rule").alias("alias_rule"),
        bool_and(col("action") == BLOCK).alias("is_blocked"),
    )
    blocked = materialize_as_parquet(blocked.filter("is_blocked").drop("is_blocked"))
    return lookup(members.select("address", "alias_group"), blocked, ["alias_group"])
