"""Entity resolution for event names, so that renamed events stay in the balanced panel.

Names that differ only in case, punctuation, accents or unit spelling are treated as the same event. Otherwise,
an event succeeds another if their names match and it starts at the first edition after the other ends.
Concurrent events are never linked this way, regardless of name similarity or entry count. An overlap caused by
an isolated edition, not adjacent to the event's other editions, is ignored only if the events share athletes.

Blocking keys (the ``clue`` column) avoid pairwise name comparisons. Each name generates a few keys, and a key
yields a candidate link only if exactly one ending and one starting event share it. Ambiguous keys are discarded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lag,
    lead,
    lit,
    lower,
    max_by,
    regexp_replace,
    replace,
    row_number,
    size,
    split,
    struct,
    translate,
    trim,
    when,
)

from medalshift.functions.columns import has_valid_edition
from medalshift.operators.relational import repartition_across_cores, lookup
from medalshift.sources.scratch import materialize, materialize_as_parquet

ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüý"
UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuy"

# Regex (pattern, replacement) pairs, applied in order to the lowercased name.
SPELLING_RULES = (
    (r"['’]|(?<=\d),(?=\d{3})|(?<=[a-z])\p{M}+", ""),
    (r"(?<=\d)\s*(kilometres?|kilometers?|km)\b", "km"),
    (r"(?<=\d)\s*(metres?|meters?|m)\b", "m"),
    (r"(?<!\d)[./]|[./](?!\d)", " "),
    (r"[^\p{L}\p{M}\p{N}+./]+", " "),
)

# A word is rare enough to identify an event if it occurs in at most this fraction of events and is not a format word.
RARE_WORD_SHARE = 0.1
FORMAT_WORDS = (
    "double",
    "doubles",
    "individual",
    "mixed",
    "open",
    "pairs",
    "relay",
    "single",
    "singles",
    "team",
)
MAX_TYPO_EDITS = 2


def build_event_links(entries: DataFrame) -> DataFrame:
    """Build a mapping from each non-canonical event name to its ``canonical_event``.

    The canonical name is the most frequent spelling of the event's latest name. ``link`` is the match type:
    ``respelled``, ``new_distance`` or ``renamed``. For successor links, ``shared_athletes`` counts athletes who
    entered both the last edition under the old name and the first under the new one. ``first_year``,
    ``last_year`` and ``entry_rows`` refer to the original name.
    """
    raw_names = materialize(_aggregate_raw_names(entries))
    events = materialize(_aggregate_events(raw_names))
    candidates = materialize_as_parquet(
        _with_rare_words(
            _filter_chronological(
                _generate_candidates(_event_boundaries(events)), events
            ),
            events,
        )
    )
    matches = materialize(
        _mutual_best_matches(_with_shared_athletes(candidates, entries))
    )
    return (
        raw_names.join(events.select("spelling", "name"), "spelling")
        .join(_resolve_latest_names(matches), "name", "left")
        .filter("event <> coalesce(latest, name)")
        .selectExpr(
            "event",
            "coalesce(latest, name) AS canonical_event",
            "IF(event = name, link, 'respelled') AS link",
            "IF(event = name, shared_athletes, NULL) AS shared_athletes",
            "int(left(array_min(holdings), 4)) AS first_year",
            "int(left(array_max(holdings), 4)) AS last_year",
            "entry_rows",
        )
    )


def relabel_events(df: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each linked ``event`` with its canonical name. Best applied to aggregates rather than raw entries."""
    joined = df.join(links.select("event", "canonical_event"), "event", "left")
    return joined.withColumn("event", coalesce("canonical_event", "event")).select(
        *df.columns
    )


def normalize_name(column: str) -> Column:
    """Lowercase a name, strip accents and punctuation, and collapse each distance to one token such as ``1500m``."""
    text = translate(lower(column), ACCENTED, UNACCENTED)
    for pattern, replacement in SPELLING_RULES:
        text = regexp_replace(text, pattern, replacement)
    return trim(text)


def _aggregate_raw_names(entries: DataFrame) -> DataFrame:
    """Aggregate entries to one row per raw event name, collecting its valid editions in ``holdings``."""
    entry_counts = (
        entries.filter("event IS NOT NULL")
        .groupBy("event", "sport", "games")
        .agg(count("*").alias("rows"))
    )
    valid_edition = when(has_valid_edition(), col("games"))
    raw_names = entry_counts.groupBy("event").agg(
        F.sum("rows").alias("entry_rows"),
        max_by("sport", struct("rows", "sport")).alias("sport"),
        collect_set(valid_edition).alias("holdings"),
    )
    return raw_names.withColumn("spelling", replace(normalize_name("event"), lit(" ")))


def _aggregate_events(raw_names: DataFrame) -> DataFrame:
    """Aggregate to one row per normalized spelling, with its most frequent ``name`` and all its ``editions``.

    Each edition includes the ``previous`` and ``next`` edition of its season. ``regular`` holds the editions
    adjacent to another edition of the same event, falling back to all editions if none are adjacent.
    """
    per_edition = (
        raw_names.select("*", explode_outer("holdings").alias("games"))
        .groupBy("spelling", "games")
        .agg(expr("max(struct(entry_rows, event, sport)) AS usual"))
    )
    season_window = Window.partitionBy(expr("substr(games, 6)")).orderBy("games")
    calendar = (
        raw_names.select(explode("holdings").alias("games"))
        .distinct()
        .withColumns(
            {
                "previous": lag("games").over(season_window),
                "next": lead("games").over(season_window),
            }
        )
    )
    # The edition pattern allows only 20,000 distinct labels, so the calendar is safe to broadcast.
    events = (
        per_edition.join(broadcast(calendar), "games", "left")
        .groupBy("spelling")
        .agg(
            F.max("usual").alias("usual"),
            expr(
                "collect_list(struct(games, previous, next)) FILTER (WHERE games IS NOT NULL) AS editions"
            ),
        )
    )
    adjacent_expr = "filter(editions, it -> arrays_overlap(editions.games, array(it.previous, it.next)))"
    regular_expr = (
        f"IF(size({adjacent_expr}) > 0, {adjacent_expr}, editions) AS regular"
    )
    return events.selectExpr(
        "spelling", "usual.event AS name", "usual.sport", "editions", regular_expr
    )


def _event_boundaries(events: DataFrame) -> DataFrame:
    """Return ``old`` rows for discontinued events and ``new`` rows for those added after a season's first edition.

    ``games`` is the event's last or first edition, computed over both all editions and regular editions.
    ``handover`` is the first edition without the old event, or the first with the new one.
    """
    stacked = events.selectExpr(
        "name",
        "sport",
        """stack(2, 'old', array(array_max(editions), array_max(regular)),
                    'new', array(array_min(editions), array_min(regular))) AS (side, ends)""",
    )
    boundaries = stacked.select("name", "sport", "side", inline(array_distinct("ends")))
    transition_edition = expr(
        "CASE WHEN side = 'old' THEN next WHEN previous IS NOT NULL THEN games END"
    )
    return boundaries.withColumn("handover", transition_edition).filter(
        "handover IS NOT NULL"
    )


def _generate_candidates(boundaries: DataFrame) -> DataFrame:
    """Pair ``old`` and ``new`` names that uniquely share a blocking key, with the match type as ``link``.

    Blocking keys are built by masking a name's numbers, masking any single word, or truncating after any word.
    The leading sport and category, such as "Men's", are always preserved. ``agreement`` counts the words that
    the key covers after that prefix.
    """
    tokenized = repartition_across_cores(boundaries, "name").withColumns(
        {
            "words": split(normalize_name("name"), " "),
            "fixed": size(split(coalesce(normalize_name("sport"), lit("")), " ")) + 1,
        }
    )
    mask_numbers_expr = "regexp_replace(array_join(words, ' '), ' [0-9][^ ]*', ' #')"
    mask_word_expr = (
        "concat_ws(' ', slice(words, 1, at), '?', slice(words, at + 2, size(words)))"
    )
    blocking_keys = (
        tokenized.selectExpr("*", "posexplode(words) AS (at, word)")
        .filter("at + 1 >= fixed")
        .selectExpr(
            "*",
            f"""stack(3,
                'new_distance', size(words) - fixed, IF(at = fixed, {mask_numbers_expr}, NULL),
                'respelled', size(words) - fixed, IF(at >= fixed AND word NOT RLIKE '[0-9]', {mask_word_expr}, NULL),
                'renamed', at + 1 - fixed, array_join(slice(words, 1, at + 1), ' ')
            ) AS (link, agreement, clue)""",
        )
    )
    pairs = (
        blocking_keys.filter("clue IS NOT NULL")
        .groupBy("handover", "link", "agreement", "clue")
        .agg(
            _unique_name("old"), _unique_name("new"), F.min("games").alias("last_held")
        )
    )
    return (
        pairs.filter(
            f"old <> new AND (link <> 'respelled' OR levenshtein(old, new, {MAX_TYPO_EDITS}) >= 0)"
        )
        .groupBy("old", "new", "last_held", "handover")
        .agg(
            expr(
                "min_by(struct(link, agreement, clue), struct(-agreement, link, clue)) AS best"
            )
        )
        .select("old", "new", "last_held", "handover", "best.*")
    )


def _filter_chronological(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Keep candidates where the old event's regular editions all precede the new event's.

    ``is_clean`` flags whether the same holds across all their editions.
    """
    event_editions = events.selectExpr(
        "name", "editions.games AS editions", "regular.games AS regular"
    )
    for side in ("old", "new"):
        candidates = candidates.join(
            event_editions.toDF(side, f"{side}_editions", f"{side}_regular"), side
        )
    chronological = candidates.filter("array_max(old_regular) < array_min(new_regular)")
    flagged = chronological.withColumn(
        "is_clean", expr("array_max(old_editions) < array_min(new_editions)")
    )
    return flagged.drop("old_editions", "old_regular", "new_editions", "new_regular")


def _with_rare_words(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Replace ``clue`` with ``has_rare_word``, which flags whether any of the matched words is rare."""
    words = events.select(
        explode(array_distinct(split(normalize_name("name"), " "))).alias("word")
    )
    word_counts = words.filter(~col("word").isin(*FORMAT_WORDS)).groupBy("word").count()
    rare_words = word_counts.filter(col("count") <= RARE_WORD_SHARE * events.count())
    matched_words = candidates.withColumn(
        "word", expr("explode_outer(slice(reverse(split(clue, ' ')), 1, agreement))")
    )
    grouped = matched_words.join(rare_words, "word", "left").groupBy(
        *candidates.drop("clue").columns
    )
    return grouped.agg(expr("count(count) > 0 AS has_rare_word"))


def _unique_name(side: str) -> Column:
    name_expr = f"IF(side = '{side}', name, NULL)"
    return expr(
        f"IF(min({name_expr}) = max({name_expr}), min({name_expr}), NULL) AS {side}"
    )


def _with_shared_athletes(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    boundaries = candidates.selectExpr(
        "*", "stack(2, old, last_held, 1, new, handover, 2) AS (event, games, side)"
    )
    athletes = (
        lookup(
            entries.select("event", "games", "athlete_id"),
            boundaries,
            ["event", "games"],
        )
        .filter("side IS NOT NULL")
        .groupBy(*candidates.columns, "athlete_id")
        .agg(expr("bit_or(side) = 3 AS entered_both"))
    )
    return athletes.groupBy(*candidates.columns).agg(
        expr("count_if(entered_both AND athlete_id IS NOT NULL) AS shared_athletes")
    )


def _mutual_best_matches(candidates: DataFrame) -> DataFrame:
    """Keep candidates that have supporting evidence and rank first for both their old and new names.

    Each name has only a few candidates, so the window partitions stay small.
    """
    sort_order = [desc("shared_athletes"), desc("agreement"), "old", "new"]
    rank_cols = {
        f"{side}_place": row_number().over(
            Window.partitionBy(side).orderBy(*sort_order)
        )
        for side in ("old", "new")
    }
    eligible = candidates.filter(
        "shared_athletes > 0 OR is_clean AND agreement > 0 AND (link <> 'renamed' OR has_rare_word)"
    )
    return (
        eligible.withColumns(rank_cols)
        .filter("old_place = 1 AND new_place = 1")
        .drop(*rank_cols)
    )


def _resolve_latest_names(matches: DataFrame) -> DataFrame:
    """Resolve each superseded ``name`` to the ``latest`` name in its rename chain by pointer doubling.

    Links only point forward in time, so there are no cycles.
    """
    links = matches.selectExpr(
        "old AS name", "new AS latest", "link", "shared_athletes"
    )
    while True:
        next_hops = links.join(
            links.selectExpr("name AS latest", "latest AS later"), "latest", "left"
        )
        if next_hops.filter("later IS NOT NULL").isEmpty():
            return links
        links = materialize(
            next_hops.withColumn("latest", coalesce("later", "latest")).drop("later")
        )
