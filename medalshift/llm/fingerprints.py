"""Document fingerprints for paragraph-level diffs, based on invertible Bloom lookup tables (IBLTs).

Each distinct paragraph is hashed to a 64-bit digest and inserted into one cell in each of three tables. A cell stores
a count, the XOR of its digests and the XOR of their checksums (Goodrich and Mitzenmacher, "Invertible Bloom Lookup
Tables", 2011). Subtracting one version's cells from another's cancels the shared paragraphs, regardless of document
length. Peeling then recovers the differing digests: a pure cell (one with a single digest) is decoded, and removing
its digest makes other cells pure. If too many digests differ to decode, both sketches are rebuilt with wider tables.

Everything runs as built-in Spark functions on per-row arrays, with no shuffle, in O(n log n) time for n paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    get,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from medalshift.functions.columns import as_column
from medalshift.llm.frames import sanitize_text
from medalshift.sources.scratch import unique_name

NUM_TABLES = 3
# Cells per table in a fingerprint. This width can usually recover about twenty differing paragraphs.
DEFAULT_WIDTH = 16
WIDTH_GROWTH_FACTOR = 3
# Enough retries for the tables to exceed the maximum array size.
MAX_RETRIES = 18
# Tables that need more passes than this are near capacity, so retrying with wider ones is faster.
MAX_PEEL_PASSES = 24

# Cells and entries share this schema: an entry is a single-digest cell with count 1 to insert or -1 to delete.
CELLS_SCHEMA = "array<struct<count: int, digest: long, checksum: long>>"


def build_sketch(
    text: Column | str, width: int = DEFAULT_WIDTH, separator: str = "\n"
) -> Column:
    """Build a struct with the distinct paragraph ``digests`` of a text and their IBLT ``cells``.

    Paragraphs are split on the regular expression ``separator``. Surrounding whitespace, order and duplicates are
    ignored. Blank paragraphs are dropped, so null, empty and blank texts produce the same empty sketch.
    """
    paragraphs = transform(
        split(coalesce(as_column(text), lit("")), separator), _trim_whitespace
    )
    digests = array_distinct(
        transform(array_remove(paragraphs, ""), lambda paragraph: xxhash64(paragraph))
    )

    def to_sketch(bound_digests: Column) -> Column:
        return struct(
            bound_digests.alias("digests"),
            _build_cells(_entries(bound_digests), lit(width)).alias("cells"),
        )

    return _let(digests, to_sketch)


def fingerprint(sketch: Column | str) -> Column:
    """Serialize the cells of a sketch to a string of bounded length. Equal texts have equal fingerprints."""

    def serialize_cell(cell: Column) -> Column:
        fields = [F.hex(cell[name]) for name in ("count", "digest", "checksum")]
        return when(cell["count"] == 0, "").otherwise(concat_ws(":", *fields))

    return array_join(transform(as_column(sketch)["cells"], serialize_cell), ",")


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compute the same diff as ``compare_sketches`` using only two stored fingerprints.

    The result is null if too many paragraphs differ for their width, if the widths differ, or if either is null.
    """

    def compare_cells(cells: Column) -> Column:
        old_count = (
            aggregate(cells["old"], lit(0), lambda acc, cell: acc + cell["count"])
            / NUM_TABLES
        )
        diff = _let(
            _peel(cells["old"], cells["new"]),
            lambda peeled: _build_diff_result(peeled, old_count),
        )
        return when(size(cells["old"]) == size(cells["new"]), diff)

    return _let(
        struct(
            _parse_fingerprint(old).alias("old"), _parse_fingerprint(new).alias("new")
        ),
        compare_cells,
    )


def compare_sketches(old: Column | str, new: Column | str) -> Column:
    """Diff two sketches of equal width by peeling their difference, retrying with wider tables if needed.

    Returns a struct with the sorted digests of the ``removed`` and ``added`` paragraphs, the final table ``width``,
    and ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """
    old, new = as_column(old), as_column(new)

    def retry(attempt: Column, _: Column) -> Column:
        width = _table_width(attempt["cells"]) * WIDTH_GROWTH_FACTOR
        next_attempt = _peel(
            _build_cells(_entries(old["digests"]), width),
            _build_cells(_entries(new["digests"]), width),
        )
        return when(attempt["is_complete"], attempt).otherwise(next_attempt)

    first_attempt = _peel(old["cells"], new["cells"])
    retries = sequence(lit(1), lit(MAX_RETRIES))
    return aggregate(
        retries,
        first_attempt,
        retry,
        lambda peeled: _build_diff_result(peeled, size(old["digests"])),
    )


def fingerprint_documents(
    documents: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, replacing any existing column of that name.

    Null text is treated as empty. Duplicate rows are kept, other columns may be null, and empty input stays empty.
    """
    return documents.withColumn(
        "fingerprint", fingerprint(build_sketch(sanitize_text(), width))
    )


def compare_versions(
    df: DataFrame, old: str, new: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add a ``difference`` column with the ``compare_sketches`` result for the text columns ``old`` and ``new``.

    Null text is treated as empty, and texts are never truncated. Duplicate rows are kept, other columns may be null,
    an existing ``difference`` column is replaced, and empty input stays empty.
    """
    sketches = {
        unique_name(side): build_sketch(sanitize_text(column), width)
        for side, column in (("old", old), ("new", new))
    }
    return (
        df.withColumns(sketches)
        .withColumn("difference", compare_sketches(*sketches))
        .drop(*sketches)
    )


def paragraph_digest(paragraph: Column | str) -> Column:
    """Return the digest that identifies this paragraph in a diff."""
    return xxhash64(_trim_whitespace(as_column(paragraph)))


def _trim_whitespace(paragraph: Column) -> Column:
    return btrim(paragraph, lit(" \t\r\n"))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), func)[0]


def _cell(count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("checksum")
    )


def _xor_cells(left: Column, right: Column, count: Column) -> Column:
    return _cell(
        count, *[left[name].bitwiseXOR(right[name]) for name in ("digest", "checksum")]
    )


def _subtract_cells(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: _xor_cells(x, y, x["count"] - y["count"]))


def _entries(digests: Column) -> Column:
    return transform(digests, lambda digest: _cell(lit(1), digest, xxhash64(digest)))


def _table_width(cells: Column) -> Column:
    return (size(cells) / NUM_TABLES).cast("int")


def _build_cells(entries: Column, width: Column) -> Column:
    """Insert ``entries`` into the tables and return their cells as one concatenated array.

    Spark arrays are immutable, so the entries are sorted by cell along with one marker per cell, and the run after
    each marker is aggregated. A sort key has the cell index in its high bits and the entry position (marker: 0) below.
    """
    position_mask = lit(2**32 - 1)
    empty_cell = _cell(lit(0), lit(0).cast("long"), lit(0).cast("long"))

    def build_sort_keys(entry: Column, index: Column) -> Column:
        cell_ids = [
            pmod(xxhash64(entry["digest"], width + table), width) + width * table
            for table in range(NUM_TABLES)
        ]
        return array(*[shiftleft(cell_id, 32) + index + 1 for cell_id in cell_ids])

    def aggregate_cells(
        bound_entries: Column, keys: Column, marker_positions: Column
    ) -> Column:
        def add_entry(cell: Column, key: Column) -> Column:
            entry = element_at(bound_entries, key.bitwiseAND(position_mask).cast("int"))
            return _xor_cells(cell, entry, cell["count"] + entry["count"])

        def aggregate_run(marker_pos: Column, cell_id: Column) -> Column:
            length = get(marker_positions, cell_id + 1) - marker_pos - 1
            return when(length == 0, empty_cell).otherwise(
                aggregate(F.slice(keys, marker_pos + 1, length), empty_cell, add_entry)
            )

        return transform(
            F.slice(marker_positions, 1, size(marker_positions) - 1), aggregate_run
        )

    def find_markers(keys: Column) -> Column:
        return F.filter(
            sequence(lit(1), size(keys)),
            lambda pos: element_at(keys, pos).bitwiseAND(position_mask) == 0,
        )

    def populate_tables(bound_entries: Column) -> Column:
        markers = sequence(
            lit(0).cast("long"),
            shiftleft((width * NUM_TABLES).cast("long"), 32),
            lit(2**32),
        )
        sorted_keys = sort_array(
            concat(markers, flatten(transform(bound_entries, build_sort_keys)))
        )
        return _let(
            sorted_keys,
            lambda keys: _let(
                find_markers(keys),
                lambda positions: aggregate_cells(bound_entries, keys, positions),
            ),
        )

    return _let(entries, populate_tables)


def _peel(old_cells: Column, new_cells: Column) -> Column:
    """Decode the difference into a struct of the entries ``found``, the remaining ``cells`` and ``is_complete``."""

    def build_state(cells: Column, decoded: Column) -> Column:
        def with_pure_cells(remaining: Column) -> Column:
            pure_cells = F.filter(
                remaining,
                lambda cell: (F.abs(cell["count"]) == 1)
                & (cell["checksum"] == xxhash64(cell["digest"])),
            )
            return struct(
                remaining.alias("cells"),
                _deduplicate_entries(pure_cells).alias("alone"),
                decoded.alias("found"),
            )

        return _let(cells, with_pure_cells)

    def peel_once(state: Column, _: Column) -> Column:
        remaining = _subtract_cells(
            state["cells"], _build_cells(state["alone"], _table_width(state["cells"]))
        )
        return when(size(state["alone"]) == 0, state).otherwise(
            build_state(remaining, concat(state["found"], state["alone"]))
        )

    def finalize(state: Column) -> Column:
        is_complete = forall(
            state["cells"], lambda cell: (cell["count"] == 0) & (cell["checksum"] == 0)
        )
        return struct(
            state["cells"].alias("cells"),
            state["found"].alias("found"),
            is_complete.alias("is_complete"),
        )

    initial_state = build_state(
        _subtract_cells(old_cells, new_cells), array().cast(CELLS_SCHEMA)
    )
    return aggregate(
        sequence(lit(1), lit(MAX_PEEL_PASSES)), initial_state, peel_once, finalize
    )


def _deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by sorting, because ``array_distinct`` is quadratic on structs."""

    def drop_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["digest"].eqNullSafe(
                get(sorted_entries, index - 1)["digest"]
            ),
        )

    return _let(sort_array(entries), drop_adjacent_duplicates)


def _build_diff_result(peeled: Column, old_paragraph_count: Column) -> Column:
    removed, added = (
        sort_array(F.filter(peeled["found"], predicate)["digest"])
        for predicate in (
            lambda entry: entry["count"] > 0,
            lambda entry: entry["count"] < 0,
        )
    )
    intersection_size = old_paragraph_count - size(removed)
    union_size = old_paragraph_count + size(added)
    similarity = when(union_size == 0, 1.0).otherwise(
        try_divide(intersection_size, union_size)
    )
    fields = {
        "removed": removed,
        "added": added,
        "width": _table_width(peeled["cells"]),
        "likeness": similarity,
    }
    return when(
        peeled["is_complete"],
        struct(*[value.alias(name) for name, value in fields.items()]),
    )


def _parse_fingerprint(serialized: Column | str) -> Column:
    def parse_cell(serialized_cell: Column) -> Column:
        count, digest, checksum = (
            coalesce(
                conv(split_part(serialized_cell, lit(":"), lit(part)), 16, -10).cast(
                    "long"
                ),
                lit(0),
            )
            for part in (1, 2, 3)
        )
        return _cell(count.cast("int"), digest, checksum)

    return transform(split(serialized, ","), parse_cell)
