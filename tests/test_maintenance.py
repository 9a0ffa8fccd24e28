"""Append, merge, reload and refresh operations, including recovery from interrupted runs."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, sha2

from medalshift import Warehouse
from medalshift.operators.fact import build_fact
from medalshift.operators.panel import period_totals
from medalshift.plans import quarantine, refresh
from medalshift.plans.stored_entries import INVALID_UPDATES, StoredEntries
from medalshift.queries.maintenance_sql import MERGE_ENTRY_UPDATES
from medalshift.session import configured
from medalshift.sources.inputs import SCHEMAS, read_table
from medalshift.sources.journal import Journal
from tests.datasets import write_entry_file
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    create_entries_df,
    make_entry,
    get_parquet_mtimes,
    create_df,
    generate_entries_df,
    measured,
    reopened,
    rows,
    stop,
)

DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


@pytest.fixture
def norway(spark):
    return create_df(spark, "noc string, region string", [("NOR", "Norway")])


@pytest.fixture
def awkward(spark, awkward_dir):
    return [
        read_table(spark, awkward_dir, name)
        for name in ("entries", "entry_updates", "regions")
    ]


def create_updates_df(spark, *update_specs):
    """Create an updates DataFrame from ``(day of decided_at, kind, entry)`` tuples."""
    updates = [
        (day, kind, *row, datetime(2024, 2, day), datetime(2024, 3, 1))
        for day, kind, row in update_specs
    ]
    return create_df(spark, SCHEMAS["entry_updates"], updates)


def test_batch_writes_one_file_per_edition_regardless_of_input_partitions(
    spark, warehouse
):
    entry_rows = [make_entry(i, year=(1988, 1992)[i % 2]) for i in range(60)]
    entries_table = StoredEntries(warehouse)
    batch_df = create_entries_df(spark, entry_rows).repartition(6).checkpoint()
    entries_table.store(batch_df)
    entries_table.append(batch_df)
    assert_rows(entries_table.read(), entry_rows * 2)
    assert (
        len(
            list(
                Path(warehouse.folder("entries").removeprefix("file:")).rglob(
                    "*.parquet"
                )
            )
        )
        == 4
    )


def test_interrupted_merge_preserves_data_and_retry_is_idempotent(
    warehouse, awkward, awkward_dir, monkeypatch
):
    entries, updates, _ = awkward
    StoredEntries(warehouse).store(entries)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Journal, "add", stop)
        StoredEntries(warehouse).merge(updates)

    entries_table = StoredEntries(reopened(warehouse))
    assert_rows(entries_table.read(), rows(entries))
    for _ in range(2):
        entries_table.merge(updates, initial=entries.filter("false"))
        assert_matches_sql(entries_table.read(), MERGE_ENTRY_UPDATES, awkward_dir)


def test_merge_ignores_stale_updates_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    StoredEntries(warehouse).store(
        create_entries_df(
            spark, [make_entry(1), make_entry(2), make_entry(3, year=1992)]
        )
    )
    initial_mtimes = get_parquet_mtimes(warehouse.folder("entries"))
    StoredEntries(warehouse).merge(
        create_updates_df(
            spark, (9, "put", make_entry(1, medal="Gold")), (8, "remove", make_entry(2))
        )
    )
    merged_mtimes = get_parquet_mtimes(warehouse.folder("entries"))
    assert {
        path.parent.name for path, _ in merged_mtimes.items() ^ initial_mtimes.items()
    } == {"edition=1988 Winter"}

    entries_table = StoredEntries(reopened(warehouse))
    entries_table.merge(
        create_updates_df(
            spark, (1, "put", make_entry(1, medal="Bronze")), (2, "put", make_entry(2))
        )
    )
    assert_rows(
        entries_table.read(), [make_entry(1, medal="Gold"), make_entry(3, year=1992)]
    )
    assert get_parquet_mtimes(warehouse.folder("entries")) == merged_mtimes


def test_merging_overlapping_batches_matches_single_merge(
    warehouse, awkward, awkward_dir
):
    entries, updates, _ = awkward
    for batch_filter in ("update_id % 3 = 2", "update_id % 2 = 0", "update_id % 3 < 2"):
        StoredEntries(reopened(warehouse)).merge(
            updates.filter(batch_filter), initial=entries
        )
    assert_matches_sql(
        StoredEntries(warehouse).read(), MERGE_ENTRY_UPDATES, awkward_dir
    )
    invalid_updates = [
        tuple(update.values())
        for update in updates.toArrow().to_pylist()
        if update["kind"] not in ("put", "remove")
        or any(
            update[column] is None
            for column in ("athlete_id", "games", "event", "decided_at")
        )
    ]
    assert_rows(warehouse.table(INVALID_UPDATES), invalid_updates)


@pytest.mark.parametrize(
    "delivered", [[make_entry(8), make_entry(8)], []], ids=["new rows", "no rows"]
)
def test_reload_edition_does_not_rewrite_other_partitions(spark, warehouse, delivered):
    other_rows = [
        make_entry(2, year=1992),
        make_entry(3, games="1988 winter"),
        make_entry(4, games=""),
        make_entry(5, games=None),
    ]
    entries_table = StoredEntries(warehouse)
    entries_table.store(create_entries_df(spark, [make_entry(1), *other_rows]))

    def get_other_partition_mtimes() -> dict:
        mtimes = get_parquet_mtimes(warehouse.folder("entries")).items()
        return {
            path: mtime
            for path, mtime in mtimes
            if path.parent.name != "edition=1988 Winter"
        }

    initial_mtimes = get_other_partition_mtimes()
    with configured(spark, DYNAMIC_OVERWRITE):
        for _ in range(2):
            entries_table.reload_edition(
                create_entries_df(spark, [*delivered, make_entry(9, year=1992)]),
                "1988 Winter",
            )
    assert_rows(StoredEntries(reopened(warehouse)).read(), delivered + other_rows)
    assert initial_mtimes and get_other_partition_mtimes() == initial_mtimes


def test_failed_reload_preserves_existing_edition(spark, warehouse):
    StoredEntries(warehouse).store(create_entries_df(spark, [make_entry(1)]))
    batch_df = create_entries_df(spark, [make_entry(2)]).repartition(1)
    failing_df = batch_df.withColumn("medal", raise_error("torn").cast("string"))
    with pytest.raises(PySparkException, match="torn"):
        StoredEntries(warehouse).reload_edition(failing_df, "1988 Winter")
    assert_rows(StoredEntries(reopened(warehouse)).read(), [make_entry(1)])


def test_first_merge_preserves_previously_loaded_edition(spark, warehouse, awkward):
    entries, updates, _ = awkward
    entries_table = StoredEntries(warehouse)
    entries_table.reload_edition(
        create_entries_df(spark, [make_entry(1)]), "1988 Winter"
    )
    entries_table.merge(updates.filter("false"), initial=entries)
    assert_rows(entries_table.read(), [make_entry(1)])


def test_reload_rejects_invalid_edition_name(spark, warehouse):
    with pytest.raises(ValueError, match="not an edition"):
        StoredEntries(warehouse).reload_edition(create_entries_df(spark, []), "other")


def test_totals_refresh_matches_full_rebuild_and_is_idempotent(warehouse, awkward):
    entries, updates, regions = awkward
    entries_table = StoredEntries(warehouse)
    entries_table.merge(updates, initial=entries)
    rebuilt_totals = rows(period_totals(build_fact(entries_table.read(), regions)))
    totals = refresh.totals_table(warehouse)
    totals.upsert(period_totals(build_fact(entries, regions)))

    changes = refresh.refresh_period_totals(totals, entries, updates, regions)
    assert (
        changes.filter("entries_new IS NULL").count()
        and changes.filter("entries_old IS NULL").count()
    )
    assert_rows(totals.read(), rebuilt_totals)
    for base_df in (entries, entries_table.read()):
        assert_rows(
            refresh.refresh_period_totals(totals, base_df, updates, regions), []
        )
        assert_rows(warehouse.table(refresh.PERIOD_TOTALS), rebuilt_totals)


def test_refresh_recomputes_stale_totals_for_keys_without_updates(
    spark, warehouse, norway
):
    totals = refresh.totals_table(warehouse)
    totals.upsert(
        period_totals(build_fact(create_entries_df(spark, [make_entry(1)]), norway))
    )
    entries = create_entries_df(spark, [make_entry(1), make_entry(2, event="Mile")])
    refresh.refresh_period_totals(
        totals,
        entries,
        create_updates_df(spark, (1, "put", make_entry(1, medal="Gold"))),
        norway,
    )
    assert_rows(
        totals.read().select("event", "medals", "entries"),
        [("Sprint", 1, 1), ("Mile", 0, 1)],
    )


def test_union_of_valid_and_quarantined_entries_equals_input(warehouse, awkward):
    entries, _, regions = awkward
    quarantined_df = quarantine.quarantine_entries(warehouse, entries, regions)
    assert quarantined_df.select("reason").distinct().count() == 5
    assert_rows(
        warehouse.table(quarantine.VALID_ENTRIES).union(quarantined_df.drop("reason")),
        rows(entries),
    )


def test_merge_task_memory_does_not_grow_with_row_count(spark):
    peak_memory = []
    for row_count in (30, 300_000):
        entries_table = StoredEntries(Warehouse.scratch(spark, "merge"))
        with measured(spark) as metrics:
            entries_table.merge(
                create_updates_df(spark, (1, "remove", make_entry(1))),
                initial=generate_entries_df(spark, row_count),
            )
        assert entries_table.read().count() == row_count - 1
        peak_memory.append(metrics["task_memory"])
    assert peak_memory[1] <= peak_memory[0]


def test_merge_prunes_unused_update_columns_before_shuffle(spark):
    updates = create_updates_df(spark, *[(1, "put", make_entry(i)) for i in range(200)])
    shuffle_bytes = []
    for input_df in (
        updates,
        updates.withColumn("signature", sha2("athlete_name", 512)),
    ):
        entries_table = StoredEntries(Warehouse.scratch(spark, "merge"))
        with measured(spark) as metrics:
            entries_table.merge(input_df)
        assert_rows(entries_table.read(), [make_entry(i) for i in range(200)])
        shuffle_bytes.append(metrics["shuffled_bytes"])
    assert shuffle_bytes[1] < 1.1 * shuffle_bytes[0]
