"""Tests for catalog tables, views, updatable tables and scratch storage."""

from __future__ import annotations

import os
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from medalshift import Warehouse
from medalshift.queries import catalog, storage
from medalshift.session import configured
from medalshift.sources import files, scratch
from medalshift.sources.updatable import KeyedTable, DoubleBufferedTable
from tests.support import (
    Stopped,
    assert_rows,
    get_parquet_mtimes,
    create_df,
    to_local_path,
    reopened,
    stop,
)


def test_replacing_cached_table_removes_old_rows_and_partitions(spark, warehouse):
    warehouse.replace(
        "numbers", spark.range(3).selectExpr("id", "id AS part"), ["part"]
    )
    warehouse.cache("numbers", eager=True)
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.replace(
            "numbers", create_df(spark, "word string, part int", [("new", 7)]), ["part"]
        )
    assert_rows(warehouse.table("numbers"), [("new", 7)])
    assert [
        path.name for path in to_local_path(warehouse.folder("numbers")).glob("part=*")
    ] == ["part=7"]


def test_create_if_absent_preserves_table_from_previous_session(spark, warehouse):
    warehouse.create_if_absent("numbers", spark.range(1))
    assert_rows(reopened(warehouse).create_if_absent("numbers", spark.range(5)), [(0,)])


@pytest.mark.parametrize(
    "forgotten", [False, True], ids=["known name", "forgotten name"]
)
def test_drop_deletes_table_files_and_preserves_other_tables(
    spark, warehouse, forgotten
):
    for name in ("numbers", "numbers_too"):
        warehouse.replace(name, spark.range(3))
    warehouse.cache("numbers", eager=True)
    warehouse = reopened(warehouse) if forgotten else warehouse
    for name in ("numbers", "numbers", "never_stored"):
        warehouse.drop(name)
    assert files.list_names(spark, warehouse.root) == ["numbers_too"]
    assert [
        warehouse.create_if_absent(name, spark.range(10)).count()
        for name in ("numbers", "numbers_too")
    ] == [10, 3]


def test_external_files_survive_drop_but_are_excluded_from_recreated_table(
    spark, warehouse
):
    spark.range(3).write.parquet(warehouse.folder("numbers"))
    mtimes_before = get_parquet_mtimes(warehouse.root)
    warehouse.drop("numbers")
    assert get_parquet_mtimes(warehouse.root) == mtimes_before
    with pytest.raises(FileExistsError, match="dropped table"):
        reopened(warehouse).declare("numbers", "id bigint")
    assert warehouse.create_if_absent("numbers", spark.range(10)).count() == 10
    assert reopened(warehouse).create_if_absent("numbers", spark.range(1)).count() == 10


@pytest.mark.parametrize(
    "query", [storage.edition_slice, storage.enriched_fact, catalog.cached_medal_counts]
)
def test_query_plan_uses_cached_table(spark, awkward_dir, query, capsys):
    query(spark, awkward_dir).explain()
    assert "InMemoryRelation" in capsys.readouterr().out


def test_rejects_existing_database_name_at_different_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="choose another name"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_supports_relative_location_with_spaces_and_quotes(spark, tmp_path):
    location = os.path.relpath(tmp_path / "Ann's output")
    table = DoubleBufferedTable(
        Warehouse(spark, location, "relative"),
        "numbers",
        "id bigint, part bigint",
        ["part"],
    )
    table.rewrite(spark.range(1).selectExpr("id", "id AS part"))
    assert_rows(table.read(), [(0, 0)])
    assert list(tmp_path.glob("Ann's output/relative.db/numbers/*/part=0"))


@pytest.mark.parametrize("name", ["", "..", "../other", "a b", "a;b", "Upper"])
def test_rejects_invalid_table_names_and_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a name"):
        warehouse.replace(name, spark.range(1))


def test_double_buffered_table_can_be_rewritten_from_itself(spark, warehouse):
    table = DoubleBufferedTable(warehouse, "numbers", "id bigint")
    assert_rows(table.read(), [])
    table.rewrite(spark.range(2))
    for _ in range(3):
        table.rewrite(table.read().selectExpr("id + 10 AS id"))
    assert_rows(
        DoubleBufferedTable(reopened(warehouse), "numbers", "id bigint").read(),
        [(30,), (31,)],
    )


def test_rewrite_interrupted_before_commit_marker_preserves_existing_rows(
    spark, warehouse, monkeypatch
):
    table = DoubleBufferedTable(warehouse, "numbers", "id bigint")
    table.rewrite(spark.range(1))
    table.rewrite(spark.range(1, 2))
    monkeypatch.setattr(files, "touch", stop)
    with pytest.raises(Stopped):
        table.rewrite(spark.range(5))
    assert_rows(
        DoubleBufferedTable(reopened(warehouse), "numbers", "id bigint").read(), [(1,)]
    )


def test_keyed_table_matches_dict_semantics_across_compactions(spark, warehouse):
    schema, rng, expected = "key string, value bigint", Random(2), {}
    for _ in range(7):
        table = KeyedTable(
            reopened(warehouse),
            "things",
            create_df(spark, schema, []).schema,
            ["key"],
            compact_after=2,
        )
        changes = {
            key: rng.choice([None, 1, 2, 3])
            for key in rng.sample([None, "", "a", "b", "c"], 3)
        }
        table.upsert(
            create_df(spark, schema, changes.items()),
            delete_where=col("value").isNull(),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows(table.read(), expected.items())
        assert_rows(warehouse.table("things"), expected.items())
    assert (
        spark.sql(f"SHOW PARTITIONS {warehouse.qualified('things_versions')}").count()
        <= 2
    )


def test_upsert_writes_only_incoming_rows(spark, warehouse):
    initial_df = spark.range(1000).selectExpr("id", "0L AS value")
    table = KeyedTable(warehouse, "things", initial_df.schema, ["id"])
    table.upsert(initial_df)
    table.upsert(spark.range(1).selectExpr("id", "1L AS value"))
    assert warehouse.table("things_versions").count() == 1001


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize_as_parquet(spark.range(3)).inputFiles()
    )
    assert scratch.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark)
