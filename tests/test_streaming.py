"""Streaming jobs across micro-batches, restarts and batch replay after a failure."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from medalshift.operators.fact import FACT_COLUMNS, build_fact
from medalshift.queries import panel_sql, streams_sql
from medalshift.session import configured
from medalshift.sources.csv_files import ENTRY_LAYOUT, stream_csv
from medalshift.sources.inputs import read_table, stream_table
from medalshift.sources.updatable import COMPACTION_THRESHOLD, KeyedTable
from medalshift.streaming import entries, runtime, updates
from tests import datasets
from tests.support import (
    Stopped,
    assert_rows,
    create_entries_df,
    make_entry,
    to_local_path,
    generate_entries_df,
    reopened,
    rows,
    run_sql,
    get_job_group_metrics,
)


class StreamingJob(NamedTuple):
    start: Callable
    source: str
    statement: str


def watch_gold_team_events(fact, warehouse):
    return entries.watch_team_events(fact.filter("gold = 1"), warehouse)


JOBS = {
    entries.LEADERBOARD: StreamingJob(
        entries.keep_leaderboard, "entries", streams_sql.STREAM_LEADERBOARD
    ),
    entries.PERIOD_TOTALS: StreamingJob(
        entries.keep_period_totals, "entries", panel_sql.PERIOD_TOTALS
    ),
    entries.REGION_ATHLETES: StreamingJob(
        entries.keep_region_athletes, "entries", streams_sql.STREAM_REGION_ATHLETES
    ),
    updates.LATEST_UPDATES: StreamingJob(
        updates.keep_latest_updates, "entry_updates", streams_sql.STREAM_LATEST_UPDATES
    ),
    updates.DAILY_UPDATES: StreamingJob(
        updates.keep_daily_updates, "entry_updates", streams_sql.STREAM_DAILY_UPDATES
    ),
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def arriving(spark, awkward_dir, tmp_path):
    """Return a function that streams the files written to ``tmp_path``, one micro-batch per file."""

    def read_stream(source: str):
        stream_df = stream_table(spark, str(tmp_path), source, bytes_per_batch=1)
        return (
            build_fact(stream_df, read_table(spark, awkward_dir, "regions"))
            if source == "entries"
            else stream_df
        )

    return read_stream


@pytest.mark.parametrize("table", JOBS)
def test_job_recovers_from_failure_after_write_without_data_loss_or_duplicates(
    warehouse, awkward_dir, arriving, tmp_path, monkeypatch, table
):
    job = JOBS[table]
    data = datasets.make_edge_case_tables()[job.source]
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise Stopped

    datasets.write_part(tmp_path, job.source, 0, data[0::3])
    job.start(arriving(job.source), warehouse).awaitTermination()

    datasets.write_part(tmp_path, job.source, 1, data[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job.start(arriving(job.source), warehouse).awaitTermination()

    datasets.write_part(tmp_path, job.source, 2, data[2::3])
    job.start(arriving(job.source), reopened(warehouse)).awaitTermination()

    expected = run_sql(job.statement, awkward_dir)
    assert_rows(warehouse.table(table).select(*expected.column_names), rows(expected))


def test_counts_remain_exact_after_compaction(warehouse, arriving, tmp_path):
    batch_count = COMPACTION_THRESHOLD + 3
    for i in range(batch_count):
        datasets.write_part(
            tmp_path, "entries", i, [make_entry(0), make_entry(i), make_entry(i)]
        )
    query = entries.keep_region_athletes(arriving("entries"), warehouse)
    query.awaitTermination()
    assert len(query.recentProgress) == batch_count
    assert_rows(
        warehouse.table(entries.REGION_ATHLETES).drop("batch_id"),
        [("Norway", 1988, batch_count)],
    )


def test_team_event_is_reported_once_on_second_gold(warehouse, arriving, tmp_path):
    snapshots = []
    for i in range(3):
        datasets.write_part(
            tmp_path,
            "entries",
            i,
            [make_entry(i, event=None, medal="Gold"), make_entry(9)],
        )
        watch_gold_team_events(arriving("entries"), warehouse).awaitTermination()
        snapshots.append(
            rows(warehouse.table(entries.TEAM_EVENTS).select("golds", "reported_in"))
        )
    assert snapshots == [[], [(2, 1)], [(3, 1)]]


def test_running_job_picks_up_new_files(spark, warehouse, arriving, tmp_path):
    datasets.write_part(tmp_path, "entries", 0, [make_entry(1, medal="Gold")])
    query = entries.keep_leaderboard(
        arriving("entries"), warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(warehouse.table(entries.LEADERBOARD), [("Norway", 1, 0, 0, 1)])
        create_entries_df(spark, [make_entry(2, medal="Bronze")]).write.parquet(
            f"{tmp_path}/entries.parquet", "append"
        )
        query.processAllAvailable()
        assert_rows(warehouse.table(entries.LEADERBOARD), [("Norway", 1, 0, 1, 2)])
    finally:
        query.stop()


def test_ingests_each_file_exactly_once_on_batch_replay(
    spark, warehouse, awkward_dir, tmp_path
):
    regions = read_table(spark, awkward_dir, "regions")
    batches = [
        [make_entry(1), make_entry(1), make_entry(2, year=1968)],
        [make_entry(1), make_entry(3, "JPN", year=None, games="1992 Winter")],
    ]
    for batch_id, data in enumerate(batches):
        datasets.write_entry_file(tmp_path / "inbox" / f"{batch_id}.csv", data)
        fact = build_fact(
            stream_csv(spark, str(tmp_path / "inbox"), ENTRY_LAYOUT), regions
        )
        entries.ingest_fact(fact, reopened(warehouse)).awaitTermination()
        # Delete the batch's checkpoint commit files to simulate a crash right after the write.
        for commit_file in (str(batch_id), f".{batch_id}.crc"):
            (
                to_local_path(warehouse.root)
                / "_checkpoints"
                / entries.LIVE_FACT
                / "commits"
                / commit_file
            ).unlink()
    expected = build_fact(create_entries_df(spark, batches[0] + batches[1]), regions)
    assert_rows(
        warehouse.table(entries.LIVE_FACT).select(*FACT_COLUMNS), rows(expected)
    )


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, warehouse, arriving, tmp_path
):
    datasets.write_part(tmp_path, "entries", 0, [make_entry(1, medal="Gold")])
    query = entries.keep_leaderboard(arriving("entries"), warehouse)
    query.awaitTermination()
    assert any(
        metric.startswith("rocksdb")
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(
        spark.conf.get(key, None) is None for key in runtime.STATE_STORE_SETTINGS
    )
    assert spark.conf.get(runtime.SHUFFLE_PARTITIONS) == "2"


def test_state_partitions_match_default_parallelism_unless_state_is_small(
    spark, warehouse, arriving, tmp_path
):
    datasets.write_part(tmp_path, "entries", 0, [make_entry(1, medal="Gold")])
    spark.conf.unset(runtime.SHUFFLE_PARTITIONS)
    partition_counts = []
    for job in (entries.keep_period_totals, entries.keep_leaderboard):
        query = job(arriving("entries"), warehouse)
        query.awaitTermination()
        partition_counts.append(
            query.lastProgress.stateOperators[0].numShufflePartitions
        )
    assert partition_counts == [
        spark.sparkContext.defaultParallelism,
        runtime.SMALL_STATE_PARTITIONS,
    ]


def test_task_memory_does_not_grow_with_athlete_count(
    spark, warehouse, arriving, tmp_path
):
    peak_memory = []
    for row_count in (3, 6, 450_000):
        generate_entries_df(spark, row_count).coalesce(1).write.parquet(
            f"{tmp_path}/entries.parquet", "append"
        )
        query = entries.keep_region_athletes(arriving("entries"), warehouse)
        query.awaitTermination()
        peak_memory.append(get_job_group_metrics(spark, query.runId)["task_memory"])
    expected = [("Norway", year, 150_000) for year in (1984, 1988, 1992)]
    assert_rows(warehouse.table(entries.REGION_ATHLETES).drop("batch_id"), expected)
    assert peak_memory[-1] <= max(peak_memory[:-1])


def test_athletes_are_deduplicated_before_shuffle(spark, warehouse, arriving, tmp_path):
    datasets.write_part(tmp_path, "entries", 0, [make_entry(1)] * 20_000)
    query = entries.keep_region_athletes(arriving("entries"), warehouse)
    query.awaitTermination()
    assert get_job_group_metrics(spark, query.runId)["shuffled"] < 20
    assert_rows(
        warehouse.table(entries.REGION_ATHLETES).drop("batch_id"), [("Norway", 1988, 1)]
    )
