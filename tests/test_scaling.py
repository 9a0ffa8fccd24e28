"""Physical plan properties the jobs rely on at scale, and fallbacks for lookups too large to broadcast."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from medalshift.operators import relational
from medalshift.operators.corrections import apply_updates, get_latest_updates
from medalshift.operators.quality import profile_columns
from medalshift.queries import (
    basics,
    common,
    descriptive,
    growth,
    panel,
    quality,
    statistics,
    teams,
)
from medalshift.queries.index import all_queries
from medalshift.session import configured
from medalshift.sources.inputs import read_table
from medalshift.sources.scratch import materialize_as_parquet
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    measured,
    rows,
    get_reference_sql,
)

REPORT_MODULES = {
    module.__name__ for module in (descriptive, growth, panel, statistics, teams)
}
REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in REPORT_MODULES and query is not statistics.poisson_medal_fit
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan: str) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


@pytest.mark.parametrize("name", REPORTS)
def test_report_scans_entries_once_with_filter_pushdown_and_column_pruning(
    spark, small_dir, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, small_dir))
    assert plan.count("/entries.parquet") == 1
    assert "In(games, [" in plan
    assert "athlete_name" not in plan
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Arrow|Pandas", " ".join(steps(plan))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("entry_medals", 0), ("period_totals", 1), ("balanced_panel", 2)],
)
def test_number_of_shuffles(spark, small_dir, plan_of, name, shuffles):
    assert steps(plan_of(REPORTS[name](spark, small_dir)))["Exchange"] == shuffles


def test_pivot_year_sweep_adds_no_shuffles(spark, small_dir, plan_of):
    single_year_df = growth.medal_growth_region(spark, small_dir)
    sweep_df = growth.pivot_year_sweep(spark, small_dir)
    assert (
        steps(plan_of(sweep_df))["Exchange"]
        == steps(plan_of(single_year_df))["Exchange"]
    )


def test_cohort_report_filters_lookup_before_join(spark, small_dir, plan_of):
    assert "Join type: LeftOuter" not in plan_of(
        panel.cohort_period_totals(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [basics.lasting_sports, basics.stacked_sport_totals, quality.entry_validation],
)
def test_branching_query_scans_input_once(spark, small_dir, monkeypatch, query):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_table_spy(spark, data_dir, name):
        df = read_table(spark, data_dir, name)
        return df.mapInArrow(count_rows, df.schema) if name == "entries" else df

    for module in (common, quality):
        monkeypatch.setattr(module, "read_table", read_table_spy)
    query(spark, small_dir).collect()
    assert rows_read.value == read_table(spark, small_dir, "entries").count()


def test_ranking_uses_top_k_operator(spark, small_dir, plan_of):
    assert (
        steps(plan_of(descriptive.top_regions_by_year(spark, small_dir)))[
            "TakeOrderedAndProject"
        ]
        == 1
    )


def test_global_means_are_added_without_cross_join(spark, small_dir, plan_of):
    assert not re.search(
        "CartesianProduct|NestedLoop",
        plan_of(basics.medals_against_mean(spark, small_dir)),
    )


def test_team_sizes_are_not_broadcast_above_threshold(spark, small_dir, plan_of):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        operator_counts = steps(plan_of(panel.sized_panel(spark, small_dir)))
    assert (operator_counts["BroadcastHashJoin"], operator_counts["SortMergeJoin"]) == (
        1,
        1,
    )


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(relational, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 20)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


@pytest.mark.parametrize(
    ("how", "hot"),
    [("left", "1"), ("left", "NULL"), ("left_semi", "1"), ("left_anti", "2")],
)
def test_large_lookup_salts_hot_key_and_matches_plain_join(
    spark, nothing_is_small, how, hot
):
    skewed_df = spark.range(9_600, numPartitions=32).selectExpr(
        f"IF(id % 8 = 0, id, {hot}) AS key"
    )
    lookup_df = create_df(
        spark, "key bigint, value int", [(1, 1), (1, 2), (8, 3), (-1, 4), (None, 5)]
    )
    joined_df = relational.lookup(skewed_df, lookup_df, ["key"], how)
    assert_rows(joined_df, rows(skewed_df.join(lookup_df, "key", how)))
    rows_per_partition = Counter(rows(joined_df.select(spark_partition_id())))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


@pytest.mark.parametrize(
    "name",
    [
        "medal_growth_region",
        "entry_validation",
        "merge_entry_updates",
        "refresh_period_totals",
        "stream_leaderboard",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, name
):
    assert_matches_sql(
        all_queries()[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


def test_entries_without_matching_updates_are_not_shuffled(
    spark, medium_dir, nothing_is_small, monkeypatch, plan_of
):
    join_input_counts = []
    original_lookup = relational.lookup

    def lookup_spy(df, *args):
        join_input_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(relational, "lookup", lookup_spy)
    entries = read_table(spark, medium_dir, "entries")
    latest_updates = materialize_as_parquet(
        get_latest_updates(read_table(spark, medium_dir, "entry_updates"))
    )
    updated_entries = apply_updates(entries, latest_updates)
    matched_count = (
        entries.count()
        + latest_updates.where("kind = 'put'").count()
        - updated_entries.count()
    )
    assert steps(plan_of(updated_entries))["SortMergeJoin"] == 1
    assert matched_count <= sum(join_input_counts) < 1.01 * matched_count


def test_anti_join_builds_filter_once_for_large_key_table(spark, nothing_is_small):
    keys_df = spark.range(5, 20_005)
    with measured(spark) as metrics:
        assert_rows(
            relational.anti_join(spark.range(10), keys_df, ["id"]),
            [(i,) for i in range(5)],
        )
    # Each key is shuffled once for the filter and once for the join.
    assert metrics["shuffled"] < 2.1 * keys_df.count()


def test_latest_updates_shuffle_size_is_stable_when_events_are_interleaved(spark):
    shuffle_bytes = []
    for event_expr in ("id DIV 10", "id % 4000"):
        updates = spark.range(40_000, numPartitions=1).selectExpr(
            "id AS update_id",
            "'put' AS kind",
            "id AS athlete_id",
            "'1988 Winter' AS games",
            f"sha2(string({event_expr}), 256) AS event",
            "TIMESTAMP_NTZ '2024-02-01' AS decided_at",
        )
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}), measured(
            spark
        ) as metrics:
            assert (
                get_latest_updates(materialize_as_parquet(updates)).toArrow().num_rows
                == 40_000
            )
        shuffle_bytes.append(metrics["shuffled_bytes"])
    assert shuffle_bytes[1] < 1.2 * shuffle_bytes[0]


def test_table_of_unknown_size_is_not_broadcastable(spark):
    assert not relational.is_broadcastable(
        spark.createDataFrame([(1, "one")], "id bigint, name string")
    )


@pytest.mark.parametrize(
    "name",
    ["medal_growth_region", "committee_lineage", "growth_confidence", "enriched_fact"],
)
def test_result_is_recomputed_after_executor_loss(
    spark, awkward_dir, nothing_is_small, name
):
    result = all_queries()[name](spark, awkward_dir)
    expected = rows(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_rows(result, expected)


def test_profiling_shuffle_per_task_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "SMALL_TASK_BYTES", 64 * 1024, raising=False)
    original_conf = spark.conf.getAll
    task_shuffle_sizes = []
    for row_count in (40_000, 160_000):
        path = str(tmp_path / str(row_count))
        spark.range(row_count, numPartitions=1).write.option(
            "parquet.block.size", 16 * 1024
        ).parquet(path)
        with measured(spark) as metrics:
            assert_rows(
                profile_columns(spark.read.parquet(path)),
                [("id", row_count, 0, row_count, len(str(row_count)))],
            )
        task_shuffle_sizes.append(metrics["task_shuffled"])
    assert task_shuffle_sizes[1] < 1.5 * task_shuffle_sizes[0]
    assert spark.conf.getAll == original_conf
