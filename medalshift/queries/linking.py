"""Entity resolution queries for committees and events that appear under multiple names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalshift.operators.lineage import committee_components
from medalshift.operators.renames import build_event_links, relabel_events
from medalshift.plans.study import BY_REGION, Study, growth_from_totals
from medalshift.sources.inputs import read_table


def committee_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each committee code to a connected component, linking codes that share athletes."""
    return committee_components(read_table(spark, data_dir, "entries"))


def match_renamed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map events whose spelling, name or distance changed to their canonical names."""
    return build_event_links(read_table(spark, data_dir, "entries"))


def linked_medal_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medal growth per region using canonical event names, so renamed events stay in the balanced panel."""
    study = Study.from_folder(spark, data_dir)
    relabelled_totals = relabel_events(
        study.period_totals, match_renamed_events(spark, data_dir)
    )
    return growth_from_totals(relabelled_totals, study.team_sizes, BY_REGION)
