"""Group the NOC codes of states that split, merged or were renamed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from medalshift.operators.graph import connected_components
from medalshift.sources.scratch import materialize


def committee_components(entries: DataFrame) -> DataFrame:
    """Return each NOC with the minimum code and size of its connected component, where shared athletes form edges.

    Linking each of an athlete's NOCs to their minimum NOC gives the same components as linking all pairs.
    Athlete-NOC pairs are deduplicated first, so an athlete has at most one row per NOC.
    """
    memberships = (
        entries.filter("noc IS NOT NULL").select("athlete_id", "noc").distinct()
    )
    min_noc = F.min("noc").over(Window.partitionBy("athlete_id"))
    linked_noc = when(col("athlete_id").isNotNull(), min_noc).otherwise(col("noc"))
    edges = materialize(
        memberships.select("noc", linked_noc.alias("partner")).distinct()
    )

    components = connected_components(edges).toDF("noc", "family")
    component_sizes = components.groupBy("family").agg(count("*").alias("others"))
    nocs = edges.select("noc").distinct().join(components, "noc", "left")
    return (
        nocs.withColumn("family", coalesce("family", "noc"))
        .join(component_sizes, "family", "left")
        .selectExpr("noc", "family", "ifnull(others, 0) + 1 AS family_size")
    )
