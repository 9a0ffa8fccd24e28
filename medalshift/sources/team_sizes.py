"""Manually maintained team size lookups, either built in or read from a user-supplied file."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from medalshift.sources.csv_files import QUOTING

# Approximate athletes per team in the Winter team events of 1972 to 2002. Men's ice hockey has two sizes,
# so it counts twice in the growth reports unless StudyConfig.largest_size_only is set.
WINTER_TEAM_SIZES = (
    ("Biathlon Men's 4 x 7.5 kilometres Relay", 4),
    ("Biathlon Women's 3 x 7.5 kilometres Relay", 3),
    ("Biathlon Women's 4 x 7.5 kilometres Relay", 4),
    ("Bobsleigh Men's Four", 4),
    ("Bobsleigh Men's Two", 2),
    ("Bobsleigh Women's Two", 2),
    ("Cross Country Skiing Men's 4 x 10 kilometres Relay", 4),
    ("Cross Country Skiing Women's 3 x 5 kilometres Relay", 3),
    ("Cross Country Skiing Women's 4 x 5 kilometres Relay", 4),
    ("Curling Men's Curling", 5),
    ("Curling Women's Curling", 5),
    ("Figure Skating Mixed Ice Dancing", 2),
    ("Figure Skating Mixed Pairs", 2),
    ("Ice Hockey Men's Ice Hockey", 21),
    ("Ice Hockey Men's Ice Hockey", 22),
    ("Luge Mixed (Men)'s Doubles", 2),
    ("Nordic Combined Men's Team", 3.5),
    ("Short Track Speed Skating Men's 5,000 metres Relay", 5),
    ("Short Track Speed Skating Women's 3,000 metres Relay", 4),
    ("Ski Jumping Men's Large Hill, Team", 4),
)


def literal_team_sizes(
    spark: SparkSession, sizes: Sequence[tuple[str, float]] = WINTER_TEAM_SIZES
) -> DataFrame:
    """Create a DataFrame from ``(event, team_size)`` pairs."""
    events = pa.array([event for event, _ in sizes], pa.string())
    team_sizes = pa.array([size for _, size in sizes], pa.float64())
    return spark.createDataFrame(pa.table({"event": events, "team_size": team_sizes}))


def read_team_sizes(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read team sizes from a CSV file with a header. Malformed rows fail the job instead of defaulting to size 1."""
    return spark.read.csv(
        path,
        "event string, team_size double",
        delimiter,
        header=True,
        mode="FAILFAST",
        **QUOTING,
    )
