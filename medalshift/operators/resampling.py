"""Bootstrap confidence intervals and a permutation test for medal growth.

Both resample from a pool of gains that may be too large for one task. Gains are first reduced to value counts,
and the distinct values are split into blocks. Each resample's draws are allocated to blocks, then to the values
in each block. This gives the same distribution as sampling from the whole pool, while no task holds more than
one block. Seeds and sums are independent of partitioning, so results are deterministic across reruns and retries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from medalshift.config import DEFAULTS, Weights
from medalshift.functions.aggregates import exact_sum
from medalshift.functions.columns import gain, ratio
from medalshift.functions.kernels import allocate_draws
from medalshift.operators.growth import region_group
from medalshift.operators.panel import RATES
from medalshift.operators.relational import repartition_across_cores
from medalshift.sources.scratch import materialize

GAINS_PER_BLOCK = 1_000
TESTED_GROUPS = ["bloc", "cohort"]


def event_gains(rates: DataFrame, weights: Weights = DEFAULTS.weights) -> DataFrame:
    """Sum the gain (``post`` rate minus baseline) per region and event, using rows that have all three rates."""
    complete_rates = rates.dropna(subset=RATES)
    return complete_rates.groupBy("region", "event").agg(
        exact_sum(gain("rate", weights)).alias("gain")
    )


def bootstrap_growth(
    gains: DataFrame,
    num_resamples: int = 1_000,
    seed: int = 0,
    block_size: int = GAINS_PER_BLOCK,
) -> DataFrame:
    """Sum each region's gains and bootstrap its events for a standard error and 95% confidence interval."""
    gain_counts = gains.groupBy(col("region").alias("pool"), "gain").agg(
        F.count("*").alias("copies")
    )
    pools = materialize(gain_counts).withColumn("draws", col("copies"))
    observed = pools.groupBy("pool").agg(
        F.sum("copies").alias("events"),
        exact_sum(expr("gain * copies")).alias("growth"),
    )
    totals = resample_totals(pools, num_resamples, seed, block_size, replace=True)
    distributions = totals.groupBy("pool").agg(
        sort_array(collect_list("total")).alias("totals"),
        (exact_sum("total") / num_resamples).alias("mean"),
    )
    tail_rank = max(num_resamples // 40, 1)
    return observed.join(distributions, "pool").selectExpr(
        "pool AS region",
        "events",
        "growth",
        "sqrt(aggregate(totals, 0D, (squares, total) -> squares + pow(total - mean, 2)) / size(totals))"
        " AS std_error",
        f"element_at(totals, {tail_rank}) AS low",
        f"element_at(totals, -{tail_rank}) AS high",
    )


def permutation_test(
    gains: DataFrame,
    bloc_label: str = DEFAULTS.bloc_label,
    cohort: Sequence[str] = DEFAULTS.cohort,
    num_resamples: int = 4_000,
    seed: int = 0,
    block_size: int = GAINS_PER_BLOCK,
) -> DataFrame:
    """Test whether the bloc and the cohort each differ in mean gain from the regions in neither group.

    ``p_value`` is the fraction of permutations whose absolute mean difference is at least the observed one. Its
    standard error is at most ``0.5 / sqrt(num_resamples)``. Both it and ``mean_gap`` are null if a sample is empty.
    """
    gain_counts = gains.groupBy(
        region_group(bloc_label, cohort).alias("side"), "gain"
    ).count()
    pools = materialize(
        gain_counts.withColumn("pool", explode(lit(TESTED_GROUPS)))
        .filter("side IN (pool, 'other')")
        .groupBy("pool", "gain")
        .agg(
            expr("sum(count) AS copies"),
            expr("sum(IF(side = pool, count, 0)) AS draws"),
        )
    )
    observed = pools.groupBy("pool").agg(
        expr("sum(draws) AS n_group"),
        expr("sum(copies - draws) AS n_other"),
        exact_sum(expr("gain * draws")).alias("group_total"),
        exact_sum(expr("gain * copies")).alias("pool_total"),
    )
    is_as_extreme = F.abs(_mean_difference("total")) >= F.abs("mean_gap") - 1e-9
    p_values = (
        resample_totals(pools, num_resamples, seed, block_size, replace=False)
        .join(observed.withColumn("mean_gap", _mean_difference("group_total")), "pool")
        .groupBy("pool", "n_group", "n_other", "mean_gap")
        .agg(avg(is_as_extreme.cast("int")).alias("p_value"))
    )
    groups = gains.sparkSession.range(1, numPartitions=1).select(
        explode(lit(TESTED_GROUPS)).alias("pool")
    )
    return (
        groups.join(p_values, "pool", "left")
        .fillna(0, ["n_group", "n_other"])
        .withColumnRenamed("pool", "region_group")
    )


def resample_totals(
    pools: DataFrame, num_resamples: int, seed: int, block_size: int, replace: bool
) -> DataFrame:
    """Return the ``total`` sampled gain for each ``pool`` and resample index (``redraw``).

    ``pools`` has one row per pool and distinct ``gain``, with its frequency in ``copies``. The sample size is
    the sum of the pool's ``draws``.
    """

    def allocate_to_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pool = pa.Table.from_batches(batches).sort_by("block")
        sample_sizes = np.full(num_resamples, pool["draws"].to_numpy().sum())
        quotas = allocate_draws(
            pool["seed"][0].as_py(), sample_sizes, pool["copies"].to_numpy(), replace
        )
        for pool_name, block_id, quota in zip(
            pool["pool"], pool["block"], quotas, strict=True
        ):
            yield pa.record_batch(
                {"pool": [pool_name], "block": [block_id], "quota": [quota]}
            )

    def sample_block(block: pa.Table, allocation: pa.Table) -> pa.Table:
        block, quota = block.sort_by("gain"), allocation["quota"][0].values.to_numpy()
        counts = allocate_draws(
            block["seed"][0].as_py(), quota, block["copies"].to_numpy(), replace
        )
        block_sums = sum(
            value * count
            for value, count in zip(block["gain"].to_numpy(), counts, strict=True)
        )
        return pa.table(
            {
                "pool": pa.repeat(block["pool"][0], num_resamples),
                "redraw": np.arange(num_resamples),
                "part": block_sums,
            }
        )

    block_counts = pools.groupBy("pool").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    blocked = pools.join(block_counts, "pool").withColumn(
        "block", expr("pmod(xxhash64(gain), blocks)")
    )
    quotas = (
        blocked.groupBy("pool", "block")
        .agg(F.sum("copies").alias("copies"), F.sum("draws").alias("draws"))
        .withColumn("seed", xxhash64(lit(seed), "pool"))
        .groupBy("pool")
        .applyInArrow(
            allocate_to_blocks, "pool string, block bigint, quota array<bigint>"
        )
    )
    seeded = blocked.select(
        "pool",
        "block",
        "gain",
        "copies",
        xxhash64(lit(seed), "pool", "block").alias("seed"),
    )
    left, right = (
        repartition_across_cores(df, "pool", "block").groupBy("pool", "block")
        for df in (seeded, quotas)
    )
    partial_sums = left.cogroup(right).applyInArrow(
        sample_block, "pool string, redraw bigint, part double"
    )
    return partial_sums.groupBy("pool", "redraw").agg(exact_sum("part").alias("total"))


def _mean_difference(total_col: str) -> Column:
    return ratio(total_col, "n_group") - ratio(
        col("pool_total") - col(total_col), "n_other"
    )
