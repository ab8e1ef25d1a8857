"""Aggregation on high-cardinality keys, with per-task memory that does not grow with the table."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, when, xxhash64

from tabaudit.functions.aggregates import count_rows, sum_counts
from tabaudit.operators.joins import ROWS_PER_TASK, ROWS_PER_TASK_SETTING
from tabaudit.sources import storage
from tabaudit.workspace import task_count

# Inputs up to this size have few enough groups to fit in any task.
SMALL_TABLE_BYTES = 8 << 20
# Each row is held in two hash tables here, so the per-task row limit for joins is divided by this factor.
TASK_SHARE = 4
# A rollup key's rows may all be distinct, so its hot-key threshold is the per-task limit divided by this factor.
ROLLUP_KEY_SHARE = 10
SAMPLED_ROWS_PER_TASK = 200


@dataclass(frozen=True)
class Rollup:
    """A chain of re-aggregations, each applied to the previous result. Every step groups by at least ``keys``."""

    keys: Sequence[str]
    steps: Sequence[Callable[[DataFrame], DataFrame]]

    def apply(self, groups: DataFrame) -> DataFrame:
        """Apply the steps in order and return the final result."""
        for step in self.steps:
            groups = step(groups)
        return groups


def repartition_and_aggregate(
    df: DataFrame, keys: Sequence[str], *aggs: Column, then: Rollup | None = None
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggs)``, repartitioning large inputs by key first.

    Without this, a task holds every distinct key in its input split, which is many times the compressed size. Hot
    keys that would fill a task on their own are still combined map-side. An extra pass samples the input, but only
    to choose the partitioning; every row is aggregated.

    If ``then`` is given, apply that rollup to the aggregate. Rows are partitioned by the rollup keys, so all
    groupings share one shuffle. Only the rows of hot keys are shuffled again for each grouping.
    """
    spark = df.sparkSession
    rollup = then or Rollup(keys, [])

    def aggregate(input_df: DataFrame) -> DataFrame:
        return rollup.apply(input_df.groupBy(*keys).agg(*aggs))

    if df.isStreaming or not storage.total_size_exceeds(
        spark, df.inputFiles(), SMALL_TABLE_BYTES
    ):
        return aggregate(df)
    task_limit = math.ceil(
        int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))) / TASK_SHARE
    )
    key_limit = math.ceil(task_limit / ROLLUP_KEY_SHARE) if then else task_limit
    stride = max(key_limit // SAMPLED_ROWS_PER_TASK, 1)
    key_hash = xxhash64(*rollup.keys)
    sizes = (
        df.sample(1 / stride, seed=0)
        .groupBy(key_hash.alias("key"))
        .agg((count_rows() * stride).alias("rows"))
    )
    # Safe to collect: the number of hot keys is bounded by the number of tasks.
    estimated_rows, hot_keys = sizes.agg(
        sum_counts("rows"), collect_list(when(col("rows") > key_limit, col("key")))
    ).first()
    # Each rollup step holds another copy of a task's rows, so scale the partition count accordingly.
    num_partitions = max(math.ceil(estimated_rows / task_limit), task_count(spark)) * (
        1 + len(rollup.steps)
    )
    non_hot_agg = aggregate(
        df.where(~key_hash.isin(hot_keys)).repartition(num_partitions, *rollup.keys)
    )
    if not hot_keys:
        return non_hot_agg
    hot_rows = df.where(key_hash.isin(hot_keys))
    return non_hot_agg.union(
        then.apply(repartition_and_aggregate(hot_rows, keys, *aggs))
        if then
        else aggregate(hot_rows)
    )
