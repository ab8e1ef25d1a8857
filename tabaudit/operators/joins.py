"""Null-safe joins with handling for skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    octet_length,
    struct,
    xxhash64,
)

from tabaudit.functions.aggregates import count_rows, sum_counts
from tabaudit.functions.columns import quoted
from tabaudit.workspace import materialize_with_metric

BROADCAST_BYTES_SETTING = "spark.tabaudit.broadcastBytes"
BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK_SETTING = "spark.tabaudit.rowsPerTask"
ROWS_PER_TASK = 2_000_000

# Broadcast size of one hot key: its hash, its task count and the row overhead.
HOT_KEY_BYTES = 32
# Large enough to estimate a hot key's row count to within a few percent.
SAMPLED_ROWS_PER_TASK = 1000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of each join key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup of unknown size with one row per key, such as a file or product code.

    The lookup is materialized and measured first. If it fits within ``spark.tabaudit.broadcastBytes``, it is
    broadcast to avoid a shuffle. Otherwise this falls back to :func:`salted_join`.
    """
    row_bytes = octet_length(struct("*").cast("string")) + 16 * len(lookup.columns)
    lookup, lookup_bytes = materialize_with_metric(lookup, sum_counts(row_bytes))
    if lookup_bytes <= _get_int_conf(df, BROADCAST_BYTES_SETTING, BROADCAST_BYTES):
        return join_on(df, broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join to a lookup of any size, salting hot keys to spread their rows across tasks.

    A key is hot if it exceeds ``spark.tabaudit.rowsPerTask`` rows. Its lookup row is replicated for each salt.
    Key counts are estimated from a sample, which only affects partitioning; every row is still joined.
    """
    key_hash = xxhash64(*(col(quoted(key)).cast("string") for key in keys))
    rows_per_task = _get_int_conf(df, ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    sample_weight = max(rows_per_task // SAMPLED_ROWS_PER_TASK, 1)
    sample = df.select(key_hash.alias("_key")).sample(1 / sample_weight, seed=0)
    key_counts = sample.groupBy("_key").agg(
        (count_rows() * sample_weight).alias("_rows")
    )
    hot_keys, hot_row_count = materialize_with_metric(
        key_counts.where(col("_rows") > rows_per_task), sum_counts("_rows")
    )
    if not hot_row_count:
        return join_on(df, lookup, keys, how)
    # There are fewer than hot_row_count / rows_per_task hot keys, so raising rows_per_task caps the broadcast size.
    rows_per_task = max(rows_per_task, hot_row_count * HOT_KEY_BYTES // BROADCAST_BYTES)
    task_counts = hot_keys.where(col("_rows") > rows_per_task).select(
        "_key", ceil(col("_rows") / rows_per_task).alias("_tasks")
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        with_task_counts = input_df.withColumn("_key", key_hash).join(
            broadcast(task_counts), "_key", "left"
        )
        return with_task_counts.withColumn("_salt", expr(salt_expr)).drop(
            "_key", "_tasks"
        )

    salted_df = add_salt(df, "spark_partition_id() % ifnull(_tasks, 1)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, ifnull(_tasks, 1) - 1))")
    return join_on(salted_df, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _get_int_conf(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_aggregates(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that each have at most one row per ``by`` key, as a full outer join in a single shuffle."""
    unioned = union_sources(dfs)
    metric_aggs = [
        expr(f"max({quoted(name)}) AS {quoted(name)}")
        for name in unioned.columns
        if name not in by
    ]
    return unioned.groupBy(*by).agg(*metric_aggs)


def with_group_total(
    df: DataFrame, column: str, by: Sequence[str], output_column: str
) -> DataFrame:
    """Add the group total of ``column`` to each row. Unlike a window, this does not force a group into one task."""
    group_totals = df.groupBy(*by).agg(F.sum(column).alias(output_column))
    return (
        join_on(df, group_totals, by, "left")
        if by
        else df.withColumn(output_column, group_totals.scalar())
    )
