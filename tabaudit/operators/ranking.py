"""Row numbering and top-k operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from tabaudit.functions.aggregates import count_rows, sum_counts, total
from tabaudit.functions.columns import ColumnOrName, as_column, alias_columns
from tabaudit.operators.joins import join_on, union_sources
from tabaudit.workspace import materialize

LIST_LENGTH = 6
LIST_SEPARATOR = " | "


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "line_no",
    size: str = "",
) -> DataFrame:
    """Number the rows of each group from 1, and optionally add the group's row count as ``size``.

    Rows are range-partitioned, so a large group spans many tasks. Each task numbers its rows locally, and
    the numbers are then offset by the group's row count in preceding partitions. Without grouping columns
    the output is already sorted, so it can be written without another sort.
    """
    sort_keys = [*by, *order]
    return number_sorted_rows(
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        by,
        name,
        size,
    )


def number_sorted_rows(
    df: DataFrame, by: Sequence[str] = (), name: str = "line_no", size: str = ""
) -> DataFrame:
    """Number globally sorted rows like :func:`number_rows`, using their existing partitioning."""
    indexed = materialize(
        df.selectExpr(
            "*",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _place",
        )
    )
    # A group has at most one summary row per partition, which bounds this window and the broadcast below.
    group_window = Window.partitionBy(*by)
    partition_stats = indexed.groupBy("_run", *by).agg(
        *alias_columns(_last=F.max("_place"), _rows=count_rows())
    )
    offsets = partition_stats.select(
        "_run",
        *by,
        (F.sum("_rows").over(group_window.orderBy("_run")) - col("_last")).alias(
            "_shift"
        ),
        *([F.sum("_rows").over(group_window).alias(size)] if size else []),
    )
    with_offsets = join_on(
        indexed,
        offsets if by else broadcast(materialize(offsets)),
        ["_run", *by],
        "left",
    )
    return with_offsets.withColumn(name, expr("_place + _shift")).drop(
        "_run", "_place", "_shift"
    )


def top_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    k: int,
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, or of the whole table, with a 1-based ``rank``.

    For small ``k``, Spark keeps only ``k`` rows per group and task before the shuffle.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = number_rows(df, order, by, rank).where(col(rank) <= k)
        return ranked.withColumn(rank, col(rank).cast("int"))
    if not by:
        df = df.orderBy(*order).limit(k)
    return df.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).where(col(rank) <= k)


def top_values(
    df: DataFrame, value: str, k: int, by: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Return the ``k`` most frequent values per group with their ``row_count``, breaking ties by ascending value."""
    counts = df.groupBy(*by, value).agg(count_rows().alias("row_count"))
    return top_rows(counts, [desc("row_count"), value], k, by, rank)


def top_with_remainder(
    df: DataFrame,
    value: str,
    weight: str,
    k: int,
    by: Sequence[str],
    rank: str,
    count: str,
) -> DataFrame:
    """Return the top ``k`` values per group by weight, plus a row of rank ``k + 1`` that totals any others."""
    values = df.withColumn(count, lit(1).cast("bigint"))
    top_k = top_rows(values, [desc(weight), value], k, by, rank)
    negated_top_k = top_k.select(
        *by, (-col(weight)).alias(weight), (-col(count)).alias(count)
    )
    remainder = (
        union_sources([values, negated_top_k])
        .groupBy(*by)
        .agg(sum_counts(count).alias(count), total(weight).alias(weight))
        .where(col(count) > 0)
        .withColumn(rank, lit(k + 1))
    )
    return union_sources([top_k, remainder]).select(*by, rank, value, count, weight)


def concat_group_values(
    df: DataFrame,
    by: Sequence[str],
    text: ColumnOrName,
    name: str,
    order: Sequence[ColumnOrName] = (),
    max_values: int = LIST_LENGTH,
    separator: str = LIST_SEPARATOR,
) -> DataFrame:
    """Concatenate the first ``max_values`` strings of each group, sorted by ``order`` or ascending by default."""
    ranked = top_rows(df, order or [text], max_values, by, "_rank")
    entries = sort_array(collect_list(struct("_rank", as_column(text).alias("text"))))
    return ranked.groupBy(*by).agg(array_join(entries["text"], separator).alias(name))


def upper_median(
    df: DataFrame, value: str, tiebreaker: str, by: Sequence[str], name: str
) -> DataFrame:
    """Return the exact upper median per group. ``tiebreaker`` spreads equal values across partitions."""
    values = df.where(col(value).isNotNull()).select(*by, value, tiebreaker)
    ranked = number_rows(values, [value, tiebreaker], by, name="_rank", size="_size")
    return ranked.where("_rank = _size DIV 2 + 1").select(*by, col(value).alias(name))
