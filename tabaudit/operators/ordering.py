"""Operators that depend on row order within a source file.

A single file can be a large share of a table, so windows are partitioned by blocks of row positions to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_counts
from tabaudit.functions.columns import first_match, alias_columns
from tabaudit.operators.joins import join_lookup
from tabaudit.workspace import materialize

BLOCK_ROWS = 8192


def _block(position: str, block_rows: int) -> Column:
    return floor(col(position) / block_rows)


def head_per_source(
    df: DataFrame,
    source_keys: Sequence[str],
    position: str,
    n: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the first ``n`` rows of each source with a ``line_no`` and a ``truncated`` flag.

    Per-block row counts identify the blocks that contain those rows, so the other blocks need not be shuffled.
    """
    rows = df.withColumn("_block", _block(position, block_rows))
    source_window = Window.partitionBy(*source_keys)
    leading_blocks = (
        rows.groupBy(*source_keys, "_block")
        .count()
        .withColumn(
            "_before",
            F.sum("count").over(source_window.orderBy("_block")) - col("count"),
        )
        .withColumn("truncated", F.sum("count").over(source_window) > n)
        .where(col("_before") < n)
        .drop("count")
    )
    block_row_no = row_number().over(
        Window.partitionBy(*source_keys, "_block").orderBy(position)
    )
    return (
        join_lookup(rows, leading_blocks, [*source_keys, "_block"], "inner")
        .withColumn("line_no", (col("_before") + block_row_no).cast("int"))
        .where(col("line_no") <= n)
        .drop("_block", "_before")
    )


def check_order(
    df: DataFrame,
    source_keys: Sequence[str],
    position_columns: Sequence[str],
    sort_keys: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return rows whose keys equal (``duplicate``) or sort before (``out_of_order``) those of the previous row.

    ``position_columns`` defines the row order within a source and must end with a row number. The last row of
    each block is copied into the next block, so rows are also compared across block and sheet boundaries.
    """
    *sheet_keys, row_no = position_columns
    rows = df.select(
        *source_keys,
        struct(*sheet_keys, _block(row_no, block_rows).alias("block")).alias("block"),
        struct(*position_columns, struct(*sort_keys).alias("key")).alias("row"),
    )
    boundary_rows = (
        rows.groupBy(*source_keys, "block")
        .agg(F.max("row").alias("row"))
        .withColumn(
            "block",
            lead("block").over(Window.partitionBy(*source_keys).orderBy("block")),
        )
        .where("block IS NOT NULL")
    )
    block_window = Window.partitionBy(*source_keys, "block").orderBy(
        *[f"row.{column}" for column in position_columns]
    )
    return (
        rows.unionByName(boundary_rows)
        .withColumn("previous", lag("row").over(block_window))
        .where("row.key <= previous.key")
        .select(
            *source_keys,
            *[f"row.{column}" for column in position_columns],
            first_match(
                {"duplicate": expr("row.key = previous.key")}, "out_of_order"
            ).alias("fault"),
            *[
                col(f"previous.{column}").alias(f"previous_{column}")
                for column in position_columns
            ],
        )
    )


def blank_row_runs(
    df: DataFrame, source_keys: Sequence[str], position: str, has_data: Column
) -> DataFrame:
    """Count each source's data rows and its blank rows before and after the last data row."""
    # Aggregate each source's data rows into one row; only blank rows need their individual positions.
    row_counts = materialize(
        df.groupBy(*source_keys, when(~has_data, col(position)).alias("blank_at")).agg(
            *alias_columns(size=count_rows(), last=F.max(position))
        )
    )
    last_data_rows = row_counts.where("blank_at IS NULL").selectExpr(
        *source_keys, "last AS last_data_row"
    )
    interior_blank_count = sum_counts("size", col("blank_at") < col("last_data_row"))
    summary_aggs = alias_columns(
        data_rows=sum_counts("size", isnull("blank_at")),
        last_data_row=F.max("last_data_row"),
        interior_blank_rows=interior_blank_count,
        trailing_blank_rows=sum_counts("size", isnotnull("blank_at"))
        - interior_blank_count,
    )
    return (
        join_lookup(row_counts, last_data_rows, source_keys)
        .groupBy(*source_keys)
        .agg(*summary_aggs)
    )


def assign_parts(
    df: DataFrame, period: str, row_caps: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """For each group and row cap, assign consecutive months to numbered parts named ``first~last``.

    A new part starts when adding a month would exceed the cap. Months are never split, even if oversized.
    This requires a fold rather than a running sum, but the fold only processes one count per month.
    """

    def assign_month(plan: Column, month: Column) -> Column:
        previous = try_element_at(plan, lit(-1))
        part_row_count = previous["rows_before"] + previous["month_rows"]
        fits_in_part = part_row_count + month["month_rows"] <= col("row_cap")
        entry = alias_columns(
            period=month["period"],
            month_rows=month["month_rows"],
            part_no=when(fits_in_part, previous["part_no"]).otherwise(
                ifnull(previous["part_no"] + 1, lit(1))
            ),
            rows_before=when(fits_in_part, part_row_count).otherwise(0),
        )
        return array_append(plan, struct(*entry))

    empty_plan = array().cast(
        "array<struct<period: string, month_rows: bigint, part_no: int, rows_before: bigint>>"
    )
    part_window = Window.partitionBy(*by, "row_cap", "part_no")
    return (
        df.groupBy(*by, col(period).alias("period"))
        .agg(count_rows().alias("month_rows"))
        .groupBy(*by)
        .agg(sort_array(collect_list(struct("period", "month_rows"))).alias("months"))
        .withColumn("row_cap", explode(lit(list(row_caps)).cast("array<bigint>")))
        .select(*by, "row_cap", inline(aggregate("months", empty_plan, assign_month)))
        .select(
            *by,
            "row_cap",
            col("period").alias(period),
            "month_rows",
            "part_no",
            concat_ws(
                "~",
                F.min("period").over(part_window),
                F.max("period").over(part_window),
            ).alias("part_name"),
            F.sum("month_rows").over(part_window).alias("part_rows"),
        )
    )
