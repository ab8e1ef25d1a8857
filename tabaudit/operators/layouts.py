"""Layout detection for wide-format sheets: key columns followed by one block of month columns per measure."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    array_repeat,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    ifnull,
    lit,
    map_from_entries,
    min_by,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tabaudit.functions.cells import cell_at, clean_cells, filled_width
from tabaudit.functions.columns import first_match, alias_columns

MONTH_CELL = r"\A[0-9]{4}-[0-9]{2}\z"


def _find_header_rows(
    raw: DataFrame, sheet_keys: Sequence[str], max_row: int
) -> DataFrame:
    """Find each sheet's ``header`` and the row ``above`` it.

    The header is the row up to ``max_row`` with the most non-blank cells. Ties go to the earliest row.
    """
    candidate_rows = raw.where(col("row_no") <= max_row).withColumn(
        "cells", clean_cells("cells")
    )
    negated_cell_count = -size(array_compact("cells"))
    headers = candidate_rows.groupBy(*sheet_keys).agg(
        min_by("row_no", struct(negated_cell_count, "row_no")).alias("header_row"),
        map_from_entries(collect_list(struct("row_no", "cells"))).alias("top"),
    )
    return headers.selectExpr(
        *sheet_keys,
        "header_row",
        "top[header_row] AS header",
        "top[header_row - 1] AS above",
    )


def validate_wide_layout(
    raw: DataFrame,
    sheet_keys: Sequence[str],
    key_titles: Sequence[str],
    num_blocks: int,
    max_row: int = 4,
) -> DataFrame:
    """Return each sheet's ``header_row``, the ``periods`` of one block, and a ``refusal`` reason if it is invalid.

    A valid header has the key titles in order, followed by ``num_blocks`` identical sequences of labels.
    """
    num_keys = len(key_titles)
    labels = col("labels")
    periods = col("periods")
    num_labels = size("labels")
    error_conditions = {
        "no header among the top rows": col("header").isNull(),
        "key titles differ": F.slice("header", 1, num_keys) != lit(list(key_titles)),
        "no month columns": num_labels == 0,
        "month blocks differ in length": num_labels % num_blocks != 0,
        "month blocks differ in their labels": labels
        != flatten(array_repeat(periods, num_blocks)),
    }
    return (
        raw.select(*sheet_keys)
        .distinct()
        .join(_find_header_rows(raw, sheet_keys, max_row), list(sheet_keys), "left")
        .withColumn(
            "labels",
            F.slice(
                "header",
                num_keys + 1,
                greatest(filled_width("header") - num_keys, lit(0)),
            ),
        )
        .withColumn(
            "periods", F.slice(labels, 1, (num_labels / num_blocks).cast("int"))
        )
        .select(
            *sheet_keys,
            "header_row",
            "periods",
            first_match(error_conditions).alias("refusal"),
        )
    )


def _matching_column_positions(
    cells: str, condition: Callable[[Column], Column]
) -> Column:
    return array_compact(
        transform(cells, lambda cell, index: when(condition(cell), index + 1))
    )


def infer_wide_layout(
    raw: DataFrame, sheet_keys: Sequence[str], max_row: int = 6
) -> DataFrame:
    """Infer the layout of each sheet, returning one row per block of month columns.

    A block starts at each title in the row above the header. If there are no titles, a new block starts
    wherever the months stop increasing.
    """

    def get_label(col_no: Column) -> Column:
        return cell_at("header", col_no)

    def is_block_start(col_no: Column, index: Column) -> Column:
        return (index == 0) | (
            get_label(col_no) <= get_label(get("month_cols", index - 1))
        )

    def get_block_months(start: Column, index: Column) -> Column:
        end = ifnull(get("starts", index + 1), size("header") + 1)
        return transform(
            F.filter("month_cols", lambda col_no: (col_no >= start) & (col_no < end)),
            get_label,
        )

    title_positions = _matching_column_positions("above", lambda cell: cell.isNotNull())
    key_headers = F.slice(
        "header", 1, ifnull(array_min("month_cols") - 1, size("header"))
    )
    blocks = (
        _find_header_rows(raw, sheet_keys, max_row)
        .withColumn(
            "month_cols",
            _matching_column_positions("header", lambda cell: cell.rlike(MONTH_CELL)),
        )
        .withColumn(
            "starts",
            when(size(title_positions) > 0, title_positions).otherwise(
                F.filter("month_cols", is_block_start)
            ),
        )
        .withColumn("blocks", transform("starts", get_block_months))
        # A non-outer explode would make Spark infer a filter that re-evaluates the above expressions in its lambdas.
        .select("*", posexplode_outer("blocks").alias("index", "periods"))
        .where("index IS NOT NULL")
        .withColumn("first_col", get("starts", "index"))
    )
    return blocks.select(
        *sheet_keys,
        (col("index") + 1).alias("block_no"),
        "header_row",
        "first_col",
        *alias_columns(
            title=cell_at("above", col("first_col")),
            months=size("periods"),
            first_period=get("periods", 0),
            last_period=try_element_at("periods", lit(-1)),
            key_columns=size(array_compact(key_headers)),
            same_months=size(array_distinct("blocks")) == 1,
        ),
    )
