"""Ingest, export and unpivot wide tables, which have one row per key and one column per measure and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    coalesce,
    explode,
    lit,
    nullifzero,
    size,
    transform,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_count_columns, totals
from tabaudit.functions.cells import cell_at, has_text
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.dates import is_period
from tabaudit.functions.numbers import SEPARATORS_AND_SIGNS, or_zero, to_number
from tabaudit.functions.text import clean_text
from tabaudit.operators.aggregation import value_counts
from tabaudit.operators.cleaning import round_amounts
from tabaudit.operators.joins import join_lookup, union_sources
from tabaudit.operators.layouts import infer_wide_layout, validate_wide_layout
from tabaudit.operators.reconcile import reconcile_wide_long, assert_checks_passed
from tabaudit.operators.reshape import (
    explode_months,
    month_values,
    to_long,
    to_wide,
    wide_column,
)
from tabaudit.plans.catalog import query
from tabaudit.plans.retail.consolidation import consolidate, read_channel_mapping
from tabaudit.plans.retail.model import (
    MEASURES,
    SALES_KEYS,
    TITLE_BY_COLUMN,
    in_calendar,
)
from tabaudit.sources.sinks import releasing, write_json_reports, write_tables
from tabaudit.sources.tables import Tables, load
from tabaudit.workspace import (
    collect_distinct,
    materialize,
    new_run_folder,
    materialize_parquet,
)

WIDE_TABLE = "wide_monthly"
UNDATED_CELLS = "wide_undated_cells"
LAYOUTS = "wide_layouts"
FILE = ["source_file"]

# Maximum number of months for which three measure blocks fit within a worksheet's 16,384 columns.
MAX_MONTHS = 5459


def row_total(values: Column) -> Column:
    """Sum a row's array of monthly values, treating nulls as zero."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + or_zero(value))


def _month_positions(wanted: bool) -> Column:
    """Return the 1-based block position of each valid month's first occurrence, or all others if not ``wanted``."""

    def matching_position(label: Column, index: Column) -> Column:
        is_month = is_period(label) & (array_position("periods", label) == index + 1)
        return when(is_month == wanted, index + 1)

    return array_compact(transform("periods", matching_position))


def _parse_data_rows(raw: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse accepted files' data rows into string keys and a numeric array per measure, at positions ``month_no``."""
    keys = {
        key: clean_text(cell_at("cells", col_no))
        for col_no, key in enumerate(SALES_KEYS, 1)
    }

    def parse_block(block_index: int) -> Column:
        offset = size("periods") * block_index + len(keys)
        return transform(
            "month_no",
            lambda pos: to_number(cell_at("cells", offset + pos), SEPARATORS_AND_SIGNS),
        )

    return (
        join_lookup(
            raw.where(has_text(F.slice("cells", 1, len(keys)))), layouts, FILE, "inner"
        )
        .where("row_no > header_row")
        .withColumns(
            keys
            | {
                measure: parse_block(block_index)
                for block_index, measure in enumerate(MEASURES)
            }
        )
    )


def _with_month_positions(layouts: DataFrame, months: Sequence[str]) -> DataFrame:
    """Add a ``month_no`` array with each month's position in the file, or null where the month is missing."""
    month_array = lit(list(months)).cast("array<string>")
    positions = transform(
        month_array,
        lambda month: nullifzero(array_position("periods", month)).cast("int"),
    )
    return layouts.withColumn("month_no", positions)


def _explode_to_cells(rows: DataFrame) -> DataFrame:
    with_periods = rows.withColumn(
        "period", transform("month_no", lambda pos: cell_at("periods", pos))
    )
    cells = explode_months(
        with_periods, [*FILE, "row_no", *SALES_KEYS], ["month_no", "period"], MEASURES
    )
    return cells.select(*FILE, "row_no", "month_no", "period", *SALES_KEYS, *MEASURES)


def _collect_periods(layouts: DataFrame) -> list[str]:
    labels = layouts.select(explode("periods").alias("period"))
    return collect_distinct(labels.where(is_period("period")), "period", MAX_MONTHS)


def ingest_wide_sheets(
    raw: DataFrame, out_dir: str, months_only: bool = False
) -> DataFrame:
    """Ingest the first sheet of each valid wide file into one wide table and return every file's layout.

    Files may cover different months; the table covers their union. Cells under an invalid or duplicate month label
    are written to a separate table so that they do not block ingestion. With ``months_only``, such files are
    rejected instead. The layouts are also stored, with any rejection reason in ``refusal``.
    """
    raw = raw.where("sheet_no = 1").select(*FILE, "row_no", "cells")
    layouts = validate_wide_layout(
        raw, FILE, [TITLE_BY_COLUMN[key] for key in SALES_KEYS], len(MEASURES)
    )
    if months_only:
        label_error = when(
            size(_month_positions(False)) > 0, "labels are not distinct months"
        )
        layouts = layouts.withColumn("refusal", coalesce("refusal", label_error))
    layouts = materialize(layouts)
    accepted = layouts.where("refusal IS NULL")
    months = _collect_periods(accepted)
    columns = [
        f"{name}[{n}] AS {wide_column(name, month)}"
        for name in MEASURES
        for n, month in enumerate(months)
    ]
    with_invalid_labels = accepted.withColumn(
        "month_no", _month_positions(False)
    ).where("size(month_no) > 0")
    tables = {
        WIDE_TABLE: _parse_data_rows(
            raw, _with_month_positions(accepted, months)
        ).selectExpr(*FILE, "row_no", *SALES_KEYS, *columns),
        UNDATED_CELLS: _explode_to_cells(_parse_data_rows(raw, with_invalid_labels)),
        LAYOUTS: layouts,
    }
    stored = write_tables(tables, out_dir)

    row_totals = [
        row_total(month_values(measure, months)).alias(measure) for measure in MEASURES
    ]
    dated_totals = stored[WIDE_TABLE].select(
        "category", *alias_columns(row_count=lit(1)), *row_totals
    )
    amounts = union_sources([dated_totals, stored[UNDATED_CELLS]])
    reports = {
        "refused_files": layouts.where("refusal IS NOT NULL").select(*FILE, "refusal"),
        "undated_labels": round_amounts(
            stored[UNDATED_CELLS].groupBy(*FILE, "period").agg(*totals(MEASURES)),
            MEASURES,
        ),
        "categories": round_amounts(
            amounts.groupBy("category").agg(
                *sum_count_columns(["row_count"]), *totals(MEASURES)
            ),
            MEASURES,
        ),
        "channels": value_counts(stored[WIDE_TABLE], ["channel"]),
    }
    write_json_reports(reports, f"{out_dir}/reports")
    return stored[LAYOUTS]


def read_wide_cells(tables: Tables) -> DataFrame:
    """Read :func:`ingest_wide_sheets` output as one row per sheet row and populated position, with its source label."""
    layouts = tables.read(LAYOUTS).where("refusal IS NULL")
    months = _collect_periods(layouts)
    measure_arrays = [
        month_values(measure, months).alias(measure) for measure in MEASURES
    ]
    rows = tables.read(WIDE_TABLE).select(*FILE, "row_no", *SALES_KEYS, *measure_arrays)
    return _explode_to_cells(
        join_lookup(rows, _with_month_positions(layouts, months), FILE, "inner")
    ).unionByName(tables.read(UNDATED_CELLS))


def export_wide_table(
    monthly_sales: DataFrame, out_dir: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """Write the monthly aggregate in wide format and publish it if every month reconciles.

    Pivots on ``periods``, which defaults to all valid months in the data. Rows with a null or unlisted month
    have no target column, so they are quarantined and reported.
    """
    if periods is None:
        periods = collect_distinct(
            monthly_sales.where(is_period("period")), "period", MAX_MONTHS
        )
    included = monthly_sales.where(in_calendar(periods))
    quarantined = monthly_sales.where(~in_calendar(periods))
    # Each key has one row per month, so repartitioning by key causes no skew and both pivot steps share one shuffle.
    wide = to_wide(
        included.repartition(*SALES_KEYS), SALES_KEYS, "period", MEASURES, periods
    )
    with releasing({WIDE_TABLE: wide, "quarantine": quarantined}, out_dir) as stored:
        quarantine_totals = (
            stored["quarantine"]
            .groupBy("period")
            .agg(*alias_columns(row_count=count_rows()), *totals(MEASURES))
        )
        reports = {
            "reconciliation": reconcile_wide_long(
                stored[WIDE_TABLE], included, MEASURES, ["period"]
            ),
            "quarantined_periods": round_amounts(quarantine_totals, MEASURES),
        }
        reconciliation = write_json_reports(reports, f"{out_dir}/reports")[
            "reconciliation"
        ]
        assert_checks_passed(reconciliation, "wide columns differ from the aggregate")
    return stored[WIDE_TABLE]


@query
def wide_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks with months as columns into one typed wide table.

    Returns the stored data as one row per sheet row and populated month. Files with an unexpected header are
    rejected, and the reason is recorded.
    """
    out_dir = new_run_folder(spark, "wide_ingest")
    ingest_wide_sheets(Tables(spark, data_dir).sheets("wide"), out_dir)
    return read_wide_cells(Tables(spark, out_dir))


@query
def wide_layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the layout of wide workbooks to help diagnose unfamiliar or rejected files.

    One row per file and block of month columns, with its title, start column and period range.
    """
    return infer_wide_layout(
        Tables(spark, data_dir).sheets("wide").where("sheet_no = 1"), FILE
    )


@query
def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide table for analysis by month.

    One row per wide row and month with at least one non-null measure. Values are not aggregated.
    """
    return to_long(load(spark, data_dir, WIDE_TABLE), SALES_KEYS, MEASURES)


@query
def wide_long_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that unpivoting preserves each month's totals.

    One row per populated month and measure, with the sum of the wide column and the sum of the long rows.
    """
    wide = load(spark, data_dir, WIDE_TABLE)
    reconciliation = reconcile_wide_long(
        wide, to_long(wide, [], MEASURES), MEASURES, ["period"]
    )
    return round_amounts(reconciliation, ["wide_total", "long_total"])


@query
def wide_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish consolidated sales pivoted by month for business users.

    One row per key, with a column per measure and month with sales. Only rows without a valid month are quarantined.
    """
    monthly_sales = consolidate(
        load(spark, data_dir, "pos_detail"), read_channel_mapping(spark, data_dir)
    )
    return export_wide_table(
        materialize_parquet(monthly_sales), new_run_folder(spark, "wide_export")
    )
