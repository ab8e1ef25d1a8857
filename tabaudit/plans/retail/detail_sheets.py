"""Ingest and profile raw sales sheets with shifted, reordered or missing headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    bool_or,
    col,
    count_distinct,
    count_if,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_count_columns
from tabaudit.functions.cells import clean_cells, non_blank_cells, has_text
from tabaudit.functions.columns import any_of, first_match, alias_columns
from tabaudit.functions.dates import normalize_month
from tabaudit.functions.numbers import SEPARATORS_AND_SIGNS, or_zero, to_number
from tabaudit.operators.aggregation import control_totals
from tabaudit.operators.cleaning import coerce_numbers, round_amounts
from tabaudit.operators.coverage import period_overlap
from tabaudit.operators.headers import (
    conform_columns,
    detect_headers,
    first_row_bindings,
    match_headers,
)
from tabaudit.operators.profiling import measure_quality_aggs
from tabaudit.operators.quality import attribute_drift
from tabaudit.operators.ranking import LIST_SEPARATOR
from tabaudit.plans.catalog import publish, query
from tabaudit.plans.retail.model import (
    DETAIL_TITLES,
    MEASURES,
    PROVENANCE_COLUMNS,
    SALES_KEYS,
    TITLE_BY_COLUMN,
)
from tabaudit.sources.tables import DETAIL_AMOUNT_COLUMNS, DETAIL_TEXT_COLUMNS, Tables
from tabaudit.workspace import materialize, materialize_parquet

SHEET_KEYS = ["source_file", "sheet_no"]
LINE_COLUMNS = (*PROVENANCE_COLUMNS, *DETAIL_TEXT_COLUMNS, *DETAIL_AMOUNT_COLUMNS)

# Maximum column count of a product lookup sheet, used to distinguish it from a sales sheet.
MAX_LOOKUP_COLUMNS = 6
# Substring common to all date column headers.
DATE_KEYWORD = "日期"


def bind_headers(raw: DataFrame) -> DataFrame:
    """Return the header binding for each sheet detected as a sales export."""
    return detect_headers(raw, SHEET_KEYS, DETAIL_TITLES)


def _extract_columns(
    raw: DataFrame, bindings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return conform_columns(
        raw.select(*PROVENANCE_COLUMNS, "cells"), bindings, SHEET_KEYS, columns
    )


def ingest_detail(raw: DataFrame, bindings: DataFrame) -> DataFrame:
    """Parse rows into typed sales lines with provenance. Unparseable values become null; blank rows are dropped."""
    lines = _extract_columns(
        raw.where(has_text("cells")), bindings, list(DETAIL_TITLES.values())
    )
    return (
        coerce_numbers(lines, DETAIL_AMOUNT_COLUMNS, SEPARATORS_AND_SIGNS)
        .withColumn("period", normalize_month("date_raw"))
        .select(*LINE_COLUMNS)
    )


def classify_sheets(raw: DataFrame, bindings: DataFrame) -> DataFrame:
    """Classify each sheet as ``ok``, ``empty`` or ``skipped`` (non-empty but with no detected header)."""
    missing_count = size(array_except(lit(list(DETAIL_TITLES.values())), "columns"))
    headers = bindings.select(
        *SHEET_KEYS, "header_row", missing_count.cast("bigint").alias("missing_titles")
    )
    status_conditions = {"ok": isnotnull("header_row"), "skipped": col("has_text")}
    return (
        raw.groupBy(*SHEET_KEYS)
        .agg(bool_or(has_text("cells")).alias("has_text"))
        .join(headers, SHEET_KEYS, "left")
        .select(
            *SHEET_KEYS,
            first_match(status_conditions, "empty").alias("status"),
            "header_row",
            "missing_titles",
        )
    )


def _sheet_quality_metrics(lines: DataFrame) -> DataFrame:
    has_blank_key = any_of(isnull(key) for key in SALES_KEYS)
    key_metrics = lines.groupBy(*SHEET_KEYS, *SALES_KEYS).agg(
        *alias_columns(
            data_rows=count_rows(),
            distinct_keys=lit(1),
            blank_key_rows=count_if(has_blank_key),
        ),
        *measure_quality_aggs(MEASURES),
    )
    return key_metrics.groupBy(*SHEET_KEYS).agg(
        *sum_count_columns(key_metrics.drop(*SHEET_KEYS, *SALES_KEYS).columns)
    )


def inspect_sheets(raw: DataFrame) -> dict[str, DataFrame]:
    """Build reports on sheet quality, row counts per sheet and month, months in multiple files, and control totals."""
    bindings = materialize(bind_headers(raw))
    lines = materialize_parquet(
        ingest_detail(raw, bindings).select(
            *SHEET_KEYS, "period", *SALES_KEYS, *MEASURES
        )
    )
    quality_metrics = _sheet_quality_metrics(lines)
    metric_exprs = {
        name: when(isnotnull("header_row"), or_zero(name))
        for name in quality_metrics.drop(*SHEET_KEYS).columns
    }
    dated_lines = lines.where("period IS NOT NULL")
    return {
        "sheets": classify_sheets(raw, bindings)
        .join(quality_metrics, SHEET_KEYS, "left")
        .withColumns(metric_exprs),
        "sheet_months": lines.groupBy(*SHEET_KEYS, "period").agg(
            count_rows().alias("row_count")
        ),
        "months_in_several_files": period_overlap(
            dated_lines, "period", "source_file"
        ).where("file_count > 1"),
        "control_totals": round_amounts(
            control_totals(lines, ["period"], MEASURES), MEASURES
        ),
    }


def extract_master(raw: DataFrame) -> DataFrame:
    """Extract one ``master_name`` per item code from the embedded lookup sheets, keeping the first entry."""
    titles = {
        "item_code": [TITLE_BY_COLUMN["item_code"]],
        "master_name": [TITLE_BY_COLUMN["system_name"]],
    }
    lookup_bindings = first_row_bindings(raw, SHEET_KEYS, clean_cells("cells")).where(
        (size(array_compact("columns")) <= MAX_LOOKUP_COLUMNS)
        & array_contains("columns", TITLE_BY_COLUMN["item_code"])
    )
    entries = conform_columns(raw, lookup_bindings, SHEET_KEYS, titles).dropna(
        subset=list(titles)
    )
    first_entry = F.min(struct(*PROVENANCE_COLUMNS, "master_name"))
    return entries.groupBy("item_code").agg(
        *alias_columns(
            master_name=first_entry["master_name"],
            source_file=first_entry["source_file"],
            entries=count_rows(),
            names=count_distinct("master_name"),
        )
    )


def list_lookup_sheets(raw: DataFrame) -> DataFrame:
    """List narrow sheets with an item code column and no date column, with headers and row and distinct code counts."""
    titles = non_blank_cells("cells")
    is_lookup = (
        (size(titles) <= MAX_LOOKUP_COLUMNS)
        & array_contains(titles, TITLE_BY_COLUMN["item_code"])
        & ~exists(titles, lambda title: title.contains(DATE_KEYWORD))
    )
    headers = materialize(raw.where("row_no = 1").where(is_lookup))
    bindings = first_row_bindings(headers, SHEET_KEYS, clean_cells("cells"))
    entries = conform_columns(
        raw, bindings, SHEET_KEYS, {"item_code": [TITLE_BY_COLUMN["item_code"]]}
    )
    sheet_counts = entries.groupBy(*SHEET_KEYS).agg(
        *alias_columns(row_count=count_rows(), codes=count_distinct("item_code"))
    )
    header_exprs = alias_columns(
        headers=array_join(titles, LIST_SEPARATOR),
        has_name=array_contains(titles, TITLE_BY_COLUMN["system_name"]),
    )
    return (
        headers.select(*SHEET_KEYS, "sheet", *header_exprs)
        .join(sheet_counts, SHEET_KEYS, "left")
        .fillna(0)
    )


@query
def detail_sheet_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each raw sales sheet before downstream use.

    Returns one row per sheet, with null counts where no header was detected. Also publishes reports on monthly
    row counts, months in multiple files and control totals.
    """
    return publish(
        "sheet_inspection", inspect_sheets(Tables(spark, data_dir).sheets("detail"))
    )


@query
def detail_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse previously extracted sales sheets using the same rules as workbook ingestion.

    Returns one typed row per non-blank line, with its source file, sheet and row number.
    """
    raw = Tables(spark, data_dir).sheets("detail")
    return ingest_detail(raw, bind_headers(raw))


@query
def detail_header_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header-to-column mapping to help diagnose empty or incorrect sales columns.

    Returns one row per header cell with its matched column, plus one per expected header missing from the sheet.
    If a header is duplicated, only the leftmost is used.
    """
    return match_headers(
        bind_headers(Tables(spark, data_dir).sheets("detail")),
        SHEET_KEYS,
        DETAIL_TITLES,
    )


@query
def detail_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable cells for the stores to correct.

    Returns one row per non-blank date or amount cell that ingestion coerces to null, with its position and text.
    """
    raw = Tables(spark, data_dir).sheets("detail")
    parse_exprs = {"date_raw": normalize_month("date_raw")}
    parse_exprs |= {
        column: to_number(column, SEPARATORS_AND_SIGNS)
        for column in DETAIL_AMOUNT_COLUMNS
    }
    rejects = array(
        *[when(parsed.isNull(), col(column)) for column, parsed in parse_exprs.items()]
    )
    rejects_by_column = map_from_arrays(lit(list(parse_exprs)), rejects)
    return (
        _extract_columns(raw, bind_headers(raw), list(parse_exprs))
        .select(
            *PROVENANCE_COLUMNS,
            explode(rejects_by_column).alias("column_name", "cell_text"),
        )
        .where("cell_text IS NOT NULL")
    )


@query
def product_master_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product master, which exists only as small lookup sheets in the sales workbooks.

    Returns one row per item code, using the name from its first entry. ``names`` > 1 indicates conflicting entries.
    """
    return extract_master(Tables(spark, data_dir).sheets("detail"))


@query
def sheet_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item codes with conflicting attributes within a sheet, which renames over time cannot explain.

    Returns one row per sheet, code and attribute (name or category) with multiple values.
    """
    raw = Tables(spark, data_dir).sheets("detail")
    attributes = ["item_name", "category"]
    lines = _extract_columns(raw, bind_headers(raw), ["item_code", *attributes]).where(
        "item_code IS NOT NULL"
    )
    return attribute_drift(lines, [*SHEET_KEYS, "item_code"], attributes)


@query
def lookup_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product lookup sheets embedded in the sales workbooks.

    Returns one row per lookup sheet, including those with no name column or no entries.
    """
    return list_lookup_sheets(Tables(spark, data_dir).sheets("detail"))
