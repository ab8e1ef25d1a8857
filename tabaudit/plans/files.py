"""Inventory, extraction and previews of incoming files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_join, col, lit, size

from tabaudit.functions.cells import cell_at, clean_cells, non_blank_cells
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.text import contains_any
from tabaudit.operators.headers import conform_columns, first_row_bindings
from tabaudit.operators.mapping import load_mapping
from tabaudit.operators.ordering import head_per_source
from tabaudit.operators.ranking import LIST_SEPARATOR
from tabaudit.operators.reconcile import assert_checks_passed
from tabaudit.plans.catalog import query
from tabaudit.sources.delimited import delimited_fields, read_delimited
from tabaudit.sources.inbox import (
    WORKBOOK_PATTERN,
    get_latest_files,
    file_name,
    list_sources,
    filter_files_by_pattern,
    read_folder,
)
from tabaudit.sources.sinks import write_json_reports, write_table
from tabaudit.sources.tables import load
from tabaudit.sources.workbooks import read_workbooks, unreadable_files, workbook_cells
from tabaudit.workspace import new_run_folder

# File name fragments that identify the duplicate detector's outputs, which must not be re-ingested.
PREVIOUS_OUTPUTS = ("duplicate_analysis",)
INVENTORY_FRAGMENTS = ("south", "2024-")

# Lookup files come from Chinese-locale systems; all other files come from Western-locale systems.
LOOKUP_FOLDER = "lookups/"
FALLBACK_ENCODINGS = {LOOKUP_FOLDER: "gbk", "": "cp1252"}

PREVIEW_ROWS = 3000


def report_unreadable(df: DataFrame, out_dir: str) -> DataFrame:
    """Write a report of unreadable files and their errors, and return the input unchanged."""
    write_json_reports({"unreadable_files": unreadable_files(df)}, out_dir)
    return df


def _unpack_workbooks(
    files: DataFrame, pattern: str, report_dir: str, max_rows: int | None = None
) -> DataFrame:
    workbooks = filter_files_by_pattern(files, pattern).where(
        ~contains_any(file_name(), PREVIOUS_OUTPUTS)
    )
    parsed = report_unreadable(
        read_workbooks(get_latest_files(workbooks), rows=max_rows), report_dir
    )
    readable = parsed.where("error IS NULL")
    return readable.selectExpr(
        "file_path AS source_file", "sheet_no", "sheet", "row_no", "cells"
    )


def unpack_sheets(
    files: DataFrame, dataset: str, out_dir: str, pattern: str = WORKBOOK_PATTERN
) -> None:
    """Overwrite one dataset partition of ``sheet_rows`` with the latest version of each matching workbook."""
    sheets = _unpack_workbooks(files, pattern, f"{out_dir}/reports/{dataset}")
    write_table(sheets, f"{out_dir}/sheet_rows.parquet/dataset={dataset}")


def preview_sheets(
    files: DataFrame, max_rows: int, out_dir: str, pattern: str = WORKBOOK_PATTERN
) -> DataFrame:
    """Write the first ``max_rows`` rows of each sheet to ``sheet_previews``, flagging ``truncated`` sheets.

    No job reads that table, so a preview cannot be mistaken for the full data.
    """
    first_rows = _unpack_workbooks(
        files, pattern, f"{out_dir}/reports/previews", max_rows + 1
    )
    previews = head_per_source(
        first_rows, ["source_file", "sheet_no"], "row_no", max_rows
    )
    return write_table(previews, f"{out_dir}/sheet_previews.parquet")


def _extract_lookup_pairs(df: DataFrame, header: bool = False) -> DataFrame:
    """Extract the first two columns. Row 1 is kept by default: a header never matches, but skipping may lose a pair."""
    pairs = df.where(col("row_no") > int(header))
    return pairs.select(
        "file_path",
        *alias_columns(orig=cell_at("cells", 1), mapped=cell_at("cells", 2)),
    )


def read_lookup_file(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str] = (),
    header: bool = False,
) -> DataFrame:
    """Read ``(orig, mapped)`` pairs from a CSV file or a workbook's first sheet.

    Uses the two ``column_names`` if given. Otherwise uses the first two columns, skipping row 1 if ``header`` is set.
    """
    file_df = read_folder(spark, path)
    encodings = {"": FALLBACK_ENCODINGS[LOOKUP_FOLDER]}
    rows = (
        read_workbooks(file_df, sheets=1)
        if path.endswith(".xlsx")
        else read_delimited(file_df, encodings)
    )
    assert_checks_passed(
        rows.selectExpr("error", "error IS NULL AS passed"), f"{path} cannot be read"
    )
    if not column_names:
        return _extract_lookup_pairs(rows, header).select("orig", "mapped")
    bindings = first_row_bindings(rows, ["file_path"], clean_cells("cells"))
    missing = bindings.select(
        array_except(lit(list(column_names)), "columns").alias("missing")
    )
    assert_checks_passed(
        missing.withColumn("passed", size("missing") == 0), f"{path} lacks a column"
    )
    column_mapping = {"orig": column_names[:1], "mapped": column_names[1:]}
    return conform_columns(rows, bindings, ["file_path"], column_mapping).select(
        "orig", "mapped"
    )


def _load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "inbox_files").where(col("file_path").endswith(".csv"))


@query
def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that ingestion would read, without parsing them.

    One row per workbook path, using its latest version. Lock files and the duplicate detector's outputs are
    excluded because they are not inputs.
    """
    return list_sources(
        load(spark, data_dir, "inbox_files"),
        include=INVENTORY_FRAGMENTS,
        exclude=PREVIOUS_OUTPUTS,
    )


@query
def workbook_cell_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw cell values from every workbook, for tracing a value back to its source cell.

    One row per non-empty cell of every file version, including superseded ones. A corrupt file yields a single
    ``unreadable`` row, and its error is written to a report.
    """
    workbooks = filter_files_by_pattern(load(spark, data_dir, "inbox_files"))
    return workbook_cells(
        report_unreadable(
            read_workbooks(workbooks), new_run_folder(spark, "workbook_cells")
        )
    )


@query
def delimited_file_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode CSV files with Chinese and Western encodings into a single table.

    One row per field, including headers, with the file's detected encoding. Files that cannot be decoded are
    listed in a report.
    """
    records = read_delimited(_load_csv_files(spark, data_dir), FALLBACK_ENCODINGS)
    return delimited_fields(
        report_unreadable(records, new_run_folder(spark, "delimited_fields"))
    )


@query
def lookup_file_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inbox's two-column lookup files before they are used in joins.

    One row per file and source value, using the file's latest version. A value with conflicting targets is
    flagged and maps to null. Row 1 is included, since a header cannot be distinguished from a mapping.
    """
    files = _load_csv_files(spark, data_dir).where(
        col("file_path").startswith(LOOKUP_FOLDER)
    )
    return load_mapping(
        _extract_lookup_pairs(
            read_delimited(get_latest_files(files), FALLBACK_ENCODINGS)
        ),
        by=["file_path"],
    )


@query
def sheet_head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview sheets as plain text for manual inspection.

    Returns the first 3,000 rows of each sheet; ``truncated`` indicates that the sheet has more.
    """
    sheet_keys = ["dataset", "source_file", "sheet_no"]
    preview = head_per_source(
        load(spark, data_dir, "sheet_rows"), sheet_keys, "row_no", PREVIEW_ROWS
    )
    row_text = array_join(non_blank_cells("cells"), LIST_SEPARATOR)
    return preview.select(
        *sheet_keys, "row_no", "line_no", row_text.alias("row_text"), "truncated"
    )
