"""Ingest the duplicate detector's output files into the tables used to audit it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    count_if,
    explode,
    lit,
    substring_index,
    transform,
    when,
)

from tabaudit.functions.aggregates import count_rows
from tabaudit.functions.cells import filled_width, has_text
from tabaudit.functions.columns import first_match, alias_columns
from tabaudit.functions.numbers import to_number
from tabaudit.functions.text import contains_any, text_or_empty
from tabaudit.operators.headers import (
    conform_columns,
    first_row_bindings,
    normalize_aliases,
    normalize_headers,
)
from tabaudit.operators.ranking import LIST_SEPARATOR
from tabaudit.plans.catalog import query
from tabaudit.plans.files import PREVIOUS_OUTPUTS
from tabaudit.sources.delimited import read_delimited
from tabaudit.sources.inbox import (
    get_latest_files,
    file_folder,
    file_name,
    get_latest_file_ids,
    filter_files_by_pattern,
)
from tabaudit.sources.sinks import write_json_reports, write_table
from tabaudit.sources.tables import load
from tabaudit.sources.unpack import ARRIVAL_KEYS
from tabaudit.sources.workbooks import read_workbooks, unreadable_files
from tabaudit.workspace import materialize, new_run_folder

DETAILS_FRAGMENT = "duplicate_details"
DETAILS_ENCODING = "cp1252"

# Maps each flagged_rows column to its header aliases across detector versions, in order of preference.
DETAILS_HEADERS = {
    "duplicate_set_key": ["Duplicate_Set_Key", "TKT_SET_NUM"],
    "source_file": ["source_file"],
    "tkt_num": ["tkt_num"],
    "coupon_number": ["coupon_number"],
    "flight_no": ["flight_no"],
    "flight_date": ["flight_date"],
    "flight_month": ["Month", "Flight YearMonth"],
    "total_amount": ["Total Amount(HKD)", "Total Amount HKD", "Total Amount"],
    "proposed_adjustment": ["proposed_adjustment"],
}
# Sheet name substrings used to classify the sheets of a summary workbook.
SHEET_KINDS = ("summary pivot", "validation", "rate range")


def _dataset_folder() -> Column:
    """Identify the dataset by the file's parent folder name, since the detector writes to its input folder."""
    return substring_index(file_folder(), "/", -1).alias("folder")


def ingest_details(inbox_files: DataFrame, out_dir: str) -> DataFrame:
    """Write the latest version of each details file to ``flagged_rows`` and return that table.

    Also write reports listing each file's missing columns and any files that are empty or cannot be decoded.
    """
    details_files = inbox_files.where(
        file_name().endswith(".csv") & contains_any(file_name(), [DETAILS_FRAGMENT])
    )
    records = read_delimited(get_latest_files(details_files), {"": DETAILS_ENCODING})
    aliases = normalize_aliases(DETAILS_HEADERS)
    bindings = materialize(
        first_row_bindings(records, ARRIVAL_KEYS, normalize_headers("cells"))
    )
    rows = conform_columns(records, bindings, ARRIVAL_KEYS, aliases).select(
        "file_id",
        "row_no",
        _dataset_folder(),
        file_name().alias("details_file"),
        *aliases,
    )
    missing_columns = [
        when(~arrays_overlap("columns", lit(headers)), name)
        for name, headers in aliases.items()
    ]
    reports = {
        "missing_columns": bindings.select(
            *ARRIVAL_KEYS, explode(array(*missing_columns)).alias("column_name")
        ).dropna(),
        "empty_files": get_latest_file_ids(details_files).join(
            records.select(*ARRIVAL_KEYS).distinct(), ARRIVAL_KEYS, "left_anti"
        ),
        "unreadable_files": unreadable_files(records),
    }
    write_json_reports(reports, f"{out_dir}/reports/detector_details")
    return write_table(
        rows.withColumn("amount", to_number("total_amount")),
        f"{out_dir}/flagged_rows.parquet",
    )


def ingest_summaries(inbox_files: DataFrame, out_dir: str) -> DataFrame:
    """Write the non-blank rows of each summary workbook's latest version to ``findings_rows`` and return that table.

    Also write reports with the workbook count (which may be zero), the sheets found and any unreadable workbooks.
    """
    workbooks = filter_files_by_pattern(inbox_files).where(
        contains_any(file_name(), PREVIOUS_OUTPUTS)
    )
    raw_rows = read_workbooks(get_latest_files(workbooks))
    sheet_kind = first_match(
        {kind: contains_any("sheet", [kind]) for kind in SHEET_KINDS}, "other"
    ).alias("sheet_kind")
    rows = raw_rows.where("error IS NULL").select(
        "file_id",
        "sheet_no",
        "row_no",
        _dataset_folder(),
        file_name().alias("workbook"),
        "sheet",
        sheet_kind,
        "cells",
    )
    rows_by_sheet = rows.groupBy(*rows.drop("row_no", "cells").columns)
    reports = {
        "found": get_latest_file_ids(workbooks).agg(
            *alias_columns(workbooks=count_rows(), none_found=count_rows() == 0)
        ),
        "sheets": rows_by_sheet.agg(count_if(has_text("cells")).alias("row_count")),
        "unreadable_files": unreadable_files(raw_rows),
    }
    write_json_reports(reports, f"{out_dir}/reports/detector_summaries")
    return write_table(
        rows.where(has_text("cells")), f"{out_dir}/findings_rows.parquet"
    )


@query
def detector_details_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detector's CSV files of flagged rows, handling encoding and header differences between versions.

    One row per data record in the latest file at each path, with ``amount`` parsed as a number.
    """
    return ingest_details(
        load(spark, data_dir, "inbox_files"), new_run_folder(spark, "detector_details")
    )


@query
def detector_summaries_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detector's summary workbooks and return their rows as text.

    One row per non-blank row of every sheet in the latest file at each path. Blank cells keep their position.
    """
    findings = ingest_summaries(
        load(spark, data_dir, "inbox_files"),
        new_run_folder(spark, "detector_summaries"),
    )
    row_text = array_join(
        transform(F.slice("cells", 1, col("cell_count")), text_or_empty), LIST_SEPARATOR
    )
    return (
        findings.withColumn("cell_count", filled_width("cells"))
        .withColumn("row_text", row_text)
        .drop("cells")
    )
