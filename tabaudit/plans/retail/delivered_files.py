"""Read delivered workbooks back into rows so that the quality gate can validate the actual files to be sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, size

from tabaudit.functions.aggregates import count_rows, totals
from tabaudit.functions.cells import cell_at, has_value
from tabaudit.functions.numbers import or_zero, to_number
from tabaudit.functions.text import text_or_empty
from tabaudit.operators.cleaning import round_amounts
from tabaudit.plans.retail.gate import (
    CHANNEL_AMOUNTS,
    FILE_KEYS,
    KEYS,
    POSITION_COLUMNS,
    TOTAL_COLUMNS,
)
from tabaudit.sources.inbox import get_latest_files
from tabaudit.sources.sinks import write_json_reports, write_table
from tabaudit.sources.workbooks import read_workbooks, unreadable_files

BANNER_ROWS = 5


def ingest_delivered(workbooks: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the latest version of each workbook into ``delivered_rows`` and return that table.

    Rows below each sheet's banner are parsed by position: four keys, three totals, then six channel amounts, which
    default to 0 if absent. Rows with no key values are skipped. Unreadable files are reported.
    """
    raw_rows = read_workbooks(get_latest_files(workbooks))
    sheet_rows = raw_rows.where("error IS NULL").withColumnRenamed(
        "file_path", "source_file"
    )
    is_data_row = (col("row_no") > BANNER_ROWS) & has_value(
        F.slice("cells", 1, len(KEYS))
    )
    keys = [
        text_or_empty(cell_at("cells", col_no)).alias(name)
        for col_no, name in enumerate(KEYS, 1)
    ]
    amounts = [
        or_zero(to_number(cell_at("cells", col_no))).alias(name)
        for col_no, name in enumerate(TOTAL_COLUMNS + CHANNEL_AMOUNTS, len(KEYS) + 1)
    ]
    data_rows = sheet_rows.where(is_data_row).select(
        *FILE_KEYS, *POSITION_COLUMNS, *keys, *amounts
    )
    stored = write_table(data_rows, f"{out_dir}/delivered_rows.parquet")
    has_channels = bool_or(size("cells") > len(KEYS + TOTAL_COLUMNS)).alias(
        "has_channels"
    )
    reports = {
        "sheets": sheet_rows.groupBy(*FILE_KEYS, "sheet_no", "sheet").agg(
            count_if(is_data_row).alias("row_count"), has_channels
        ),
        "files": round_amounts(
            stored.groupBy(*FILE_KEYS).agg(
                count_rows().alias("row_count"), *totals(TOTAL_COLUMNS)
            ),
            TOTAL_COLUMNS,
        ),
        "unreadable_files": unreadable_files(raw_rows),
    }
    write_json_reports(reports, f"{out_dir}/reports/delivered")
    return stored
