"""Read workbooks into DataFrames of raw rows and cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    explode,
    least,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    when,
)

from tabaudit.functions.numbers import or_zero
from tabaudit.sources import xlsx
from tabaudit.sources.unpack import FileFormat, parse_files
from tabaudit.workspace import task_count

ROW_COLUMNS = "sheet_no int, sheet string, row_no bigint, cells array<string>, kinds array<string>"
XLSX = FileFormat(xlsx.read_rows, ROW_COLUMNS, xlsx.READ_ERRORS)

# Target bytes per workbook split when there is spare parallelism. The split count is capped because each task
# receives a copy of the file and has to decompress all of it.
SHARE_BYTES = 1 << 20
MAX_SHARES = 8


def read_workbooks(
    arrivals: DataFrame, sheets: int | None = None, rows: int | None = None
) -> DataFrame:
    """Read every row of every sheet, with string values in ``cells`` and their types in ``kinds``.

    An unreadable workbook produces one row with the reason in ``error``. To inspect only the headers, use
    ``sheets`` to limit the sheets read per file and ``rows`` to limit the rows read per sheet.
    """
    tasks_per_file = (
        task_count(arrivals.sparkSession) // max(arrivals.count(), 1)
        if rows is None
        else 1
    )
    target_splits = ceil((or_zero(octet_length("content")) + 1) / SHARE_BYTES)
    files_df = arrivals.withColumn(
        "shares", least(target_splits, lit(min(max(tasks_per_file, 1), MAX_SHARES)))
    )
    return parse_files(
        files_df.withColumn("share", explode(sequence(lit(0), col("shares") - 1))),
        XLSX,
        share=col("share"),
        shares=col("shares"),
        sheets=lit(sheets).cast("int"),
        rows=lit(rows).cast("int"),
    )


def unreadable_files(rows: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their error messages."""
    return rows.where(col("error").isNotNull()).select("file_id", "file_path", "error")


def workbook_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-null cell, plus one row of kind ``unreadable`` per failed file."""
    cells_df = rows.select(
        "*", posexplode_outer(arrays_zip("kinds", "cells")).alias("index", "cell")
    )
    cell_kind = when(col("error").isNotNull(), "unreadable").otherwise(
        col("cell.kinds")
    )
    return cells_df.select(
        "file_id",
        "sheet_no",
        "row_no",
        (col("index") + 1).alias("col_no"),
        "sheet",
        cell_kind.alias("cell_kind"),
        col("cell.cells").alias("cell_text"),
    ).where(col("cell_kind").isNotNull())
