"""Read CSV files with per-file encodings and variable field counts.

Spark's built-in CSV source requires a single encoding and schema per read, and does not number records.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, when

from tabaudit.functions.text import trimmed
from tabaudit.sources import csv_text
from tabaudit.sources.unpack import FileFormat, parse_files

CSV = FileFormat(
    csv_text.read_records,
    "row_no bigint, encoding string, cells array<string>",
    csv_text.READ_ERRORS,
)


def read_delimited(
    files_df: DataFrame, fallback_encodings: Mapping[str, str]
) -> DataFrame:
    """Parse CSV files into one row per record, with ``row_no``, ``encoding`` and ``cells``.

    Files that are entirely valid UTF-8 are decoded as UTF-8. Others use the encoding of the first matching
    path prefix in ``fallback_encodings``. If that also fails, the file produces one row with an ``error``.
    """
    encoding_exprs = [
        when(col("file_path").startswith(prefix), encoding)
        for prefix, encoding in fallback_encodings.items()
    ]
    return parse_files(files_df, CSV, fallback=coalesce(*encoding_exprs, lit("utf-8")))


def delimited_fields(records_df: DataFrame) -> DataFrame:
    """Explode records into one row per field and trim the values."""
    return records_df.select("*", posexplode("cells").alias("index", "field")).select(
        "file_id",
        col("row_no").alias("record_no"),
        (col("index") + 1).alias("field_no"),
        "encoding",
        trimmed("field").alias("field_text"),
    )
