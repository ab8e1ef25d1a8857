"""Input tables and their schemas. Codes are always strings to preserve leading zeros."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabaudit.sources import storage
from tabaudit.sources.sinks import (
    REPLACEABLE_MARKER,
    resolve_current_version,
    read_partitions,
)

DETAIL_TEXT_COLUMNS = (
    "period",
    "date_raw",
    "store_name",
    "store_id",
    "city",
    "company",
    "channel",
    "item_code",
    "category",
    "item_name",
    "system_name",
    "spec",
)
DETAIL_AMOUNT_COLUMNS = ("qty", "gross", "net", "discount")

TICKET_COLUMNS = (
    "tkt_num",
    "tkt_set_num",
    "coupon_number",
    "flight_no",
    "flight_date",
    "flight_yearmonth",
    "tkt_stk",
    "flight_carrier",
    "flight_dep_station",
    "flight_arr_station",
    "psr_currency",
    "psr_amt",
    "original_psr_curr",
    "original_psr_amt",
    "collected_tax",
    "collect_ccy",
    "remit_amount",
    "gap_scheduled",
    "gap_flown",
    "category",
    "office_id",
    "pax_surname",
    "endorsement",
)


def _build_ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


# wide_monthly is omitted because its columns depend on the months it covers.
SCHEMAS = {
    "inbox_files": "file_id bigint, file_path string, content binary",
    "sheet_rows": (
        "dataset string, source_file string, sheet_no int, sheet string, row_no bigint, cells array<string>"
    ),
    "pos_detail": f"{_build_ddl(DETAIL_TEXT_COLUMNS, 'string')}, source_file string, {_build_ddl(DETAIL_AMOUNT_COLUMNS, 'double')}",
    "channel_map": "orig string, mapped string",
    "category_scopes": "category string, scope_name string",
    "delivered_rows": (
        "source_file string, sheet_no int, row_no bigint, period string, store_id string, category string, "
        "item_name string, qty double, gross double, net double, qty_dine_in double, qty_delivery double, "
        "gross_dine_in double, gross_delivery double, net_dine_in double, net_delivery double"
    ),
    "header_dictionary": "dictionary_name string, raw_header string, standard_name string",
    "ticket_files": "folder string, source_file string, headers array<string>",
    "ticket_records": f"folder string, source_file string, row_no bigint, {_build_ddl(TICKET_COLUMNS, 'string')}",
    "flagged_rows": (
        "folder string, details_file string, row_no bigint, duplicate_set_key string, source_file string, "
        "tkt_num string, coupon_number string, flight_no string, flight_date string, flight_month string, "
        "total_amount string, proposed_adjustment string"
    ),
    "findings_rows": (
        "folder string, workbook string, sheet_no int, sheet string, row_no bigint, cells array<string>"
    ),
}


def read_table(
    spark: SparkSession, *paths: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet files, directories or globs as one table. Versioned outputs resolve to their current version."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*(resolve_current_version(spark, path) for path in paths))


@dataclass(frozen=True)
class Tables:
    """A directory of input tables, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table stored as plain Parquet or as ingest output with replaceable partitions."""
        path, schema = self.path(name), SCHEMAS.get(name)
        if schema and storage.has_marker(self.spark, path, REPLACEABLE_MARKER):
            return read_partitions(self.spark, path, StructType.fromDDL(schema))
        return read_table(self.spark, path, schema=schema)

    def listing(self, *names: str) -> DataFrame:
        """Return the path, length and modification time of every file in the given tables."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([self.path(name) for name in names]).drop("content")

    def sheets(self, dataset: str) -> DataFrame:
        """Return the raw sheet rows of one dataset."""
        return self.read("sheet_rows").where(col("dataset") == dataset).drop("dataset")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, including files with old modification times."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so the source can be a single file; a plain path must be a directory.
        stream_df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        # Only placeholder rows for emptied partitions have a null source_file.
        return stream_df.where("source_file IS NOT NULL")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a directory. Shorthand for :meth:`Tables.read`."""
    return Tables(spark, folder).read(name)
