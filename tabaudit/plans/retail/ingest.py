"""Ingest sales workbooks into a typed table with one replaceable partition per source file."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct
from pyspark.sql.types import StructType

from tabaudit.functions.aggregates import count_rows
from tabaudit.operators.joins import join_lookup, merge_aggregates
from tabaudit.operators.reconcile import assert_checks_passed
from tabaudit.plans.catalog import query
from tabaudit.plans.retail.detail_sheets import (
    LINE_COLUMNS,
    bind_headers,
    ingest_detail,
    classify_sheets,
)
from tabaudit.sources.inbox import (
    WORKBOOK_PATTERN,
    get_latest_file_ids,
    filter_files_by_pattern,
)
from tabaudit.sources.sinks import (
    append_log,
    read_if_present,
    read_partitions,
    replace_partitions,
    source_partition_key,
    write_json_reports,
)
from tabaudit.sources.tables import SCHEMAS, load
from tabaudit.sources.unpack import ARRIVAL_KEYS
from tabaudit.sources.workbooks import read_workbooks, unreadable_files
from tabaudit.workspace import (
    materialize,
    materialize_with_metric,
    new_run_folder,
    materialize_parquet,
    task_count,
    try_collect_distinct,
)

TABLE = "pos_detail.parquet"
LOG = "ingest_log.parquet"
TABLE_SCHEMA = f"{SCHEMAS['pos_detail']}, sheet_no int, row_no bigint, unit string"
LOG_SCHEMA = (
    "file_id bigint, file_path string, rows_stored bigint, error string, "
    "skipped_sheets array<struct<sheet_no: int, status: string>>"
)

# Loads with more files than this discover partitions by listing the table instead of passing explicit paths.
NAMED_UNITS = 10_000


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the sales lines of all files ingested so far."""
    return _read_units(spark, out_dir).select(*LINE_COLUMNS)


def gather_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compact the ingested lines into a working copy of a few large files, so each partition is read only once."""
    return materialize_parquet(
        read_ingested(spark, out_dir).coalesce(task_count(spark))
    )


def ingest_workbooks(
    arrivals: DataFrame,
    out_dir: str,
    pattern: str = WORKBOOK_PATTERN,
    gather: bool = False,
) -> DataFrame:
    """Update the detail table in ``out_dir`` with the latest version of each matching file.

    A file version is logged only after its rows have been read back, and logged versions are not reprocessed.
    Writing a file overwrites its partition, so an interrupted run is safe to retry. The reports of unreadable
    files and skipped sheets cover the current state of all files, not just this load.

    Set ``gather`` if all lines will be read afterwards, so that a single scan of the stored table both verifies
    the write and produces the result.
    """
    spark = arrivals.sparkSession
    read_lines = cache(
        partial(gather_ingested if gather else read_ingested, spark, out_dir)
    )
    workbooks = filter_files_by_pattern(arrivals, pattern)
    latest_ids = get_latest_file_ids(workbooks)
    ingest_log = _read_ingest_log(spark, out_dir)
    pending, min_pending_id = materialize_with_metric(
        latest_ids.join(ingest_log, ARRIVAL_KEYS, "left_anti"), F.min("file_id")
    )
    if min_pending_id is not None:
        # This predicate is pushed down to the scan, so the contents of earlier files are not read.
        recent_files = workbooks.where(col("file_id") >= min_pending_id)
        _ingest_pending_files(
            join_lookup(recent_files, pending, ARRIVAL_KEYS, "left_semi"),
            pending,
            out_dir,
            read_lines if gather else None,
        )
    write_json_reports(
        _get_unresolved_issues(_read_ingest_log(spark, out_dir)), f"{out_dir}/reports"
    )
    return read_lines()


def _read_ingest_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_if_present(spark, f"{out_dir}/{LOG}", StructType.fromDDL(LOG_SCHEMA))


def _get_unresolved_issues(ingest_log: DataFrame) -> dict[str, DataFrame]:
    latest_entries = ingest_log.join(
        get_latest_file_ids(ingest_log), ARRIVAL_KEYS, "left_semi"
    )
    return {
        "unreadable_files": unreadable_files(latest_entries),
        "skipped_sheets": latest_entries.selectExpr(
            "file_path AS source_file", "inline(skipped_sheets)"
        ),
    }


def _read_units(
    spark: SparkSession, out_dir: str, units: list[str] | None = None
) -> DataFrame:
    partition_dirs = None if units is None else [f"unit={unit}" for unit in units]
    return read_partitions(
        spark, f"{out_dir}/{TABLE}", StructType.fromDDL(TABLE_SCHEMA), partition_dirs
    )


def _count_rows_per_file(lines: DataFrame, name: str) -> DataFrame:
    return lines.groupBy(col("source_file").alias("file_path")).agg(
        count_rows().alias(name)
    )


def _ingest_pending_files(
    files: DataFrame,
    pending: DataFrame,
    out_dir: str,
    read_back: Callable[[], DataFrame] | None,
) -> None:
    """Write, verify and log the pending files. Rows are written from the partition that parsed them, without a shuffle."""
    workbook_rows = read_workbooks(files)
    raw_rows = workbook_rows.where("error IS NULL").withColumnRenamed(
        "file_path", "source_file"
    )
    header_bindings = materialize(bind_headers(raw_rows))
    lines = ingest_detail(raw_rows, header_bindings).select(
        "*", source_partition_key("source_file")
    )
    partitions = pending.select(source_partition_key("file_path"))
    replace_partitions(lines, f"{out_dir}/{TABLE}", partitions)

    if read_back:
        stored = read_back()
    else:
        stored = _read_units(
            files.sparkSession,
            out_dir,
            try_collect_distinct(partitions, "unit", NAMED_UNITS),
        )
    skipped_by_file = (
        classify_sheets(raw_rows, header_bindings)
        .where("status != 'ok'")
        .groupBy(col("source_file").alias("file_path"))
    )
    file_metrics = [
        pending,
        _count_rows_per_file(lines, "rows_read"),
        _count_rows_per_file(stored, "rows_stored"),
        unreadable_files(workbook_rows),
        skipped_by_file.agg(
            sort_array(collect_list(struct("sheet_no", "status"))).alias(
                "skipped_sheets"
            )
        ),
    ]
    load_summary = (
        merge_aggregates(file_metrics, ["file_path"])
        .where("file_id IS NOT NULL")
        .fillna(0)
    )
    reports = {
        "row_counts": load_summary.withColumn("passed", expr("rows_read = rows_stored"))
    }
    row_counts = write_json_reports(reports, f"{out_dir}/reports")["row_counts"]
    assert_checks_passed(row_counts, "stored rows differ from the rows read")
    append_log(
        row_counts.select(*StructType.fromDDL(LOG_SCHEMA).names), f"{out_dir}/{LOG}"
    )


@query
def detail_workbooks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's sales workbooks into the detail table.

    Returns one row per non-blank line below a recognised header, from the latest version of each file. Each file
    is written and verified independently.
    """
    return ingest_workbooks(
        load(spark, data_dir, "inbox_files"),
        new_run_folder(spark, "ingest"),
        gather=True,
    )
