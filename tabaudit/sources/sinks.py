"""Writers for tables, deliveries and reports. Each ``write_*`` function returns its output, read back from storage."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, sha2
from pyspark.sql.types import BooleanType, StructField, StructType

from tabaudit.errors import CheckFailed
from tabaudit.functions.aggregates import count_rows
from tabaudit.functions.columns import ColumnOrName
from tabaudit.sources import storage
from tabaudit.workspace import batched_file_listing, run_concurrently

COMPRESSION = "zstd"

# Use spreadsheet-compatible quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The column that flags placeholder rows, and the marker file for tables that may contain them.
PLACEHOLDER_FLAG_COLUMN = "is_vacant"
REPLACEABLE_MARKER = "_REPLACEABLE"

# The marker file that points to an output's published version; empty if no version is published.
CURRENT_MARKER = "_CURRENT"


class OutputVersion:
    """A new output version, staged in its own folder. Readers see it only after it is validated and published."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._marker = f"{output}/{CURRENT_MARKER}"
        self._version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.path = f"{output}/{self._version}"
        storage.mark_output_path(spark, output)
        if not storage.exists(spark, output):
            self.withdraw()

    def publish(self) -> None:
        """Point the current version marker to this version."""
        storage.write_marker(self._spark, self._marker, self._version)

    def withdraw(self) -> None:
        """Clear the current version marker without deleting earlier versions."""
        storage.write_marker(self._spark, self._marker, "")


def resolve_current_version(spark: SparkSession, output: str) -> str:
    """Return the path of the published :class:`OutputVersion`, or ``output`` itself if it is unversioned."""
    if not storage.has_marker(spark, output, CURRENT_MARKER):
        return output
    if version := storage.read_marker(spark, f"{output}/{CURRENT_MARKER}"):
        return f"{output}/{version}"
    raise CheckFailed(
        f"{output} has no current version, because its checks did not pass"
    )


def save(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Write ``df``, overwriting any previous job output at ``path``. The ``format`` defaults to Parquet."""
    storage.mark_output_path(df.sparkSession, path)
    defaults = (
        {} if "format" in options else {"format": "parquet", "compression": COMPRESSION}
    )
    write_options = {"partitionOverwriteMode": "static", **defaults, **options}
    df.write.save(
        path, mode="overwrite", partitionBy=list(partition_by), **write_options
    )


def _write_and_count(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> int:
    observation = Observation()
    save(
        df.observe(observation, count_rows().alias("rows")),
        path,
        partition_by,
        **options,
    )
    return observation.get["rows"]


def verify_row_count(df: DataFrame, expected_count: int, path: str) -> DataFrame:
    """Return ``df`` if it has the expected row count; otherwise raise :class:`CheckFailed`."""
    actual_count = df.count()
    if actual_count != expected_count:
        raise CheckFailed(
            f"{path} holds {actual_count} rows instead of {expected_count}"
        )
    return df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write compressed Parquet, overwriting any previous output, then read it back and verify the row count."""
    row_count = _write_and_count(df, path, partition_by)
    return verify_row_count(
        df.sparkSession.read.schema(df.schema).parquet(path), row_count, path
    )


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``folder/<name>.parquet`` using :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        {
            name: partial(write_table, df, f"{folder}/{name}.parquet")
            for name, df in tables.items()
        },
    )


@contextmanager
def releasing(
    tables: Mapping[str, DataFrame], folder: str
) -> Iterator[dict[str, DataFrame]]:
    """Stage an :class:`OutputVersion` of each ``folder/<name>.parquet`` and publish them all if the block succeeds."""
    spark = next(iter(tables.values())).sparkSession
    versions = {
        name: OutputVersion(spark, f"{folder}/{name}.parquet") for name in tables
    }
    yield run_concurrently(
        spark,
        {
            name: partial(write_table, df, versions[name].path)
            for name, df in tables.items()
        },
    )
    for version in versions.values():
        version.publish()


def write_json_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each report as JSON Lines to ``folder/<name>``."""

    def write_report(df: DataFrame, path: str) -> DataFrame:
        save(df, path, format="json", ignoreNullFields=False)
        return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")

    spark = next(iter(reports.values())).sparkSession
    return run_concurrently(
        spark,
        {
            name: partial(write_report, df, f"{folder}/{name}")
            for name, df in reports.items()
        },
    )


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV output written by :func:`write_delimited` or :func:`write_partitioned_csv`."""
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    ).csv(path, schema=schema)


def write_delimited(df: DataFrame, path: str, row_cap: int = 0) -> DataFrame:
    """Write CSV files with headers. Reading them in file name order preserves the sort order of ``df``."""
    row_count = _write_and_count(
        df, path, format="csv", maxRecordsPerFile=row_cap, **CSV_OPTIONS
    )
    return verify_row_count(
        read_csv_output(df.sparkSession, path, df.schema), row_count, path
    )


def write_partitioned_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    row_cap: int,
) -> DataFrame:
    """Write CSV partitioned by ``partition_by``, with each file sorted by ``sort_by`` and limited to ``row_cap`` rows.

    Does not shuffle. An output partition that lies in one Spark partition and fits the limit produces a single
    file; one that spans consecutive range partitions produces multiple ordered files.
    """
    sorted_df = df.sortWithinPartitions(*partition_by, *sort_by)
    row_count = _write_and_count(
        sorted_df,
        path,
        partition_by,
        format="csv",
        maxRecordsPerFile=row_cap,
        **CSV_OPTIONS,
    )
    return verify_row_count(
        read_csv_output(df.sparkSession, path, sorted_df.drop(*partition_by).schema),
        row_count,
        path,
    )


def append_log(df: DataFrame, path: str) -> None:
    """Add rows to an append-only Parquet table."""
    df.write.parquet(path, mode="append", compression=COMPRESSION)


def read_if_present(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet.

    If ``partitions`` is given (e.g. ``month=2024-01``), only those partition folders are listed and read.
    """
    requested_paths = (
        [path]
        if partitions is None
        else [f"{path}/{partition}" for partition in partitions]
    )
    if existing_paths := [
        folder for folder in requested_paths if storage.exists(spark, folder)
    ]:
        with batched_file_listing(spark):
            return (
                spark.read.schema(schema)
                .option("basePath", path)
                .parquet(*existing_paths)
            )
    return spark.createDataFrame([], schema).limit(0)


def replace_partitions(
    df: DataFrame, path: str, partitions: DataFrame, filled: DataFrame | None = None
) -> None:
    """Overwrite the listed ``partitions`` with ``df``, leaving other partitions unchanged.

    Dynamic partition overwrite only replaces partitions that receive rows, so each empty partition gets a
    placeholder row, which :func:`read_partitions` filters out. This function does not shuffle ``df``; rebalance
    it first if a partition's rows are spread across many tasks.

    Finding empty partitions recomputes ``df`` unless ``filled``, a cheaper DataFrame of non-empty ones, is given.
    """
    partition_columns = partitions.columns
    storage.mark_output_path(df.sparkSession, path)
    storage.write_marker(
        df.sparkSession, f"{path}/{REPLACEABLE_MARKER}", " ".join(partition_columns)
    )
    filled = df if filled is None else filled
    empty_partitions_df = partitions.distinct().join(
        filled.select(*partition_columns).distinct(), partition_columns, "left_anti"
    )
    placeholders_df = empty_partitions_df.withColumn(PLACEHOLDER_FLAG_COLUMN, lit(True))
    output_df = df.withColumn(PLACEHOLDER_FLAG_COLUMN, lit(False)).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    save(output_df, path, partition_columns, partitionOverwriteMode="dynamic")


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read all or selected ``partitions`` of a table written by :func:`replace_partitions`, excluding placeholders."""
    stored_df = read_if_present(
        spark,
        path,
        StructType([*schema, StructField(PLACEHOLDER_FLAG_COLUMN, BooleanType())]),
        partitions,
    )
    return stored_df.where(~col(PLACEHOLDER_FLAG_COLUMN)).select(*schema.names)


def source_partition_key(path_column: ColumnOrName) -> Column:
    """Hash a source path into a partition key. Raw paths can be too long for a folder name or differ only in case."""
    return sha2(path_column, 224).alias("unit")
