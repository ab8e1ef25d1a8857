"""Read incoming files as ``(file_id, file_path, content)`` rows. Newer files have higher IDs."""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    max_by,
    octet_length,
    regexp_extract,
    substr,
    substring_index,
    unix_millis,
)

from tabaudit.functions.aggregates import count_rows
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.text import contains_any
from tabaudit.operators.joins import join_lookup
from tabaudit.sources import storage

WORKBOOK_PATTERN = "*.xlsx"
LOCK_FILE_PREFIX = "~$"

_GLOB_TO_LIKE = str.maketrans(
    {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": "\\\\"}
)


def read_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively read a folder into one row per file. File bytes are only read if ``content`` is used.

    Paths are relative to ``root``. The ID is the modification time, so a re-saved file counts as a new version.
    Spark cannot read files or folders whose names start with ``_`` or ``.``. Affected non-empty files have null
    ``content`` and are reported like any other unreadable file.
    """
    storage.require_listable(spark, root)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    prefix = storage.qualify_path(spark, root).rstrip("/") + "/"
    files_df = reader.load(root).select(
        unix_millis("_metadata.file_modification_time").alias("file_id"),
        substr("path", lit(len(prefix) + 1)).alias("file_path"),
        "content",
    )
    skipped_files = [
        (mtime, path[len(prefix) :], None if size_bytes else b"")
        for path, mtime, size_bytes in storage.list_skipped_files(spark, root)
        if fnmatchcase(path.rpartition("/")[2], pattern)
    ]
    if not skipped_files:
        return files_df
    return files_df.union(
        spark.createDataFrame(
            skipped_files, "file_id bigint, file_path string, content binary"
        )
    )


def file_name() -> Column:
    """Extract the base name from ``file_path``."""
    return substring_index("file_path", "/", -1)


def file_folder() -> Column:
    """Extract the parent folder from ``file_path``, or an empty string if there is none."""
    return regexp_extract("file_path", r"(?s)\A(.*)/", 1)


def filter_files_by_pattern(
    files_df: DataFrame, pattern: str = WORKBOOK_PATTERN
) -> DataFrame:
    """Filter files by name using a glob pattern (``*`` and ``?`` only), excluding workbook lock files."""
    name = file_name()
    return files_df.where(
        name.like(pattern.translate(_GLOB_TO_LIKE)) & ~name.startswith(LOCK_FILE_PREFIX)
    )


def get_latest_file_ids(files_df: DataFrame) -> DataFrame:
    """Return ``(file_path, file_id)`` for the latest version of each file, without reading its content."""
    return files_df.groupBy("file_path").agg(F.max("file_id").alias("file_id"))


def get_latest_files(files_df: DataFrame) -> DataFrame:
    """Return the latest version of each file, including its content."""
    return join_lookup(
        files_df, get_latest_file_ids(files_df), ["file_id", "file_path"], "left_semi"
    )


def list_sources(
    files_df: DataFrame,
    pattern: str = WORKBOOK_PATTERN,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return one row per file path with the metadata of its latest version.

    Files whose name contains an ``exclude`` substring are dropped. ``selected`` flags files whose name or
    folder contains an ``include`` substring, or all files if none is given. Both matches are case-insensitive.
    """
    is_included = contains_any(file_name(), include) | contains_any(
        file_folder(), include
    )
    return (
        filter_files_by_pattern(files_df, pattern)
        .where(~contains_any(file_name(), exclude))
        .groupBy("file_path")
        .agg(
            *alias_columns(
                file_id=F.max("file_id"),
                size_bytes=max_by(octet_length("content").cast("bigint"), "file_id"),
                arrivals=count_rows(),
            )
        )
        .select(
            "file_path",
            "file_id",
            *alias_columns(folder=file_folder(), file_name=file_name()),
            "size_bytes",
            "arrivals",
            (is_included if include else lit(True)).alias("selected"),
        )
    )
