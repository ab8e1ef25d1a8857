"""File metadata and marker file utilities for any file system accessible to the Spark session."""

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import Self
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tabaudit.errors import CheckFailed


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, since PySpark has no public file system API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_marker(spark: SparkSession, path: str, marker: str) -> bool:
    """Return whether ``path`` is a folder containing the marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path) and exists(spark, f"{path}/{marker}")


def total_size_exceeds(
    spark: SparkSession, uris: Iterable[str], threshold_bytes: int
) -> bool:
    """Return whether the total file size exceeds ``threshold_bytes``, short-circuiting as soon as it does."""
    resolved_paths = (_get_fs_and_path(spark, unquote(uri)) for uri in uris)
    file_sizes = (
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return any(total > threshold_bytes for total in accumulate(file_sizes))


def list_skipped_files(
    spark: SparkSession, root: str
) -> Iterator[tuple[str, int, int]]:
    """Yield the path, modification time and size of each file that Spark's readers silently skip.

    Spark skips empty files, as well as files and folders whose names start with ``_`` or ``.``.
    """
    fs, hadoop_path = _get_fs_and_path(spark, root)
    stack = [(hadoop_path, False)]
    while stack:
        folder, is_parent_hidden = stack.pop()
        for status in fs.listStatus(folder):
            path = status.getPath()
            name = path.getName()
            is_hidden = (
                is_parent_hidden
                or name.startswith(".")
                or (name.startswith("_") and "=" not in name)
            )
            if status.isDirectory():
                stack.append((path, is_hidden))
            elif is_hidden or not status.getLen():
                yield path.toString(), status.getModificationTime(), status.getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, in the form Spark uses to report file paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_listable(spark: SparkSession, path: str) -> None:
    """Raise if a local folder contains non-ASCII names that the JVM would silently skip under a non-UTF-8 locale."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    if scheme != "file" or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8":
        return
    if any(
        not name.isascii()
        for _, folders, files in os.walk(local_path)
        for name in folders + files
    ):
        raise CheckFailed(
            f"{path} has non-ASCII names; run Spark under a UTF-8 locale such as LC_ALL=C.UTF-8"
        )


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def mark_output_path(spark: SparkSession, path: str) -> None:
    """Mark a path as a job output, raising ``FileExistsError`` if it already exists without a marker.

    Reruns overwrite their outputs, so this check prevents data loss when the destination is wrong.
    The marker is a sibling of the output path so that it survives an interrupted overwrite.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent, f".{name}.tabaudit")
    if exists(spark, marker_path):
        return
    if exists(spark, path):
        raise FileExistsError(
            f"{path} exists and was not written by tabaudit; choose another destination"
        )
    write_marker(spark, marker_path, "")


class TemporaryFolder:
    """A unique temporary folder under ``parent``, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self._path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self._path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def new_path(self) -> str:
        """Return a new unique path inside the folder."""
        return f"{self._path}/{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)
