"""Parse file contents into rows on the executors, in parallel across files and splits of large files."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabaudit.operators.joins import join_lookup, union_sources
from tabaudit.workspace import materialize, materialize_parquet, task_count

ARRIVAL_KEYS = ["file_id", "file_path"]
BATCH_ROWS = 8192
HIDDEN_NAME_ERROR = "HiddenName: Spark cannot open a file or folder whose name starts with _ or a dot; rename it"


class FileFormat(NamedTuple):
    """An executor-side reader, the DDL ``columns`` of the tuples it yields, and its exceptions for bad files."""

    read: Callable[..., Iterable[tuple]]
    columns: str
    failures: tuple[type[Exception], ...]


def parse_files(
    files_df: DataFrame, file_format: FileFormat, **reader_args: Column
) -> DataFrame:
    """Call the reader once per input row with ``content`` and ``reader_args``, and materialize the result.

    The result has ``file_id``, ``file_path``, the format's columns and ``error``. Each file produces either all
    of its rows or, if parsing fails at any point, a single error row. A corrupt file therefore neither fails
    the job nor leaves partial data. A file may be listed several times to read it in splits.
    """
    read, columns, read_errors = file_format
    schema = StructType.fromDDL(
        f"file_id bigint, file_path string, {columns}, error string"
    )
    arrow_schema = to_arrow_schema(schema)
    null_values = (None,) * (len(schema) - 3)

    def iter_rows(file_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in file_batches:
            for file in batch.to_pylist():
                file_key = [file.pop(column) for column in ARRIVAL_KEYS]
                if file["content"] is None:
                    yield *file_key, *null_values, HIDDEN_NAME_ERROR
                    continue
                try:
                    yield from ((*file_key, *row, None) for row in read(**file))
                except read_errors as exc:
                    yield *file_key, *null_values, f"{type(exc).__name__}: {exc}"

    def parse_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_rows(file_batches), BATCH_ROWS):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    # Pickle the reader's module by value so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[read.__module__])
    # Shuffling compressed bytes is cheap compared with parsing them, and reduces skew from uneven file sizes.
    inputs_df = files_df.withColumns(reader_args).select(
        *ARRIVAL_KEYS, "content", *reader_args
    )
    repartitioned_df = inputs_df.repartition(task_count(files_df.sparkSession))
    parsed_df = materialize_parquet(
        repartitioned_df.mapInArrow(parse_partition, schema)
    )
    return (
        parsed_df
        if parsed_df.where("error IS NOT NULL").isEmpty()
        else _drop_data_from_failed_files(parsed_df)
    )


def _drop_data_from_failed_files(parsed_df: DataFrame) -> DataFrame:
    errors_df = materialize(
        parsed_df.where("error IS NOT NULL")
        .groupBy(*ARRIVAL_KEYS)
        .agg(F.min("error").alias("error"))
    )
    return union_sources(
        [join_lookup(parsed_df, errors_df, ARRIVAL_KEYS, "left_anti"), errors_df]
    )
