"""Materialize intermediate results in shared storage so they survive executor loss."""

import logging
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tabaudit.errors import LayoutError
from tabaudit.sources.storage import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RUNS_DIR_SETTING = "spark.tabaudit.runsDir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_CONCURRENT_ACTIONS = 6
FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}

Result = TypeVar("Result")

# One stack per session and setting, so the last overlapping context to exit restores the user's original value.
_previous_settings: defaultdict[tuple[SparkSession, str], list[str]] = defaultdict(list)
_settings_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE does not resize. In local mode, default to the core count."""
    setting = "spark.sql.shuffle.partitions"
    default = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else spark.conf.get(setting)
    )
    return int(spark.conf.get(setting, str(default)))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tabaudit-")
        logging.getLogger(__name__).warning(
            "%s is not set; this local session uses %s", CHECKPOINT_SETTING, folder
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage for a job with no explicit output path."""
    runs_dir = (
        spark.conf.get(RUNS_DIR_SETTING, None) or f"{get_shared_folder(spark)}/tabaudit"
    )
    folder = f"{runs_dir}/{label}-{uuid.uuid4().hex}"
    logging.getLogger(__name__).info("writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so downstream steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` with :func:`materialize` and evaluate one aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("metric")))
    return materialized_df, observation.get["metric"]


@contextmanager
def _temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _settings_lock:
        previous_values = _previous_settings[spark, name]
        previous_values.append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, previous_values.pop())


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to delete shuffle files after each write instead of waiting for garbage collection."""
    return _temporary_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to list many directories per task, since task startup costs far more than one listing."""
    return _temporary_setting(spark, LISTING_TASKS_SETTING, str(task_count(spark)))


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a temporary directory in shared storage, deleted when its ``with`` block or the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark))


def materialize_parquet(
    df: DataFrame, folder: TemporaryFolder | None = None, lightly: bool = False
) -> DataFrame:
    """Like :func:`materialize`, but write large results as Parquet for column pruning and predicate pushdown.

    ``lightly`` uses faster compression and no dictionary encoding, which adds little size for high-cardinality data.
    """
    spark = df.sparkSession
    path = (folder or scratch_folder(spark)).new_path()
    with eager_shuffle_cleanup(spark):
        df.write.options(
            compression="zstd", **(FAST_PARQUET_OPTIONS if lightly else {})
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def try_collect_distinct(df: DataFrame, column: str, limit: int) -> list | None:
    """Collect a column's distinct values in ascending order, or return None if there are more than ``limit``."""
    rows = df.select(column).distinct().orderBy(column).limit(limit + 1).collect()
    return [row[0] for row in rows] if len(rows) <= limit else None


def collect_distinct(df: DataFrame, column: str, limit: int) -> list:
    """Collect distinct values needed to build a plan, such as months. Raise rather than truncate at ``limit``."""
    values = try_collect_distinct(df, column, limit)
    if values is None:
        raise LayoutError(f"{column} has more than {limit} distinct values")
    return values


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so small jobs are not blocked behind others."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
