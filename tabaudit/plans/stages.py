"""Resumable job stages: a stage is skipped if it has already completed with the same inputs and options."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, xxhash64

from tabaudit.operators.joins import union_sources
from tabaudit.sources import storage

FINISHED_MARKER = "_FINISHED"
RAN, SKIPPED = "ran", "skipped"

log = logging.getLogger(__name__)


def compute_signature(options: object, *inputs: DataFrame) -> str:
    """Hash the options and the DataFrames that describe the input, such as file listings and lookup tables."""
    checksum = None
    if inputs:
        hashes = [
            df.select(
                xxhash64(lit(index), to_json(struct("*")))
                .cast("decimal(20)")
                .alias("hash")
            )
            for index, df in enumerate(inputs)
        ]
        checksum = union_sources(hashes).agg(F.sum("hash")).first()[0]
    return hashlib.sha256(repr((options, checksum)).encode()).hexdigest()


def is_finished(spark: SparkSession, stage_dir: str, signature: str) -> bool:
    """Return whether the completion marker in ``stage_dir`` matches ``signature``."""
    return storage.read_marker(spark, f"{stage_dir}/{FINISHED_MARKER}") == signature


def run_stage(
    spark: SparkSession, stage_dir: str, signature: str, stage_fn: Callable[[], object]
) -> str:
    """Run ``stage_fn`` unless ``stage_dir`` is already complete for ``signature``. Return ``RAN`` or ``SKIPPED``."""
    marker_path = f"{stage_dir}/{FINISHED_MARKER}"
    if is_finished(spark, stage_dir, signature):
        log.info("%s is up to date", stage_dir)
        return SKIPPED
    log.info("building %s", stage_dir)
    # Invalidate the marker first so that partially rewritten output is never mistaken for the previous run's result.
    storage.write_marker(spark, marker_path, "")
    stage_fn()
    storage.write_marker(spark, marker_path, signature)
    return RAN
