"""An idempotent Parquet upsert sink for streaming queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from tabaudit.sources import storage
from tabaudit.sources.sinks import read_if_present, save

COMPACT_AFTER_BATCHES = 32
BATCHES_MARKER = "_BATCHES"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Each batch writes only its changed rows to a new partition.

    After ``compact_after`` batches, all current rows are compacted into one partition that supersedes earlier ones.
    A marker file records the first and last committed batch to read, which excludes partially written batches.
    """

    path: str
    keys: Sequence[str]
    schema: StructType
    compact_after: int = COMPACT_AFTER_BATCHES

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._log(spark, self._batches(spark)))

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key."""
        spark = changes_df.sparkSession
        storage.mark_output_path(spark, self.path)
        batch_ids = self._batches(spark)
        if batch_id in batch_ids:
            # A replayed batch must still be consumed so that Spark commits the streaming state.
            changes_df.write.format("noop").mode("append").save()
            return
        first_id = batch_ids.start
        if len(batch_ids) >= self.compact_after:
            first_id = batch_id
            changes_df = self._latest(
                self._log(spark, batch_ids).unionByName(
                    changes_df.withColumn("batch_id", lit(first_id))
                )
            )
        save(changes_df, f"{self.path}/batch_id={batch_id}")
        storage.write_marker(
            spark, f"{self.path}/{BATCHES_MARKER}", f"{first_id} {batch_id}"
        )

    def _batches(self, spark: SparkSession) -> range:
        first_id, last_id = map(
            int,
            (
                storage.read_marker(spark, f"{self.path}/{BATCHES_MARKER}") or "0 -1"
            ).split(),
        )
        return range(first_id, last_id + 1)

    def _log(self, spark: SparkSession, batch_ids: range) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        return read_if_present(
            spark, self.path, schema, [f"batch_id={batch_id}" for batch_id in batch_ids]
        )

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        latest_aggs = [
            max_by(name, "batch_id").alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return changelog_df.groupBy(*self.keys).agg(*latest_aggs)
