"""Run a stateful streaming query over the files that have arrived since its last run."""

import threading
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tabaudit.workspace import task_count

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State is never evicted, so it must be stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def catch_up(
    stream_df: DataFrame,
    output_mode: str,
    sink: Callable[[DataFrame, int], None],
    out_dir: str,
) -> None:
    """Pass all new input to ``sink(batch, batch_id)``, storing offsets and state in ``out_dir/checkpoint``.

    An interrupted micro-batch is replayed with the same ID and rows. The number of state partitions
    is fixed by ``spark.sql.shuffle.partitions`` on the first run.
    """
    conf = stream_df.sparkSession.conf
    settings = STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(task_count(stream_df.sparkSession))
    }
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    with _query_start_lock:
        # A query copies the session config at startup, so the defaults only need to be set until it has started.
        defaults = {
            name: value
            for name, value in settings.items()
            if conf.get(name, None) is None
        }
        try:
            for name, value in defaults.items():
                conf.set(name, value)
            query = writer.start(checkpointLocation=f"{out_dir}/checkpoint")
        finally:
            for name in defaults:
                conf.unset(name)
    query.awaitTermination()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key over the stream's entire history. Rows with equal keys must be identical.

    Streaming deduplication has no map-side combine, so a hot key would overload a single task. Duplicates
    within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )
