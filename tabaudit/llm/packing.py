"""Pack small items into one row per batch and shard, since shuffling a row per item would cost more than the text."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tabaudit.llm.arrays import as_binary, lengths_to_offsets, text_bytes
from tabaudit.llm.counting import BLOCK_BYTES, BLOCK_BYTES_SETTING


def shard_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of shards of size ``spark.tabaudit.llm.blockBytes`` needed to hold ``size_bytes``."""
    return max(
        math.ceil(
            size_bytes / int(spark.conf.get(BLOCK_BYTES_SETTING, str(BLOCK_BYTES)))
        ),
        1,
    )


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each uniformly distributed 64-bit key to a shard using its high 32 bits."""
    return ((keys.view(np.uint64) >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def pack(
    shard_ids: np.ndarray, constants: dict[str, int], **arrays: np.ndarray
) -> pa.RecordBatch:
    """Build one row per non-empty ``shard``: the ``constants``, then its slice of each array as a binary value."""
    order = np.argsort(shard_ids, kind="stable")
    sizes = np.bincount(shard_ids)
    non_empty = np.flatnonzero(sizes)
    columns = {"shard": non_empty} | {
        name: np.full(len(non_empty), value, np.int64)
        for name, value in constants.items()
    }
    for name, values in arrays.items():
        item_bytes = values.itemsize * math.prod(values.shape[1:])
        columns[name] = as_binary(
            values.take(order, axis=0).ravel(),
            lengths_to_offsets(sizes[non_empty]) * item_bytes,
        )
    return pa.record_batch(columns)


def unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by :func:`pack`, returning its items and the item count per row."""
    data, offsets = text_bytes(packed)
    items = data.view(dtype)
    return items, np.diff(offsets) // items.itemsize
