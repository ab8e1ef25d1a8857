"""Count hashed keys across a corpus and join the counts back to each occurrence.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move many times the text size.
Instead, rows are hash-partitioned into blocks that fit in memory. Each block counts and sorts its keys locally and
sends one compressed request per hash range. The task for a range holds that partition of the count table. It
responds with the global counts in the request's key order, so neither positions nor ids need to be shuffled.

Each task's fan-in and fan-out are limited to ``2 ** fan_bits``. Larger corpora use additional shuffle stages, each
of which partially aggregates the counts it forwards. This keeps requests large and bounds skew: even a key that
occurs in every block reaches a task at most ``2 ** fan_bits`` times.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from tabaudit.llm.arrays import change_mask, lengths_to_offsets, run_starts

BLOCK_BYTES_SETTING = "spark.tabaudit.llm.blockBytes"
BLOCK_BYTES = 4 << 20
FAN_BITS_SETTING = "spark.tabaudit.llm.fanBits"
FAN_BITS = 9

# Number of hash bits that distinguish keys within a partition. Colliding keys share a count: about one key in
# 10 ** 8 at 48 bits, and one in 10 ** 3 at 32, which is enough when only an upper bound on the count is needed.
PRECISE_BITS, BOUNDING_BITS = 48, 32

REQUESTS_SCHEMA = "receiver long, sender long, keys binary, counts binary"
RESPONSES_SCHEMA = "receiver long, sender long, totals binary"

# Maps keys to their counts across all blocks. Must be called with exactly the keys the block sent, in any order.
CountLookup = Callable[[np.ndarray], np.ndarray]


class Blocks:
    """Rows hash-partitioned by their unique ``key`` into blocks of about ``spark.tabaudit.llm.blockBytes``.

    Block assignment is deterministic, and all passes in one query plan reuse a single shuffle.
    """

    def __init__(self, rows: DataFrame, size_bytes: int, key: str = "doc_id"):
        conf = rows.sparkSession.conf
        target_blocks = size_bytes / int(
            conf.get(BLOCK_BYTES_SETTING, str(BLOCK_BYTES))
        )
        self._bits = math.ceil(math.log2(max(target_blocks, 2)))
        self._fan_bits = int(conf.get(FAN_BITS_SETTING, str(FAN_BITS)))
        self._block = pmod(xxhash64(key), lit(1 << self._bits))
        self._rows = rows.withColumn("block", self._block).repartition("block")

    def beside(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the rows of ``other_df`` whose keys hash to it, and apply ``func``."""
        other_groups = other_df.withColumn("block", self._block).groupBy("block")
        return (
            _groups(self._rows, "block")
            .cogroup(other_groups)
            .applyInArrow(func, schema)
        )

    def with_counts(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
        key_bits: int = PRECISE_BITS,
    ) -> DataFrame:
        """Count keys across all blocks, then call ``func`` with each block and a lookup of the global counts.

        ``extract_keys`` must return uniformly distributed 64-bit keys.
        """
        n_stages = math.ceil(self._bits / self._fan_bits)
        width = min(64, self._bits + key_bits)
        stages = [
            _ShuffleStage(width, self._bits, self._bits * stage // n_stages)
            for stage in range(1, n_stages + 1)
        ]

        def build_requests(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                extract_keys(block) >> (64 - width), return_counts=True
            )
            return stages[0].parcels(block["block"][0].as_py(), keys, counts)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                block,
                lambda keys: _totals_in_key_order(responses)[
                    dense_rank_keys(keys >> (64 - width))
                ],
            )

        responses = _resolve_count_requests(
            _groups(self._rows, "block").applyInArrow(build_requests, REQUESTS_SCHEMA),
            stages[1:],
        )
        return (
            _groups(self._rows, "block")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )


def dense_rank_keys(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key in ascending order."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(change_mask(keys[order]), dtype=np.int32) - 1
    return ranks


class _ShuffleStage(NamedTuple):
    """Routing for one shuffle. A receiver id is the key's top ``range_bits`` followed by the sender id's low bits."""

    key_bits: int
    task_bits: int
    range_bits: int

    def parcels(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        shared_bits = self.task_bits - self.range_bits
        key_ranges = keys >> (self.key_bits - self.range_bits)
        starts = run_starts(key_ranges)
        spans = [slice(*span) for span in pairwise([*starts, len(keys)])]
        return pa.table(
            {
                "receiver": key_ranges[starts].astype(np.int64) << shared_bits
                | sender % (1 << shared_bits),
                "sender": np.full(len(starts), sender),
                "keys": _compress_arrays(
                    [np.diff(keys[span], prepend=np.uint64(0)) for span in spans]
                ),
                "counts": _compress_arrays([counts[span] for span in spans]),
            }
        )


class _CountTable:
    """Counts aggregated by key over the requests that one task received."""

    def __init__(self, requests: pa.Table):
        keys = [np.cumsum(deltas) for deltas in _decompress_arrays(requests["keys"])]
        self._addresses = requests.select(["receiver", "sender"])
        self._offsets = lengths_to_offsets([len(request_keys) for request_keys in keys])
        self.keys, self._rows = np.unique(np.concatenate(keys), return_inverse=True)
        self.counts = np.bincount(
            self._rows, np.concatenate(_decompress_arrays(requests["counts"]))
        )

    def answer(self, totals: np.ndarray) -> pa.Table:
        return self._addresses.append_column(
            "totals",
            _compress_arrays(np.split(totals[self._rows], self._offsets[1:-1])),
        )


def _resolve_count_requests(
    requests: DataFrame, stages: list[_ShuffleStage]
) -> DataFrame:
    def aggregate_counts(received: pa.Table) -> pa.Table:
        table = _CountTable(received)
        return table.answer(table.counts)

    def forward_requests(received: pa.Table) -> pa.Table:
        table = _CountTable(received)
        return stages[0].parcels(
            received["receiver"][0].as_py(), table.keys, table.counts
        )

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        return _CountTable(received).answer(_totals_in_key_order(responses))

    shuffled = requests.repartition("receiver")
    if not stages:
        return _groups(shuffled, "receiver").applyInArrow(
            aggregate_counts, RESPONSES_SCHEMA
        )
    responses = _resolve_count_requests(
        _groups(shuffled, "receiver").applyInArrow(forward_requests, REQUESTS_SCHEMA),
        stages[1:],
    )
    return (
        _groups(shuffled, "receiver")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(relay_responses, RESPONSES_SCHEMA)
    )


def _groups(df: DataFrame, column: str) -> GroupedData:
    """Group by ``column`` with fresh column references to avoid ambiguity when cogrouping with a derived DataFrame."""
    return df.toDF(*df.columns).groupBy(column)


def _totals_in_key_order(responses: pa.Table) -> np.ndarray:
    totals = _decompress_arrays(responses.sort_by("receiver")["totals"])
    return np.concatenate([np.zeros(0, np.uint64), *totals]).view(np.int64)


def _compress_arrays(arrays: list[np.ndarray]) -> pa.Array:
    """Compress integer arrays one byte plane at a time, since the planes range from random to all zeros."""
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_array(values: np.ndarray) -> bytes:
        planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
        stream = compressor.compressobj(planes.size)
        blocks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        return b"".join([*blocks, stream.flush()])

    return pa.array(map(compress_array, arrays), pa.binary())


def _decompress_arrays(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    planes = (
        np.frombuffer(decompressor.decompress(payload), np.uint8)
        for payload in compressed.to_pylist()
    )
    return [
        np.stack(plane.reshape(8, -1), axis=1).view("<u8").ravel() for plane in planes
    ]
