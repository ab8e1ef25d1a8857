"""Vectorised operations on the texts in an Arrow batch.

Ragged data is stored as a flat array with ``offsets``: item ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

import ctypes
import gc
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Well above a task's initial object count, and well below the number that numpy, Arrow and pandas keep alive.
GC_FREEZE_THRESHOLD = 20_000

Texts = pa.Array | pa.ChunkedArray


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive tasks, and their allocators would otherwise stay at peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def freeze_gc() -> None:
    """Freeze live objects so that the GC does not rescan loaded libraries after every task. Call at task start."""
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``size`` bytes or items, exceeded by at most one row."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        batch_starts = run_starts(
            lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
        )
        yield from (
            batch.slice(start, stop - start)
            for start, stop in pairwise([*batch_starts, len(batch)])
        )


def batch_by_count(
    items: np.ndarray, counts: np.ndarray, size: int
) -> list[np.ndarray]:
    """Split items, in order, into batches whose ``counts`` sum to at most ``size``, exceeded by at most one item."""
    return np.split(items, run_starts(lengths_to_offsets(counts)[:-1] // size))[1:]


def batch_by_length(lengths: np.ndarray, size: int) -> list[np.ndarray]:
    """Batch the indices of non-empty items by similar length, with about ``size`` elements or one long item each."""
    order = np.argsort(lengths)
    sorted_lens = lengths[order]
    is_start = change_mask(lengths_to_offsets(sorted_lens)[:-1] // size) | change_mask(
        np.floor(2 * np.log2(sorted_lens))
    )
    return np.split(order, np.flatnonzero(is_start))[1:]


def text_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(
    starts: np.ndarray | int, lengths: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges of ``lengths[i]`` positions, each starting at ``starts[i]``."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(change_mask(values))


def true_runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of true flags, split at item boundaries."""
    is_boundary = np.append(change_mask(flags), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    true_run_indices = np.flatnonzero(flags[boundaries[:-1]])
    starts = boundaries[true_run_indices]
    return starts, boundaries[true_run_indices + 1] - starts


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-padded 8-byte window at each position, including the end, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the six ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def extend(prefixes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next item to hash the extended sequence."""
    return mix(prefixes * GOLDEN_GAMMA + items)


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a 64-bit hash per word and the word offsets of each text."""
    data, offsets = text_bytes(texts)
    starts, lengths = true_runs(~is_space(data), offsets)
    chunk_counts = (lengths + 7) >> 3
    positions = concat_ranges(starts, chunk_counts, 8)
    remaining = np.repeat(starts + lengths, chunk_counts) - positions
    hashes = extend(
        remaining.view(np.uint64),
        uint64_windows(data)[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)],
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)]), np.searchsorted(
        starts, offsets
    )
