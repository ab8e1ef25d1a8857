"""Exact substring deduplication across documents using suffix arrays.

A *window* is the substring of ``length`` bytes at a given position. Its *anchor* (minimizer) is the minimum hash of its
substrings of about half that length, so identical windows have the same anchor and adjacent windows usually share one.

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate and needs no sorting.
2. For each document shard, build suffix and LCP arrays over the remaining windows and resolve duplicates locally.
   A passage that appears in every document is therefore shuffled only once per shard.
3. Repartition the unresolved windows, as text segments, into new shards sorted by anchor. Build a suffix array for
   each shard and merge it with the preceding shards by binary search. Identical windows are now in consecutive
   shards, so the merge is linear and avoids comparing all pairs of shards.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabaudit.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    as_binary,
    as_lists,
    limit_batch_size,
    change_mask,
    uint64_windows,
    mix,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    text_bytes,
    true_runs,
)
from tabaudit.llm.corpus import (
    documents,
    find_exact_duplicates,
    total_text_bytes,
    exclude_documents,
)
from tabaudit.llm.counting import BOUNDING_BITS, Blocks, CountLookup
from tabaudit.llm.suffix_arrays import window_classes
from tabaudit.sources.tables import load

LENGTH = 50
SHARD_BYTES = 1 << 20
HOT_ANCHOR_THRESHOLD = 10_000
SEGMENT_WINDOWS = 1024
CACHED_WINDOWS = 1 << 15

# A segment occurs at each document offset in `starts`. A null `piece` means it is already marked for removal.
SEGMENTS_SCHEMA = "route long, doc_id long, starts array<long>, size long, piece binary"
SPANS_SCHEMA = "doc_id long, starts array<long>, shift long, size long"
CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, size: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = LENGTH,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    The result has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which may begin
    or end mid-character. Substrings are matched against the original input and never cross document boundaries.
    Duplicates within a single document are kept. If an anchor occurs more than ``hot_anchor`` times, its windows are
    partitioned individually to avoid skew.

    Nothing is removed from null, empty or short texts. Among identical texts, the one with the smallest id is kept.
    Texts of any length are searched in full, and empty input returns no rows. For ids and other columns see
    :mod:`tabaudit.llm.corpus`.
    """
    if length < 2:
        raise ValueError("a repeat must be at least 2 bytes long")
    docs = documents(docs)
    exact_duplicates = find_exact_duplicates(docs).where(col("n_bytes") >= length)
    blocks = Blocks(exclude_documents(docs, exact_duplicates), total_text_bytes(docs))
    segments = blocks.with_counts(
        lambda block: _anchor_runs(*text_bytes(block["text"]), length).anchor,
        lambda block, anchor_counts: _search_documents(
            block, anchor_counts, length, hot_anchor
        ),
        SEGMENTS_SCHEMA,
        BOUNDING_BITS,
    )
    sorted_df = segments.repartition("route").sortWithinPartitions("route", "doc_id")
    matches = sorted_df.mapInArrow(
        lambda batches: _search_segments(
            limit_batch_size(batches, "piece", shard_bytes), length
        ),
        SPANS_SCHEMA,
    )
    spans = matches.selectExpr("doc_id", "explode(starts) AS start", "shift", "size")
    cleaned = blocks.beside(
        spans.selectExpr("doc_id", "start + shift AS start", "size"),
        _remove_spans,
        CLEANED_SCHEMA,
    )
    full_span_expr = "array(named_struct('start', 0L, 'size', n_bytes)) AS spans"
    return cleaned.unionByName(
        exact_duplicates.selectExpr("doc_id", "n_bytes", full_span_expr, "X'' AS kept")
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: start position, window count, document index and anchor."""

    start: np.ndarray
    windows: np.ndarray
    document: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return _AnchorRuns(*(column[mask] for column in self))


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete window of ``length`` bytes."""
    packed_bytes = uint64_windows(data) & LOW_BYTE_MASKS[min(length, 8)]
    hashes = np.zeros(max(len(data) - length + 1, 0), np.uint64)
    for shift in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes += packed_bytes[shift : shift + len(hashes)]
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes


def _anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> _AnchorRuns:
    anchor_length = max(length // 2 - 1, 1)
    n_candidates = length - anchor_length + 1
    anchors = np.zeros(len(data) + 1, np.uint64)
    for start in range(0, len(data) - length + 1, CACHED_WINDOWS):
        min_hashes = _string_hashes(
            data[start : start + CACHED_WINDOWS + length - 1], anchor_length
        )
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[start : start + len(min_hashes)] = min_hashes
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_run_start = change_mask(anchors)
    is_run_start[offsets] = is_run_start[limits] = is_run_start[::SEGMENT_WINDOWS] = (
        True
    )
    boundaries = np.flatnonzero(is_run_start)
    starts = boundaries[:-1]
    doc_index = np.searchsorted(offsets, starts, "right") - 1
    return _AnchorRuns(
        starts, np.diff(boundaries), doc_index, mix(anchors[starts])
    ).where(starts < limits[doc_index])


def _min_doc_ids(classes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document id for each equivalence class of windows."""
    min_ids = np.full(classes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, classes, doc_ids)
    return min_ids


def _search_documents(
    block: pa.Table, anchor_counts: CountLookup, length: int, hot_anchor: int
) -> pa.Table:
    """Resolve duplicates within a document shard and emit candidate segments for cross-shard matching."""
    data, offsets = text_bytes(block["text"])
    doc_ids = block["doc_id"].to_numpy()
    runs = _anchor_runs(data, offsets, length)
    occurrences = anchor_counts(runs.anchor)
    runs = runs.where(occurrences > 1)
    is_hot = occurrences[occurrences > 1] > hot_anchor

    covered = np.flatnonzero(
        _coverage_mask(runs.start, runs.windows + length - 1, len(data))
    )
    classes = window_classes(data[covered], length)[
        concat_ranges(np.searchsorted(covered, runs.start), runs.windows)
    ]
    window_doc_ids = np.repeat(doc_ids[runs.document], runs.windows)
    is_duplicate = _min_doc_ids(classes, window_doc_ids)[classes] < window_doc_ids
    positions = concat_ranges(runs.start, runs.windows)

    def build_segments(
        route: np.ndarray,
        starts: np.ndarray,
        list_offsets: np.ndarray,
        sizes: np.ndarray,
        text: pa.Array,
    ) -> pa.Table:
        doc_index = np.searchsorted(offsets, starts, "right") - 1
        columns = [
            route.view(np.int64),
            doc_ids[doc_index[list_offsets[:-1]]],
            as_lists(starts - offsets[doc_index], list_offsets),
        ]
        return pa.table(
            [*columns, sizes, text], ["route", "doc_id", "starts", "size", "piece"]
        )

    starts, sizes = true_runs(
        _coverage_mask(positions[is_duplicate], length, len(data)), offsets
    )
    resolved = build_segments(
        starts,
        starts,
        np.arange(len(starts) + 1),
        sizes,
        pa.nulls(len(starts), pa.binary()),
    )

    unresolved = runs.where(
        ~is_hot
        & (
            np.diff(lengths_to_offsets(~is_duplicate)[lengths_to_offsets(runs.windows)])
            > 0
        )
    )
    sizes = unresolved.windows + length - 1
    text = as_binary(
        data[concat_ranges(unresolved.start, sizes)], lengths_to_offsets(sizes)
    )
    by_anchor = build_segments(
        unresolved.anchor, unresolved.start, np.arange(len(sizes) + 1), sizes, text
    )

    hot_windows = np.flatnonzero(np.repeat(is_hot, runs.windows) & ~is_duplicate)
    hot_windows = hot_windows[np.argsort(classes[hot_windows])]
    class_starts = run_starts(classes[hot_windows])
    sizes = np.full(len(class_starts), length)
    content = data[concat_ranges(positions[hot_windows[class_starts]], sizes)]
    routes, text = _string_hashes(content, length)[::length].copy(), as_binary(
        content, lengths_to_offsets(sizes)
    )
    by_window = build_segments(
        routes,
        positions[hot_windows],
        np.append(class_starts, len(hot_windows)),
        sizes,
        text,
    )
    return pa.concat_tables([resolved, by_anchor, by_window])


class _SortedWindows(NamedTuple):
    """Distinct windows in ascending order, each with the id of the first document that contains it."""

    windows: np.ndarray
    first: np.ndarray

    def locate(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self.windows, windows)
        return indices, np.searchsorted(self.windows, windows, "right") > indices

    def merge(self, other: Self) -> Self:
        indices, found = self.locate(other.windows)
        return _SortedWindows(
            *(
                np.insert(old, indices[~found], new[~found])
                for old, new in zip(self, other)
            )
        )


class _SegmentShard:
    """Suffix array over a batch of segments, reduced to a class per window and a minimum document id per class."""

    def __init__(self, pieces: pa.RecordBatch, length: int):
        encoded = pieces["piece"].dictionary_encode()
        self._data, offsets = text_bytes(encoded.dictionary)
        window_counts = pieces["size"].to_numpy() - length + 1
        self._pieces = pieces
        self._length = length
        self._offsets = lengths_to_offsets(window_counts)
        self._positions = concat_ranges(
            offsets[encoded.indices.to_numpy()], window_counts
        )
        self._classes = window_classes(self._data, length)[self._positions]
        self._owner = np.repeat(pieces["doc_id"].to_numpy(), window_counts)
        self._first = _min_doc_ids(self._classes, self._owner)
        self.routes = pieces["route"].to_numpy()

    def sorted_windows(self, route: int) -> tuple[np.ndarray, _SortedWindows]:
        """Return the classes for the partition key ``route``, and their windows in suffix order."""
        start, stop = (
            self._offsets[np.searchsorted(self.routes, route, side)]
            for side in ("left", "right")
        )
        classes, first_indices = np.unique(self._classes[start:stop], return_index=True)
        windows = sliding_window_view(self._data, self._length)[
            self._positions[start + first_indices]
        ]
        return classes, _SortedWindows(
            windows.view(f"S{self._length}").ravel(), self._first[classes]
        )

    def merge_into(self, seen_windows: _SortedWindows, route: int) -> _SortedWindows:
        """Merge a route's windows with those from earlier shards and update this shard's minimum document ids."""
        classes, shard_windows = self.sorted_windows(route)
        merged = seen_windows.merge(shard_windows)
        self._first[classes] = merged.first[merged.locate(shard_windows.windows)[0]]
        return merged

    def repeats(self) -> pa.RecordBatch:
        starts, window_counts = true_runs(
            self._first[self._classes] < self._owner, self._offsets
        )
        rows = np.searchsorted(self._offsets, starts, "right") - 1
        return _build_span_batch(
            self._pieces.take(rows),
            starts - self._offsets[rows],
            window_counts + self._length - 1,
        )


def _search_segments(
    shards: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in segments sorted by route and document. Only the latest route's windows stay in memory."""
    route, seen_windows = None, None
    for batch in shards:
        resolved = batch.filter(batch["piece"].is_null())
        yield _build_span_batch(
            resolved, np.zeros(len(resolved), np.int64), resolved["size"]
        )
        if len(resolved) == len(batch):
            continue
        shard = _SegmentShard(batch.filter(batch["piece"].is_valid()), length)
        if shard.routes[0] == route:
            seen_windows = shard.merge_into(seen_windows, route)
        if shard.routes[-1] != route:
            route = shard.routes[-1]
            _, seen_windows = shard.sorted_windows(route)
        yield shard.repeats()


def _build_span_batch(
    pieces: pa.RecordBatch, shifts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"],
            "starts": pieces["starts"],
            "shift": shifts,
            "size": sizes,
        }
    )


def _coverage_mask(
    starts: np.ndarray, sizes: np.ndarray | int, n_positions: int
) -> np.ndarray:
    """Return a boolean mask of length ``n_positions`` marking the positions covered by any span."""
    deltas = np.zeros(n_positions + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, starts + sizes, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    block = block.sort_by("doc_id")
    data, offsets = text_bytes(block["text"])
    doc_index = np.searchsorted(block["doc_id"].to_numpy(), spans["doc_id"].to_numpy())
    removed = _coverage_mask(
        offsets[doc_index] + spans["start"].to_numpy(),
        spans["size"].to_numpy(),
        len(data),
    )
    starts, sizes = true_runs(removed, offsets)
    list_offsets = np.searchsorted(starts, offsets)
    merged = pa.StructArray.from_arrays(
        [starts - np.repeat(offsets[:-1], np.diff(list_offsets)), sizes],
        ["start", "size"],
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": as_lists(merged, list_offsets),
            "kept": as_binary(
                data[~removed], offsets - lengths_to_offsets(sizes)[list_offsets]
            ),
        }
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the rest."""
    return remove_duplicate_substrings(load(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
