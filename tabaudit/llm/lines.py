"""Corpus-wide exact and near-duplicate line removal.

Candidates are generated with SimHash (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).
Fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks, so joining on every combination of all but
``d`` blocks finds every such pair. Most similar lines exceed that distance, so the blocking keys from
:mod:`tabaudit.llm.line_keys` are also used. Candidates that share any key are verified by edit similarity alone.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    lag,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
)

from tabaudit.llm.arrays import (
    LOW_BYTE_MASKS,
    as_binary,
    as_lists,
    limit_batch_size,
    batch_by_count,
    batch_by_length,
    change_mask,
    uint64_windows,
    extend,
    freeze_gc,
    mix,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    run_starts,
    text_bytes,
)
from tabaudit.llm.corpus import wrap_rows, deduplicate_by_key
from tabaudit.llm.line_keys import (
    ALL_BITS,
    BANDS,
    are_similar,
    line_keys,
    may_be_similar,
    similarity_bounds,
)
from tabaudit.llm.linking import EDGES_SCHEMA, Similarity, link_buckets
from tabaudit.llm.packing import pack, shard_count, shard_of, unpack
from tabaudit.operators.components import connected_components
from tabaudit.operators.joins import join_lookup
from tabaudit.sources.storage import TemporaryFolder
from tabaudit.sources.tables import load
from tabaudit.workspace import scratch_folder, materialize_parquet, task_count

MAX_HAMMING_DISTANCE = 3
SIMILARITY_THRESHOLD = 0.8

FEATURE_BYTES = 5
FEATURES_PER_BATCH = 1 << 15
TEXT_BATCH_BYTES = 1 << 18
COPY_BATCH_BYTES = 1 << 22
KEY_BATCH_BYTES = 1 << 22
LINK_BATCH_BYTES = 12 << 20
NIBBLE = 15
# Extra join key bits beyond those needed to index the lines, to keep random collisions rare.
SPARE_KEY_BITS = 14
MAX_KEY_BLOCKS = 7
# Buckets up to this size are compared in a single task. Larger ones are linked in full using pivots and tiles.
SMALL_BUCKET = 32
NODES_PER_PART = 1 << 12
# Control how the lower bound finds and extends common substrings. These affect performance only.
ANCHOR_LENGTH = 5
ANCHOR_REACH = 32
ANCHOR_STEP = 5
PASSAGE_STEPS = (64, 16, 4, 1)
# Longer lines are checked against more bounds before the exact comparison. These thresholds affect performance only.
LONG_LINE = 1 << 8
VERY_LONG_LINE = 1 << 11
HUGE_LINE = 1 << 15
FILTER_BITS = 20

LINES_SCHEMA = "doc_id long, line_no int, line string, fingerprint long"
PACKED_KEYS_SCHEMA = "shard long, first_node long, keys binary, nodes binary"
BUCKETS_SCHEMA = "pivot long, size long, part long, nodes array<long>"

# Maps normalised lines, or their fingerprints, to arrays of line indices and uniformly distributed 64-bit keys.
KeyFunction = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


def find_repeated_lines(
    docs: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and ``repeats``, the zero-based duplicate line numbers, for each document with duplicates.

    Lines are lowercased and each run of non-alphanumeric ASCII characters is collapsed to one space. Two lines are
    similar if ``1 - edit_distance / max_length`` is at least ``similarity``. In each connected component, every
    occurrence after the first (by id, then line number) is a duplicate. Lines that are empty after normalisation
    are never duplicates. Ids must be unique.

    Similar lines are guaranteed to match if both have under 15 characters or their SimHashes differ in at most
    ``max_distance`` bits. Other pairs rely on MinHash, which can miss a pair whose edits change most of its shingles.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(ifnull(text, '')) AS text"
    )
    with scratch_folder(docs.sparkSession) as scratch:
        lines = materialize_parquet(_line_occurrences(texts), scratch, lightly=True)
        position_cols = ["doc_id", "line_no"]
        distinct_lines = lines.where("NOT is_copy")
        components = _find_connected_components(
            distinct_lines, max_distance, similarity, scratch
        )
        members = components.union(
            components.selectExpr("component AS node", "component").distinct()
        )
        linked = materialize_parquet(
            join_lookup(distinct_lines, members, ["node"], "inner").select(
                "component", *position_cols
            ),
            scratch,
        )
        first_occurrences = (
            linked.groupBy("component")
            .agg(F.min(struct(*position_cols)).alias("first"))
            .select("first.*")
        )
        duplicates = (
            linked.join(first_occurrences, position_cols, "left_anti")
            .select(*position_cols)
            .union(lines.where("is_copy").select(*position_cols))
        )
        # A document's lines are spread across partitions, so partial aggregation would not reduce the shuffle.
        by_document = duplicates.repartition("doc_id").groupBy("doc_id")
        return materialize_parquet(
            by_document.agg(sort_array(collect_list("line_no")).alias("repeats"))
        )


def remove_repeated_lines(
    docs: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Remove the lines reported by :func:`find_repeated_lines` from each document.

    The result has ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the full input ``row`` as a
    struct. Null text stays null and has no lines; empty text counts as one blank line. Duplicates within a document
    are also removed. Lines and texts are compared without truncation, and empty input returns no rows. See
    :mod:`tabaudit.llm.corpus` for how ids and other columns are handled.
    """
    docs = deduplicate_by_key(docs)
    with_repeats = join_lookup(
        wrap_rows(docs), find_repeated_lines(docs, max_distance, similarity), ["doc_id"]
    )
    gap_expr = "array_repeat(false, line_no - ifnull(get(repeats, i - 1), -1) - 1)"
    is_repeat_expr = (
        f"flatten(transform(repeats, (line_no, i) -> array_append({gap_expr}, true)))"
    )
    retained_lines_expr = (
        f"zip_with(lines, {is_repeat_expr}, (line, gone) -> if(gone, NULL, line))"
    )
    return with_repeats.withColumn("lines", split("row.text", "\n")).selectExpr(
        "doc_id",
        rf"if(repeats IS NULL, row.text, array_join({retained_lines_expr}, '\n')) AS text",
        "ifnull(array_size(lines), 0L) AS n_lines",
        "ifnull(array_size(repeats), 0L) AS n_removed",
        "row",
    )


def normalize(lines: pa.Array) -> pa.Array:
    """Lowercase each line and join its words with single spaces."""
    data, offsets = text_bytes(pc.utf8_lower(lines))
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    after_word = np.append(False, in_word)
    after_word[offsets] = False
    keep_mask = in_word | after_word[:-1]
    normalized = np.maximum(data * in_word, ord(" "))[keep_mask]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return pc.ascii_rtrim(as_binary(normalized, offsets).view(pa.string()), " ")


def simhashes(lines: pa.Array) -> np.ndarray:
    """Compute the SimHash of each non-empty line: the bitwise majority of its distinct 5-byte shingle hashes.

    Weighting shingles by frequency would make all long lines in a language converge on the same fingerprint.
    """
    data, offsets = text_bytes(lines)
    lengths = np.diff(offsets)
    fingerprints = np.zeros(len(lines), np.int64)
    padded = np.append(
        data, np.zeros(lengths.max(initial=0) + FEATURE_BYTES + NIBBLE, np.uint8)
    )
    windows = sliding_window_view(padded, len(padded) - len(data))
    for rows in batch_by_length(lengths, FEATURES_PER_BATCH):
        width = -(-(lengths[rows[-1]] + FEATURE_BYTES) // NIBBLE) * NIBBLE
        fingerprints[rows] = _majority_bits(
            *_hash_features(windows[offsets[rows], :width], lengths[rows])
        )
    return fingerprints


def _hash_features(
    texts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes (0 in unused slots) and their count for each padded row of line bytes."""
    min_length, width = lengths.min(), texts.shape[1]
    texts[:, min_length:] *= np.arange(min_length, width) < lengths[:, None]
    shingles = uint64_windows(texts.ravel())[:-1].copy()
    shingles &= LOW_BYTE_MASKS[FEATURE_BYTES]
    by_line = shingles.reshape(texts.shape)
    by_line[:, -FEATURE_BYTES:] = 0
    by_line.sort()
    is_distinct = change_mask(shingles).reshape(texts.shape)
    # Padding zeros sort to the front of each row. Count them only if the line also has an all-zero shingle.
    is_distinct[:, 0] = by_line[np.arange(len(lengths)), width - lengths] == 0
    features = mix(by_line)
    features *= is_distinct
    return features, np.bitwise_count(np.packbits(is_distinct, axis=1)).sum(
        axis=1, dtype=np.int32
    )


def _majority_bits(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits that are set in more than half of each row's ``counts`` features."""
    # Packed counters (SWAR) are all updated by one addition. Two bits count up to 3, a nibble 15 and a byte 255.
    layers = np.ascontiguousarray(
        features.reshape(len(counts), NIBBLE, -1).swapaxes(0, 1)
    )
    bit_pairs = reduce(
        np.add, _widen_counters(layers.reshape(3, NIBBLE // 3, -1), 1).swapaxes(0, 1)
    )
    nibbles = _widen_counters(bit_pairs, 2).sum(axis=2)
    widened = _widen_counters(nibbles, 4).reshape(8, len(counts), -1)
    counters = np.add.reduceat(
        widened, np.arange(0, widened.shape[2], 255 // NIBBLE), axis=2
    )
    bit_counts = (
        counters.transpose(2, 1, 0).copy().view(np.uint8).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > counts[:, None] // 2, axis=1).view(np.int64).ravel()


def _widen_counters(counters: np.ndarray, bits: int) -> np.ndarray:
    """Split each word's ``bits``-wide counters into even and odd lanes of twice the width."""
    widened = np.empty((2, *counters.shape), np.uint64)
    even_mask = ALL_BITS // ((1 << bits) + 1)
    np.bitwise_and(counters, even_mask, out=widened[0])
    np.bitwise_and(
        np.right_shift(counters, bits, out=widened[1]), even_mask, out=widened[1]
    )
    return widened


def edit_similarity(left: str, right: str) -> float:
    """Compute ``1 - levenshtein_distance / max_length`` using Myers' bit-vector algorithm (1999)."""
    max_length = max(len(left), len(right), 1)
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    # Bit i marks a positive or negative vertical delta from row i to row i + 1 in the current column.
    row_mask = (1 << len(left)) - 1
    v_pos, v_neg = row_mask, 0
    for character in right:
        matches = char_masks.get(character, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & row_mask
        v_neg = diag_zero & h_pos & row_mask
    return (
        max_length - len(right) - v_pos.bit_count() + v_neg.bit_count()
    ) / max_length


def similarity_lower_bound(left: str, right: str) -> float:
    """Compute a fast lower bound on edit similarity by aligning common substrings and counting the rest as edits.

    Matches are seeded by short anchors. Anchor length, stride and search range grow with the gap since the last match.
    """
    left_pos = right_pos = start = edits = 0
    while start < len(left):
        gap = start - left_pos
        anchor = left[start : start + ANCHOR_LENGTH + gap.bit_length()]
        match_pos = right.find(anchor, right_pos, right_pos + ANCHOR_REACH + 3 * gap)
        if match_pos < 0:
            start += ANCHOR_STEP + gap // 8
            continue
        stop = start + len(anchor)
        shift = match_pos - start
        while (
            start > left_pos
            and match_pos > right_pos
            and left[start - 1] == right[match_pos - 1]
        ):
            start, match_pos = start - 1, match_pos - 1
        for step in PASSAGE_STEPS:
            while (chunk := left[stop : stop + step]) and right.startswith(
                chunk, stop + shift
            ):
                stop += len(chunk)
        edits += max(start - left_pos, match_pos - right_pos)
        left_pos = stop
        right_pos = stop + shift
        start = stop + ANCHOR_STEP
    max_length = max(len(left), len(right), 1)
    return (
        max_length - edits - max(len(left) - left_pos, len(right) - right_pos)
    ) / max_length


def block_masks(max_distance: int, num_lines: int) -> np.ndarray:
    """Build masks so fingerprints within ``max_distance`` match on at least one. More lines get more, wider masks."""
    key_bits = num_lines.bit_length() + SPARE_KEY_BITS
    key_blocks = next(
        (
            n
            for n in range(1, MAX_KEY_BLOCKS)
            if 64 * n // (n + max_distance) >= key_bits
        ),
        MAX_KEY_BLOCKS,
    )
    boundaries = [
        64 * block // (key_blocks + max_distance)
        for block in range(key_blocks + max_distance + 1)
    ]
    blocks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    return np.array(
        [sum(selected) for selected in combinations(blocks, key_blocks)], np.uint64
    )


def _line_occurrences(texts: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each line that is non-empty after normalisation.

    The first occurrence keeps its ``line`` and SimHash ``fingerprint``; exact duplicates are flagged ``is_copy``.
    """
    lines = texts.mapInArrow(_deduplicate_batch_lines, LINES_SCHEMA)
    # Partition known duplicates by position to avoid skew: a window holds at most one row per batch and distinct line.
    partition_key = expr("if(line IS NULL, xxhash64(doc_id, line_no), xxhash64(line))")
    previous_line = lag("line").over(
        Window.partitionBy("spread").orderBy("line", "doc_id", "line_no")
    )
    flagged = lines.withColumn("spread", partition_key).withColumn(
        "earlier", previous_line
    )
    flagged = flagged.withColumn("is_copy", expr("line IS NULL OR line <=> earlier"))
    with_ids = flagged.withColumn("node", monotonically_increasing_id())
    return with_ids.selectExpr(
        "doc_id",
        "line_no",
        "is_copy",
        "if(is_copy, NULL, line) AS line",
        "fingerprint",
        "node",
    )


def _deduplicate_batch_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield normalised lines and their SimHashes, with both null after a line's first occurrence in the batch."""
    freeze_gc()
    for batch in limit_batch_size(batches, "text", COPY_BATCH_BYTES):
        normalized = pa.Table.from_batches(_normalized_lines([batch]))
        lines = normalized["line"].dictionary_encode().combine_chunks()
        codes = lines.indices.to_numpy()
        order = np.argsort(normalized["doc_id"].to_numpy(), kind="stable")
        first_indices = order[np.unique(codes[order], return_index=True)[1]]
        positions = normalized.drop_columns("line")
        distinct_lines = positions.take(first_indices).append_column(
            "line", lines.dictionary
        )
        distinct_lines = distinct_lines.append_column(
            "fingerprint", pa.array(simhashes(lines.dictionary))
        )
        duplicates = positions.take(np.delete(np.arange(len(positions)), first_indices))
        yield from pa.concat_tables(
            [distinct_lines, duplicates], promote_options="default"
        ).to_batches()


def _normalized_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches, "text", TEXT_BATCH_BYTES):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = normalize(doc_lines.flatten())
        non_empty = np.flatnonzero(pc.binary_length(lines).to_numpy())
        doc_indices = doc_lines.value_parent_indices().to_numpy()[non_empty]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "line_no": (
                    non_empty - doc_lines.offsets.to_numpy()[doc_indices]
                ).astype(np.int32),
                "line": lines.take(non_empty),
            }
        )


def _find_connected_components(
    distinct_lines: DataFrame,
    max_distance: int,
    similarity: float,
    scratch: TemporaryFolder,
) -> DataFrame:
    """Cluster similar lines that share a key, mapping each non-root ``node`` to the minimum id as ``component``."""
    lines = distinct_lines.select("node", "line")
    num_lines = lines.count()
    masks = block_masks(max_distance, num_lines)

    def block_keys(fingerprints: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.arange(len(fingerprints))
        bits = fingerprints.to_numpy().view(np.uint64)
        for mask, seed in zip(masks, mix(masks)[:, None]):
            yield rows, extend(seed, bits & mask)

    # Materialise separately so that only one type of key is on disk at a time.
    fingerprints = distinct_lines.select("node", "fingerprint")
    band_keys = partial(line_keys, similarity=similarity)
    block_buckets = materialize_parquet(
        _build_buckets(fingerprints, block_keys, num_lines * len(masks)),
        scratch,
        lightly=True,
    )
    band_buckets = materialize_parquet(
        _build_buckets(lines, band_keys, num_lines * BANDS), scratch, lightly=True
    )
    buckets = block_buckets.union(band_buckets)
    edges = materialize_parquet(
        link_small_buckets(
            buckets.where(col("size") <= SMALL_BUCKET), lines, similarity
        ),
        scratch,
    )
    large_buckets = buckets.where(col("size") > SMALL_BUCKET)
    if large_buckets.isEmpty():
        return connected_components(edges, "node", "component")
    members = materialize_parquet(merge_buckets_by_pivot(large_buckets), scratch)
    member_lines = join_lookup(
        lines, members.select("node").distinct(), ["node"], "left_semi"
    )
    values = materialize_parquet(
        member_lines.selectExpr("node", "struct(line) AS value"), scratch
    )
    return link_buckets(
        members, values, _build_line_similarity(similarity), known=edges
    )


def merge_buckets_by_pivot(buckets: DataFrame) -> DataFrame:
    """Merge buckets that share a pivot into one ``bucket``, with one row per distinct ``node``.

    ``oddness`` is the reciprocal of how many of those buckets contain the line, so lower is more representative.
    """
    merged = buckets.groupBy("pivot", "part").agg(
        sort_array(flatten(collect_list("nodes"))).alias("nodes")
    )
    run_ends = expr(
        "filter(sequence(1, size(nodes)), i -> NOT nodes[i - 1] <=> get(nodes, i))"
    )
    # Keep `ends` out of the lambda: Spark may inline it and recompute the whole array for every line.
    starts_expr = "slice(array_prepend(ends, 0), 1, size(ends))"
    key_counts_expr = f"zip_with({starts_expr}, ends, (start, stop) -> struct(nodes[start] AS node, stop - start AS keys))"
    members = merged.withColumn("ends", run_ends).selectExpr(
        "pivot AS bucket", f"{key_counts_expr} AS nodes"
    )
    members = members.selectExpr("bucket", "explode(nodes) AS node").select(
        "bucket", "node.*"
    )
    return members.groupBy("bucket", "node").agg((1 / F.sum("keys")).alias("oddness"))


def _build_buckets(
    lines: DataFrame, key_func: KeyFunction, expected_keys: int
) -> DataFrame:
    """Group ``nodes`` that share a key into buckets, with the minimum node as ``pivot`` and the count as ``size``.

    ``lines`` must have ``node`` followed by the column to derive keys from.
    Large buckets are split into one row per ``part`` by the low bits of the node id, so similar buckets split alike.
    Keys are identified by their shard plus 32 bits. Rare collisions merge buckets, which only adds candidates.
    """
    num_shards = shard_count(lines.sparkSession, 4 * expected_keys)

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_gc()
        for batch in batches:
            # Shuffle only the low 16 bits of each node id; all nodes in a packed row share the high bits.
            base_ids = batch["node"].to_numpy() >> 16 << 16
            for start, stop in pairwise([*run_starts(base_ids), len(batch)]):
                local_ids = batch["node"][start:stop].to_numpy().astype(np.uint16)
                parts = [
                    (
                        shard_of(keys, num_shards),
                        keys.astype(np.uint32),
                        local_ids.take(rows),
                    )
                    for rows, keys in key_func(batch.column(1)[start:stop])
                ]
                shard_ids, keys, nodes = map(np.concatenate, zip(*parts))
                yield pack(
                    shard_ids, {"first_node": base_ids[start]}, keys=keys, nodes=nodes
                )

    def build_shard_buckets(shard: pa.Table) -> pa.Table:
        (keys, counts), (nodes, _) = unpack(shard["keys"], np.uint32), unpack(
            shard["nodes"], np.uint16
        )
        indices = _duplicate_key_indices(keys)
        base_ids = shard["first_node"].to_numpy()[
            np.searchsorted(np.cumsum(counts), indices, side="right")
        ]
        keys = keys[indices]
        nodes = base_ids + nodes[indices]
        starts = run_starts(keys)
        sizes = np.diff(starts, append=len(keys))
        parts = nodes % (
            1 << np.ceil(np.log2(-(-sizes // NODES_PER_PART))).astype(np.int64)
        ).repeat(sizes)
        row_keys = np.arange(len(starts)).repeat(sizes) << 32 | parts
        order = np.argsort(row_keys, kind="stable")
        row_starts = run_starts(row_keys[order])
        bucket, part = np.divmod(row_keys[order[row_starts]], 1 << 32)
        return pa.table(
            {
                "pivot": np.minimum.reduceat(nodes, starts)[bucket],
                "size": sizes[bucket],
                "part": part,
                "nodes": as_lists(nodes[order], np.append(row_starts, len(keys))),
            }
        )

    packed = lines.mapInArrow(pack_keys, PACKED_KEYS_SCHEMA).repartition(
        task_count(lines.sparkSession), "shard"
    )
    return packed.groupBy("shard").applyInArrow(build_shard_buckets, BUCKETS_SCHEMA)


def _duplicate_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return indices of duplicate 32-bit keys in key order, prefiltering with a faster sort of the keys alone."""
    sorted_keys = np.sort(keys)
    prefix_filter = np.zeros(1 << FILTER_BITS, bool)
    prefix_filter[sorted_keys[~change_mask(sorted_keys)] >> 32 - FILTER_BITS] = True
    indices = np.flatnonzero(prefix_filter.take(keys >> 32 - FILTER_BITS))
    indexed_keys = np.sort(
        keys[indices].astype(np.uint64) << 32 | indices.view(np.uint64)
    )
    is_run_start = np.append(change_mask(indexed_keys >> 32), True)
    return indexed_keys[~(is_run_start[:-1] & is_run_start[1:])].astype(np.uint32)


def link_small_buckets(
    buckets: DataFrame, lines: DataFrame, similarity: float
) -> DataFrame:
    """Return edges connecting similar ``lines`` among each bucket's ``nodes``, at most one per node and bucket.

    Buckets with the same pivot (minimum node) are compared together, so each text is shuffled once per pivot.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in limit_batch_size(batches, "line", KEY_BATCH_BYTES):
            last_start = run_starts(batch["pivot"].to_numpy())[-1]
            buffer_bytes = buffer_bytes + batch.nbytes
            has_new_pivot = (
                last_start or buffer and buffer[-1]["pivot"][-1] != batch["pivot"][0]
            )
            if has_new_pivot and buffer_bytes >= LINK_BATCH_BYTES:
                yield _spanning_edges(
                    pa.Table.from_batches([*buffer, batch[:last_start]]), similarity
                )
                buffer = []
                buffer_bytes = 0
                batch = batch[last_start:]
            buffer.append(batch)
        if buffer:
            yield _spanning_edges(pa.Table.from_batches(buffer), similarity)
        release_memory()

    node_sets = (
        buckets.selectExpr("array_min(nodes) AS pivot", "sort_array(nodes) AS nodes")
        .repartition("pivot")
        .distinct()
    )
    # Emit one row per member for its text. Buckets of over two nodes add a row for the node list, under a sentinel id.
    explode_expr = "posexplode(if(size(nodes) > 2, array_append(nodes, ~pivot), nodes)) AS (place, node)"
    members = node_sets.selectExpr("*", explode_expr).selectExpr(
        "pivot", "node", "if(place = size(nodes), nodes, NULL) AS nodes"
    )
    members = members.distinct().hint("shuffle_hash").join(lines, "node", "left")
    partitioned = members.repartition(
        task_count(lines.sparkSession), "pivot"
    ).sortWithinPartitions("pivot", "node")
    return partitioned.mapInArrow(link_partition, EDGES_SCHEMA)


def _spanning_edges(table: pa.Table, similarity: float) -> pa.RecordBatch:
    """Merge each pivot's clear duplicates with union-find, then compare the unconnected pairs in each bucket."""
    members = table.filter(table["nodes"].is_null())
    buckets = table.filter(table["nodes"].is_valid())
    lines = members["line"].combine_chunks()
    nodes = members["node"].to_numpy()
    texts = lines.to_numpy(zero_copy_only=False).tolist()
    lengths = pc.utf8_length(lines).to_numpy()
    starts = run_starts(members["pivot"].to_numpy())
    indices = np.arange(len(nodes))
    pivots = starts.repeat(np.diff(starts, append=len(nodes)))
    parents = indices.tolist()

    def passes_length_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.minimum(lengths[left], lengths[right])
            / np.maximum(lengths[left], lengths[right])
            >= similarity
        )

    def find_root(row: int) -> int:
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row

    rows = _member_indices(members, buckets)
    sizes = pc.list_value_length(buckets["nodes"]).to_numpy()
    # Try the lower bound only where it is likely to pass and would save one long comparison or several short ones.
    bucket_counts = np.bincount(rows, minlength=len(nodes))
    use_lower_bound = ((lengths > LONG_LINE) | (bucket_counts > 0)) & (
        _shares_prefix_or_suffix(lines, pivots) | (bucket_counts > 2)
    )
    candidates = np.flatnonzero(
        (indices != pivots) & use_lower_bound & passes_length_filter(indices, pivots)
    )
    for row, pivot in zip(candidates.tolist(), pivots[candidates].tolist()):
        if similarity_lower_bound(texts[row], texts[pivot]) >= similarity:
            parents[row] = pivot

    unmatched = np.array(parents) != pivots
    bucket_starts, bucket_sizes = (
        values.repeat(sizes)[unmatched[rows]]
        for values in (lengths_to_offsets(sizes)[:-1], sizes)
    )
    left = np.append(indices[unmatched], rows[unmatched[rows]].repeat(bucket_sizes))
    right = np.append(
        pivots[unmatched], rows[concat_ranges(bucket_starts, bucket_sizes)]
    )
    is_candidate = (left != right) & passes_length_filter(left, right)
    left, right, inverse = _distinct_pairs(left[is_candidate], right[is_candidate])

    # Pairs that share more buckets are more likely to be duplicates.
    shared_counts = np.bincount(inverse)
    likely_pairs = np.argsort(-shared_counts)[: np.count_nonzero(shared_counts > 2)]
    likely_pairs = likely_pairs[left[likely_pairs] != pivots[left[likely_pairs]]]
    for i, j in zip(left[likely_pairs].tolist(), right[likely_pairs].tolist()):
        min_root, max_root = sorted((find_root(i), find_root(j)))
        if (
            min_root != max_root
            and similarity_lower_bound(texts[i], texts[j]) >= similarity
        ):
            parents[max_root] = min_root

    roots = np.array(list(map(find_root, range(len(nodes)))))
    left, right = (side[roots[left] != roots[right]] for side in (left, right))
    is_similar = _similar_pairs(lines, left, right, similarity)
    for i, j in zip(left[is_similar].tolist(), right[is_similar].tolist()):
        min_root, max_root = sorted((find_root(i), find_root(j)))
        parents[max_root] = min_root
    components = nodes[list(map(find_root, range(len(nodes))))]
    return pa.record_batch({"node": nodes, "component": components}).filter(
        nodes != components
    )


def _member_indices(members: pa.Table, buckets: pa.Table) -> np.ndarray:
    """Return the index of every bucket node in ``members``, which must be sorted by ``pivot`` and ``node``."""
    pivots = members["pivot"].to_numpy()
    nodes = members["node"].to_numpy()
    sorted_nodes = np.sort(nodes)
    node_sets = buckets["nodes"].combine_chunks()

    def encode_key(pivot: np.ndarray, node: np.ndarray) -> np.ndarray:
        return np.searchsorted(pivots, pivot) << 32 | np.searchsorted(
            sorted_nodes, node
        )

    lookup_keys = encode_key(
        buckets["pivot"].take(node_sets.value_parent_indices()).to_numpy(),
        node_sets.flatten().to_numpy(),
    )
    return np.searchsorted(encode_key(pivots, nodes), lookup_keys)


def _shares_prefix_or_suffix(lines: pa.Array, other_indices: np.ndarray) -> np.ndarray:
    """Check whether each line shares an 8-byte prefix or suffix with the line at ``other_indices``."""
    affixes = pc.binary_slice(lines.cast(pa.binary()), 0, 8), pc.binary_slice(
        lines.cast(pa.binary()), -1, -9, -1
    )
    return pc.or_(
        *(pc.equal(affix, affix.take(other_indices)) for affix in affixes)
    ).to_numpy(zero_copy_only=False)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate unordered pairs, also returning the index of each input pair in the result."""
    pairs, inverse = np.unique(
        np.minimum(left, right) << 32 | np.maximum(left, right), return_inverse=True
    )
    return *np.divmod(pairs, 1 << 32), inverse


def _similar_pairs(
    lines: pa.Array, left: np.ndarray, right: np.ndarray, similarity: float
) -> np.ndarray:
    """Return an exact mask of the line index pairs that meet the similarity threshold."""
    lengths = pc.utf8_length(lines).to_numpy()[left]
    is_similar = np.zeros(len(left), bool)
    for pair in np.flatnonzero(lengths > VERY_LONG_LINE):
        is_similar[pair] = (
            similarity_lower_bound(
                lines[left[pair]].as_py(), lines[right[pair]].as_py()
            )
            >= similarity
        )
    unresolved = ~is_similar
    if len(huge_pairs := np.flatnonzero(unresolved & (lengths > HUGE_LINE))):
        unresolved[huge_pairs] = may_be_similar(
            lines, left[huge_pairs], right[huge_pairs], similarity
        )
    if unresolved.any():
        is_similar[unresolved] = are_similar(
            lines, left[unresolved], right[unresolved], similarity
        )
    return is_similar


def _is_similar(left: str, right: str, similarity: float) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) / len(longer) < similarity:
        return False
    return (
        similarity_lower_bound(longer, shorter) >= similarity
        or edit_similarity(longer, shorter) >= similarity
    )


def _build_line_similarity(similarity: float) -> Similarity:
    def linked(left: dict, right: dict) -> bool:
        return _is_similar(left["line"], right["line"], similarity)

    def may_link(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        return similarity_bounds(left.field("line"), right.field("line")) >= similarity

    def linked_pairs(
        values: pa.StructArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        lines = values.field("line").dictionary_encode()
        codes = lines.indices.to_numpy().astype(np.int64)
        left_codes, right_codes, inverse = _distinct_pairs(codes[left], codes[right])
        lengths = np.sort(
            pc.utf8_length(lines.dictionary).to_numpy()[[left_codes, right_codes]],
            axis=0,
        )
        is_similar = lengths[0] / lengths[1] >= similarity
        for rows in batch_by_count(
            np.flatnonzero(is_similar), lengths[1, is_similar], KEY_BATCH_BYTES
        ):
            is_similar[rows] = _similar_pairs(
                lines.dictionary, left_codes[rows], right_codes[rows], similarity
            )
        return is_similar[inverse]

    return Similarity(linked, may_link, linked_pairs)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without lines seen earlier in the corpus, and the number of lines removed."""
    return remove_repeated_lines(load(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )
