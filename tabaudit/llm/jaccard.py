"""Cluster documents by the exact Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).
Within a size band, similar sets differ in a bounded number of shingles. The shingle domain is hashed into
partitions of three cells each, and a signature hashes a set's shingles in two cells of a partition. One difference
leaves one of its partition's signatures unchanged, and it takes two to change all three, so similar sets must
share a signature.

There are about twice as many partitions as this guarantee requires. Each set can therefore emit only its rarest
signatures (prefix filtering), so common boilerplate does not generate candidate pairs.
"""

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tabaudit.llm.arrays import (
    Texts,
    change_mask,
    extend,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    text_bytes,
    word_hashes,
)
from tabaudit.llm.corpus import (
    documents,
    find_exact_duplicates,
    total_text_bytes,
    exclude_documents,
)
from tabaudit.llm.counting import BOUNDING_BITS, Blocks, CountLookup
from tabaudit.llm.linking import Similarity, link_buckets
from tabaudit.operators.joins import salted_join
from tabaudit.sources.tables import load
from tabaudit.workspace import scratch_folder, materialize_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.75

CELLS = 3
CELL_SUBSETS = np.array(list(combinations(range(CELLS), CELLS - 1)))
SPARE_PARTS = 16
MATRIX_COLUMNS = 1 << 15

SHINGLE_SETS_SCHEMA = (
    "doc_id long, n_shingles long, n_shared long, shared binary, signatures array<long>"
)


def find_similar_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the document's connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is a set of shingles of ``shingle_size``
    words, compared by 64-bit hash; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is greater than or equal to ``threshold``.

    Text that is null or has no words is never linked, even to its exact duplicates. Texts are never truncated, and
    empty input returns no rows. See :mod:`tabaudit.llm.corpus` for how ids and other columns are handled.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    docs = documents(docs)
    duplicates = find_exact_duplicates(docs)

    with scratch_folder(docs.sparkSession) as scratch:
        signatures_df = Blocks(
            exclude_documents(docs, duplicates), total_text_bytes(docs)
        ).with_counts(
            lambda block: shingle_sets(block["text"], shingle_size)[0],
            lambda block, lookup_counts: _compute_block_signatures(
                block, lookup_counts, shingle_size, min_similarity
            ),
            SHINGLE_SETS_SCHEMA,
            BOUNDING_BITS,
        )
        sets = materialize_parquet(signatures_df, scratch)
        candidates = sets.where("shared IS NOT NULL").withColumnRenamed(
            "doc_id", "node"
        )
        members = candidates.selectExpr(
            "explode(signatures) AS bucket",
            "node",
            "1 - n_shared / n_shingles AS oddness",
        )
        values = candidates.selectExpr("node", "struct(n_shingles, shared) AS value")
        components = link_buckets(
            materialize_parquet(members, scratch), values, _jaccard(min_similarity)
        )
        labelled = sets.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        originals = materialize_parquet(
            labelled.selectExpr(
                "doc_id", "n_shingles", "ifnull(component, doc_id) AS component_id"
            )
        )
    labelled_duplicates = salted_join(
        duplicates, originals.withColumnRenamed("doc_id", "original"), ["original"]
    )
    return originals.union(
        labelled_duplicates.selectExpr(
            "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, component_id)"
        )
    )


def shingle_sets(texts: Texts, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order, and their offsets."""
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1], counts)
    widths = np.repeat(lengths, counts)
    shingles = mix(hashes[starts])
    for shift in range(1, shingle_size):
        shingles = np.where(
            shift < widths,
            extend(shingles, hashes.take(starts + shift, mode="clip")),
            shingles,
        )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_distinct = change_mask(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def signatures(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Compute a set's signatures, such that any two sets meeting ``threshold`` share at least one.

    ``frequencies`` are upper bounds on each shingle's document frequency and must be consistent across sets. A pair
    is matched in the size band of its smaller set, where band ``b`` covers sizes with bit length ``b``.
    """
    bands = range(
        math.ceil(len(shingles) * threshold).bit_length(),
        len(shingles).bit_length() + 1,
    )
    return np.concatenate(
        [
            _band_signatures(shingles, frequencies, 1 / threshold - 1, band)
            for band in bands
        ]
    )


def _band_signatures(
    shingles: np.ndarray, frequencies: np.ndarray, max_diff_ratio: Fraction, band: int
) -> np.ndarray:
    """Compute signatures for one size band, allowing ``max_diff_ratio`` differences per shared shingle."""
    n_partitions = math.ceil(max_diff_ratio * 2**band) + SPARE_PARTS
    max_diffs = math.floor(
        max_diff_ratio * min(int(np.count_nonzero(frequencies > 1)), 2**band - 1)
    )
    cell_ids = (shingles % np.uint64(CELLS * n_partitions)).view(np.int64)
    hash_sums = np.zeros(CELLS * n_partitions, np.uint64)
    min_freqs = np.full(CELLS * n_partitions, np.iinfo(np.int64).max)
    np.add.at(hash_sums, cell_ids, shingles)
    np.minimum.at(min_freqs, cell_ids, frequencies)
    hash_sums = hash_sums.reshape(CELLS, n_partitions)[CELL_SUBSETS].sum(axis=1).ravel()
    min_freqs = min_freqs.reshape(CELLS, n_partitions)[CELL_SUBSETS].min(axis=1).ravel()

    # Prefix filtering: all sets order signatures the same way, and each keeps the shortest prefix that max_diffs
    # differences cannot fully invalidate. The prefixes of two similar sets thus include their first shared signature.
    order = np.argsort(min_freqs, kind="stable")
    ranks = np.argsort(order).reshape(CELLS, n_partitions)
    invalidation_ranks = np.concatenate([ranks.min(axis=0), ranks.max(axis=0)])
    prefix = order[: np.partition(invalidation_ranks, max_diffs)[max_diffs] + 1]
    prefix = prefix[min_freqs[prefix] > 1]
    return extend(mix(prefix.view(np.uint64) << 6 | band), hash_sums[prefix]).view(
        np.int64
    )


def _compute_block_signatures(
    block: pa.Table, lookup_counts: CountLookup, shingle_size: int, threshold: Fraction
) -> pa.Table:
    """Compute each document's signatures. Documents with too few shared shingles to match keep only their counts."""
    shingles, offsets = shingle_sets(block["text"], shingle_size)
    frequencies = lookup_counts(shingles)
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    shared_shingles = [None] * len(block)
    doc_signatures = [None] * len(block)
    for row in np.flatnonzero(
        (sizes > 0) & (n_shared * threshold.denominator >= sizes * threshold.numerator)
    ):
        span = slice(offsets[row], offsets[row + 1])
        shared_shingles[row] = shingles[span][frequencies[span] > 1].tobytes()
        doc_signatures[row] = signatures(shingles[span], frequencies[span], threshold)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "n_shared": n_shared,
            "shared": pa.array(shared_shingles, pa.binary()),
            "signatures": pa.array(doc_signatures, pa.list_(pa.int64())),
        }
    )


def _jaccard(threshold: Fraction) -> Similarity:
    def meets_threshold(
        overlap: np.ndarray | int, size_sums: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    def is_match(left: dict, right: dict) -> bool:
        sets = (np.frombuffer(side["shared"], np.uint64) for side in (left, right))
        return meets_threshold(
            len(np.intersect1d(*sets, assume_unique=True)),
            left["n_shingles"] + right["n_shingles"],
        )

    def compute_candidate_mask(
        left: pa.StructArray, right: pa.StructArray
    ) -> np.ndarray:
        size_sums = np.add.outer(
            *(side.field("n_shingles").to_numpy() for side in (left, right))
        )
        return meets_threshold(
            _intersection_sizes(left.field("shared"), right.field("shared")), size_sums
        )

    return Similarity(is_match, compute_candidate_mask)


def _intersection_sizes(left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying binary membership matrices."""
    sides = [
        (data.view(np.uint64), offsets // 8)
        for data, offsets in map(text_bytes, (left_sets, right_sets))
    ]
    common = np.intersect1d(sides[0][0], sides[1][0])

    def build_membership_matrix(
        shingles: np.ndarray, offsets: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        column_indices = np.searchsorted(columns[:-1], shingles)
        found = columns[column_indices] == shingles
        matrix = np.zeros((len(offsets) - 1, len(columns)), np.float32)
        matrix[parent_indices(offsets)[found], column_indices[found]] = 1
        return matrix

    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for start in range(0, len(common), MATRIX_COLUMNS):
        left, right = (
            build_membership_matrix(*side, common[start : start + MATRIX_COLUMNS])
            for side in sides
        )
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return find_similar_groups(load(spark, sf_dir, "documents"))
