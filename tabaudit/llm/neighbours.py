"""Approximate nearest neighbour search by cosine similarity, using one pruned graph per shard.

Vectors are hash-partitioned by id, so clusters of similar vectors cannot skew a shard. Each query block searches
every shard, and the per-shard top-k results are merged.

Inputs have ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are null, empty or zero, or have a
null or non-finite component, are dropped. Vectors of different dimensions are never compared. Ids follow the same
rules as document ids (:mod:`tabaudit.llm.corpus`), and empty input returns no rows.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tabaudit.llm.arrays import as_lists, lengths_to_offsets
from tabaudit.llm.corpus import deduplicate_by_key
from tabaudit.llm.pruned_graph import split_batches, beam_search, build_graph
from tabaudit.sources.tables import load
from tabaudit.workspace import materialize_parquet, task_count

NEIGHBOURS = 5
QUERY_STEP = 50

SHARD_VECTORS = 4096
BLOCK_QUERIES = 16_384
MAX_DEGREE = 32
BUILD_BEAM_WIDTH = 48
SEARCH_BEAM_WIDTH = 96
ALPHA = 1.2

NODES_SCHEMA = "dimensions int, shard long, node long, vec_ids array<long>, vector array<double>, links array<int>"


class Index(NamedTuple):
    """A graph index with one row per node, and its shard count. Identical vectors in a shard share a node."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    max_degree: int = MAX_DEGREE,
    beam_width: int = BUILD_BEAM_WIDTH,
    alpha: float = ALPHA,
) -> Index:
    """Index all valid vectors, with up to ``max_degree`` pruned edges each, and write the index to shared storage."""

    def build_shard(shard: pa.Table) -> pa.Table:
        unique_vectors, node_ids = np.unique(
            _to_matrix(shard), axis=0, return_inverse=True
        )
        links = build_graph(
            _l2_normalize(unique_vectors), max_degree, beam_width, alpha
        ).astype(np.int32)
        vec_ids = shard["vec_id"].to_numpy()
        num_nodes = len(unique_vectors)
        return pa.table(
            {
                "dimensions": shard["dimensions"][:num_nodes],
                "shard": shard["shard"][:num_nodes],
                "node": np.arange(num_nodes),
                "vec_ids": as_lists(
                    vec_ids[np.lexsort((vec_ids, node_ids))],
                    lengths_to_offsets(np.bincount(node_ids)),
                ),
                "vector": as_lists(
                    unique_vectors.ravel(),
                    np.arange(num_nodes + 1) * unique_vectors.shape[1],
                ),
                "links": as_lists(
                    links.ravel(), np.arange(num_nodes + 1) * links.shape[1]
                ),
            }
        )

    sharded, num_shards = _assign_groups(vectors, "shard", shard_vectors)
    groups = _repartition_groups(sharded, ["dimensions", "shard"], num_shards).groupBy(
        "dimensions", "shard"
    )
    return Index(
        materialize_parquet(groups.applyInArrow(build_shard, NODES_SCHEMA)), num_shards
    )


def search(
    index: Index,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    beam_width: int = SEARCH_BEAM_WIDTH,
    block: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` by beam search.

    The score is the cosine similarity of the original vectors in double precision. Ties are broken by the smaller
    id, and a query's own id is excluded. A wider beam improves recall.
    """
    effective_width = max(beam_width, 2 * k + 2)
    return _search_shards(
        index,
        queries,
        k,
        block,
        lambda points, links, query_vectors: beam_search(
            points, links, query_vectors, effective_width
        )[0],
    )


def exact_search(
    index: Index, queries: DataFrame, k: int = NEIGHBOURS, block: int = BLOCK_QUERIES
) -> DataFrame:
    """Run a brute-force version of :func:`search` to get the ground truth for :func:`recall`."""

    def scan(
        points: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        cosines = query_vectors @ points.T
        cutoff = np.sort(cosines, axis=1)[:, -min(k + 1, len(points)), None] - 1e-12
        return np.where(cosines >= cutoff, np.arange(len(points)), -1)

    return _search_shards(index, queries, k, block, scan)


def recall(results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of true neighbours retrieved, or None if the ground truth is empty."""
    joined = ground_truth.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.select(avg(coalesce("hit", lit(0)))).first()[0]


def _assign_groups(
    vectors: DataFrame, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Hash valid vectors into groups of about ``group_size``; return them with ``group_col``, and the group count."""
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    valid_vectors = deduplicate_by_key(typed, "vec_id", "vector").where(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    num_groups = max(math.ceil(vectors.count() / group_size), 1)
    group_id = pmod(xxhash64("vec_id"), lit(num_groups))
    return (
        valid_vectors.withColumns({"dimensions": size("vector"), group_col: group_id}),
        num_groups,
    )


def _repartition_groups(df: DataFrame, keys: list[str], num_groups: int) -> DataFrame:
    """Repartition with a fixed count, since groups are small but compute-heavy and AQE would coalesce them by size."""
    return df.repartition(min(4 * num_groups, task_count(df.sparkSession)), *keys)


def _to_matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy().reshape(len(table), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_shards(
    index: Index,
    queries: DataFrame,
    k: int,
    block: int,
    find_candidates: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Score the nodes returned by ``find_candidates`` in each shard and keep the top ``k`` per query."""

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        ]
        if not len(nodes) or not len(query_block):
            return results[0]
        nodes = nodes.sort_by("node")
        vectors = _rescale(_to_matrix(nodes))
        query_vectors = _rescale(_to_matrix(query_block))
        links = _to_matrix(nodes, "links")
        points, norms, query_norms = _l2_normalize(vectors), *(
            np.linalg.norm(v, axis=1) for v in (vectors, query_vectors)
        )
        # Among identical vectors, only the smallest ids can reach a query's top k.
        vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
        query_ids = query_block["vec_id"].to_numpy()
        for rows in split_batches(np.arange(len(query_block))):
            candidates = find_candidates(
                points, links, _l2_normalize(query_vectors[rows])
            )
            query_idx = rows[np.nonzero(candidates >= 0)[0]]
            node_idx = candidates[candidates >= 0]
            scores = (vectors[node_idx] * query_vectors[query_idx]).sum(axis=1) / (
                norms[node_idx] * query_norms[query_idx]
            )
            candidate_ids = vec_ids.take(node_idx)
            pair_idx = candidate_ids.value_parent_indices().to_numpy()
            results.append(
                _top_k(
                    query_ids[query_idx[pair_idx]],
                    candidate_ids.flatten().to_numpy(),
                    scores[pair_idx],
                    k,
                )
            )
        return pa.concat_tables(results)

    query_blocks, num_blocks = _assign_groups(queries, "block", block)
    keys = ["dimensions", "shard", "block"]
    num_groups = index.shards * num_blocks
    nodes = _repartition_groups(
        index.nodes.withColumn(
            "block", expr(f"explode(sequence(0L, {num_blocks - 1}))")
        ),
        keys,
        num_groups,
    )
    query_blocks = _repartition_groups(
        query_blocks.withColumn(
            "shard", expr(f"explode(sequence(0L, {index.shards - 1}))")
        ),
        keys,
        num_groups,
    )
    cogrouped = nodes.groupBy(*keys).cogroup(query_blocks.groupBy(*keys))
    results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": vec_ids[order], "score": scores[order]}
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = load(spark, sf_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.where(col("vec_id") % QUERY_STEP == 0)
    )
