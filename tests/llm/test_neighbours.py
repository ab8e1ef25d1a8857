"""Test graph-based approximate nearest neighbour search against a brute-force scan."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tabaudit.llm.neighbours import (
    build_index,
    exact_search,
    nearest_embeddings,
    recall,
    search,
)
from tabaudit.llm.pruned_graph import beam_search, build_graph, robust_prune
from tests.llm.corpora import read_table_rows


def make_vectors_df(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(
        pa.table(columns | {"shard": pa.array(ids, pa.int64())})
    )


def brute_force_neighbours(rows, query_ids):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = {}
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[ids == query_id][0]
        top_k = [
            row for row in np.lexsort((ids, -cosines))[:6] if ids[row] != query_id
        ][:5]
        neighbours |= {(query_id, ids[row]): cosines[row] for row in top_k}
    return neighbours


def scores(result_df):
    return {(row.query_id, row.vec_id): row.score for row in result_df.collect()}


def test_robust_prune_prefers_diverse_neighbours_and_higher_alpha_prunes_less():
    angles = np.radians([0, 10, 20, -40, 90])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[0, 1, 1, 2, 3, 4, -1]])
    assert robust_prune(points, np.array([0]), candidates, 3, 1.0).tolist() == [
        [1, 3, -1]
    ]
    assert robust_prune(points, np.array([0]), candidates, 3, 1.2).tolist() == [
        [1, 3, 4]
    ]


def test_beam_search_finds_nearest_point_with_few_expansions():
    points = np.random.default_rng(1).normal(size=(1500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    beam, visited = beam_search(
        points, build_graph(points, 12, 24, 1.2), points[:100], 24
    )
    assert (beam[:, 0] == np.arange(100)).all() and (visited >= 0).sum(
        axis=1
    ).max() < 80


def test_recall_across_shards_with_clusters_and_near_duplicates(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 32))
    clustered = centres[rng.integers(12, size=1200)] + 0.3 * rng.normal(size=(1200, 32))
    near_duplicates = centres[0] + 0.01 * rng.normal(size=(1000, 32))
    rows = list(
        enumerate(
            rng.permutation(
                np.vstack([clustered, near_duplicates, rng.normal(size=(800, 32))])
            ).tolist()
        )
    )
    index = build_index(make_vectors_df(spark, rows), shard_vectors=1000)
    queries_df = make_vectors_df(spark, rows[::20])
    exact_df = exact_search(index, queries_df, block=60)
    assert scores(exact_df) == pytest.approx(
        brute_force_neighbours(rows, range(0, 3000, 20)), abs=1e-12
    )
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == len(rows)
    assert recall(search(index, queries_df, block=60), exact_df) >= 0.95


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, [3.0, 4.0]) for vec_id in range(10, 40)] + list(
        enumerate(invalid_vectors)
    )
    rows += [
        (None, [3.0, 4.0]),
        (9, [3e300, -4e300]),
        (9, [3e300, -4e300]),
        (50, [1.0] * 3),
        (51, [1.0, 1.0, -2.0]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    result_df = search(
        build_index(vectors_df, shard_vectors=16),
        vectors_df.where("vec_id < 10 OR vec_id IN (11, 50)"),
    )
    assert [
        (row.query_id, row.rank, row.vec_id, round(row.score, 12))
        for row in sorted(result_df.collect())
    ] == [
        *[(9, rank, 9 + rank, -0.28) for rank in range(1, 6)],
        *[
            (11, rank, vec_id, 1.0)
            for rank, vec_id in enumerate([10, 12, 13, 14, 15], 1)
        ],
        (50, 1, 51, 0.0),
    ]


def test_embeddings_table_search_returns_exact_scores(spark, small_tables):
    rows = read_table_rows(small_tables, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    actual = scores(nearest_embeddings(spark, small_tables))
    correct_pairs = [
        pair
        for pair in expected
        if actual.get(pair) == pytest.approx(expected[pair], abs=1e-12)
    ]
    assert len(actual) == len(expected) and len(correct_pairs) >= 0.9 * len(expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    assert search(build_index(empty_df), empty_df).collect() == []
