"""Test that the shuffle preserves all rows, balances the shards and is uniformly random."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import array_join, col, lit

from tabaudit.llm.sharding import (
    document_shards,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs_df,
    read_table_rows,
)
from tests.support import row_multiset


def assert_balanced_and_contiguous(assignments, num_shards):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert {shard_sizes[shard] for shard in range(num_shards)} <= {
        len(assignments) // num_shards,
        len(assignments) // num_shards + 1,
    }


def test_fisher_yates_permutations_are_uniform(spark):
    permutation_counts = row_multiset(
        spark.range(12_000).select(array_join(fisher_yates(lit(4), col("id")), ""))
    )
    assert len(permutation_counts) == 24 and all(
        sorted(permutation) == list("0123") for (permutation,) in permutation_counts
    )
    # Chi-squared test: with 23 degrees of freedom, the critical value at p = 0.001 is about 50.
    assert sum((count - 500) ** 2 / 500 for count in permutation_counts.values()) < 50


@pytest.mark.parametrize("shards", [7, 600])
def test_sharding_round_trips_edge_case_rows_and_hot_key(crowded, out, shards):
    docs_df = make_docs_df(
        crowded, [(i % 3 and i, f"text {i}") for i in range(400)] + EDGE_CASE_ROWS
    )
    sharded_df = shuffle_into_shards(docs_df, shards, bucket_rows=8, lot_buckets=4)
    result_df = write_shards(sharded_df, out) if shards < 10 else sharded_df
    assert row_multiset(result_df.select("row.*")) == row_multiset(docs_df)
    assert_balanced_and_contiguous(
        list(row_multiset(result_df, "shard", "slot").elements()), shards
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def get_assignments(num_partitions, seed):
        df = spark.range(2000).toDF("doc_id").repartition(num_partitions)
        return collect_by_id(
            shuffle_into_shards(df, 4, seed=seed).select("row.*", "shard", "slot"),
            "shard",
            "slot",
        )

    baseline = get_assignments(1, 0)
    assert baseline == get_assignments(5, 0) != get_assignments(1, 1)
    assert all(
        80 < count < 170
        for count in Counter(
            (doc_id // 500, shard) for doc_id, (shard, _) in baseline.items()
        ).values()
    )


def test_documents_are_split_into_24_balanced_shards(spark, small_tables):
    actual = collect_by_id(
        document_shards(spark, small_tables), "size", "text_crc32", "shard", "slot"
    )
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == expected
    assert_balanced_and_contiguous([row[2:] for row in actual.values()], 24)


def test_empty_input_produces_no_shards(spark, out):
    assert (
        write_shards(shuffle_into_shards(make_docs_df(spark, []), 3), out).collect()
        == []
    )
