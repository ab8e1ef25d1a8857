"""Test corpus-wide counting and candidate clustering."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from tabaudit.llm.arrays import limit_batch_size, mix, word_hashes
from tabaudit.llm.counting import Blocks
from tabaudit.llm.linking import Similarity, link_buckets
from tests.llm.groups import find_connected_components
from tests.support import make_df


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [
        "a b\tab a",
        None,
        "",
        "b",
        "abcdefgh abcdefghi abcdefgh\x00 " + "xy" * 600,
        " é\n" + "yx" * 600,
    ]
    words = [word for text in texts for word in (text or "").encode().split()]
    hashes, offsets = word_hashes(pa.array(["skipped", *texts])[1:])
    assert offsets.tolist() == [0, 4, 4, 4, 5, 9, 11]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_limit_batch_size_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["aaa", None, "bb", "c" * 50, "d"]})
    assert [len(part) for part in limit_batch_size([batch], "text", 5)] == [3, 1, 1]


@pytest.mark.parametrize("blocks", [2, 32])
def test_with_counts_attaches_key_counts_over_one_or_three_hops(crowded, blocks):
    rng = random.Random(1)
    rows = [
        (doc_id, 7 if doc_id % 3 == 0 else rng.randrange(300)) for doc_id in range(900)
    ]

    def get_keys(block):
        return mix(block["value"].to_numpy().view(np.uint64))

    counts_df = Blocks(
        make_df(crowded, "doc_id bigint, value bigint", rows), blocks * 16_000
    ).with_counts(
        get_keys,
        lambda block, lookup_counts: pa.table(
            {"doc_id": block["doc_id"], "total": lookup_counts(get_keys(block))}
        ),
        "doc_id long, total long",
    )
    expected = Counter(value for _, value in rows)
    assert sorted(map(tuple, counts_df.collect())) == [
        (doc_id, expected[value]) for doc_id, value in rows
    ]


def test_link_buckets_uses_linear_comparisons_and_keeps_transitive_links(crowded):
    duplicates = {node: 0 for node in range(600)}
    chain = {node: node for node in range(1000, 1300) if node % 100}
    # A chain spanning many buckets, each of which also holds a pair of nodes that match only each other.
    cross_bucket_chain = {node: node for node in range(2000, 2100)}
    isolated_pairs = {node: 10 * (node // 2) for node in range(3000, 3194)}
    values = duplicates | chain | cross_bucket_chain | isolated_pairs
    rows = [(1, node, 0.0) for node in duplicates] + [(2, node, 0.0) for node in chain]
    for step in range(97):
        nodes = [*range(2000 + step, 2004 + step), 3000 + 2 * step, 3001 + 2 * step]
        rows += [(10 + step, node, float(node != 2001 + step)) for node in nodes]
    comparisons = crowded.sparkContext.accumulator(0)

    def is_match(left, right):
        comparisons.add(1)
        return abs(left["number"] - right["number"]) <= 1

    def prefilter(left, right):
        return (
            abs(
                np.subtract.outer(
                    *(side.field("number").to_numpy() for side in (left, right))
                )
            )
            <= 2
        )

    members_df = make_df(crowded, "bucket bigint, node bigint, oddness double", rows)
    values_df = make_df(
        crowded, "node bigint, number bigint", list(values.items())
    ).withColumn("value", struct("number"))
    actual = dict(
        link_buckets(members_df, values_df, Similarity(is_match, prefilter)).collect()
    )
    expected = find_connected_components(
        values, lambda left, right: abs(left - right) <= 1
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }
    assert comparisons.value < 3 * len(values)


def test_large_bucket_skips_symmetric_comparisons(spark):
    size = 1000
    comparisons = spark.sparkContext.accumulator(0)

    def prefilter(left, right):
        comparisons.add(len(left) * len(right))
        return np.equal.outer(
            *(side.field("number").to_numpy() for side in (left, right))
        )

    members_df = spark.range(size).selectExpr(
        "1L AS bucket", "id AS node", "0D AS oddness"
    )
    values_df = spark.range(size).selectExpr(
        "id AS node", "struct(id DIV 2 AS number) AS value"
    )
    actual = dict(
        link_buckets(
            members_df,
            values_df,
            Similarity(lambda left, right: left == right, prefilter),
        ).collect()
    )
    assert actual == {node: node - 1 for node in range(1, size, 2)}
    assert comparisons.value < 0.6 * size**2
