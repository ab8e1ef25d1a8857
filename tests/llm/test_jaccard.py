"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabaudit.llm.jaccard import near_duplicate_groups, signatures, find_similar_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs_df,
    apply_random_edits,
    lower_words,
    random_words,
    read_table_rows,
    texts_by_id,
)
from tests.llm.groups import find_connected_components


def brute_force_clusters(rows, percent=75, width=5):
    shingle_sets = {}
    for doc_id, text in texts_by_id(rows).items():
        words = lower_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + width]) for start in starts
        }

    def is_match(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    return {
        doc_id: (len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(
            shingle_sets, is_match
        ).items()
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.sampled_from([50, 75, 90, 100]),
    st.sampled_from([1, 3 * 17 * 19]),
    st.randoms(),
)
def test_sets_at_similarity_threshold_share_a_signature(overlap, percent, stride, rng):
    threshold = Fraction(percent, 100)
    union_size = int(overlap / threshold)
    # A stride skews the shingles into a few partitions, so most signatures are empty.
    shingles = np.array(rng.sample(range(10_000), union_size), np.uint64) * np.uint64(
        stride
    )
    frequencies = np.array(
        [rng.randint(1 + (i < overlap), 4) for i in range(union_size)]
    )
    split = rng.randint(overlap, union_size)
    left = np.arange(split)
    right = np.r_[:overlap, split:union_size]
    assert np.intersect1d(
        *(
            signatures(shingles[side], frequencies[side], threshold)
            for side in (left, right)
        )
    ).size


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    letters = "a b c d e f g h i j k l m n o p q r".split()
    texts = [" ".join(letters[:count]) for count in (7, 8, 9, 18)] + [
        "Too Short",
        "too\nshort",
        "too short x",
    ]
    groups = collect_by_id(
        find_similar_groups(make_docs_df(spark, list(enumerate(texts)))),
        "n_shingles",
        "component_id",
    )
    assert groups == {
        0: (3, 0),
        1: (4, 0),
        2: (5, 0),
        3: (14, 3),
        4: (1, 4),
        5: (1, 4),
        6: (1, 6),
    }


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (50, 2)])
def test_near_duplicates_and_edge_cases_match_brute_force(crowded, percent, width):
    rng = random.Random(4)
    originals = [random_words(rng, size) for size in (6, 12, 35, 70, 130)]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(7)))
        for _ in range(300)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts)) + EDGE_CASE_ROWS
    groups_df = find_similar_groups(make_docs_df(crowded, rows), percent / 100, width)
    assert collect_by_id(
        groups_df, "n_shingles", "component_id"
    ) == brute_force_clusters(rows, percent, width)


def test_documents_table_matches_brute_force(spark, small_tables):
    expected = brute_force_clusters(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    )
    assert (
        collect_by_id(
            near_duplicate_groups(spark, small_tables), "n_shingles", "component_id"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(make_docs_df(spark, [])).collect() == []
