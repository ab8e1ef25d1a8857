"""Test Stupid Backoff scores against a brute-force reference implementation."""

import math
import random
from collections import Counter

import pytest

from tabaudit.llm.backoff import backoff_scores, score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs_df,
    lower_words,
    random_words,
    read_table_rows,
    texts_by_id,
)


def brute_force_scores(rows, order):
    doc_words = {
        doc_id: tuple(lower_words(text)) for doc_id, text in texts_by_id(rows).items()
    }
    doc_counts = {
        doc_id: Counter(
            words[end - n : end]
            for end in range(1, len(words) + 1)
            for n in range(min(order, end) + 1)
        )
        for doc_id, words in doc_words.items()
    }
    corpus_counts = Counter()
    for counts in doc_counts.values():
        corpus_counts.update(counts)

    def score(ngram, counts):
        if not ngram:
            return 1 / max(corpus_counts[()] - counts[()], 1)
        if leave_one_out_count := corpus_counts[ngram] - counts[ngram]:
            return leave_one_out_count / (
                corpus_counts[ngram[:-1]] - counts[ngram[:-1]]
            )
        return 0.4 * score(ngram[1:], counts)

    return {
        doc_id: sum(
            math.log10(score(words[max(end - order, 0) : end], doc_counts[doc_id]))
            for end in range(1, len(words) + 1)
        )
        for doc_id, words in doc_words.items()
    }


def test_score_matches_hand_computed_value(spark):
    scores = collect_by_id(
        score_documents(make_docs_df(spark, [(1, "a b c x"), (2, "A b c a b d")])),
        "log10_score",
        "matches",
    )
    assert scores[1] == (
        pytest.approx(math.log10(2 / 6 * 2 / 2 * 1 / 2 * 0.4**3 / 6)),
        [1, 1, 1, 1],
    )


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_scores_match_brute_force_across_blocks(crowded, order):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(40), 3)))
        for doc_id in range(80)
    ] + EDGE_CASE_ROWS
    scores = collect_by_id(
        score_documents(make_docs_df(crowded, rows), order), "log10_score"
    )
    assert scores == pytest.approx(brute_force_scores(rows, order))


def test_documents_table_scores_match_brute_force(spark, small_tables):
    expected = brute_force_scores(
        read_table_rows(small_tables, "documents", "doc_id", "text"), 3
    )
    assert collect_by_id(
        backoff_scores(spark, small_tables), "log10_score"
    ) == pytest.approx(expected)


def test_null_text_has_null_mean_and_empty_input_returns_no_rows(spark):
    assert collect_by_id(
        score_documents(make_docs_df(spark, [(1, None)])),
        "log10_score",
        "mean_log10_score",
    ) == {1: (0, None)}
    assert score_documents(make_docs_df(spark, [])).collect() == []
