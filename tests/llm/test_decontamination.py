"""Test winnowing-based contamination detection against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

from tabaudit.llm.decontamination import benchmark_contamination, find_contamination
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs_df,
    read_table_rows,
    texts_by_id,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id bigint, text string, words string"


def brute_force_contamination(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    results = {}
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts_by_id(rows).items():
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(matched_ids - {None}),
        )
    return results


def collect_contamination(spark, rows, items):
    result_df = find_contamination(
        make_docs_df(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
    )
    return collect_by_id(result_df, "n_words", "hit_words", "item_ids")


def test_flags_ten_word_overlap_but_not_nine(spark):
    rows = [(1, "x B,c_d e-f g h i j K x"), (2, "b c d e f g h i j"), (3, "É é")]
    assert collect_contamination(
        spark, rows, [(7, "a b c d e f g h i j k l"), (8, "é")]
    ) == {
        1: (12, list(range(1, 11)), [7]),
        2: (9, [], []),
        3: (2, [1], [8]),
    }


def test_repetitive_texts_short_items_and_edge_cases_match_brute_force(crowded):
    rng = random.Random(6)

    def generate_text(n_words):
        return " ".join(rng.choices("aab", k=n_words))

    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([4, 7, 9, 10, 11, 25, 40])
    ]
    items += [
        (20, "a " * 30),
        (20, "a " * 30),
        (21, "a b " * 9),
        (22, None),
        (23, "?!"),
        (None, "w4 w9"),
    ]
    rows = [(doc_id, generate_text(rng.randrange(60))) for doc_id in range(100)] + [
        (100, "a " * 99),
        (101, "b a " * 50),
    ]
    assert collect_contamination(
        crowded, rows + EDGE_CASE_ROWS, items
    ) == brute_force_contamination(rows + EDGE_CASE_ROWS, items)


def test_documents_table_matches_brute_force_without_python_udfs(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    items = read_table_rows(small_tables, "benchmark", "item_id", "text")
    expected = {}
    for doc_id, (n_words, hit_positions, matched_ids) in brute_force_contamination(
        rows, items
    ).items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected[doc_id] = (
            n_words,
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        )
    result_df = benchmark_contamination(spark, small_tables)
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected and any(
        row[-1] for row in expected.values()
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert collect_contamination(spark, [(1, "a b")], []) == {1: (2, [], [])}
    assert collect_contamination(spark, [], [(1, "a b")]) == {}
