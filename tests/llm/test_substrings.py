"""Test suffix arrays against a naive sort and substring deduplication against a brute-force sliding window."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabaudit.llm.substrings import remove_duplicate_substrings, repeated_passages
from tabaudit.llm.suffix_arrays import lcp_array, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs_df,
    apply_random_edits,
    random_words,
    read_table_rows,
    texts_by_id,
)


def brute_force_substring_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"x" * length
        seen.update(windows)
        spans = [
            (match.start(), len(match[0])) for match in re.finditer(b"x+", removal_mask)
        ]
        results[doc_id] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff", b"\0" * 20]), max_size=30
    ),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, limit):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_offsets = suffix_array(data)
    suffixes = [text[start:] for start in suffix_offsets]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected = [
        min(len(commonprefix(pair)), limit) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(data, suffix_offsets, limit).tolist() == expected


def test_removes_only_substrings_of_at_least_50_bytes_seen_in_an_earlier_document(
    spark,
):
    passage = "".join(map(chr, range(40, 90)))
    texts = [
        passage * 2,
        "#" + passage[:49],
        passage[49:] + "#",
        f"!!{passage}!!",
        passage * 2,
    ]
    deduped_by_id = collect_by_id(
        remove_duplicate_substrings(make_docs_df(spark, list(enumerate(texts)))), "kept"
    )
    assert [deduped_by_id[doc_id].decode() for doc_id in range(5)] == [
        *texts[:3],
        "!!!!",
        "",
    ]


@pytest.mark.parametrize(("length", "hot_anchor"), [(50, 10_000), (50, 3), (7, 20)])
def test_sharded_dedup_matches_brute_force_on_edge_cases(crowded, length, hot_anchor):
    rng = random.Random(3)
    passages = [random_words(rng, 25) for _ in range(4)] + [["a" * 3000], ["ab"] * 200]
    texts = [
        " ".join(
            random_words(rng, 3) + apply_random_edits(rng, rng.choice(passages), 2)
        )
        for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(1000), 160), texts + texts[:10])) + EDGE_CASE_ROWS
    deduped_df = remove_duplicate_substrings(
        make_docs_df(crowded, rows), length, shard_bytes=4000, hot_anchor=hot_anchor
    )
    assert collect_by_id(
        deduped_df, "n_bytes", "spans", "kept"
    ) == brute_force_substring_dedup(rows, length)


def test_dedup_matches_brute_force_on_documents_table(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    expected = {
        doc_id: (
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (size, spans, deduped) in brute_force_substring_dedup(
            rows, 50
        ).items()
    }
    assert (
        collect_by_id(
            repeated_passages(spark, small_tables),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_docs_df(spark, [])).collect() == []
