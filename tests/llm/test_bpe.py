"""Test BPE against the tokenizers library, and streaming transducers against batch processing."""

import hashlib
import os
import random
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabaudit.llm.bpe import (
    LETTERS,
    Vocabulary,
    decode,
    encode,
    round_trip,
    token_digests,
)
from tabaudit.llm.transducers import MergeTransducer, decode_stream
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs_df,
    read_table_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"ab'sStéİΣß中😀1²٣.,!<|>\x00\x1c\u0301\u0338\u00a0\u2003\u3000\u0085  \n\t",
    "'re",
    "<|endoftext|>",
    "</w>",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_merges_in_order(word, merges):
    for left, right, merged in merges:
        word, prev_tokens = [], word
        for token in prev_tokens:
            word[-1:] = (
                [merged]
                if word[-1:] == [left] and token == right
                else [*word[-1:], token]
            )
    return word


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, 10**9), st.integers(1, 5))
def test_streaming_matches_batch_encoding_for_any_merge_list(seed, chunk_size):
    rng, merges = random.Random(seed), {}
    for _ in range(rng.randrange(14)):
        merges.setdefault(
            (rng.randrange(2 + len(merges)), rng.randrange(2 + len(merges))),
            2 + len(merges),
        )
    merges = [(*pair, merged) for pair, merged in merges.items()]
    symbols = rng.choices([0, 1], k=200)
    offsets = [0, 150, 150, 151, 200]
    tokens, token_offsets = MergeTransducer(merges).transduce(
        np.array(symbols), np.array(offsets), chunk_size
    )
    expected = [
        apply_merges_in_order(symbols[start:stop], merges)
        for start, stop in pairwise(offsets)
    ]
    assert [
        tokens[start:stop].tolist() for start, stop in pairwise(token_offsets)
    ] == expected


def test_lookahead_covers_merge_chain_and_buffer_stays_bounded():
    merges = [(3, 4, 10), (2, 3, 11), (1, 2, 12), (0, 1, 13)]
    assert (
        apply_merges_in_order([0, 1, 2, 3], merges),
        apply_merges_in_order([0, 1, 2, 3, 4], merges),
    ) == ([13, 11], [0, 12, 10])
    transducer = MergeTransducer(merges)
    stream = cycle(range(5))
    buffer = []
    emitted = []
    assert transducer.lookahead == 4
    for symbol in islice(stream, 504):
        buffer.append(symbol)
        tokens, _, (consumed,) = transducer.step(
            np.array(buffer), np.array([0, len(buffer)]), np.array([False])
        )
        emitted += tokens.tolist()
        del buffer[:consumed]
        assert len(buffer) <= 5
    assert emitted == [0, 12, 10] * 100
    with pytest.raises(ValueError, match="later merge"):
        MergeTransducer([(5, 0, 6), (0, 1, 5)])


def test_decode_stream_emits_character_on_its_last_byte():
    token_bytes = pa.array([b"a\xe4", b"\xb8", b"\xad"])
    chunks = [pa.array(ids, pa.int32()) for ids in ([0], [], [1], [2, 0])]
    assert list(decode_stream(chunks, token_bytes)) == ["a", "", "", "中a", "�"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(crowded, name):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(1500)
    ]
    texts += [
        "".join(rng.choices("theinrs", k=20_000)),
        "a" * 5000,
        "-" * 3001,
        "漢字" * 2000,
    ]
    texts += [" ".join("".join(rng.choices(LETTERS, k=4)) for _ in range(500))]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    reference = Tokenizer.from_file(tokenizer_path(name))
    vocabulary = Vocabulary(tokenizer_path(name))
    expected = [
        (row[0], reference.encode(row[1] or "", add_special_tokens=False).ids)
        for row in rows
    ]
    actual = decode(
        encode(make_docs_df(crowded, rows).coalesce(1), vocabulary), vocabulary
    ).collect()
    assert list(map(tuple, actual)) == [
        (*row, reference.decode(row[1], skip_special_tokens=False)) for row in expected
    ]


def test_readable_decoding_restores_words_and_skips_unknown_ids(spark):
    vocabulary = Vocabulary()
    assert (
        round_trip(make_docs_df(spark, [(1, "Héllo,  wörld")]), vocabulary, True)
        .first()
        .decoded
        == "héllo , wörld "
    )
    tokens_df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 64, 10**6])], "doc_id long, ids array<int>"
    )
    assert collect_by_id(decode(tokens_df.coalesce(1), vocabulary), "decoded") == {
        1: "",
        2: "a",
    }
    assert round_trip(make_docs_df(spark, []), vocabulary).collect() == []


def test_token_digests_match_reference_tokenizer(spark, small_tables):
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = {}
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected[doc_id] = (
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )
    assert (
        collect_by_id(
            token_digests(spark, small_tables),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
