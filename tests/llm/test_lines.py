"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import gc
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabaudit.llm.arrays import GC_FREEZE_THRESHOLD, freeze_gc, mix
from tabaudit.llm.line_keys import (
    _band_matches,
    are_similar,
    line_keys,
    may_be_similar,
    similarity_bounds,
)
from tabaudit.llm.lines import (
    block_masks,
    merge_buckets_by_pivot,
    deduplicated_lines,
    edit_similarity,
    similarity_lower_bound,
    link_small_buckets,
    normalize,
    remove_repeated_lines,
    find_repeated_lines,
    simhashes,
)
from tabaudit.llm.linking import Similarity, link_buckets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs_df,
    apply_random_edits,
    random_words,
    read_table_rows,
    texts_by_id,
)
from tests.llm.groups import find_connected_components
from tests.support import make_df


def plain_simhash(line: str) -> int:
    data = line.encode()
    features = list(
        {
            int.from_bytes(data[start : start + 5], "little")
            for start in range(len(data))
        }
    )
    bit_counts = (
        np.unpackbits(mix(np.array(features, np.uint64)).view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0)
    )
    return int.from_bytes(np.packbits(2 * bit_counts > len(features)))


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(rows, similarity=0.8):
    def normalize_line(line):
        return re.sub("[^a-z0-9\x80-\U0010ffff]+", " ", line.lower()).strip(" ")

    def get_numbered_trigrams(line):
        counts = Counter(line[start : start + 3] for start in range(len(line)))
        return {
            f"{trigram}|{occurrence}"
            for trigram, count in counts.items()
            for occurrence in range(count)
        }

    def is_match(left, right):
        # An edit changes at most three trigrams and the length by at most one, so these filters prune most pairs.
        max_len = max(len(left), len(right))
        if min(len(left), len(right)) / max_len < similarity:
            return False
        min_edits = (max_len - len(trigrams[left] & trigrams[right])) // 3
        return (max_len - min_edits) / max_len >= similarity and edit_similarity(
            left, right
        ) >= similarity

    doc_lines = {doc_id: text.split("\n") for doc_id, text in texts_by_id(rows).items()}
    trigrams = {
        key: get_numbered_trigrams(key)
        for lines in doc_lines.values()
        for key in map(normalize_line, lines)
        if key
    }
    components = find_connected_components({key: key for key in trigrams}, is_match)
    seen = set()
    deduped = {}
    for doc_id, lines in doc_lines.items():
        deduped[doc_id] = []
        for line in lines:
            if not normalize_line(line) or components[normalize_line(line)] not in seen:
                deduped[doc_id].append(line)
                seen.add(components.get(normalize_line(line)))
    return {
        doc_id: ("\n".join(lines), len(doc_lines[doc_id]) - len(lines))
        for doc_id, lines in deduped.items()
    }


@settings(deadline=None, database=None)
@given(st.text("abé", max_size=80), st.text("abé", max_size=80))
def test_bit_parallel_edit_similarity_matches_reference(left, right):
    max_len = max(len(left), len(right), 1)
    assert (
        edit_similarity(left, right)
        == (max_len - reference_edit_distance(left, right)) / max_len
    )


def test_simhash_hamming_distances_match_reference():
    lines = ["a", "abcd", "abcde f", "é" * 300, "word " * 200, "word " * 199 + "ward"]
    actual = simhashes(pa.array(lines)).view(np.uint64).tolist()
    expected = list(map(plain_simhash, lines))
    assert [(left ^ right).bit_count() for left in actual for right in actual] == [
        (left ^ right).bit_count() for left in expected for right in expected
    ]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**6, 10**12]))
def test_close_fingerprints_match_under_at_least_one_mask(flipped_bits, n_lines):
    assert (
        block_masks(len(flipped_bits), n_lines)
        & np.uint64(sum(1 << bit for bit in flipped_bits))
        == 0
    ).any()


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé漢 ", min_size=1, max_size=40), min_size=4, max_size=4),
    st.integers(0, 12),
)
def test_edit_similarity_is_between_lower_and_upper_bounds(parts, repeats):
    left = parts[0] + parts[1] * repeats + parts[2]
    right = parts[1] * repeats + parts[3]
    lines = pa.array([left, right])
    similarity = edit_similarity(left, right)
    assert similarity_lower_bound(left, right) <= similarity
    assert (similarity_bounds(lines, lines) >= similarity).all()
    assert may_be_similar(lines, np.array([0, 1]), np.array([1, 0]), similarity).all()


def test_similar_short_lines_always_share_a_blocking_key():
    rng = random.Random(3)
    lines = sorted(
        {"".join(rng.choices("aé", k=rng.randrange(1, 15))) for _ in range(200)}
    )
    rows, keys = map(np.concatenate, zip(*line_keys(pa.array(lines), 0.8)))
    keys_by_line = {
        line: set(keys[rows == row].tolist()) for row, line in enumerate(lines)
    }
    assert all(
        keys_by_line[left] & keys_by_line[right]
        for left in lines
        for right in lines
        if edit_similarity(left, right) >= 0.8
    )


def test_removes_similar_lines_regardless_of_simhash_distance(spark):
    rng = random.Random(6)
    # Synthetic lines, each followed by a corrupted copy, then many corrupted copies of a single line.
    originals = [
        random_words(rng, size) for size in (3, 6, 12, 25, 60, 120) for _ in range(8)
    ]
    lines = [
        line
        for words in originals
        for line in (words, apply_random_edits(rng, words, len(words) // 6 + 1))
    ]
    lines += [
        apply_random_edits(rng, originals[30], rng.randrange(1, 7)) for _ in range(90)
    ]
    rows = list(
        enumerate([*map(" ".join, lines), "read more", "reed more", "lead mole"])
    )
    expected = brute_force_line_dedup(rows)
    removed_ids = [
        doc_id for doc_id in range(1, 2 * len(originals), 2) if expected[doc_id][1]
    ]
    assert (
        sum(
            (plain_simhash(rows[n][1]) ^ plain_simhash(rows[n - 1][1])).bit_count() > 3
            for n in removed_ids
        )
        > 25
    )
    assert (
        collect_by_id(
            remove_repeated_lines(make_docs_df(spark, rows)), "text", "n_removed"
        )
        == expected
    )


def test_keeps_first_occurrence_and_blank_lines(spark):
    rows = [
        (2, "Read MORE...\n\nown\n---\nown"),
        (1, "first\n\nread more\n---"),
        (3, None),
        (4, ""),
        (5, "First!"),
    ]
    assert collect_by_id(
        remove_repeated_lines(make_docs_df(spark, rows)), "text", "n_lines", "n_removed"
    ) == {
        1: ("first\n\nread more\n---", 4, 0),
        2: ("\nown\n---", 5, 2),
        3: (None, 0, 0),
        4: ("", 1, 0),
        5: ("", 1, 1),
    }


def test_near_duplicates_and_edge_cases_match_brute_force(crowded):
    rng = random.Random(5)
    originals = [random_words(rng, size) for size in (8, 60, 150)]
    lines = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(4)))
        for _ in range(240)
    ]
    rows = [
        (doc_id, "\n".join(lines[doc_id::80])) for doc_id in range(80)
    ] + EDGE_CASE_ROWS
    expected = brute_force_line_dedup(rows, similarity=0.99)
    assert (
        brute_force_line_dedup(rows, similarity=1)
        != expected
        != brute_force_line_dedup(rows, similarity=0)
    )
    deduped_df = remove_repeated_lines(make_docs_df(crowded, rows), similarity=0.99)
    assert collect_by_id(deduped_df.fillna("", "text"), "text", "n_removed") == expected


def test_documents_table_matches_brute_force(spark, small_tables):
    expected = brute_force_line_dedup(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    )
    assert (
        collect_by_id(deduplicated_lines(spark, small_tables), "text", "n_removed")
        == expected
    )


def test_corpus_without_words_is_unchanged(spark):
    assert collect_by_id(
        remove_repeated_lines(make_docs_df(spark, [(1, "\n"), (2, None)])), "text"
    ) == {1: "\n", 2: None}
    assert remove_repeated_lines(make_docs_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9É漢 -\t\0", max_size=12), max_size=6))
def test_normalize_lowercases_and_collapses_separators(lines):
    expected = [" ".join(re.findall(r"\w+", line.lower())) for line in lines]
    assert normalize(pa.array(lines, pa.string())).to_pylist() == expected


def test_near_duplicate_buckets_produce_linear_edge_count(crowded):
    rng = random.Random(14)
    # Corrupted copies of a synthetic line, with an unrelated line at the lowest node ID of each bucket.
    original = random_words(rng, 60)
    buckets = [list(range(start, start + 30)) for start in range(0, 150, 30)]
    lines = [
        (
            n,
            " ".join(
                apply_random_edits(rng, original, 1)
                if n % 30
                else random_words(rng, 60)
            ),
        )
        for n in range(150)
    ]
    buckets_df = crowded.createDataFrame(
        [(nodes,) for nodes in buckets * 2], "nodes array<bigint>"
    )
    edges = link_small_buckets(
        buckets_df, make_df(crowded, "node bigint, line string", lines), 0.8
    ).collect()
    assert sorted(map(tuple, edges)) == [
        (node, nodes[1]) for nodes in buckets for node in nodes[2:]
    ]


def test_merge_buckets_returns_one_row_per_line_regardless_of_shared_keys(spark):
    # Line n lacks the first n of 60 keys. One more bucket with the same pivot is split into two parts.
    rows = [(0, 0, [0, *range(1, key + 1)]) for key in range(60)]
    rows += [(0, part, list(range(part, 60, 2))) for part in (0, 1)] + [(7, 0, [7, 90])]
    members_df = merge_buckets_by_pivot(
        spark.createDataFrame(rows, "pivot bigint, part bigint, nodes array<bigint>")
    )
    expected = [(0, node, 1 / (61 - node)) for node in range(60)] + [
        (7, 7, 1),
        (7, 90, 1),
    ]
    assert (
        sorted(map(tuple, members_df.select("bucket", "node", "oddness").collect()))
        == expected
    )


def test_merge_buckets_runtime_is_linear_in_key_count(spark):
    buckets_df = spark.range(64).selectExpr(
        "id div 64 AS pivot", "id div 64 AS part", "sequence(0L, 4095L - id) AS nodes"
    )
    start_time = time.monotonic()
    members = merge_buckets_by_pivot(buckets_df).select("node", "oddness").collect()
    # A single pass over the keys takes about a second, whereas one pass per line takes minutes.
    assert time.monotonic() - start_time < 45
    assert sorted(map(tuple, members)) == [
        (node, 1 / min(64, 4096 - node)) for node in range(4096)
    ]


def test_skips_tiled_comparison_for_bucket_connected_by_known_edges(spark):
    def prefilter(left, right):
        raise AssertionError("the bucket is already connected")

    members_df = spark.range(300).selectExpr(
        "0L AS bucket", "id AS node", "double(id > 0) AS oddness"
    )
    values_df = spark.range(300).selectExpr("id AS node", "struct(id) AS value")
    known_edges_df = spark.range(2, 310).selectExpr("id AS node", "id - 1 AS component")
    similarity = Similarity(
        lambda left, right: abs(left["id"] - right["id"]) == 1, prefilter
    )
    components = link_buckets(
        members_df, values_df, similarity, known_edges_df
    ).collect()
    assert sorted(map(tuple, components)) == [(node, 0) for node in range(1, 310)]


@pytest.mark.parametrize("alphabet", [2, 30, 3000])
def test_vectorized_comparison_matches_edit_similarity(alphabet):
    rng = random.Random(alphabet)
    # Synthetic lines with lengths around the 64-bit word boundaries, each with corrupted copies.
    letters = [chr(0x4E00 + i) for i in range(alphabet)]
    lines = []
    for length in (1, 5, 63, 64, 65, 128, 129, 400, 700):
        original = rng.choices(letters, k=length)
        for n_edits in (0, 1, 2, 4, 8):
            corrupted = original.copy()
            span_limit = length // 6 + 2
            for pos in rng.choices(
                [0, length, *rng.choices(range(length), k=4)], k=n_edits
            ):
                corrupted[pos : pos + rng.randrange(span_limit)] = rng.choices(
                    letters, k=rng.randrange(span_limit)
                )
            lines.append("".join(corrupted or original))
    left_idx, right_idx = np.divmod(np.arange(len(lines) ** 2), len(lines))
    exact = np.array(
        [edit_similarity(lines[i], lines[j]) for i, j in zip(left_idx, right_idx)]
    )
    for similarity in (0, 0.5, 0.8, 1, *rng.sample(sorted(set(exact)), 12)):
        assert (
            are_similar(pa.array(lines), left_idx, right_idx, similarity)
            == (exact >= similarity)
        ).all()
        assert may_be_similar(pa.array(lines), left_idx, right_idx, similarity)[
            exact >= similarity
        ].all()


def test_line_keys_are_independent_of_other_lines_in_batch():
    rng = random.Random(15)
    lines = [
        "a",
        "abcde",
        *(" ".join(random_words(rng, rng.randrange(1, 90), 40)) for _ in range(300)),
    ]
    rows, keys = map(np.concatenate, zip(*line_keys(pa.array(lines), 0.8)))
    for row, (line, fingerprint) in enumerate(zip(lines, simhashes(pa.array(lines)))):
        assert simhashes(pa.array([line])).tolist() == [fingerprint]
        assert sorted(keys[rows == row]) == sorted(
            key
            for _, key_batch in line_keys(pa.array([line]), 0.8)
            for key in key_batch
        )


def test_find_repeated_lines_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        (3, "menu\nread more\nMenu"),
        (2, "reed more\n\nmenu"),
        (4, "Menu!"),
        (1, "own\nown"),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    duplicates_df = find_repeated_lines(docs_df.mapInArrow(count_rows, docs_df.schema))
    assert dict(duplicates_df.collect()) == {1: [1], 3: [0, 1, 2], 4: [0]}
    assert rows_read.value == len(rows)


def test_comparison_exits_early_when_edit_budget_is_exhausted(monkeypatch):
    rng, columns = random.Random(16), []

    def band_matches_spy(pieces, longer, shorter, word, column):
        columns.append(column)
        return _band_matches(pieces, longer, shorter, word, column)

    monkeypatch.setattr("tabaudit.llm.line_keys._band_matches", band_matches_spy)
    lines = pa.array(
        ["".join(rng.choices("abcdefghijklmnop", k=3000)) for _ in range(2)]
    )
    assert not are_similar(lines, np.array([0]), np.array([1]), 0.8).any()
    assert max(columns) < 1000


@pytest.mark.parametrize("few_words", [0, 30, 10**6])
def test_comparison_is_exact_at_band_boundaries(monkeypatch, few_words):
    monkeypatch.setattr("tabaudit.llm.line_keys.FEW_WORDS", few_words)
    rng = random.Random(17)
    # Synthetic lines, offset from each other by roughly the limit of a band of one, three or five machine words.
    text = "".join(rng.choices("abcdefghé", k=900))
    lines = [
        text[start : 640 + stop]
        for start in (0, 31, 32, 33, 96)
        for stop in (0, 31, 32, 95, 97, 160)
    ]
    left_idx, right_idx = np.divmod(np.arange(len(lines) ** 2), len(lines))
    exact = np.array(
        [edit_similarity(lines[i], lines[j]) for i, j in zip(left_idx, right_idx)]
    )
    for similarity in set(exact[: len(lines)]):
        assert (
            are_similar(pa.array(lines), left_idx, right_idx, similarity)
            == (exact >= similarity)
        ).all()


def test_very_long_lines_are_compared_without_truncation(spark):
    rng = random.Random(18)
    # A synthetic line without spaces, a corrupted copy, and a copy whose last third is different.
    line, unrelated = (
        "".join(rng.choices("abcdefghijklmnop", k=36000)) for _ in range(2)
    )
    lines = [
        (0, line),
        (1, line.replace("a", "z")),
        (2, line[:24000] + unrelated[24000:]),
    ]
    bucket_df = spark.createDataFrame([([0, 1, 2],)], "nodes array<bigint>")
    edges = link_small_buckets(
        bucket_df, make_df(spark, "node bigint, line string", lines), 0.8
    ).collect()
    assert list(map(tuple, edges)) == [(1, 0)]


def test_band_narrows_as_edit_budget_is_consumed(monkeypatch):
    rng, band_widths = random.Random(19), []

    def band_matches_spy(pieces, longer, shorter, word, column):
        band_widths.append(len(word))
        return _band_matches(pieces, longer, shorter, word, column)

    monkeypatch.setattr("tabaudit.llm.line_keys._band_matches", band_matches_spy)
    # A synthetic line and a copy with every fifth character replaced.
    line = "".join(rng.choices("abcdefghijklmnop", k=3000))
    corrupted = "".join(char if pos % 5 else "z" for pos, char in enumerate(line))
    assert are_similar(
        pa.array([line, corrupted]), np.array([0]), np.array([1]), 0.8
    ).all()
    assert sum(band_widths) < 0.6 * band_widths[0] * len(band_widths)


@pytest.mark.parametrize("few_words", [0, 10**6])
def test_narrowed_band_covers_largest_shift_within_edit_budget(monkeypatch, few_words):
    monkeypatch.setattr("tabaudit.llm.line_keys.FEW_WORDS", few_words)
    text = "".join(random.Random(20).choices("abcdefghé", k=900))
    for shift in (30, 31, 32, 33, 34, 94, 95, 96, 97, 98):
        # Synthetic lines that start with substitutions, then spend the remaining edits shifting off the diagonal and back.
        lines = ["x" * 96 + "y" * shift + text, "z" * 96 + text + "y" * shift]
        exact = edit_similarity(*lines)
        pairs = (np.array([0, 1]), np.array([1, 0]))
        assert are_similar(pa.array(lines), *pairs, exact).all()
        assert not are_similar(pa.array(lines), *pairs, np.nextafter(exact, 1)).any()


@pytest.mark.parametrize("space", [" ", ""])
def test_similarity_lower_bound_realigns_after_insertion(space):
    rng = random.Random(21)
    # A synthetic line and a copy with a random passage inserted in the middle.
    words = random_words(rng, 200)
    left = space.join(words)
    right = space.join([*words[:60], *random_words(rng, 20), *words[60:]])
    assert 0.8 <= similarity_lower_bound(left, right) <= edit_similarity(left, right)
    assert 0.8 <= similarity_lower_bound(right, left) <= edit_similarity(left, right)


def test_tiles_skip_exact_comparison_for_connected_members(spark):
    def is_match(left, right):
        raise AssertionError("the pair has been judged already")

    def match_pairs(values, left_idx, right_idx):
        min_ids, max_ids = np.sort(
            values.field("id").to_numpy()[[left_idx, right_idx]], axis=0
        )
        if ((min_ids > 0) & (min_ids // 100 == max_ids // 100)).any():
            raise AssertionError("known edges connect this pair")
        return max_ids - min_ids == 1

    members_df = spark.range(200).selectExpr(
        "0L AS bucket", "id AS node", "double(id > 0) AS oddness"
    )
    values_df = spark.range(200).selectExpr("id AS node", "struct(id) AS value")
    known_edges_df = (
        spark.range(1, 200)
        .where("id != 100")
        .selectExpr("id AS node", "id - 1 AS component")
    )
    similarity = Similarity(
        is_match,
        lambda left, right: np.ones((len(left), len(right)), bool),
        match_pairs,
    )
    components = link_buckets(
        members_df, values_df, similarity, known_edges_df
    ).collect()
    assert sorted(map(tuple, components)) == [(node, 0) for node in range(1, 200)]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é", min_size=1, max_size=300), min_size=2, max_size=6))
def test_simhash_ignores_padding_and_next_line(lines):
    actual = simhashes(pa.array(lines)).view(np.uint64).tolist()
    expected = list(map(plain_simhash, lines))
    assert [
        (left ^ right).bit_count() for left in actual for right in [0, *actual]
    ] == [(left ^ right).bit_count() for left in expected for right in [0, *expected]]


def test_freeze_gc_limits_worker_collection_to_task_objects(spark):
    def measure_gc(batches):
        list(batches)
        gc.unfreeze()
        before = len(gc.get_objects())
        freeze_gc()
        after, cycle = len(gc.get_objects()), []
        cycle.append(cycle)
        freeze_gc()
        del cycle
        yield pa.record_batch(
            {"before": [before], "after": [after], "freed": [gc.collect()]}
        )

    gc_stats = (
        spark.range(1)
        .coalesce(1)
        .mapInArrow(measure_gc, "before bigint, after bigint, freed bigint")
        .first()
    )
    assert gc_stats.before > GC_FREEZE_THRESHOLD > 10 * gc_stats.after
    assert gc_stats.freed
