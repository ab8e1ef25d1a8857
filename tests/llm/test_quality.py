"""Test Kneser-Ney perplexity against a reference implementation and the quality filter against held-out labels."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tabaudit.llm.counting import BLOCK_BYTES_SETTING
from tabaudit.llm.kneser_ney import perplexities, train
from tabaudit.llm.quality import classify, training_sample, select_trusted_ids
from tabaudit.sources.tables import load
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs_df,
    random_words,
    read_table_rows,
)
from tests.support import make_df


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(gram for text in texts for gram in self.grams(text))
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[n] = {k: k / 2 for k in (0, 1, 2, 3)}
            for k in (
                k
                for k in (1, 2, 3)
                if count_freqs[k] and count_freqs[1] + count_freqs[2]
            ):
                estimate = (
                    k
                    - (k + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                )
                if 0 < estimate < k:
                    self.discounts[n][k] = estimate
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)

    def grams(self, text):
        words = text.split()
        tagged_words = [
            (word, word == prev_word) for word, prev_word in zip(words, [None, *words])
        ]
        tokens = ("start",) * (self.order - 1) + (*tagged_words, "end")
        return [tokens[start : start + self.order] for start in range(len(words) + 1)]

    def probability(self, gram):
        lower_order_prob = (
            self.probability(gram[1:])
            if len(gram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        followers = self.followers.get(gram[:-1])
        discounts = self.discounts[len(gram)]
        if not followers:
            return lower_order_prob
        count, discount_mass = followers.get(gram[-1], 0), sum(
            discounts[min(count, 3)] for count in followers.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())

    def perplexity(self, text):
        grams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(gram)) for gram in grams) / len(grams)
        )


def random_skewed_text(rng, num_words):
    return " ".join(
        random_words(rng, 1, int(rng.paretovariate(0.8)))[0] for _ in range(num_words)
    )


@pytest.mark.parametrize("order", [1, 3])
def test_perplexities_match_reference_model(crowded, order):
    rng = random.Random(8)
    rows = [
        (doc_id, random_skewed_text(rng, rng.randrange(50)), ["en", None][doc_id % 2])
        for doc_id in range(120)
    ]
    references = {
        lang: ReferenceNgramModel(
            [row[1] for row in rows[:80] if row[2] == lang], order
        )
        for lang in ("en", None)
    }
    context = references["en"].grams(rows[0][1])[-1][:-1]
    vocabulary = [*references["en"].followers[()], "unknown"]
    assert sum(
        references["en"].probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = train(make_docs_df(crowded, rows[:80]), order)
    actual = collect_by_id(
        perplexities(
            make_docs_df(crowded, [*rows, (999, "a", "xx")]), model, common_entries=10
        ),
        "perplexity",
    )
    assert actual.pop(999) is None
    assert actual == pytest.approx(
        {doc_id: references[lang].perplexity(text) for doc_id, text, lang in rows}
    )


def test_classify_rejects_junk_and_handles_edge_cases(spark):
    rng = random.Random(9)
    clean_rows = [(doc_id, random_skewed_text(rng, 60), "en") for doc_id in range(80)]
    # Deliberately corrupted text.
    junk_rows = [
        (100, "QQ!! ZZ!! XX!! " * 20, "en"),
        (101, "ka77 " * 60, "en"),
        (102, "QQ!! ZZ!!", "xx"),
    ]
    trusted_df = make_df(
        spark, "doc_id bigint", [(doc_id,) for doc_id in [*range(60), 1, None, 5000]]
    )
    keep_by_id = collect_by_id(
        classify(
            make_docs_df(spark, clean_rows + junk_rows + EDGE_CASE_ROWS),
            trusted_df,
            training_docs=25,
        ),
        "keep",
    )
    assert {doc_id for doc_id, keep in keep_by_id.items() if not keep} == {
        -5,
        100,
        101,
        102,
        *range(9001, 9008),
        2**62,
    }
    assert len(keep_by_id) == 92


def test_low_resource_languages_fall_back_to_all_trusted_text(spark):
    rng = random.Random(11)
    split_rows = (
        spark.range(60).selectExpr("id", "xxhash64(id) < 0 AS trains").collect()
    )
    training_ids, held_out_ids = (
        [row.id for row in split_rows if row.trains == is_training]
        for is_training in (True, False)
    )
    lang_by_id = dict.fromkeys(held_out_ids[:3], "untrained") | dict.fromkeys(
        [*training_ids[:2], held_out_ids[3]], "rare"
    )
    lang_by_id |= {60: "unlabelled", 61: None}
    clean_rows = [
        (doc_id, random_skewed_text(rng, 60), lang_by_id.get(doc_id, "en"))
        for doc_id in range(62)
    ]
    # Synthetic, deliberately corrupted text.
    junk_rows = [
        (100 + n, "QQ!! ZZ!! XX!! " * 20, lang)
        for n, lang in enumerate(["untrained", "rare", "unlabelled", None])
    ]
    classified_df = classify(
        make_docs_df(spark, clean_rows + junk_rows), spark.range(60).toDF("doc_id")
    )
    assert classified_df.where("perplexity IS NULL OR threshold IS NULL").isEmpty()
    assert collect_by_id(classified_df, "lang", "keep") == {
        doc_id: (lang, doc_id < 100) for doc_id, _, lang in clean_rows + junk_rows
    }


def test_classify_predicts_held_out_labels(spark, medium_tables):
    trusted_df = select_trusted_ids(
        load(spark, medium_tables, "labels").where("doc_id % 3 != 0")
    )
    keep_by_id = collect_by_id(
        classify(load(spark, medium_tables, "documents"), trusted_df), "keep"
    )
    labels = read_table_rows(medium_tables, "labels", "doc_id", "quality")
    high_quality_preds = [
        keep_by_id[doc_id] for doc_id, quality in labels if quality and doc_id % 3 == 0
    ]
    low_quality_preds = [
        keep_by_id[doc_id] for doc_id, quality in labels if not quality
    ]
    assert sum(high_quality_preds) >= 0.97 * len(high_quality_preds) and sum(
        low_quality_preds
    ) <= 0.25 * len(low_quality_preds)


def test_classify_keeps_all_without_trusted_text_and_handles_empty_input(spark):
    empty_trusted_df = make_df(spark, "doc_id bigint", [])
    assert collect_by_id(
        classify(make_docs_df(spark, [(1, "a")]), empty_trusted_df),
        "perplexity",
        "keep",
    ) == {1: (None, True)}
    assert classify(make_docs_df(spark, []), empty_trusted_df).collect() == []


def test_training_sample_selects_lowest_hashes_per_language_regardless_of_size(spark):
    trusted_df = spark.range(9000).selectExpr(
        "id AS doc_id", "CASE WHEN id > 40 THEN 'en' WHEN id > 3 THEN 'de' END lang"
    )
    ids_by_lang = defaultdict(list)
    for id_hash, doc_id, lang in sorted(
        trusted_df.selectExpr("xxhash64(doc_id)", "*").collect()
    ):
        if id_hash < 0:
            ids_by_lang[lang].append(doc_id)
    expected = sorted(doc_id for ids in ids_by_lang.values() for doc_id in ids[:5])
    assert (
        sorted(row.doc_id for row in training_sample(trusted_df, 5).collect())
        == expected
    )
    assert training_sample(trusted_df.limit(0), 5).isEmpty()


def test_classify_trains_on_full_training_split_by_default(spark):
    rng = random.Random(12)
    rows = [(doc_id, random_skewed_text(rng, 12), "en") for doc_id in range(1400)]
    training_ids = {
        row.id for row in spark.range(len(rows)).where("xxhash64(id) < 0").collect()
    }
    reference = ReferenceNgramModel(
        [text for doc_id, text, _ in rows if doc_id in training_ids], 3
    )
    actual = collect_by_id(
        classify(make_docs_df(spark, rows), spark.range(len(rows)).toDF("doc_id")),
        "perplexity",
    )
    assert len(training_ids) > 600
    assert actual == pytest.approx(
        {doc_id: reference.perplexity(text) for doc_id, text, _ in rows}
    )


def test_multi_pass_sharded_scoring_matches_reference_model(spark):
    session = spark.newSession()
    rng = random.Random(13)
    session.conf.set(BLOCK_BYTES_SETTING, "40")
    rows = [(doc_id, random_skewed_text(rng, 30), "en") for doc_id in range(60)]
    reference = ReferenceNgramModel([text for _, text, _ in rows[:40]], 4)
    scores_df = perplexities(
        make_docs_df(session, rows),
        train(make_docs_df(session, rows[:40]), 4),
        common_entries=5,
    )
    assert collect_by_id(scores_df, "perplexity") == pytest.approx(
        {doc_id: reference.perplexity(text) for doc_id, text, _ in rows}
    )


def test_weights_are_summed_when_ngram_is_also_a_context(spark):
    rng = random.Random(16)
    rows = [(doc_id, random_skewed_text(rng, 30), "en") for doc_id in range(30)]
    docs_df = make_docs_df(spark, rows)
    reference = ReferenceNgramModel([text for _, text, _ in rows], 3)
    model = train(docs_df)
    assert set(Counter(row.gram for row in model.weights.collect()).values()) == {1, 2}
    actual = collect_by_id(perplexities(docs_df, model, common_entries=3), "perplexity")
    assert actual == pytest.approx(
        {doc_id: reference.perplexity(text) for doc_id, text, _ in rows}
    )
