"""Stupid-backoff language-model scores (Brants et al., "Large Language Models in Machine Translation", 2007).

Every document is exploded into its n-grams of all orders. Those are counted over the whole corpus in a
hash-partitioned table, the counts are joined back to each occurrence, and the scores are summed per
document. See :mod:`tabaudit.llm.counting` for the count table and the join.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from tabaudit.llm.arrays import (
    GOLDEN_GAMMA,
    as_lists,
    extend,
    parent_indices,
    word_hashes,
)
from tabaudit.llm.corpus import documents, total_text_bytes
from tabaudit.llm.counting import Blocks, CountLookup, dense_rank_keys
from tabaudit.sources.tables import load

ORDER = 3
BACKOFF = 0.4

SCORES_SCHEMA = "doc_id long, n_words long, log10_score double, matches array<long>"


def score_documents(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Score each document with leave-one-out n-gram counts, so its own n-grams do not inflate its score.

    Text is split on ASCII whitespace, with A-Z lowercased. A word's score is the relative frequency of the
    longest n-gram that ends in it and occurs in another document, times ``backoff`` for each longer one that
    does not. An out-of-vocabulary word backs off once more, to a count of one.

    Returns ``doc_id``, ``n_words``, the summed ``log10_score``, ``matches`` (the number of words scored at each
    order, where order 0 means out of vocabulary) and ``mean_log10_score``. Null or empty text scores 0 with a null
    mean. Texts are never truncated, identical texts with different ids count towards each other's scores, and
    empty input returns no rows. See :mod:`tabaudit.llm.corpus` for how ids and other columns are handled.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    docs = documents(docs)
    scores = Blocks(docs, total_text_bytes(docs)).with_counts(
        lambda block: _ngram_hashes(block, order)[0].ravel(),
        lambda block, lookup_counts: _score_block(block, lookup_counts, order, backoff),
        SCORES_SCHEMA,
    )
    return scores.withColumn("mean_log10_score", try_divide("log10_score", "n_words"))


def _ngram_hashes(block: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram hashes and the word offsets of each document.

    Row ``n`` holds the hash of the n-gram ending at each word, or 0 if too few words precede it in the document.
    Row 0 is the empty n-gram, whose count is the number of words.
    """
    hashes, offsets = word_hashes(pc.ascii_lower(block["text"]))
    positions = np.arange(len(hashes)) - offsets[parent_indices(offsets)]
    ngrams = np.full((order + 1, len(hashes)), GOLDEN_GAMMA)
    for n in range(1, order + 1):
        ngrams[n] = extend(np.roll(ngrams[n - 1], 1), hashes)
        ngrams[n, positions < n - 1] = 0
    return ngrams, offsets


def _score_block(
    block: pa.Table, lookup_counts: CountLookup, order: int, backoff: float
) -> pa.Table:
    ngrams, offsets = _ngram_hashes(block, order)
    doc_indices = parent_indices(offsets)
    counts = lookup_counts(ngrams.ravel()).reshape(ngrams.shape)
    counts[0] -= np.diff(offsets)[doc_indices]
    scores = 1 / np.maximum(counts[0], 1)
    matched_order = np.zeros(len(doc_indices), np.int64)
    for n in range(1, order + 1):
        doc_ngram_ids = dense_rank_keys(
            ngrams[n] + doc_indices.view(np.uint64) * GOLDEN_GAMMA
        )
        counts[n] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        exists = ngrams[n] != 0
        found = exists & (counts[n] > 0)
        context_counts = counts[0] if n == 1 else np.roll(counts[n - 1], 1)
        scores = np.where(
            found,
            counts[n] / np.maximum(context_counts, 1),
            np.where(exists, backoff * scores, scores),
        )
        matched_order[found] = n
    matches = np.bincount(
        doc_indices * (order + 1) + matched_order, minlength=len(block) * (order + 1)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": np.diff(offsets),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(block)
            ).astype(float),
            "matches": as_lists(matches, np.arange(len(block) + 1) * (order + 1)),
        }
    )


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model built from the rest of the corpus."""
    return score_documents(load(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "log10_score",
        "mean_log10_score",
        "matches[3] AS n_trigram",
        "matches[2] AS n_bigram",
        "matches[1] AS n_unigram",
        "matches[0] AS n_unknown",
    )
