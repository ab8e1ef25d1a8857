"""Perplexity-based quality filter using per-language models trained on trusted documents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    expr,
    lit,
    ln,
    pmod,
    row_number,
    xxhash64,
)

from tabaudit.functions.aggregates import count_rows
from tabaudit.llm.corpus import documents
from tabaudit.llm.kneser_ney import ORDER, perplexities, train
from tabaudit.operators.joins import join_lookup
from tabaudit.sources.tables import load
from tabaudit.workspace import materialize_parquet

QUANTILE = 0.99
TOLERANCE = 2.0
MIN_HELD_OUT_DOCS = 3
SAMPLE_SALTS = 256

# Quantiles use log-perplexities rounded up to this bin width, so each language has only a few thousand bins.
RESOLUTION = 0.001


def classify(
    docs: DataFrame,
    trusted: DataFrame,
    training_docs: int | None = None,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    order: int = ORDER,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, the language's ``threshold`` and a ``keep`` flag.

    ``trusted`` lists the ids of high-quality documents, all of which are used. They are split by hash: one half trains
    a Kneser-Ney model, and the other is held out because perplexity on training data is biased low. The threshold is
    ``tolerance`` times the ``quantile`` of the held-out perplexities, and documents at or below it are kept. For quick
    experiments, ``training_docs`` caps the training documents per language and holds out the rest.

    A language with no model or fewer than three held-out documents falls back to a pooled model of all training
    documents, with a threshold from all held-out documents. Text unlike any trusted text is rejected, even if fluent.
    The threshold is null only if the pooled data cannot provide one either; every text with words is then kept.

    Texts that are null or have no words are rejected. A null language is treated as its own language. Identical texts
    in the same language get the same result, texts are never truncated, and empty input returns no rows. For ids and
    other columns see :mod:`tabaudit.llm.corpus`.
    """
    docs = documents(docs, "lang")
    trusted = materialize_parquet(
        docs.select("doc_id", "lang").join(
            trusted.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    train_ids = (
        training_split(trusted)
        if training_docs is None
        else training_sample(trusted, training_docs)
    )
    train_ids = materialize_parquet(train_ids.select("doc_id"))
    train_df = join_lookup(docs, train_ids, ["doc_id"], "inner")
    held_out = trusted.join(train_ids, "doc_id", "left_anti")

    def score_with_thresholds(df: DataFrame, train_df: DataFrame) -> DataFrame:
        scores = perplexities(df, train(train_df, order))
        held_out_scores = scores.join(held_out, "doc_id", "left_semi")
        quantiles = _quantiles(
            held_out_scores.where("n_words > 0 AND perplexity IS NOT NULL"), quantile
        )
        return join_lookup(
            scores,
            quantiles.select("lang", (col("quantile") * tolerance).alias("threshold")),
            ["lang"],
        )

    scored = score_with_thresholds(docs, train_df)
    fallback = scored.where("threshold IS NULL").select("doc_id", "lang")
    if not fallback.isEmpty() and not train_ids.isEmpty():
        to_rescore = join_lookup(
            docs,
            fallback.unionByName(held_out).select("doc_id").distinct(),
            ["doc_id"],
            "inner",
        )
        pooled = score_with_thresholds(
            *(df.withColumn("lang", lit("")) for df in (to_rescore, train_df))
        ).drop("lang")
        scored = scored.where("threshold IS NOT NULL").unionByName(
            fallback.join(pooled, "doc_id")
        )
    return scored.withColumn(
        "keep", expr("n_words > 0 AND ifnull(perplexity <= threshold, true)")
    )


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled high quality and not labelled toxic."""
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def training_split(trusted: DataFrame) -> DataFrame:
    """Return the training split: trusted documents whose id has a negative hash."""
    return trusted.where(xxhash64("doc_id") < 0)


def training_sample(trusted: DataFrame, max_docs: int) -> DataFrame:
    """Return the ``doc_id`` of up to ``max_docs`` training documents per ``lang``, taking the smallest hashes.

    Each salted partition is limited first, so at most ``SAMPLE_SALTS * max_docs`` rows per language reach the final
    window.
    """
    id_hash = xxhash64("doc_id")
    sampled = training_split(trusted).withColumn(
        "salt", pmod(id_hash, lit(SAMPLE_SALTS))
    )
    for window in (Window.partitionBy("lang", "salt"), Window.partitionBy("lang")):
        sampled = sampled.withColumn(
            "place", row_number().over(window.orderBy(id_hash))
        ).where(col("place") <= max_docs)
    return sampled.select("doc_id")


def _quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the given perplexity quantile per language from a log-scale histogram."""
    bin_index = ceil(ln("perplexity") / RESOLUTION).alias("step")
    histogram = scores.groupBy("lang", bin_index).agg(count_rows().alias("docs"))
    lang_window = Window.partitionBy("lang")
    cumulative = histogram.withColumns(
        {
            "below": F.sum("docs").over(lang_window.orderBy("step")),
            "all": F.sum("docs").over(lang_window),
        }
    )
    upper_bins = cumulative.where(
        (col("below") >= quantile * col("all")) & (col("all") >= MIN_HELD_OUT_DOCS)
    )
    return upper_bins.groupBy("lang").agg(
        exp(F.min("step") * RESOLUTION).alias("quantile")
    )


def quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag, using per-language models of text labelled high quality."""
    return classify(
        load(spark, sf_dir, "documents"),
        select_trusted_ids(load(spark, sf_dir, "labels")),
    )
