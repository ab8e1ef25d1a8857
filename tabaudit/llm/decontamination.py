"""Detect benchmark contamination in training documents using only built-in Spark functions.

Both sides are winnowed (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting",
2003): a window's fingerprint is the minimum hash of the shorter n-grams inside it. Identical windows have the same
fingerprint, so joining on this small set of fingerprints has no false negatives. Each match is then expanded to
its candidate windows, which are verified by exact comparison.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from tabaudit.llm.corpus import documents
from tabaudit.operators.joins import join_lookup
from tabaudit.sources.tables import load
from tabaudit.workspace import collect_distinct

WINDOW_WORDS = 10

# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, sorted ``hit_words`` (zero-based positions) and sorted matching ``item_ids``.

    ``items`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item, or all words of a
    shorter item, with A-Z lowercased. A document word is a hit if it falls within any occurrence of any window.

    Text that is null or has no words produces no windows. All items that share a window are reported, duplicate
    items are reported once, and items with a null id produce hits but are omitted from ``item_ids``. Texts are never
    truncated. Empty ``docs`` returns no rows, and empty ``items`` produces no hits. See :mod:`tabaudit.llm.corpus`
    for how ids and other columns are handled.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = documents(docs)
    items = items.select("item_id", _tokenize("text")).where("size(words) > 0")
    items = items.withColumn("own_length", least(size("words"), lit(window)))
    lengths = collect_distinct(items, "own_length", window) or [window]

    item_fingerprints = (
        _winnow(items, "own_length", lengths)
        .where("length = own_length")
        .select("fingerprint")
        .distinct()
    )
    seeds = join_lookup(
        _winnow(docs.select("doc_id", _tokenize("text")), "doc_id", lengths),
        item_fingerprints,
        ["fingerprint"],
        "inner",
    )
    extended = seeds.selectExpr(
        "doc_id", "explode(sequence(start, start + reach)) AS start", "length"
    )
    candidates = extended.groupBy("doc_id").agg(
        collect_set(struct("start", "length")).alias("places")
    )
    doc_windows = _extract_windows(
        join_lookup(docs, candidates, ["doc_id"], "inner").select(
            "doc_id", "places", _tokenize("text")
        )
    )

    all_spans_sql = "transform(sequence(0, size(words) - own_length), start -> struct(start, own_length AS length))"
    item_windows = _extract_windows(
        items.select("item_id", "words", expr(all_spans_sql).alias("places"))
    )
    item_windows = item_windows.groupBy("phrase").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    occurrences = join_lookup(doc_windows, item_windows, ["phrase"], "inner")
    hits = occurrences.groupBy("doc_id").agg(
        _union_arrays(expr("sequence(start, start + length - 1)")).alias("hit_words"),
        _union_arrays(col("item_ids")).alias("item_ids"),
    )
    word_counts = docs.select(
        "doc_id", regexp_count("text", lit(WORD)).cast("long").alias("n_words")
    )
    return join_lookup(word_counts, hits, ["doc_id"]).withColumns(
        {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
    )


def _tokenize(text_col: str) -> Column:
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD), 0).alias("words")


def _union_arrays(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _winnow(tokenized_df: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """Return each ``fingerprint`` per window ``length``, with the ``start`` of the first window that selects it.

    A window contains ``reach + 1`` n-grams and selects the rightmost minimum hash, so at most ``reach`` subsequent
    windows select the same one. Windows are exploded into rows because Spark generates code for row expressions
    but not for higher-order array functions.
    """
    max_length = max(lengths)
    shifts = range(max_length // 2 + 1)
    word_offsets = range(max_length - max_length // 2)

    def ngram_hash_sql(start: int) -> str:
        words = ", ".join(
            f"if({n} < length - reach, word_{start + n}, NULL)" for n in word_offsets
        )
        return f"xxhash64(length, {words}) AS run_{start}"

    def min_hash_sql(start: int, condition: str) -> str:
        return f"least({', '.join(f'if({shift} {condition}, run_{start + shift}, NULL)' for shift in shifts)}, NULL)"

    # word_0 and run_0 start one word before the window.
    is_new = f"start = 0 OR own != {min_hash_sql(0, '<= reach')} OR own = {min_hash_sql(1, '= reach')}"
    window_cols = [key, "start", "length", "reach"]
    return (
        tokenized_df.select(
            key, transform("words", lambda word: xxhash64(word)).alias("hashes")
        )
        .withColumn("length", explode(lit(lengths)))
        .withColumn("reach", shiftright("length", 1))
        .selectExpr(
            "*",
            "explode(if(size(hashes) >= length, sequence(0, size(hashes) - length), NULL)) AS start",
        )
        .selectExpr(
            *window_cols,
            *(
                f"get(hashes, start + {n - 1}) AS word_{n}"
                for n in range(max_length + 1)
            ),
        )
        .selectExpr(*window_cols, *map(ngram_hash_sql, range(len(shifts) + 1)))
        .selectExpr("*", f"{min_hash_sql(1, '<= reach')} AS own")
        .selectExpr(
            *window_cols, f"explode(if({is_new}, array(own), NULL)) AS fingerprint"
        )
    )


def _extract_windows(tokenized_df: DataFrame) -> DataFrame:
    """Explode ``places`` into ``start``, ``length`` and ``phrase``, dropping spans that overrun ``words``."""
    valid_spans_sql = (
        "filter(places, place -> place.start + place.length <= size(words))"
    )
    phrase_sql = "array_join(transform(sequence(place.start, place.start + place.length - 1), i -> words[i]), ' ')"
    window_sql = f"named_struct('start', place.start, 'length', place.length, 'phrase', {phrase_sql})"
    return tokenized_df.selectExpr(
        "* EXCEPT (words, places)",
        f"inline(transform({valid_spans_sql}, place -> {window_sql}))",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items per document, using ten-word windows."""
    contamination = find_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )
