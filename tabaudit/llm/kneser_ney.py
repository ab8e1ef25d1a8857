"""Interpolated modified Kneser-Ney models, one per language (Chen and Goodman, 1998).

Let ``c`` be the raw n-gram count at the highest order, and the continuation count (the number of distinct preceding
words) at lower orders. Then

    p(w | h) = (c(hw) - D(c(hw))) / c(h.) + gamma(h) * p(w | h without its first word)

where ``D`` is the discount for counts of 1, 2 and 3+, and the backoff weight ``gamma`` is the discounted probability
mass. The base case is a uniform distribution over the vocabulary plus one unknown word.

Each order multiplies the probability by ``gamma(h)`` if the context was seen in training, and by another factor if
the n-gram was. The model stores the logs of these factors keyed by n-gram hash, so computing a document's
log-probability takes a single join of its n-grams with that table, followed by a sum.

For training, n-grams are sharded by their second-to-last word. An n-gram, its context and its suffixes all share that
word, so only unigrams and discounts need aggregating across shards. The factors are written without another shuffle.
Large inputs are trained on and scored in rounds, each of which releases its shuffle files.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    exp,
    expr,
    flatten,
    floor,
    lit,
    log2,
    rint,
    try_divide,
    when,
    xxhash64,
)

from tabaudit.functions.aggregates import count_rows, sum_counts
from tabaudit.llm.arrays import (
    limit_batch_size,
    change_mask,
    extend,
    mix,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    run_starts,
    word_hashes,
)
from tabaudit.llm.corpus import total_text_bytes
from tabaudit.llm.counting import BLOCK_BYTES
from tabaudit.llm.packing import pack, shard_count, shard_of, unpack
from tabaudit.operators.joins import join_lookup, union_sources
from tabaudit.sources.storage import TemporaryFolder
from tabaudit.workspace import scratch_folder, materialize_parquet, task_count

ORDER = 3
BATCH_BYTES = 1 << 18
START, END = 1, 2

# Weights are fixed-point integers in units of this many nats, so sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-24
# Broadcast size is bounded for any model: the most frequent entries (4 MB) and one bit per hash prefix (16 MB).
COMMON_ENTRIES = 1 << 18
FILTER_BITS = 27
FILTER_SHARDS = 64
# Jobs with more shards than this run in rounds, so only a subset of the n-grams is on disk at a time.
SHARDS_PER_ROUND = 16
# Each training round or model slice costs a scan of the text; each document bucket (share), a scan of the model.
MOST_TRAINING_ROUNDS = 3
MOST_SLICES = 4
MOST_SHARES = 3

NGRAMS_SCHEMA = "shard long, tokens binary, counts binary"
COUNTS_SCHEMA = "shard long, n long, root long, gram long, count long, grams long"
WEIGHTS_SCHEMA = "gram long, weight long, uses float"
KEY_VALUE_SCHEMA = "shard long, kind long, keys binary, values binary"
# Key-value record kinds: n-gram -> weight, n-gram -> doc_id, doc_id -> weight sum, doc_id -> word count.
ENTRIES, OCCURRENCES, SUMS, WORDS = range(4)


class Model(NamedTuple):
    """A trained set of per-language models.

    ``weights`` has ``gram``, ``weight`` and ``uses``; ``languages`` has ``lang`` and ``floor``, the base
    log-probability per token. An n-gram can have a second row as a context, in which case its weights are summed.
    """

    order: int
    weights: DataFrame
    languages: DataFrame


class _NgramLevel(NamedTuple):
    """The distinct n-grams of one order in a shard. ``suffixes`` maps each next-order n-gram to its suffix's row."""

    root: np.ndarray
    gram: np.ndarray
    context: np.ndarray
    opens_text: np.ndarray
    closes_text: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Fit one model per ``lang``, including null, on the full ``text`` of each row.

    Text is split on ASCII whitespace, preserving case and punctuation. A word that repeats the previous word becomes
    a distinct token, so repetition is scored by how often it occurs in the training data.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    with scratch_folder(spark) as scratch:
        texts = materialize_parquet(
            _with_root_hash(docs.select("lang", "text")), scratch
        )
        # Counting needs several times as much memory as the text itself.
        shards = shard_count(spark, 2 * total_text_bytes(texts))
        rounds = _round_count(shards, MOST_TRAINING_ROUNDS)

        def group_ngrams(turn: int = 0, turns: int = 1) -> GroupedData:
            sharded = texts.mapInArrow(
                partial(_partition_ngrams, order, shards, turn, turns), NGRAMS_SCHEMA
            )
            return _repartition_by_shard(sharded).groupBy("shard")

        counts = group_ngrams().applyInArrow(
            lambda shard: _compute_shard_counts(shard, order), COUNTS_SCHEMA
        )
        unigram_weights, roots, shard_params = _aggregate_shard_counts(counts, scratch)

        def compute_weights(turn: int) -> DataFrame:
            round_params = _repartition_by_shard(
                shard_params.where(col("shard") % rounds == turn)
            ).groupBy("shard")
            cogrouped = group_ngrams(turn, rounds).cogroup(round_params)
            return cogrouped.applyInArrow(
                lambda shard, params: _compute_factors(shard, params, order),
                WEIGHTS_SCHEMA,
            )

        weights = union_sources(
            [
                *(materialize_parquet(compute_weights(turn)) for turn in range(rounds)),
                unigram_weights,
            ]
        )
        languages = texts.select("lang", "root").distinct().join(roots, "root")
        return Model(
            order,
            weights,
            materialize_parquet(languages.selectExpr("lang", "ln(unknown) AS floor")),
        )


def _aggregate_shard_counts(
    counts: DataFrame, folder: TemporaryFolder
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return unigram weights, each root's ``unknown`` probability, and per-shard parameters for computing factors."""
    with scratch_folder(counts.sparkSession) as scratch:
        counts = materialize_parquet(counts, scratch)
        unigrams = (
            counts.where("n = 1")
            .groupBy("root", "n", "gram")
            .agg(F.sum("count").alias("count"))
        )
        unigrams = materialize_parquet(unigrams.withColumn("grams", lit(1)), scratch)
        discounts = materialize_parquet(
            _estimate_discounts(union_sources([unigrams, counts.where("n > 1")])),
            scratch,
        )

        unigrams = join_lookup(unigrams, discounts, ["root", "n"], "inner")
        unigrams = unigrams.withColumn(
            "discount", expr("discounts[int(least(count, 3)) - 1]")
        )
        unknown_prob = F.sum("discount") / F.sum("count") / (count_rows() + 1)
        roots = materialize_parquet(
            unigrams.groupBy("root").agg(
                F.sum("count").alias("total"), unknown_prob.alias("unknown")
            ),
            folder,
        )
        unigrams = join_lookup(unigrams, roots, ["root"], "inner").withColumn(
            "own", expr("(count - discount) / total")
        )
        probabilities = unigrams.selectExpr(
            "gram AS key", "array(own + unknown) AS values"
        )
        order_discounts = discounts.selectExpr(
            "root AS key", "n", "discounts AS values"
        )
        param_dfs = [
            counts.where("n = 1")
            .selectExpr("shard", "n", "gram AS key")
            .join(probabilities, "key"),
            counts.where("n > 1")
            .selectExpr("shard", "n", "root AS key")
            .distinct()
            .join(order_discounts, ["key", "n"]),
        ]
        list_aggs = collect_list("key").alias("keys"), flatten(
            collect_list("values")
        ).alias("values")
        shard_params = materialize_parquet(
            _repartition_by_shard(union_sources(param_dfs))
            .groupBy("shard", "n")
            .agg(*list_aggs),
            folder,
        )
        weight = (
            rint(expr("log1p(own / unknown)") / WEIGHT_UNIT)
            .cast("long")
            .alias("weight")
        )
        return (
            materialize_parquet(
                unigrams.select(
                    "gram", weight, col("count").cast("float").alias("uses")
                )
            ),
            roots,
            shard_params,
        )


def perplexities(
    docs: DataFrame, model: Model, common_entries: int = COMMON_ENTRIES
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for each document. Document IDs must be unique.

    The end marker counts as a token, and perplexity is null for languages without a model. The most frequent n-grams
    would skew the join, so they are resolved with a broadcast lookup. Most n-grams missing from the model are also
    filtered out map-side, and the rest are joined with the model's shards. Each round joins one bucket of documents
    with one slice (hash range) of the model.
    """
    spark, order = docs.sparkSession, model.order
    lookup = spark.sparkContext.broadcast(
        _build_task_lookup(model.weights, common_entries)
    )
    corpus_bytes = total_text_bytes(docs)
    entry_bytes = 8 * model.weights.count()
    num_slices = _round_count(shard_count(spark, entry_bytes), MOST_SLICES)
    slice_bounds = [
        (slice_id << 64) // num_slices - (1 << 63) for slice_id in range(num_slices + 1)
    ]
    num_buckets = _round_count(
        shard_count(spark, corpus_bytes // num_slices), MOST_SHARES
    )
    shards = shard_count(spark, max(corpus_bytes // num_buckets, entry_bytes // 2))

    def score_map_side(
        slice_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        common, weights, prefix_filter = lookup.value
        common = pd.Index(common)

        def filter_and_score(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            grams, offsets = _ngrams(batch, order)
            indices = np.flatnonzero(
                (grams >= slice_bounds[slice_id])
                & (grams <= slice_bounds[slice_id + 1] - 1)
            )
            prefixes = (grams.view(np.uint64)[indices] >> (64 - FILTER_BITS)).view(
                np.int64
            )
            indices = indices[
                np.flatnonzero(prefix_filter[prefixes >> 6] >> (prefixes & 63) & 1 != 0)
            ]
            grams = grams[indices]
            doc_bounds = np.searchsorted(indices, offsets * order)
            rows = common.get_indexer(grams)
            sums, rare_counts = (
                np.diff(lengths_to_offsets(values)[doc_bounds])
                for values in (weights[rows], rows < 0)
            )
            return np.diff(offsets) - 2, sums, rare_counts, grams[rows < 0]

        for block in limit_batch_size(batches, "text", BLOCK_BYTES):
            word_counts, sums, rare_counts, grams = map(
                np.concatenate,
                zip(
                    *map(
                        filter_and_score, limit_batch_size([block], "text", BATCH_BYTES)
                    )
                ),
            )
            doc_ids = block["doc_id"].to_numpy()
            if slice_id == 0:
                yield _pack_key_values(WORDS, doc_ids, word_counts, shards)
            yield _pack_key_values(SUMS, doc_ids, sums, shards)
            yield _pack_key_values(
                OCCURRENCES, grams, doc_ids.repeat(rare_counts), shards
            )

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_key_values(
                ENTRIES, batch["gram"].to_numpy(), batch["weight"].to_numpy(), shards
            )

    def compute_partial_sums(bucket_id: int, slice_id: int) -> DataFrame:
        texts = _with_root_hash(docs.select("doc_id", "lang", "text")).where(
            f"pmod(hash(doc_id), {num_buckets}) = {bucket_id}"
        )
        entries = model.weights.where(
            col("gram").between(slice_bounds[slice_id], slice_bounds[slice_id + 1] - 1)
        ).select("gram", "weight")
        records = entries.mapInArrow(partition_entries, KEY_VALUE_SCHEMA).union(
            texts.mapInArrow(partial(score_map_side, slice_id), KEY_VALUE_SCHEMA)
        )
        sorted_records = _repartition_by_shard(records).sortWithinPartitions(
            "shard", "kind"
        )
        partial_sums = _repartition_by_shard(
            sorted_records.mapInArrow(partial(_sum_weights, shards), KEY_VALUE_SCHEMA)
        )
        return partial_sums.groupBy("shard").applyInArrow(
            lambda shard: _merge_partial_sums(shard, shards), KEY_VALUE_SCHEMA
        )

    with scratch_folder(spark) as scratch:
        sums = union_sources(
            materialize_parquet(compute_partial_sums(*round_args), scratch)
            for round_args in product(range(num_buckets), range(num_slices))
        )
        sums = sums.groupBy("shard").applyInArrow(
            _document_sums, "doc_id long, n_words long, weight long"
        )
        joined = join_lookup(
            materialize_parquet(
                sums.join(docs.select("doc_id", "lang"), "doc_id"), scratch
            ),
            model.languages,
            ["lang"],
        )
        mean_log_prob = col("weight") * WEIGHT_UNIT / (col("n_words") + 1) + col(
            "floor"
        )
        return materialize_parquet(
            joined.select(
                "doc_id", "lang", "n_words", exp(-mean_log_prob).alias("perplexity")
            )
        )


def _with_root_hash(docs: DataFrame) -> DataFrame:
    """Add ``root``, the hash of the language's empty n-gram, which seeds all of its other n-gram hashes."""
    return docs.withColumn("root", xxhash64("lang"))


def _round_count(shards: int, max_rounds: int) -> int:
    return min(math.ceil(shards / SHARDS_PER_ROUND), max_rounds)


def _repartition_by_shard(rows: DataFrame) -> DataFrame:
    return rows.repartition(task_count(rows.sparkSession), "shard")


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened token hashes, each token's language root hash, and each text's token offsets.

    Each text consists of a start marker, its words and an end marker. The single start marker represents all the
    left padding that the model order requires.
    """
    words, offsets = word_hashes(batch["text"])
    lengths = np.diff(offsets)
    offsets = lengths_to_offsets(lengths + 2)
    starts = offsets[:-1]
    tokens = np.full(offsets[-1], END, np.uint64)
    tokens[starts], tokens[concat_ranges(starts + 1, lengths)] = START, words
    is_repeat = ~change_mask(tokens)
    tokens[is_repeat] = mix(tokens[is_repeat])
    return (
        tokens,
        np.repeat(batch["root"].to_numpy().view(np.uint64), lengths + 2),
        offsets,
    )


def _lag_tokens(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag values by one token within each text. The start marker keeps its own value."""
    previous = np.roll(values, 1)
    previous[offsets[:-1]] = values[offsets[:-1]]
    return previous


def _ngrams(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all orders, grouped by their last token, and each text's token offsets."""
    tokens, roots, offsets = _tokens(batch)
    grams = [roots]
    for _ in range(order):
        grams.append(extend(_lag_tokens(grams[-1], offsets), tokens))
    return np.stack(grams[1:], axis=1).ravel().view(np.int64), offsets


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index for each distinct key, and the integer code of every input key."""
    codes, uniques = pd.factorize(keys)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(keys))
    return indices, codes


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys, followed by the per-key sums of each value array."""
    codes, uniques = pd.factorize(keys)
    sums = [np.zeros(len(uniques), column.dtype) for column in values]
    for total, column in zip(sums, values):
        np.add.at(total, codes, column)
    return [uniques, *sums]


def _partition_ngrams(
    order: int, shards: int, turn: int, turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch highest-order counts for the shards in round ``turn``. ``tokens`` start with the root hash."""
    for batch in limit_batch_size(batches, "text", BLOCK_BYTES // 2):
        tokens, roots, offsets = _tokens(batch)
        columns = [tokens]
        for _ in range(order - 1):
            columns.insert(0, _lag_tokens(columns[0], offsets))
        predicted = concat_ranges(offsets[:-1] + 1, np.diff(offsets) - 1)
        shard_ids = shard_of(extend(roots, columns[max(order - 2, 0)]), shards)
        predicted = predicted[shard_ids[predicted] % turns == turn]
        columns = [column[predicted] for column in (roots, *columns)]
        indices, codes = _factorize(reduce(extend, columns))
        ngrams = np.stack([column[indices] for column in columns], axis=1)
        yield pack(
            shard_ids[predicted[indices]],
            {},
            tokens=ngrams,
            counts=np.bincount(codes).astype(np.uint32),
        )


def _build_levels(shard: pa.Table, order: int) -> list[_NgramLevel]:
    """Compute Kneser-Ney counts for each order, lowest first. Unigram counts are partial: this shard's only."""
    tokens = unpack(shard["tokens"], np.uint64)[0].reshape(-1, order + 1)
    counts = unpack(shard["counts"], np.uint32)[0]
    roots, *words = tokens.T
    levels = []
    while words:
        contexts = reduce(extend, words[:-1], roots)
        grams = extend(contexts, words[-1])
        indices, codes = _factorize(grams)
        hashes = (column[indices].view(np.int64) for column in (roots, grams, contexts))
        boundary_flags = (
            words[max(len(words) - 2, 0)][indices] == START,
            words[-1][indices] == END,
        )
        levels.insert(
            0,
            _NgramLevel(
                *hashes,
                *boundary_flags,
                np.bincount(codes, counts).astype(np.int64),
                codes,
            ),
        )
        # Lower orders use continuation counts: each distinct n-gram of the order above counts once.
        roots, words, counts = (
            roots[indices],
            [column[indices] for column in words[1:]],
            None,
        )
    return levels


def _compute_shard_counts(shard: pa.Table, order: int) -> pa.Table:
    """Return the shard's unigram counts and, per higher order, the count-of-counts (``grams``) for 1 to 4 and 5+."""
    parts = []
    for n, level in enumerate(_build_levels(shard, order), 1):
        counts = level.counts if n == 1 else np.minimum(level.counts, 5)
        indices, codes = _factorize(level.gram if n == 1 else level.root + counts)
        labels = {
            "shard": np.full(len(indices), shard["shard"][0].as_py()),
            "n": np.full(len(indices), n),
        }
        columns = {
            "root": level.root[indices],
            "gram": level.gram[indices],
            "count": counts[indices],
        }
        parts.append(pa.table(labels | columns | {"grams": np.bincount(codes)}))
    return pa.concat_tables(parts)


def _compute_factors(shard: pa.Table, params: pa.Table, order: int) -> pa.Table:
    """Compute the factors for orders above 1 from the per-root discounts and unigram probabilities in ``params``.

    Most multi-word contexts are never followed by the same word twice, so their gamma equals the first discount.
    That default is folded into the context's own n-gram row, and only contexts that deviate from it get a second row.
    """

    def get_params(n: int, keys: np.ndarray) -> np.ndarray:
        row = pc.index(params["n"], n).as_py()
        param_keys, values = (
            params[column][row].values.to_numpy() for column in ("keys", "values")
        )
        return values.reshape(len(param_keys), -1).take(
            pd.Index(param_keys).get_indexer(keys), axis=0
        )

    levels = _build_levels(shard, order)
    lower_prob = get_params(1, levels[0].gram).ravel()
    parts = [np.zeros((3, 0), np.int64)]
    for n, (lower_level, level) in enumerate(pairwise(levels), 2):
        discounts = get_params(n, level.root)
        discount = discounts[
            np.arange(len(level.root)), np.minimum(level.counts, 3) - 1
        ]
        indices, context_codes = _factorize(level.context)
        total = np.bincount(context_codes, level.counts)
        gamma = np.bincount(context_codes, discount) / total
        discounted_prob = (level.counts - discount) / total[context_codes]
        backoff_prob = gamma[context_codes] * lower_prob[lower_level.suffixes]
        context_weights, gram_weights = _quantize_weights(
            np.log(gamma)
        ), _quantize_weights(np.log1p(discounted_prob / backoff_prob))
        if n > 2:
            context_weights -= (
                _quantize_weights(np.log(discounts[indices, 0]))
                * ~level.opens_text[indices]
            )
        if n < order:
            gram_weights += (
                _quantize_weights(np.log(get_params(n + 1, level.root)[:, 0]))
                * ~level.closes_text
            )
        parts.append(
            [
                column[context_weights != 0]
                for column in (level.context[indices], context_weights, total)
            ]
        )
        parts.append([level.gram, gram_weights, level.counts / n])
        lower_prob = discounted_prob + backoff_prob
    grams, weights, uses = map(np.concatenate, zip(*parts))
    # Sorting by hash improves compression, and consecutive rows then map to only a few shards in the join.
    return pa.table(
        {"gram": grams, "weight": weights, "uses": uses.astype(np.float32)}
    ).take(np.argsort(grams))


def _quantize_weights(log_weights: np.ndarray) -> np.ndarray:
    return np.rint(log_weights / WEIGHT_UNIT).astype(np.int64)


def _pack_key_values(
    kind: int, keys: np.ndarray, values: np.ndarray, shards: int
) -> pa.RecordBatch:
    hashes = keys if kind in (ENTRIES, OCCURRENCES) else mix(keys.view(np.uint64))
    return pack(shard_of(hashes, shards), {"kind": kind}, keys=keys, values=values)


def _unpack_key_values(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [unpack(rows[column], np.int64)[0] for column in ("keys", "values")]


def _sum_weights(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-join n-gram occurrences with model entries and sum the weights per document.

    Each shard's entries (the build side) must come first, so any number of occurrences can then be streamed.
    """
    runs = (
        batch[start:stop]
        for batch in limit_batch_size(batches, "keys", BLOCK_BYTES)
        for start, stop in pairwise(
            [
                *np.union1d(
                    *(run_starts(batch[name].to_numpy()) for name in ("shard", "kind"))
                ),
                len(batch),
            ]
        )
    )
    for _, shard in groupby(runs, lambda rows: rows["shard"][0].as_py()):
        gram_index = pd.Index([], np.int64)
        weights = np.zeros(0, np.int64)
        for kind, parts in groupby(shard, lambda rows: rows["kind"][0].as_py()):
            if kind == ENTRIES:
                grams, weights = _sum_by_key(
                    *_unpack_key_values(pa.Table.from_batches(parts))
                )
                gram_index = pd.Index(grams)
            elif kind == OCCURRENCES:
                for grams, doc_ids in map(_unpack_key_values, parts):
                    rows = gram_index.get_indexer(grams)
                    yield _pack_key_values(
                        SUMS,
                        *_sum_by_key(doc_ids[rows >= 0], weights[rows[rows >= 0]]),
                        shards,
                    )
            else:
                yield from parts
    release_memory()


def _merge_partial_sums(shard: pa.Table, shards: int) -> pa.Table:
    """Aggregate key-value records to one value per document and kind."""
    by_kind = {
        kind: _unpack_key_values(shard.filter(pc.equal(shard["kind"], kind)))
        for kind in (SUMS, WORDS)
    }
    return pa.Table.from_batches(
        [
            _pack_key_values(kind, *_sum_by_key(*items), shards)
            for kind, items in by_kind.items()
        ]
    )


def _document_sums(shard: pa.Table) -> pa.Table:
    doc_ids, word_counts = _unpack_key_values(
        shard.filter(pc.equal(shard["kind"], WORDS))
    )
    scored_ids, weights = _sum_by_key(
        *_unpack_key_values(shard.filter(pc.equal(shard["kind"], SUMS)))
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": word_counts,
            "weight": weights[pd.Index(scored_ids).get_indexer(doc_ids)],
        }
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order, falling back to half the count if data is too sparse."""
    count_of_counts = {k: sum_counts("grams", col("count") == k) for k in range(1, 5)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * scale * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    return counts.groupBy("root", "n").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )


def _build_task_lookup(
    weights: DataFrame, max_entries: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the most frequent n-grams, their weights (with a trailing 0 for lookup misses), and the prefix filter."""
    # Find the frequency cutoff from a histogram of a few hundred bins, so only the top candidates are sorted.
    usage_bin = floor(4 * log2("uses"))
    histogram = sorted(weights.groupBy(usage_bin).count().collect(), reverse=True)
    counts_above = lengths_to_offsets([size for _, size in histogram])
    min_bin = min(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, counts_above)
            if total < max_entries
        ),
        default=0,
    )
    top_grams = (
        weights.where(usage_bin >= min_bin)
        .orderBy(desc("uses"), "gram")
        .limit(max_entries)
        .select("gram")
    )
    common = weights.join(broadcast(top_grams), "gram", "left_semi")
    common = common.groupBy("gram").agg(F.sum("weight").alias("weight"))
    prefixes = _repartition_by_shard(
        weights.select("gram").mapInArrow(
            _partition_prefixes, "shard long, prefixes binary"
        )
    )
    filter_words = prefixes.mapInArrow(
        _build_prefix_filter_words, "word long, bits long"
    )
    with scratch_folder(weights.sparkSession) as scratch:
        common, filter_words = (
            materialize_parquet(df, scratch).toArrow() for df in (common, filter_words)
        )
    prefix_filter = np.zeros(1 << FILTER_BITS - 6, np.int64)
    prefix_filter[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    return (
        common["gram"].to_numpy(),
        np.append(common["weight"].to_numpy(), 0),
        prefix_filter,
    )


def _partition_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = batch["gram"].to_numpy().view(np.uint64)
        yield pack(
            shard_of(grams, FILTER_SHARDS),
            {},
            prefixes=(grams >> (64 - FILTER_BITS)).astype(np.uint32),
        )


def _build_prefix_filter_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero 64-bit words of the prefix filter bitmap. All prefixes in a word belong to the same shard."""
    prefix_filter = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for batch in limit_batch_size(batches, "prefixes", BATCH_BYTES):
        prefixes = unpack(batch["prefixes"], np.uint32)[0].astype(np.int64)
        np.bitwise_or.at(prefix_filter, prefixes >> 6, 1 << (prefixes & 63))
    word_indices = np.flatnonzero(prefix_filter)
    yield pa.record_batch({"word": word_indices, "bits": prefix_filter[word_indices]})
