"""Seeded, uniform shuffle of any number of rows into equal-sized shards, using only built-in functions.

The first pass assigns rows to small buckets by a seeded hash. The second applies a Fisher-Yates shuffle to each
bucket. Concatenating the buckets gives a uniform permutation, which is split into shards. Each task processes a block
of consecutive buckets (the ``lot`` column), so it writes a few large files and rows cross the network only once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tabaudit.functions.aggregates import count_rows
from tabaudit.sources.tables import load
from tabaudit.workspace import (
    eager_shuffle_cleanup,
    materialize,
    new_run_folder,
    task_count,
)

SHARDS = 24
BUCKET_ROWS = 256
BUCKETS_PER_BLOCK = 16


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
    lot_buckets: int = BUCKETS_PER_BLOCK,
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``shard`` and ``slot`` in that shard, both consecutive from 0.

    Shard sizes differ by at most one row. Positions depend on the keys, the seed and ``bucket_rows``, not on the
    input partitioning, and other columns are passed through regardless of name or size. No rows are dropped: rows
    with null or duplicate keys get their own slots, but duplicate keys hash to the same bucket and their relative
    order is nondeterministic. Empty input returns no rows.
    """
    if min(n_shards, bucket_rows, lot_buckets) < 1:
        raise ValueError("shards, buckets and lots must each hold at least one")
    n_rows = max(df.count(), 1)
    bucket = pmod(xxhash64(lit(seed), *keys), lit(math.ceil(n_rows / bucket_rows)))
    bucketed = df.select(struct("*").alias("row"), bucket.alias("bucket"))
    bucketed = bucketed.withColumn("lot", expr(f"bucket DIV {lot_buckets}"))
    bucket_sizes = materialize(
        bucketed.groupBy("lot", "bucket").agg(count_rows().alias("size"))
    )

    block_window = Window.partitionBy("lot").orderBy(
        "bucket", *(col("row")[key] for key in keys)
    )
    indexed = bucketed.withColumn("arrival", row_number().over(block_window)).join(
        _shuffle_blocks(bucket_sizes, seed, 4 * bucket_rows + 64), "lot"
    )
    return (
        indexed.selectExpr("row", "lot_start + element_at(places, arrival) AS place")
        .withColumn("shard", expr(f"int(place * {n_shards} DIV {n_rows})"))
        .selectExpr(
            "shard",
            f"place - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards} AS slot",
            "row",
        )
    )


def fisher_yates(size: Column, *seeds: Column) -> Column:
    """Return a uniform permutation of ``0 .. size - 1``. ``size`` must be at least 1.

    Each element ``i`` is appended and then swapped with the element at a random index in ``0 .. i``.
    """

    def append_and_swap(acc: Column, i: Column) -> Column:
        swap_index = pmod(xxhash64(*seeds, i), i + 1).cast("int")
        before = F.slice(acc, 1, swap_index)
        after = F.slice(acc, swap_index + 2, i)
        return concat(before, array(i), after, F.slice(acc, swap_index + 1, 1))

    return aggregate(
        sequence(lit(0), size.cast("int") - 1),
        array().cast("array<int>"),
        append_and_swap,
    )


def _shuffle_blocks(
    bucket_sizes: DataFrame, seed: int, max_chunk_rows: int
) -> DataFrame:
    """Return each block's global row offset and the shuffled positions of its rows within the block (``places``).

    Only a hot key pushes a bucket over ``max_chunk_rows``; such a bucket is shuffled in separate chunks.
    """
    chunks = bucket_sizes.repartition(task_count(bucket_sizes.sparkSession), "lot")
    chunks = chunks.withColumn(
        "deck", explode(sequence(lit(0), col("size") - 1, lit(max_chunk_rows)))
    )
    chunks = chunks.withColumn(
        "size", least(col("size") - col("deck"), lit(max_chunk_rows))
    )
    chunks = chunks.select(
        "lot",
        (
            F.sum("size").over(Window.partitionBy("lot").orderBy("bucket", "deck"))
            - col("size")
        ).alias("start"),
        fisher_yates(col("size"), lit(seed), col("bucket"), col("deck")).alias("cards"),
    )
    blocks = chunks.groupBy("lot").agg(
        sort_array(collect_list(struct("start", "cards"))).alias("decks")
    )
    positions_expr = "flatten(transform(decks, deck -> transform(deck.cards, card -> deck.start + card))) AS places"
    # The unpartitioned window only processes one row per block, each representing thousands of input rows.
    totals = bucket_sizes.groupBy("lot").agg(F.sum("size").alias("size"))
    offsets = totals.select(
        "lot",
        (F.sum("size").over(Window.orderBy("lot")) - col("size")).alias("lot_start"),
    )
    return blocks.selectExpr("lot", positions_expr).join(offsets, "lot")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot, and read it back."""
    spark = sharded.sparkSession
    with eager_shuffle_cleanup(spark):
        sorted_df = sharded.sortWithinPartitions("shard", "slot")
        sorted_df.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(sharded.schema).parquet(path).select(*sharded.columns)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards on disk and return a manifest with one row per slot."""
    sharded = shuffle_into_shards(load(spark, sf_dir, "documents"), SHARDS)
    written = write_shards(sharded, new_run_folder(spark, "shards"))
    return written.withColumn(
        "content", expr("binary(ifnull(row.text, ''))")
    ).selectExpr(
        "row.doc_id",
        "length(content) + 8L AS size",
        "crc32(content) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
