"""Find connected components of similar items from candidate buckets, without enumerating all pairs in a bucket.

Each bucket first compares a pivot with its other members, which connects a cluster of near-duplicates in linear time.
Connected members need no further comparison. Members outside the bucket's largest component are then compared with
the rest of the bucket in bounded-size tiles, which emit only edges that merge two components. The result is
identical to an all-pairs comparison.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tabaudit.functions.aggregates import count_rows, sum_counts
from tabaudit.functions.columns import alias_columns
from tabaudit.operators.components import connected_components
from tabaudit.operators.joins import salted_join
from tabaudit.sources.storage import TemporaryFolder
from tabaudit.workspace import scratch_folder, materialize_parquet, task_count

TILE_MEMBERS = 128
EDGES_SCHEMA = "node long, component long"


class Similarity(NamedTuple):
    """Match predicates: ``linked`` tests one pair; ``may_link`` is a fast prefilter over two arrays of values.

    ``may_link`` returns a boolean matrix that must include every match. The optional ``linked_pairs`` is a
    vectorised ``linked`` over pairs of indices into an array of values.
    """

    linked: Callable[[dict, dict], bool]
    may_link: Callable[[pa.StructArray, pa.StructArray], np.ndarray]
    linked_pairs: (
        Callable[[pa.StructArray, np.ndarray, np.ndarray], np.ndarray] | None
    ) = None


def link_buckets(
    members: DataFrame,
    values: DataFrame,
    similarity: Similarity,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return ``(node, component)`` for every non-root node, where ``component`` is the minimum connected node id.

    ``members`` has ``bucket``, ``node`` and an ``oddness`` score from 0 to 1; the lowest is preferred as pivot.
    ``values`` has each node's struct ``value``. Both inputs are read several times. Linked nodes must share a bucket.
    ``known`` holds existing ``(node, component)`` edges; tiles skip the pairs that these already connect.
    """
    with scratch_folder(members.sparkSession) as scratch:
        members = materialize_parquet(_pair_with_pivots(members), scratch)
        pivot_pairs = members.selectExpr("node", "pivot AS component").distinct()
        edges = materialize_parquet(
            _verify_pairs(pivot_pairs, values, similarity, scratch), scratch
        )
        if known is not None:
            edges = edges.unionByName(known)
        components = materialize_parquet(
            connected_components(edges, "node", "component")
        )
        pools = materialize_parquet(
            _merge_into_pools(_unresolved_buckets(members, components, scratch)),
            scratch,
        )
        edges = materialize_parquet(
            _compare_tiles(
                materialize_parquet(salted_join(pools, values, ["node"]), scratch),
                similarity,
            ),
            scratch,
        )
        if edges.isEmpty():
            return components
        return materialize_parquet(
            connected_components(edges.unionByName(components), "node", "component")
        )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair non-pivot members with their ``pivot``. Deduplicate buckets by node set, as similar items share many."""
    node_hash = xxhash64("node")
    pivot_rank = shiftleft(floor(col("oddness") * 1023), 53) + shiftrightunsigned(
        node_hash, 11
    )
    buckets = members.groupBy("bucket").agg(
        *alias_columns(
            size=count_rows(),
            crowd=bit_xor(node_hash),
            pivot=min_by("node", pivot_rank),
        )
    )
    first_bucket_aggs = alias_columns(
        bucket=F.min("bucket"), pivot=min_by("pivot", "bucket")
    )
    distinct_buckets = (
        buckets.where("size > 1")
        .groupBy("crowd", "size")
        .agg(*first_bucket_aggs)
        .select("bucket", "pivot")
    )
    return (
        salted_join(members, distinct_buckets, ["bucket"])
        .where("node != pivot")
        .select("bucket", "node", "pivot")
    )


def _verify_pairs(
    pairs: DataFrame,
    values: DataFrame,
    similarity: Similarity,
    scratch: TemporaryFolder,
) -> DataFrame:
    def compare_rows(
        left: pa.StructArray, right: pa.StructArray
    ) -> list[bool] | np.ndarray:
        if similarity.linked_pairs:
            combined = pa.concat_arrays([left, right.cast(left.type)])
            return similarity.linked_pairs(
                combined, *np.split(np.arange(len(combined)), 2)
            )
        return [similarity.linked(a.as_py(), b.as_py()) for a, b in zip(left, right)]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_linked = compare_rows(batch["value"], batch["other"])
            yield batch.select(["node", "component"]).filter(
                pa.array(is_linked, pa.bool_())
            )

    with_left_values = materialize_parquet(
        salted_join(materialize_parquet(pairs, scratch), values, ["node"]), scratch
    )
    right_values = values.selectExpr("node AS component", "value AS other")
    return salted_join(with_left_values, right_values, ["component"]).mapInArrow(
        verify, EDGES_SCHEMA
    )


def _unresolved_buckets(
    members: DataFrame, components: DataFrame, scratch: TemporaryFolder
) -> DataFrame:
    """Return the members of buckets that still span multiple components, with the largest component as ``host``."""
    labelled = salted_join(members.drop("pivot"), components, ["node"], "left")
    labelled = materialize_parquet(
        labelled.withColumn("component", coalesce("component", "node")), scratch
    )
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .agg(count_rows().alias("share"))
        .groupBy("bucket")
        .agg(
            *alias_columns(
                size=F.sum("share"), largest=F.max(struct("share", "component"))
            )
        )
        .selectExpr(
            "bucket",
            "size",
            "size - largest.share AS outsiders",
            "largest.component AS host",
        )
    )
    return materialize_parquet(
        salted_join(labelled, bucket_stats.where("outsiders > 0"), ["bucket"]), scratch
    )


def _merge_into_pools(members: DataFrame) -> DataFrame:
    """Merge buckets with the same ``host`` into one ``pool`` if that saves comparisons, as with heavy overlap."""
    is_outside = col("component") != col("host")
    mergeable_hosts = (
        members.groupBy("host", "node", "component")
        .agg(F.sum("size").alias("met"))
        .groupBy("host")
        .agg(
            *alias_columns(
                pool_size=count_rows(),
                pool_outsiders=count_if(is_outside),
                met=sum_counts("met", is_outside),
            )
        )
        .where(
            f"double(pool_size) * pool_outsiders <= greatest(met, {TILE_MEMBERS**2})"
        )
    )
    pooled = salted_join(members, mergeable_hosts, ["host"], "left").selectExpr(
        "if(pool_size IS NULL, bucket, xxhash64(host)) AS pool",
        "ifnull(pool_size, size) AS size",
        "ifnull(pool_outsiders, outsiders) AS outsiders",
        "component != host AS outside",
        "node",
        "component",
    )
    return pooled.distinct()


def _compare_tiles(pools: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each pool in tiles: a ``row`` block of non-host members against a ``column`` block of all members.

    Two non-host members in different rows are compared only once, in the later row.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["probing"].to_numpy()
        values = tile["value"].combine_chunks()
        components = tile["component"].to_numpy().copy()
        rows = np.flatnonzero(is_probe)
        columns = np.flatnonzero(~is_probe)
        disconnected = components[rows, None] != components[columns]
        left, right = np.nonzero(
            disconnected & similarity.may_link(values.take(rows), values.take(columns))
        )
        left = rows[left]
        right = columns[right]
        edges = []
        if similarity.linked_pairs:
            is_linked = similarity.linked_pairs(values, left, right)
            left, right = left[is_linked], right[is_linked]
        for i, j in zip(left, right):
            if components[i] == components[j]:
                continue
            if similarity.linked_pairs or similarity.linked(
                values[i].as_py(), values[j].as_py()
            ):
                edges.append((components[i], components[j]))
                components[components == components[i]] = components[j]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "component"]
        )

    def assign_block(count_col: str) -> str:
        return f"pmod(xxhash64(node), ceil({count_col} / {TILE_MEMBERS}))"

    def explode_blocks(count_col: str, start: str = "0") -> str:
        return f"explode(sequence({start}, ceil({count_col} / {TILE_MEMBERS}) - 1))"

    first_row = f"if(outside, {assign_block('outsiders')}, 0)"
    probes = pools.where("outside").selectExpr(
        "*",
        f"{assign_block('outsiders')} AS row",
        f"{explode_blocks('size')} AS column",
    )
    members = pools.selectExpr(
        "*",
        f"{explode_blocks('outsiders', first_row)} AS row",
        f"{assign_block('size')} AS column",
    )
    tiles = probes.withColumn("probing", lit(True)).union(
        members.withColumn("probing", lit(False))
    )
    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE from coalescing them.
    tiles = tiles.repartition(task_count(pools.sparkSession), "pool", "row", "column")
    return tiles.groupBy("pool", "row", "column").applyInArrow(
        compare_tile, EDGES_SCHEMA
    )
