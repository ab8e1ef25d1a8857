"""Connected components for grouping transitively linked records.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) and converges in a logarithmic number of iterations in practice. Each iteration
prunes its leaves, so a large component is not reprocessed in all the iterations that a long chain needs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, greatest, least

from tabaudit.operators.joins import join_lookup
from tabaudit.workspace import materialize, materialize_with_metric

CHUNK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return ``(node, component)`` rows. Each component's id is its minimum node, which has no row of its own."""
    links = edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    pruned_leaves = []
    while True:
        links = materialize(
            _collapse_chunks(links.where("node != parent"), chunk_edges)
        )
        nodes, inner_count = materialize_with_metric(
            _aggregate_parents(links), count_if("inner")
        )
        leaves = nodes.where(~col("inner")).select("node", "parent")
        if not inner_count:
            return reduce(
                _attach_leaves, reversed(pruned_leaves), leaves
            ).withColumnRenamed("parent", "component")
        pruned_leaves.append(leaves)
        links = _large_star(materialize(_small_star(links, nodes.where(col("inner")))))


def _aggregate_parents(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum ``parent``. ``inner`` flags non-leaves: a child or multiple parents."""
    endpoints = links.select(explode(array("node", "parent")).alias("member"), "parent")
    members = endpoints.groupBy("member").agg(
        F.min("parent").alias("least"), F.min("parent") != F.max("parent")
    )
    return members.where("member != least").toDF("node", "parent", "inner")


def _attach_leaves(stars: DataFrame, leaves: DataFrame) -> DataFrame:
    """Reattach pruned leaves to the converged stars, pointing each leaf at its parent's root."""
    stars = materialize(stars)
    joined = join_lookup(leaves, stars.toDF("parent", "centre"), ["parent"])
    return stars.union(joined.selectExpr("node", "ifnull(centre, parent) AS parent"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every node at the minimum parent of its parent."""
    min_parents = links.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    return (
        join_lookup(links, min_parents, ["parent"])
        .selectExpr("node", "ifnull(least, parent) AS parent")
        .distinct()
    )


def _small_star(links: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Keep only the minimum parent of each inner node, and point its other parents at that minimum."""
    joined = join_lookup(
        links, inner_nodes.selectExpr("node", "parent AS least"), ["node"], "inner"
    )
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _collapse_chunks(links: DataFrame, chunk_edges: int) -> DataFrame:
    """Collapse each bounded chunk of edges into stars with the same connectivity, which saves most iterations."""

    def build_stars(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array([*table["node"].chunks, *table["parent"].chunks])
        ).sort()
        src_indices, dst_indices = (
            pc.index_in(column, nodes).to_numpy() for column in table.columns
        )
        roots = np.arange(len(nodes))
        while (roots[src_indices] != roots[dst_indices]).any():
            endpoint_roots = roots[src_indices], roots[dst_indices]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table(
            [nodes.take(children), nodes.take(roots[children])], schema=table.schema
        ).to_batches()

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), chunk_edges):
                chunk.append(batch.slice(start, chunk_edges))
                edge_count += len(chunk[-1])
                if edge_count >= chunk_edges:
                    yield from build_stars(chunk)
                    chunk, edge_count = [], 0
        if chunk:
            yield from build_stars(chunk)

    # Range partitioning co-locates nearby ids, which tend to be linked, while still splitting high-degree nodes.
    return links.repartitionByRange("parent", "node").mapInArrow(
        collapse_partition, links.schema
    )
