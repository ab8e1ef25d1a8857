"""Approximate distinct counts using mergeable sketches: scan once, and shuffle sketches instead of raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tabaudit.functions.aggregates import count_rows, sum_count_columns
from tabaudit.functions.columns import alias_columns
from tabaudit.operators.joins import union_sources
from tabaudit.operators.overlap import pair_columns, join_source_metrics
from tabaudit.workspace import materialize

# Log2 of the sketch sizes, giving standard errors of about 0.6% (HLL) and 0.3% (Theta).
HLL_SIZE = 15
THETA_SIZE = 17


def _hash_columns(columns: Sequence[str]) -> Column:
    """Hash the columns. A single null column stays null; multi-column hashes encode the position of nulls."""
    if len(columns) == 1:
        return when(isnotnull(columns[0]), xxhash64(*columns))
    return xxhash64(*columns, *[isnull(column) for column in columns])


def approx_cardinalities(
    df: DataFrame, counts: Mapping[str, Sequence[str]], by: Sequence[str]
) -> DataFrame:
    """Return exact row counts and approximate distinct counts for each set of columns, per group and overall."""
    grouped = df.groupBy(*by).agg(
        count_rows().alias("row_count"),
        *[
            hll_sketch_agg(_hash_columns(columns), HLL_SIZE).alias(name)
            for name, columns in counts.items()
        ],
    )
    overall = grouped.agg(
        *sum_count_columns(["row_count"]),
        *[hll_union_agg(name).alias(name) for name in counts],
    )
    sketches = union_sources(
        [
            grouped.withColumn("is_total", lit(False)),
            overall.withColumn("is_total", lit(True)),
        ]
    )
    return sketches.select(
        "is_total",
        *by,
        "row_count",
        *[hll_sketch_estimate(name).alias(name) for name in counts],
    )


def approx_overlap(df: DataFrame, source: str, id_column: str) -> DataFrame:
    """Estimate ``ids_a``, ``ids_b``, ``union_ids`` and ``shared`` per pair of sources with IDs. Assumes few sources."""
    sketches = materialize(
        df.groupBy(source)
        .agg(theta_sketch_agg(id_column, THETA_SIZE).alias("sketch"))
        .withColumn("ids", theta_sketch_estimate("sketch"))
        .where("ids > 0")
    )
    source_a, source_b = pair_columns(source)
    # The unpartitioned window is safe here: it processes only one name per source.
    following_sources = collect_list(source).over(
        Window.orderBy(source).rowsBetween(1, Window.unboundedFollowing)
    )
    pairs = sketches.select(
        col(source).alias(source_a), following_sources.alias("later")
    ).select(source_a, explode("later").alias(source_b))
    return join_source_metrics(pairs, sketches, source).select(
        source_a,
        source_b,
        "ids_a",
        "ids_b",
        *alias_columns(
            union_ids=theta_sketch_estimate(
                theta_union("sketch_a", "sketch_b", THETA_SIZE)
            ),
            shared=theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")),
        ),
    )
