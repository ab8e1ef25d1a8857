"""ID overlap and attribute matching across sources. Assumes a small number of sources, such as folders or systems."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    explode,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_counts
from tabaudit.functions.columns import all_of
from tabaudit.operators.joins import join_lookup


def pair_columns(source: str) -> list[str]:
    """Return the column names for the two sides of a source pair."""
    return [f"{source}_a", f"{source}_b"]


def join_source_metrics(
    pairs: DataFrame, source_metrics: DataFrame, source: str
) -> DataFrame:
    """Join per-source metrics to both sides of each pair, as ``<metric>_a`` and ``<metric>_b``."""
    for side in "ab":
        renamed = source_metrics.toDF(
            *[f"{column}_{side}" for column in source_metrics.columns]
        )
        pairs = pairs.join(renamed, f"{source}_{side}")
    return pairs


def pairwise_overlap(
    df: DataFrame, source: str, id_column: str, match_keys: Mapping[str, Column]
) -> DataFrame:
    """Count the shared ``ids`` per source pair for each combination of match flags.

    Each match key is an array of strings, or null if unavailable. Its flag is set for an ID when both sources
    have a row with the same array. To avoid a self-join, each ID is reduced to its sets of matching sources,
    IDs with identical sets are counted together, and only those few patterns are exploded into pairs.
    """
    shared_ids = (
        df.select(id_column, source)
        .distinct()
        .groupBy(id_column)
        .count()
        .where("count > 1")
    )
    key_values = join_lookup(
        df, shared_ids.select(id_column).dropna(), [id_column], "left_semi"
    ).select(
        id_column,
        source,
        posexplode(array(array(lit("")), *match_keys.values())).alias("kind", "value"),
    )
    patterns = (
        key_values.where("value IS NOT NULL")
        .groupBy(id_column, "kind", "value")
        .agg(sort_array(collect_set(source)).alias("sources"))
        .where("size(sources) > 1")
        .groupBy(id_column)
        .agg(sort_array(collect_set(struct("kind", "sources"))).alias("pattern"))
        .groupBy("pattern")
        .agg(count_rows().alias("ids"))
    )
    side_a, side_b = pair_columns(source)
    match_flags = [
        bool_or(col("kind") == key_index).alias(name)
        for key_index, name in enumerate(match_keys, 1)
    ]
    return (
        patterns.select(
            "ids", sha2(to_json("pattern"), 256).alias("digest"), inline("pattern")
        )
        .select("*", posexplode("sources").alias("index", side_a))
        .withColumn(
            side_b, explode(F.slice("sources", col("index") + 2, size("sources")))
        )
        .groupBy(side_a, side_b, "digest")
        .agg(F.max("ids").alias("ids"), *match_flags)
        .drop("digest")
    )


def classify_overlap(
    df: DataFrame,
    source: str,
    id_column: str,
    event: str,
    day: str,
    route: Sequence[str] = (),
) -> DataFrame:
    """Count shared IDs per source pair by match type: ``same_departure``, ``same_day`` only, or ``different_days``.

    If ``route`` columns are given, also count IDs that match on day and route (``same_route``), and the subset
    of those that do not match on departure (``route_only``).
    """
    match_keys = {"on_day": array(day), "on_event": array(day, event)}
    day_matches = col("on_day")
    event_matches = col("on_event")
    route_matches = col("on_route")
    match_types = {
        "same_departure": event_matches,
        "same_day": day_matches & ~event_matches,
        "different_days": ~day_matches,
    }
    if route:
        match_keys["on_route"] = when(
            all_of(col(stop).isNotNull() for stop in route), array(day, *route)
        )
        match_types |= {
            "same_route": route_matches,
            "route_only": route_matches & ~event_matches,
        }
    return (
        pairwise_overlap(df, source, id_column, match_keys)
        .groupBy(*pair_columns(source))
        .agg(
            sum_counts("ids").alias("shared"),
            *[
                sum_counts("ids", condition).alias(name)
                for name, condition in match_types.items()
            ],
        )
    )
