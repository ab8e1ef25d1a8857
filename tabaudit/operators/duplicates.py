"""Duplicate row and group analysis. Heavily duplicated rows are counted map-side, so they do not cause skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    get,
    isnotnull,
    percentile,
    size,
    sort_array,
    try_divide,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_counts, total, varies
from tabaudit.functions.columns import all_of, first_match, alias_columns
from tabaudit.operators.aggregation import cardinalities
from tabaudit.operators.grouping import Rollup, repartition_and_aggregate
from tabaudit.operators.joins import join_lookup, merge_aggregates
from tabaudit.operators.ranking import top_rows

# A month is finer-grained than the rest when its rows per key exceed the median by this factor.
ANOMALY_FACTOR = 1.8
# Thresholds on the percentage of rows that are distinct once the other dimensions are added to the key.
OTHER_DIMENSIONS_PERCENT = 95
TRANSACTION_PERCENT = 50


def count_copies(
    df: DataFrame, columns: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Group by ``columns`` and return the number of ``copies`` along with any ``extra_aggs``.

    An existing ``copies`` column is summed, so the result can be re-aggregated on fewer columns.
    """
    return df.groupBy(*columns).agg(_copy_count_expr(df), *extra_aggs)


def _copy_count_expr(df: DataFrame) -> Column:
    return (F.sum("copies") if "copies" in df.columns else count_rows()).alias("copies")


def deduplicate_exact(
    df: DataFrame, ignore: Sequence[str], then: Rollup | None = None
) -> DataFrame:
    """Deduplicate rows and count their ``copies``. Ignore the provenance columns to find duplicates across files.

    If ``then`` is given, apply that rollup to the deduplicated rows without shuffling a large table again.
    """
    return repartition_and_aggregate(
        df,
        [column for column in df.columns if column not in ignore],
        _copy_count_expr(df),
        then=then,
    )


def summarize_duplicates(
    copy_counts: DataFrame,
    amount_col: str,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Summarize :func:`count_copies` output: total rows, duplicate groups, excess rows and amount, ``extra_aggs``."""
    excess = col("copies") - 1
    return copy_counts.groupBy(*by).agg(
        *alias_columns(
            row_count=sum_counts("copies"),
            groups=count_if(excess > 0),
            excess_rows=sum_counts(excess),
        ),
        total(excess * col(amount_col)).alias(f"excess_{amount_col}"),
        *extra_aggs,
    )


def group_size_stats(copy_counts: DataFrame) -> DataFrame:
    """Compute the group count and the mean, 99th percentile and maximum size from :func:`count_copies` output.

    The exact percentile buffers one entry per distinct size, which is at most sqrt(2n) entries for n rows.
    """
    size_histogram = copy_counts.groupBy("copies").count()
    return size_histogram.agg(
        *alias_columns(
            groups=sum_counts("count"),
            mean_rows=try_divide(F.sum(expr("copies * count")), F.sum("count")),
            p99_rows=percentile("copies", 0.99, col("count")),
            max_rows=F.max("copies"),
        )
    )


def detect_grain_anomalies(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    period_col: str,
    distinct_cols: Mapping[str, str],
    factor: float = ANOMALY_FACTOR,
) -> DataFrame:
    """Compare each month's rows per key with the upper median across months, and give high outliers a ``verdict``.

    The verdict indicates whether the other ``dimensions`` split the keys or the rows are individual transactions.
    """
    copy_counts = count_copies(
        df.where(col(period_col).isNotNull()), [period_col, *keys, *dimensions]
    )
    monthly_counts = (
        copy_counts.groupBy(period_col, *keys)
        .agg(*alias_columns(copies=F.sum("copies"), splits=count_rows()))
        .groupBy(period_col)
        .agg(
            *alias_columns(
                row_count=sum_counts("copies"),
                key_count=count_rows(),
                dimension_count=sum_counts("splits"),
            )
        )
    )
    distinct_counts = cardinalities(
        df.where(col(period_col).isNotNull()), distinct_cols, [period_col]
    )
    # The unpartitioned window is safe because there is only one row per month.
    ratios = sort_array(collect_list("rows_per_key").over(Window.partitionBy()))
    scaled_dimension_count = col("dimension_count") * 100
    row_count = col("row_count")
    verdict_rules = {
        "other_dimensions": scaled_dimension_count
        >= row_count * OTHER_DIMENSIONS_PERCENT,
        "transaction_level": scaled_dimension_count <= row_count * TRANSACTION_PERCENT,
    }
    return (
        merge_aggregates([monthly_counts, distinct_counts], [period_col])
        .fillna(0, list(distinct_cols))
        .withColumn("rows_per_key", try_divide("row_count", "key_count"))
        .withColumn("median_ratio", get(ratios, (size(ratios) / 2).cast("int")))
        .withColumn("is_anomaly", col("rows_per_key") > factor * col("median_ratio"))
        .withColumn(
            "verdict", when(col("is_anomaly"), first_match(verdict_rules, "mixed"))
        )
    )


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    variation_checks: Mapping[str, Sequence[str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each group with non-null ``keys``, return ``row_count`` and a flag per check for whether its columns vary."""
    flags = [varies(*columns).alias(name) for name, columns in variation_checks.items()]
    # Use a conditional count, because a filter would evaluate derived keys a second time.
    non_null_count = count_if(all_of(isnotnull(key) for key in keys))
    return (
        df.groupBy(*keys, *by)
        .agg(non_null_count.alias("row_count"), *flags)
        .where("row_count > 0")
    )


def key_ambiguity(
    df: DataFrame,
    keys: Sequence[str],
    event_cols: Sequence[str],
    by: Sequence[str],
    count_col: str,
    ambiguous_col: str,
) -> DataFrame:
    """Count all match keys, and those that span multiple events and would therefore be false positives."""
    groups = describe_groups(df, keys, {"varies": event_cols}, by)
    return groups.groupBy(*by).agg(
        count_rows().alias(count_col), count_if("varies").alias(ambiguous_col)
    )


def classify_groups(
    df: DataFrame, key: str, event_col: str, day_col: str, by: Sequence[str]
) -> DataFrame:
    """Count multi-row groups by class: duplicate (same event), connection (same day), or independent."""
    groups = describe_groups(
        df, [key], {"days": [day_col], "events": [event_col]}, by
    ).where("row_count > 1")
    group_class = first_match(
        {"independent": col("days"), "connection": col("events")}, "duplicate"
    )
    return (
        groups.groupBy(*by, group_class.alias("group_class"))
        .agg(
            *alias_columns(group_count=count_rows(), row_count=sum_counts("row_count"))
        )
        .withColumn(
            "group_share",
            col("group_count") / F.sum("group_count").over(Window.partitionBy(*by)),
        )
    )


def group_provenance(
    df: DataFrame, key: str, source_col: str, day_col: str, by: Sequence[str]
) -> DataFrame:
    """Count groups and their rows by whether they span multiple files and multiple days."""
    checks = {"cross_file": [source_col], "multi_day": [day_col]}
    groups = describe_groups(df, [key], checks, by)
    return groups.groupBy(*by, *checks).agg(
        *alias_columns(group_count=count_rows(), row_count=sum_counts("row_count"))
    )


def sample_groups(
    df: DataFrame, key: str, day_col: str, position_col: str, by: Sequence[str], n: int
) -> DataFrame:
    """Return all rows of the first ``n`` single-day and first ``n`` multi-day groups, ranked by first appearance."""
    groups = (
        df.where(col(key).isNotNull())
        .groupBy(key, *by)
        .agg(
            *alias_columns(
                sample_class=first_match({"multi_day": varies(day_col)}, "single_day"),
                _first=F.min(position_col),
            )
        )
    )
    sampled_groups = top_rows(
        groups, ["_first"], n, [*by, "sample_class"], "group_rank"
    )
    return join_lookup(df, sampled_groups.drop("_first"), [*by, key], "inner")
