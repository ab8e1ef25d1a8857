"""Column profiling and outlier analysis."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_counts, total
from tabaudit.functions.columns import alias_columns, quoted
from tabaudit.functions.numbers import assign_band, ratio_bucket, to_number
from tabaudit.functions.text import clean_text
from tabaudit.operators.joins import join_on, merge_aggregates
from tabaudit.operators.ranking import concat_group_values, top_rows, upper_median

# Outliers are flagged as concentrated when one value accounts for more than this percentage of them.
CONCENTRATION_PERCENT = 80


def _count_column_values(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Count rows per group, column and trimmed value, treating blanks as null."""
    return (
        df.select(
            *by,
            posexplode(array(*map(quoted, columns))).alias(name_column, value_column),
        )
        .groupBy(*by, name_column, clean_text(value_column).alias(value_column))
        .agg(count_rows().alias("row_count"))
        .withColumn(name_column, get(lit(list(columns)), name_column))
    )


def profile_columns(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    sensitive_columns: Collection[str] = (),
) -> DataFrame:
    """Run :func:`profile_values` on each string column in each group, keyed by ``column_name``."""
    value_counts = _count_column_values(df, by, columns, "column_name", "value")
    return profile_values(
        value_counts, [*by, "column_name"], col("column_name").isin(*sensitive_columns)
    )


def profile_values(
    value_counts: DataFrame, group_keys: Sequence[str], is_sensitive: Column
) -> DataFrame:
    """Compute fill rate, distinct count, numeric statistics and top text values from a ``row_count`` per ``value``.

    Sensitive groups report counts only, since even a minimum would expose personal data.
    """
    is_non_sensitive = ~is_sensitive
    is_filled = isnotnull("value")
    row_count = col("row_count")
    parsed_values = value_counts.withColumn(
        "number", when(is_non_sensitive, to_number("value"))
    )
    # Reference the count to prevent predicate pushdown below the aggregation that both branches share.
    text_rows = when(
        is_non_sensitive & is_filled & isnull("number"), row_count
    ).otherwise(-row_count)
    numeric_rows = sum_counts(row_count, isnotnull("number"))
    stats = parsed_values.groupBy(*group_keys).agg(
        *alias_columns(
            filled=sum_counts(row_count, is_filled),
            fill_rate=sum_counts(row_count, is_filled) / sum_counts(row_count),
            distinct_values=count("value"),
            numeric_count=when(is_non_sensitive, numeric_rows),
            min_value=F.min("number"),
            max_value=F.max("number"),
            mean_value=try_divide(F.sum(col("number") * row_count), numeric_rows),
        )
    )
    top_texts = concat_group_values(
        parsed_values.where(text_rows > 0),
        group_keys,
        concat_ws("×", "value", "row_count"),
        "top_texts",
        order=[desc("row_count"), "value"],
        separator=", ",
    )
    return join_on(stats, top_texts, group_keys, "left")


def profile_patterns(value_counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the length range and most frequent patterns from a ``row_count`` per ``value``, without exposing values.

    A pattern uses 9 for a run of digits and A for a run of any other characters except ASCII punctuation and spaces.
    """
    pattern = regexp_replace(
        regexp_replace("value", r"[^ -@\[-`{-~]+", "A"), "[0-9]+", "9"
    )
    length_aggs = alias_columns(
        min_length=F.min(length("value")), max_length=F.max(length("value"))
    )
    non_null_counts = value_counts.where("value IS NOT NULL")
    pattern_stats = non_null_counts.groupBy(*group_keys, pattern.alias("shape")).agg(
        sum_counts("row_count").alias("row_count"), *length_aggs
    )
    entry = concat_ws("×", "shape", "row_count")
    order = [desc("row_count"), "shape"]
    length_ranges = pattern_stats.groupBy(*group_keys).agg(
        *alias_columns(min_length=F.min("min_length"), max_length=F.max("max_length"))
    )
    return join_on(
        length_ranges,
        concat_group_values(
            pattern_stats, group_keys, entry, "top_shapes", order, separator=", "
        ),
        group_keys,
    )


def measure_quality_aggs(measures: Sequence[str]) -> list[Column]:
    """Build aggregates that count ``non_numeric_cells`` and ``negative_cells`` across parsed measures."""
    return alias_columns(
        non_numeric_cells=sum(count_if(isnull(measure)) for measure in measures),
        negative_cells=sum(count_if(col(measure) < 0) for measure in measures),
    )


def amount_profile_aggs(amount: str, bands: Mapping[str, float]) -> list[Column]:
    """Build the ``<amount>_count``, ``_sum``, ``_min`` and ``_max`` aggregates, plus a ``_<band>`` count per band."""
    band = assign_band(amount, bands)
    metrics = {
        "count": count(amount),
        "sum": total(amount),
        "min": F.min(amount),
        "max": F.max(amount),
    }
    metrics |= {name: count_if(band == name) for name in bands}
    return [metric.alias(f"{amount}_{name}") for name, metric in metrics.items()]


def top_context_values(
    outliers: DataFrame, by: Sequence[str], columns: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the ``k`` most frequent values of each context column, including null, and flag whether one dominates."""
    group_keys = [*by, "context_column"]
    value_counts = _count_column_values(
        outliers, by, columns, "context_column", "context_value"
    )
    summary = value_counts.groupBy(*group_keys).agg(
        *alias_columns(
            distinct_values=count_rows(),
            outliers=F.sum("row_count"),
            concentrated=F.max("row_count") * 100
            > F.sum("row_count") * CONCENTRATION_PERCENT,
        )
    )
    top_values = top_rows(
        value_counts, [desc("row_count"), "context_value"], k, group_keys, "value_rank"
    )
    return join_on(top_values, summary, group_keys).select(
        *group_keys,
        "value_rank",
        "context_value",
        "row_count",
        "distinct_values",
        "outliers",
        "concentrated",
    )


def outlier_context(
    outliers: DataFrame, by: Sequence[str], columns: Sequence[str], k: int = 5
) -> DataFrame:
    """Return :func:`top_context_values` for the columns that have at least one non-null value."""
    context = top_context_values(outliers, by, columns, k)
    return context.where("context_value IS NOT NULL OR distinct_values > 1").drop(
        "outliers"
    )


def profile_outlier_ratios(
    df: DataFrame, by: Sequence[str], ratio: str, position: str
) -> DataFrame:
    """Compute a ratio's exact range and median per group, along with its bucket count and most frequent bucket."""
    ratios = df.where(isnotnull(ratio))
    buckets = ratios.groupBy(*by, ratio_bucket(ratio).alias("bucket")).agg(
        *alias_columns(size=count_rows(), low=F.min(ratio), high=F.max(ratio))
    )
    distribution = buckets.groupBy(*by).agg(
        *alias_columns(
            ratios=sum_counts("size"),
            min_ratio=F.min("low"),
            max_ratio=F.max("high"),
            buckets=count_rows(),
            top_bucket=min_by("bucket", struct(-col("size"), "bucket")),
            top_bucket_rows=F.max("size"),
        )
    )
    return merge_aggregates(
        [distribution, upper_median(ratios, ratio, position, by, "median_ratio")], by
    ).select(
        *by,
        "ratios",
        "min_ratio",
        "median_ratio",
        "max_ratio",
        "buckets",
        "top_bucket",
        "top_bucket_rows",
    )


def match_exchange_rates(
    df: DataFrame,
    by: Sequence[str],
    ratio: str,
    rates: Mapping[str, float],
    tolerance: float,
) -> DataFrame:
    """Count the ratios per group that are strictly within the relative ``tolerance`` of each currency's rate.

    A row may match multiple currencies.
    """
    match_counts = [
        struct(
            *alias_columns(
                currency=lit(currency),
                rate=lit(float(rate)),
                hits=count_if(F.abs(col(ratio) - rate) / rate < tolerance),
            )
        )
        for currency, rate in rates.items()
    ]
    return (
        df.groupBy(*by)
        .agg(*alias_columns(_ratios=count(ratio), _counters=array(*match_counts)))
        .select(*by, "_ratios", inline("_counters"))
        .where("hits > 0")
        .selectExpr(*by, "currency", "rate", "hits", "hits / _ratios AS hit_share")
    )
