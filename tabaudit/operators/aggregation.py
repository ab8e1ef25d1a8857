"""Aggregations for totals, counts and the output size of groupings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_count_columns, total, totals
from tabaudit.functions.columns import first_match, alias_columns
from tabaudit.functions.numbers import assign_band
from tabaudit.operators.joins import union_sources, with_group_total


def pre_aggregate(
    df: DataFrame, columns: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Count rows per combination of ``columns``, as a cheap reduction before more expensive steps.

    The filter is always true. It stops the optimizer from collapsing this step into a later ``max``, which would
    then sort every row, and from pruning the count in one of several branches, which would cause a second scan.
    """
    return (
        df.groupBy(*columns)
        .agg(count_rows().alias(count_col))
        .where(col(count_col) > 0)
    )


def with_grand_total(
    groups: DataFrame, count_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Append a grand total row, flagged ``is_total``, to the aggregated rows."""
    grand_total = groups.agg(
        *sum_count_columns(count_cols), *totals(measures)
    ).withColumn("is_total", lit(True))
    return union_sources(
        [groups.select(lit(False).alias("is_total"), "*"), grand_total]
    )


def control_totals(
    df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute row counts and sums, per group and overall, that downstream steps must reconcile to."""
    groups = df.groupBy(*by).agg(count_rows().alias("row_count"), *totals(measures))
    return with_grand_total(groups, ["row_count"], measures)


def cardinalities(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact distinct counts of non-null values, given ``columns`` as ``{output name: string column}``.

    Exploding the values into one narrow aggregation avoids a wide copy of each row per column.
    """
    values = df.select(
        *by, posexplode(array(*columns.values())).alias("_column", "_value")
    )
    counts = [
        count_if(col("_column") == index).alias(name)
        for index, name in enumerate(columns)
    ]
    return values.where("_value IS NOT NULL").distinct().groupBy(*by).agg(*counts)


def with_share(
    df: DataFrame, count_col: str, share_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of the ``count_col`` total for its group, or for the table if ``by`` is empty."""
    return with_group_total(df, count_col, by, share_col).withColumn(
        share_col, try_divide(count_col, share_col)
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``row_share`` for each combination of values within its group."""
    counts = df.groupBy(*by, *columns).agg(count_rows().alias("row_count"))
    return with_share(counts, "row_count", "row_share", by)


def rollup_with_split(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    split_col: str,
    splits: Mapping[str, str],
) -> DataFrame:
    """Sum measures per key, adding ``<measure>_<suffix>`` subtotals where ``split_col`` equals ``splits[suffix]``."""
    subtotals = [
        total(when(col(split_col) == value, col(measure))).alias(f"{measure}_{suffix}")
        for measure in measures
        for suffix, value in splits.items()
    ]
    return df.groupBy(*keys).agg(*totals(measures), *subtotals)


def compare_groupings(
    df: DataFrame, plans: Mapping[str, Sequence[str]], max_rows: int
) -> DataFrame:
    """Report each grouping plan's output rows, overflow beyond ``max_rows``, and savings over the first plan.

    Each row is exploded once per plan, so deduplicate the input on the keys first.
    """
    columns = list(dict.fromkeys(column for keys in plans.values() for column in keys))
    plan = col("plan_name")
    key_count = col("key_count")

    def null_if_unused(column: str) -> Column:
        return when(
            plan.isin(*[name for name, keys in plans.items() if column in keys]),
            col(column),
        )

    combinations = (
        df.withColumn("plan_name", explode(lit(list(plans))))
        .select(plan, *[null_if_unused(column).alias(column) for column in columns])
        .distinct()
    )
    counts = combinations.agg(*[count_if(plan == name).alias(name) for name in plans])
    rows_saved = col("baseline") - key_count
    return (
        counts.withColumn("baseline", col(next(iter(plans))))
        .unpivot("baseline", list(plans), "plan_name", "key_count")
        .select(
            plan,
            key_count,
            *alias_columns(
                overflow=greatest(key_count - max_rows, lit(0)),
                saved=rows_saved,
                saved_share=try_divide(rows_saved, "baseline"),
            ),
        )
    )


def activity_buckets(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    amount_col: str,
    upper_bounds: Mapping[str, float],
) -> DataFrame:
    """Bucket keys by active month count, returning each bucket's ``min_months``, ``key_count`` and total amount."""
    monthly_totals = df.groupBy(*keys, period_col).agg(*totals([amount_col]))
    return (
        monthly_totals.groupBy(*keys)
        .agg(count(period_col).alias("months"), *totals([amount_col]))
        .where("months > 0")
        .groupBy(assign_band("months", upper_bounds).alias("bucket"))
        .agg(
            *alias_columns(min_months=F.min("months"), key_count=count_rows()),
            *totals([amount_col]),
        )
    )


def retention_curve(buckets: DataFrame, amount_col: str, max_keys: int) -> DataFrame:
    """Add shares and cumulative retention per threshold to the small output of :func:`activity_buckets`."""
    global_window = Window.partitionBy()
    cumulative_window = global_window.orderBy(desc("min_months"))
    retained_keys = F.sum("key_count").over(cumulative_window)
    # Round to avoid dividing by floating-point error when the amounts net to zero.
    total_amount = F.round(F.sum(amount_col).over(global_window), 6)
    return buckets.withColumns(
        {
            "key_share": try_divide(
                "key_count", F.sum("key_count").over(global_window)
            ),
            f"{amount_col}_share": try_divide(amount_col, total_amount),
            "kept_keys": retained_keys,
            f"kept_{amount_col}_share": try_divide(
                F.sum(amount_col).over(cumulative_window), total_amount
            ),
            "fits": retained_keys <= max_keys,
        }
    )


def capacity_report(
    df: DataFrame, by: Sequence[str], max_rows: int, count_col: str
) -> DataFrame:
    """Count rows for every combination and subtotal of ``by``, with the ``headroom`` left under ``max_rows``."""
    counts = df.groupBy(*by).agg(count_rows().alias(count_col))
    headroom = max_rows - col(count_col)
    return (
        counts.cube(*by)
        .agg(*sum_count_columns([count_col]))
        .withColumns({"headroom": headroom, "fits": headroom >= 0})
    )


def find_merged_code_groups(
    df: DataFrame, by: Sequence[str], code_col: str, split_col: str, count_col: str
) -> DataFrame:
    """Find groups with multiple codes and count the rows left if each group is split by ``split_col`` alone."""
    combinations = df.groupBy(*by, code_col, split_col).agg(
        count_rows().alias(count_col)
    )
    return (
        combinations.groupBy(*by)
        .agg(
            count_distinct(code_col).alias("codes"),
            *sum_count_columns([count_col]),
            count_distinct(struct(split_col)).alias("collapsed_rows"),
        )
        .where("codes > 1")
        .withColumn("rows_per_key", try_divide(count_col, "collapsed_rows"))
    )


def summarize_decisions(
    df: DataFrame,
    by: Sequence[str],
    decision_col: str,
    prefixes: Mapping[str, str],
    amount_col: str,
) -> DataFrame:
    """Compute ``<name>_rows`` and ``<name>_amount`` for each decision prefix, plus ``other_rows``, per group."""
    kind = first_match(
        {
            name: col(decision_col).startswith(prefix)
            for name, prefix in prefixes.items()
        },
        "other",
    )
    is_kind = {name: col("_kind") == name for name in (*prefixes, "other")}
    return (
        df.withColumn("_kind", kind)
        .groupBy(*by)
        .agg(
            count_rows().alias("row_count"),
            *[
                count_if(condition).alias(f"{name}_rows")
                for name, condition in is_kind.items()
            ],
            *[
                total(when(is_kind[name], col(amount_col))).alias(f"{name}_amount")
                for name in prefixes
            ],
        )
    )
