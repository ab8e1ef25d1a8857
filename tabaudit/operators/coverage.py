"""Coverage checks that compare observed values with expected domains and month ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    explode,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    try_divide,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_count_columns
from tabaudit.functions.columns import first_match, alias_columns
from tabaudit.functions.dates import month_start, period_of
from tabaudit.functions.numbers import or_zero
from tabaudit.operators.aggregation import pre_aggregate
from tabaudit.operators.joins import join_on, merge_aggregates, union_sources
from tabaudit.operators.ranking import concat_group_values


def check_domain(
    df: DataFrame,
    column: str,
    expected_values: Sequence[str],
    by: Sequence[str] = (),
    count_col: str = "row_count",
) -> DataFrame:
    """Count rows per value and assign a ``status``: expected, unexpected (including null), or absent."""
    observed = pre_aggregate(df, [*by, column], count_col)
    expected = observed.groupBy(*by).agg(
        explode(lit(list(expected_values))).alias(column)
    )
    status_rules = {
        "absent": col(count_col) == 0,
        "expected": col(column).isin(*expected_values),
    }
    return (
        union_sources([observed, expected])
        .groupBy(*by, column)
        .agg(*sum_count_columns([count_col]))
        .withColumn("status", first_match(status_rules, "unexpected"))
    )


def add_domain_status(
    domain: DataFrame, by: Sequence[str], count_col: str, flag_col: str
) -> DataFrame:
    """Extend :func:`check_domain` output with ``row_share`` and a flag for groups where every status is expected."""
    groups = domain.groupBy(*by).agg(
        F.sum(count_col).alias("_rows"),
        bool_and(col("status") == "expected").alias(flag_col),
    )
    return (
        join_on(domain, groups, by)
        .withColumn("row_share", try_divide(count_col, "_rows"))
        .drop("_rows")
    )


def fill_period_gaps(
    counts: DataFrame, period_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each missing month between a group's valid months, given one row per group and month label.

    ``status`` is present, malformed or missing; a missing month's other columns are null.
    """
    start, offset = col("_start"), col("_step")
    # Each malformed label gets its own window partition, so partition size is bounded by the number of months.
    month_window = Window.partitionBy(
        *by, when(start.isNull(), col(period_col))
    ).orderBy(start)
    gap_months = or_zero(
        months_between(lead(start).over(month_window), start).cast("int") - 1
    )
    metric_cols = [
        column for column in counts.columns if column not in (*by, period_col)
    ]
    return (
        counts.withColumn("_start", month_start(period_col))
        .withColumn("_unseen", gap_months)
        .withColumn("_step", explode(sequence(lit(0), "_unseen")))
        .select(
            *by,
            when(offset > 0, period_of(add_months(start, offset)))
            .otherwise(col(period_col))
            .alias(period_col),
            first_match(
                {"missing": offset > 0, "malformed": start.isNull()}, "present"
            ).alias("status"),
            *[when(offset == 0, col(column)).alias(column) for column in metric_cols],
        )
    )


def calendar_coverage(
    df: DataFrame, period_col: str, calendar: Sequence[str], bottom_n: int = 5
) -> DataFrame:
    """Count rows per ``calendar`` month, marking empty months ``missing`` and the next ``bottom_n`` ``thinnest``."""
    months = check_domain(df, period_col, calendar).where("status != 'unexpected'")
    count_rank = row_number().over(
        Window.partitionBy("status").orderBy("row_count", period_col)
    )
    status_rules = {
        "missing": col("row_count") == 0,
        "thinnest": count_rank <= bottom_n,
    }
    return months.withColumn("status", first_match(status_rules, "present"))


def period_overlap(df: DataFrame, period_col: str, source_col: str) -> DataFrame:
    """Return each month's row count, source file count and first few source files."""
    file_counts = pre_aggregate(df, [period_col, source_col])
    sizes = file_counts.groupBy(period_col).agg(
        *sum_count_columns(["row_count"]), *alias_columns(file_count=count_rows())
    )
    return merge_aggregates(
        [sizes, concat_group_values(file_counts, [period_col], source_col, "files")],
        [period_col],
    )
