"""Pivot, unpivot and dimension table operators. Wide columns are named ``<measure>_YYYY_MM``.

In both long and wide format, null means no activity in that month, and 0 means activity that netted to zero.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    format_string,
    inline,
    lit,
    map_from_entries,
    quarter,
    raise_error,
    struct,
    transform,
    try_element_at,
    when,
    year,
)

from tabaudit.errors import LayoutError
from tabaudit.functions.aggregates import latest, totals
from tabaudit.functions.columns import any_of, alias_columns, quoted
from tabaudit.functions.dates import is_period, month_start
from tabaudit.functions.text import or_empty
from tabaudit.operators.aggregation import pre_aggregate

QUARTER_LABEL_FORMAT = "第%d季"


def wide_column(measure: str, period: str) -> str:
    """Return the wide column name for a measure and month."""
    return f"{measure}_{period.replace('-', '_')}"


def wide_periods(wide: DataFrame, measures: Sequence[str]) -> list[str]:
    """Parse the months from a wide table's column names. All measures must cover the same months."""
    by_measure = {measure: set() for measure in measures}
    for column in wide.columns:
        if (match := re.fullmatch(r"(.+)_([0-9]{4})_([0-9]{2})", column)) and match[
            1
        ] in by_measure:
            by_measure[match[1]].add(f"{match[2]}-{match[3]}")
        elif column.startswith(tuple(f"{measure}_" for measure in measures)):
            raise LayoutError(f"column {column} holds amounts but names no month")
    periods = set().union(*by_measure.values())
    if missing := {
        measure: sorted(periods - covered)
        for measure, covered in by_measure.items()
        if covered != periods
    }:
        raise LayoutError(f"the measures cover different months; missing: {missing}")
    if not periods:
        raise LayoutError("the table has no month columns")
    return sorted(periods)


def month_values(measure: str, periods: Sequence[str]) -> Column:
    """Return a measure's month columns as an array."""
    columns_sql = ", ".join(quoted(wide_column(measure, period)) for period in periods)
    return expr(f"CAST(array({columns_sql}) AS array<double>)")


def explode_months(
    df: DataFrame, keys: Sequence[str], labels: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Explode parallel arrays of labels and measures into rows, dropping months where all measures are null."""
    exploded = df.select(*keys, inline(arrays_zip(*labels, *measures)))
    return exploded.where(any_of(col(measure).isNotNull() for measure in measures))


def to_long(
    wide: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    period: str = "period",
) -> DataFrame:
    """Unpivot to one row per input row and active month, in a single scan and without a shuffle."""
    periods = wide_periods(wide, measures)
    arrays = wide.select(
        *keys,
        lit(periods).alias(period),
        *[month_values(measure, periods).alias(measure) for measure in measures],
    )
    return explode_months(arrays, keys, [period], measures)


def to_wide(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    measures: Sequence[str],
    periods: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with a column per measure and month. A month outside ``periods`` raises an error.

    Each key's active months are shuffled as one short list, so inactive months add no shuffle cost.
    """
    calendar = lit(list(periods)).cast("array<string>")
    unknown_period_error = raise_error(
        format_string("period %s has no column in the wide table", period)
    )
    month = when(array_contains(calendar, col(period)), col(period)).otherwise(
        unknown_period_error
    )
    measures_by_month = map_from_entries(collect_list(struct(month, struct(*measures))))
    pivot_exprs = [
        f"_months[{index}].{quoted(measure)} AS {quoted(wide_column(measure, label))}"
        for measure in measures
        for index, label in enumerate(periods)
    ]
    return (
        df.groupBy(*keys, period)
        .agg(*totals(measures))
        .groupBy(*keys)
        .agg(measures_by_month.alias("_active"))
        .withColumn(
            "_months",
            transform(calendar, lambda label: try_element_at("_active", label)),
        )
        .selectExpr(*map(quoted, keys), *pivot_exprs)
    )


def build_dimension(
    df: DataFrame, key: str, attribute: str, count_col: str
) -> DataFrame:
    """Build a dimension with one row per key. Keys with conflicting values are flagged and get a null attribute."""
    values = df.select(key, or_empty(attribute).alias(attribute)).distinct()
    variant_count = count(attribute)
    return values.groupBy(key).agg(
        when((variant_count == 1) & (F.max(attribute) != ""), F.max(attribute)).alias(
            attribute
        ),
        variant_count.alias(count_col),
        (variant_count > 1).alias("is_conflict"),
    )


def build_latest_dimension(
    df: DataFrame, key: str, attributes: Sequence[str], order: str
) -> DataFrame:
    """Return one row per non-null key, with the latest known value of each attribute, chosen independently."""
    history = pre_aggregate(df.where(col(key).isNotNull()), [key, order, *attributes])
    return history.groupBy(key).agg(
        *[latest(column, order)["value"].alias(column) for column in attributes]
    )


def build_date_dimension(df: DataFrame, period: str) -> DataFrame:
    """Build a date dimension from the valid months in the data. Gaps are not filled."""
    months = (
        df.select(period)
        .distinct()
        .where(is_period(period))
        .withColumn("month_start", month_start(period))
    )
    return months.select(
        "*",
        *alias_columns(
            year_no=year("month_start"),
            month_no=F.month("month_start"),
            quarter_label=format_string(QUARTER_LABEL_FORMAT, quarter("month_start")),
        ),
    )
