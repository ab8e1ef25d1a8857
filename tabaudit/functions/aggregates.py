"""Aggregate expressions that support map-side partial aggregation and do not depend on row order."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, struct, when

from tabaudit.functions.columns import ColumnOrName, as_column
from tabaudit.functions.numbers import PRECISION, or_zero

FRACTION_UNITS = round(1 / PRECISION)


def total(amount: ColumnOrName) -> Column:
    """Sum an amount without floating-point drift, treating null as 0.

    Over billions of rows a plain double sum drifts past the half-cent reconciliation tolerance, and
    a cast to decimal costs more than the scan. Whole units and millionths are therefore summed separately:
    both are integers, which doubles add exactly.
    """
    amount = as_column(amount)
    whole = rint(amount)
    fraction = rint((amount - whole) * FRACTION_UNITS)
    return or_zero(F.sum(whole) + F.sum(fraction) / FRACTION_UNITS)


def single_row_total(amount: ColumnOrName) -> Column:
    """Return a result bit-identical to :func:`total` on a single-row group, without aggregating."""
    whole = rint(amount)
    return or_zero(
        whole + rint((as_column(amount) - whole) * FRACTION_UNITS) / FRACTION_UNITS
    )


def totals(measures: Iterable[str]) -> list[Column]:
    """Apply :func:`total` to each measure, keeping its column name."""
    return [total(measure).alias(measure) for measure in measures]


def count_rows() -> Column:
    """Count the rows in the group."""
    return F.count(lit(1))


def sum_counts(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a count column over pre-aggregated rows, with an optional filter. Return 0 if no rows match."""
    return or_zero(F.sum(count if where is None else when(where, as_column(count))))


def count_source_rows(df: DataFrame, count_col: str) -> Column:
    """Count the source rows in the group, summing ``count_col`` if ``df`` is pre-aggregated and has that column."""
    return sum_counts(count_col) if count_col in df.columns else count_rows()


def sum_count_columns(count_cols: Iterable[str]) -> list[Column]:
    """Apply :func:`sum_counts` to each count column, keeping its name."""
    return [sum_counts(count_col).alias(count_col) for count_col in count_cols]


def latest(
    value: ColumnOrName, order: ColumnOrName, where: Column | None = None
) -> Column:
    """Return the ``(order, value)`` struct with the greatest order, breaking ties by the greatest value.

    Unlike ``max_by``, this ignores rows where either is null, so a later null never overrides an earlier value.
    """
    value, order = as_column(value), as_column(order)
    eligible = value.isNotNull() & order.isNotNull()
    if where is not None:
        eligible &= where
    return F.max(when(eligible, struct(order.alias("order"), value.alias("value"))))


def varies(*columns: ColumnOrName) -> Column:
    """Return true if the group has multiple distinct combinations of the columns, counting null as a value."""
    combination = struct(*columns)
    return F.min(combination) != F.max(combination)
