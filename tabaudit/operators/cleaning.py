"""Row filters and DataFrame-level cleaning steps."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from tabaudit.functions.numbers import SEPARATORS, cents, to_number
from tabaudit.functions.text import clean_text
from tabaudit.operators.joins import join_lookup
from tabaudit.workspace import try_collect_distinct

MAX_FILTER_VALUES = 200


def transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each column with ``transform(column)``, keeping its name and position."""
    return df.withColumns({column: transform(column) for column in columns})


def clean_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim string columns and convert blanks to null."""
    return transform_columns(df, columns, clean_text)


def coerce_numbers(
    df: DataFrame, columns: Iterable[str], separators: str = SEPARATORS
) -> DataFrame:
    """Parse string columns as doubles. Non-numeric values become null, never 0."""
    return transform_columns(df, columns, lambda column: to_number(column, separators))


def round_amounts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Round amounts to two decimals. Apply this last so that intermediate totals stay exact."""
    return transform_columns(df, columns, cents)


def has_data(columns: Sequence[str]) -> Column:
    """Return true for rows where at least one of the string columns is not null."""
    return coalesce(*columns).isNotNull()


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of the given string columns are null."""
    return df.where(has_data(columns))


def filter_allowed_values(
    df: DataFrame, column: str, allowlist: DataFrame
) -> DataFrame:
    """Keep rows whose ``column`` exactly matches a non-null value in ``allowlist``.

    A short list uses an ``isin`` filter for predicate pushdown and partition pruning; a long one uses a semi join.
    """
    values = try_collect_distinct(allowlist, column, MAX_FILTER_VALUES)
    if values is None:
        return join_lookup(
            df, allowlist.select(column).dropna().distinct(), [column], "left_semi"
        )
    return df.where(col(column).isin(values))
