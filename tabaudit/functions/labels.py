"""Validate and normalise manually entered product names and category labels."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    ifnull,
    length,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract,
    when,
)

from tabaudit.functions.aggregates import latest
from tabaudit.functions.columns import ColumnOrName, as_column
from tabaudit.functions.text import contains_any, trimmed, without_spaces

# Placeholders that staff enter instead of a name, and keywords that mark a test entry.
PLACEHOLDER_NAMES = ("--", "null", "NULL", "N/A", "#N/A")
TEST_KEYWORDS = ("测试", "test")

NO_ORIGIN = "none"


def is_junk(name: ColumnOrName) -> Column:
    """Return true if a name is numeric, under two characters, a placeholder or a test entry; null if it is null."""
    name = as_column(name)
    return (
        name.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z")
        | (length(trimmed(name)) < 2)
        | name.isin(*PLACEHOLDER_NAMES)
        | contains_any(name, TEST_KEYWORDS)
    )


def is_valid_name(name: ColumnOrName) -> Column:
    """Return true if a name is neither null nor flagged by :func:`is_junk`."""
    return ifnull(~is_junk(name), lit(False))


def latest_valid_name_aggs(name_cols: Sequence[str], order_col: str) -> list[Column]:
    """Build aggregates that select the latest valid name from the first of ``name_cols`` that has one.

    The output columns are the name (aliased to ``name_cols[0]``), ``name_origin`` and ``name_period``.
    """
    latest_by_column = {
        column: latest(column, order_col, is_valid_name(column)) for column in name_cols
    }
    selected = coalesce(*latest_by_column.values())
    origins = [
        when(candidate.isNotNull(), column)
        for column, candidate in latest_by_column.items()
    ]
    return [
        selected["value"].alias(name_cols[0]),
        coalesce(*origins, lit(NO_ORIGIN)).alias("name_origin"),
        selected["order"].alias("name_period"),
    ]


def normalize_label(label: ColumnOrName) -> Column:
    """Build a matching key for a label by applying NFKC, removing whitespace and lowercasing.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct labels, not to every row.
    """

    @pandas_udf("string")
    def normalize_nfkc(labels: pd.Series) -> pd.Series:
        return labels.map(
            lambda text: unicodedata.normalize("NFKC", text), na_action="ignore"
        )

    return lower(without_spaces(normalize_nfkc(label)))


def leading_code(label: ColumnOrName) -> Column:
    """Extract the leading Unicode decimal digits of a label, or null if there are none."""
    return nullif(regexp_extract(label, r"(?U)\A\s*(\p{Nd}+)", 1), lit(""))
