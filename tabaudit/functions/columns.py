"""Small helpers for composing column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword, which keeps long ``select`` and ``agg`` lists readable."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def first_match(cases: Mapping[Any, Column], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
