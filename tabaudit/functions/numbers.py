"""Parse numbers from text, and compare and bucket amounts."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    floor,
    get,
    ifnull,
    lit,
    regexp_extract_all,
    replace,
    rint,
    signum,
    when,
)

from tabaudit.functions.columns import ColumnOrName, as_column, first_match

NUMBER = r"(?U)\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# Formatting characters in exported amounts: the thousands separator and both forms of the yuan sign.
SEPARATORS = ","
SEPARATORS_AND_SIGNS = ",¥￥"

# Amounts are exact to a millionth; anything finer is floating-point noise. The comparison tolerance is half a cent.
PRECISION = 1e-6
TOLERANCE = 0.005


def to_number(text: ColumnOrName, drop: str = SEPARATORS) -> Column:
    """Parse a cell as a finite decimal number after removing the ``drop`` characters; null if invalid.

    A plain cast would accept ``nan``, ``inf`` and ``12d``, and is slow on invalid input.
    """
    for character in drop:
        text = replace(text, lit(character))
    matches = regexp_extract_all(text, lit(NUMBER)).cast("array<double>")
    return get(array_remove(array_remove(matches, math.inf), -math.inf), 0)


def or_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount or count with 0."""
    return ifnull(amount, lit(0))


def to_count(text: ColumnOrName) -> Column:
    """Parse a cell as an integer, truncating toward zero; 0 if it cannot be parsed."""
    return or_zero(to_number(text).try_cast("bigint"))


def cents(amount: ColumnOrName) -> Column:
    """Round an amount to two decimals for presentation, with ties rounded away from zero.

    A half cent is often stored just below its exact value, so an epsilon smaller than ``PRECISION`` is applied first.
    Adding 0 turns -0.0 into 0.0.
    """
    amount = as_column(amount)
    whole = rint(amount)
    fraction = amount - whole + signum(amount) * (PRECISION / 2)
    return (whole * 100 + rint(fraction * 100)) / 100 + 0.0


def exceeds(
    left: ColumnOrName, right: ColumnOrName, tolerance: float = TOLERANCE
) -> Column:
    """Return true if ``left`` exceeds ``right`` by more than ``tolerance``."""
    return as_column(left) - as_column(right) > _effective_tolerance(left, tolerance)


def differs(
    left: ColumnOrName, right: ColumnOrName, tolerance: float = TOLERANCE
) -> Column:
    """Return true if two amounts differ by more than ``tolerance``."""
    return F.abs(as_column(left) - as_column(right)) > _effective_tolerance(
        left, tolerance
    )


def _effective_tolerance(amount: ColumnOrName, tolerance: float) -> Column:
    """Add a floating-point error margin, so that a difference of exactly ``tolerance`` passes at any magnitude."""
    return F.abs(amount) * 1e-15 + (tolerance + PRECISION / 2)


def assign_band(amount: ColumnOrName, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first band whose upper bound is at least the amount; null for a null amount."""
    amount = as_column(amount)
    return first_match({band: amount <= bound for band, bound in upper_bounds.items()})


def ratio_bucket(ratio: ColumnOrName) -> Column:
    """Round a ratio to the nearest tenth below 100 and the nearest ten otherwise, to group similar rates."""
    ratio = as_column(ratio)
    return when(ratio < 100, _floor(ratio * 10 + 0.5) / 10).otherwise(
        _floor(ratio / 10 + 0.5) * 10
    )


def _floor(value: Column) -> Column:
    """Return the floor as a double. The built-in returns a bigint, which very large ratios would overflow."""
    return when(F.abs(value) < 2**53, floor(value)).otherwise(value)
