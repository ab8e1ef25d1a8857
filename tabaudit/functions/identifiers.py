"""Normalise and validate ids that spreadsheets coerced to numbers, dropping leading zeros or adding decimals."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    substring,
    when,
)

from tabaudit.functions.columns import ColumnOrName, as_column
from tabaudit.functions.text import trimmed


def normalize_id(text: ColumnOrName) -> Column:
    """Return the canonical key of an id, or null if blank. Both ``007`` and ``7.0`` become ``7``."""
    key = regexp_replace(trimmed(text), r"\A0*([0-9]+)(?:\.[0-9]+)?\z", "$1")
    return nullif(key, lit(""))


def is_digits(text: ColumnOrName) -> Column:
    """Return true if the text is non-empty and contains only ASCII digits."""
    return as_column(text).rlike(r"\A[0-9]+\z")


def restore_zeros(text: ColumnOrName, width: int) -> Column:
    """Pad a short id with leading zeros. Unlike ``lpad``, this leaves empty and over-long ids unchanged."""
    return when(length(text).between(1, width - 1), lpad(text, width, "0")).otherwise(
        as_column(text)
    )


class CheckDigitRule(NamedTuple):
    """Require digits ``first`` to ``last``, modulo ``modulus``, to equal digit ``check`` (or 0 if it is None)."""

    first: int
    last: int
    modulus: int
    check: int | None = None

    def holds(self, digits: ColumnOrName) -> Column:
        """Return true if a full-length digit string satisfies the rule."""
        payload = substring(digits, self.first, self.last - self.first + 1).cast(
            "bigint"
        )
        expected = (
            0 if self.check is None else substring(digits, self.check, 1).cast("bigint")
        )
        return payload % self.modulus == expected
