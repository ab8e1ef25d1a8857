"""Month and date parsing. A *period* is a month in ``YYYY-MM`` format, which sorts correctly as a string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    ifnull,
    lit,
    lpad,
    nullif,
    regexp_extract,
    substring,
    when,
)

from tabaudit.functions.columns import ColumnOrName, as_column
from tabaudit.functions.numbers import to_number
from tabaudit.functions.text import text_or_empty

PERIOD = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"
LEADING_MONTH = r"\A([0-9]{4})[-/年](0?[1-9]|1[0-2])(?:[-/月]|\z)"

# Epoch of spreadsheet serial dates. Numbers strictly inside the range are treated as serial dates.
SERIAL_EPOCH = "1899-12-30"
SERIAL_RANGE = (20000, 60000)


def normalize_month(date_text: ColumnOrName) -> Column:
    """Extract the period from a trimmed date such as ``2024/1/5`` or ``2024年1月``; null if it does not match."""
    year = regexp_extract(date_text, LEADING_MONTH, 1)
    month = regexp_extract(date_text, LEADING_MONTH, 2)
    return nullif(concat(year, lit("-"), lpad(month, 2, "0")), lit("-00"))


def month_label(text: ColumnOrName) -> Column:
    """Return the first seven characters of a trimmed month cell, empty if blank. Validate with :func:`is_period`."""
    return substring(text_or_empty(text), 1, 7)


def is_period(text: ColumnOrName) -> Column:
    """Return true for a valid ``YYYY-MM`` and false for anything else, including null."""
    return ifnull(as_column(text).rlike(PERIOD), lit(False))


def month_start(period: ColumnOrName) -> Column:
    """Return the first day of a period, or null if the period is invalid."""
    return when(is_period(period), concat(period, lit("-01")).try_cast("date"))


def period_of(date: ColumnOrName) -> Column:
    """Return the period that contains a date."""
    return substring(as_column(date).cast("string"), 1, 7)


def normalize_day(date_text: ColumnOrName) -> Column:
    """Normalise a date for comparison: format serials as ``yyyy-MM-dd``, otherwise strip the time; empty if blank."""
    serial = to_number(date_text, drop="")
    low, high = SERIAL_RANGE
    from_serial = date_add(lit(SERIAL_EPOCH).cast("date"), serial.cast("int")).cast(
        "string"
    )
    return when((serial > low) & (serial < high), from_serial).otherwise(
        substring(text_or_empty(date_text), 1, 10)
    )


def periods_between(first: str, last: str) -> list[str]:
    """List the periods from ``first`` to ``last``, inclusive."""
    start, end = (
        int(period[:4]) * 12 + int(period[5:]) - 1 for period in (first, last)
    )
    return [
        f"{month // 12:04d}-{month % 12 + 1:02d}" for month in range(start, end + 1)
    ]
