"""Text cleaning. Cells contain tabs, no-break spaces and ideographic spaces that plain ``trim`` does not remove."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, ifnull, lit, ltrim, nullif, regexp_replace

from tabaudit.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: ColumnOrName) -> Column:
    """Trim text, returning null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string, so that blanks compare equal and sort first."""
    return ifnull(text, lit(""))


def text_or_empty(text: ColumnOrName) -> Column:
    """Trim text, replacing null with an empty string."""
    return or_empty(trimmed(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return or_empty(ltrim(text, lit(WHITE_SPACE))) == ""


def without_spaces(text: ColumnOrName) -> Column:
    """Remove all whitespace, including internal whitespace."""
    return regexp_replace(text, r"(?U)\s+", "")


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Return true if the text contains any of the substrings, ignoring case; false if none are given."""
    patterns = [re.escape(substring) for substring in substrings]
    return (
        as_column(text).rlike(f"(?iu){'|'.join(patterns)}") if patterns else lit(False)
    )
