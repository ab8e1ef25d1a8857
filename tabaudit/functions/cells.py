"""Helpers for raw sheet rows stored as ragged string arrays. Column numbers are 1-based, as in a spreadsheet."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_remove,
    concat_ws,
    get,
    transform,
    when,
)

from tabaudit.functions.columns import ColumnOrName
from tabaudit.functions.numbers import or_zero
from tabaudit.functions.text import clean_text, is_blank, trimmed


def cell_at(cells: ColumnOrName, col_no: Column | int) -> Column:
    """Return the cell at ``col_no``, or null if the row is too short or ``col_no`` is 0 or null."""
    return get(cells, col_no - 1)


def clean_cells(cells: ColumnOrName) -> Column:
    """Trim every cell and replace blanks with null, preserving positions."""
    return transform(cells, clean_text)


def non_blank_cells(cells: ColumnOrName) -> Column:
    """Return the trimmed non-blank cells in their original order."""
    return array_remove(transform(array_compact(cells), trimmed), "")


def has_text(cells: ColumnOrName) -> Column:
    """Return true if any cell is non-blank."""
    return ~is_blank(concat_ws("", cells))


def has_value(cells: ColumnOrName) -> Column:
    """Return true if any cell is non-null. Whitespace counts as a value."""
    return array_max(cells).isNotNull()


def filled_width(cells: ColumnOrName) -> Column:
    """Return the column number of the last non-blank cell, or 0 if there is none."""
    return or_zero(
        array_max(
            transform(cells, lambda cell, index: when(~is_blank(cell), index + 1))
        )
    )
