"""Detect header rows and map their cells to column names, for all files in a single job.

A *binding* is one row per sheet with ``header_row``, the cells of that row as ``headers``, and their mapped
column names as ``columns``. Headers are treated as data and cells are selected by position, so files
may differ in the order, spelling and presence of their columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode,
    get,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    startswith,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
)

from tabaudit.functions.aggregates import count_rows
from tabaudit.functions.columns import first_match, alias_columns, quoted
from tabaudit.functions.text import clean_text, contains_any, trimmed, without_spaces
from tabaudit.operators.joins import join_lookup, union_sources

# The header is the first row, up to HEADER_MAX_ROW, with at least this many recognized cells.
HEADER_MIN_HITS = 5
HEADER_MAX_ROW = 10


def _match_titles(headers_col: str, titles: Mapping[str, str]) -> Column:
    """Map each header to a column name by its longest matching title, preferring prefix over substring matches."""
    longest_first = sorted(titles, key=len, reverse=True)
    candidates = lit(longest_first)
    columns = lit([titles[title] for title in longest_first])

    def match_header(header: Column) -> Column:
        prefixes = F.filter(candidates, lambda title: startswith(header, title))
        substrings = F.filter(candidates, lambda title: contains(header, title))
        return try_element_at(
            map_from_arrays(candidates, columns), get(concat(prefixes, substrings), 0)
        )

    return transform(headers_col, match_header)


def detect_headers(
    raw: DataFrame,
    sheet_keys: Sequence[str],
    titles: Mapping[str, str],
    min_matches: int = HEADER_MIN_HITS,
    max_row: int = HEADER_MAX_ROW,
) -> DataFrame:
    """Return bindings for the sheets that have a header row. ``titles`` maps expected titles to column names."""
    candidates = (
        raw.where(col("row_no") <= max_row)
        .withColumn("headers", transform("cells", without_spaces))
        .withColumn("columns", _match_titles("headers", titles))
        .where(size(array_compact("columns")) >= min_matches)
    )
    first_candidate = F.min(
        struct(col("row_no").alias("header_row"), "headers", "columns")
    )
    return (
        candidates.groupBy(*sheet_keys)
        .agg(first_candidate.alias("header"))
        .select(*sheet_keys, "header.*")
    )


def match_headers(
    bindings: DataFrame, sheet_keys: Sequence[str], titles: Mapping[str, str]
) -> DataFrame:
    """Report how each header matched and whether it is used, with an extra row for each missing column."""
    expected = lit(list(titles.values()))
    header = col("header")
    column = col("column_name")
    col_no = col("col_no")
    title = try_element_at(map_from_arrays(expected, lit(list(titles))), column)
    match_rules = {
        "unmapped": column.isNull(),
        "exact": header == title,
        "prefix": header.startswith(title),
    }
    present = (
        bindings.select(
            *sheet_keys, "columns", posexplode("headers").alias("index", "header")
        )
        .where(header != "")
        .withColumns(
            {"col_no": col("index") + 1, "column_name": get("columns", "index")}
        )
        .withColumn("match_kind", first_match(match_rules, "contains"))
        .withColumn("is_used", col_no.eqNullSafe(array_position("columns", column)))
    )
    missing = bindings.select(
        *sheet_keys,
        *alias_columns(
            column_name=explode(array_except(expected, "columns")),
            match_kind=lit("missing"),
            is_used=lit(False),
        ),
    )
    return union_sources([present, missing]).select(
        *sheet_keys, "col_no", "column_name", "header", "match_kind", "is_used"
    )


def first_row_bindings(
    raw: DataFrame, sheet_keys: Sequence[str], column_names: Column
) -> DataFrame:
    """Return bindings that use row 1 as the header, with ``column_names`` naming its ``cells``."""
    return raw.where("row_no = 1").select(
        *sheet_keys,
        *alias_columns(
            header_row=col("row_no"), headers=col("cells"), columns=column_names
        ),
    )


def normalize_headers(cells_col: str) -> Column:
    """Trim and lowercase headers, and replace underscores with spaces."""
    return transform(cells_col, lambda cell: translate(lower(trimmed(cell)), "_", " "))


def normalize_aliases(aliases: Mapping[str, Sequence[str]]) -> dict[str, list[str]]:
    """Normalize each column's aliases to match the output of :func:`normalize_headers`."""
    return {
        name: [title.lower().replace("_", " ") for title in titles]
        for name, titles in aliases.items()
    }


def conform_columns(
    raw: DataFrame,
    bindings: DataFrame,
    sheet_keys: Sequence[str],
    columns: Mapping[str, Sequence[str]] | Sequence[str],
    keep_unbound: bool = False,
) -> DataFrame:
    """Return the rows below each header, adding one trimmed string column per entry in ``columns``.

    ``columns`` lists bound names, or maps each new column to its aliases in order of preference. If a name is
    duplicated, the leftmost header is used. Blank cells, short rows and missing headers all produce null. Sheets
    without a binding are dropped unless ``keep_unbound`` is set, in which case their added columns are all null.
    """
    aliases = (
        columns if isinstance(columns, Mapping) else {name: [name] for name in columns}
    )

    def find_cell_index(names: Sequence[str]) -> Column:
        positions = array(*[array_position("columns", name) for name in names])
        return (get(array_remove(positions, 0), 0) - 1).cast("int")

    index_cols = {
        f"_index_{name}": find_cell_index(names) for name, names in aliases.items()
    }
    lookup = bindings.withColumns(index_cols).drop("headers", "columns")
    return (
        join_lookup(raw, lookup, sheet_keys, "left" if keep_unbound else "inner")
        .where("row_no > ifnull(header_row, 0)")
        .withColumns(
            {
                name: clean_text(get("cells", quoted(f"_index_{name}")))
                for name in aliases
            }
        )
        .drop("header_row", *index_cols)
    )


def read_named_sheets(
    raw: DataFrame,
    sheet_keys: Sequence[str],
    substring: str,
    aliases: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return rows from sheets whose name contains ``substring``, matching headers via :func:`normalize_headers`."""
    rows = raw.where(contains_any("sheet", [substring]))
    bindings = first_row_bindings(rows, sheet_keys, normalize_headers("cells"))
    return conform_columns(
        rows.where("row_no > 1"),
        bindings,
        sheet_keys,
        normalize_aliases(aliases),
        keep_unbound=True,
    )


def merge_dictionaries(entries: DataFrame) -> DataFrame:
    """Keep one rename per ``raw_header``, preferring the lowest ``dictionary_name``, and list the overridden names."""
    merged = entries.groupBy("raw_header").agg(
        *alias_columns(
            winner=F.min(struct("dictionary_name", "standard_name")),
            entries=count_rows(),
            proposals=sort_array(collect_set("standard_name")),
        )
    )
    return merged.select(
        "raw_header",
        "winner.standard_name",
        "winner.dictionary_name",
        "entries",
        *alias_columns(
            is_conflict=size("proposals") > 1,
            overruled=array_join(
                array_remove("proposals", col("winner.standard_name")), ","
            ),
        ),
    )


def _explode_headers(files: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    cells = files.select(*file_keys, posexplode("headers").alias("index", "header"))
    return cells.select(
        *file_keys, *alias_columns(col_no=col("index") + 1, header=clean_text("header"))
    )


def _join_renames(
    headers: DataFrame, renames: DataFrame, join_key: Column, output_col: str
) -> DataFrame:
    lookup = renames.select("raw_header", col("standard_name").alias(output_col))
    return (
        headers.withColumn("raw_header", join_key)
        .join(lookup, "raw_header", "left")
        .drop("raw_header")
    )


def standardize_headers(
    files: DataFrame, file_keys: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Build the header table, with ``col_no``, ``header`` and ``standard_name`` for each entry in ``headers``.

    Headers are uppercased for the dictionary lookup; unmatched headers keep their own text.
    """
    headers = _join_renames(
        _explode_headers(files, file_keys),
        merge_dictionaries(dictionary),
        upper("header"),
        "known",
    )
    return headers.select(
        *file_keys,
        "col_no",
        "header",
        coalesce("known", "header").alias("standard_name"),
    )


def audit_columns(
    headers: DataFrame, file_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per file in a header table, with a ``has_<column>`` flag for each of ``columns``."""
    standard_name = col("standard_name")
    flags = [
        bool_or(standard_name.eqNullSafe(column)).alias(f"has_{column}")
        for column in columns
    ]
    return headers.groupBy(*file_keys).agg(*flags)


def audit_renames(
    files: DataFrame, file_keys: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Report whether a case-sensitive rename matches each header, silently misses it, or causes a name collision."""
    renames = merge_dictionaries(dictionary)
    headers = _explode_headers(files, file_keys).where("header IS NOT NULL")
    headers = _join_renames(headers, renames, col("header"), "exact")
    headers = _join_renames(headers, renames, upper("header"), "upper_only")
    match_rules = {kind: col(kind).isNotNull() for kind in ("exact", "upper_only")}
    return headers.select(
        *file_keys,
        "col_no",
        "header",
        *alias_columns(
            match_kind=first_match(match_rules, "unmapped"),
            standard_name=coalesce("exact", "upper_only"),
            renamed=coalesce("exact", "header"),
        ),
    ).withColumn(
        "collides", count_rows().over(Window.partitionBy(*file_keys, "renamed")) > 1
    )
