"""DuckDB reference SQL for the queries in :mod:`tabaudit.plans.tickets.intake`."""

from tabaudit.plans.terms_sql import (
    clean,
    day,
    join_first_n,
    normalize_id,
    is_period,
    number,
    period_range,
    plain,
)
from tabaudit.plans.tickets.model import EXTRA_COLUMNS, SENSITIVE_HEADERS
from tabaudit.plans.tickets.model_sql import (
    COLUMNS,
    HAS_DATA,
    RECORDS,
    HEADER_MAPPING,
    JOIN_FILE_COLUMNS,
    has,
)

_SENSITIVE_COLUMNS = (
    "tkt_num",
    "tkt_set_num",
    "coupon_number",
    "pax_surname",
    "endorsement",
)
_REQUIRED_COLUMNS = "tkt_num flight_no flight_date tkt_set_num psr_currency psr_amt original_psr_curr original_psr_amt".split()


def _cell_by_header(column: str) -> str:
    return clean(f"cells[list_position(names, '{column}')]") + f" AS {column}"


def _name_if_missing(column: str) -> str:
    return f"if({has(column)}, NULL, '{column}')"


def _build_profile_sql(cells_sql: str, keys: str, sensitive: str) -> str:
    return f"""
    WITH all_cells AS (
        SELECT {keys}, {clean("cell")} AS cell_text, NOT ({sensitive}) AS is_open,
               if(is_open, {number("cell")}, NULL) AS amount
        FROM ({cells_sql})
    ),
    texts AS (
        SELECT {keys}, {join_first_n("list(cell_text || '×' || uses ORDER BY uses DESC, cell_text)", 6, ", ")} AS top_texts
        FROM (SELECT {keys}, cell_text, count(*) AS uses
              FROM all_cells WHERE is_open AND cell_text IS NOT NULL AND amount IS NULL GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT * FROM (
        SELECT {keys}, count(cell_text) AS filled, filled / count(*) AS fill_rate,
               count(DISTINCT cell_text) AS distinct_values, if(is_open, count(amount), NULL) AS numeric_count,
               min(amount) AS min_value, max(amount) AS max_value, favg(amount) AS mean_value
        FROM all_cells GROUP BY {keys}, is_open
    )
    LEFT JOIN texts USING ({keys})
    """


TICKET_SHEETS_CONFORM_SQL = f"""
WITH sheet AS (SELECT * FROM sheet_rows WHERE dataset = 'tickets' AND sheet_no = 1),
headers AS (
    SELECT source_file, list(coalesce(target, {clean("header")}) ORDER BY col_no) AS names
    FROM (SELECT source_file, unnest(cells) AS header, generate_subscripts(cells, 1) AS col_no
          FROM sheet WHERE row_no = 1)
    LEFT JOIN {HEADER_MAPPING} ON raw_header = upper({clean("header")})
    GROUP BY source_file
)
SELECT *, {normalize_id("tkt_num")} AS ticket_key, nullif({day("flight_date")}, '') AS flight_day
FROM (
    SELECT source_file, row_no, {", ".join(map(_cell_by_header, COLUMNS))}
    FROM sheet LEFT JOIN headers USING (source_file) WHERE row_no > 1 AND list_count(cells) > 0
)
"""

HEADER_DICTIONARY_MERGE_SQL = f"""
SELECT raw_header, target AS standard_name, min(dictionary_name) AS dictionary_name, count(*) AS entries,
       count(DISTINCT standard_name) > 1 AS is_conflict,
       coalesce(string_agg(DISTINCT standard_name, ',' ORDER BY standard_name) FILTER (standard_name <> target), '')
           AS overruled
FROM header_dictionary JOIN {HEADER_MAPPING} USING (raw_header) GROUP BY raw_header, target
"""

TICKET_HEADER_AUDIT_SQL = f"""
SELECT folder, source_file, col_no, header,
       CASE WHEN as_is.target IS NOT NULL THEN 'exact' WHEN raised.target IS NOT NULL THEN 'upper_only'
            ELSE 'unmapped' END AS match_kind,
       coalesce(as_is.target, raised.target) AS standard_name, coalesce(as_is.target, header) AS renamed,
       count(*) OVER (PARTITION BY folder, source_file, renamed) > 1 AS collides
FROM (SELECT folder, source_file, {plain("unnest(headers)")} AS header, generate_subscripts(headers, 1)::INT AS col_no
      FROM ticket_files)
LEFT JOIN {HEADER_MAPPING} as_is ON as_is.raw_header = header
LEFT JOIN {HEADER_MAPPING} raised ON raised.raw_header = upper(header)
WHERE header <> ''
"""

TICKET_INTAKE_AUDIT_SQL = f"""
SELECT folder, source_file, concat_ws(',', {", ".join(map(_name_if_missing, _REQUIRED_COLUMNS))}) AS missing_required,
       {has("coupon_number")} AS has_coupon, {has("flight_yearmonth")} AS has_month,
       {has("collected_tax")} AS has_collected_tax, {has("gap_scheduled")} OR {has("gap_flown")} AS has_gap,
       has_collected_tax AND NOT {has("psr_amt")} AS uses_fallback, count(row_no) AS row_count,
       count(*) FILTER (length({clean("tkt_num")}) <> 13) AS off_width_rows,
       off_width_rows / nullif(row_count, 0) AS off_width_share
FROM ticket_files {JOIN_FILE_COLUMNS} LEFT JOIN {RECORDS} USING (folder, source_file)
GROUP BY folder, source_file, file_columns
"""

TICKET_AMOUNT_FILL_SQL = "UNION ALL".join(f"""
    SELECT folder, source_file, '{column}' AS column_name,
           CASE WHEN NOT {has(column)} THEN 'absent' WHEN count(amount) = 0 THEN 'empty' ELSE 'filled' END AS status,
           count(row_no) AS row_count, count(amount) AS filled, count(*) FILTER (amount <> 0) AS non_zero,
           filled / nullif(row_count, 0) AS fill_rate, non_zero / nullif(filled, 0) AS non_zero_rate
    FROM ticket_files {JOIN_FILE_COLUMNS}
    LEFT JOIN (SELECT *, {number(column)} AS amount FROM {RECORDS}) USING (folder, source_file)
    GROUP BY folder, source_file, file_columns
    """ for column in ("psr_amt", "original_psr_amt", "collected_tax"))

TICKET_COLUMN_PROFILE_SQL = _build_profile_sql(
    f"""
    SELECT folder, source_file, unnest({COLUMNS}) AS column_name, unnest([{", ".join(COLUMNS)}]) AS cell
    FROM ticket_records WHERE {HAS_DATA}
    """,
    keys="folder, source_file, column_name",
    sensitive=f"column_name IN {_SENSITIVE_COLUMNS}",
)

_NON_SENSITIVE_COLUMNS = tuple(name.lower() for name in (*COLUMNS, *EXTRA_COLUMNS))
_IS_SENSITIVE = f"""(
    lower(header) IN {SENSITIVE_HEADERS}
    OR lower(header) IN (SELECT lower(raw_header) FROM header_dictionary WHERE standard_name IN {_SENSITIVE_COLUMNS})
)"""
_RAW_CELLS = f"""
WITH sheet AS (SELECT * FROM sheet_rows WHERE dataset = 'tickets' AND sheet_no = 1)
SELECT source_file, col_no, header, cells[col_no] AS cell,
       {_IS_SENSITIVE} AS is_sensitive,
       lower(coalesce(target, header)) IN {_NON_SENSITIVE_COLUMNS} AND NOT {_IS_SENSITIVE} AS is_shown
FROM sheet
JOIN (SELECT source_file, {plain("unnest(cells)")} AS header, generate_subscripts(cells, 1)::INT AS col_no
      FROM sheet WHERE row_no = 1) USING (source_file)
LEFT JOIN {HEADER_MAPPING} ON raw_header = upper(header)
WHERE row_no > 1 AND list_count(cells) > 0 AND header <> ''
"""

RAW_TICKET_COLUMN_PROFILE_SQL = f"""
SELECT * RENAME (is_shown AS is_open)
FROM ({_build_profile_sql(_RAW_CELLS, keys="source_file, col_no, header, is_sensitive, is_shown", sensitive="NOT is_shown")})
LEFT JOIN (
    SELECT source_file, col_no, min(shortest)::INT AS min_length, max(longest)::INT AS max_length,
           {join_first_n("list(shape || '×' || uses ORDER BY uses DESC, shape)", 6, ", ")} AS top_shapes
    FROM (
        SELECT source_file, col_no, count(*) AS uses, min(length(shown)) AS shortest, max(length(shown)) AS longest,
               regexp_replace(regexp_replace(shown, '[^[:punct:][:digit:] ]+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape
        FROM (SELECT *, {clean("cell")} AS shown FROM ({_RAW_CELLS})) WHERE shown IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
) USING (source_file, col_no)
"""

BLANK_ROW_RUNS_SQL = f"""
SELECT folder, source_file, count(*) FILTER (has_data) AS data_rows, last_data_row,
       count(*) FILTER (NOT has_data AND row_no < last_data_row) AS interior_blank_rows,
       count(*) - data_rows - interior_blank_rows AS trailing_blank_rows
FROM (
    SELECT folder, source_file, row_no, {HAS_DATA} AS has_data,
           max(if(has_data, row_no, NULL)) OVER (PARTITION BY folder, source_file) AS last_data_row
    FROM ticket_records
)
GROUP BY folder, source_file, last_data_row
"""

TICKET_MONTH_COVERAGE_SQL = f"""
WITH labelled AS (
    SELECT folder, unnest([source_file, NULL]) AS source_file, left({plain("flight_yearmonth")}, 7) AS month_label
    FROM ticket_records WHERE {HAS_DATA}
)
SELECT *, if({is_period("month_label")}, 'present', 'malformed') AS status, count(*) AS row_count
FROM labelled GROUP BY ALL
UNION ALL
SELECT *, 'missing', 0 FROM (
    SELECT folder, source_file, unnest({period_range("month_label")}) FROM labelled GROUP BY folder, source_file
    EXCEPT SELECT * FROM labelled
)
"""
