"""DuckDB SQL equivalents of the queries in :mod:`tabaudit.plans.tickets.detector`."""

from tabaudit.plans.terms_sql import (
    clean,
    day,
    exact,
    is_period,
    sum_amount,
    number,
    plain,
    sum_counts,
)
from tabaudit.plans.tickets.model_sql import RECORDS
from tabaudit.plans.tickets.taxes_sql import AMOUNTS_DIFFER

_FLAGGED_TEXT_COLUMNS = "duplicate_set_key source_file tkt_num coupon_number flight_no flight_date total_amount proposed_adjustment"

_FLAGGED = f"""(
    SELECT folder, details_file, row_no, {", ".join(f"{clean(column)} AS {column}" for column in _FLAGGED_TEXT_COLUMNS.split())},
           {day("flight_date")} AS flight_day, {number("total_amount")} AS amount
    FROM flagged_rows
)"""

_GROUPS = f"""(
    SELECT folder, details_file, duplicate_set_key, count(*) AS size, min(row_no) AS first_row,
           count(DISTINCT coalesce(source_file, '')) > 1 AS cross_file, count(DISTINCT flight_day) > 1 AS multi_day
    FROM {_FLAGGED} WHERE duplicate_set_key IS NOT NULL GROUP BY ALL
)"""

_IS_ADJUST = "starts_with(proposed_adjustment, 'Adjust')"


def _matching_sheet_rows(name_substring: str) -> str:
    """Build a subquery for the non-empty data rows of matching sheets, with normalized headers in ``names``."""
    return f"""(
        SELECT * FROM findings_rows
        LEFT JOIN (
            SELECT folder, workbook, sheet_no,
                   list_transform(cells, lambda cell: replace(lower({plain("cell")}), '_', ' ')) AS names
            FROM findings_rows WHERE row_no = 1
        ) USING (folder, workbook, sheet_no)
        WHERE row_no > 1 AND contains(lower(sheet), '{name_substring}') AND list_count(cells) > 0
    )"""


def _cell_by_header(*headers: str) -> str:
    positions = ", ".join(f"list_position(names, '{header}')" for header in headers)
    return plain(f"cells[coalesce({positions})]")


def _count(expr: str) -> str:
    return f"coalesce(trunc({number(expr)}), 0)::BIGINT"


FINDINGS_DECISION_AUDIT_SQL = f"""
SELECT folder, details_file, source_file, count(*) AS row_count,
       count(*) FILTER (starts_with(proposed_adjustment, 'Keep')) AS keep_rows,
       count(*) FILTER ({_IS_ADJUST}) AS adjust_rows,
       count(*) FILTER (starts_with(proposed_adjustment, 'TBC')) AS tbc_rows,
       row_count - keep_rows - adjust_rows - tbc_rows AS other_rows, {sum_amount("amount", _IS_ADJUST)} AS adjust_amount,
       round(sum(sum(if({_IS_ADJUST}, {exact("amount")}, 0))) OVER (PARTITION BY folder, details_file), 2)::DOUBLE
           AS details_adjust_amount
FROM {_FLAGGED} GROUP BY folder, details_file, source_file
"""

DECISION_LABEL_SHARES_SQL = f"""
SELECT folder, details_file, proposed_adjustment, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY folder, details_file) AS row_share
FROM {_FLAGGED} GROUP BY folder, details_file, proposed_adjustment
"""

FLAGGED_GROUP_PROVENANCE_SQL = f"""
SELECT folder, details_file, cross_file, multi_day, count(*) AS group_count, {sum_counts("size")} AS row_count
FROM {_GROUPS} GROUP BY ALL
"""

FLAGGED_GROUP_SAMPLES_SQL = f"""
SELECT folder, details_file, row_no, if(multi_day, 'multi_day', 'single_day') AS sample_class, group_rank,
       {", ".join(_FLAGGED_TEXT_COLUMNS.split())}
FROM {_FLAGGED}
JOIN (
    SELECT *, (row_number() OVER (PARTITION BY folder, details_file, multi_day ORDER BY first_row))::INT AS group_rank
    FROM {_GROUPS}
) USING (folder, details_file, duplicate_set_key)
WHERE group_rank <= 20
"""

FLAG_MONTH_COVERAGE_SQL = f"""
WITH flags AS (
    SELECT folder, details_file, left({plain("flight_month")}, 7) AS month_label, count(*) AS flagged
    FROM flagged_rows GROUP BY ALL
),
sources AS (
    SELECT folder, details_file, left({plain("flight_yearmonth")}, 7) AS month_label, count(*) AS recorded
    FROM ticket_records JOIN (SELECT DISTINCT folder, details_file FROM flags) USING (folder)
    WHERE {is_period("month_label")} GROUP BY ALL
)
SELECT folder, details_file, month_label, if({is_period("month_label")}, coalesce(recorded, 0), NULL) AS source_count,
       coalesce(flagged, 0) AS flagged_count,
       CASE WHEN source_count IS NULL THEN 'malformed' WHEN flagged_count = 0 THEN 'no_flags'
            WHEN source_count = 0 THEN 'no_data' ELSE 'both' END AS status
FROM flags FULL JOIN sources USING (folder, details_file, month_label)
"""

OVERCHARGE_EXPLAINED_SQL = f"""
WITH gaps AS (
    SELECT folder, source_file, count(*) AS size, {sum_amount("collected - declared")} AS amount
    FROM {RECORDS} WHERE {AMOUNTS_DIFFER} GROUP BY ALL
),
adjustments AS (
    SELECT folder, source_file, count(*) AS size, {sum_amount("amount")} AS amount
    FROM {_FLAGGED} WHERE {_IS_ADJUST} AND source_file IS NOT NULL GROUP BY ALL
)
SELECT folder, source_file, coalesce(gaps.size, 0) AS differing_rows, coalesce(adjustments.size, 0) AS adjust_rows,
       coalesce(gaps.amount, 0) AS discrepancy, coalesce(adjustments.amount, 0) AS adjust_amount,
       if(discrepancy > 0, adjust_amount / discrepancy, NULL) AS explained_share
FROM gaps FULL JOIN adjustments USING (folder, source_file)
"""

TICKET_ROW_COUNT_RECONCILIATION_SQL = f"""
WITH claims AS (
    SELECT folder, {_cell_by_header("source file")} AS source_file,
           last({_count(_cell_by_header("total ticket number count"))} ORDER BY workbook, sheet_no, row_no) AS reported_rows
    FROM {_matching_sheet_rows("summary pivot")} WHERE source_file <> '' AND source_file NOT ILIKE 'grand%' GROUP BY 1, 2
),
actual AS (
    SELECT folder, source_file, count(row_no) AS actual_rows
    FROM ticket_files LEFT JOIN {RECORDS} USING (folder, source_file)
    WHERE folder IN (SELECT folder FROM findings_rows) GROUP BY ALL
)
SELECT folder, source_file, actual_rows, reported_rows, reported_rows - actual_rows AS difference,
       CASE WHEN actual_rows IS NULL THEN 'reported_only' WHEN reported_rows IS NULL THEN 'source_only'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status,
       status IN ('mismatch', 'reported_only') AS failed
FROM actual FULL JOIN claims USING (folder, source_file)
"""

VALIDATION_ISSUE_SUMMARY_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY folder, workbook, sheet_no, issue_type) AS type_count,
       row_number() OVER (PARTITION BY folder, workbook, sheet_no ORDER BY issue_type, details, source_file, row_no)
           AS line_no
FROM (
    SELECT folder, workbook, sheet_no, row_no, {_cell_by_header("issue type")} AS issue_type, {_cell_by_header("details")} AS details,
           {_cell_by_header("source file")} AS source_file
    FROM {_matching_sheet_rows("validation")}
)
"""

RATE_BAND_CROSSTAB_SQL = f"""
SELECT folder, workbook, if(length(month_text) < 4, '?', left(month_text, 4)) AS year_label,
       {sum_counts("size", "band = 'A'")} AS rows_a, {sum_counts("size", "band = 'B'")} AS rows_b,
       {sum_counts("size", "band = 'C'")} AS rows_c, {sum_counts("size", "band = 'Missing FX'")} AS rows_missing_fx,
       {sum_counts("size", "band NOT IN ('A', 'B', 'C', 'Missing FX')")} AS rows_other,
       {sum_amount("amount", "band = 'A'")} AS amount_a, {sum_amount("amount", "band = 'B'")} AS amount_b,
       {sum_amount("amount", "band = 'C'")} AS amount_c, {sum_amount("amount")} AS amount_total
FROM (
    SELECT folder, workbook, {_cell_by_header("rate range")} AS band, {_cell_by_header("flight yearmonth", "month")} AS month_text,
           {_count(_cell_by_header("row count"))} AS size, {number(_cell_by_header("total amount hkd", "total amount(hkd)"))} AS amount
    FROM {_matching_sheet_rows("rate range")}
)
GROUP BY 1, 2, 3
"""
