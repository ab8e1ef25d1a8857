"""Shared DuckDB SQL fragments for reading and normalizing the ticket tables."""

from tabaudit.plans.terms_sql import clean, day, normalize_id, number, plain

COLUMNS = """
    tkt_num tkt_set_num coupon_number flight_no flight_date flight_yearmonth tkt_stk flight_carrier
    flight_dep_station flight_arr_station psr_currency psr_amt original_psr_curr original_psr_amt collected_tax
    collect_ccy remit_amount gap_scheduled gap_flown category office_id pax_surname endorsement
""".split()

HAS_DATA = f"coalesce({', '.join(COLUMNS)}) IS NOT NULL"

RECORDS = f"""(
    SELECT *, {normalize_id("tkt_num")} AS ticket, {normalize_id("tkt_set_num")} AS ticket_set, {plain("flight_no")} AS flight,
           {day("flight_date")} AS flight_day, {number("collected_tax")} AS collected,
           {number("remit_amount")} AS declared
    FROM ticket_records WHERE {HAS_DATA}
)"""

HEADER_MAPPING = "(SELECT raw_header, arg_min(standard_name, dictionary_name) AS target FROM header_dictionary GROUP BY ALL)"

# The list of standardized column names for each file.
FILE_COLUMNS = f"""(
    SELECT folder, source_file, list(coalesce(target, {clean("header")})) AS file_columns
    FROM (SELECT folder, source_file, unnest(headers) AS header FROM ticket_files)
    LEFT JOIN {HEADER_MAPPING} ON raw_header = upper({clean("header")})
    GROUP BY folder, source_file
)"""

JOIN_FILE_COLUMNS = f"LEFT JOIN {FILE_COLUMNS} USING (folder, source_file)"


def has(column: str) -> str:
    """Return a SQL predicate for whether the row's file has ``column``. Requires ``JOIN_FILE_COLUMNS``."""
    return f"coalesce(list_contains(file_columns, '{column}'), false)"
