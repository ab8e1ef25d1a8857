"""DuckDB reference SQL for the queries in :mod:`tabaudit.plans.tickets.numbering`."""

from tabaudit.plans.terms_sql import clean, trim
from tabaudit.plans.tickets.model_sql import RECORDS, JOIN_FILE_COLUMNS, has

_ALL_DIGITS = f"""(
    SELECT *, {trim("tkt_num")} AS spelling, repeat('0', greatest(13 - length(spelling), 0)) || spelling AS padded
    FROM ticket_records WHERE regexp_full_match(spelling, '[0-9]+')
)"""

_AIRLINE_SHARES = f"""
    if({has("tkt_stk")}, coalesce({clean("tkt_stk")}, '(blank)'), '(absent)') AS issuer,
    if({has("flight_carrier")}, coalesce({clean("flight_carrier")}, '(blank)'), '(absent)') AS carrier,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY folder) AS row_share
"""

TICKET_NUMBER_SHAPES_SQL = f"""
SELECT folder, source_file, length(spelling)::INT AS id_length,
       CASE WHEN regexp_full_match(spelling, '[0-9]+') THEN 'digits' WHEN contains(spelling, '.')
            THEN 'decimal_point' ELSE 'other' END AS id_form,
       count(*) AS row_count, count(DISTINCT spelling) AS distinct_ids,
       count(*) / sum(count(*)) OVER (PARTITION BY folder, source_file) AS row_share, id_length <> 13 AS off_width
FROM (SELECT folder, source_file, {clean("tkt_num")} AS spelling FROM ticket_records)
WHERE spelling IS NOT NULL GROUP BY 1, 2, 3, 4
"""

CHECK_DIGIT_RATES_SQL = f"""
WITH rates AS (
    SELECT folder, population, rule_no, count(*) AS tested, count(*) FILTER (holds) AS passed,
           passed / tested AS pass_rate
    FROM (
        SELECT folder, if(length(spelling) = 13, 'native', 'padded') AS population,
               unnest([1, 2, 3, 4, 5]) AS rule_no,
               unnest([whole // 10 % 7 = whole % 10, serial // 10 % 7 = whole % 10, serial % 7 = 0, whole % 7 = 0,
                       whole // 10 % 11 = whole % 10]) AS holds
        FROM (SELECT *, TRY_CAST(spelling AS BIGINT) AS whole, whole % 10000000000 AS serial
              FROM {_ALL_DIGITS} WHERE length(spelling) <= 13)
    )
    GROUP BY folder, population, rule_no
)
SELECT rates.*, CASE WHEN best IS NULL THEN 'no_baseline' WHEN best > 0.95 THEN 'holds' WHEN best < 0.5 THEN 'fails'
                     ELSE 'unclear' END AS verdict
FROM rates
LEFT JOIN (SELECT folder, max(pass_rate) AS best FROM rates WHERE population = 'native' GROUP BY ALL) USING (folder)
"""

TICKET_LEADING_ZERO_AUDIT_SQL = f"""
WITH spellings AS (
    SELECT DISTINCT folder, spelling, ltrim(spelling, '0') AS ticket, length(spelling) = 13 AS standard
    FROM {_ALL_DIGITS}
),
mixes AS (
    SELECT folder, count(*) FILTER (kinds = 2) AS mixed
    FROM (SELECT folder, count(DISTINCT standard) AS kinds FROM spellings GROUP BY folder, ticket) GROUP BY folder
),
in_both AS (
    SELECT a.folder AS folder_a, b.folder AS folder_b, bool_or(a.standard = b.standard) AS by_width,
           bool_or(a.spelling = b.spelling) AS by_text
    FROM spellings a JOIN spellings b ON a.ticket = b.ticket AND a.folder < b.folder
    GROUP BY a.folder, b.folder, a.ticket
)
SELECT folder_a, folder_b, count(*) AS shared, count(*) FILTER (by_width) AS same_width,
       count(*) FILTER (by_text) AS same_text, shared - same_width AS lost, lost / shared AS lost_share,
       min(a.mixed) AS mixed_a, min(b.mixed) AS mixed_b
FROM in_both JOIN mixes a ON a.folder = folder_a JOIN mixes b ON b.folder = folder_b GROUP BY folder_a, folder_b
"""

TICKET_PREFIX_EVIDENCE_SQL = f"""
SELECT folder, left(spelling, 3) AS raw_prefix, left(padded, 3) AS padded_prefix, {_AIRLINE_SHARES}
FROM {_ALL_DIGITS} {JOIN_FILE_COLUMNS} WHERE length(spelling) <> 13 GROUP BY 1, 2, 3, 4, 5
"""

TICKET_AIRLINE_MIX_SQL = f"""
SELECT folder, {_AIRLINE_SHARES} FROM {RECORDS} {JOIN_FILE_COLUMNS} GROUP BY 1, 2, 3
"""
