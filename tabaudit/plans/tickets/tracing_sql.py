"""DuckDB SQL equivalents of the queries in :mod:`tabaudit.plans.tickets.tracing`."""

from tabaudit.plans.terms_sql import day, normalize_id, sum_amount, number, plain
from tabaudit.plans.tickets.intake_sql import TICKET_SHEETS_CONFORM_SQL
from tabaudit.plans.tickets.model_sql import RECORDS

NEW_TICKET_EXPORT_SCREENING_SQL = f"""
WITH fresh AS (
    SELECT source_file, ticket_key AS ticket, coalesce(flight_no, '') AS flight, coalesce(flight_day, '') AS flight_day
    FROM ({TICKET_SHEETS_CONFORM_SQL})
),
known AS (FROM fresh UNION SELECT NULL, ticket, flight, flight_day FROM {RECORDS}),
matches AS (
    SELECT own.source_file, own.ticket, count(other.ticket) > 0 AS seen,
           count(*) FILTER (own.flight_day = other.flight_day) > 0 AS on_day,
           count(*) FILTER (own.flight_day = other.flight_day AND own.flight = other.flight) > 0 AS on_flight
    FROM (SELECT DISTINCT * FROM fresh) own
    LEFT JOIN known other ON own.ticket = other.ticket AND own.source_file IS DISTINCT FROM other.source_file
    GROUP BY ALL
)
SELECT source_file, row_count, count(ticket) AS tickets, count(*) FILTER (on_flight) AS same_departure,
       count(*) FILTER (on_day AND NOT on_flight) AS same_day, count(*) FILTER (seen AND NOT on_day) AS different_days,
       count(ticket) FILTER (NOT seen) AS unseen
FROM matches JOIN (SELECT source_file, count(*) AS row_count FROM fresh GROUP BY ALL) USING (source_file) GROUP BY ALL
"""

ADJUSTMENT_VERIFICATION_SQL = f"""
WITH charges AS (
    SELECT folder, details_file, row_no, {normalize_id("tkt_num")} AS ticket, {plain("flight_no")} AS flight,
           {day("flight_date")} AS flight_day, {number("total_amount")} AS charged
    FROM flagged_rows WHERE starts_with({plain("proposed_adjustment")}, 'Adjust')
),
traced AS (
    SELECT charges.folder, details_file, charges.row_no, ticket, charged,
           count(*) FILTER (charges.flight = known.flight) AS same,
           count(*) FILTER (charges.flight <> known.flight) AS other
    FROM charges LEFT JOIN {RECORDS} known USING (ticket, flight_day) GROUP BY ALL
)
SELECT folder, details_file,
       CASE WHEN coalesce(ticket, '0') = '0' THEN 'no_ticket' WHEN same = 0 THEN 'not_found'
            WHEN same > 1 THEN 'repeated' WHEN other > 0 THEN 'same_day' ELSE 'single' END AS evidence,
       count(*) AS row_count, {sum_amount("charged")} AS amount
FROM traced GROUP BY ALL
"""
