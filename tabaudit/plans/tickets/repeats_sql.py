"""DuckDB reference SQL for the queries in :mod:`tabaudit.plans.tickets.repeats`."""

from tabaudit.plans.terms_sql import clean, number, sum_counts
from tabaudit.plans.tickets.model_sql import RECORDS, JOIN_FILE_COLUMNS, has

TICKET_DETECTION_HOLES_SQL = f"""
WITH kinds AS (SELECT *, {has("coupon_number")} AS coupon FROM {RECORDS} {JOIN_FILE_COLUMNS}),
tickets AS (SELECT folder, count(DISTINCT coupon) AS n FROM kinds WHERE ticket IS NOT NULL GROUP BY folder, ticket),
flights AS (
    SELECT folder, count(DISTINCT flight_day) AS n FROM kinds
    WHERE NOT coupon AND ticket IS NOT NULL AND flight <> '' GROUP BY folder, ticket, flight
),
sold_together AS (
    SELECT folder, count(DISTINCT [flight, flight_day]) AS n FROM kinds
    WHERE ticket IS NOT NULL AND ticket_set IS NOT NULL GROUP BY folder, ticket_set
)
SELECT *,
       (SELECT count(*) FROM tickets WHERE folder = counts.folder AND n > 1) AS split_tickets,
       (SELECT count(*) FROM flights WHERE folder = counts.folder) AS ticket_flights,
       (SELECT count(*) FROM flights WHERE folder = counts.folder AND n > 1) AS multi_day_ticket_flights,
       (SELECT count(*) FROM sold_together WHERE folder = counts.folder) AS ticket_sets,
       (SELECT count(*) FROM sold_together WHERE folder = counts.folder AND n > 1) AS multi_flight_sets
FROM (
    SELECT folder, count(*) FILTER (coupon) AS coupon_rows, count(*) FILTER (NOT coupon) AS plain_rows
    FROM kinds GROUP BY folder
) counts
"""

TICKET_FOLDER_OVERLAP_SQL = f"""
WITH legs AS (
    SELECT DISTINCT folder, ticket, flight, flight_day, {clean("flight_dep_station")} AS origin,
           {clean("flight_arr_station")} AS destination
    FROM {RECORDS} WHERE ticket IS NOT NULL
),
sizes AS (SELECT folder, count(DISTINCT ticket) AS tickets FROM legs GROUP BY folder),
in_both AS (
    SELECT a.folder AS folder_a, b.folder AS folder_b, bool_or(a.flight_day = b.flight_day) AS on_day,
           bool_or(a.flight_day = b.flight_day AND a.flight = b.flight) AS on_flight,
           bool_or(a.flight_day = b.flight_day AND a.origin = b.origin AND a.destination = b.destination) AS on_route
    FROM legs a JOIN legs b ON a.ticket = b.ticket AND a.folder < b.folder GROUP BY a.folder, b.folder, a.ticket
)
SELECT folder_a, folder_b, a.tickets AS tickets_a, b.tickets AS tickets_b, count(*) AS shared,
       count(*) FILTER (on_flight) AS same_departure, count(*) FILTER (on_day AND NOT on_flight) AS same_day,
       count(*) FILTER (NOT on_day) AS different_days, count(*) FILTER (on_route) AS same_route,
       count(*) FILTER (on_route AND NOT on_flight) AS route_only
FROM in_both JOIN sizes a ON a.folder = folder_a JOIN sizes b ON b.folder = folder_b GROUP BY ALL
"""

TICKET_SYSTEM_OVERLAP_SQL = f"""
WITH legs AS (
    SELECT DISTINCT CASE WHEN source_file ILIKE '%legacy%' THEN 1 WHEN source_file ILIKE '%ledger%' THEN 2 END AS side,
           ticket, flight, flight_day
    FROM {RECORDS}
),
in_both AS (
    SELECT a.ticket, CASE WHEN bool_or(a.flight_day = b.flight_day AND a.flight = b.flight) THEN 'same_departure'
                          WHEN bool_or(a.flight_day = b.flight_day) THEN 'same_day'
                          ELSE 'different_days' END AS overlap_class
    FROM legs a JOIN legs b ON a.ticket = b.ticket AND a.side < b.side GROUP BY a.ticket
)
SELECT overlap_class, count(ticket) AS tickets, count(ticket) / nullif(sum(count(ticket)) OVER (), 0) AS ticket_share
FROM (VALUES ('same_departure'), ('same_day'), ('different_days')) classes(overlap_class)
LEFT JOIN in_both USING (overlap_class) GROUP BY overlap_class
"""

TICKET_SET_CLASSES_SQL = f"""
SELECT folder, set_class, count(*) AS set_count, {sum_counts("size")} AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY folder) AS set_share
FROM (
    SELECT folder, count(*) AS size,
           CASE WHEN count(DISTINCT [flight, flight_day]) = 1 THEN 'duplicate'
                WHEN count(DISTINCT flight_day) = 1 THEN 'connection' ELSE 'independent' END AS set_class
    FROM {RECORDS} WHERE ticket_set IS NOT NULL GROUP BY folder, ticket_set HAVING size > 1
)
GROUP BY folder, set_class
"""

TRANSFER_GAP_HISTOGRAM_SQL = f"""
SELECT folder, trunc(gap)::INT AS gap_days, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY folder) AS row_share
FROM (
    SELECT folder, CASE WHEN {has("gap_scheduled")} THEN {number("gap_scheduled")}
                        WHEN {has("gap_flown")} THEN {number("gap_flown")} END AS gap
    FROM ticket_records {JOIN_FILE_COLUMNS}
)
WHERE gap > -1 AND gap < 40 GROUP BY 1, 2
"""
