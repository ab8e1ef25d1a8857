"""DuckDB reference SQL for the final result of the stream in :mod:`tabaudit.streaming.departures`."""

from tabaudit.plans.tickets.model_sql import RECORDS

STREAM_REPEAT_DEPARTURES_SQL = f"""
SELECT ticket AS ticket_key, flight, flight_day, count(*) AS row_count, count(DISTINCT folder) AS folders,
       count(DISTINCT [folder, source_file]) AS files
FROM {RECORDS} WHERE ticket <> '0' GROUP BY ALL HAVING count(*) > 1
"""
