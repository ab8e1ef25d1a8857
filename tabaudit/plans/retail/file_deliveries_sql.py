"""DuckDB reference SQL for the query in :mod:`tabaudit.plans.retail.file_deliveries`."""

from tabaudit.plans.retail.wide_tables_sql import (
    ACCEPTED_SHEETS,
    WIDE_WORKBOOK_INGEST_SQL,
)
from tabaudit.plans.terms_sql import is_period, sum_amount_columns

_METRICS = ("line_count", "first_period", "last_period", "qty", "gross", "net")

WIDE_SHEETS_TO_CHECKED_DELIVERIES_SQL = f"""
WITH lines AS (
    SELECT source_file, scope_name, count(DISTINCT (period, store_id, category, item_name)) AS line_count,
           min(period) AS first_period, max(period) AS last_period, {sum_amount_columns("qty", "gross", "net")}
    FROM ({WIDE_WORKBOOK_INGEST_SQL}) JOIN category_scopes USING (category) GROUP BY ALL
),
{ACCEPTED_SHEETS},
sound AS (
    SELECT source_file FROM accepted
    WHERE len(list_distinct(list_filter(header[6:5 + size], lambda label: {is_period("label")}))) = size
),
channels AS (
    SELECT source_file, scope_name, list_sort(list(DISTINCT coalesce(cells[2], ''))) AS found
    FROM trimmed_rows JOIN accepted USING (source_file) JOIN category_scopes ON category = cells[3]
    WHERE row_no > header_row GROUP BY ALL
)
SELECT source_file, scope_name, status,
       {", ".join(f"if(status = 'delivered', {metric}, NULL) AS {metric}" for metric in _METRICS)}
FROM (
    SELECT *, CASE WHEN source_file NOT IN (FROM sound) THEN 'bad_layout' WHEN line_count IS NULL THEN 'empty'
                   WHEN scope_name = 'beverages' AND found <> ['堂食', '外卖'] THEN 'bad_channels' ELSE 'delivered'
              END AS status
    FROM (SELECT DISTINCT source_file, scope_name FROM trimmed_rows, category_scopes)
    LEFT JOIN lines USING (source_file, scope_name) LEFT JOIN channels USING (source_file, scope_name)
)
"""
