"""DuckDB reference SQL for the final results of the streams in :mod:`tabaudit.streaming.sales`."""

from tabaudit.plans.retail.consolidation_sql import CODE_NAMES, MEASURE_SUMS

STREAM_DEDUPLICATED_TOTALS_SQL = f"""
SELECT period, count(*) AS row_count, {MEASURE_SUMS}
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM pos_detail) GROUP BY period
"""

STREAM_PRODUCT_NAMES_SQL = f"""
SELECT item_code, code_name AS item_name, name_origin,
       max(period) FILTER (code_name = if(name_origin = 'item_name', item_name, system_name)) AS name_period,
       count(*) AS row_count
FROM pos_detail JOIN {CODE_NAMES} USING (item_code) GROUP BY item_code, code_name, name_origin
"""
