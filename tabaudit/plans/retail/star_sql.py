"""DuckDB reference SQL for the queries in :mod:`tabaudit.plans.retail.star`."""

from tabaudit.plans.retail.consolidation_sql import (
    CLEAN_LINES,
    CODE_NAMES,
    MEASURE_SUMS,
)
from tabaudit.plans.terms_sql import is_period, month_start, latest_value

STAR_SCHEMA_EXPORT_SQL = f"""
SELECT store_id, channel, item_code, period, {month_start("period")} AS month_start, {MEASURE_SUMS},
       count(*) AS detail_rows
FROM {CLEAN_LINES} GROUP BY ALL
"""

PRODUCT_DIMENSION_SQL = f"""
WITH codes AS (
    SELECT item_code, count(DISTINCT coalesce(category, '')) AS categories, max(category) AS category
    FROM pos_detail GROUP BY item_code
)
SELECT item_code, code_name AS item_name, coalesce(name_origin, 'none') AS name_origin,
       CASE WHEN categories = 1 THEN nullif(category, '') END AS category, categories,
       categories > 1 AS is_conflict
FROM codes LEFT JOIN {CODE_NAMES} USING (item_code)
"""

STORE_DIMENSION_SQL = f"""
SELECT store_id, {latest_value("store_name")} AS store_name, {latest_value("city")} AS city, {latest_value("company")} AS company
FROM pos_detail WHERE store_id IS NOT NULL GROUP BY store_id
"""

DATE_DIMENSION_SQL = f"""
SELECT DISTINCT period, {month_start("period")} AS month_start, year(month_start)::INT AS year_no,
       month(month_start)::INT AS month_no, '第' || quarter(month_start) || '季' AS quarter_label
FROM pos_detail WHERE {is_period("period")}
"""

STAR_CITY_QUARTER_TOTALS_SQL = f"""
SELECT store.city, store.company, year({month_start("period")})::INT AS year_no,
       quarter({month_start("period")})::INT AS quarter_no, count(DISTINCT store_id) AS stores,
       count(*) AS detail_rows, {MEASURE_SUMS}
FROM pos_detail LEFT JOIN ({STORE_DIMENSION_SQL}) store USING (store_id) GROUP BY 1, 2, 3, 4
"""
