"""DuckDB SQL equivalents of the queries in :mod:`tabaudit.plans.retail.categories`."""

from tabaudit.plans.retail.consolidation_sql import MEASURE_SUMS
from tabaudit.plans.retail.delivery_sql import SKU_ROWS, in_scope
from tabaudit.plans.retail.wide_tables_sql import WIDE_TO_LONG_SQL
from tabaudit.plans.terms_sql import SPACE, sum_amount

_CATEGORY_TOTALS = (
    f"(SELECT category, {MEASURE_SUMS} FROM ({WIDE_TO_LONG_SQL}) GROUP BY category)"
)
_CODE = rf"nullif(regexp_extract(category, '^{SPACE}*(\p{{Nd}}+)', 1), '')"

CATEGORY_SURVEY_SQL = f"""
WITH counts AS (
    SELECT category, scope_name, count(*) AS sku_rows, count(DISTINCT store_id) AS stores,
           count(DISTINCT item_name) AS names, min(period) AS first_period, max(period) AS last_period,
           count(DISTINCT period) AS active_months, 42 - active_months AS missing_months,
           count(*) FILTER (coalesce(item_name, '') = '') AS blank_name_rows,
           count(*) FILTER (qty < 0) AS negative_qty_rows,
           count(*) FILTER (gross < 0 OR net < 0) AS negative_amount_rows,
           count(*) FILTER (qty = 0 AND gross = 0 AND net = 0) AS all_zero_rows,
           count(*) FILTER (net > gross) AS net_above_gross_rows
    FROM {SKU_ROWS} LEFT JOIN category_scopes USING (category) GROUP BY category, scope_name
)
SELECT counts.*, qty, gross, net
FROM counts JOIN {_CATEGORY_TOTALS} sums ON sums.category IS NOT DISTINCT FROM counts.category
"""

WIDE_CATEGORY_INVENTORY_SQL = f"""
WITH counts AS (
    SELECT category, count(*) AS wide_rows, count(*) / sum(count(*)) OVER () AS row_share,
           count(DISTINCT store_id) AS stores, count(DISTINCT item_code) AS codes,
           count(DISTINCT item_name) AS names,
           count(*) FILTER (coalesce('' IN (store_id, channel, category, item_code, item_name), true))
               AS blank_key_rows
    FROM wide_monthly GROUP BY category
)
SELECT counts.*, coalesce(qty, 0) AS qty, coalesce(gross, 0) AS gross, coalesce(net, 0) AS net
FROM counts LEFT JOIN {_CATEGORY_TOTALS} sums ON sums.category IS NOT DISTINCT FROM counts.category
"""

MERCHANDISE_MONTH_COVERAGE_SQL = f"""
WITH seen AS (
    SELECT period, count(*) AS row_count, row_number() OVER (ORDER BY count(*), period) AS thinness
    FROM {SKU_ROWS} WHERE {in_scope("merchandise")} GROUP BY period
)
SELECT period, coalesce(row_count, 0) AS row_count,
       CASE WHEN thinness IS NULL THEN 'missing' WHEN thinness <= 5 THEN 'thinnest' ELSE 'present' END AS status
FROM (SELECT strftime(DATE '2023-01-01' + to_months(range::INT), '%Y-%m') AS period FROM range(42))
LEFT JOIN seen USING (period)
"""

CATEGORY_CODE_GAPS_SQL = f"""
WITH wanted AS (SELECT {_CODE} AS code FROM category_scopes WHERE scope_name = 'merchandise'),
done AS (SELECT {_CODE} AS code FROM category_scopes WHERE scope_name = 'beverages')
SELECT *, CASE WHEN category_code IN (SELECT code FROM wanted) THEN 'wanted'
               WHEN category_code IN (SELECT code FROM done) THEN 'done'
               WHEN category_code BETWEEN (SELECT min(code) FROM wanted) AND (SELECT max(code) FROM wanted)
               THEN 'gap' ELSE 'outside' END AS code_status
FROM (SELECT category, {_CODE} AS category_code, count(*) AS wide_rows FROM wide_monthly GROUP BY category)
WHERE category_code IS NOT NULL
"""

CHANNEL_DOMAIN_CHECK_SQL = """
WITH scoped AS (SELECT scope_name, channel FROM wide_monthly LEFT JOIN category_scopes USING (category)),
counts AS (
    SELECT scope_name, channel, sum(weight)::BIGINT AS wide_rows,
           CASE WHEN wide_rows = 0 THEN 'absent' WHEN channel IN ('堂食', '外卖') THEN 'expected'
                ELSE 'unexpected' END AS status
    FROM (SELECT *, 1 AS weight FROM scoped UNION ALL SELECT scope_name, unnest(['堂食', '外卖']), 0 FROM scoped)
    GROUP BY scope_name, channel
)
SELECT scope_name, channel, wide_rows, wide_rows / sum(wide_rows) OVER one_scope AS row_share, status,
       bool_and(status = 'expected') OVER one_scope AS scope_passes
FROM counts WINDOW one_scope AS (PARTITION BY scope_name)
"""

SHARED_NAME_COLLAPSE_SQL = """
SELECT category, item_name, count(DISTINCT item_code) AS codes, count(*) AS wide_rows,
       count(DISTINCT [store_id]) AS collapsed_rows, wide_rows / collapsed_rows AS rows_per_key
FROM wide_monthly GROUP BY category, item_name HAVING codes > 1
"""

DELIVERY_GRAIN_COLLAPSE_SQL = """
SELECT scope_name, count(*) AS wide_rows, count(DISTINCT [store_id, category, item_name]) AS delivery_keys,
       wide_rows / delivery_keys AS rows_per_key, max(size) AS max_rows
FROM (SELECT *, count(*) OVER (PARTITION BY store_id, category, item_name) AS size FROM wide_monthly)
LEFT JOIN category_scopes USING (category) GROUP BY scope_name
"""

TOP_NAMES_PER_CATEGORY_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY qty DESC, item_name NULLS FIRST) AS place
    FROM (SELECT category, item_name, {sum_amount("qty")} AS qty FROM ({WIDE_TO_LONG_SQL}) GROUP BY ALL)
)
SELECT category, least(place, 6)::INT AS name_rank, if(place <= 5, item_name, NULL) AS item_name,
       count(*) AS names, {sum_amount("qty")} AS qty
FROM ranked GROUP BY 1, 2, 3
"""

DELIVERY_CAPACITY_REPORT_SQL = f"""
SELECT scope_name, sales_year, count(*) AS sku_rows, 1048571 - sku_rows AS headroom, headroom >= 0 AS fits
FROM (SELECT scope_name, period[1:4]::INT AS sales_year FROM {SKU_ROWS} JOIN category_scopes USING (category))
GROUP BY CUBE (scope_name, sales_year) HAVING count(*) > 0
"""
