"""DuckDB reference SQL for the queries in :mod:`tabaudit.plans.retail.name_audits`."""

from tabaudit.plans.retail.consolidation_sql import CODE_NAMES
from tabaudit.plans.retail.detail_sheets_sql import PRODUCT_MASTER_EXTRACT_SQL
from tabaudit.plans.terms_sql import exact, join_first_n, junk, sum_amount, latest_value

_IS_INVALID_NAME = junk("item_name")
_LINES_WITH_CODE = "pos_detail WHERE item_code IS NOT NULL"

_ATTRIBUTE_VALUES = f"""(
    SELECT item_code, unnest(['item_name', 'system_name', 'category']) AS attribute,
           unnest([nullif(item_name, ''), nullif(system_name, ''), nullif(category, '')]) AS label
    FROM {_LINES_WITH_CODE}
)"""

NAME_REVIEW_LIST_SQL = f"""
WITH codes AS (
    SELECT item_code, count(DISTINCT item_name) FILTER (NOT {_IS_INVALID_NAME}) AS usable_count,
           count(DISTINCT item_name) FILTER ({_IS_INVALID_NAME}) AS junk_count,
           {join_first_n(f"list(DISTINCT item_name ORDER BY item_name) FILTER (NOT {_IS_INVALID_NAME})", 6)} AS usable_names,
           count(*) AS row_count, count(*) - count(item_name) AS blank_rows, count(DISTINCT period) AS months,
           min(period) AS first_period, max(period) AS last_period, min(category) AS category,
           {sum_amount("net")} AS net
    FROM {_LINES_WITH_CODE} GROUP BY item_code
)
SELECT item_code,
       CASE WHEN name_origin = 'none' THEN 'no_name' WHEN name_origin = 'system_name' THEN 'fallback_used'
            WHEN usable_count > 1 THEN 'several_names' WHEN junk_count > 0 THEN 'has_junk' END AS status,
       code_name AS final_name, name_origin AS origin, codes.* EXCLUDE (item_code)
FROM codes JOIN {CODE_NAMES} USING (item_code) WHERE status IS NOT NULL
"""

NAME_COLUMN_COMPARISON_SQL = f"""
WITH per_code AS (
    SELECT count(DISTINCT item_name) AS typed, count(DISTINCT system_name) AS office,
           count(*) FILTER (NOT {_IS_INVALID_NAME}) AS usable, sum({exact("net")}) AS net
    FROM {_LINES_WITH_CODE} GROUP BY item_code
)
SELECT * FROM (
    SELECT count(*) AS codes, count(*) FILTER (typed > 0) AS with_name, count(*) FILTER (office > 0) AS with_system,
           count(*) FILTER (typed = 0 AND office > 0) AS only_system,
           count(*) FILTER (typed = 0 AND office = 0) AS neither,
           {sum_amount("net", "typed = 0 AND office > 0")} AS only_system_net,
           {sum_amount("net", "typed = 0 AND office = 0")} AS neither_net,
           count(*) FILTER (usable = 0 AND office > 0) AS unusable_with_system,
           count(*) FILTER (typed > 1) AS multi_name, count(*) FILTER (office > 1) AS multi_system,
           coalesce(max(typed), 0) AS max_names, coalesce(max(office), 0) AS max_systems
    FROM per_code
)
POSITIONAL JOIN (
    SELECT count(*) FILTER (item_name = system_name) AS rows_equal,
           count(*) FILTER (item_name <> system_name) AS rows_differ,
           count(item_name) FILTER (system_name IS NULL) AS rows_only_name,
           count(system_name) FILTER (item_name IS NULL) AS rows_only_system,
           count(*) FILTER (coalesce(item_name, system_name) IS NULL) AS rows_neither
    FROM pos_detail
)
"""

NAME_RESCUE_SQL = f"""
WITH unnamed AS (
    SELECT item_code, count(*) FILTER (NOT {junk("system_name")}) > 0 AS has_system, count(*) AS row_count,
           {sum_amount("net")} AS net
    FROM {_LINES_WITH_CODE} GROUP BY item_code HAVING count(*) FILTER (NOT {_IS_INVALID_NAME}) = 0
)
SELECT item_code,
       CASE WHEN has_system THEN 'system_name' WHEN master_name IS NOT NULL THEN 'master' ELSE 'lost' END AS outcome,
       CASE WHEN outcome = 'master' THEN master_name END AS master_name, row_count, net
FROM unnamed LEFT JOIN ({PRODUCT_MASTER_EXTRACT_SQL}) USING (item_code)
"""

NAME_BACKFILL_POTENTIAL_SQL = f"""
SELECT item_code, if(count(item_name) > 0, 'fillable', 'orphan') AS status,
       count(*) - count(item_name) AS blank_rows, count(item_name) AS named_rows,
       {sum_amount("net", "item_name IS NULL")} AS blank_net
FROM pos_detail GROUP BY item_code HAVING blank_rows > 0
"""

JUNK_NAME_RANKING_SQL = f"""
SELECT item_name, (row_number() OVER (ORDER BY count(*) DESC, item_name))::INT AS junk_rank,
       count(*) AS row_count, count(DISTINCT item_code) AS codes, {sum_amount("net")} AS net
FROM pos_detail WHERE {_IS_INVALID_NAME} GROUP BY item_name QUALIFY junk_rank <= 20
"""

LATEST_NAME_IS_JUNK_SQL = f"""
SELECT * FROM (
    SELECT item_code, {latest_value("item_name")} AS latest_name, {latest_value("item_name", show="period")} AS latest_period,
           {latest_value("item_name", f"NOT {_IS_INVALID_NAME}")} AS better_name
    FROM {_LINES_WITH_CODE} GROUP BY item_code
)
WHERE {junk("latest_name")}
"""

MOST_NAME_VARIANTS_SQL = f"""
WITH codes AS (
    SELECT item_code, count(DISTINCT item_name) AS name_variants, count(DISTINCT system_name) AS system_variants,
           count(*) AS row_count, {sum_amount("net")} AS net
    FROM {_LINES_WITH_CODE} GROUP BY item_code HAVING name_variants > 4 OR system_variants > 4
),
commonest AS (
    SELECT item_code, list(system_name ORDER BY uses DESC, system_name) AS system_names
    FROM (SELECT item_code, system_name, count(*) AS uses FROM {_LINES_WITH_CODE} AND system_name IS NOT NULL GROUP BY ALL)
    GROUP BY item_code
)
SELECT item_code,
       (row_number() OVER (ORDER BY greatest(name_variants, system_variants) DESC, item_code))::INT AS variant_rank,
       name_variants, system_variants, row_count, net, {join_first_n("system_names", 5)} AS top_system_names
FROM codes LEFT JOIN commonest USING (item_code) QUALIFY variant_rank <= 30
"""

CODE_NAME_HISTORY_SQL = f"""
SELECT *, (row_number() OVER (
    PARTITION BY item_code ORDER BY net DESC, item_name NULLS FIRST, system_name NULLS FIRST
))::INT AS pair_rank
FROM (
    SELECT item_code, item_name, system_name, min(period) AS first_period, max(period) AS last_period,
           count(DISTINCT period) AS months, count(*) AS row_count, {sum_amount("net")} AS net
    FROM {_LINES_WITH_CODE} GROUP BY ALL
)
"""

ATTRIBUTE_DRIFT_SQL = f"""
SELECT item_code, attribute, count(DISTINCT label) AS variants, bool_or(label IS NULL) AS has_blank,
       if(variants = 1, 'blank_only', 'real_change') AS drift,
       {join_first_n("list(DISTINCT label ORDER BY label) FILTER (label IS NOT NULL)", 6)} AS examples
FROM {_ATTRIBUTE_VALUES} GROUP BY item_code, attribute HAVING count(DISTINCT coalesce(label, '')) > 1
"""

CODE_DEPENDENCY_CHECK_SQL = f"""
SELECT attribute, count(*) AS key_count, count(*) FILTER (variants > 1) AS ambiguous_keys,
       max(variants) AS max_variants, avg(variants) AS mean_variants
FROM (SELECT item_code, attribute, count(DISTINCT label) AS variants FROM {_ATTRIBUTE_VALUES} GROUP BY ALL)
GROUP BY attribute
"""

CATCH_ALL_CODE_NAMES_SQL = f"""
WITH uses AS (
    SELECT item_code, net, unnest(['item_name', 'system_name']) AS name_column, unnest([item_name, system_name]) AS name
    FROM pos_detail WHERE item_code IS NOT NULL
),
codes AS (
    SELECT name_column, item_code, count(DISTINCT name) AS variants, count(*) AS code_rows, {sum_amount("net")} AS code_net
    FROM uses WHERE name IS NOT NULL GROUP BY ALL HAVING variants > 5
)
SELECT name_column, item_code,
       (row_number() OVER (PARTITION BY name_column, item_code ORDER BY name_rows DESC, name))::INT AS name_rank,
       name, name_rows, dense_rank() OVER (PARTITION BY name_column ORDER BY variants DESC, item_code) AS code_rank,
       variants, code_rows, code_net
FROM (SELECT name_column, item_code, name, count(*) AS name_rows FROM uses WHERE name IS NOT NULL GROUP BY ALL)
JOIN codes USING (name_column, item_code) QUALIFY name_rank <= 3
"""
