"""DuckDB SQL equivalents of the queries in :mod:`tabaudit.plans.retail.consolidation`."""

from tabaudit.plans.terms_sql import (
    clean,
    junk,
    sum_amount,
    sum_amount_columns,
    latest_value,
    plain,
)

MEASURE_SUMS = sum_amount_columns("qty", "gross", "net")

CHANNEL_MAP_LOAD_SQL = f"""
SELECT orig, CASE WHEN count(DISTINCT target) = 1 THEN min(target) END AS mapped, count(*) AS entries,
       count(DISTINCT target) AS targets, count(DISTINCT target) > 1 AS is_conflict
FROM (
    SELECT CASE WHEN {plain("orig")} NOT IN ('', '(空白)', '（空白）', '<空白>', '空白') THEN {plain("orig")} END
               AS orig,
           {clean("mapped")} AS target
    FROM channel_map
)
WHERE target IS NOT NULL GROUP BY orig
"""

LINES_WITH_TARGET = f"""(
    SELECT line.*, lookup.mapped AS target
    FROM pos_detail line
    LEFT JOIN ({CHANNEL_MAP_LOAD_SQL}) lookup ON coalesce(lookup.orig, '') = {plain("line.channel")}
)"""

CODE_NAMES = f"""(
    SELECT item_code,
           {latest_value("item_name", f"NOT {junk('item_name')}")} AS typed_name,
           {latest_value("system_name", f"NOT {junk('system_name')}")} AS office_name,
           coalesce(typed_name, office_name) AS code_name,
           CASE WHEN typed_name IS NOT NULL THEN 'item_name' WHEN office_name IS NOT NULL THEN 'system_name'
                ELSE 'none' END AS name_origin
    FROM pos_detail WHERE item_code IS NOT NULL GROUP BY item_code
)"""

CLEAN_LINES = f"""(
    SELECT line.* REPLACE (coalesce(target, channel) AS channel, code_name AS item_name)
    FROM {LINES_WITH_TARGET} line LEFT JOIN {CODE_NAMES} USING (item_code)
)"""

CONSOLIDATE_MONTHLY_SQL = f"""
SELECT store_id, channel, category, item_code, item_name, period, {MEASURE_SUMS}, count(*) AS detail_rows
FROM {CLEAN_LINES} GROUP BY ALL
"""

CONSOLIDATE_DEDUPLICATED_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY period, date_raw, store_name, store_id, city, company, channel, item_code, category,
                     item_name, system_name, spec, qty, gross, net, discount
    ) = 1 AS kept
    FROM pos_detail
)
SELECT store_id, channel, item_code, period,
       {sum_amount("qty", "kept")} AS qty, {sum_amount("gross", "kept")} AS gross, {sum_amount("net", "kept")} AS net,
       count(*) FILTER (kept) AS detail_rows, count(*) FILTER (NOT kept) AS removed_rows,
       {sum_amount("net", "NOT kept")} AS removed_net
FROM numbered GROUP BY ALL
"""

CHANNEL_MAPPING_COVERAGE_SQL = f"""
SELECT target IS NOT NULL AS is_mapped, coalesce(target, till_channel) AS channel,
       count(DISTINCT coalesce(till_channel, '')) AS originals, count(*) AS row_count, {sum_amount("net")} AS net
FROM (SELECT target, {clean("channel")} AS till_channel, net FROM {LINES_WITH_TARGET}) GROUP BY 1, 2
"""
