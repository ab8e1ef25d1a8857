"""DuckDB SQL equivalents of the queries in :mod:`tabaudit.plans.retail.gate`."""

from tabaudit.plans.terms_sql import (
    exact,
    sum_amount,
    sum_amount_columns,
    number,
    plain,
)

_MEASURES = ["qty", "gross", "net"]
_AMOUNTS = _MEASURES + [
    f"{measure}_{channel}"
    for measure in _MEASURES
    for channel in ("dine_in", "delivery")
]

_DELIVERED = f"""
delivered AS (
    SELECT source_file, sheet_no, row_no,
           list_transform([period, store_id, category, item_name], lambda part: {plain("part")}) AS row_key,
           {", ".join(f"{exact(amount)} AS {amount}" for amount in _AMOUNTS)}
    FROM delivered_rows WHERE coalesce(period, store_id, category, item_name) IS NOT NULL
)"""

_MONTH_TOTALS = f"""
{_DELIVERED},
beverages AS (SELECT {plain("category")} AS category FROM category_scopes WHERE scope_name = 'beverages'),
sheet AS (
    SELECT source_file, row_no, list_transform(cells, lambda cell: {plain("cell")}) AS cells
    FROM sheet_rows SEMI JOIN delivered USING (source_file) WHERE dataset = 'wide' AND sheet_no = 1
),
headers AS (
    SELECT source_file, cells AS header,
           greatest(list_max(list_transform(cells, lambda cell, place: if(cell <> '', place, 0))) - 5, 0) // 3 AS size
    FROM sheet WHERE row_no = 3
),
source_rows AS (SELECT * FROM sheet WHERE row_no > 3 AND cells[3] IN (SELECT category FROM beverages)),
source_columns AS (
    SELECT source_file, header[5 + place] AS period, measure,
           5 + place + size * (list_position({_MEASURES}, split_part(measure, '_', 1)) - 1) AS col_no,
           CASE WHEN measure LIKE '%dine_in' THEN '堂食' WHEN measure LIKE '%delivery' THEN '外卖' END AS channel
    FROM (SELECT *, unnest({_AMOUNTS}) AS measure
          FROM (SELECT *, unnest(generate_series(1, size)) AS place FROM headers))
),
source_totals AS (
    SELECT source_file, period, measure, true AS in_header,
           sum({exact(number("cells[col_no]"))}) FILTER (channel IS NULL OR cells[2] = channel) AS amount
    FROM source_columns LEFT JOIN source_rows USING (source_file) GROUP BY ALL
),
delivered_totals AS (
    SELECT source_file, row_key[1] AS period, measure, sum(amount) AS amount
    FROM (SELECT *, unnest({_AMOUNTS}) AS measure, unnest([{", ".join(_AMOUNTS)}]) AS amount FROM delivered)
    SEMI JOIN headers USING (source_file) GROUP BY ALL
),
month_totals AS (
    SELECT source_file, period, measure, in_header, coalesce(source_totals.amount, 0) AS source_sum,
           coalesce(delivered_totals.amount, 0) AS delivered_sum
    FROM source_totals FULL JOIN delivered_totals USING (source_file, period, measure)
)"""

DELIVERY_ORDER_CHECK_SQL = f"""
WITH {_DELIVERED}
SELECT source_file, sheet_no, row_no, if(row_key = lag(row_key) OVER one_file, 'duplicate', 'out_of_order') AS fault,
       lag(sheet_no) OVER one_file AS previous_sheet_no, lag(row_no) OVER one_file AS previous_row_no
FROM delivered WINDOW one_file AS (PARTITION BY source_file ORDER BY sheet_no, row_no)
QUALIFY row_key <= lag(row_key) OVER one_file
"""

DELIVERY_SPLIT_FAULTS_SQL = f"""
WITH {_DELIVERED}
SELECT source_file, sheet_no, row_no, measure, round(whole, 2)::DOUBLE AS total, round(parts, 2)::DOUBLE AS channel_sum
FROM (
    SELECT *, unnest({_MEASURES}) AS measure, unnest([qty, gross, net]) AS whole,
           unnest([qty_dine_in + qty_delivery, gross_dine_in + gross_delivery, net_dine_in + net_delivery]) AS parts
    FROM delivered
)
WHERE abs(whole - parts) > 0.005
"""

DELIVERY_QUALITY_RULES_SQL = f"""
WITH {_DELIVERED}
SELECT source_file, rule_name, count(*) FILTER (broken) AS violations, violations / count(*) AS row_share,
       {sum_amount("net", "broken")} AS net
FROM (
    SELECT source_file, net,
           unnest(['blank_name', 'negative_qty', 'negative_gross', 'negative_net', 'all_zero', 'net_above_gross',
                   'zero_qty_with_amount']) AS rule_name,
           unnest([row_key[4] = '', qty < 0, gross < 0, net < 0, qty = 0 AND gross = 0 AND net = 0,
                   net - gross > 0.005, qty = 0 AND (abs(gross) > 0.005 OR abs(net) > 0.005)]) AS broken
    FROM delivered
)
GROUP BY source_file, rule_name
"""

DELIVERY_MONTH_RECONCILIATION_SQL = f"""
WITH {_MONTH_TOTALS}
SELECT source_file, period, measure, round(source_sum, 2)::DOUBLE AS source_total,
       round(delivered_sum, 2)::DOUBLE AS delivered_total,
       CASE WHEN in_header IS NULL THEN 'extra_month' WHEN abs(source_total - delivered_total) > 0.005
            THEN 'mismatch' ELSE 'match' END AS status
FROM month_totals
"""

DELIVERY_GATE_SQL = f"""
WITH {_MONTH_TOTALS},
own AS (
    SELECT source_file, count(*) AS row_count, count(fault) AS order_faults, count(unbalanced) AS split_faults,
           count(*) FILTER (row_key[3] NOT IN (SELECT category FROM beverages)) AS stray_category_rows
    FROM delivered
    LEFT JOIN ({DELIVERY_ORDER_CHECK_SQL}) USING (source_file, sheet_no, row_no)
    LEFT JOIN (SELECT DISTINCT source_file, sheet_no, row_no, true AS unbalanced FROM ({DELIVERY_SPLIT_FAULTS_SQL}))
        USING (source_file, sheet_no, row_no)
    GROUP BY source_file
),
channels AS (
    SELECT source_file, count(*) FILTER (cells[2] NOT IN ('堂食', '外卖')) AS stray_channel_rows
    FROM headers LEFT JOIN source_rows USING (source_file) GROUP BY source_file
),
months AS (
    SELECT source_file, count(DISTINCT period) FILTER (in_header IS NULL) AS extra_months,
           count(*) FILTER (in_header AND abs(source_sum - delivered_sum) > 0.005) AS mismatches
    FROM headers LEFT JOIN month_totals USING (source_file) GROUP BY source_file
)
SELECT own.*, mismatches IS NOT NULL AS source_found, stray_channel_rows, extra_months, mismatches,
       source_found AND order_faults + split_faults + stray_category_rows + stray_channel_rows + extra_months
           + mismatches = 0 AS passed
FROM own LEFT JOIN channels USING (source_file) LEFT JOIN months USING (source_file)
"""

_SOURCE_CELLS = f"""
{_MONTH_TOTALS},
source_cells AS (
    SELECT source_file, row_no, cells, header[5 + place] AS period,
           {number("cells[5 + place]")} AS qty, {number("cells[5 + place + size]")} AS gross,
           {number("cells[5 + place + 2 * size]")} AS net
    FROM source_rows
    JOIN (SELECT *, unnest(generate_series(1, size) || [NULL]) AS place FROM headers) USING (source_file)
)"""

DELIVERY_GATE_EVIDENCE_SQL = f"""
WITH {_SOURCE_CELLS},
findings AS (
    SELECT source_file, 'stray_channel' AS finding, cells[2] AS finding_value, count(DISTINCT row_no) AS row_count,
           {sum_amount_columns(*_MEASURES)}
    FROM source_cells WHERE cells[2] NOT IN ('堂食', '外卖') GROUP BY ALL
    UNION ALL
    SELECT source_file, 'stray_category', row_key[3], count(*), {sum_amount_columns(*_MEASURES)}
    FROM delivered WHERE row_key[3] NOT IN (FROM beverages) GROUP BY ALL
    UNION ALL
    SELECT source_file, 'blank_name', '', count(*), {sum_amount_columns(*_MEASURES)}
    FROM delivered WHERE row_key[4] = '' GROUP BY ALL
    UNION ALL
    SELECT source_file, 'missing_category', category, 0, 0, 0, 0
    FROM (SELECT source_file, category FROM delivered, beverages EXCEPT SELECT source_file, row_key[3] FROM delivered)
)
SELECT findings.*, {", ".join(
    f"if(finding = 'blank_name', findings.{measure} / nullif(whole.{measure}, 0), NULL) AS {measure}_share" for measure in _MEASURES
)}
FROM findings
JOIN (SELECT source_file, {sum_amount_columns(*_MEASURES)} FROM delivered GROUP BY ALL) whole USING (source_file)
"""

DELIVERY_LINE_DIFFERENCES_SQL = f"""
WITH {_SOURCE_CELLS},
signed AS (
    SELECT source_file, row_key, true AS is_delivered, {", ".join(_AMOUNTS)}
    FROM delivered SEMI JOIN headers USING (source_file)
    UNION ALL
    SELECT source_file, [period, cells[1], cells[3], cells[5]], false,
           {", ".join(f"-{exact(measure)}" for measure in _MEASURES)},
           {", ".join(f"if(cells[2] = '{label}', -{exact(measure)}, 0)" for measure in _MEASURES for label in ("堂食", "外卖"))}
    FROM source_cells WHERE coalesce(qty, gross, net) IS NOT NULL
),
lines AS (
    SELECT source_file, row_key, count(*) AS both_counts, count(*) FILTER (is_delivered) AS delivered_count,
           {" + ".join(f"(abs(sum({amount})) > 0.005)::INT" for amount in _AMOUNTS)} AS differing_columns,
           {", ".join(f"{sum_amount(measure)} AS {measure}_difference" for measure in _MEASURES)}
    FROM signed GROUP BY ALL
)
SELECT source_file, row_key[1] AS period, row_key[2] AS store_id, row_key[3] AS category, row_key[4] AS item_name,
       CASE WHEN delivered_count = 0 THEN 'missing' WHEN delivered_count = both_counts THEN 'extra'
            WHEN delivered_count > 1 THEN 'repeated' WHEN differing_columns > 0 THEN 'changed' END AS fault,
       * EXCLUDE (source_file, row_key, both_counts)
FROM lines WHERE fault IS NOT NULL
"""
