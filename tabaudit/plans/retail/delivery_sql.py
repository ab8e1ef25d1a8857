"""DuckDB SQL equivalents of the queries in :mod:`tabaudit.plans.retail.delivery`."""

from tabaudit.plans.retail.consolidation_sql import CLEAN_LINES, MEASURE_SUMS
from tabaudit.plans.retail.wide_tables_sql import IN_CALENDAR, WIDE_TO_LONG_SQL
from tabaudit.plans.terms_sql import sum_amount

_KEYS = "period, store_id, category, item_name"
_LINE_NO = "row_number() OVER (ORDER BY period, store_id NULLS FIRST, category NULLS FIRST, item_name NULLS FIRST)"
_CHANNEL_SUMS = ", ".join(
    sum_amount(measure, f"channel = '{channel}'") + f" AS {measure}_{suffix}"
    for measure in ("qty", "gross", "net")
    for suffix, channel in (("dine_in", "堂食"), ("delivery", "外卖"))
)

SKU_ROWS = (
    f"(SELECT {_KEYS}, {MEASURE_SUMS} FROM ({WIDE_TO_LONG_SQL}) GROUP BY {_KEYS})"
)


def in_scope(scope: str) -> str:
    """Return a SQL predicate that checks whether the row's category belongs to ``scope``."""
    return f"category IN (SELECT category FROM category_scopes WHERE scope_name = '{scope}')"


SKU_MONTHLY_BEVERAGES_SQL = f"""
SELECT {_KEYS}, {_LINE_NO} AS line_no, {MEASURE_SUMS}, {_CHANNEL_SUMS}
FROM ({WIDE_TO_LONG_SQL}) WHERE {in_scope("beverages")} GROUP BY {_KEYS}
"""

SKU_MONTHLY_MERCHANDISE_SQL = f"""
SELECT {_KEYS}, {_LINE_NO} AS line_no, {MEASURE_SUMS}
FROM ({WIDE_TO_LONG_SQL}) WHERE {in_scope("merchandise")} GROUP BY {_KEYS}
"""

DETAIL_TO_SKU_DELIVERY_SQL = f"""
SELECT {_KEYS}, {MEASURE_SUMS}, {_CHANNEL_SUMS}
FROM {CLEAN_LINES} WHERE {in_scope("beverages")} AND {IN_CALENDAR} GROUP BY {_KEYS}
"""

DELIVERY_PART_PLAN_SQL = f"""
WITH RECURSIVE months AS MATERIALIZED (
    SELECT period, count(*) AS month_rows, row_number() OVER (ORDER BY period) AS place
    FROM {SKU_ROWS} WHERE {in_scope("beverages")} GROUP BY period
),
packed AS (
    SELECT unnest([500, 50000, 1048571])::BIGINT AS row_cap, place, 1 AS part_no, month_rows AS filled
    FROM months WHERE place = 1
    UNION ALL
    SELECT row_cap, months.place, if(filled + month_rows > row_cap, part_no + 1, part_no),
           if(filled + month_rows > row_cap, month_rows, filled + month_rows)
    FROM packed JOIN months ON months.place = packed.place + 1
)
SELECT row_cap, period, month_rows, part_no, min(period) OVER piece || '~' || max(period) OVER piece AS part_name,
       (sum(month_rows) OVER piece)::BIGINT AS part_rows
FROM packed JOIN months USING (place) WINDOW piece AS (PARTITION BY row_cap, part_no)
"""
