"""DuckDB SQL equivalents of the queries in :mod:`tabaudit.plans.tickets.taxes`."""

from tabaudit.plans.terms_sql import clean, exact, sum_amount, number
from tabaudit.plans.tickets.model import EXTRA_COLUMNS
from tabaudit.plans.tickets.model_sql import RECORDS, HEADER_MAPPING

AMOUNTS_DIFFER = f"collected + declared IS NOT NULL AND abs({exact('collected')} - {exact('declared')}) > 0.005"

_OUTLIERS = f"""(
    SELECT *, collected / nullif(declared, 0) AS ratio,
           if(ratio < 100, floor(10 * ratio + 0.5) / 10, floor(ratio / 10 + 0.5) * 10) AS bucket
    FROM {RECORDS} WHERE collected > 260
)"""

_CONTEXT_COLUMNS = [
    "flight_yearmonth",
    "category",
    "office_id",
    "flight_arr_station",
    "tkt_stk",
    "collect_ccy",
]


def _band_counts(column: str) -> str:
    return f"""
        count(*) FILTER ({column} <= 140) AS {column}_band_a,
        count(*) FILTER ({column} > 140 AND {column} <= 260) AS {column}_band_b,
        count(*) FILTER ({column} > 260) AS {column}_band_c
    """


TAX_AMOUNT_AUDIT_SQL = f"""
SELECT folder, source_file, count(*) AS row_count, count(collected) AS collected_count,
       {sum_amount("collected")} AS collected_sum, min(collected) AS collected_min, max(collected) AS collected_max,
       {_band_counts("collected")}, count(declared) AS declared_count, {sum_amount("declared")} AS declared_sum,
       {_band_counts("declared")}, count(*) FILTER ({clean("collect_ccy")} <> 'HKD') AS foreign_rows,
       count(*) FILTER ({AMOUNTS_DIFFER}) AS differing_rows, differing_rows / row_count AS differing_share,
       {sum_amount("collected - declared", AMOUNTS_DIFFER)} AS discrepancy
FROM {RECORDS} GROUP BY folder, source_file HAVING collected_count + declared_count > 0
"""

TAX_CURRENCY_COUNTS_SQL = f"""
SELECT folder, source_file, {clean("collect_ccy")} AS currency, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY folder, source_file) AS row_share
FROM {RECORDS} GROUP BY 1, 2, 3
"""

TAX_OUTLIER_RATIO_BUCKETS_SQL = f"""
SELECT folder, source_file, bucket, count(*) AS row_count,
       (row_number() OVER (PARTITION BY folder, source_file ORDER BY count(*) DESC, bucket))::INT AS bucket_rank
FROM {_OUTLIERS} WHERE ratio IS NOT NULL GROUP BY folder, source_file, bucket QUALIFY bucket_rank <= 8
"""

TAX_OUTLIER_AUDIT_SQL = f"""
SELECT folder, source_file, all_rows AS row_count, count(*) AS outliers, outliers / all_rows AS outlier_share,
       count(ratio) AS ratios, min(ratio) AS min_ratio,
       (list(ratio ORDER BY ratio) FILTER (ratio IS NOT NULL))[count(ratio) // 2 + 1] AS median_ratio,
       max(ratio) AS max_ratio, count(DISTINCT bucket) AS buckets, top_bucket, coalesce(size, 0) AS top_bucket_rows
FROM {_OUTLIERS}
JOIN (SELECT folder, source_file, count(*) AS all_rows FROM {RECORDS} GROUP BY ALL) USING (folder, source_file)
LEFT JOIN (
    SELECT folder, source_file, bucket AS top_bucket, row_count AS size
    FROM ({TAX_OUTLIER_RATIO_BUCKETS_SQL}) WHERE bucket_rank = 1
) USING (folder, source_file)
GROUP BY folder, source_file, all_rows, top_bucket, size
"""

TAX_OUTLIER_CONTEXT_SQL = f"""
SELECT folder, source_file, context_column,
       (row_number() OVER (one_column ORDER BY count(*) DESC, context_value NULLS FIRST))::INT AS value_rank,
       context_value, count(*) AS row_count, count(*) OVER one_column AS distinct_values,
       max(count(*)) OVER one_column > 0.8 * sum(count(*)) OVER one_column AS concentrated
FROM (
    SELECT folder, source_file, unnest({_CONTEXT_COLUMNS}) AS context_column,
           unnest([{", ".join(map(clean, _CONTEXT_COLUMNS))}]) AS context_value
    FROM {_OUTLIERS}
)
GROUP BY folder, source_file, context_column, context_value
WINDOW one_column AS (PARTITION BY folder, source_file, context_column)
QUALIFY value_rank <= 5 AND count(context_value) OVER one_column > 0
"""

TAX_OUTLIER_RATE_MATCH_SQL = f"""
WITH rates(currency, rate) AS (VALUES
    ('JPY', 19::DOUBLE), ('KRW', 170), ('IDR', 2050), ('VND', 3250), ('LBP', 11500), ('CNY', 1.15), ('USD', 0.13),
    ('EUR', 0.11), ('TWD', 4.1), ('MYR', 0.55), ('NPR', 16), ('INR', 11)
)
SELECT folder, source_file, currency, rate, count(*) AS hits, hits / min(ratios) AS hit_share
FROM (SELECT *, count(ratio) OVER (PARTITION BY folder, source_file) AS ratios FROM {_OUTLIERS})
JOIN rates ON abs(ratio - rate) / rate < 0.15::DOUBLE
GROUP BY folder, source_file, currency, rate
"""

EXTRA_COLUMN_OUTLIER_CONTEXT_SQL = f"""
WITH sheet AS (SELECT * FROM sheet_rows WHERE dataset = 'tickets' AND sheet_no = 1),
headers AS (
    SELECT source_file, list(lower(coalesce(target, {clean("header")})) ORDER BY col_no) AS names
    FROM (SELECT source_file, unnest(cells) AS header, generate_subscripts(cells, 1) AS col_no
          FROM sheet WHERE row_no = 1)
    LEFT JOIN {HEADER_MAPPING} ON raw_header = upper({clean("header")})
    GROUP BY source_file
),
counts AS (
    SELECT source_file, context_column, {clean("cells[list_position(names, lower(context_column))]")} AS context_value,
           count(*) AS row_count
    FROM sheet JOIN (SELECT *, unnest({list(EXTRA_COLUMNS)}) AS context_column FROM headers) USING (source_file)
    WHERE row_no > 1 AND list_contains(names, lower(context_column))
      AND {number("cells[list_position(names, 'collected_tax')]")} > 260
    GROUP BY ALL
)
SELECT source_file, context_column,
       (row_number() OVER (one_column ORDER BY row_count DESC, context_value NULLS FIRST))::INT AS value_rank,
       context_value, row_count, count(*) OVER one_column AS distinct_values,
       (sum(row_count) OVER one_column)::BIGINT AS outliers,
       5 * max(row_count) OVER one_column > 4 * sum(row_count) OVER one_column AS concentrated
FROM counts WINDOW one_column AS (PARTITION BY source_file, context_column) QUALIFY value_rank <= 5
"""
