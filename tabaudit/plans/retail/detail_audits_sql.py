"""DuckDB reference SQL for the queries in :mod:`tabaudit.plans.retail.detail_audits`."""

from tabaudit.plans.retail.consolidation_sql import LINES_WITH_TARGET, MEASURE_SUMS
from tabaudit.plans.terms_sql import (
    exact,
    join_first_n,
    is_period,
    sum_amount,
    sum_amount_columns,
    period_range,
    plain,
    sum_counts,
)

_KEYS = "store_id, channel, category, item_code, item_name"
_COPY_COUNTS = (
    "(SELECT * EXCLUDE (source_file), count(*) AS copies FROM pos_detail GROUP BY ALL)"
)


def _count_distinct(columns: str) -> str:
    return f"count(DISTINCT [{columns}])"


def _duplicate_aggs(prefix: str) -> str:
    return (
        f"count(*) FILTER (copies > 1) AS {prefix}_groups, {sum_counts('copies - 1')} AS {prefix}_excess_rows,"
        f" {sum_amount('(copies - 1) * net')} AS {prefix}_excess_net"
    )


KEY_ANALYSIS_REPORT_SQL = f"""
SELECT * FROM (
    SELECT count(*) AS row_count, count(DISTINCT period) AS periods, count(DISTINCT store_id) AS stores,
           count(DISTINCT channel) AS channels, count(DISTINCT category) AS categories,
           count(DISTINCT item_code) AS codes, count(DISTINCT item_name) AS names
    FROM pos_detail
)
POSITIONAL JOIN (SELECT {_duplicate_aggs("exact")} FROM {_COPY_COUNTS})
POSITIONAL JOIN (
    SELECT {_duplicate_aggs("lookalike")}
    FROM (SELECT net, count(*) AS copies FROM pos_detail GROUP BY {_KEYS}, period, qty, gross, net)
)
POSITIONAL JOIN (
    SELECT count(*) AS key_months, avg(size) AS mean_rows, quantile_cont(size::DOUBLE, 0.99) AS p99_rows,
           max(size) AS max_rows
    FROM (SELECT count(*) AS size FROM pos_detail GROUP BY {_KEYS}, period)
)
"""

# The exact counts that approx_key_cardinalities estimates.
KEY_CARDINALITIES_SQL = f"""
SELECT grouping(period) = 1 AS is_total, period, count(*) AS row_count, count(DISTINCT store_id) AS stores,
       count(DISTINCT item_code) AS codes, {_count_distinct(_KEYS)} AS key_count
FROM pos_detail GROUP BY ROLLUP (period)
"""

MONTHLY_CONTROL_TOTALS_SQL = f"""
SELECT grouping(period) = 1 AS is_total, period, count(*) AS row_count, {MEASURE_SUMS}
FROM pos_detail GROUP BY ROLLUP (period)
"""

DETAIL_MONTH_COVERAGE_SQL = f"""
SELECT period, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       {join_first_n("list(DISTINCT source_file ORDER BY source_file)", 6)} AS files,
       CASE WHEN NOT {is_period("period")} THEN 'unparsed' WHEN file_count > 1 THEN 'several_files' ELSE 'ok' END
           AS status
FROM pos_detail GROUP BY period
UNION ALL
SELECT period, 0, 0, '', 'missing'
FROM (SELECT unnest({period_range("period")}) AS period FROM pos_detail) ANTI JOIN pos_detail USING (period)
"""

DUPLICATES_BY_MONTH_SQL = f"""
SELECT period, (row_number() OVER (ORDER BY sum(copies - 1) DESC, period))::INT AS month_rank,
       {sum_counts("copies - 1")} AS excess_rows, {sum_counts("copies")} AS month_rows,
       excess_rows / month_rows AS excess_share, {sum_amount("(copies - 1) * net")} AS excess_net
FROM {_COPY_COUNTS} WHERE period IS NOT NULL GROUP BY period HAVING max(copies) > 1 QUALIFY month_rank <= 12
"""

MONTH_GRAIN_ANOMALIES_SQL = f"""
WITH months AS (
    SELECT period, count(*) AS row_count, {_count_distinct(_KEYS)} AS key_count,
           {_count_distinct(f"{_KEYS}, date_raw, store_name, city, company, system_name, spec")} AS dimension_count,
           count(DISTINCT date_raw) AS dates, count(DISTINCT spec) AS specs, row_count / key_count AS rows_per_key
    FROM pos_detail WHERE period IS NOT NULL GROUP BY period
)
SELECT *, rows_per_key > 1.8 * median_ratio AS is_anomaly,
       CASE WHEN NOT is_anomaly THEN NULL WHEN dimension_count >= 0.95 * row_count THEN 'other_dimensions'
            WHEN dimension_count <= 0.5 * row_count THEN 'transaction_level' ELSE 'mixed' END AS verdict
FROM (SELECT *, (SELECT list_sort(list(rows_per_key))[count(*) // 2 + 1] FROM months) AS median_ratio FROM months)
"""

GROUPING_PLAN_COMPARISON_SQL = f"""
WITH sizes AS (
    SELECT [{_count_distinct(_KEYS)},
            {_count_distinct("store_id, channel, category, item_code")},
            {_count_distinct("store_id, channel, item_code")},
            {_count_distinct("store_id, item_code")},
            {_count_distinct("store_id, coalesce(target, channel), category, item_code, item_name")},
            {_count_distinct("store_id, coalesce(target, channel), category, item_code")}] AS counts
    FROM {LINES_WITH_TARGET}
)
SELECT plan_name, key_count, greatest(key_count - 1048576, 0) AS overflow, counts[1] - key_count AS saved,
       saved / nullif(counts[1], 0) AS saved_share
FROM (SELECT unnest(['A', 'B', 'C', 'D', 'E', 'F']) AS plan_name, unnest(counts) AS key_count, counts FROM sizes)
"""

LONG_TAIL_RETENTION_SQL = f"""
WITH sold AS (
    SELECT count(DISTINCT period) AS activity, sum({exact("net")}) AS amount
    FROM pos_detail GROUP BY {_KEYS} HAVING activity > 0
),
buckets AS (
    SELECT CASE WHEN activity = 1 THEN '1' WHEN activity <= 3 THEN '2-3' WHEN activity <= 6 THEN '4-6'
                WHEN activity <= 12 THEN '7-12' ELSE '13+' END AS bucket,
           min(activity) AS min_months, count(*) AS key_count, sum(amount) AS bucket_amount,
           (SELECT nullif(sum(amount), 0)::DOUBLE FROM sold) AS whole_amount
    FROM sold GROUP BY 1
)
SELECT bucket, min_months, key_count, round(bucket_amount, 2)::DOUBLE AS net,
       key_count / (SELECT count(*) FROM sold) AS key_share, bucket_amount / whole_amount AS net_share,
       (SELECT count(*) FROM sold WHERE activity >= min_months) AS kept_keys,
       (SELECT sum(amount) FROM sold WHERE activity >= min_months) / whole_amount AS kept_net_share,
       (SELECT count(*) FROM sold WHERE activity >= min_months) <= 1048576 AS fits
FROM buckets
"""

_BLANKS = {key: f"{plain(key)} = ''" for key in _KEYS.split(", ")}

BLANK_KEY_IMPACT_SQL = "UNION ALL".join(f"""
    SELECT '{key}' AS key_column, count(*) AS blank_rows, {MEASURE_SUMS},
           coalesce(sum({exact("net")}), 0) / (SELECT nullif(sum({exact("net")}), 0)::DOUBLE FROM pos_detail)
               AS net_share
    FROM pos_detail WHERE {is_blank}
    """ for key, is_blank in {**_BLANKS, "any": " OR ".join(_BLANKS.values())}.items())

_RESIDUAL = f"{exact('gross')} - {exact('discount')} - {exact('net')}"

DISCOUNT_IDENTITY_CHECK_SQL = f"""
SELECT source_file, count(*) AS row_count, count(*) FILTER (abs(round({_RESIDUAL}, 4)) > 0.01) AS broken_rows,
       broken_rows / nullif(row_count, 0) AS broken_share, {sum_amount_columns("gross", "discount", "net")},
       {sum_amount(_RESIDUAL)} AS residual, sum({exact("net")}) / nullif(sum({exact("gross")}), 0)::DOUBLE AS net_ratio
FROM pos_detail GROUP BY ROLLUP (source_file)
"""
