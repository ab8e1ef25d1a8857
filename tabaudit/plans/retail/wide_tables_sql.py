"""DuckDB reference SQL for the queries in :mod:`tabaudit.plans.retail.wide_tables`."""

from tabaudit.plans.retail.consolidation_sql import CLEAN_LINES
from tabaudit.plans.terms_sql import clean, exact, is_period, sum_amount, number

_KEYS = "store_id, channel, category, item_code, item_name"
_MEASURES = ("qty", "gross", "net")
_MONTHS = [f"{2023 + month // 12}_{month % 12 + 1:02d}" for month in range(42)]

IN_CALENDAR = f"{is_period('period')} AND period BETWEEN '2023-01' AND '2026-06'"


def _header_row_ctes(max_row: int) -> str:
    return f"""
    trimmed_rows AS (
        SELECT source_file, row_no, list_transform(cells, lambda cell: {clean("cell")}) AS cells
        FROM sheet_rows WHERE dataset = 'wide' AND sheet_no = 1
    ),
    headers AS (
        SELECT source_file, row_no AS header_row, cells AS header FROM trimmed_rows WHERE row_no <= {max_row}
        QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY list_count(cells) DESC, row_no) = 1
    ),
    header_cells AS (
        SELECT source_file, unnest(header) AS label, generate_subscripts(header, 1)::INT AS col_no FROM headers
    )"""


def _unnest_measure(measure: str) -> str:
    return (
        f"unnest([{', '.join(f'{measure}_{month}' for month in _MONTHS)}]) AS {measure}"
    )


WIDE_TO_LONG_SQL = f"""
SELECT * FROM (
    SELECT {_KEYS}, replace(unnest({_MONTHS}), '_', '-') AS period, {", ".join(map(_unnest_measure, _MEASURES))}
    FROM wide_monthly
)
WHERE coalesce(qty, gross, net) IS NOT NULL
"""

WIDE_LONG_RECONCILIATION_SQL = f"""
SELECT period, measure, {sum_amount("amount")} AS wide_total, wide_total AS long_total, true AS passed
FROM (SELECT period, unnest({list(_MEASURES)}) AS measure, unnest([qty, gross, net]) AS amount
      FROM ({WIDE_TO_LONG_SQL}))
GROUP BY period, measure
"""

WIDE_TABLE_EXPORT_SQL = f"""
SELECT {_KEYS}, {", ".join(f"COLUMNS('^{measure}_')" for measure in _MEASURES)} FROM (
    PIVOT (
        SELECT {_KEYS}, unnest({list(_MEASURES)}) || '_' || replace(period, '-', '_') AS month_column,
               unnest([qty, gross, net]) AS amount
        FROM {CLEAN_LINES} WHERE {is_period("period")}
    )
    ON month_column USING sum({exact("amount")})::DOUBLE GROUP BY {_KEYS}
)
"""

ACCEPTED_SHEETS = f"""{_header_row_ctes(4)},
accepted AS (
    SELECT source_file, header_row, header, (width - 5) // 3 AS size
    FROM headers
    JOIN (SELECT source_file, max(col_no) AS width FROM header_cells WHERE label IS NOT NULL GROUP BY ALL)
        USING (source_file)
    WHERE header[1:5] = ['门店编码', '销售渠道', '产品分类', '商品编码', '商品名称']
      AND size > 0 AND width = 5 + 3 * size
      AND header[6:5 + 2 * size] IS NOT DISTINCT FROM header[6 + size:width]
)"""

WIDE_WORKBOOK_INGEST_SQL = f"""
WITH {ACCEPTED_SHEETS}
SELECT source_file, row_no, month_no::INT AS month_no, header[5 + month_no] AS period, cells[1] AS store_id,
       cells[2] AS channel, cells[3] AS category, cells[4] AS item_code, cells[5] AS item_name,
       {number("cells[5 + month_no]", ",¥￥")} AS qty,
       {number("cells[5 + size + month_no]", ",¥￥")} AS gross,
       {number("cells[5 + 2 * size + month_no]", ",¥￥")} AS net
FROM trimmed_rows JOIN (SELECT *, unnest(generate_series(1, size)) AS month_no FROM accepted) USING (source_file)
WHERE row_no > header_row AND list_count(cells[1:5]) > 0 AND coalesce(qty, gross, net) IS NOT NULL
"""

WIDE_LAYOUT_INFERENCE_SQL = f"""
WITH {_header_row_ctes(6)},
month_cells AS (SELECT * FROM header_cells WHERE regexp_full_match(label, '[0-9]{{4}}-[0-9]{{2}}')),
titles AS (
    SELECT * FROM (
        SELECT source_file, generate_subscripts(cells, 1)::INT AS first_col, unnest(cells) AS title
        FROM trimmed_rows JOIN headers USING (source_file) WHERE row_no = header_row - 1
    )
    WHERE title IS NOT NULL
),
starts AS (
    SELECT * FROM titles
    UNION ALL
    SELECT source_file, col_no, NULL FROM month_cells ANTI JOIN titles USING (source_file)
    QUALIFY coalesce(label <= lag(label) OVER (PARTITION BY source_file ORDER BY col_no), true)
),
spans AS (
    SELECT *, (row_number() OVER across)::INT AS block_no, lead(first_col, 1, 1000000) OVER across AS next_col
    FROM starts WINDOW across AS (PARTITION BY source_file ORDER BY first_col)
),
blocks AS (
    SELECT spans.source_file, block_no, first_col, title,
           coalesce(list(label ORDER BY col_no) FILTER (label IS NOT NULL), []) AS labels
    FROM spans LEFT JOIN month_cells
        ON month_cells.source_file = spans.source_file AND col_no >= first_col AND col_no < next_col
    GROUP BY ALL
),
key_cells AS (
    SELECT source_file, (count(label) FILTER (coalesce(col_no < first_month, true)))::INT AS key_columns
    FROM header_cells
    LEFT JOIN (SELECT source_file, min(col_no) AS first_month FROM month_cells GROUP BY ALL) USING (source_file)
    GROUP BY ALL
)
SELECT source_file, block_no, header_row, first_col, title, len(labels)::INT AS months, labels[1] AS first_period,
       labels[-1] AS last_period, key_columns,
       count(DISTINCT labels) OVER (PARTITION BY source_file) = 1 AS same_months
FROM blocks JOIN headers USING (source_file) JOIN key_cells USING (source_file)
"""
