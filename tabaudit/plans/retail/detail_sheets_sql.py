"""DuckDB reference SQL for the queries in :mod:`tabaudit.plans.retail.detail_sheets`."""

from tabaudit.plans.terms_sql import SPACE, clean, join_first_n, number

# Shared CTEs: all sales sheet cells, each sheet's header row, and the data cells in mapped columns.
_BOUND_CELLS = f"""
titles(place, title, column_name) AS (VALUES
    (1, '营业日期', 'date_raw'), (2, '门店名称', 'store_name'), (3, '门店编码', 'store_id'), (4, '城市', 'city'),
    (5, '公司', 'company'), (6, '销售渠道', 'channel'), (7, '商品编码', 'item_code'), (8, '产品分类', 'category'),
    (9, '商品名称', 'item_name'), (10, '系统商品名称', 'system_name'), (11, '规格', 'spec'),
    (12, '商品数量', 'qty'), (13, '应收金额', 'gross'), (14, '实收金额', 'net'), (15, '优惠金额', 'discount')
),
all_cells AS (
    SELECT source_file, sheet_no, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1)::INT AS col_no
    FROM sheet_rows WHERE dataset = 'detail'
),
filled_rows AS (SELECT DISTINCT source_file, sheet_no, row_no FROM all_cells WHERE {clean("cell")} IS NOT NULL),
matches AS (
    SELECT source_file, sheet_no, row_no, col_no, header, title, column_name
    FROM (SELECT *, regexp_replace(cell, '{SPACE}', '', 'g') AS header FROM all_cells WHERE row_no <= 10)
    LEFT JOIN titles ON contains(header, title)
    QUALIFY row_number() OVER (
        PARTITION BY source_file, sheet_no, row_no, col_no
        ORDER BY starts_with(header, title) DESC, length(title) DESC, place
    ) = 1
),
header_rows AS (
    SELECT source_file, sheet_no, min(row_no) AS header_row
    FROM (SELECT source_file, sheet_no, row_no FROM matches GROUP BY ALL HAVING count(title) >= 5) GROUP BY ALL
),
headers AS (
    SELECT * EXCLUDE (row_no),
           title IS NOT NULL AND col_no = min(col_no) OVER (PARTITION BY source_file, sheet_no, title) AS is_used
    FROM matches JOIN header_rows USING (source_file, sheet_no) WHERE row_no = header_row AND header <> ''
),
bound_cells AS (
    SELECT source_file, sheet_no, row_no, column_name, {clean("cells[col_no]")} AS cell_text
    FROM sheet_rows JOIN headers USING (source_file, sheet_no)
    WHERE dataset = 'detail' AND is_used AND row_no > header_row
)
"""

_IS_KEY = "column_name IN ('store_id', 'channel', 'category', 'item_code', 'item_name')"
_IS_MEASURE = "column_name IN ('qty', 'gross', 'net')"
_AMOUNT = number("cell_text", drop=",¥￥")
_DATE = "'^([0-9]{4})[-/年](0?[1-9]|1[0-2])([-/月]|$)'"
_TEXT_COLUMNS = "date_raw store_name store_id city company channel item_code category item_name system_name spec"


def _pivot_columns(value: str, columns: str) -> str:
    return ", ".join(
        f"max({value}) FILTER (column_name = '{column}') AS {column}"
        for column in columns.split()
    )


DETAIL_SHEET_LINES_SQL = f"""
WITH {_BOUND_CELLS}
SELECT source_file, sheet_no, row_no,
       if(regexp_matches(date_raw, {_DATE}),
          left(date_raw, 4) || '-' || lpad(regexp_extract(date_raw, {_DATE}, 2), 2, '0'), NULL) AS period,
       * EXCLUDE (source_file, sheet_no, row_no)
FROM (
    SELECT source_file, sheet_no, row_no, {_pivot_columns("cell_text", _TEXT_COLUMNS)},
           {_pivot_columns(_AMOUNT, "qty gross net discount")}
    FROM bound_cells JOIN filled_rows USING (source_file, sheet_no, row_no) GROUP BY ALL
)
"""

DETAIL_SHEET_INSPECTION_SQL = f"""
WITH {_BOUND_CELLS},
lines AS (
    SELECT source_file, sheet_no, row_no,
           coalesce(list([column_name, cell_text] ORDER BY column_name)
                    FILTER ({_IS_KEY} AND cell_text IS NOT NULL), []) AS line_key,
           count({_AMOUNT}) FILTER ({_IS_MEASURE}) AS numbers,
           count(*) FILTER ({_IS_MEASURE} AND {_AMOUNT} < 0) AS negatives
    FROM bound_cells JOIN filled_rows USING (source_file, sheet_no, row_no) GROUP BY ALL
),
health AS (
    SELECT source_file, sheet_no, header_row, count(row_no) AS data_rows,
           count(DISTINCT line_key) AS distinct_keys, count(*) FILTER (len(line_key) < 5) AS blank_key_rows,
           coalesce(sum(3 - numbers), 0)::BIGINT AS non_numeric_cells,
           coalesce(sum(negatives), 0)::BIGINT AS negative_cells
    FROM header_rows LEFT JOIN lines USING (source_file, sheet_no) GROUP BY ALL
)
SELECT source_file, sheet_no,
       CASE WHEN header_row IS NOT NULL THEN 'ok' WHEN filled THEN 'skipped' ELSE 'empty' END AS status,
       header_row, missing_titles, data_rows, distinct_keys, blank_key_rows, non_numeric_cells, negative_cells
FROM (SELECT DISTINCT source_file, sheet_no FROM sheet_rows WHERE dataset = 'detail')
LEFT JOIN (SELECT DISTINCT source_file, sheet_no, true AS filled FROM filled_rows) USING (source_file, sheet_no)
LEFT JOIN health USING (source_file, sheet_no)
LEFT JOIN (SELECT source_file, sheet_no, 15 - count(DISTINCT title) AS missing_titles FROM headers GROUP BY ALL)
    USING (source_file, sheet_no)
"""

DETAIL_HEADER_MATCH_SQL = f"""
WITH {_BOUND_CELLS}
SELECT source_file, sheet_no, col_no, column_name, header,
       CASE WHEN title IS NULL THEN 'unmapped' WHEN header = title THEN 'exact'
            WHEN starts_with(header, title) THEN 'prefix' ELSE 'contains' END AS match_kind, is_used
FROM headers
UNION ALL
SELECT source_file, sheet_no, NULL, column_name, NULL, 'missing', false
FROM (SELECT source_file, sheet_no, unnest((SELECT list(column_name) FROM titles)) AS column_name FROM header_rows)
ANTI JOIN headers USING (source_file, sheet_no, column_name)
"""

DETAIL_CELL_REJECTS_SQL = f"""
WITH {_BOUND_CELLS}
SELECT * FROM bound_cells
WHERE cell_text IS NOT NULL AND CASE
    WHEN column_name = 'date_raw' THEN NOT regexp_matches(cell_text, {_DATE})
    WHEN column_name IN ('qty', 'gross', 'net', 'discount') THEN {_AMOUNT} IS NULL
END
"""

SHEET_ATTRIBUTE_DRIFT_SQL = f"""
WITH lines AS ({DETAIL_SHEET_LINES_SQL})
SELECT source_file, sheet_no, item_code, attribute, count(DISTINCT label) AS variants,
       bool_or(label IS NULL) AS has_blank, if(variants = 1, 'blank_only', 'real_change') AS drift,
       {join_first_n("list(DISTINCT label ORDER BY label) FILTER (label IS NOT NULL)", 6)} AS examples
FROM (SELECT *, unnest(['item_name', 'category']) AS attribute, unnest([item_name, category]) AS label FROM lines)
WHERE item_code IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT coalesce(label, '')) > 1
"""

PRODUCT_MASTER_EXTRACT_SQL = f"""
WITH trimmed_rows AS (
    SELECT source_file, sheet_no, row_no, list_transform(cells, lambda cell: {clean("cell")}) AS cells
    FROM sheet_rows WHERE dataset = 'detail'
),
lookups AS (
    SELECT source_file, sheet_no, list_position(cells, '商品编码') AS code_col,
           list_position(cells, '系统商品名称') AS name_col
    FROM trimmed_rows WHERE row_no = 1 AND list_count(cells) <= 6
)
SELECT cells[code_col] AS item_code,
       first(cells[name_col] ORDER BY source_file, sheet_no, row_no) AS master_name,
       min(source_file) AS source_file, count(*) AS entries, count(DISTINCT cells[name_col]) AS names
FROM trimmed_rows JOIN lookups USING (source_file, sheet_no)
WHERE row_no > 1 AND cells[code_col] IS NOT NULL AND cells[name_col] IS NOT NULL GROUP BY 1
"""

LOOKUP_SHEET_INVENTORY_SQL = f"""
WITH tidy AS (
    SELECT source_file, sheet_no, sheet, row_no, list_transform(cells, lambda cell: {clean("cell")}) AS cells
    FROM sheet_rows WHERE dataset = 'detail'
)
SELECT source_file, sheet_no, top.sheet, array_to_string(top.cells, ' | ') AS headers,
       list_contains(top.cells, '系统商品名称') AS has_name, count(*) - 1 AS row_count,
       count(DISTINCT below.cells[list_position(top.cells, '商品编码')]) FILTER (below.row_no > 1) AS codes
FROM tidy top JOIN tidy below USING (source_file, sheet_no)
WHERE top.row_no = 1 AND list_count(top.cells) <= 6 AND list_contains(top.cells, '商品编码')
  AND array_to_string(top.cells, ' | ') NOT LIKE '%日期%'
GROUP BY source_file, sheet_no, top.sheet, top.cells
"""
