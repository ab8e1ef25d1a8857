"""DuckDB SQL equivalents of the queries in :mod:`tabaudit.plans.files`."""

from tabaudit.plans.terms_sql import clean

SOURCE_FILE_INVENTORY_SQL = """
WITH paths AS (
    SELECT file_path, max(file_id) AS file_id, octet_length(arg_max(content, file_id)) AS size_bytes,
           count(*) AS arrivals, string_split(file_path, '/')[-1] AS file_name
    FROM inbox_files WHERE file_path LIKE '%.xlsx' GROUP BY file_path
)
SELECT file_path, file_id, left(file_path, greatest(length(file_path) - length(file_name) - 1, 0)) AS folder,
       file_name, size_bytes, arrivals, file_path ILIKE '%south%' OR file_path LIKE '%2024-%' AS selected
FROM paths
WHERE NOT starts_with(file_name, '~$') AND NOT contains(lower(file_name), 'duplicate_analysis')
"""

SHEET_HEAD_PREVIEW_SQL = f"""
SELECT dataset, source_file, sheet_no, row_no, (row_number() OVER (one_sheet ORDER BY row_no))::INT AS line_no,
       coalesce(array_to_string(list_transform(cells, lambda cell: {clean("cell")}), ' | '), '') AS row_text,
       count(*) OVER one_sheet > 3000 AS truncated
FROM sheet_rows
WINDOW one_sheet AS (PARTITION BY dataset, source_file, sheet_no)
QUALIFY line_no <= 3000
"""
