"""Shared test helpers for building synthetic inputs and reading outputs."""

import csv
import io
import json
from collections import Counter
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tabaudit.sources.tables import SCHEMAS

SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}

SALES_HEADER = [
    "营业日期",
    "门店编码",
    "销售渠道",
    "产品分类",
    "商品编码",
    "商品名称",
    "商品数量",
    "应收金额",
    "实收金额",
]


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. ``schema`` is a DDL string or an input table name."""
    columns = map(str.split, SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns)
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_input(path: Path, schema: str, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison, selecting only ``columns`` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def report(directory: str) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(Path(directory).glob("*.json"))
        for line in file.read_bytes().splitlines()
    ]


def read_csv_files(directory: str) -> dict[Path, list[list[str]]]:
    files = sorted(Path(directory).rglob("*.csv"))
    return {
        file: list(csv.reader(io.StringIO(file.read_bytes().decode(), newline="")))
        for file in files
    }


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def make_sheet_xml(rows: list[list]) -> str:
    """Serialize rows of strings and numbers to worksheet XML."""

    def make_cell_xml(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def workbook(
    sheets: dict[str, str], strings: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build an .xlsx file from each sheet's row XML. Worksheet ZIP members are numbered in reverse sheet order."""
    members = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }

    def make_rels_xml(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="{target}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_type, target in targets
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{member}"/>' for name, member in members.items()
    )
    parts = {
        "_rels/.rels": make_rels_xml(("officeDocument", "/xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": make_rels_xml(
            ("sharedStrings", "strings.xml"),
            ("styles", "styles.xml"),
            *(("worksheet", m) for m in members.values()),
        ),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NAMESPACE}">{styles}</styleSheet>',
    }
    for name, rows_xml in sheets.items():
        body = f'<dimension ref="A1"/><sheetData>{rows_xml}</sheetData>'
        parts[f"xl/{members[name]}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}">{body}</worksheet>'
        )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for member, text in parts.items():
            archive.writestr(member, text)
    return buffer.getvalue()


def make_sales_workbook(*rows: list) -> bytes:
    """Build a sales detail workbook with a banner row, ``SALES_HEADER`` and the given data rows."""
    return workbook({"sales": make_sheet_xml([["banner"], SALES_HEADER, *rows])})
