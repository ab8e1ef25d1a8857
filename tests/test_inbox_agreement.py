"""Compare the file-parsing queries with a simple reference implementation run on the same files."""

import csv
import io
import re
from collections import Counter, defaultdict
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabaudit.plans.files import delimited_file_decode, workbook_cell_extract
from tabaudit.plans.retail.detail_sheets_sql import DETAIL_SHEET_LINES_SQL
from tabaudit.plans.retail.ingest import detail_workbooks_ingest
from tests.comparison import assert_same_table, run_sql
from tests.support import row_multiset, write_input


def extract_tag_text(node, tag):
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def read_reference_cells(content):
    """Yield ``(sheet_no, row_no, col_no, sheet, kind, text)`` by DOM-parsing the XLSX parts at their default paths."""
    archive = ZipFile(io.BytesIO(content))

    def read_elements(member, tag):
        return (
            parseString(archive.read(member)).getElementsByTagName(tag)
            if member in archive.namelist()
            else []
        )

    def read_attribute_map(member, tag, key, value):
        return {
            element.getAttribute(key): element.getAttribute(value)
            for element in read_elements(member, tag)
        }

    shared_strings = [
        extract_tag_text(item, "t")
        for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    formats = {"14": "yy"} | read_attribute_map(
        "xl/styles.xml", "numFmt", "numFmtId", "formatCode"
    )
    is_date = [
        "yy" in formats.get(style.getAttribute("numFmtId"), "")
        for style in read_elements("xl/styles.xml", "xf")
    ]
    sheet_paths = read_attribute_map(
        "xl/_rels/workbook.xml.rels", "Relationship", "Id", "Target"
    )
    for sheet_no, sheet in enumerate(read_elements("xl/workbook.xml", "sheet"), 1):
        for cell in read_elements(f"xl/{sheet_paths[sheet.getAttribute('r:id')]}", "c"):
            col_letter, row_no = re.fullmatch(
                "([A-Z])([0-9]+)", cell.getAttribute("r")
            ).groups()
            value = extract_tag_text(cell, "v")
            match cell.getAttribute("t"):
                case "s":
                    parsed_cell = "text", shared_strings[int(value)]
                case "inlineStr":
                    parsed_cell = "text", extract_tag_text(cell, "t")
                case "b":
                    parsed_cell = "boolean", str(value == "1").upper()
                case "e":
                    parsed_cell = "error", value
                case _ if is_date[int(cell.getAttribute("s") or 0)]:
                    parsed_cell = "date", str(
                        pd.to_datetime(
                            float(value), unit="D", origin="1899-12-30"
                        ).round("s")
                    )
                case _:
                    parsed_cell = "number", value
            yield sheet_no, int(row_no), ord(col_letter) - 64, sheet.getAttribute(
                "name"
            ), *parsed_cell


@pytest.fixture(scope="module")
def inbox(medium_tables):
    return sorted(
        pq.read_table(f"{medium_tables}/inbox_files.parquet").to_pylist(),
        key=lambda file: file["file_id"],
    )


@pytest.fixture(scope="module")
def workbooks(inbox):
    """Return ``(file_id, file_path, cells)`` for each workbook, in arrival order."""
    parsed_workbooks = []
    for file in inbox:
        if file["file_path"].endswith(".xlsx") and "/~$" not in file["file_path"]:
            try:
                cells = list(read_reference_cells(file["content"]))
            except BadZipFile:
                cells = [(None, None, None, None, "unreadable", None)]
            parsed_workbooks.append((file["file_id"], file["file_path"], cells))
    return parsed_workbooks


def test_extracted_cells_match_reference(spark, medium_tables, workbooks):
    expected = Counter(
        (file_id, *cell) for file_id, _, cells in workbooks for cell in cells
    )
    assert row_multiset(workbook_cell_extract(spark, medium_tables)) == expected


def test_ingested_lines_match_reference(spark, medium_tables, workbooks, tmp_path):
    rows = defaultdict(lambda: [None] * 26)
    for path, cells in {path: cells for _, path, cells in workbooks}.items():
        for sheet_no, row_no, col_no, sheet, kind, text in cells:
            if kind != "unreadable":
                rows["detail", path, sheet_no, sheet, row_no][col_no - 1] = text
    write_input(
        tmp_path / "sheet_rows.parquet",
        "sheet_rows",
        [(*row_key, cells) for row_key, cells in rows.items()],
    )
    expected = run_sql(DETAIL_SHEET_LINES_SQL, str(tmp_path))
    assert_same_table(detail_workbooks_ingest(spark, medium_tables).toArrow(), expected)


def test_csv_fields_match_reference(spark, medium_tables, inbox):
    expected = Counter()
    for file in inbox:
        if file["file_path"].endswith(".csv"):
            content = file["content"]
            fallback = "gbk" if file["file_path"].startswith("lookups/") else "cp1252"
            encoding = (
                "utf-8"
                if content.decode(errors="ignore").encode() == content
                else fallback
            )
            text = content.decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
            for record_no, record in enumerate(
                filter(None, csv.reader(io.StringIO(text, newline=""))), 1
            ):
                fields = enumerate(map(str.strip, record), 1)
                expected.update(
                    (file["file_id"], record_no, field_no, encoding, field)
                    for field_no, field in fields
                )
    assert row_multiset(delimited_file_decode(spark, medium_tables)) == expected
