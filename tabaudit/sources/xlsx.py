"""Stream the stored cell values of an .xlsx file row by row. Runs inside Spark tasks."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import chain, islice, product
from string import ascii_uppercase, digits
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
    iterparse,
)
from zipfile import BadZipFile, ZipFile

# Exceptions raised by truncated, encrypted or corrupt workbooks.
READ_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
    OSError,
)

# Built-in date and time number formats, including East Asian ones (ECMA-376, 18.8.30).
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
CHUNK_BYTES = 1 << 15

_COLUMN_NUMBERS = {
    "".join(letters): number
    for number, letters in enumerate(
        chain(*(product(ascii_uppercase, repeat=width) for width in (1, 2, 3))), 1
    )
}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class _WorkbookContext(NamedTuple):
    """Workbook-level data needed to decode the cells of any sheet."""

    namespace: str
    strings: list[str]
    date_styles: set[str]
    epoch: datetime


def read_rows(
    content: bytes, share: int, shares: int, sheets: int | None, rows: int | None
) -> Iterator[tuple]:
    """Yield ``(sheet_no, sheet, row_no, cells, kinds)`` for one split. Declared sheet dimensions are not trusted."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        root = fromstring(archive.read(workbook_path))
        parts = _read_relationships(archive, workbook_path)
        if not root.tag.endswith("workbook"):
            raise ValueError("the document is not a workbook")
        context = _load_workbook_context(archive, root, parts)
        for sheet_no, sheet in enumerate(
            islice(root.iterfind("{*}sheets/{*}sheet"), sheets), 1
        ):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            with archive.open(parts[attributes["id"]]) as source:
                # Rotate the split index per sheet so that many small sheets are also balanced across tasks.
                for row in islice(
                    _read_sheet(source, context, (share + sheet_no) % shares, shares),
                    rows,
                ):
                    yield sheet_no, attributes["name"], *row


def _iter_xml_chunks(source: BinaryIO) -> Iterator[tuple[int, bytes, bool]]:
    """Yield sheet XML as ``(segment, chunk, ends_segment)``. New segments start only at explicitly numbered rows."""
    segment = 0
    while block := source.read(CHUNK_BYTES):
        before, row_start, after = block.partition(b'<row r="')
        yield segment, before, bool(row_start)
        if row_start:
            segment += 1
            yield segment, row_start + after, False
    yield segment, b"", True


def _read_sheet(
    source: BinaryIO, context: _WorkbookContext, share: int, shares: int
) -> Iterator[tuple]:
    """Yield the rows of every ``shares``-th segment. All splits parse segment 0, which has the opening tags.

    A sheet with no rows yields an empty row 1 so that it can still be reported.
    """
    builder, segment, row_no = TreeBuilder(), 0, 0
    # A wrapper element exposes the tree during incremental parsing; completed rows are removed from it.
    wrapper = builder.start("parsed", {})
    parser = XMLParser(target=builder)
    for segment, chunk, ends_segment in _iter_xml_chunks(source):
        if segment and segment % shares != share:
            continue
        parser.feed(chunk)
        parser.flush()
        for sheet_data in wrapper.iterfind(f"*/{context.namespace}sheetData"):
            completed_rows = sheet_data[:] if ends_segment else sheet_data[:-1]
            del sheet_data[: len(completed_rows)]
            for row in completed_rows:
                row_no = int(row.get("r", row_no + 1))
                if segment % shares == share:
                    yield row_no, *_read_cells(row, context)
    if segment % shares == share:
        builder.end("parsed")
        parser.close()
        if not row_no:
            yield 1, [], []


def _read_relationships(archive: ZipFile, source_part: str) -> dict[str, str]:
    """Return the archive paths that ``source_part`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(source_part)
    targets = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", name + ".rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(archive: ZipFile, member: str, tag: str) -> Iterator[Element]:
    with archive.open(member) as source:
        for _, element in iterparse(source):
            if element.tag == tag:
                yield element
                element.clear()


def _load_workbook_context(
    archive: ZipFile, root: Element, parts: dict[str, str]
) -> _WorkbookContext:
    namespace = root.tag.removesuffix("workbook")
    string_items = (
        _iter_elements(archive, parts["sharedStrings"], namespace + "si")
        if "sharedStrings" in parts
        else ()
    )
    date_styles = (
        _find_date_styles(fromstring(archive.read(parts["styles"])))
        if "styles" in parts
        else set()
    )
    uses_1904_epoch = any(
        option.get("date1904") in ("1", "true")
        for option in root.iterfind("{*}workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    return _WorkbookContext(
        namespace,
        [_join_text_runs(item, namespace) for item in string_items],
        date_styles,
        epoch,
    )


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that format numbers as dates."""
    is_date = dict.fromkeys(map(str, DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = _FORMAT_LITERAL.sub("", custom_format.get("formatCode", "")).lower()
        is_date[custom_format.get("numFmtId")] = any(
            letter in tokens for letter in "ymdhs"
        )
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _join_text_runs(item: Element, namespace: str) -> str:
    """Concatenate plain and rich text runs, excluding phonetic hints."""
    text = "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _read_cells(row: Element, context: _WorkbookContext) -> tuple[list, list]:
    """Return a row's cell texts and kinds, filling gaps with nulls."""
    texts, kinds, col_no = [], [], 0
    for cell in row.findall(context.namespace + "c"):
        address = cell.get("r")
        col_no = _COLUMN_NUMBERS[address.rstrip(digits)] if address else col_no + 1
        if value := _read_value(cell, context):
            if (padding := col_no - len(texts)) > 0:
                texts += [None] * padding
                kinds += [None] * padding
            kinds[col_no - 1], texts[col_no - 1] = value
    return texts, kinds


def _read_value(cell: Element, context: _WorkbookContext) -> tuple[str, str] | None:
    """Return a cell's kind and text, using the cached result for formulas."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(context.namespace + "v")
    if cell_type == "inlineStr":
        item = cell.find(context.namespace + "is")
        return (
            None if item is None else ("text", _join_text_runs(item, context.namespace))
        )
    if cell_type == "str" and raw_value is not None:
        return "text", raw_value
    if not raw_value:
        return None
    if cell_type == "s":
        return "text", context.strings[int(raw_value)]
    if cell_type == "b":
        return "boolean", "TRUE" if raw_value in ("1", "true") else "FALSE"
    if cell_type == "e":
        return "error", raw_value
    if cell_type == "d" or cell.get("s", "0") in context.date_styles:
        return _read_date(raw_value, cell_type == "d", context.epoch)
    return "number", raw_value


def _read_date(raw_value: str, is_iso: bool, epoch: datetime) -> tuple[str, str]:
    """Parse a date with second precision. Invalid or out-of-range values are kept unchanged."""
    try:
        if is_iso:
            timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
        else:
            timestamp = epoch + timedelta(seconds=round(float(raw_value) * 86400))
    except (OverflowError, ValueError):
        return "text" if is_iso else "number", raw_value
    return "date", timestamp.isoformat(" ", "seconds")
