"""Tests for file readers and output sinks. The corrupt files are synthetic."""

import csv
import io
from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from tabaudit import workspace
from tabaudit.errors import CheckFailed, LayoutError
from tabaudit.plans import files
from tabaudit.sources import sinks, unpack, workbooks
from tabaudit.sources.delimited import delimited_fields, read_delimited
from tabaudit.sources.inbox import list_sources, read_folder
from tabaudit.sources.workbooks import read_workbooks, unreadable_files, workbook_cells
from tests.support import (
    row_multiset,
    read_csv_files,
    list_data_files,
    make_df,
    make_sheet_xml,
    workbook,
    write_input,
)

SHARED_STRINGS_XML = """
<si><t xml:space="preserve"> plain </t></si>
<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>
<si><t>a_x000D_b_x005F_x000D_</t></si>
"""
STYLES_XML = """
<numFmts>
  <numFmt numFmtId="164" formatCode="yyyy&quot;年&quot;m&quot;月&quot;"/>
  <numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/>
</numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""
ALL_CELL_TYPES_XML = """
<row r="2">
  <c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c t="s"><v>2</v></c><c r="E2" s="1"/>
  <c r="AA2" t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>
</row>
<row r="9">
  <c r="A9"><v>1.50</v></c><c r="B9" s="1"><v>45000.75</v></c><c r="C9" s="2"><v>45000</v></c>
  <c r="D9" s="3"><v>45000</v></c><c r="E9" s="1"><v>1e300</v></c><c r="F9" t="d"><v>2024-01-05T09:30:00Z</v></c>
</row>
<row>
  <c t="b"><v>1</v></c><c t="e"><f>1/0</f><v>#DIV/0!</v></c><c t="str"><f>A1</f><v>cached</v></c><c><f>A1</f></c>
</row>
"""


def arrivals(spark, contents: dict[str, bytes]):
    return make_df(
        spark,
        "inbox_files",
        [(file_id, *file) for file_id, file in enumerate(contents.items(), 1)],
    )


def test_reads_all_cell_types_at_correct_positions(spark):
    content = workbook(
        {"first": "", "second": ALL_CELL_TYPES_XML}, SHARED_STRINGS_XML, STYLES_XML
    )
    cells = workbook_cells(
        read_workbooks(arrivals(spark, {"a.xlsx": content}))
    ).collect()
    assert {(cell.sheet_no, cell.sheet) for cell in cells} == {(2, "second")}
    assert {
        (cell.row_no, cell.col_no): (cell.cell_kind, cell.cell_text) for cell in cells
    } == {
        (2, 1): ("text", " plain "),
        (2, 3): ("text", "rich text"),
        (2, 4): ("text", "a\rb_x000D_"),
        (2, 27): ("text", "inline"),
        (9, 1): ("number", "1.50"),
        (9, 2): ("date", "2023-03-15 18:00:00"),
        (9, 3): ("date", "2023-03-15 00:00:00"),
        (9, 4): ("number", "45000"),
        (9, 5): ("number", "1e300"),
        (9, 6): ("date", "2024-01-05 09:30:00"),
        (10, 1): ("boolean", "TRUE"),
        (10, 2): ("error", "#DIV/0!"),
        (10, 3): ("text", "cached"),
    }


def test_reads_dates_in_1904_date_system(spark):
    content = workbook(
        {"a": '<row><c s="1"><v>1</v></c></row>'},
        "",
        STYLES_XML,
        '<workbookPr date1904="1"/>',
    )
    assert read_workbooks(arrivals(spark, {"a.xlsx": content})).first().cells == [
        "1904-01-02 00:00:00"
    ]


@pytest.mark.parametrize("share_bytes", [10**9, 100])
def test_workbook_yields_each_row_once_or_single_error_for_any_split_size(
    spark, monkeypatch, share_bytes
):
    monkeypatch.setattr(workbooks, "SHARE_BYTES", share_bytes)
    numbers = range(1, unpack.BATCH_ROWS + 5)
    unnumbered_xml = make_sheet_xml([[number] for number in numbers])
    mixed_xml = "".join(
        (f'<row r="{n}">' if n % 3 else "<row>") + f"<c><v>{n}</v></c></row>"
        for n in numbers
    )
    valid = workbook({"mixed": mixed_xml, "unnumbered": unnumbered_xml, "blank": ""})
    contents = {
        "sound": valid,
        "cut": valid[:200],
        "empty": b"",
        "late": workbook({"a": mixed_xml + "<row>"}),
    }
    df = read_workbooks(arrivals(spark, contents))
    assert row_multiset(
        df.selectExpr(
            "file_path", "sheet", "row_no", "get(cells, 0)", "split(error, ':')[0]"
        )
    ) == Counter(
        [
            *[
                ("sound", sheet, number, str(number), None)
                for sheet in ("mixed", "unnumbered")
                for number in numbers
            ],
            ("sound", "blank", 1, None, None),
            *[(path, None, None, None, "BadZipFile") for path in ("cut", "empty")],
            ("late", None, None, None, "ParseError"),
        ]
    )


def test_cell_extract_round_trip(spark, tmp_path):
    rng = Random(3)
    grids = [
        [rng.choices([None, 7, -0.25, "茶 <&>", " x"], k=6) for _ in range(5)]
        for _ in range(4)
    ]
    inbox = [
        (file_id, "same.xlsx", workbook({"tab": make_sheet_xml(grid)}))
        for file_id, grid in enumerate(grids)
    ]
    write_input(
        tmp_path / "inbox_files.parquet",
        "inbox_files",
        [*inbox, (8, "d/~$a.xlsx", b""), (9, "b.xlsx", b"")],
    )
    expected = [
        (
            file_id,
            1,
            row_no,
            col_no,
            "tab",
            "text" if isinstance(value, str) else "number",
            str(value),
        )
        for file_id, grid in enumerate(grids)
        for row_no, row in enumerate(grid, 1)
        for col_no, value in enumerate(row, 1)
        if value is not None
    ]
    error_row = (9, None, None, None, None, "unreadable", None)
    assert row_multiset(files.workbook_cell_extract(spark, str(tmp_path))) == Counter(
        [*expected, error_row]
    )


def test_csv_round_trip_in_every_encoding(spark, tmp_path):
    records = [
        ["é", "a,b", 'say "x"'],
        ["two\r\nlines"],
        ["", " padded ", "x" * 200_000, "°"],
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([records[0], [], *records[1:]])
    encodings = {
        "a.csv": "utf-8",
        "b.csv": "utf-8-sig",
        "lookups/c.csv": "gbk",
        "d.csv": "cp1252",
    }
    inbox = [
        (n, path, buffer.getvalue().encode(codec))
        for n, (path, codec) in enumerate(encodings.items())
    ]
    inbox += [(8, "bad.csv", b"\x81"), (9, "none.csv", b"")]
    write_input(tmp_path / "inbox_files.parquet", "inbox_files", inbox)
    assert row_multiset(files.delimited_file_decode(spark, str(tmp_path))) == Counter(
        (file_id, record_no, field_no, encoding.removesuffix("-sig"), field.strip())
        for file_id, encoding in enumerate(encodings.values())
        for record_no, record in enumerate(records, 1)
        for field_no, field in enumerate(record, 1)
    )


def test_read_delimited_preserves_bare_carriage_return_and_reports_decode_errors(spark):
    records_df = read_delimited(
        arrivals(spark, {"a.csv": b'a\rb,5" pipe\n""\nlast', "b.csv": b"\x81"}),
        {"": "cp1252"},
    )
    expected = [(1, "a\rb"), (1, '5" pipe'), (2, ""), (3, "last")]
    assert row_multiset(
        delimited_fields(records_df), "record_no", "field_text"
    ) == Counter(expected)
    assert row_multiset(unreadable_files(records_df), "file_path") == {("b.csv",): 1}


def test_lookup_mappings_use_latest_file_version(spark, tmp_path):
    latest_csv = "原,新\n柜台, 堂食\n柜台,堂食\n(空白),堂食\n电话,堂食\n电话,外卖\n团购,\n短行\n".encode(
        "gbk"
    )
    inbox = [
        (1, "lookups/a.csv", b"from,to\nold,gone\n"),
        (2, "lookups/a.csv", latest_csv),
        (3, "b.csv", b"a,b\nc,d"),
    ]
    write_input(tmp_path / "inbox_files.parquet", "inbox_files", inbox)
    mappings_df = files.lookup_file_mappings(spark, str(tmp_path))
    expected = [
        ("柜台", "堂食", 2, False),
        (None, "堂食", 1, False),
        ("电话", None, 2, True),
        ("原", "新", 1, False),
    ]
    assert row_multiset(
        mappings_df, "orig", "mapped", "entries", "is_conflict"
    ) == Counter(expected)


def test_lookup_file_skips_first_row_only_with_header_option(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text("a,b\nc,d\n")
    assert row_multiset(files.read_lookup_file(spark, str(path))) == {
        ("a", "b"): 1,
        ("c", "d"): 1,
    }
    assert row_multiset(files.read_lookup_file(spark, str(path), header=True)) == {
        ("c", "d"): 1
    }


def test_lookup_workbook_columns_are_selected_by_header(spark, tmp_path):
    path = tmp_path / "lookup.xlsx"
    first_xml = make_sheet_xml([["note", "to", " from"], ["-", "堂食", "柜台"]])
    second_xml = make_sheet_xml([["a"], ["b", "c", "d"]])
    path.write_bytes(workbook({"first": first_xml, "second": second_xml}))
    assert row_multiset(files.read_lookup_file(spark, str(path), ["from", "to"])) == {
        ("柜台", "堂食"): 1
    }
    with pytest.raises(CheckFailed, match="target"):
        files.read_lookup_file(spark, str(path), ["from", "target"])
    assert row_multiset(
        read_workbooks(read_folder(spark, str(path)), rows=1), "row_no"
    ) == {(1,): 2}


def test_lists_sources_recursively_with_relative_paths(spark, tmp_path):
    root = tmp_path / "in box"
    for name in (
        "top.xlsx",
        "South 2/a.xlsx",
        "South 2/~$a.xlsx",
        "South 2/note.txt",
        "x/1_Duplicate_Analysis.xlsx",
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"123")
    sources_df = list_sources(
        read_folder(spark, str(root)), include=["south"], exclude=files.PREVIOUS_OUTPUTS
    )
    expected = [("", "top.xlsx", 3, False), ("South 2", "a.xlsx", 3, True)]
    assert row_multiset(
        sources_df, "folder", "file_name", "size_bytes", "selected"
    ) == Counter(expected)


def test_non_ascii_folder_is_read_or_raises_locale_error(spark, tmp_path):
    (tmp_path / "新店").mkdir()
    (tmp_path / "新店" / "a.xlsx").write_bytes(b"123")
    try:
        assert row_multiset(read_folder(spark, str(tmp_path)), "file_path") == {
            ("新店/a.xlsx",): 1
        }
    except CheckFailed as exc:
        assert "UTF-8 locale" in str(exc)


def test_write_delimited_preserves_order_and_special_characters_across_files(
    strained, out
):
    rows = [
        (f"{number:03d}", text)
        for number, text in enumerate([' a "b",\nc ', "\\", "😀", "#x"] * 10)
    ]
    df = make_df(strained, "id string, name string", rows[::-1])
    assert row_multiset(sinks.write_delimited(df.orderBy("id"), out)) == Counter(rows)
    part_files = read_csv_files(out).values()
    assert len(part_files) > 1 and all(file[0] == ["id", "name"] for file in part_files)
    assert [tuple(row) for file in part_files for row in file[1:]] == rows


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, out):
    schema = "value int, unit string"
    initial_df = make_df(spark, schema, [(1, "a"), (2, "b"), (3, "c")])
    sinks.replace_partitions(initial_df, out, initial_df.select("unit"))
    files_before = list_data_files(f"{out}/unit=c")
    sinks.replace_partitions(
        make_df(spark, schema, [(9, "a")]),
        out,
        make_df(spark, "unit string", [("a",), ("b",)]),
    )
    assert row_multiset(
        sinks.read_partitions(spark, out, initial_df.schema)
    ) == Counter([(9, "a"), (3, "c")])
    assert list_data_files(f"{out}/unit=c") == files_before


def test_writes_empty_table_and_raises_on_row_count_mismatch(spark, out):
    stored_df = sinks.write_table(spark.range(5).where("id < 0"), out)
    with pytest.raises(CheckFailed, match="0 rows instead of 1"):
        sinks.verify_row_count(stored_df, 1, out)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(1), str(tmp_path / "theirs"))
    assert (tmp_path / "theirs" / "notes.txt").read_text() == "keep me"


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_scratch_folder_is_deleted_and_config_restored_on_exit(spark):
    with workspace.scratch_folder(spark) as scratch_dir:
        stored_df = workspace.materialize_parquet(
            spark.range(3, numPartitions=1), scratch_dir
        )
        (file,) = [Path(uri.removeprefix("file:")) for uri in stored_df.inputFiles()]
        assert stored_df.count() == 3 and file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"


def test_collect_distinct_raises_instead_of_truncating(spark):
    assert workspace.collect_distinct(spark.range(3), "id", 3) == [0, 1, 2]
    with pytest.raises(LayoutError):
        workspace.collect_distinct(spark.range(4), "id", 3)


def test_partitioned_csv_stays_sorted_when_sort_spills(spark, out):
    df = spark.range(400_000).selectExpr(
        "if(id >= 0, 'only', NULL) AS part", "400000 - id AS line"
    )
    sinks.write_partitioned_csv(
        df.repartition("part"), out, ["part"], ["line"], row_cap=10**6
    )
    (csv_rows,) = read_csv_files(out).values()
    assert all(int(line) == number for number, (line,) in enumerate(csv_rows[1:], 1))


def test_read_partitions_limits_partition_discovery_tasks(spark, out):
    df = spark.range(70).selectExpr("id", "string(id) AS unit")
    sc = spark.sparkContext
    sinks.replace_partitions(df, out, df.select("unit"))
    sc.setLocalProperty("spark.jobGroup.id", out)
    stored_df = sinks.read_partitions(spark, out, df.schema)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert row_multiset(stored_df) == row_multiset(df)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(out)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [tracker.getStageInfo(stage).numTasks for stage in stages] == [8]
