"""End-to-end CLI tests, from synthetic input files on disk to exit codes."""

from pathlib import Path

import pytest

from tabaudit.cli import main
from tabaudit.plans.catalog import all_queries
from tabaudit.sources.tables import load
from tabaudit.workspace import RUNS_DIR_SETTING
from tests.support import (
    row_multiset,
    report,
    make_sales_workbook,
    make_sheet_xml,
    workbook,
    write_input,
)


@pytest.fixture
def run(spark):
    yield lambda *args: main(list(map(str, args)), spark)
    spark.conf.unset(RUNS_DIR_SETTING)


def test_all_queries_are_listed_and_documented(run, capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert not [
        name
        for name, description in descriptions.items()
        if f"| `{name}` | {description} |" not in query_docs
    ]


def test_query_command_writes_result_and_reports(spark, run, odd_tables, tmp_path):
    assert (
        run("query", "tax_amount_audit", "--data", odd_tables, "--out", tmp_path) == 0
    )
    (reports_dir,) = tmp_path.glob("tax_amounts-*")
    assert spark.read.parquet(f"{tmp_path}/tax_amount_audit.parquet").count() == len(
        report(f"{reports_dir}/amounts")
    )
    assert report(f"{reports_dir}/currencies")


def test_sales_pipeline_builds_wide_table_from_workbooks(spark, run, tmp_path, out):
    inbox = tmp_path / "inbox"
    channel_map_path = tmp_path / "channels.csv"
    inbox.mkdir()
    for name in ("2024-01.xlsx", "2023-01.xlsx"):
        (inbox / name).write_bytes(
            make_sales_workbook(
                [name[:7], "01", "柜台", "01热饮", "001", "拿铁", 2, 20, 18]
            )
        )
    channel_map_path.write_bytes("原渠道,合并渠道\n柜台,堂食\n".encode("gbk"))

    assert (
        run("ingest-detail", "--inbox", inbox, "--pattern", "2024-*.xlsx", "--out", out)
        == 0
    )
    assert (
        run(
            "consolidate",
            "--data",
            out,
            "--channel-map",
            channel_map_path,
            "--out",
            out,
        )
        == 0
    )
    assert (
        run(
            "export-wide", "--data", out, "--months", "2023-12", "2024-01", "--out", out
        )
        == 0
    )
    wide_df = load(spark, out, "wide_monthly")
    assert row_multiset(wide_df, "channel", "net_2023_12", "net_2024_01") == {
        ("堂食", None, 18.0): 1
    }


def test_ticket_pipeline_ingests_and_audits_workbooks(spark, run, tmp_path):
    inbox = tmp_path / "inbox"
    data_dir = tmp_path / "data"
    (inbox / "own").mkdir(parents=True)
    (inbox / "own" / "a.xlsx").write_bytes(
        workbook({"tab": make_sheet_xml([["Tkt No", "flight_no"], ["12", "XX1"]])})
    )
    write_input(
        data_dir / "header_dictionary.parquet",
        "header_dictionary",
        [("d", "TKT NO", "tkt_num")],
    )

    assert (
        run("unpack", "--inbox", inbox, "--dataset", "tickets", "--out", data_dir) == 0
    )
    assert run("preview", "--inbox", inbox, "--head", 1, "--out", data_dir) == 0
    assert row_multiset(
        load(spark, data_dir, "sheet_previews"), "row_no", "truncated"
    ) == {(1, True): 1}
    assert row_multiset(load(spark, data_dir, "sheet_rows"), "row_no") == {
        (1,): 1,
        (2,): 1,
    }
    assert run("ingest-tickets", "--data", data_dir, "--out", data_dir) == 0
    assert (
        run(
            "audit-tickets",
            "--data",
            data_dir,
            "--audits",
            "intake",
            "--select",
            "OWN",
            "--out",
            data_dir,
        )
        == 0
    )
    (file_report,) = report(f"{data_dir}/reports/intake/files")
    assert (file_report["folder"], file_report["off_width_rows"]) == (
        "own",
        1,
    ) and file_report["missing_required"].startswith("flight_date")
    assert (
        run(
            "audit-tickets",
            "--data",
            data_dir,
            "--select",
            "nothing",
            "--out",
            data_dir,
        )
        == 1
    )

    (inbox / "own" / "x_Duplicate_Details.csv").write_text(
        "TKT_NUM,Flight No,Proposed Adjustment\n012,XX1,Adjust\n"
    )
    summary_xml = make_sheet_xml(
        [["Source_File", "Total_Ticket_Number_Count"], ["a.xlsx", 1]]
    )
    (inbox / "own" / "x_Duplicate_Analysis.xlsx").write_bytes(
        workbook({"Summary Pivot": summary_xml})
    )
    assert run("ingest-detector", "--inbox", inbox, "--out", data_dir) == 0
    assert (
        run(
            "audit-tickets",
            "--data",
            data_dir,
            "--audits",
            "row_counts",
            "--out",
            data_dir,
        )
        == 0
    )
    assert [
        row["status"] for row in report(f"{data_dir}/reports/row_counts/files")
    ] == ["match"]
    assert run("screen-tickets", "--data", data_dir, "--out", data_dir) == 0
    assert (
        run(
            "verify-adjustments",
            "--data",
            data_dir,
            "--also",
            data_dir / "new_exports",
            "--out",
            data_dir,
        )
        == 0
    )
    assert [row["evidence"] for row in report(f"{data_dir}/evidence")] == ["repeated"]
    assert (
        run(
            "outlier-context",
            "--data",
            data_dir,
            "--columns",
            "cabin",
            "TKT_NUM",
            "--out",
            data_dir,
        )
        == 1
    )


def test_check_delivery_fails_on_mismatch_but_only_warns_on_anomalous_rows(
    run, tmp_path, out
):
    header = [
        "门店编码",
        "销售渠道",
        "产品分类",
        "商品编码",
        "商品名称",
        *["2024-01"] * 3,
    ]
    source_rows = [
        (3, header),
        (4, ["01", "堂食", "01热饮", "001", None, "-1", "5", "6"]),
    ]
    delivered_row = (
        "w.xlsx",
        1,
        6,
        "2024-01",
        "01",
        "01热饮",
        None,
        -1.0,
        5.0,
        5.0,
        -1.0,
        None,
        5.0,
        None,
        5.0,
        None,
    )
    write_input(
        tmp_path / "sheet_rows.parquet",
        "sheet_rows",
        [("wide", "w.xlsx", 1, "tab", *row) for row in source_rows],
    )
    write_input(tmp_path / "delivered_rows.parquet", "delivered_rows", [delivered_row])
    write_input(
        tmp_path / "category_scopes.parquet",
        "category_scopes",
        [("01热饮", "beverages"), ("02冰饮", "beverages")],
    )

    assert run("check-delivery", "--data", tmp_path, "--out", out, "--skip-source") == 0
    assert {row["rule_name"] for row in report(f"{out}/warnings_odd_rows")} == {
        "blank_name",
        "negative_qty",
    }
    assert report(f"{out}/warnings_missing_categories") == [
        {"source_file": "w.xlsx", "category": "02冰饮"}
    ]
    assert run("check-delivery", "--data", tmp_path, "--out", out) == 1
    assert {row["measure"] for row in report(f"{out}/mismatches")} == {
        "net",
        "net_dine_in",
    }
    assert run("check-delivery", "--data", tmp_path, "--out", out, "--totals-only") == 1
    assert {row["measure"] for row in report(f"{out}/mismatches")} == {"net"}


def test_check_delivery_reads_workbooks_and_reports_unexpected_values(
    run, tmp_path, out
):
    header = [
        "门店编码",
        "销售渠道",
        "产品分类",
        "商品编码",
        "商品名称",
        *["2024-01"] * 3,
    ]
    source_rows = [
        (3, header),
        (4, ["01", "堂食", "01热饮", "001", "拿铁", "1", "5,000", "4"]),
    ]
    write_input(
        tmp_path / "sheet_rows.parquet",
        "sheet_rows",
        [("wide", "w.xlsx", 1, "tab", *row) for row in source_rows],
    )
    write_input(
        tmp_path / "category_scopes.parquet",
        "category_scopes",
        [("01热饮", "beverages")],
    )
    delivery_dir = tmp_path / "sent"
    delivery_dir.mkdir()
    (delivery_dir / "cut.xlsx").write_bytes(b"PK")
    sheets = {
        "a": make_sheet_xml(
            [["banner"]] * 5
            + [["2024-01", "01", "01热饮", " 拿铁", 1, "5,000", 4], [None]]
        )
    }
    check_args = (
        "check-delivery",
        "--data",
        tmp_path,
        "--inbox",
        delivery_dir,
        "--totals-only",
        "--lines",
        "--out",
        out,
    )

    (delivery_dir / "w.xlsx").write_bytes(workbook(sheets))
    assert run(*check_args) == 0
    assert [
        row["file_path"] for row in report(f"{out}/reports/delivered/unreadable_files")
    ] == ["cut.xlsx"]
    sheets["b"] = make_sheet_xml(
        [["banner"]] * 5 + [["2024-01", "01", "03点心", "蛋糕", 0, 0, 0]]
    )
    (delivery_dir / "w.xlsx").write_bytes(workbook(sheets))
    assert run(*check_args) == 1
    assert [
        (row["finding"], row["finding_value"]) for row in report(f"{out}/findings")
    ] == [("stray_category", "03点心")]
    assert [
        (row["item_name"], row["fault"]) for row in report(f"{out}/line_differences")
    ] == [("蛋糕", "extra")]


def test_name_history_filters_by_item_code(run, odd_tables, out):
    assert (
        run("name-history", "--data", odd_tables, "--codes", "001", "a", "--out", out)
        == 0
    )
    assert {row["item_code"] for row in report(f"{out}/name_history")} == {"001", "a"}


@pytest.mark.parametrize(
    "words",
    ["deliver --row-cap 0", "export-wide --months 1 2", "consolidate --keys period"],
)
def test_invalid_options_fail_fast(run, out, words):
    with pytest.raises(SystemExit):
        run(*words.split(), "--out", out)
