"""Test retail job outputs, validation and failure recovery. All sales data is synthetic."""

import os
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tabaudit.errors import CheckFailed
from tabaudit.operators.mapping import load_mapping
from tabaudit.plans.retail import (
    categories,
    chain,
    consolidation,
    delivery,
    file_deliveries,
    incremental,
    ingest,
    star,
    wide_tables,
)
from tabaudit.plans.retail.name_audits import review_names
from tabaudit.sources.inbox import read_folder
from tabaudit.sources.sinks import resolve_current_version
from tabaudit.sources.tables import Tables, load
from tests.support import (
    row_multiset,
    read_csv_files,
    list_data_files,
    make_df,
    report,
    make_sales_workbook,
    make_sheet_xml,
    workbook,
    write_input,
)

WIDE_SCHEMA = ", ".join(
    [
        f"{key} string"
        for key in ("store_id", "channel", "category", "item_code", "item_name")
    ]
    + [
        f"{measure}_2024_0{month} double"
        for measure in ("qty", "gross", "net")
        for month in (1, 2, 3)
    ]
)
BEVERAGES = delivery.STANDING_ORDERS["beverages"]


def make_sale(**overrides):
    defaults = {
        "period": "2024-01",
        "store_id": "01",
        "channel": "柜台",
        "category": "01热饮",
        "item_code": "001",
    }
    return (
        defaults
        | {
            "item_name": "拿铁",
            "source_file": "a",
            "qty": 1.0,
            "gross": 10.0,
            "net": 8.0,
        }
        | overrides
    )


def inject_failure(monkeypatch, module, func_name, call=1):
    """Patch a function to raise ``InterruptedError`` on call number ``call``, simulating an interrupted job."""
    original, calls = getattr(module, func_name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(func_name)
        if len(calls) == call:
            raise InterruptedError
        return original(*args, **kwargs)

    monkeypatch.setattr(module, func_name, fail_on_nth_call)


@pytest.fixture
def mapping(spark):
    return load_mapping(
        make_df(spark, "channel_map", [("柜台", "堂食"), ("平台", "外卖")])
    )


@pytest.fixture
def scopes(spark):
    return make_df(
        spark, "category_scopes", [("01热饮", "beverages"), ("12周边", "merchandise")]
    )


@pytest.fixture
def wide(spark):
    rows = [
        (
            "01",
            "堂食",
            "01热饮",
            "001",
            "拿铁",
            1.0,
            1.0,
            1.0,
            2e7,
            1.0,
            1.0,
            1.0,
            1.0,
            1.0,
        ),
        ("01", "外卖", "01热饮", "002", "拿铁", 2.0),
        *[
            (store, "堂食", "01热饮", "001", 'a "b"\nc', None, None, 0.0)
            for store in (None, "02")
        ],
    ]
    return make_df(spark, WIDE_SCHEMA, rows)


def test_resent_or_corrupt_workbook_does_not_affect_other_files(
    spark, out, monkeypatch
):
    def make_row(qty):
        return ["2024/1/5", "01", "柜台", "01热饮", "001", "拿铁", qty, "￥1,000", "-"]

    inbox = [
        (1, "北/kept.xlsx", make_sales_workbook(make_row(1), [" "], make_row(1))),
        (2, "resent.xlsx", make_sales_workbook(make_row(2))),
        (3, "broken.xlsx", make_sales_workbook(make_row(3))),
        (4, "~$kept.xlsx", make_sales_workbook(make_row(4))),
    ]
    ingested_df = ingest.ingest_workbooks(make_df(spark, "inbox_files", inbox), out)
    assert row_multiset(
        ingested_df.where("qty = 1"),
        "source_file",
        "row_no",
        "period",
        "store_id",
        "gross",
        "net",
        "city",
    ) == {
        ("北/kept.xlsx", row_no, "2024-01", "01", 1000.0, None, None): 1
        for row_no in (3, 5)
    }
    files_before = list_data_files(f"{out}/{ingest.TABLE}")

    notes = workbook({"notes": make_sheet_xml([["no header"]]), "blank": ""})
    inbox += [
        (5, "resent.xlsx", make_sales_workbook(make_row(5))),
        (6, "broken.xlsx", b"cut off"),
        (7, "notes.xlsx", notes),
    ]
    inject_failure(monkeypatch, ingest, "append_log")
    with pytest.raises(InterruptedError):
        ingest.ingest_workbooks(make_df(spark, "inbox_files", inbox), out)
    ingest.ingest_workbooks(make_df(spark, "inbox_files", inbox), out)

    assert row_multiset(load(spark, out, "pos_detail"), "source_file", "qty") == {
        ("北/kept.xlsx", 1): 2,
        ("resent.xlsx", 5): 1,
    }
    files_after = list_data_files(f"{out}/{ingest.TABLE}")
    assert len(files_before & files_after) == 1
    assert [
        file["file_path"] for file in report(f"{out}/reports/unreadable_files")
    ] == ["broken.xlsx"]
    assert sorted(
        sheet["status"] for sheet in report(f"{out}/reports/skipped_sheets")
    ) == ["empty", "skipped"]

    ingest.ingest_workbooks(make_df(spark, "inbox_files", inbox), out)
    assert list_data_files(f"{out}/{ingest.TABLE}") == files_after


def test_hidden_and_empty_files_are_reported_until_fixed(spark, tmp_path, out):
    content = make_sales_workbook(
        ["2024-01", "01", "柜台", "01热饮", "001", "拿铁", 1, 1, 1]
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_ingest(mtime, **files):
        for name, data in files.items():
            (inbox / f"{name}.xlsx").write_bytes(data)
            os.utime(inbox / f"{name}.xlsx", (mtime, mtime))
        ingested_df = ingest.ingest_workbooks(read_folder(spark, str(inbox)), out)
        errors = {
            row["file_path"]: row["error"].split(":")[0]
            for row in report(f"{out}/reports/unreadable_files")
        }
        return sorted(row.source_file for row in ingested_df.collect()), errors

    assert write_and_ingest(1, a=content, _b=content) == (
        ["a.xlsx"],
        {"_b.xlsx": "HiddenName"},
    )
    assert write_and_ingest(2, a=b"", c=content) == (
        ["c.xlsx"],
        {"_b.xlsx": "HiddenName", "a.xlsx": "BadZipFile"},
    )
    assert write_and_ingest(3, a=content) == (
        ["a.xlsx", "c.xlsx"],
        {"_b.xlsx": "HiddenName"},
    )


def test_consolidation_writes_reports_and_rerun_overwrites_output(spark, out, mapping):
    sales = [
        make_sale(),
        make_sale(source_file="b"),
        make_sale(period="2024-02", item_name="0", channel="团购"),
        make_sale(item_code="002", item_name="test", system_name="拿铁"),
    ]
    detail_df = make_df(spark, "pos_detail", sales)
    assert consolidation.run_consolidation(detail_df, out, mapping).count() == 3
    assert report(f"{out}/reports/unmapped_channels") == [
        {"channel": "团购", "row_count": 1, "net": 8.0}
    ]
    origins = {
        row["name_origin"]: row["codes"]
        for row in report(f"{out}/reports/name_origins")
    }
    assert origins == {"item_name": 1, "system_name": 1}

    by_name_df = consolidation.run_consolidation(
        detail_df, out, keys=["item_name"], deduplicate=True
    )
    expected = [("拿铁", "2024-01", 2, 1, 8.0), ("拿铁", "2024-02", 1, 0, 0.0)]
    assert row_multiset(
        by_name_df, "item_name", "period", "detail_rows", "removed_rows", "removed_net"
    ) == Counter(expected)
    assert {"measure": "detail_rows", "before": 4, "after": 3} in report(
        f"{out}/reports/deduplication"
    )


def test_join_fan_out_fails_run_and_preserves_previous_tables(spark, out, mapping):
    detail_df = make_df(spark, "pos_detail", [make_sale()])
    for job, table in (
        (consolidation.run_consolidation, consolidation.TABLE),
        (star.export_star_schema, star.FACT_TABLE),
    ):
        job(detail_df, out, mapping)
        with pytest.raises(CheckFailed, match="lost or gained"):
            job(detail_df, out, mapping.union(mapping))
        assert row_multiset(load(spark, out, table), "net") == {(8.0,): 1}


def test_wide_table_includes_every_input_month(spark, out):
    aggregate_df = make_df(
        spark,
        "pos_detail",
        [make_sale(period=period) for period in ("2019-12", "2031-01", None)],
    )
    wide_df = wide_tables.export_wide_table(aggregate_df, out)
    assert [column for column in wide_df.columns if column.startswith("net")] == [
        "net_2019_12",
        "net_2031_01",
    ]
    assert row_multiset(load(spark, out, "quarantine"), "period") == {(None,): 1}


def test_star_schema_has_unique_dimension_keys_and_strict_mode_rejects_conflicts(
    spark, out, mapping
):
    detail_df = make_df(
        spark,
        "pos_detail",
        [
            make_sale(),
            make_sale(category="12周边"),
            make_sale(store_id="02", period=None),
        ],
    )
    with pytest.raises(CheckFailed, match="001"):
        star.export_star_schema(detail_df, out, mapping, strict=True)
    assert not list(Path(out).glob("*.parquet"))

    tables = star.export_star_schema(detail_df, out, mapping)
    assert report(f"{out}/reports/codes_with_several_categories") == [
        {"item_code": "001", "categories": 2}
    ]
    for dimension, key in {
        "dim_product": "item_code",
        "dim_store": "store_id",
        "dim_date": "month_start",
    }.items():
        assert row_multiset(tables[dimension], key) == row_multiset(
            tables[star.FACT_TABLE].select(key).dropna().distinct()
        )


def test_review_list_is_sorted_by_net_and_includes_junk_and_system_names(spark):
    sales = [make_sale(), make_sale(item_code="002", item_name="0", system_name="美式")]
    sales.append(make_sale(item_code="003", item_name=None, net=9.0))
    reports = review_names(make_df(spark, "pos_detail", sales))
    review_rows = (
        reports["review_list"]
        .select("item_code", "junk_names", "system_names")
        .collect()
    )
    assert list(map(tuple, review_rows)) == [("003", "", ""), ("002", "0", "美式")]
    assert row_multiset(reports["statuses"]) == Counter(
        [("normal", 1, 8.0), ("fallback_used", 1, 8.0), ("no_name", 1, 9.0)]
    )


def test_all_names_of_flagged_code_are_reported_without_truncation(spark):
    sales = [make_sale(item_name=str(n), system_name=f"name {n}") for n in range(9)]
    reports = review_names(
        make_df(spark, "pos_detail", [*sales, make_sale(item_code="002")])
    )
    assert row_multiset(reports["review_list"], "junk_count", "system_count") == {
        (9, 9): 1
    }
    assert row_multiset(reports["all_names"], "item_code", "kind") == {
        ("001", "junk"): 9,
        ("001", "system"): 9,
    }


def make_wide_sheets(spark, **files):
    """Build a ``sheet_rows`` DataFrame from each file's ``(month_labels, *data_rows)``, with the header in row 1."""
    key_headers = ["门店编码", "销售渠道", "产品分类", "商品编码", "商品名称"]
    sheets = {
        name: [key_headers + month_labels * 3, *data_rows]
        for name, (month_labels, *data_rows) in files.items()
    }
    rows = [
        ("wide", name, 1, "tab", *row)
        for name, sheet in sheets.items()
        for row in enumerate(sheet, 1)
    ]
    return make_df(spark, "sheet_rows", rows)


def test_nonstandard_month_labels_stay_distinct_and_do_not_block_delivery(
    spark, scopes, out
):
    data_row = ["01", "堂食", "12周边", "001", "杯子", "1", "2", "3"]
    sheets_df = make_wide_sheets(
        spark,
        sound=(["2024-01"], data_row),
        odd=(["2024/02"], data_row),
        odder=(["2025/07"], data_row),
    )
    wide_tables.ingest_wide_sheets(sheets_df, out)
    expected = [
        ("sound", "2024-01", 3.0),
        ("odd", "2024/02", 3.0),
        ("odder", "2025/07", 3.0),
    ]
    assert row_multiset(
        wide_tables.read_wide_cells(Tables(spark, out)), "source_file", "period", "net"
    ) == Counter(expected)
    result = delivery.build_delivery(
        load(spark, out, "wide_monthly"),
        scopes,
        delivery.DeliverySpec("merchandise"),
        out,
    )
    assert (result.failed_checks, row_multiset(result.rows, "period", "net")) == (
        [],
        {("2024-01", 3.0): 1},
    )


def test_files_are_delivered_independently_and_invalid_deliveries_are_not_published(
    spark, scopes, out, monkeypatch
):
    months = ["2024-01", "2024-02"]
    amounts = ["1", "1", "¥2", "2", "0.125", "3"]
    dine_in, takeaway, null_channel = (
        ["01", channel, "01热饮", "001", "拿铁", *amounts]
        for channel in ("堂食", "外卖", None)
    )
    merchandise = ["01", "团购", "12周边", "002", "杯子", *amounts]
    files = {
        "sound": (months, dine_in, takeaway),
        "stray": (months, dine_in, takeaway, null_channel, merchandise),
    }
    sheets_df = make_wide_sheets(
        spark,
        **files,
        twice=(months[:1] * 2, merchandise),
        spoilt=(months, merchandise),
    )

    def roll_up_with_data_loss(*args, **kwargs):
        return delivery.roll_up(*args, **kwargs).where(
            "source_file != 'spoilt' OR period = '2024-01'"
        )

    monkeypatch.setattr(file_deliveries, "roll_up", roll_up_with_data_loss)
    results_df = file_deliveries.deliver_each_file(sheets_df, scopes, out, row_cap=1)
    attempted_df = results_df.where("status != 'empty'")
    assert row_multiset(
        attempted_df, "source_file", "scope_name", "status", "line_count", "net"
    ) == Counter(
        [
            ("sound", "beverages", "delivered", 2, 6.25),
            ("stray", "beverages", "bad_channels", None, None),
            ("stray", "merchandise", "delivered", 2, 3.13),
            ("spoilt", "merchandise", "failed_check", None, None),
            *[
                ("twice", scope, "bad_layout", None, None)
                for scope in ("beverages", "merchandise")
            ],
        ]
    )
    published_dir = Path(resolve_current_version(spark, f"{out}/deliveries"))
    files_per_folder = Counter(
        (str(file.parents[1].relative_to(published_dir)),)
        for file in read_csv_files(published_dir)
    )
    assert files_per_folder == {
        folder: 2
        for folder in row_multiset(results_df.where("status = 'delivered'"), "folder")
    }


def test_wide_ingest_merges_files_with_different_months_and_rejects_invalid_headers(
    spark, out
):
    key_headers = ["门店编码", "销售渠道", "产品分类", "商品编码", "商品名称"]
    headers = {
        "january": key_headers + ["2024-01"] * 3,
        "march": key_headers + ["2024-03"] * 3,
        "uneven": key_headers + ["2024-01", "2024-01", "2024-02"],
        "renamed": key_headers[::-1] + ["2024-01"] * 3,
    }
    data_row = ["01", "堂食", "01热饮", "001", "拿铁", "1", "2,000", "-"]
    rows = [
        ("wide", file, 1, "tab", *row)
        for file, header in headers.items()
        for row in ((1, header), (2, data_row))
    ]
    wide_tables.ingest_wide_sheets(make_df(spark, "sheet_rows", rows), out)
    expected = [("2024-01", 2000.0, None), ("2024-03", 2000.0, None)]
    assert row_multiset(
        wide_tables.wide_to_long(spark, out), "period", "gross", "net"
    ) == Counter(expected)
    assert {
        file["source_file"]: file["refusal"]
        for file in report(f"{out}/reports/refused_files")
    } == {
        "uneven": "month blocks differ in their labels",
        "renamed": "key titles differ",
    }
    (category,) = report(f"{out}/reports/categories")
    assert category == {
        "category": "01热饮",
        "row_count": 2,
        "qty": 2,
        "gross": 4000,
        "net": 0,
    }


def test_category_matching_reports_exact_near_missing_and_candidate_labels(
    spark, tmp_path
):
    labels = [
        "11周边",
        "11周边",
        "11 周边",
        "16周边－ＤＩＹ",
        "16周边-Diy",
        "01周边热饮",
        "餐盒",
        "其他",
        None,
    ]
    requested = [(label, "merchandise") for label in ("11周边", "16周边-diy", "99无")]
    write_input(
        tmp_path / "wide_monthly.parquet",
        "category string",
        [(label,) for label in labels],
    )
    write_input(
        tmp_path / "category_scopes.parquet",
        "category_scopes",
        [*requested, ("01周边热饮", "beverages")],
    )
    assert row_multiset(
        categories.wanted_category_match(spark, str(tmp_path))
    ) == Counter(
        [
            ("11周边", "11周边", "exact", 2),
            ("16周边-diy", "16周边-Diy", "near", 1),
            ("99无", None, "missing", 0),
            *[
                (None, label, "candidate", 1)
                for label in ("11 周边", "16周边－ＤＩＹ", "餐盒")
            ],
        ]
    )


def test_delivery_is_sorted_and_partitioned_by_month_range(wide, scopes, out):
    delivery.build_delivery(
        wide, scopes, replace(BEVERAGES, row_cap=2), out
    ).require_passed()
    csv_files = read_csv_files(out)
    assert [(file.parent.name, len(rows) - 1) for file, rows in csv_files.items()] == [
        ("months=2024-01~2024-02", 2),
        ("months=2024-03~2024-03", 2),
        ("months=2024-03~2024-03", 1),
    ]
    header = ["period", "store_id", "category", "item_name", *BEVERAGES.amounts]
    assert all(rows[0] == header for rows in csv_files.values())
    data_rows = [row for rows in csv_files.values() for row in rows[1:]]
    assert data_rows == sorted(data_rows)
    assert data_rows[0][3:9] == ["拿铁", "3.00", "20000000.00", "1.00", "1.00", "2.00"]


@pytest.mark.parametrize(
    ("change", "failed"),
    [
        (lambda df: df.replace("外卖", "团购"), ["channel_sums", "channels"]),
        (lambda df: df.where("channel = '堂食'"), ["channels"]),
        (lambda df: df.replace("01热饮", "03点心"), ["channels", "not_empty"]),
    ],
)
def test_failed_check_blocks_delivery(wide, scopes, out, change, failed):
    assert (
        delivery.build_delivery(change(wide), scopes, BEVERAGES, out).failed_checks
        == failed
    )
    assert not read_csv_files(out)


def test_failed_rerun_unpublishes_previous_delivery_but_keeps_its_files(
    spark, wide, scopes, out
):
    delivery.build_delivery(wide, scopes, BEVERAGES, out)
    assert delivery.read_delivery(spark, BEVERAGES, out).count() == 5
    files_before = read_csv_files(out)
    assert delivery.build_delivery(
        wide.replace("外卖", "团购"), scopes, BEVERAGES, out
    ).failed_checks
    with pytest.raises(CheckFailed, match="no current version"):
        delivery.read_delivery(spark, BEVERAGES, out)
    assert read_csv_files(out) == files_before


def test_dry_run_validates_without_writing_delivery(wide, scopes, out):
    result = delivery.build_delivery(wide, scopes, BEVERAGES, out, dry_run=True)
    assert (result.failed_checks, result.rows.count(), read_csv_files(out)) == (
        [],
        5,
        {},
    )


def test_deliver_from_detail_quarantines_null_and_out_of_range_periods(
    spark, mapping, scopes, out
):
    sales = [
        make_sale(),
        make_sale(channel="团购"),
        make_sale(period=None),
        make_sale(period="2022-12"),
        make_sale(category="12周边"),
    ]
    delivered_df = delivery.deliver_from_detail(
        make_df(spark, "pos_detail", sales), mapping, scopes, out
    )
    assert row_multiset(
        delivered_df, "period", "net", "net_dine_in", "net_delivery"
    ) == {("2024-01", 16.0, 8.0, 0.0): 1}
    assert row_multiset(spark.read.parquet(f"{out}/quarantine.parquet"), "period") == {
        (None,): 1,
        ("2022-12",): 1,
    }
    assert [row["channel"] for row in report(f"{out}/reports/stray_channels")] == [
        "团购"
    ]


def test_incremental_load_upserts_deletes_and_recovers_from_interruption(
    spark, out, monkeypatch
):
    aggregate = incremental.MonthlyAggregate(spark, out)
    initial_sales = [
        make_sale(),
        make_sale(period="2024-02"),
        make_sale(source_file="b"),
        make_sale(source_file="gone", period=None),
    ]
    aggregate.apply_load(
        make_df(
            spark,
            "pos_detail",
            [*initial_sales, make_sale(source_file="c", period="2023-05")],
        )
    )
    unaffected_files = list_data_files(f"{out}/aggregate/month=2023-05")
    # Corrupt an unaffected month's partition so that any later load that reads it fails.
    (contribution_file,) = list_data_files(f"{out}/contributions/month=2023-05")
    contribution_file.write_bytes(b"unreadable")

    resent_df = make_df(
        spark, "pos_detail", [make_sale(qty=5.0), make_sale(period="2024-03")]
    )
    emptied_files_df = make_df(spark, "source_file string", [("gone",)])
    inject_failure(monkeypatch, incremental, "replace_partitions", call=2)
    with pytest.raises(InterruptedError):
        aggregate.apply_load(resent_df, emptied_files_df)
    for _ in range(2):
        aggregate.apply_load(resent_df, emptied_files_df)
        expected = [("2023-05", 1.0, 1), ("2024-01", 6.0, 2), ("2024-03", 1.0, 1)]
        assert row_multiset(
            aggregate.read(), "period", "qty", "source_files"
        ) == Counter(expected)
    assert (
        list_data_files(f"{out}/aggregate/month=2023-05") == unaffected_files != set()
    )


def test_key_totals_are_consistent_whether_or_not_files_share_a_month(spark, out):
    aggregate = incremental.MonthlyAggregate(spark, out)

    def load_and_read_totals(sales, *emptied_files):
        emptied_files_df = make_df(
            spark, "source_file string", [(name,) for name in emptied_files]
        )
        aggregate.apply_load(make_df(spark, "pos_detail", sales), emptied_files_df)
        return row_multiset(
            aggregate.read(), "store_id", "period", "net", "detail_rows", "source_files"
        )

    assert load_and_read_totals([]) == {}
    single_file_totals = load_and_read_totals(
        [make_sale(net=0.38)] * 3
        + [
            make_sale(store_id=None, net=None),
            make_sale(period=None),
            make_sale(period="soon"),
        ]
    )
    null_key_totals = Counter([(None, "2024-01", 0.0, 1, 1), ("01", None, 8.0, 1, 1)])
    assert single_file_totals.total() == 4 and null_key_totals < single_file_totals
    late_sales = [
        make_sale(source_file="b", store_id=None),
        make_sale(source_file="b", period=None),
    ]
    assert load_and_read_totals(
        late_sales
    ) == single_file_totals - null_key_totals + Counter(
        [(None, "2024-01", 8.0, 2, 2), ("01", None, 16.0, 2, 2)]
    )
    assert load_and_read_totals([], "b") == single_file_totals
    assert load_and_read_totals([], "a") == {}
    assert load_and_read_totals([make_sale(), make_sale(source_file=None)]) == {
        ("01", "2024-01", 16.0, 2, 2): 1
    }


def test_pipeline_resumes_after_interruption_without_data_loss(
    spark, mapping, scopes, out, monkeypatch
):
    sales = [
        ["2024-01", "01", "柜台", "01热饮", "001", "拿铁", 1, 1, 1],
        ["2024-02", None, "平台", "01热饮", "001", "0", 1, 2, 2],
        ["2019-01", "01", "平台", "01热饮", "001", "拿铁", 1, 4, 4],
        ["2024-01", "01", "团购", "12周边", "002", '杯 "大",\n号', 1, 8, 8],
        ["soon", "01", "柜台", "01热饮", "001", "拿铁", 1, 16, 16],
    ]
    inbox_df = make_df(
        spark, "inbox_files", [(1, "a.xlsx", make_sales_workbook(*sales))]
    )
    pipeline = chain.RetailPipeline(inbox_df, mapping, scopes, out, row_cap=1)
    inject_failure(monkeypatch, wide_tables, "export_wide_table")
    with pytest.raises(InterruptedError):
        pipeline.run()
    assert row_multiset(pipeline.run(), "stage", "status", "output", "net") == Counter(
        [
            ("ingest", "skipped", "sales_lines", 31.0),
            ("consolidate", "skipped", "monthly_sales", 31.0),
            ("star_schema", "skipped", "fact_sales", 31.0),
            ("wide_table", "ran", "wide_monthly", 15.0),
            ("wide_table", "ran", "quarantine", 16.0),
            ("deliver_beverages", "ran", "csv", 7.0),
            ("deliver_merchandise", "ran", "csv", 8.0),
            ("check_beverages", "ran", None, None),
            ("check_merchandise", "ran", None, None),
        ]
    )


def test_unmapped_channel_is_retained_in_wide_table_and_blocks_only_affected_delivery(
    spark, mapping, scopes, out
):
    channel_category_pairs = [
        ("柜台", "01热饮"),
        ("平台", "01热饮"),
        ("团购", "01热饮"),
        ("团购", "12周边"),
    ]
    content = make_sales_workbook(
        *[
            ["2024-01", "01", *pair, "001", "拿铁", 1, 1, 1]
            for pair in channel_category_pairs
        ]
    )
    inbox_df = make_df(spark, "inbox_files", [(1, "a.xlsx", content)])
    summary_df = chain.RetailPipeline(inbox_df, mapping, scopes, out).run()
    assert row_multiset(summary_df.where("output = 'wide_monthly'"), "net") == {
        (4.0,): 1
    }
    incomplete_stages = dict(
        summary_df.where("status != 'ran'").select("stage", "status").collect()
    )
    assert incomplete_stages == {
        "deliver_beverages": "failed",
        "check_beverages": "not_run",
    }
    assert read_csv_files(f"{out}/deliver_merchandise") and not read_csv_files(
        f"{out}/deliver_beverages"
    )


def test_pipeline_reads_detail_partitions_once(
    spark, mapping, scopes, out, monkeypatch
):
    content = make_sales_workbook(
        ["2024-01", "01", "柜台", "12周边", "001", "杯子", 1, 1, 1]
    )
    inbox_df = make_df(
        spark,
        "inbox_files",
        [(file_id, f"{file_id}.xlsx", content) for file_id in range(3)],
    )
    original_read = ingest.read_partitions
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_spy(*args):
        df = original_read(*args)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(ingest, "read_partitions", read_spy)
    chain.RetailPipeline(inbox_df, mapping, scopes, out).run()
    assert rows_read.value == 3


def test_deduplicated_consolidation_repartitions_large_input_for_both_aggregations(
    spark, odd_tables, monkeypatch
):
    expected = row_multiset(consolidation.consolidate_deduplicated(spark, odd_tables))
    task_count_calls = []
    monkeypatch.setattr("tabaudit.operators.grouping.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(
        "tabaudit.operators.grouping.task_count",
        lambda session: task_count_calls.append(session) or 5,
    )
    assert (
        row_multiset(consolidation.consolidate_deduplicated(spark, odd_tables))
        == expected
    )
    assert len(task_count_calls) == 2
