"""Check queries against hand-computed results on small synthetic datasets."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tabaudit.operators import names
from tabaudit.plans.catalog import all_queries
from tabaudit.plans.retail.model import PRODUCT_NAME_COLUMNS
from tests.support import row_multiset, make_df, write_input


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def sheet(*sheet_key, rows: list[list], first: int = 1) -> list[tuple]:
    return [(*sheet_key, row_no, cells) for row_no, cells in enumerate(rows, first)]


WIDE_SCHEMA = (
    "store_id string, channel string, category string, item_code string, item_name string, "
    + ", ".join(
        f"{measure}_{month} double"
        for measure in ("qty", "gross", "net")
        for month in ("2023_12", "2024_01")
    )
)
WIDE_SHEET = [
    [
        "门店编码",
        "销售渠道",
        "产品分类",
        "商品编码",
        "商品名称",
        *["2024-01", "2024-02"] * 3,
    ],
    ["01", "堂食", "01热饮", "001", "拿铁", "1", "2", "10", "20", "8", "16"],
    ["02", "团购", "01热饮", "001", None, "3", "-", "1,000", None, "2", None],
]
REPORTED_COUNTS_SHEET = [
    ["Source_File", "Total_Ticket_Number_Count"],
    ["legacy", "4.9"],
    ["plain", "3"],
    ["ghost", "1"],
    ["Grand"],
]
RATE_BANDS_SHEET = [
    ["Rate Range", "Month", "row count", "Total Amount(HKD)"],
    ["A", "2023-01", "1,000", "5"],
    ["Missing FX", "2023-02", "2.9", "-"],
    ["Z", "23", "1", "7"],
]

TABLES = {
    "ticket_records": records(
        "folder source_file row_no tkt_num tkt_set_num flight_no flight_date flight_yearmonth flight_dep_station "
        "flight_arr_station collected_tax remit_amount collect_ccy gap_scheduled",
        (
            "a",
            "legacy",
            2,
            "0000000000011",
            "S1",
            "X1",
            "45000.5",
            "2023-03",
            "HKG",
            "NRT",
            "120",
            "120",
            "HKD",
            "0",
        ),
        (
            "a",
            "legacy",
            3,
            "22",
            "S1",
            "X1",
            "2023-03-15",
            "2023-03",
            "HKG",
            "NRT",
            "2,280",
            "120",
            "JPY",
            "-0.5",
        ),
        ("a", "legacy", 4),
        (
            "a",
            "legacy",
            5,
            "33",
            "S2",
            "X1",
            "2023-05-01",
            "2023-05",
            None,
            None,
            "300",
            "0",
            None,
            "40",
        ),
        (
            "a",
            "legacy",
            6,
            "11",
            "S2",
            "X2",
            "2023-05-01",
            "soon",
            None,
            None,
            None,
            None,
            None,
            "1.9",
        ),
        ("a", "legacy", 7),
        ("a", "plain", 2, "33.0", "S3", "X1", "2023-05-01", "2023-05"),
        ("a", "plain", 3, "33", "S3", "X1", "2023-05-02", "2023-05"),
        ("b", "Ledger", 2, "11", None, " X1", "45000", "2023-03"),
        (
            "b",
            "Ledger",
            3,
            "0000000000022",
            None,
            "X9",
            "2023-03-15 08:00",
            "2023-03",
            "HKG",
            "NRT",
        ),
        ("b", "Ledger", 4, "033", None, "X1", "2024-01-01", "2023-03"),
    ),
    "ticket_files": [
        (
            "a",
            "legacy",
            ["tkt_num", "coupon_number", "Tax", "gap_scheduled", "tkt_stk"],
        ),
        ("a", "plain", ["tkt no", "TKT NO", "tkt_num", "psr_amt"]),
        ("b", "Ledger", ["tkt_num"]),
    ],
    "header_dictionary": [
        ("d2", "TAX", "psr_amt"),
        ("d1", "TAX", "collected_tax"),
        ("d1", "TKT NO", "tkt_num"),
    ],
    "flagged_rows": [
        (
            "a",
            "d",
            2,
            "G1",
            "legacy",
            "33",
            None,
            "X1",
            "2023-05-01",
            "2023-05",
            "100",
            "Keep",
        ),
        (
            "a",
            "d",
            3,
            "G1",
            "plain",
            "33.0",
            None,
            "X1",
            "2023-05-01",
            "2023-05",
            "1,230",
            " Adjust - twice",
        ),
        (
            "a",
            "d",
            4,
            "G2",
            "legacy",
            "22",
            None,
            "X1",
            "45000",
            "2023-06",
            "241",
            "Adjust",
        ),
        (
            "a",
            "d",
            5,
            "G2",
            "legacy",
            "11",
            None,
            "X2",
            "2023-05-01",
            " ",
            "-",
            "Adjust",
        ),
        ("a", "d", 6, None, "legacy", "000", None, None, None, None, "5", "Adjust"),
        ("a", "d", 7, None, "legacy", "99", None, None, None, None, None, "Adjust"),
        ("a", "d", 8, None, "legacy", "99", None, None, None, None, "7", "adjust"),
    ],
    "findings_rows": [
        *sheet("a", "w", 1, "Summary Pivot", rows=REPORTED_COUNTS_SHEET),
        *sheet("a", "w", 2, "Rate Range", rows=RATE_BANDS_SHEET),
        *sheet(
            "a",
            "w",
            3,
            "Validation",
            rows=[["Issue_Type", "Details"], ["b", "x"], ["a", "y"], ["b", "w"]],
        ),
    ],
    "pos_detail": records(
        "period store_id store_name channel category item_code item_name system_name source_file net",
        ("2024-01", "01", "Old", "柜台", "01热饮", "001", "拿铁", "Latte", "a", 10.0),
        ("2024-01", "01", "Old", "柜台", "01热饮", "001", "拿铁", "Latte", "b", 10.0),
        ("2024-03", "01", "New", " 平台", "01热饮", "001", "0", "Latte", "b", 20.0),
        ("2024-04", "01", None, "团购", "12周边", "002", None, "杯子", "b", 40.0),
        ("2024-04", "02", None, "店内", "12周边", "003", "0", None, "b", 5.0),
        ("2024-04", "02", None, "柜台", "12周边", "003", None, None, "b", 15.0),
        (None, "02", None, "柜台", "12周边", "004", None, None, "b", 100.0),
    ),
    "channel_map": [("柜台", "堂食"), ("店内", "堂食"), ("平台", "外卖")],
    "category_scopes": [
        ("01热饮", "beverages"),
        ("02冰饮", "beverages"),
        ("12周边", "merchandise"),
        ("19卡", "merchandise"),
    ],
    "wide_monthly": [
        ("01", "堂食", "01热饮", "001", "拿铁", 1.0, 2.0, 10.0, 20.0, 8.0, 25.0),
        ("01", "外卖", "01热饮", "002", "拿铁", None, 1.0, None, 1.0, None, 1.0),
        ("02", None, "12周边", "003", None, 0.0),
        ("02", "堂食", "120其他", "004", "袋子", -1.0),
    ],
    "sheet_rows": [
        *sheet(
            "detail",
            "m",
            1,
            "list",
            rows=[
                ["商品编码", None, "系统商品名称"],
                ["003", "", "甲"],
                ["003 ", "", "乙"],
                [],
            ],
        ),
        *sheet(
            "detail",
            "m",
            2,
            "sales",
            rows=[
                [
                    "营业 日期",
                    "门店编码(必填)",
                    "本月实收金额",
                    "实收金额",
                    "商品编码",
                    "备注",
                ]
            ],
        ),
        *sheet("wide", "w", 1, "tab", rows=WIDE_SHEET, first=3),
        *sheet(
            "tickets",
            "t",
            1,
            "tab",
            rows=[["tax", "CABIN", "o/d"], ["261", "Y"], ["1,000", " "], ["260", "J"]],
        ),
    ],
    "delivered_rows": [
        (
            "w",
            1,
            6,
            "2024-01",
            "01",
            "01热饮",
            "拿铁",
            1.0,
            10.0,
            6.0,
            1.0,
            0.0,
            10.0,
            0.0,
            6.0,
            0.0,
        ),
        *[
            ("w", 1, row_no, "2024-01", "02", "01热饮", None, 1.5, 500.0, 1.0)
            for row_no in (7, 8)
        ],
        ("w", 1, 9, "2024-03", "01", "03点心", "蛋糕"),
    ],
}


class Example(NamedTuple):
    """Expected query output after filtering by ``where`` and selecting ``columns`` (all columns if empty)."""

    rows: list[tuple]
    columns: str = ""
    where: str = "true"


EXAMPLES = {
    "ticket_folder_overlap": Example([("a", "b", 3, 3, 3, 1, 1, 1, 1, 1)]),
    "ticket_system_overlap": Example(
        [(kind, 1, 1 / 3) for kind in ("same_departure", "same_day", "different_days")]
    ),
    "check_digit_rates": Example(
        [
            (population, rule, tested, tested * (rule in (1, 2, 5)), "holds")
            for population, tested in (("native", 1), ("padded", 4))
            for rule in range(1, 6)
        ],
        "population rule_no tested passed verdict",
        "folder = 'a'",
    ),
    "ticket_row_count_reconciliation": Example(
        [
            ("a", "legacy", 4, 4, 0, "match", False),
            ("a", "plain", 2, 3, 1, "mismatch", True),
            ("a", "ghost", None, 1, None, "reported_only", True),
        ]
    ),
    "ticket_detection_holes": Example(
        [("a", 4, 2, 1, 1, 1, 3, 2), ("b", 0, 3, 0, 3, 0, 0, 0)]
    ),
    "ticket_leading_zero_audit": Example([("a", "b", 3, 2, 1, 1, 1 / 3, 1, 0)]),
    "ticket_set_classes": Example(
        [
            ("a", kind, 1, 2, 1 / 3)
            for kind in ("duplicate", "connection", "independent")
        ]
    ),
    "transfer_gap_histogram": Example([("a", 0, 2, 2 / 3), ("a", 1, 1, 1 / 3)]),
    "ticket_number_shapes": Example(
        [
            (13, "digits", 1, 0.25),
            (2, "digits", 3, 0.75),
            (4, "decimal_point", 1, 0.5),
            (2, "digits", 1, 0.5),
        ],
        "id_length id_form row_count row_share",
        "folder = 'a'",
    ),
    "ticket_prefix_evidence": Example(
        [
            *[(prefix, "000", "(blank)", 0.25) for prefix in ("11", "22", "33")],
            ("33", "000", "(absent)", 0.25),
        ],
        "raw_prefix padded_prefix issuer row_share",
        "folder = 'a'",
    ),
    "blank_row_runs": Example(
        [
            ("a", "legacy", 4, 6, 1, 1),
            ("a", "plain", 2, 3, 0, 0),
            ("b", "Ledger", 3, 4, 0, 0),
        ]
    ),
    "ticket_amount_fill": Example(
        [
            ("collected_tax", "filled", 4, 3, 3, 0.75, 1),
            ("psr_amt", "empty", 2, 0, 0, 0, None),
        ],
        "column_name status row_count filled non_zero fill_rate non_zero_rate",
        "status != 'absent'",
    ),
    "ticket_month_coverage": Example(
        [
            ("2023-03", "present", 2),
            ("2023-04", "missing", 0),
            ("2023-05", "present", 3),
            ("soon", "malformed", 1),
        ],
        "month_label status row_count",
        "folder = 'a' AND source_file IS NULL",
    ),
    "ticket_column_profile": Example(
        [
            ("collected_tax", 0.75, 3, 900, None),
            ("tkt_num", 1, 4, None, None),
            ("flight_no", 1, 2, None, "X1×3, X2×1"),
        ],
        "column_name fill_rate distinct_values mean_value top_texts",
        "source_file = 'legacy' AND column_name IN ('collected_tax', 'tkt_num', 'flight_no')",
    ),
    "header_dictionary_merge": Example(
        [
            ("TAX", "collected_tax", "d1", 2, True, "psr_amt"),
            ("TKT NO", "tkt_num", "d1", 1, False, ""),
        ]
    ),
    "ticket_header_audit": Example(
        [
            (1, "upper_only", False),
            (2, "exact", True),
            (3, "unmapped", True),
            (4, "unmapped", False),
        ],
        "col_no match_kind collides",
        "source_file = 'plain'",
    ),
    "tax_amount_audit": Example(
        [
            (
                "a",
                "legacy",
                4,
                3,
                2700,
                120,
                2280,
                1,
                0,
                2,
                3,
                240,
                3,
                0,
                0,
                1,
                2,
                0.5,
                2460,
            )
        ]
    ),
    "tax_currency_counts": Example(
        [("HKD", 1), ("JPY", 1), (None, 2)],
        "currency row_count",
        "source_file = 'legacy'",
    ),
    "tax_outlier_audit": Example([("a", "legacy", 4, 2, 0.5, 1, 19, 19, 19, 1, 19, 1)]),
    "tax_outlier_rate_match": Example([("a", "legacy", "JPY", 19, 1, 1)]),
    "tax_outlier_context": Example(
        [(1, None), (2, "JPY"), (1, None), (2, "NRT"), (1, "2023-03"), (2, "2023-05")],
        "value_rank context_value",
    ),
    "extra_column_outlier_context": Example(
        [
            ("cabin", 1, None, 1, 2, 2, False),
            ("cabin", 2, "Y", 1, 2, 2, False),
            ("O/D", 1, None, 2, 1, 2, True),
        ],
        "context_column value_rank context_value row_count distinct_values outliers concentrated",
    ),
    "findings_decision_audit": Example(
        [
            ("a", "d", "legacy", 6, 1, 4, 0, 1, 246, 1476),
            ("a", "d", "plain", 1, 0, 1, 0, 0, 1230, 1476),
        ]
    ),
    "adjustment_verification": Example(
        [
            ("repeated", 1, 1230),
            ("same_day", 1, 241),
            ("single", 1, 0),
            ("no_ticket", 1, 5),
            ("not_found", 1, 0),
        ],
        "evidence row_count amount",
    ),
    "flagged_group_provenance": Example(
        [("a", "d", True, False, 1, 2), ("a", "d", False, True, 1, 2)]
    ),
    "flagged_group_samples": Example(
        [(2, "single_day"), (3, "single_day"), (4, "multi_day"), (5, "multi_day")],
        "row_no sample_class",
    ),
    "flag_month_coverage": Example(
        [
            ("2023-03", 2, 0, "no_flags"),
            ("2023-05", 3, 2, "both"),
            ("2023-06", 0, 1, "no_data"),
            ("", None, 4, "malformed"),
        ],
        "month_label source_count flagged_count status",
    ),
    "overcharge_explained": Example(
        [("a", "legacy", 2, 4, 2460, 246, 0.1), ("a", "plain", 0, 1, 0, 1230, None)]
    ),
    "rate_band_crosstab": Example(
        [
            ("a", "w", "2023", 1000, 0, 0, 2, 0, 5, 0, 0, 5),
            ("a", "w", "?", 0, 0, 0, 0, 1, 0, 0, 0, 7),
        ]
    ),
    "validation_issue_summary": Example(
        [(2, 2, 3), (3, 1, 1), (4, 2, 2)], "row_no type_count line_no"
    ),
    "key_analysis_report": Example(
        [(7, 3, 2, 4, 2, 4, 2, 1, 1, 10, 1, 1, 10, 6, 7 / 6, 1.95, 2)]
    ),
    "monthly_control_totals": Example(
        [
            ("2024-01", 2, 20),
            ("2024-03", 1, 20),
            ("2024-04", 3, 60),
            (None, 1, 100),
            (None, 7, 200),
        ],
        "period row_count net",
    ),
    "detail_month_coverage": Example(
        [
            ("2024-01", "a | b", "several_files"),
            ("2024-02", "", "missing"),
            (None, "b", "unparsed"),
        ],
        "period files status",
        "status != 'ok'",
    ),
    "duplicates_by_month": Example([("2024-01", 1, 1, 2, 0.5, 10)]),
    "grouping_plan_comparison": Example(
        list(zip("ABCDEF", (6, 6, 6, 4, 6, 5))), "plan_name key_count"
    ),
    "long_tail_retention": Example([("1", 1, 5, 100, 1, 1, 5, 1, True)]),
    "channel_mapping_coverage": Example(
        [(True, "堂食", 2, 5, 140), (True, "外卖", 1, 1, 20), (False, "团购", 1, 1, 40)]
    ),
    "attribute_drift": Example(
        [
            ("001", "item_name", 2, False, "real_change", "0 | 拿铁"),
            ("003", "item_name", 1, True, "blank_only", "0"),
        ]
    ),
    "name_backfill_potential": Example(
        [
            ("002", "orphan", 1, 0, 40),
            ("003", "fillable", 1, 1, 15),
            ("004", "orphan", 1, 0, 100),
        ]
    ),
    "name_rescue": Example(
        [
            ("002", "system_name", None, 1, 40),
            ("003", "master", "甲", 2, 20),
            ("004", "lost", None, 1, 100),
        ]
    ),
    "junk_name_ranking": Example([("0", 1, 2, 2, 25)]),
    "latest_name_is_junk": Example(
        [("001", "0", "2024-03", "拿铁"), ("003", "0", "2024-04", None)]
    ),
    "code_name_history": Example(
        [("0", 1, 20, 1), ("拿铁", 2, 20, 2)],
        "item_name row_count net pair_rank",
        "item_code = '001'",
    ),
    "name_column_comparison": Example(
        [(4, 2, 2, 1, 1, 40, 100, 1, 1, 0, 2, 1, 0, 3, 1, 1, 2)]
    ),
    "store_dimension": Example([("01", "New", None, None), ("02", None, None, None)]),
    "date_dimension": Example(
        [(1, "第1季"), (3, "第1季"), (4, "第2季")], "month_no quarter_label"
    ),
    "product_master_extract": Example([("003", "甲", "m", 2, 2)]),
    "lookup_sheet_inventory": Example(
        [("m", 1, "list", "商品编码 | 系统商品名称", True, 3, 1)]
    ),
    "detail_header_match": Example(
        [
            (1, "exact", True),
            (2, "prefix", True),
            (3, "contains", True),
            (4, "exact", False),
            (6, "unmapped", False),
        ],
        "col_no match_kind is_used",
        "col_no != 5",
    ),
    "wide_category_inventory": Example(
        [
            ("01热饮", 2, 0.5, 1, 2, 1, 0, 4, 31, 34),
            ("12周边", 1, 0.25, 1, 1, 0, 1, 0, 0, 0),
        ],
        where="qty >= 0",
    ),
    "category_survey": Example(
        [
            ("beverages", 2, 0, 0, 0, 1),
            ("merchandise", 1, 1, 0, 1, 0),
            (None, 1, 0, 1, 0, 0),
        ],
        "scope_name sku_rows blank_name_rows negative_qty_rows all_zero_rows net_above_gross_rows",
    ),
    "category_code_gaps": Example(
        [("01", "done"), ("12", "wanted"), ("120", "gap")], "category_code code_status"
    ),
    "shared_name_collapse": Example([("01热饮", "拿铁", 2, 2, 1, 2)]),
    "delivery_capacity_report": Example(
        [
            ("beverages", None, 2),
            ("merchandise", None, 1),
            (None, 2023, 2),
            (None, 2024, 1),
            (None, None, 3),
        ],
        "scope_name sales_year sku_rows",
        "scope_name IS NULL OR sales_year IS NULL",
    ),
    "delivery_gate_evidence": Example(
        [
            ("stray_channel", "团购", 1, 1000, None),
            ("stray_category", "03点心", 1, 0, None),
            ("missing_category", "02冰饮", 0, 0, None),
            ("blank_name", "", 2, 1000, 0.25),
        ],
        "finding finding_value row_count gross net_share",
    ),
    "delivery_line_differences": Example(
        [
            ("changed", 1, 2, -2),
            ("repeated", 2, 0, 0),
            ("missing", 0, 6, -16),
            ("extra", 1, 0, 0),
        ],
        "fault delivered_count differing_columns net_difference",
    ),
}


def rounded_row_multiset(rows) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future per selected example. Examples run concurrently because each is too small to use all cores."""
    data_dir = tmp_path_factory.mktemp("examples")
    for name, rows in TABLES.items():
        write_input(
            data_dir / f"{name}.parquet",
            WIDE_SCHEMA if name == "wide_monthly" else name,
            rows,
        )

    def run_example(name):
        example = EXAMPLES[name]
        return row_multiset(
            all_queries()[name](spark, str(data_dir)).where(example.where),
            *example.columns.split(),
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_example, name) for name in selected}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(outcomes, name):
    assert rounded_row_multiset(
        outcomes[name].result().elements()
    ) == rounded_row_multiset(EXAMPLES[name].rows)


def test_catch_all_requires_six_distinct_names_while_variant_ranking_includes_five(
    spark,
):
    rows = [
        {"item_code": "1", "item_name": name, "system_name": "x", "net": 1.0}
        for name in "abcdeff"
    ]
    rows += [{"item_code": "2", "system_name": name} for name in "abcdee"]
    detail_df = make_df(spark, "pos_detail", rows)
    expected = [
        ("item_name", "1", rank, name, 1 + (name == "f"), 1, 6, 7, 7.0)
        for rank, name in enumerate("fab", 1)
    ]
    assert row_multiset(
        names.find_catch_all_codes(detail_df, PRODUCT_NAME_COLUMNS)
    ) == Counter(expected)
    ranked_codes = row_multiset(
        names.top_codes_by_name_variants(detail_df, PRODUCT_NAME_COLUMNS),
        "item_code",
        "variant_rank",
        "top_names",
    )
    assert ranked_codes == Counter([("1", 1, "x"), ("2", 2, "e | a | b | c | d")])
