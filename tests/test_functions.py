"""Test the column functions that parse and normalize dirty values."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tabaudit.functions import cells, dates, identifiers, labels, numbers, text
from tabaudit.functions.aggregates import total
from tests.support import make_df

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

TEXT_CASES = {
    "clean_text": (
        text.clean_text,
        {f"\t{WIDE_SPACE}a b\xa0\n": "a b", WIDE_SPACE: None, "": None, None: None},
    ),
    "contains_any": (
        lambda value: text.contains_any(value, ["SOUTH", "%"]),
        {"x/South": True, "north": False},
    ),
    "to_number": (
        lambda value: numbers.to_number(value, numbers.SEPARATORS_AND_SIGNS),
        {
            "￥1,234.50": 1234.5,
            "-3": -3.0,
            ".5": 0.5,
            "7.": 7.0,
            "1.2e3": 1200.0,
            f"{WIDE_SPACE}4\n": 4.0,
        }
        | dict.fromkeys(
            ["-", "N/A", "TRUE", "nan", "inf", "12d", "1e999", "1 2", "１２", "", None]
        ),
    ),
    "to_count": (numbers.to_count, {"1,234.9": 1234, "-1.9": -1, "many": 0, None: 0}),
    "normalize_month": (
        dates.normalize_month,
        {
            "2024/1/5": "2024-01",
            "2024年1月5": "2024-01",
            "2024-12": "2024-12",
            "2024-02-29 00:00:00": "2024-02",
        }
        | dict.fromkeys(["202401", "2024-13", "2024-00", "2024-1x", "", None]),
    ),
    "is_period": (
        dates.is_period,
        {"2024-01": True, "2024-1": False, "2024-01\n": False, None: False},
    ),
    "normalize_day": (
        dates.normalize_day,
        {
            "45000.7": "2023-03-15",
            "2024-01-05 09:30:00": "2024-01-05",
            "20000": "20000",
            "1e300": "1e300",
            None: "",
        },
    ),
    "normalize_id": (
        identifiers.normalize_id,
        {
            "007": "7",
            " 7.0 ": "7",
            "000": "0",
            "0.5": "0",
            "AB12": "AB12",
            "9" * 30: "9" * 30,
            " ": None,
        },
    ),
    "restore_zeros": (
        lambda value: identifiers.restore_zeros(value, 4),
        {"12": "0012", "12345": "12345", "": ""},
    ),
    "is_junk": (
        labels.is_junk,
        dict.fromkeys(["0", "12.5", "茶", " 😀 ", "#N/A", "Latest", "测试品", ""], True)
        | dict.fromkeys(["拿铁", "n/a", "12\n"], False)
        | {None: None},
    ),
    "normalize_label": (
        labels.normalize_label,
        {"16周边－ＤＩＹ 用具": "16周边-diy用具", None: None},
    ),
    "leading_code": (
        labels.leading_code,
        {f"{WIDE_SPACE}012a3": "012", "１５卡": "１５", "a1": None},
    ),
}

NUMBER_CASES = {
    "assign_band": (
        lambda value: numbers.assign_band(value, {"A": 140, "B": 260, "C": math.inf}),
        {-5.0: "A", 140.0: "A", 140.01: "B", 260.0: "B", 260.01: "C", None: None},
    ),
    "cents": (
        numbers.cents,
        {
            1.005: 1.01,
            -1.005: -1.01,
            0.995: 1.0,
            1.00499: 1.0,
            3555584422.305: 3555584422.31,
        },
    ),
    "ratio_bucket": (
        numbers.ratio_bucket,
        {18.96: 19.0, 99.96: 100.0, 165.0: 170.0, -0.26: -0.3, 1e300: 1e300},
    ),
    "differs": (
        lambda value: numbers.differs(value, lit(120.0)),
        {120.004: False, 120.005: False, 119.994: True},
    ),
}


@pytest.mark.parametrize(
    ("kind", "name"),
    [("string", n) for n in TEXT_CASES] + [("double", n) for n in NUMBER_CASES],
)
def test_column_function_returns_expected_values(spark, kind, name):
    function, cases = (TEXT_CASES | NUMBER_CASES)[name]
    df = make_df(spark, f"value {kind}", [(value,) for value in cases])
    assert dict(df.select("value", function("value")).collect()) == cases


def test_cell_functions_handle_ragged_rows(spark):
    df = make_df(
        spark, "cells array<string>", [([],), ([None, " "],), ([" a", None, "b", " "],)]
    )
    exprs = [
        function("cells")
        for function in (cells.has_value, cells.has_text, cells.filled_width)
    ]
    assert list(map(tuple, df.select(*exprs, cells.cell_at("cells", 3)).collect())) == [
        (False, False, 0, None),
        (True, False, 0, None),
        (True, True, 3, "b"),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_avoids_floating_point_drift(spark, partitions):
    amount = when(col("id") == 0, 1e13).otherwise(0.07)
    exact_sum, float_sum = (
        spark.range(1_000_001, numPartitions=partitions)
        .agg(total(amount), F.sum(amount))
        .first()
    )
    assert exact_sum == float(10**13 + Decimal("0.07") * 1_000_000)
    assert abs(float_sum - exact_sum) > numbers.TOLERANCE


def test_periods_between_crosses_years():
    assert dates.periods_between("2023-11", "2024-02") == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
