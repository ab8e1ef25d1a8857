"""Generate small input tables from edge-case values so that nulls, ties and boundary cases are common.

All data, including ticket numbers and surnames, is synthetic.
"""

from pathlib import Path
from random import Random

from tabaudit.operators.reshape import wide_column
from tabaudit.plans.retail.model import (
    DETAIL_TITLES,
    MEASURES,
    REPORTING_PERIODS,
    SALES_KEYS,
    TITLE_BY_COLUMN,
)
from tabaudit.sources.tables import TICKET_COLUMNS
from tests.support import make_sales_workbook, write_input

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\xa0"
BLANKS = [None, "", f" {WIDE_SPACE}"]

AMOUNTS = [
    None,
    0.0,
    -0.0,
    1.0,
    -1.0,
    0.1,
    0.2,
    0.3,
    0.01,
    0.005,
    12.5,
    1234.56,
    98765432.1,
]
NUMBER_CELLS = [
    *BLANKS,
    *"0 -0 -3 .5 7. +2 1.2e3 1e999 1,234.50 ￥12 ¥1,000 nan inf 12d TRUE - N/A １２ 0.005".split(),
    f"{HARD_SPACE}8\t",
    "1 2",
    "9\n",
]
TAX_CELLS = (
    NUMBER_CELLS
    + "120 120.005 120.01 140 140.01 260 260.01 2280 2,280.0 1920 20400 246000".split()
    * 2
)
PERIODS = [
    None,
    "",
    "2022-11",
    "2023-01",
    "2023-02",
    "2023-02",
    "2023-06",
    "2026-06",
    "2024-13",
    "2024-1",
    "2023-01\n",
]
NAMES = [
    *BLANKS,
    "拿铁",
    "拿铁",
    "美式",
    "Latte",
    "latte",
    "0",
    "12.5",
    "7.",
    "12\n",
    " 12",
    "茶",
    "😀",
    "😀😀",
    "￮￮",
]
NAMES += ["--", "N/A", "n/a", "Latest", "TEST 1", "测试品", 'a "b",\nc', " 摩卡 "]
CHANNELS = [
    *BLANKS,
    "堂食",
    "堂食",
    "外卖",
    "外卖",
    " 外卖",
    "Kiosk",
    "kiosk",
    "电话",
    "空白",
]
CATEGORIES = [
    *BLANKS,
    "01热饮",
    "01热饮",
    "02冰饮",
    " 01热饮",
    "11周边",
    "19周边-diy",
    "19周边－ＤＩＹ",
    "120礼盒",
    "１５卡",
    "餐盒",
]
CODES = [None, "", "001", "1", "002", "003", "004", "005", "006", "007", "a", "A"]
STORES = [None, "", "01", "1", "S2"]
KEY_POOLS = [STORES, CHANNELS, CATEGORIES, CODES, NAMES]
DATE_CELLS = [*BLANKS, "2024/1/5", "2024年1月5", "2024-01", "2024-12-31 00:00:00"]
DATE_CELLS += ["202401", "2024-13", "2024-1x", "2024-00"]

FOLDERS = ["own", "Own", "partner", "ledger only"]
FILES = ["a_legacy.xlsx", "b_LEDGER.xlsx", "legacy_ledger.xlsx", "other.xlsx"]
IDS = [
    *BLANKS,
    "0",
    "0000000000000",
    "0.0",
    "7",
    "007",
    "7.0",
    "7.9",
    "7.",
    "VOID",
    "void",
    "-7",
    "1e3",
    "７",
]
IDS += [
    "0990000000001",
    "990000000001",
    " 990000000001.0",
    "00990000000001",
    "9900000000017",
    "9" * 25,
]
DAYS = [
    *BLANKS,
    "45000",
    "45000.7",
    "4.5e4",
    "2023-03-15",
    "2023-03-15 09:30:00",
    "2023/03/15",
    "20000",
    "45,000",
]
MONTH_CELLS = [
    *BLANKS,
    "2023-01",
    "2023-04-01 00:00:00",
    " 2022-11",
    "2023-13",
    "Mar-21",
    "202",
]
WORDS = [*BLANKS, "X1", "x1", " X1", "Y2"]
HEADERS = [
    *BLANKS,
    *TICKET_COLUMNS,
    "Tkt No",
    " TKT NO ",
    "CPN",
    "cpn",
    "AMOUNT",
    "Gap",
    "Sector",
    "TKT_NUM",
]
HEADERS += ["Seat_Number"]


def _number_sheet_rows(random: Random, rows: list[list]) -> list[tuple[int, list]]:
    """Number rows from 1, randomly dropping or truncating a few."""
    ragged_rows = [
        row[: random.randrange(len(row) + 1)] if random.random() < 0.08 else row
        for row in rows
    ]
    return [
        (row_no, row)
        for row_no, row in enumerate(ragged_rows, 1)
        if random.random() > 0.04
    ]


def _sample_rows(random: Random, pools: list[list], num_rows: int) -> list[list]:
    return [[random.choice(pool) for pool in pools] for _ in range(num_rows)]


def _detail_sheet(random: Random) -> list[list]:
    if random.random() < 0.25:
        header = random.sample(
            ["商品编码", " 系统商品名称", "商品编码", "备注", None, "a", "b", "c"],
            random.randint(4, 8),
        )
        return [header, *_sample_rows(random, [CODES + NAMES[:6]] * len(header), 8)]
    titles = random.choices(list(DETAIL_TITLES), k=random.choice([0, 4, 5, 14, 25]))
    title_formats = [
        "{}",
        "{}",
        "{}",
        "{} (元)",
        "原{}",
        WIDE_SPACE + "{}\n",
        "所属公司{}",
        "其他",
    ]
    pools = {TITLE_BY_COLUMN[key]: pool for key, pool in zip(SALES_KEYS, KEY_POOLS)} | {
        "营业日期": DATE_CELLS
    }
    rows = _sample_rows(
        random, [pools.get(title, NUMBER_CELLS) for title in titles], 12
    )
    header = [random.choice(title_formats).format(title) for title in titles]
    return [[None, " "]] * random.choice([0, 1, 9, 10]) + [
        header,
        *rows,
        [" ", None],
        rows[0],
    ]


def _wide_sheet(random: Random) -> list[list]:
    months = random.choice(
        [
            ["2023-01", "2023-02"],
            ["2023-02", "2023-06", "2023-02"],
            ["2023-01", None, "total"],
            [],
        ]
    )
    month_headers = random.choice(
        [
            months * 3,
            months * 3,
            months * 3,
            months * 2 + months[::-1],
            months * 3 + ["2024-01"],
        ]
    )
    key_headers = [
        f" {TITLE_BY_COLUMN[key]}" if random.random() > 0.03 else "other"
        for key in SALES_KEYS
    ]
    titles = [
        random.choice([None, None, None, "title"])
        for _ in range(len(month_headers) + 7)
    ]
    rows = _sample_rows(random, KEY_POOLS + [NUMBER_CELLS] * len(month_headers), 14)
    banner = random.choice([[[], titles], [[], titles], [[], []], [], [[]] * 4])
    return [
        *banner,
        [*key_headers, *month_headers, " ", None],
        *rows,
        [" "] * 5 + ["3"],
    ]


def _ticket_sheet(random: Random) -> list[list]:
    header = random.choices(HEADERS, k=random.randint(0, 30))
    return [header, *_sample_rows(random, [IDS + DAYS] * len(header), 6), [None], [" "]]


def _sheet_rows(random: Random) -> list[tuple]:
    builders = {"detail": _detail_sheet, "wide": _wide_sheet, "tickets": _ticket_sheet}
    return [
        (dataset, f"f/{file_no}.xlsx", sheet_no, "tab", row_no, cells)
        for dataset, build_sheet in builders.items()
        for file_no in range(14)
        for sheet_no in random.choice([[1], [1], [1, 3], [2]])
        for row_no, cells in _number_sheet_rows(random, build_sheet(random))
    ]


def _ticket_records(random: Random) -> list[tuple]:
    pools = {
        "tkt_num": IDS + [str(n) for n in range(100, 220)],
        "tkt_set_num": IDS + [str(n) for n in range(100, 160)],
    }
    pools |= {"flight_date": DAYS, "flight_yearmonth": MONTH_CELLS}
    pools |= {"collect_ccy": [*BLANKS, "HKD", " HKD", "hkd", "JPY"]}
    pools |= dict.fromkeys(
        ["collected_tax", "remit_amount", "psr_amt", "original_psr_amt"], TAX_CELLS
    )
    pools |= dict.fromkeys(
        ["gap_scheduled", "gap_flown"], [*NUMBER_CELLS, "-1", "-0.5", "39.9", "40"]
    )
    column_pools = [pools.get(column, WORDS) for column in TICKET_COLUMNS]
    return [
        (folder, file, 2 * row_no, *(row if random.random() > 0.15 else []))
        for folder in FOLDERS
        for file in FILES
        for row_no, row in enumerate(
            _sample_rows(random, column_pools, random.choice([0, 1, 2, 60, 90])), 1
        )
    ]


def _findings_rows(random: Random) -> list[tuple]:
    files = [*BLANKS, *FILES, " other.xlsx", "Grand Total", "gone.xlsx"]
    pools_by_sheet = {
        "1 SUMMARY pivot": {
            "source file": files,
            "Source_File": files,
            " Total_Ticket_Number_Count": NUMBER_CELLS,
        },
        "Validation": {"ISSUE TYPE": WORDS, "Details": NAMES, "Source_File": files},
        "Rate Range": {
            "rate_range": [*BLANKS, "A", " B", "C", "a", "Missing FX"],
            **dict.fromkeys(["Month", "Flight_YearMonth"], MONTH_CELLS),
            **dict.fromkeys(
                ["Row_Count", "Total Amount(HKD)", "Total_Amount_HKD"], NUMBER_CELLS
            ),
        },
    }
    rows = []
    for folder in [*FOLDERS[:3], "unknown"]:
        for workbook_name in ("w1", "w2"):
            for sheet_no, (sheet_name, pools) in enumerate(pools_by_sheet.items(), 1):
                header = random.sample(list(pools), len(pools) - random.randint(0, 1))
                sheet = [
                    header,
                    *_sample_rows(random, [pools[title] for title in header], 10),
                    [None],
                ]
                rows += [
                    (folder, workbook_name, sheet_no, sheet_name, *row)
                    for row in _number_sheet_rows(random, sheet)
                ]
    return rows


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all twelve input tables to ``output_dir`` as Parquet."""
    random = Random(seed)
    sources = [f"pos_{year}_{part}" for year in (2023, 2024, 2026) for part in "abc"]
    detail_pools = [
        PERIODS,
        WORDS,
        WORDS,
        STORES,
        WORDS,
        WORDS,
        CHANNELS,
        CODES + [str(n) for n in range(100, 140)],
    ]
    detail_rows = _sample_rows(
        random,
        [*detail_pools, CATEGORIES, NAMES, NAMES, WORDS, sources, *[AMOUNTS] * 4],
        300,
    )
    detail_rows += [
        [*row[:12], random.choice(sources), *row[13:]]
        for row in detail_rows[:40] + detail_rows[:1] * 150
    ]

    month_columns = [
        f"{wide_column(measure, period)} double"
        for measure in MEASURES
        for period in REPORTING_PERIODS
    ]
    wide_rows = _sample_rows(
        random, KEY_POOLS + [AMOUNTS + [None] * 600] * len(month_columns), 120
    )
    delivered_pools = [PERIODS, STORES[:3], CATEGORIES, NAMES[:5], *[AMOUNTS] * 9]
    decisions = [*BLANKS, "Keep", " Adjust - repeat", "adjust", "TBC"]
    groups = WORDS + [str(n) for n in range(70)]
    flagged_pools = [
        groups,
        [*BLANKS, *FILES],
        IDS,
        WORDS,
        WORDS,
        DAYS,
        MONTH_CELLS,
        TAX_CELLS,
        decisions,
    ]
    paths = [
        "a.xlsx",
        "South/b.xlsx",
        "x/2024-01.xlsx",
        "x/~$a.xlsx",
        "~$x/a.xlsx",
        "a.XLSX",
    ]
    paths += ["Duplicate_Analysis.xlsx"]
    contents = [
        b"",
        b"broken",
        make_sales_workbook(
            ["2023-01", "01", "堂食", "01热饮", "001", "拿铁", 1, 2, 2]
        ),
    ]
    tables = {
        "pos_detail": detail_rows,
        "channel_map": [
            *_sample_rows(
                random, [CHANNELS + ["(空白)"], [*BLANKS, "堂食", "堂食 ", "外卖"]], 12
            ),
            ("Kiosk", "堂食"),
        ],
        "category_scopes": [(name, "beverages") for name in ("01热饮", "02冰饮")]
        + [(name, "merchandise") for name in ("11周边", "19 周边-DIY", "无码")],
        "sheet_rows": _sheet_rows(random),
        "delivered_rows": [
            (
                f"f/{file_no}.xlsx",
                sheet_no,
                row_no * 30_000,
                *(row if random.random() > 0.1 else []),
            )
            for file_no in range(3, 16)
            for sheet_no in (1, 4)
            for row_no, row in enumerate(
                random.choices(_sample_rows(random, delivered_pools, 3), k=5)
            )
        ],
        "header_dictionary": [
            ("a", "TKT NO", "tkt_num"),
            ("a", "CPN", "coupon_number"),
            ("a", "AMOUNT", "psr_amt"),
            ("B", "AMOUNT", "collected_tax"),
            ("c", "AMOUNT", "remit_amount"),
            ("c", "Gap", "gap_flown"),
            ("c", "GAP", "gap_scheduled"),
            ("c", "CPN", "coupon_number"),
        ],
        "ticket_files": [
            (folder, file, random.choices(HEADERS, k=random.choice([0, 10, 25, 40])))
            for folder in FOLDERS
            for file in random.sample(FILES, 3)
        ],
        "ticket_records": _ticket_records(random),
        "flagged_rows": [
            (folder, run, row_no, *row)
            for folder, run in (
                ("own", "r1"),
                ("own", "r2"),
                ("Own", "r1"),
                ("unknown", "r1"),
            )
            for row_no, row in enumerate(
                _sample_rows(random, flagged_pools, random.choice([4, 120])), 2
            )
        ],
        "findings_rows": _findings_rows(random),
        "inbox_files": [
            (file_id, *file)
            for file_id, file in enumerate(
                _sample_rows(random, [paths, contents], 20), 1
            )
        ],
    }
    for name, rows in tables.items():
        write_input(output_dir / f"{name}.parquet", name, rows)
    wide_schema = ", ".join([f"{key} string" for key in SALES_KEYS] + month_columns)
    write_input(
        output_dir / "wide_monthly.parquet", wide_schema, wide_rows + wide_rows[:10]
    )
