"""Shared column definitions, constants and filters for the sales exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, ifnull, lit

from tabaudit.functions.dates import periods_between
from tabaudit.operators.cleaning import filter_allowed_values
from tabaudit.operators.joins import join_lookup
from tabaudit.operators.names import NameColumns

# Maps detail export headers to column names, in the POS system's column order.
DETAIL_TITLES = {
    "营业日期": "date_raw",
    "门店名称": "store_name",
    "门店编码": "store_id",
    "城市": "city",
    "公司": "company",
    "销售渠道": "channel",
    "商品编码": "item_code",
    "产品分类": "category",
    "商品名称": "item_name",
    "系统商品名称": "system_name",
    "规格": "spec",
    "商品数量": "qty",
    "应收金额": "gross",
    "实收金额": "net",
    "优惠金额": "discount",
}
TITLE_BY_COLUMN = {column: title for title, column in DETAIL_TITLES.items()}

SALES_KEYS = ("store_id", "channel", "category", "item_code", "item_name")
SKU_KEYS = ("period", "store_id", "category", "item_name")
MEASURES = ("qty", "gross", "net")
PROVENANCE_COLUMNS = ("source_file", "sheet_no", "row_no")

PRODUCT_NAME_COLUMNS = NameColumns(
    code="item_code",
    primary="item_name",
    fallback="system_name",
    period="period",
    amount="net",
)

# The two reporting channels, keyed by their column suffix in a delivery.
CHANNELS = {"dine_in": "堂食", "delivery": "外卖"}
SPLIT_MEASURES = tuple(
    f"{measure}_{suffix}" for measure in MEASURES for suffix in CHANNELS
)

BEVERAGES = "beverages"
MERCHANDISE = "merchandise"
REPORTING_PERIODS = tuple(periods_between("2023-01", "2026-06"))

# The worksheet row limit, and the rows available for data below a delivery's five banner rows.
MAX_SHEET_ROWS = 1_048_576
MAX_DELIVERY_ROWS = MAX_SHEET_ROWS - 5


def scope_categories(scopes: DataFrame, scope: str) -> DataFrame:
    """Return the categories requested for the given scope."""
    return scopes.where(col("scope_name") == scope).select("category")


def filter_by_scope(df: DataFrame, scopes: DataFrame, scope: str) -> DataFrame:
    """Keep the rows whose category exactly matches one of the scope's categories."""
    return filter_allowed_values(df, "category", scope_categories(scopes, scope))


def with_scope(df: DataFrame, scopes: DataFrame) -> DataFrame:
    """Add the ``scope_name`` of each row's category, or null if the category is not in any scope."""
    return join_lookup(df, scopes, ["category"])


def in_calendar(periods: Sequence[str]) -> Column:
    """Return a predicate that is true when ``period`` is in ``periods`` and false (never null) otherwise."""
    return ifnull(col("period").isin(list(periods)), lit(False))


def is_unknown_channel() -> Column:
    """Return a predicate that is true when ``channel`` is null or is not a reporting channel."""
    return ifnull(~col("channel").isin(*CHANNELS.values()), lit(True))
