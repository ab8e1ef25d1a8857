"""Star schema for reporting: a sales fact table with product, store and date dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, grouping, lit, quarter

from tabaudit.functions.aggregates import sum_count_columns, totals
from tabaudit.functions.dates import month_start
from tabaudit.functions.labels import NO_ORIGIN
from tabaudit.operators.cleaning import round_amounts
from tabaudit.operators.joins import join_lookup
from tabaudit.operators.names import resolve_names
from tabaudit.operators.reconcile import reconcile_totals, assert_checks_passed
from tabaudit.operators.reshape import (
    build_date_dimension,
    build_dimension,
    build_latest_dimension,
)
from tabaudit.plans.catalog import query
from tabaudit.plans.retail.consolidation import (
    CODE_KEYS,
    with_detail_row_count,
    consolidate,
    read_channel_mapping,
)
from tabaudit.plans.retail.model import MEASURES, PRODUCT_NAME_COLUMNS
from tabaudit.sources.sinks import releasing, write_json_reports
from tabaudit.sources.tables import load
from tabaudit.workspace import materialize, new_run_folder

FACT_TABLE = "fact_sales"
STORE_ATTRIBUTES = ("store_name", "city", "company")


def build_fact(detail: DataFrame, mapping: DataFrame | None) -> DataFrame:
    """Aggregate sales by store, channel, code and month. Names and categories belong to the product dimension."""
    facts = consolidate(detail, mapping, CODE_KEYS).withColumn(
        "month_start", month_start("period")
    )
    return facts.select(*CODE_KEYS, "period", "month_start", *MEASURES, "detail_rows")


def build_products(detail: DataFrame) -> DataFrame:
    """Return one row per code, including the null code, with its resolved name and its category if unambiguous."""
    return (
        build_dimension(detail, "item_code", "category", "categories")
        .join(resolve_names(detail, PRODUCT_NAME_COLUMNS), "item_code", "left")
        .fillna(NO_ORIGIN, "name_origin")
        .select(
            "item_code",
            "item_name",
            "name_origin",
            "category",
            "categories",
            "is_conflict",
        )
    )


def build_stores(detail: DataFrame) -> DataFrame:
    """Return one row per store with its latest non-null name, city and company."""
    return build_latest_dimension(detail, "store_id", STORE_ATTRIBUTES, "period")


def _build_dimension_histories(detail: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute monthly totals by product attributes and by store attributes in a single pass."""
    product_cols = [
        PRODUCT_NAME_COLUMNS.code,
        *PRODUCT_NAME_COLUMNS.candidates,
        "category",
    ]
    store_cols = ["store_id", *STORE_ATTRIBUTES]
    grouped = with_detail_row_count(detail).groupingSets(
        [[*product_cols, "period"], [*store_cols, "period"]],
        *product_cols,
        *store_cols,
        "period",
    )
    is_store = (grouping("store_id") == 0).alias("is_store")
    monthly_totals = materialize(
        grouped.agg(is_store, *totals(MEASURES), *sum_count_columns(["detail_rows"]))
    )
    return monthly_totals.where("NOT is_store"), monthly_totals.where("is_store")


def export_star_schema(
    detail: DataFrame,
    out_dir: str,
    mapping: DataFrame | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write the four tables and publish them if the stored fact table reconciles with the sales detail.

    Codes with multiple categories are reported. With ``strict``, they fail the export before any table is written.
    """
    product_history, store_history = _build_dimension_histories(detail)
    products = materialize(build_products(product_history))
    conflicts = {
        "codes_with_several_categories": products.where("is_conflict").select(
            "item_code", "categories"
        )
    }
    if strict:
        (conflict_report,) = write_json_reports(
            conflicts, f"{out_dir}/reports"
        ).values()
        assert_checks_passed(
            conflict_report.withColumn("passed", lit(False)),
            "codes do not determine their category",
        )
    tables = {
        FACT_TABLE: build_fact(detail, mapping),
        "dim_product": products,
        "dim_store": build_stores(store_history),
        "dim_date": build_date_dimension(store_history, "period"),
    }
    with releasing(tables, out_dir) as stored:
        reconciliation = reconcile_totals(
            store_history, stored[FACT_TABLE], [*MEASURES, "detail_rows"]
        )
        reports = write_json_reports(
            {**conflicts, "reconciliation": reconciliation}, f"{out_dir}/reports"
        )
        assert_checks_passed(
            reports["reconciliation"], "the fact table lost or gained sales"
        )
    return stored


@query
def star_schema_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales fact table and the product, store and date dimensions for reporting tools.

    Returns the fact table, with one row per store, reporting channel, code and month.
    """
    detail = load(spark, data_dir, "pos_detail")
    mapping = read_channel_mapping(spark, data_dir)
    return round_amounts(
        export_star_schema(detail, new_run_folder(spark, "star_schema"), mapping)[
            FACT_TABLE
        ],
        MEASURES,
    )


@query
def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension.

    One row per code, including the null code. The category is null for codes that have more than one.
    """
    return build_products(load(spark, data_dir, "pos_detail"))


@query
def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension with current attribute values (SCD Type 1).

    One row per store. Each attribute takes its latest non-null value, so values may come from different rows.
    """
    return build_stores(load(spark, data_dir, "pos_detail"))


@query
def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension at monthly grain.

    One row per valid month with sales, with its start date, year, month number and quarter label.
    """
    return build_date_dimension(load(spark, data_dir, "pos_detail"), "period")


@query
def star_city_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly sales by region, as a dashboard querying the star schema would.

    One row per city, company and quarter. All historical sales of a relocated store are attributed to its
    current city.
    """
    detail = load(spark, data_dir, "pos_detail")
    store_months = materialize(consolidate(detail, keys=["store_id"]))
    return round_amounts(
        join_lookup(
            store_months, build_date_dimension(store_months, "period"), ["period"]
        )
        .join(build_stores(detail), "store_id", "left")
        .groupBy(
            "city", "company", "year_no", quarter("month_start").alias("quarter_no")
        )
        .agg(
            count_distinct("store_id").alias("stores"),
            *sum_count_columns(["detail_rows"]),
            *totals(MEASURES),
        ),
        MEASURES,
    )
