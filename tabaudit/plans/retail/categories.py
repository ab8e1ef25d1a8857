"""Category profiling of the wide table for delivery planning: volumes, coverage and anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, count_if, substring

from tabaudit.functions.aggregates import count_rows, total, totals
from tabaudit.functions.columns import all_of, any_of, alias_columns
from tabaudit.functions.numbers import cents
from tabaudit.functions.text import or_empty
from tabaudit.operators.aggregation import (
    capacity_report,
    cardinalities,
    find_merged_code_groups,
    pre_aggregate,
    with_share,
)
from tabaudit.operators.cleaning import round_amounts, filter_allowed_values
from tabaudit.operators.coverage import (
    calendar_coverage,
    check_domain,
    add_domain_status,
)
from tabaudit.operators.joins import merge_aggregates
from tabaudit.operators.mapping import find_code_range_gaps, match_requested_labels
from tabaudit.operators.ranking import top_with_remainder
from tabaudit.operators.reconcile import reconcile_wide_long, assert_checks_passed
from tabaudit.operators.reshape import month_values, to_long, wide_periods
from tabaudit.plans.catalog import query
from tabaudit.plans.retail.delivery import sku_rows
from tabaudit.plans.retail.model import (
    BEVERAGES,
    CHANNELS,
    MAX_DELIVERY_ROWS,
    MEASURES,
    MERCHANDISE,
    SALES_KEYS,
    filter_by_scope,
    scope_categories,
    with_scope,
)
from tabaudit.plans.retail.wide_tables import row_total
from tabaudit.sources.sinks import write_json_reports
from tabaudit.sources.tables import load
from tabaudit.workspace import materialize, new_run_folder

# Keywords that suggest merchandise: "merchandise" in Simplified and Traditional Chinese, and "meal box".
MERCHANDISE_HINTS = ("周边", "周邊", "餐盒")
TOP_NAMES = 5


def _load_wide_and_scopes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "wide_monthly"), load(
        spark, data_dir, "category_scopes"
    )


def _count_by_category(wide: DataFrame) -> DataFrame:
    return wide.groupBy("category").agg(count_rows().alias("wide_rows"))


def summarize_wide_categories(wide: DataFrame) -> DataFrame:
    """Return each category's row count, distinct store, code and name counts, and totals across all months."""
    periods = wide_periods(wide, MEASURES)
    distinct_cols = {"stores": "store_id", "codes": "item_code", "names": "item_name"}
    has_blank_key = any_of(or_empty(key) == "" for key in SALES_KEYS)
    metrics = wide.groupBy("category").agg(
        *alias_columns(wide_rows=count_rows(), blank_key_rows=count_if(has_blank_key)),
        *[
            total(row_total(month_values(measure, periods))).alias(measure)
            for measure in MEASURES
        ],
    )
    summary = materialize(
        merge_aggregates(
            [metrics, cardinalities(wide, distinct_cols, ["category"])], ["category"]
        )
    )
    return with_share(
        summary.fillna(0, list(distinct_cols)), "wide_rows", "row_share"
    ).select(
        "category",
        "wide_rows",
        "row_share",
        *distinct_cols,
        "blank_key_rows",
        *MEASURES,
    )


def summarize_long_categories(sku_df: DataFrame, calendar_months: int) -> DataFrame:
    """Summarize delivery-grain rows per category: counts, month coverage, anomalies and unrounded totals."""
    # Round to whole cents so that the rules check the values as they would be delivered.
    qty, gross, net = map(cents, MEASURES)
    anomaly_rules = {
        "blank_name_rows": or_empty("item_name") == "",
        "negative_qty_rows": qty < 0,
        "negative_amount_rows": (gross < 0) | (net < 0),
        "all_zero_rows": all_of(amount == 0 for amount in (qty, gross, net)),
        "net_above_gross_rows": net > gross,
    }
    active_months = count_distinct("period")
    metrics = sku_df.groupBy("category").agg(
        *alias_columns(
            sku_rows=count_rows(),
            first_period=F.min("period"),
            last_period=F.max("period"),
            active_months=active_months,
            missing_months=calendar_months - active_months,
        ),
        *[count_if(condition).alias(name) for name, condition in anomaly_rules.items()],
        *totals(MEASURES),
    )
    distinct_cols = {"stores": "store_id", "names": "item_name"}
    return (
        merge_aggregates(
            [metrics, cardinalities(sku_df, distinct_cols, ["category"])], ["category"]
        )
        .fillna(0, list(distinct_cols))
        .select("category", "sku_rows", *distinct_cols, *metrics.columns[2:])
    )


def assess_categories(wide: DataFrame, scopes: DataFrame, out_dir: str) -> DataFrame:
    """Write the category summary, reconciliation and merchandise month coverage reports, and return the summary."""
    periods = wide_periods(wide, MEASURES)
    sku_df = materialize(sku_rows(wide))
    summary = materialize(summarize_long_categories(sku_df, len(periods)))
    reports = {
        "categories": round_amounts(summary, MEASURES)
        .join(scopes, "category", "left")
        .select("category", "scope_name", *summary.columns[1:]),
        "reconciliation": reconcile_wide_long(wide, summary, MEASURES, ["category"]),
        "merchandise_months": calendar_coverage(
            filter_by_scope(sku_df, scopes, MERCHANDISE), "period", periods
        ),
    }
    stored_reports = write_json_reports(reports, out_dir)
    assert_checks_passed(
        stored_reports["reconciliation"],
        "category totals differ between the wide and the long form",
    )
    return stored_reports["categories"]


@query
def category_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each category at delivery grain, before a delivery is requested.

    One row per category with sales, counting delivery rows, covered months and anomalous amounts. Totals are
    reconciled against the wide table.
    """
    return assess_categories(
        *_load_wide_and_scopes(spark, data_dir), new_run_folder(spark, "categories")
    )


@query
def wide_category_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the categories without unpivoting.

    One row per raw category label, with its wide row count, distinct key counts and all-time totals.
    """
    return round_amounts(
        summarize_wide_categories(load(spark, data_dir, "wide_monthly")), MEASURES
    )


@query
def merchandise_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and low-volume months in the merchandise delivery.

    One row per month of the wide table, marked as missing, among the five lowest by volume, or present.
    """
    wide, scopes = _load_wide_and_scopes(spark, data_dir)
    return calendar_coverage(
        sku_rows(filter_by_scope(wide, scopes, MERCHANDISE)),
        "period",
        wide_periods(wide, MEASURES),
    )


@query
def wanted_category_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect misspelled or omitted categories in the merchandise request.

    One row per requested category, marked as an exact match, near match or missing, plus one per unrequested
    label that contains a merchandise keyword.
    """
    wide, scopes = _load_wide_and_scopes(spark, data_dir)
    requested = scope_categories(scopes, MERCHANDISE)
    delivered = scope_categories(scopes, BEVERAGES)
    return match_requested_labels(
        materialize(_count_by_category(wide)),
        "category",
        "wide_rows",
        requested,
        delivered,
        MERCHANDISE_HINTS,
    )


@query
def category_code_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories omitted from the merchandise request by looking for gaps in its category codes.

    One row per label that starts with digits. A ``gap`` lies between requested codes, compared as strings.
    """
    wide, scopes = _load_wide_and_scopes(spark, data_dir)
    requested = scope_categories(scopes, MERCHANDISE)
    delivered = scope_categories(scopes, BEVERAGES)
    codes = find_code_range_gaps(
        _count_by_category(wide), "category", requested, delivered
    )
    return codes.selectExpr(
        "category", "code AS category_code", "wide_rows", "code_status"
    )


@query
def channel_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each scope's amounts can be split into the dine-in and delivery channels.

    One row per scope and observed or expected channel. Unrequested categories have a null scope.
    """
    wide, scopes = _load_wide_and_scopes(spark, data_dir)
    domain = check_domain(
        with_scope(wide, scopes),
        "channel",
        list(CHANNELS.values()),
        ["scope_name"],
        "wide_rows",
    )
    return add_domain_status(
        materialize(domain), ["scope_name"], "wide_rows", "scope_passes"
    ).select(
        "scope_name", "channel", "wide_rows", "row_share", "status", "scope_passes"
    )


@query
def shared_name_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct products that a delivery would merge because it omits item codes.

    One row per category and item name with multiple codes.
    """
    wide = load(spark, data_dir, "wide_monthly")
    return find_merged_code_groups(
        wide, ["category", "item_name"], "item_code", "store_id", "wide_rows"
    )


@query
def delivery_grain_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the granularity a delivery loses by dropping channel and item code.

    One row per scope, with its wide row count and the number of delivery keys those rows aggregate to.
    """
    wide, scopes = _load_wide_and_scopes(spark, data_dir)
    key_counts = pre_aggregate(
        with_scope(wide, scopes), ["scope_name", "store_id", "category", "item_name"]
    )
    metrics = alias_columns(
        wide_rows=F.sum("row_count"),
        delivery_keys=count_rows(),
        rows_per_key=avg("row_count"),
        max_rows=F.max("row_count"),
    )
    return key_counts.groupBy("scope_name").agg(*metrics)


@query
def top_names_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-selling item names per category, since category labels can be misleading.

    Up to five rows per category for the top names by quantity, plus a sixth that totals the rest.
    """
    keys = ["category", "item_name"]
    quantities = (
        to_long(load(spark, data_dir, "wide_monthly"), keys, MEASURES)
        .groupBy(*keys)
        .agg(*totals(["qty"]))
    )
    rounded = materialize(round_amounts(quantities, ["qty"]))
    ranked = top_with_remainder(
        rounded,
        "item_name",
        "qty",
        TOP_NAMES,
        ["category"],
        rank="name_rank",
        count="names",
    )
    return round_amounts(ranked, ["qty"])


@query
def delivery_capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a delivery exceeds the row limit, and whether splitting by year would be enough.

    One row per scope and year, with the remaining worksheet row capacity. A null scope or year marks a subtotal.
    """
    wide, scopes = _load_wide_and_scopes(spark, data_dir)
    sku_df = with_scope(
        sku_rows(filter_allowed_values(wide, "category", scopes)), scopes
    )
    with_year = sku_df.withColumn("sales_year", substring("period", 1, 4).cast("int"))
    return capacity_report(
        with_year, ["scope_name", "sales_year"], MAX_DELIVERY_ROWS, "sku_rows"
    )
