"""Reconcile collected and declared tax, and profile tax outliers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, try_divide

from tabaudit.errors import CheckFailed
from tabaudit.functions.aggregates import count_rows
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.numbers import ratio_bucket, to_number
from tabaudit.operators.aggregation import value_counts
from tabaudit.operators.cleaning import round_amounts
from tabaudit.operators.joins import merge_aggregates
from tabaudit.operators.profiling import (
    amount_profile_aggs,
    top_context_values,
    match_exchange_rates,
    outlier_context,
    profile_outlier_ratios,
)
from tabaudit.operators.ranking import top_values
from tabaudit.operators.reconcile import amount_discrepancy
from tabaudit.plans.catalog import publish, query
from tabaudit.plans.tickets.intake import read_columns
from tabaudit.plans.tickets.model import (
    EXTRA_COLUMNS,
    FILE_KEYS,
    SENSITIVE_COLUMNS,
    SENSITIVE_HEADERS,
    Reports,
    TicketData,
    with_amounts,
)
from tabaudit.sources.tables import Tables
from tabaudit.workspace import materialize

HOME_CURRENCY = "HKD"

# The upper bounds of the tax bands, in the home currency. An amount above band B is an outlier.
TAX_BANDS = {"band_a": 140.0, "band_b": 260.0, "band_c": math.inf}
OUTLIER_THRESHOLD = TAX_BANDS["band_b"]

CONTEXT_COLUMNS = (
    "flight_yearmonth",
    "category",
    "office_id",
    "flight_arr_station",
    "tkt_stk",
    "collect_ccy",
)
TOP_BUCKETS, TOP_DECLARED = 8, 5

# Approximate units of each currency per unit of home currency, and the relative tolerance for a match.
EXCHANGE_RATES = {
    "JPY": 19,
    "KRW": 170,
    "IDR": 2050,
    "VND": 3250,
    "LBP": 11500,
    "CNY": 1.15,
    "USD": 0.13,
    "EUR": 0.11,
    "TWD": 4.1,
    "MYR": 0.55,
    "NPR": 16,
    "INR": 11,
}
RATE_TOLERANCE = 0.15


def currency_counts(data: TicketData) -> DataFrame:
    """Count rows by file and collection currency. A null currency means none was specified."""
    return value_counts(with_amounts(data.data_rows()), ["currency"], FILE_KEYS)


def tax_amounts(data: TicketData) -> Reports:
    """Report band counts, totals and the discrepancy for each file with tax amounts, plus row counts by currency."""
    file_stats_df = (
        with_amounts(data.data_rows())
        .groupBy(*FILE_KEYS)
        .agg(
            count_rows().alias("row_count"),
            *amount_profile_aggs("collected", TAX_BANDS),
            *amount_profile_aggs("declared", TAX_BANDS),
            count_if(col("currency") != HOME_CURRENCY).alias("foreign_rows"),
            *amount_discrepancy("collected", "declared"),
        )
        .where("collected_count + declared_count > 0")
    )
    leading_columns = file_stats_df.drop(
        "declared_min", "declared_max", "discrepancy"
    ).columns
    amounts_df = file_stats_df.selectExpr(
        *leading_columns, "differing_rows / row_count AS differing_share", "discrepancy"
    )
    return {
        "amounts": round_amounts(
            amounts_df, ["collected_sum", "declared_sum", "discrepancy"]
        ),
        "currencies": currency_counts(data),
    }


def find_outliers(data: TicketData, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Return rows with collected tax above ``threshold``, with context columns and the collected/declared ``ratio``."""
    outliers_df = with_amounts(data.records()).where(col("collected") > threshold)
    ratio = try_divide("collected", "declared").alias("ratio")
    return outliers_df.select(*FILE_KEYS, "row_no", "declared", ratio, *CONTEXT_COLUMNS)


def commonest_buckets(outliers_df: DataFrame) -> DataFrame:
    """Return the top ratio buckets by outlier count for each file."""
    bucketed_df = outliers_df.where("ratio IS NOT NULL").withColumn(
        "bucket", ratio_bucket("ratio")
    )
    return top_values(bucketed_df, "bucket", TOP_BUCKETS, FILE_KEYS, "bucket_rank")


def rate_matches(outliers_df: DataFrame) -> DataFrame:
    """Count outliers per file whose ratio is within tolerance of each known exchange rate."""
    return match_exchange_rates(
        outliers_df, FILE_KEYS, "ratio", EXCHANGE_RATES, RATE_TOLERANCE
    )


def tax_outliers(data: TicketData, outliers_df: DataFrame) -> Reports:
    """Report outlier counts and the distribution of ratios and declared amounts for each file with outliers."""
    ratio_stats_df = profile_outlier_ratios(outliers_df, FILE_KEYS, "ratio", "row_no")
    aggregates = [
        data.data_rows()
        .groupBy(*FILE_KEYS)
        .agg(*alias_columns(row_count=count_rows())),
        outliers_df.groupBy(*FILE_KEYS).agg(*alias_columns(outliers=count_rows())),
        ratio_stats_df,
    ]
    file_stats_df = (
        merge_aggregates(aggregates, FILE_KEYS)
        .where("outliers > 0")
        .fillna(0, ["ratios", "buckets", "top_bucket_rows"])
    )
    return {
        "files": file_stats_df.selectExpr(
            *FILE_KEYS,
            "row_count",
            "outliers",
            "outliers / row_count AS outlier_share",
            *ratio_stats_df.drop(*FILE_KEYS).columns,
        ),
        "commonest_buckets": commonest_buckets(outliers_df),
        "commonest_declared": top_values(
            outliers_df.where("ratio IS NOT NULL"), "declared", TOP_DECLARED, FILE_KEYS
        ),
    }


def profile_outlier_context(
    raw_df: DataFrame,
    dictionary_df: DataFrame,
    threshold: float = OUTLIER_THRESHOLD,
    columns: Sequence[str] = EXTRA_COLUMNS,
) -> DataFrame:
    """Return the most frequent values of ``columns`` among each raw export's outliers, skipping absent columns."""
    if pii_columns := [
        name
        for name in columns
        if name.lower() in (*SENSITIVE_COLUMNS, *SENSITIVE_HEADERS)
    ]:
        raise CheckFailed(
            f"these columns hold personal data and cannot be shown: {', '.join(pii_columns)}"
        )
    records_df, present_columns_df = read_columns(
        raw_df, dictionary_df, ["collected_tax", *columns]
    )
    context_df = top_context_values(
        records_df.where(to_number("collected_tax") > threshold),
        ["source_file"],
        columns,
    )
    return context_df.join(
        present_columns_df.toDF("source_file", "context_column"),
        ["source_file", "context_column"],
        "left_semi",
    )


@query
def tax_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile collected tax against declared tax.

    Returns one row per file with tax amounts, including totals, band counts and the net ``discrepancy``.
    """
    return publish("tax_amounts", tax_amounts(TicketData.load(spark, data_dir)))


@query
def tax_currency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by currency to check whether all tax was collected in the home currency.

    Returns one row per file and currency. A null currency means none was specified.
    """
    return currency_counts(TicketData.load(spark, data_dir))


@query
def tax_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether tax outliers are unconverted foreign currency amounts.

    Returns one row per file with outliers. Collected/declared ratios concentrated in a few buckets suggest an
    exchange rate.
    """
    data = TicketData.load(spark, data_dir)
    return publish(
        "tax_outliers",
        tax_outliers(data, materialize(find_outliers(data).drop(*CONTEXT_COLUMNS))),
    )


@query
def tax_outlier_ratio_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outlier ratio buckets to help identify exchange rates missing from ``EXCHANGE_RATES``.

    Returns up to eight rows per file, for the most frequent collected/declared ratios among its outliers.
    """
    return commonest_buckets(find_outliers(TicketData.load(spark, data_dir)))


@query
def tax_outlier_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the context columns of tax outliers to identify a common source.

    Returns up to five of the most frequent values per file and context column. ``concentrated`` flags columns
    dominated by a single value.
    """
    return outlier_context(
        find_outliers(TicketData.load(spark, data_dir)), FILE_KEYS, CONTEXT_COLUMNS
    )


@query
def tax_outlier_rate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tax outliers to candidate currencies by exchange rate.

    Returns one row per file and currency with at least one collected/declared ratio within 15% of the rate.
    """
    return rate_matches(find_outliers(TicketData.load(spark, data_dir)))


@query
def extra_column_outlier_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tax outliers by columns found only in new exports, such as region or cabin.

    Returns up to five of the most frequent values among outliers for each file and extra column present in it.
    """
    tables = Tables(spark, data_dir)
    return profile_outlier_context(
        tables.sheets("tickets"), tables.read("header_dictionary")
    )
