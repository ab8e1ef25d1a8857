"""Pre-aggregation audits of the sales lines: control totals, coverage gaps, duplicates and grain."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, expr

from tabaudit.functions.aggregates import count_rows, sum_count_columns, totals
from tabaudit.functions.columns import first_match, alias_columns
from tabaudit.functions.numbers import cents, or_zero
from tabaudit.operators import quality
from tabaudit.operators.aggregation import (
    activity_buckets,
    cardinalities,
    compare_groupings,
    control_totals,
    retention_curve,
    with_grand_total,
)
from tabaudit.operators.cleaning import round_amounts
from tabaudit.operators.coverage import fill_period_gaps, period_overlap
from tabaudit.operators.duplicates import (
    count_copies,
    deduplicate_exact,
    summarize_duplicates,
    detect_grain_anomalies,
    group_size_stats,
)
from tabaudit.operators.grouping import Rollup
from tabaudit.operators.joins import merge_aggregates
from tabaudit.operators.mapping import remap_values
from tabaudit.operators.ranking import top_rows
from tabaudit.operators.reconcile import has_sum_mismatch
from tabaudit.operators.sketches import approx_cardinalities
from tabaudit.plans.catalog import publish, query
from tabaudit.plans.retail.consolidation import read_channel_mapping
from tabaudit.plans.retail.model import (
    MEASURES,
    PROVENANCE_COLUMNS,
    SALES_KEYS,
    MAX_SHEET_ROWS,
)
from tabaudit.sources.tables import load
from tabaudit.workspace import materialize_parquet

KEY_MONTH = (*SALES_KEYS, "period")
OTHER_DIMENSIONS = ("date_raw", "store_name", "city", "company", "system_name", "spec")
TOP_DUPLICATE_MONTHS = 12

# Candidate grouping keys, finest grain first. merged_channel is the channel after applying the channel mapping.
GROUPING_PLANS = {
    "A": ("store_id", "channel", "category", "item_code", "item_name"),
    "B": ("store_id", "channel", "category", "item_code"),
    "C": ("store_id", "channel", "item_code"),
    "D": ("store_id", "item_code"),
    "E": ("store_id", "merged_channel", "category", "item_code", "item_name"),
    "F": ("store_id", "merged_channel", "category", "item_code"),
}

# Inclusive upper bound on active months for each bucket.
ACTIVITY_BUCKETS = {"1": 1, "2-3": 3, "4-6": 6, "7-12": 12, "13+": math.inf}

# POS systems round each amount independently, so allow a one-cent difference at four decimal places.
DISCOUNT_TOLERANCE = 0.010049


def _prefix_duplicate_summary(summary: DataFrame, prefix: str) -> DataFrame:
    """Prefix the metrics with the duplicate type and rename ``row_count`` to ``copies`` for the next aggregation."""
    renames = {
        name: f"{prefix}_{name}" for name in ("groups", "excess_rows", "excess_net")
    }
    return summary.withColumnsRenamed({"row_count": "copies", **renames})


def _duplicate_total_aggs(prefix: str) -> list[Column]:
    return [
        *sum_count_columns([f"{prefix}_groups", f"{prefix}_excess_rows"]),
        *totals([f"{prefix}_excess_net"]),
    ]


def _summarize_exact_duplicates(lines: DataFrame) -> DataFrame:
    return _prefix_duplicate_summary(
        summarize_duplicates(lines, "net", [*KEY_MONTH, *MEASURES]), "exact"
    )


def _summarize_near_duplicates(sales: DataFrame) -> DataFrame:
    return _prefix_duplicate_summary(
        summarize_duplicates(sales, "net", KEY_MONTH, _duplicate_total_aggs("exact")),
        "lookalike",
    )


def analyse_keys(detail: DataFrame) -> DataFrame:
    """Return a single-row summary of cardinalities, exact and near duplicates, and rows per key and month."""
    cardinality_columns = {
        "periods": "period",
        "stores": "store_id",
        "channels": "channel",
        "categories": "category",
        "codes": "item_code",
        "names": "item_name",
    }
    # Each aggregation rolls up the previous one and carries its duplicate metrics forward, so one pass is enough.
    key_months = materialize_parquet(
        deduplicate_exact(
            detail,
            PROVENANCE_COLUMNS,
            then=Rollup(
                KEY_MONTH, [_summarize_exact_duplicates, _summarize_near_duplicates]
            ),
        )
    )
    duplicate_totals = count_copies(
        key_months,
        [],
        [*_duplicate_total_aggs("exact"), *_duplicate_total_aggs("lookalike")],
    )
    size_stats = group_size_stats(key_months).withColumnRenamed("groups", "key_months")

    amount_columns = ["exact_excess_net", "lookalike_excess_net"]
    report = merge_aggregates(
        [
            cardinalities(key_months, cardinality_columns),
            round_amounts(duplicate_totals, amount_columns),
            size_stats,
        ]
    )
    return report.select(or_zero("copies").alias("row_count"), "*").drop("copies")


@query
def key_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the sales lines need deduplication and how much aggregation will reduce the row count.

    Returns a single row. *Exact* duplicates match on every column except the source file; *near* duplicates
    (the ``lookalike_*`` columns) match on keys, month and amounts.
    """
    return publish(
        "key_analysis",
        {"key_analysis": analyse_keys(load(spark, data_dir, "pos_detail"))},
    )


@query
def approx_key_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key cardinalities in one inexpensive pass to size an aggregate.

    Returns one row per month plus a grand total. Row counts are exact; distinct store, code and key counts are
    estimated from sketches with a standard error under 1%.
    """
    cardinality_columns = {
        "stores": ["store_id"],
        "codes": ["item_code"],
        "key_count": SALES_KEYS,
    }
    return approx_cardinalities(
        load(spark, data_dir, "pos_detail"), cardinality_columns, ["period"]
    )


@query
def monthly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for reconciliation against accounting records and derived tables.

    Returns one row per month, including the unparseable month, plus a grand total flagged by ``is_total``.
    """
    return round_amounts(
        control_totals(load(spark, data_dir, "pos_detail"), ["period"], MEASURES),
        MEASURES,
    )


@query
def detail_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each month was exported exactly once.

    Returns one row per month in the observed range and one per unparseable month label, each with its source
    files.
    """
    months = fill_period_gaps(
        period_overlap(load(spark, data_dir, "pos_detail"), "period", "source_file"),
        "period",
    )
    status_conditions = {
        "unparsed": col("status") == "malformed",
        "missing": col("status") == "missing",
        "several_files": col("file_count") > 1,
    }
    return months.fillna({"row_count": 0, "file_count": 0, "files": ""}).select(
        "period",
        "row_count",
        "file_count",
        "files",
        first_match(status_conditions, "ok").alias("status"),
    )


@query
def duplicates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates by month. A spike suggests a bad export; an even distribution suggests real sales.

    Returns one row for each of the top twelve months by excess row count.
    """
    dated_lines = load(spark, data_dir, "pos_detail").where("period IS NOT NULL")
    monthly_duplicates = summarize_duplicates(
        deduplicate_exact(dated_lines, PROVENANCE_COLUMNS), "net", ["period"]
    ).where("excess_rows > 0")
    return top_rows(
        monthly_duplicates,
        [desc("excess_rows"), "period"],
        TOP_DUPLICATE_MONTHS,
        rank="month_rank",
    ).select(
        "period",
        "month_rank",
        "excess_rows",
        *alias_columns(
            month_rows=col("row_count"),
            excess_share=expr("excess_rows / row_count"),
            excess_net=cents("excess_net"),
        ),
    )


@query
def month_grain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months exported at daily or transaction grain, where identical lines must not be deduplicated.

    Returns one row per month. ``verdict`` is set only where rows per key far exceed the median across months.
    """
    detail = load(spark, data_dir, "pos_detail")
    return detect_grain_anomalies(
        detail,
        SALES_KEYS,
        OTHER_DIMENSIONS,
        "period",
        {"dates": "date_raw", "specs": "spec"},
    )


@query
def grouping_plan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how dropping a key column or merging channels would affect the wide table's row count.

    Returns one row per ``GROUPING_PLANS`` entry, with rows over the worksheet limit and rows saved vs. the finest plan.
    """
    distinct_keys = load(spark, data_dir, "pos_detail").select(*SALES_KEYS).distinct()
    mapping = read_channel_mapping(spark, data_dir)
    mapped_keys = remap_values(
        distinct_keys.withColumn("merged_channel", col("channel")),
        "merged_channel",
        mapping,
    )
    return compare_groupings(mapped_keys, GROUPING_PLANS, MAX_SHEET_ROWS)


@query
def long_tail_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the row count and revenue impact of excluding low-activity keys from the wide table.

    Returns one row per bucket of active months. The ``kept`` columns cover that bucket and all more active ones.
    """
    buckets = activity_buckets(
        load(spark, data_dir, "pos_detail"),
        SALES_KEYS,
        "period",
        "net",
        ACTIVITY_BUCKETS,
    )
    return round_amounts(retention_curve(buckets, "net", MAX_SHEET_ROWS), ["net"])


@query
def blank_key_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the rows and amounts affected by blank keys.

    Returns one row per key column plus one for ``any``, with the count and totals of the lines where it is blank.
    """
    impact = quality.blank_key_impact(
        load(spark, data_dir, "pos_detail"), SALES_KEYS, MEASURES
    )
    return round_amounts(
        impact.select("key_column", "blank_rows", *MEASURES, "net_share"), MEASURES
    )


@query
def discount_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate gross = discount + net on every line to detect swapped or misparsed amount columns.

    Returns one row per file plus a grand total with a null ``source_file``. The tolerance is one cent per line.
    """
    amount_columns = ["gross", "discount", "net"]
    mismatch_count = count_if(
        has_sum_mismatch("gross", ["discount", "net"], DISCOUNT_TOLERANCE)
    )
    file_totals = (
        load(spark, data_dir, "pos_detail")
        .groupBy("source_file")
        .agg(
            *alias_columns(row_count=count_rows(), broken_rows=mismatch_count),
            *totals(amount_columns),
        )
    )
    report = with_grand_total(
        file_totals, ["row_count", "broken_rows"], amount_columns
    ).selectExpr(
        "source_file",
        "row_count",
        "broken_rows",
        "try_divide(broken_rows, row_count) AS broken_share",
        *amount_columns,
        "gross - discount - net AS residual",
        "try_divide(net, gross) AS net_ratio",
    )
    return round_amounts(report, [*amount_columns, "residual"])
