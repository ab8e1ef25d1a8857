"""Build the monthly deliveries as sorted CSV, with one row per month, store, category and product name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, regexp_replace, struct, when

from tabaudit.errors import CheckFailed
from tabaudit.functions.aggregates import count_rows, sum_count_columns, totals
from tabaudit.functions.columns import any_of, alias_columns
from tabaudit.operators.aggregation import rollup_with_split
from tabaudit.operators.cleaning import transform_columns, round_amounts
from tabaudit.operators.coverage import check_domain
from tabaudit.operators.joins import join_lookup, union_sources
from tabaudit.operators.names import resolve_names
from tabaudit.operators.ordering import assign_parts
from tabaudit.operators.ranking import number_sorted_rows
from tabaudit.operators.reconcile import (
    has_sum_mismatch,
    reconcile_totals,
    reconcile_wide_long,
    assert_checks_passed,
)
from tabaudit.operators.reshape import to_long
from tabaudit.plans.catalog import query
from tabaudit.plans.retail.consolidation import (
    consolidate,
    read_channel_mapping,
    summarize_products,
)
from tabaudit.plans.retail.model import (
    BEVERAGES,
    CHANNELS,
    MAX_DELIVERY_ROWS,
    MEASURES,
    MERCHANDISE,
    PRODUCT_NAME_COLUMNS,
    REPORTING_PERIODS,
    SALES_KEYS,
    SKU_KEYS,
    SPLIT_MEASURES,
    in_calendar,
    filter_by_scope,
    is_unknown_channel,
)
from tabaudit.sources.sinks import (
    OutputVersion,
    resolve_current_version,
    read_csv_output,
    write_delimited,
    write_json_reports,
    write_partitioned_csv,
    write_table,
)
from tabaudit.sources.tables import load
from tabaudit.workspace import (
    collect_distinct,
    materialize,
    new_run_folder,
    run_concurrently,
    materialize_parquet,
)

PLANNED_ROW_CAPS = (500, 50_000, MAX_DELIVERY_ROWS)


@dataclass(frozen=True)
class DeliverySpec:
    """Delivery settings: the scope, whether to add channel columns, and whether to partition by month range."""

    scope: str
    split_channels: bool = False
    in_pieces: bool = False
    row_cap: int = MAX_DELIVERY_ROWS

    @property
    def amounts(self) -> tuple[str, ...]:
        """The amount columns of this delivery."""
        return MEASURES + SPLIT_MEASURES if self.split_channels else MEASURES

    @property
    def schema(self) -> str:
        """The DDL schema of this delivery's CSV files."""
        return ", ".join(
            [f"{key} string" for key in SKU_KEYS]
            + [f"{amount} double" for amount in self.amounts]
        )


STANDING_ORDERS = {
    BEVERAGES: DeliverySpec(BEVERAGES, split_channels=True, in_pieces=True),
    MERCHANDISE: DeliverySpec(MERCHANDISE),
}


@dataclass(frozen=True)
class DeliveryResult:
    """The numbered rows of a delivery and any failed checks that blocked the write."""

    rows: DataFrame
    failed_checks: list[str]

    def require_passed(self) -> None:
        """Raise ``CheckFailed`` if any check failed."""
        if self.failed_checks:
            raise CheckFailed(
                f"no delivery, as these checks failed: {', '.join(self.failed_checks)}"
            )


def roll_up(
    long_df: DataFrame, split_channels: bool, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate long-format rows to delivery grain within each ``by`` group."""
    return rollup_with_split(
        long_df,
        [*by, *SKU_KEYS],
        MEASURES,
        "channel",
        CHANNELS if split_channels else {},
    )


def sku_rows(wide_df: DataFrame, split_channels: bool = False) -> DataFrame:
    """Unpivot a wide table to unrounded totals at delivery grain, merging channels and codes that share a name."""
    return roll_up(to_long(wide_df, SALES_KEYS, MEASURES), split_channels)


def _build_checks(
    source: DataFrame, output: DataFrame, spec: DeliverySpec
) -> dict[str, DataFrame]:
    checks = {
        "not_empty": output.agg(
            *alias_columns(row_count=count_rows(), passed=count_rows() > 0)
        ),
        "monthly_totals": reconcile_wide_long(source, output, MEASURES, ["period"]),
    }
    if spec.split_channels:
        channels = check_domain(source, "channel", list(CHANNELS.values()))
        checks["channels"] = channels.withColumn("passed", col("status") == "expected")
        mismatch_count = count_if(
            any_of(
                has_sum_mismatch(name, [f"{name}_{suffix}" for suffix in CHANNELS])
                for name in MEASURES
            )
        )
        checks["channel_sums"] = output.agg(
            *alias_columns(unbalanced_rows=mismatch_count, passed=mismatch_count == 0)
        )
    return checks


def _get_failed_checks(checks: Mapping[str, DataFrame]) -> list[str]:
    failures = [
        report.where("NOT passed").select(lit(name).alias("check"))
        for name, report in checks.items()
    ]
    return collect_distinct(union_sources(failures), "check", len(checks))


def format_amounts(df: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Format amounts as plain decimals with two places, or up to six where needed to preserve totals."""
    return transform_columns(
        df,
        amounts,
        lambda name: regexp_replace(col(name).cast("decimal(38, 6)"), r"0{1,4}\z", ""),
    )


def partition_by_month_range(
    df: DataFrame, row_cap: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sort each delivery's rows and label them with their range of whole ``months``. The input is scanned twice.

    Each range stays in a single Spark partition, unless it is one month that exceeds ``row_cap``.
    """
    plan = assign_parts(df, "period", [row_cap], by)
    month_ranges = plan.selectExpr(
        *by, "period", "part_name AS months", f"part_rows > {row_cap} AS oversized"
    )
    return (
        join_lookup(df, month_ranges, [*by, "period"])
        .repartitionByRange(*by, "months", when(col("oversized"), struct(*SKU_KEYS)))
        .drop("oversized")
        .sortWithinPartitions(*by, "months", *SKU_KEYS)
    )


def _write_csv(sorted_rows: DataFrame, path: str, spec: DeliverySpec) -> DataFrame:
    formatted = format_amounts(sorted_rows, spec.amounts)
    if spec.in_pieces:
        return write_partitioned_csv(
            formatted.select("months", *SKU_KEYS, *spec.amounts),
            path,
            ["months"],
            SKU_KEYS,
            spec.row_cap,
        )
    return write_delimited(
        formatted.select(*SKU_KEYS, *spec.amounts), path, spec.row_cap
    )


def build_delivery(
    wide_df: DataFrame,
    scopes: DataFrame,
    spec: DeliverySpec,
    out_dir: str,
    dry_run: bool = False,
) -> DeliveryResult:
    """Build and validate a new version of one scope's delivery in ``out_dir/<scope>``.

    Check reports are always written. The sorted table and CSV are written and published only if all checks pass.
    Unless ``dry_run`` is set, the previous delivery is unpublished first so it cannot be mistaken for the new one.
    """
    spark = wide_df.sparkSession
    version = OutputVersion(spark, f"{out_dir}/{spec.scope}")
    if not dry_run:
        version.withdraw()
    source = filter_by_scope(wide_df, scopes, spec.scope)
    sku_totals = sku_rows(source, spec.split_channels)
    sorted_rows = (
        partition_by_month_range(materialize_parquet(sku_totals), spec.row_cap)
        if spec.in_pieces
        else sku_totals.orderBy(*SKU_KEYS)
    )
    unrounded_rows = number_sorted_rows(sorted_rows)
    rounded_rows = round_amounts(
        unrounded_rows.select(*SKU_KEYS, "line_no", *spec.amounts), spec.amounts
    )
    failed_checks = _get_failed_checks(
        write_json_reports(
            _build_checks(source, unrounded_rows, spec), f"{version.path}/checks"
        )
    )
    if not failed_checks and not dry_run:
        write_tasks = {
            "csv": partial(_write_csv, unrounded_rows, f"{version.path}/csv", spec),
            "table": partial(write_table, rounded_rows, f"{version.path}/rows.parquet"),
        }
        run_concurrently(spark, write_tasks)
        version.publish()
    return DeliveryResult(rounded_rows, failed_checks)


def read_delivery(spark: SparkSession, spec: DeliverySpec, out_dir: str) -> DataFrame:
    """Read the CSV published by :func:`build_delivery` as a downstream consumer would."""
    return read_csv_output(
        spark,
        f"{resolve_current_version(spark, f'{out_dir}/{spec.scope}')}/csv",
        spec.schema,
    )


def deliver_from_detail(
    detail: DataFrame,
    mapping: DataFrame,
    scopes: DataFrame,
    out_dir: str,
    scope: str = BEVERAGES,
    periods: Sequence[str] = REPORTING_PERIODS,
) -> DataFrame:
    """Publish a scope's delivery with channel columns directly from sales lines, bypassing the wide table.

    Lines whose period is null or not in ``periods`` are quarantined with their occurrence count. Channels other
    than the two reporting channels count toward the totals only, and are reported.
    """
    spec = DeliverySpec(scope, split_channels=True)
    version = OutputVersion(detail.sparkSession, f"{out_dir}/{scope}")
    version.withdraw()
    # Keep the few lines outside the reporting periods as structs in the summary to avoid an extra scan.
    quarantined_line = when(~in_calendar(periods), struct(*detail.columns)).alias(
        "line"
    )
    summary = summarize_products(detail, "category", quarantined_line)
    expected = filter_by_scope(summary, scopes, scope)
    valid_lines = filter_by_scope(detail, scopes, scope).where(in_calendar(periods))
    monthly_sales = materialize(
        consolidate(
            valid_lines, mapping, names=resolve_names(summary, PRODUCT_NAME_COLUMNS)
        )
    )
    sorted_rows = materialize(
        roll_up(monthly_sales, split_channels=True).orderBy(*SKU_KEYS)
    )

    agg_exprs = [*sum_count_columns(["detail_rows"]), *totals(MEASURES)]
    out_of_period = expected.where("line IS NOT NULL")
    reports = {
        "reconciliation": reconcile_totals(
            expected.where("line IS NULL"), sorted_rows, MEASURES, ["period"]
        ),
        "quarantined_periods": out_of_period.groupBy("period").agg(*agg_exprs),
        "stray_channels": monthly_sales.groupBy("channel")
        .agg(*agg_exprs)
        .where(is_unknown_channel()),
    }
    assert_checks_passed(
        write_json_reports(reports, f"{out_dir}/reports")["reconciliation"],
        "months differ from the sales lines",
    )
    quarantine = out_of_period.selectExpr("line.*", "detail_rows AS copies")
    write_tasks = {
        "csv": partial(_write_csv, sorted_rows, f"{version.path}/csv", spec),
        "quarantine": partial(write_table, quarantine, f"{out_dir}/quarantine.parquet"),
    }
    run_concurrently(detail.sparkSession, write_tasks)
    version.publish()
    return round_amounts(sorted_rows, spec.amounts)


def _build_standing_order(spark: SparkSession, data_dir: str, scope: str) -> DataFrame:
    wide_df = load(spark, data_dir, "wide_monthly")
    scopes = load(spark, data_dir, "category_scopes")
    return build_delivery(
        wide_df, scopes, STANDING_ORDERS[scope], new_run_folder(spark, "delivery")
    ).rows


@query
def sku_monthly_beverages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recurring beverage delivery: CSV parts that each fit in a worksheet, with channel columns.

    Returns one numbered row per month, store, category and name, even if a failed check kept the files from
    being written.
    """
    return _build_standing_order(spark, data_dir, BEVERAGES)


@query
def sku_monthly_merchandise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recurring merchandise delivery: sorted CSV aggregated across all channels.

    Returns one numbered row per month, store, category and name.
    """
    return _build_standing_order(spark, data_dir, MERCHANDISE)


@query
def detail_to_sku_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the beverage delivery for stores that have sales lines but no wide workbook.

    Returns one row per reporting month, store, category and canonical name, with channel columns. Each month is
    reconciled with the sales lines.
    """
    detail = load(spark, data_dir, "pos_detail")
    scopes = load(spark, data_dir, "category_scopes")
    return deliver_from_detail(
        detail,
        read_channel_mapping(spark, data_dir),
        scopes,
        new_run_folder(spark, "delivery"),
    )


@query
def delivery_part_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how different row limits would partition the beverage delivery.

    Returns one row per limit in ``PLANNED_ROW_CAPS`` and month, with the part that the month would be assigned to.
    """
    wide_df = filter_by_scope(
        load(spark, data_dir, "wide_monthly"),
        load(spark, data_dir, "category_scopes"),
        BEVERAGES,
    )
    return assign_parts(sku_rows(wide_df), "period", PLANNED_ROW_CAPS)
