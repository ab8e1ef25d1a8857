"""The core job: aggregate sales lines by key and month, mapping channels and resolving one name per product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabaudit.functions.aggregates import count_rows, sum_count_columns, totals
from tabaudit.functions.columns import ColumnOrName
from tabaudit.operators.cleaning import round_amounts
from tabaudit.operators.duplicates import deduplicate_exact
from tabaudit.operators.grouping import repartition_and_aggregate
from tabaudit.operators.mapping import (
    load_mapping,
    mapping_coverage,
    remap_values,
    find_unmapped_values,
)
from tabaudit.operators.names import apply_names, resolve_names
from tabaudit.operators.reconcile import reconcile_totals, assert_checks_passed
from tabaudit.plans.catalog import query
from tabaudit.plans.retail.model import (
    MEASURES,
    PRODUCT_NAME_COLUMNS,
    PROVENANCE_COLUMNS,
    SALES_KEYS,
)
from tabaudit.sources.sinks import releasing, write_json_reports
from tabaudit.sources.tables import load
from tabaudit.workspace import materialize, new_run_folder, materialize_parquet

TABLE = "monthly_sales"
CODE_KEYS = ("store_id", "channel", "item_code")


def read_channel_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the channel lookup from ``data_dir`` in a form that is safe to join."""
    return load_mapping(load(spark, data_dir, "channel_map"))


def with_detail_row_count(detail: DataFrame) -> DataFrame:
    """Add ``detail_rows`` = 1 to each line so that row counts can be summed and reconciled like the measures."""
    return detail.withColumn("detail_rows", lit(1))


def summarize_products(detail: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Aggregate by code, both name columns, month and ``extra_keys``, and materialize to shared storage.

    The result is much smaller than the input, but sufficient to resolve names, report channels and reconcile totals.
    """
    grouped = with_detail_row_count(detail).groupBy(
        PRODUCT_NAME_COLUMNS.code,
        *PRODUCT_NAME_COLUMNS.candidates,
        "period",
        *extra_keys,
    )
    return materialize(
        grouped.agg(*totals(MEASURES), *sum_count_columns(["detail_rows"]))
    )


def _aggregate_monthly(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = [*totals(MEASURES), *sum_count_columns(["detail_rows"])]
    if "removed_rows" in df.columns:
        agg_exprs += [*sum_count_columns(["removed_rows"]), *totals(["removed_net"])]
        # Deduplication shuffles each key's rows across partitions, so map-side aggregation would combine very few.
        return repartition_and_aggregate(df, [*keys, "period"], *agg_exprs)
    return df.groupBy(*keys, "period").agg(*agg_exprs)


def consolidate(
    detail: DataFrame,
    mapping: DataFrame | None = None,
    keys: Sequence[str] = SALES_KEYS,
    names: DataFrame | None = None,
) -> DataFrame:
    """Return unrounded totals and ``detail_rows`` per key and period. Null keys are grouped like any other value.

    ``item_name`` is looked up by code in ``names``, which is resolved from ``detail`` by default. It depends
    only on the code, so it is joined after aggregation to avoid shuffling it with the sales lines.
    """
    df = with_detail_row_count(detail)
    if mapping is not None and "channel" in keys:
        df = remap_values(df, "channel", mapping)
    if "item_name" not in keys:
        return _aggregate_monthly(df, keys)
    code_totals = _aggregate_monthly(
        df,
        list(dict.fromkeys("item_code" if key == "item_name" else key for key in keys)),
    )
    with_names = apply_names(
        code_totals,
        resolve_names(detail, PRODUCT_NAME_COLUMNS) if names is None else names,
        PRODUCT_NAME_COLUMNS,
    )
    if "item_code" not in keys:
        return _aggregate_monthly(with_names, keys)
    return with_names.select(
        *keys, *[column for column in code_totals.columns if column not in keys]
    )


def _deduplicate_lines(detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    deduplicated = deduplicate_exact(detail, ignore=PROVENANCE_COLUMNS)
    required_columns = dict.fromkeys([*keys, "item_code", "period", *MEASURES])
    return deduplicated.selectExpr(
        *required_columns,
        "copies - 1 AS removed_rows",
        "(copies - 1) * net AS removed_net",
    )


def run_consolidation(
    detail: DataFrame,
    out_dir: str,
    mapping: DataFrame | None = None,
    keys: Sequence[str] = SALES_KEYS,
    deduplicate: bool = False,
) -> DataFrame:
    """Write the monthly aggregate and its reports, and publish it only if the stored totals match the source.

    The input is scanned twice: for the aggregate, and for the summary used in name resolution and reconciliation.
    Deduplication is opt-in: in months exported at transaction level, identical lines are separate sales.
    """
    metric_columns = [*MEASURES, "detail_rows"]
    summary = summarize_products(detail, "channel")
    reports = {}
    names = None
    source = detail
    expected = summary
    if deduplicate:
        source = materialize_parquet(_deduplicate_lines(detail, keys))
        expected = with_detail_row_count(source)
        dedup_impact = reconcile_totals(summary, expected, metric_columns)
        reports["deduplication"] = dedup_impact.selectExpr(
            "measure", "source_total AS before", "output_total AS after"
        )
    if "item_name" in keys:
        names = resolve_names(summary, PRODUCT_NAME_COLUMNS)
        reports["name_origins"] = names.groupBy("name_origin").agg(
            count_rows().alias("codes")
        )
    if mapping is not None:
        channels = summary.withColumnRenamed("detail_rows", "row_count")
        reports["unmapped_channels"] = round_amounts(
            find_unmapped_values(channels, "channel", mapping, "net"), ["net"]
        )

    with releasing(
        {TABLE: consolidate(source, mapping, keys, names)}, out_dir
    ) as stored:
        reports["reconciliation"] = reconcile_totals(
            expected, stored[TABLE], metric_columns
        )
        assert_checks_passed(
            write_json_reports(reports, f"{out_dir}/reports")["reconciliation"],
            "the aggregate lost or gained sales",
        )
    return stored[TABLE]


@query
def consolidate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales table that feeds the other retail outputs.

    Returns one row per store, reporting channel, category, code and month, with the code's canonical name. The job
    fails unless the stored totals match the source.
    """
    detail = load(spark, data_dir, "pos_detail")
    mapping = read_channel_mapping(spark, data_dir)
    return round_amounts(
        run_consolidation(detail, new_run_folder(spark, "consolidation"), mapping),
        MEASURES,
    )


@query
def consolidate_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated monthly sales per code, treating identical lines as export errors.

    Returns one row per store, POS channel, code and month. ``removed_rows`` and ``removed_net`` hold the row count
    and net amount of the dropped duplicates.
    """
    detail = load(spark, data_dir, "pos_detail")
    out_dir = new_run_folder(spark, "consolidation")
    stored = run_consolidation(detail, out_dir, keys=CODE_KEYS, deduplicate=True)
    return round_amounts(stored, [*MEASURES, "removed_net"])


@query
def channel_map_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel lookup as the jobs will apply it.

    Returns one row per POS channel, with blank channels represented as null. A channel with conflicting targets is
    flagged and left unmapped.
    """
    return read_channel_mapping(spark, data_dir)


@query
def channel_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the sales data the channel lookup covers.

    Returns one row per reporting channel with sales, and one per unmapped POS channel.
    """
    detail = load(spark, data_dir, "pos_detail")
    mapping = read_channel_mapping(spark, data_dir)
    return round_amounts(mapping_coverage(detail, "channel", mapping, "net"), ["net"])
