"""Build and validate a delivery for every wide workbook and scope in a single job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    format_string,
    isnotnull,
    isnull,
    regexp_extract,
    to_json,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_count_columns, totals
from tabaudit.functions.columns import any_of, first_match, alias_columns
from tabaudit.functions.numbers import SEPARATORS_AND_SIGNS, differs
from tabaudit.operators.cleaning import round_amounts
from tabaudit.operators.joins import join_lookup, merge_aggregates, union_sources
from tabaudit.operators.reconcile import reconcile_totals
from tabaudit.plans.catalog import query
from tabaudit.plans.retail import gate
from tabaudit.plans.retail.delivery import (
    STANDING_ORDERS,
    DeliverySpec,
    format_amounts,
    partition_by_month_range,
    roll_up,
)
from tabaudit.plans.retail.model import (
    CHANNELS,
    MAX_DELIVERY_ROWS,
    MEASURES,
    SKU_KEYS,
    is_unknown_channel,
)
from tabaudit.plans.retail.wide_tables import (
    WIDE_TABLE,
    ingest_wide_sheets,
    read_wide_cells,
)
from tabaudit.sources.sinks import (
    OutputVersion,
    read_csv_output,
    source_partition_key,
    write_json_reports,
    write_partitioned_csv,
)
from tabaudit.sources.tables import Tables
from tabaudit.workspace import (
    materialize,
    new_run_folder,
    scratch_folder,
    materialize_parquet,
)

DELIVERY = ["source_file", "scope_name"]
DELIVERED = "delivered"
FAILED_CHECK = "failed_check"
FIGURES = ["line_count", "first_period", "last_period", *MEASURES]
HEADER_ROWS = (1, 2, 3, 4)

# The two delivery formats. Each spec's scope is used as its output folder name.
FORMS = (
    DeliverySpec("with_channels", split_channels=True),
    DeliverySpec("totals_only"),
)
SPLIT_SCOPES = [scope for scope, spec in STANDING_ORDERS.items() if spec.split_channels]


def deliver_each_file(
    sheets: DataFrame, scopes: DataFrame, out_dir: str, row_cap: int = MAX_DELIVERY_ROWS
) -> DataFrame:
    """Build, write and validate all deliveries, then publish the valid ones as a new version of ``out_dir/deliveries``.

    Returns one row per file and scope with its ``status``, and either the rejection ``reason`` or the output
    ``folder`` and metrics computed by reading the output back.
    """
    spark = sheets.sparkSession
    output_version = OutputVersion(spark, f"{out_dir}/deliveries")
    output_version.withdraw()
    layouts = ingest_wide_sheets(sheets, out_dir, months_only=True)
    tables = Tables(spark, out_dir)
    with scratch_folder(spark) as scratch_dir:
        cells = join_lookup(read_wide_cells(tables), scopes, ["category"], "inner")
        lines = materialize_parquet(
            roll_up(cells, split_channels=True, by=DELIVERY), scratch_dir
        )
        orders = materialize(
            _build_orders(layouts, tables.read(WIDE_TABLE), lines, scopes)
        )
        accepted_orders = orders.where(col("status") == DELIVERED)
        output_totals = _write_deliveries(
            lines, accepted_orders, output_version.path, row_cap
        )
        mismatches = materialize(
            _reconcile_with_sheets(
                output_totals, sheets, scopes, accepted_orders
            ).where("NOT passed")
        )
        failed_units = (
            mismatches.select("unit")
            .union(output_totals.where("unbalanced > 0").select("unit"))
            .distinct()
        )
        if not failed_units.isEmpty():
            output_version = OutputVersion(spark, f"{out_dir}/deliveries")
            output_totals = _write_deliveries(
                lines,
                accepted_orders.join(failed_units, "unit", "left_anti"),
                output_version.path,
                row_cap,
            )

    metrics = output_totals.groupBy("unit").agg(
        *sum_count_columns(["line_count"]),
        *alias_columns(first_period=F.min("period"), last_period=F.max("period")),
        *totals(MEASURES),
    )
    is_written = isnotnull("line_count")
    results = round_amounts(orders.join(metrics, "unit", "left"), MEASURES).select(
        *DELIVERY,
        when(is_written | (col("status") != DELIVERED), col("status"))
        .otherwise(FAILED_CHECK)
        .alias("status"),
        *FIGURES,
        "reason",
        when(is_written, format_string("%s/unit=%s", "form", "unit")).alias("folder"),
    )
    reports = write_json_reports(
        {"deliveries": results, "mismatches": mismatches},
        f"{output_version.path}/reports",
    )
    output_version.publish()
    return reports["deliveries"]


def _delivery_unit_id() -> Column:
    return source_partition_key(to_json(array(*DELIVERY)))


def _build_orders(
    layouts: DataFrame, wide: DataFrame, lines: DataFrame, scopes: DataFrame
) -> DataFrame:
    """Pair every file with every scope (a small, manually maintained list) and check if each delivery can be built."""
    scope_names = scopes.agg(collect_set("scope_name")).scalar()
    file_scopes = layouts.withColumn("names", scope_names).selectExpr(
        "source_file", "explode(names) AS scope_name", "refusal"
    )
    channel_stats = (
        join_lookup(wide, scopes, ["category"], "inner")
        .groupBy(*DELIVERY)
        .agg(
            *alias_columns(
                strays=count_if(is_unknown_channel()),
                channels=count_distinct("channel"),
            )
        )
    )
    is_split = col("scope_name").isin(SPLIT_SCOPES)
    rejection_reasons = {
        "bad_layout": col("refusal"),
        "empty": when(isnull("count"), "no amounts in the scope's categories"),
        "bad_channels": when(
            is_split & ((col("strays") > 0) | (col("channels") != len(CHANNELS))),
            format_string(
                "%s named channels, and %s rows in neither reporting channel",
                "channels",
                "strays",
            ),
        ),
    }
    return merge_aggregates(
        [file_scopes, channel_stats, lines.groupBy(*DELIVERY).count()], DELIVERY
    ).select(
        *DELIVERY,
        _delivery_unit_id(),
        *alias_columns(
            form=first_match(
                {spec.scope: is_split == spec.split_channels for spec in FORMS}
            ),
            status=first_match(
                {
                    status: reason.isNotNull()
                    for status, reason in rejection_reasons.items()
                },
                DELIVERED,
            ),
            reason=coalesce(*rejection_reasons.values()),
        ),
    )


def _write_deliveries(
    lines: DataFrame, orders: DataFrame, folder: str, row_cap: int
) -> DataFrame:
    """Write the requested deliveries as CSV, read them back and return totals per delivery and month."""
    outputs = []
    for spec in FORMS:
        matching_orders = orders.where(col("form") == spec.scope).select(
            *DELIVERY, "unit"
        )
        delivery_lines = join_lookup(lines, matching_orders, DELIVERY, "inner").select(
            "unit", *SKU_KEYS, *spec.amounts
        )
        partitioned_lines = format_amounts(
            partition_by_month_range(delivery_lines, row_cap, ["unit"]), spec.amounts
        )
        path = f"{folder}/{spec.scope}"
        write_partitioned_csv(
            partitioned_lines, path, ["unit", "months"], SKU_KEYS, row_cap
        )
        unit_id = regexp_extract("_metadata.file_path", r"/unit=(\w+)/[^/]+/[^/]+\z", 1)
        outputs.append(
            read_csv_output(lines.sparkSession, path, spec.schema).withColumn(
                "unit", unit_id
            )
        )
    has_channel_mismatch = any_of(
        differs(name, sum(col(f"{name}_{channel}") for channel in gate.CHANNEL_LABELS))
        for name in gate.TOTAL_COLUMNS
    )
    count_aggs = alias_columns(
        line_count=count_rows(), unbalanced=count_if(has_channel_mismatch)
    )
    monthly_groups = union_sources(outputs).groupBy("unit", "period")
    return materialize(
        monthly_groups.agg(
            *count_aggs, *totals(gate.TOTAL_COLUMNS + gate.CHANNEL_AMOUNTS)
        )
    )


def _reconcile_with_sheets(
    output_totals: DataFrame, sheets: DataFrame, scopes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Reconcile output totals per month and measure against the raw cells as parsed by ``gate.WideSource``."""
    source = gate.WideSource.read(
        sheets, orders, scopes.select("category"), HEADER_ROWS, SEPARATORS_AND_SIGNS
    )
    cells = join_lookup(
        source.summary.where("period IS NOT NULL"), scopes, ["category"], "inner"
    )
    expected_totals = cells.groupBy(_delivery_unit_id(), "period").agg(
        *gate.total_and_channel_aggs()
    )
    reconciliation = reconcile_totals(
        expected_totals,
        output_totals,
        gate.TOTAL_COLUMNS + gate.CHANNEL_AMOUNTS,
        ["unit", "period"],
    )
    is_delivered = col("measure").isin(gate.TOTAL_COLUMNS) | col("scope_name").isin(
        SPLIT_SCOPES
    )
    return (
        orders.select(*DELIVERY, "unit")
        .join(reconciliation, "unit")
        .where(is_delivered)
    )


@query
def wide_sheets_to_checked_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every scope of every wide workbook, isolating failures so an invalid file does not block the others.

    Returns one row per file and scope with its status (delivered, bad_layout, empty, bad_channels) and output metrics.
    """
    tables = Tables(spark, data_dir)
    out_dir = new_run_folder(spark, "file_deliveries")
    results = deliver_each_file(
        tables.sheets("wide"), tables.read("category_scopes"), out_dir
    )
    return results.select(*DELIVERY, "status", *FIGURES)
