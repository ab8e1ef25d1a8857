"""Independent validation that determines whether a delivery file can be sent.

Expected values are recomputed from the raw cells of the wide workbook, using separate definitions of the
layout, scope filter and channel split. Only general-purpose helpers are shared with the delivery builder,
so a bug in the builder is not masked by the same bug here.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tabaudit.functions.aggregates import (
    count_rows,
    sum_count_columns,
    sum_counts,
    total,
    totals,
)
from tabaudit.functions.cells import cell_at, non_blank_cells, filled_width
from tabaudit.functions.columns import all_of, any_of, first_match, alias_columns
from tabaudit.functions.numbers import (
    SEPARATORS,
    TOLERANCE,
    cents,
    differs,
    exceeds,
    or_zero,
)
from tabaudit.functions.text import text_or_empty, trimmed
from tabaudit.operators.cleaning import (
    transform_columns,
    coerce_numbers,
    drop_blank_rows,
    has_data,
    round_amounts,
)
from tabaudit.operators.joins import join_lookup, merge_aggregates, union_sources
from tabaudit.operators.ordering import check_order
from tabaudit.operators.quality import check_rules
from tabaudit.plans.catalog import publish, query
from tabaudit.sources.tables import Tables
from tabaudit.workspace import materialize

FILE_KEYS = ["source_file"]
FILE_MONTH_KEYS = ["source_file", "period"]
POSITION_COLUMNS = ["sheet_no", "row_no"]
KEYS = ["period", "store_id", "category", "item_name"]
TOTAL_COLUMNS = ["qty", "gross", "net"]
CHANNEL_LABELS = {"dine_in": "堂食", "delivery": "外卖"}
CHANNEL_AMOUNTS = [
    f"{measure}_{channel}" for measure in TOTAL_COLUMNS for channel in CHANNEL_LABELS
]

# The standard layout of a wide workbook.
HEADER_ROW = 3
KEY_COLUMNS = ("store_id", "channel", "category", "item_code", "item_name")

DELIVERY_ERROR_COLUMNS = ["order_faults", "split_faults", "stray_category_rows"]
SOURCE_ERROR_COLUMNS = ["stray_channel_rows", "extra_months", "mismatches"]


@dataclass(frozen=True)
class WideSource:
    """Wide workbooks parsed for validation: the ``months`` in each header and the in-scope rows."""

    headers: DataFrame
    rows: DataFrame
    drop: str

    @classmethod
    def read(
        cls,
        sheets: DataFrame,
        files: DataFrame,
        categories: DataFrame,
        header_rows: Sequence[int] = (HEADER_ROW,),
        drop: str = SEPARATORS,
    ) -> "WideSource":
        """Read the first sheet of each file, using the most populated of ``header_rows`` as the header.

        Files with none of these rows are excluded. Characters in ``drop`` are stripped when parsing amounts.
        """
        first_sheets = sheets.where("sheet_no = 1").select(
            *FILE_KEYS, "row_no", "cells"
        )
        num_keys = len(KEY_COLUMNS)
        block_width = (
            greatest(filled_width("cells") - num_keys, lit(0)) / len(TOTAL_COLUMNS)
        ).cast("int")
        header_fields = alias_columns(
            blanks=-size(non_blank_cells("cells")),
            header_row=col("row_no"),
            months=transform(
                F.slice("cells", num_keys + 1, block_width), text_or_empty
            ),
        )
        best_headers = (
            first_sheets.where(col("row_no").isin(*header_rows))
            .groupBy(*FILE_KEYS)
            .agg(F.min(struct(*header_fields)).alias("top"))
        )
        headers = materialize(
            best_headers.select(*FILE_KEYS, "top.header_row", "top.months").join(
                files, FILE_KEYS, "left_semi"
            )
        )
        rows = first_sheets.where(col("row_no") > min(header_rows)).withColumns(
            {
                key: text_or_empty(cell_at("cells", col_no))
                for col_no, key in enumerate(KEY_COLUMNS, 1)
            }
        )
        in_scope_rows = join_lookup(rows, categories, ["category"], "inner")
        return cls(
            headers,
            join_lookup(in_scope_rows, headers, FILE_KEYS, "inner").where(
                "row_no > header_row"
            ),
            drop,
        )

    def cells(self, *columns: str) -> DataFrame:
        """Unpivot each source row into one row per month with data, plus one row with a null ``period``."""
        width = size("months")
        start = len(KEY_COLUMNS) + 1
        blocks = [
            F.slice("cells", start + width * i, width).alias(measure)
            for i, measure in enumerate(TOTAL_COLUMNS)
        ]
        periods = array_append("months", lit(None).cast("string")).alias("period")
        cells = self.rows.select(
            *FILE_KEYS, *columns, inline(arrays_zip(periods, *blocks))
        )
        return coerce_numbers(
            cells.where(has_data(TOTAL_COLUMNS) | isnull("period")),
            TOTAL_COLUMNS,
            self.drop,
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Totals per file, month, category and channel, computed in one pass. Null periods hold the row counts."""
        grouped = self.cells("category", "channel").groupBy(
            *FILE_MONTH_KEYS, "category", "channel"
        )
        return materialize(
            grouped.agg(
                count_if(isnull("period")).alias("row_count"), *totals(TOTAL_COLUMNS)
            )
        )

    def month_totals(self) -> DataFrame:
        """Return overall and per-channel totals for each file and header month, with 0 for inactive months."""
        calendar = self.headers.select(*FILE_KEYS, explode("months").alias("period"))
        return (
            union_sources([self.summary.where("period IS NOT NULL"), calendar])
            .groupBy(*FILE_MONTH_KEYS)
            .agg(*total_and_channel_aggs())
        )

    def stray_channels(self) -> DataFrame:
        """Return the :attr:`summary` rows with an unknown channel."""
        return self.summary.where(~col("channel").isin(*CHANNEL_LABELS.values()))


def total_and_channel_aggs() -> list[Column]:
    """Build aggregate expressions that sum each measure overall and per ``channel``."""
    return totals(TOTAL_COLUMNS) + [
        total(when(col("channel") == label, col(measure))).alias(f"{measure}_{channel}")
        for measure in TOTAL_COLUMNS
        for channel, label in CHANNEL_LABELS.items()
    ]


def _row_quality_rules() -> dict[str, Column]:
    qty, gross, net = map(col, TOTAL_COLUMNS)
    return {
        "blank_name": col("item_name") == "",
        **{f"negative_{measure}": col(measure) < 0 for measure in TOTAL_COLUMNS},
        "all_zero": all_of(amount == 0 for amount in (qty, gross, net)),
        "net_above_gross": exceeds(net, gross),
        "zero_qty_with_amount": (qty == 0)
        & (greatest(F.abs(gross), F.abs(net)) > TOLERANCE),
    }


@dataclass(frozen=True)
class DeliveryCheck:
    """Validation checks for delivered rows, given the categories they are expected to contain."""

    rows: DataFrame
    categories: DataFrame
    amounts: list[str]

    @classmethod
    def of(
        cls, delivered: DataFrame, scopes: DataFrame, scope: str = "beverages"
    ) -> "DeliveryCheck":
        """Normalize delivered rows for validation. Channel columns are optional."""
        amount_columns = TOTAL_COLUMNS + [
            column for column in CHANNEL_AMOUNTS if column in delivered.columns
        ]
        rows = transform_columns(
            transform_columns(drop_blank_rows(delivered, KEYS), KEYS, text_or_empty),
            amount_columns,
            or_zero,
        )
        scope_rows = scopes.where(col("scope_name") == scope)
        return cls(
            rows,
            scope_rows.select(trimmed("category").alias("category")).distinct(),
            amount_columns,
        )

    @property
    def has_channels(self) -> bool:
        """Whether the delivery splits its amounts by channel."""
        return self.amounts != TOTAL_COLUMNS

    @cached_property
    def summary(self) -> DataFrame:
        """Totals per file, month, category and set of violated rules, computed once for all sums and counts."""
        has_split_mismatch = any_of(
            differs(measure, self._channel_sum(measure)) for measure in TOTAL_COLUMNS
        )
        aggregated = self.rows.groupBy(
            *FILE_MONTH_KEYS, "category", *alias_columns(**_row_quality_rules())
        ).agg(
            *alias_columns(
                row_count=count_rows(), split_faults=count_if(has_split_mismatch)
            ),
            *totals(self.amounts),
        )
        return materialize(
            aggregated.join(
                self.categories.withColumn("listed", lit(True)), "category", "left"
            )
        )

    def order_faults(self) -> DataFrame:
        """Return the rows whose key does not sort strictly after the previous row's key."""
        return check_order(self.rows, FILE_KEYS, POSITION_COLUMNS, KEYS)

    def split_faults(self) -> DataFrame:
        """Return each row and measure whose channel columns do not sum to the total."""
        measure_structs = [
            struct(
                *alias_columns(
                    measure=lit(measure),
                    total=col(measure),
                    channel_sum=self._channel_sum(measure),
                )
            )
            for measure in TOTAL_COLUMNS
        ]
        return self.rows.select(
            *FILE_KEYS, *POSITION_COLUMNS, inline(array(*measure_structs))
        ).where(differs("total", "channel_sum"))

    def odd_rows(self) -> DataFrame:
        """Summarize data quality warnings per file and rule. Flagged rows, such as returns, may be valid."""
        rules = {name: col(name) for name in _row_quality_rules()}
        return round_amounts(
            check_rules(self.summary, rules, ["net"], FILE_KEYS).drop("net_share"),
            ["net"],
        )

    def missing_categories(self) -> DataFrame:
        """Return the expected categories missing from each file. The category list is small and manually maintained."""
        expected_categories = self.categories.agg(collect_list("category")).scalar()
        expected = (
            self._files()
            .withColumn("ordered", expected_categories)
            .select(*FILE_KEYS, explode("ordered").alias("category"))
        )
        return expected.subtract(self.summary.select(*FILE_KEYS, "category"))

    def source(self, sheets: DataFrame) -> WideSource:
        """Read the source workbooks referenced by the delivered files."""
        return WideSource.read(sheets, self._files(), self.categories)

    def files_without(self, source: WideSource) -> DataFrame:
        """Return the delivered files whose source workbook was not found."""
        return self._files().join(source.headers, FILE_KEYS, "left_anti")

    def month_reconciliation(self, sheets: DataFrame) -> DataFrame:
        """Reconcile source and delivered totals, rounded to cents, per file, month and amount column."""
        return _with_status(
            round_amounts(
                self._beside(self.source(sheets)), ["source_total", "delivered_total"]
            )
        )

    def evidence(self, source: WideSource | None) -> DataFrame:
        """Return row counts and totals per file for unknown channels, unexpected or missing categories and blank names."""
        findings = [
            (self.summary.where("listed IS NULL"), "stray_category", col("category")),
            (self.missing_categories(), "missing_category", col("category")),
            (self.summary.where("blank_name"), "blank_name", lit("")),
        ]
        if source and self.has_channels:
            findings.append((source.stray_channels(), "stray_channel", col("channel")))
        labelled = [
            df.select(
                "*", *alias_columns(finding=lit(finding_type), finding_value=value)
            )
            for df, finding_type, value in findings
        ]
        finding_totals = union_sources(labelled).groupBy(
            *FILE_KEYS, "finding", "finding_value"
        )
        finding_totals = round_amounts(
            finding_totals.agg(
                *sum_count_columns(["row_count"]), *totals(TOTAL_COLUMNS)
            ),
            TOTAL_COLUMNS,
        )
        file_totals = self.summary.groupBy(*FILE_KEYS).agg(
            *[
                cents(total(measure)).alias(f"file_{measure}")
                for measure in TOTAL_COLUMNS
            ]
        )
        is_blank = col("finding") == "blank_name"
        shares = [
            when(is_blank, try_divide(measure, f"file_{measure}")).alias(
                f"{measure}_share"
            )
            for measure in TOTAL_COLUMNS
        ]
        return finding_totals.join(file_totals, FILE_KEYS).select(
            *finding_totals.columns, *shares
        )

    def line_differences(self, source: WideSource) -> DataFrame:
        """Return ``missing``, ``extra``, ``repeated`` and ``changed`` keys, comparing both inputs in a single shuffle."""
        source_cells = drop_blank_rows(
            source.cells("store_id", "category", "item_name", "channel"), TOTAL_COLUMNS
        )
        delivered = join_lookup(
            self.rows, source.headers.select(*FILE_KEYS), FILE_KEYS, "left_semi"
        ).select(*FILE_KEYS, *KEYS, struct(*self.amounts).alias("delivered"))
        mismatch_flags = [
            differs(column, f"delivered_{column}").cast("int")
            for column in self.amounts
        ]
        lines = (
            union_sources([source_cells, delivered])
            .groupBy(*FILE_KEYS, *KEYS)
            .agg(
                *alias_columns(
                    source_count=count("channel"), delivered_count=count("delivered")
                ),
                *total_and_channel_aggs(),
                *[
                    total(f"delivered.{column}").alias(f"delivered_{column}")
                    for column in self.amounts
                ],
            )
            .withColumn("differing_columns", sum(mismatch_flags))
        )
        error_conditions = {
            "missing": expr("delivered_count = 0"),
            "extra": expr("source_count = 0"),
            "repeated": expr("delivered_count > 1"),
            "changed": expr("differing_columns > 0"),
        }
        differences = [
            cents(expr(f"delivered_{measure} - {measure}")).alias(
                f"{measure}_difference"
            )
            for measure in TOTAL_COLUMNS
        ]
        invalid_lines = lines.withColumn("fault", first_match(error_conditions)).where(
            "fault IS NOT NULL"
        )
        return invalid_lines.select(
            *FILE_KEYS,
            *KEYS,
            "fault",
            "delivered_count",
            "differing_columns",
            *differences,
        )

    def reports(self, sheets: DataFrame | None) -> dict[str, DataFrame]:
        """Build the ``verdicts`` and supporting reports. Source checks are skipped if ``sheets`` is None."""
        source = None if sheets is None else self.source(sheets)
        delivered_totals = self.summary.groupBy(*FILE_MONTH_KEYS).agg(
            *sum_count_columns(["row_count"]), *totals(TOTAL_COLUMNS)
        )
        detail_reports = {
            "monthly_totals": round_amounts(delivered_totals, TOTAL_COLUMNS),
            "findings": self.evidence(source),
            "warnings_odd_rows": self.odd_rows().where("violations > 0"),
            "warnings_missing_categories": self.missing_categories(),
        }
        if source is None:
            return {
                "verdicts": _with_validation_result(
                    self._own_faults(), DELIVERY_ERROR_COLUMNS
                ),
                **detail_reports,
            }
        mismatches = materialize(
            _with_status(self._beside(source)).where("status != 'match'")
        )
        error_counts = self._own_faults().join(
            self._source_faults(source, mismatches), FILE_KEYS, "left"
        )
        results = _with_validation_result(
            error_counts.fillna(False, "source_found"),
            DELIVERY_ERROR_COLUMNS + SOURCE_ERROR_COLUMNS,
        )
        return {"verdicts": results, "mismatches": mismatches, **detail_reports}

    def _files(self) -> DataFrame:
        return self.summary.select(*FILE_KEYS).distinct()

    def _channel_sum(self, measure: str) -> Column:
        return (
            sum(col(f"{measure}_{channel}") for channel in CHANNEL_LABELS)
            if self.has_channels
            else col(measure)
        )

    def _beside(self, source: WideSource) -> DataFrame:
        """Align source and delivered totals by month and amount column. Months not in the source get a null source total."""
        delivered_totals = (
            self.summary.groupBy(*FILE_MONTH_KEYS)
            .agg(*totals(self.amounts))
            .join(source.headers, FILE_KEYS, "left_semi")
        )
        unpivoted_totals = [
            source.month_totals().unpivot(
                FILE_MONTH_KEYS, self.amounts, "measure", "source_total"
            ),
            delivered_totals.unpivot(
                FILE_MONTH_KEYS, self.amounts, "measure", "delivered_total"
            ),
        ]
        return merge_aggregates(unpivoted_totals, [*FILE_MONTH_KEYS, "measure"])

    def _own_faults(self) -> DataFrame:
        out_of_scope_count = sum_counts("row_count", isnull("listed"))
        count_aggs = [
            *sum_count_columns(["row_count", "split_faults"]),
            out_of_scope_count.alias("stray_category_rows"),
        ]
        order_errors = (
            self.order_faults()
            .groupBy(*FILE_KEYS)
            .agg(count_rows().alias("order_faults"))
        )
        error_counts = merge_aggregates(
            [self.summary.groupBy(*FILE_KEYS).agg(*count_aggs), order_errors], FILE_KEYS
        ).fillna(0)
        return error_counts.select(*FILE_KEYS, "row_count", *DELIVERY_ERROR_COLUMNS)

    def _source_faults(self, source: WideSource, mismatches: DataFrame) -> DataFrame:
        status = col("status")
        month_error_aggs = alias_columns(
            extra_months=count_if(
                (status == "extra_month") & (col("measure") == TOTAL_COLUMNS[0])
            ),
            mismatches=count_if(status == "mismatch"),
        )
        unknown_channel_count = sum_counts("row_count", lit(self.has_channels)).alias(
            "stray_channel_rows"
        )
        file_metrics = [
            source.headers.select(*FILE_KEYS, lit(True).alias("source_found")),
            source.stray_channels().groupBy(*FILE_KEYS).agg(unknown_channel_count),
            mismatches.groupBy(*FILE_KEYS).agg(*month_error_aggs),
        ]
        return merge_aggregates(file_metrics, FILE_KEYS).fillna(0)


def _with_status(monthly_totals: DataFrame) -> DataFrame:
    status_conditions = {
        "extra_month": isnull("source_total"),
        "mismatch": differs("source_total", or_zero("delivered_total")),
    }
    return monthly_totals.withColumn(
        "status", first_match(status_conditions, "match")
    ).fillna(0)


def _with_validation_result(
    error_counts: DataFrame, error_columns: list[str]
) -> DataFrame:
    """Add a ``passed`` column that is true when every error count is non-null and 0."""
    return error_counts.withColumn(
        "passed", all_of(col(column).eqNullSafe(0) for column in error_columns)
    )


def _load_delivery_check(tables: Tables) -> DeliveryCheck:
    return DeliveryCheck.of(
        tables.read("delivered_rows"), tables.read("category_scopes")
    )


@query
def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery built by another team and mark it as passed or failed.

    Returns one row per file with its error counts. If the source workbook is missing, the counts that depend on
    it are null and the file fails.
    """
    tables = Tables(spark, data_dir)
    return publish(
        "delivery_gate", _load_delivery_check(tables).reports(tables.sheets("wide"))
    )


@query
def delivery_month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's monthly totals against its source workbook.

    Returns one row per file, month and amount column, with a status of match, mismatch or extra_month.
    """
    tables = Tables(spark, data_dir)
    return _load_delivery_check(tables).month_reconciliation(tables.sheets("wide"))


@query
def delivery_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered rows that violate the sort order.

    Returns each delivered row that does not sort strictly after its predecessor, which may be on the previous
    sheet.
    """
    return _load_delivery_check(Tables(spark, data_dir)).order_faults()


@query
def delivery_split_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered rows with an inconsistent channel split.

    Returns one row per delivered row and measure whose dine-in and delivery columns do not sum to the total.
    """
    return round_amounts(
        _load_delivery_check(Tables(spark, data_dir)).split_faults(),
        ["total", "channel_sum"],
    )


@query
def delivery_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank names, returns and other unusual amounts that the recipient may ask about.

    Returns one row per file and rule, including rules with no violations.
    """
    return _load_delivery_check(Tables(spark, data_dir)).odd_rows()


@query
def delivery_gate_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values flagged by delivery validation, with the affected row counts and amounts.

    Returns one row per file and unknown channel, unexpected category or missing category, plus one row per
    file with blank names.
    """
    tables = Tables(spark, data_dir)
    check = _load_delivery_check(tables)
    return check.evidence(check.source(tables.sheets("wide")))


@query
def delivery_line_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line-level differences from the source, including those that cancel out in the monthly totals.

    Returns one row per file and key that is missing, extra, repeated or changed. Files without a source are
    reported separately.
    """
    tables = Tables(spark, data_dir)
    check = _load_delivery_check(tables)
    source = check.source(tables.sheets("wide"))
    reports = {
        "lines": check.line_differences(source),
        "files_without_source": check.files_without(source),
    }
    return publish("line_differences", reports)
