"""A persisted monthly aggregate, updated incrementally for late-arriving and resent source files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tabaudit.functions.aggregates import (
    count_rows,
    sum_count_columns,
    single_row_total,
    totals,
)
from tabaudit.functions.dates import is_period
from tabaudit.operators.joins import join_lookup, union_sources
from tabaudit.operators.reconcile import reconcile_totals, assert_checks_passed
from tabaudit.plans.retail.consolidation import (
    CODE_KEYS,
    with_detail_row_count,
    consolidate,
)
from tabaudit.plans.retail.model import MEASURES
from tabaudit.sources.sinks import (
    append_log,
    read_partitions,
    replace_partitions,
    source_partition_key,
)
from tabaudit.sources.tables import read_table
from tabaudit.workspace import collect_distinct, materialize

_FIGURES = (
    "store_id string, channel string, item_code string, period string, "
    "qty double, gross double, net double, detail_rows bigint"
)
CONTRIBUTION_SCHEMA = f"source_file string, {_FIGURES}, month string, unit string"
AGGREGATE_SCHEMA = f"{_FIGURES}, source_files bigint, month string"
FOOTPRINT_SCHEMA = "source_file string, month string"

UNDATED = "undated"
# Upper bound on month partitions: every month with a four-digit year, plus one for lines without a valid period.
POSSIBLE_MONTHS = 10_000 * 12 + 1


def _month_partition() -> Column:
    return when(is_period("period"), col("period")).otherwise(UNDATED).alias("month")


def _merge_files(contributions: DataFrame) -> DataFrame:
    """Sum the stored per-file totals by key, co-locating each month's rows for the write.

    Months with a single source file are already unique by key and co-located, so they skip the shuffle.
    """
    file_counts = (
        contributions.select("month", "unit")
        .distinct()
        .groupBy("month")
        .agg(count_rows().alias("files"))
    )
    has_multiple_files = col("month").isin(
        collect_distinct(file_counts.where("files > 1"), "month", POSSIBLE_MONTHS)
    )
    multi_file_totals = (
        contributions.where(has_multiple_files)
        .groupBy(*CODE_KEYS, "period", "month")
        .agg(
            *totals(MEASURES),
            *sum_count_columns(["detail_rows"]),
            count_rows().alias("source_files"),
        )
    )
    total_exprs = {measure: single_row_total(measure) for measure in MEASURES} | {
        "source_files": lit(1)
    }
    single_file_totals = (
        contributions.where(~has_multiple_files)
        .withColumns(total_exprs)
        .select(*multi_file_totals.columns)
    )
    return union_sources(
        [multi_file_totals.hint("rebalance", "month"), single_file_totals]
    )


@dataclass(frozen=True)
class MonthlyAggregate:
    """Sales per store, channel, item code and month, stored as three tables in ``folder``.

    ``contributions`` holds per-file totals, partitioned by month and file. ``aggregate`` sums them across files
    and is partitioned by month. ``footprints`` logs every month a file has ever contributed to, so a load reads
    only the affected partitions. No step overwrites a table from its own contents, so a load interrupted at any
    point is safe to retry.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the current aggregate, including the number of ``source_files`` contributing to each row."""
        return self._table("aggregate", AGGREGATE_SCHEMA).drop("month")

    def apply_load(self, lines: DataFrame, files: DataFrame | None = None) -> None:
        """Replace all previous contributions of the files in ``lines`` and reconcile the result.

        ``files`` may list additional ``source_file`` names in the load that no longer have any lines.
        """
        partition_key = source_partition_key("source_file")
        updates = materialize(
            consolidate(lines, keys=["source_file", *CODE_KEYS]).select(
                "*", _month_partition(), partition_key
            )
        )
        input_dfs = [updates] if files is None else [updates, files]
        loaded_files = materialize(
            union_sources(df.select("source_file") for df in input_dfs).distinct()
        )

        file_months = self._log_footprints(updates, loaded_files)
        affected_partitions = [
            f"month={month}"
            for month in collect_distinct(file_months, "month", POSSIBLE_MONTHS)
        ]
        rebalanced = updates.hint("rebalance", "month", "unit")
        replace_partitions(
            rebalanced,
            f"{self.folder}/contributions",
            file_months.select("month", partition_key),
            filled=updates,
        )
        contributions = self._table(
            "contributions", CONTRIBUTION_SCHEMA, affected_partitions
        )
        monthly_totals = _merge_files(contributions)
        replace_partitions(
            monthly_totals,
            f"{self.folder}/aggregate",
            file_months.select("month"),
            filled=contributions,
        )

        metric_columns = [*MEASURES, "detail_rows"]
        unchanged_contributions = join_lookup(
            contributions, loaded_files, ["source_file"], "left_anti"
        )
        expected = union_sources(
            df.select("period", *metric_columns)
            for df in (with_detail_row_count(lines), unchanged_contributions)
        )
        stored = self._table("aggregate", AGGREGATE_SCHEMA, affected_partitions)
        assert_checks_passed(
            reconcile_totals(expected, stored, metric_columns, ["period"]),
            "the load changed the wrong totals",
        )

    def _log_footprints(self, updates: DataFrame, loaded_files: DataFrame) -> DataFrame:
        """Log the load's months before modifying data, then return every month ever logged for its files."""
        path = f"{self.folder}/footprints"
        append_log(updates.select("source_file", "month").distinct(), path)
        return materialize(
            read_table(self.spark, path, schema=FOOTPRINT_SCHEMA)
            .join(loaded_files, "source_file")
            .distinct()
        )

    def _table(
        self, name: str, schema: str, months: list[str] | None = None
    ) -> DataFrame:
        return read_partitions(
            self.spark, f"{self.folder}/{name}", StructType.fromDDL(schema), months
        )
