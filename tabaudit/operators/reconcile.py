"""Reconciliation of output totals and row counts against the source, to detect data loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tabaudit.errors import CheckFailed
from tabaudit.functions.aggregates import count_rows, total, totals
from tabaudit.functions.columns import first_match, alias_columns, quoted
from tabaudit.functions.dates import is_period
from tabaudit.functions.numbers import TOLERANCE, differs, or_zero
from tabaudit.operators.joins import merge_aggregates

MAX_EXAMPLES = 5


def assert_checks_passed(results: DataFrame, message: str) -> None:
    """Raise :class:`CheckFailed` with sample failures if ``passed`` is false for any row."""
    if failures := results.where("NOT passed").drop("passed").take(MAX_EXAMPLES):
        raise CheckFailed(
            f"{message}: " + "; ".join(str(row.asDict()) for row in failures)
        )


def _sum_measures(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], name: str
) -> DataFrame:
    return (
        df.groupBy(*by)
        .agg(*totals(measures))
        .unpivot(list(by), list(measures), "measure", name)
    )


def _compare_totals(
    df: DataFrame, source_col: str, output_col: str, tolerance: float
) -> DataFrame:
    return df.fillna(0, [source_col, output_col]).withColumn(
        "passed", ~differs(source_col, output_col, tolerance)
    )


def reconcile_totals(
    source: DataFrame,
    output: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare each measure's source and output totals, overall or per group, and add a ``passed`` flag.

    A group missing from the output has an output total of 0. A group missing from the source always fails.
    """
    source_sums = _sum_measures(source, by, measures, "source_total").withColumn(
        "in_source", lit(True)
    )
    merged = merge_aggregates(
        [source_sums, _sum_measures(output, by, measures, "output_total")],
        [*by, "measure"],
    )
    compared = _compare_totals(merged, "source_total", "output_total", tolerance)
    return compared.withColumn("passed", col("passed") & isnotnull("in_source")).drop(
        "in_source"
    )


def reconcile_wide_long(
    wide: DataFrame,
    long: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare the totals of a wide table with those of a long table, by ``period`` or by key columns.

    Each wide column is summed before its name is parsed into a measure and period. This shares no code with
    the reshaping operators, so it catches values that they assign to the wrong month.
    """
    keys = [column for column in by if column != "period"]
    measure_cols = [name for name in wide.columns if name.rsplit("_", 2)[0] in measures]
    columns_sql = ", ".join(map(quoted, measure_cols))
    column_names = split(lit(",".join(measure_cols)), ",")
    wide_sums = (
        wide.selectExpr(
            *map(quoted, keys), f"posexplode(array({columns_sql})) AS (index, cell)"
        )
        .where("cell IS NOT NULL")
        .groupBy(*keys, "index")
        .agg(total("cell").alias("column_total"))
        .withColumn("column_name", get(column_names, "index"))
        .withColumn("measure", regexp_replace("column_name", r"_[^_]*_[^_]*\z", ""))
        .withColumn(
            "period", translate(substring_index("column_name", "_", -2), "_", "-")
        )
        .groupBy(*by, "measure")
        .agg(total("column_total").alias("wide_total"))
    )
    merged = merge_aggregates(
        [wide_sums, _sum_measures(long, by, measures, "long_total")], [*by, "measure"]
    )
    return _compare_totals(merged, "wide_total", "long_total", tolerance)


def has_sum_mismatch(
    total_col: str, component_cols: Sequence[str], tolerance: float = TOLERANCE
) -> Column:
    """Return true for rows whose components do not sum to the total, treating nulls as 0."""
    return differs(or_zero(total_col), sum(map(or_zero, component_cols)), tolerance)


def amount_discrepancy(
    actual: str, declared: str, tolerance: float = TOLERANCE
) -> list[Column]:
    """Return ``differing_rows`` and signed ``discrepancy`` aggregates over the rows that have both amounts."""
    is_mismatch = differs(actual, declared, tolerance)
    return alias_columns(
        differing_rows=count_if(is_mismatch),
        discrepancy=total(when(is_mismatch, col(actual) - col(declared))),
    )


def reconcile_row_counts(
    actual: DataFrame, reported: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Compare ``actual_rows`` with ``reported_rows`` per file.

    A reported file that does not exist fails, since it indicates an output re-ingested as input. An
    unreported file has simply not been read, and does not fail.
    """
    difference = col("reported_rows") - col("actual_rows")
    statuses = {
        "reported_only": isnull("actual_rows"),
        "source_only": isnull("reported_rows"),
        "match": difference == 0,
    }
    return (
        actual.join(reported, list(file_keys), "full")
        .withColumns(
            {"difference": difference, "status": first_match(statuses, "mismatch")}
        )
        .withColumn("failed", col("status").isin("mismatch", "reported_only"))
    )


def flag_coverage(
    source: DataFrame, flagged: DataFrame, dataset: str, run: str, period: str
) -> DataFrame:
    """Compare monthly source and flagged row counts for each detector ``run`` on a ``dataset``."""
    flagged_counts = flagged.groupBy(dataset, run, period).agg(
        count_rows().alias("flagged_count")
    )
    source_counts = (
        source.groupBy(dataset, period)
        .agg(count_rows().alias("source_count"))
        .where(is_period(period))
    )
    calendars = source_counts.groupBy(dataset).agg(
        collect_list(struct(period, "source_count")).alias("months")
    )
    expected = (
        flagged_counts.select(dataset, run)
        .distinct()
        .join(calendars, dataset)
        .select(dataset, run, inline("months"))
    )
    is_valid = is_period(period)
    statuses = {
        "malformed": ~is_valid,
        "no_flags": isnull("flagged_count"),
        "no_data": isnull("source_count"),
    }
    return merge_aggregates(
        [expected, flagged_counts], [dataset, run, period]
    ).withColumns(
        {
            "source_count": when(is_valid, or_zero("source_count")),
            "flagged_count": or_zero("flagged_count"),
            "status": first_match(statuses, "both"),
        }
    )
