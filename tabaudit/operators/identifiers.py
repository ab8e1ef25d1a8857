"""Identifier format audits. Results contain only counts and never expose identifier values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, expr, posexplode, when

from tabaudit.functions.aggregates import count_rows, count_source_rows, sum_counts
from tabaudit.functions.columns import first_match, alias_columns
from tabaudit.functions.identifiers import (
    CheckDigitRule,
    is_digits,
    normalize_id,
    restore_zeros,
)
from tabaudit.functions.text import trimmed
from tabaudit.operators.overlap import pair_columns, pairwise_overlap

# A check digit is considered present if the best pass rate is above the pass threshold,
# and absent if it is below the fail threshold.
RULE_PASS_THRESHOLD = 0.95
RULE_FAIL_THRESHOLD = 0.5


def filter_numeric_ids(df: DataFrame, column: str) -> DataFrame:
    """Trim the ID column and keep rows whose ID contains only digits."""
    return df.withColumn(column, trimmed(column)).where(is_digits(column))


def profile_id_formats(
    df: DataFrame, column: str, by: Sequence[str], width: int
) -> DataFrame:
    """Count rows and distinct IDs by length and format (``digits``, ``decimal_point`` or ``other``).

    Each group has only a few such combinations, so the window partitions stay small.
    """
    id_text = col("_id")
    id_format = first_match(
        {"digits": is_digits(id_text), "decimal_point": id_text.contains(".")}, "other"
    )
    id_counts = df.groupBy(trimmed(column).alias("_id"), *by).agg(
        count_source_rows(df, "row_count").alias("count")
    )
    non_blank_ids = id_counts.where(id_text != "")
    return (
        non_blank_ids.groupBy(
            *by, *alias_columns(id_length=F.length(id_text), id_form=id_format)
        )
        .agg(*alias_columns(row_count=sum_counts("count"), distinct_ids=count_rows()))
        .withColumn(
            "row_share",
            col("row_count") / F.sum("row_count").over(Window.partitionBy(*by)),
        )
        .withColumn("off_width", col("id_length") != width)
    )


def check_digit_rates(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    width: int,
    rules: Sequence[CheckDigitRule],
) -> DataFrame:
    """Compute each rule's pass rate for full-width (``native``) and ``padded`` IDs, with a verdict per group.

    Native IDs are the baseline: a rule can only validate zero-padding if it holds for them.
    """
    ids = filter_numeric_ids(df, column).where(F.length(column) <= width)
    population = first_match({"native": F.length(column) == width}, "padded")
    pass_counts = array(*[count_if(rule.holds("_digits")) for rule in rules])
    best_rate = F.max(when(col("population") == "native", col("pass_rate"))).over(
        Window.partitionBy(*by)
    )
    verdicts = {
        "no_baseline": best_rate.isNull(),
        "holds": best_rate > RULE_PASS_THRESHOLD,
        "fails": best_rate < RULE_FAIL_THRESHOLD,
    }
    return (
        ids.select(
            *by,
            *alias_columns(population=population, _digits=restore_zeros(column, width))
        )
        .groupBy(*by, "population")
        .agg(*alias_columns(tested=count_rows(), passes=pass_counts))
        .select("*", posexplode("passes").alias("index", "passed"))
        .selectExpr(
            *by,
            "population",
            "index + 1 AS rule_no",
            "tested",
            "passed",
            "passed / tested AS pass_rate"
        )
        .withColumn("verdict", first_match(verdicts, "unclear"))
    )


def _extract_id_formats(df: DataFrame, column: str, source: str) -> DataFrame:
    """Return each numeric ID's normalized value and length per source. Together they determine its original text."""
    return (
        filter_numeric_ids(df, column)
        .select(
            source, *alias_columns(id=normalize_id(column), length=F.length(column))
        )
        .distinct()
    )


def count_mixed_width_ids(
    df: DataFrame, column: str, source: str, width: int
) -> DataFrame:
    """Count the IDs in each source that appear at both standard and non-standard widths, as ``mixed``."""
    is_standard_width = col("length") == width
    return (
        _extract_id_formats(df, column, source)
        .groupBy("id", source)
        .agg(
            (bool_or(is_standard_width) & bool_or(~is_standard_width)).alias("is_mixed")
        )
        .groupBy(source)
        .agg(count_if("is_mixed").alias("mixed"))
    )


def normalization_gain(
    df: DataFrame, column: str, source: str, width: int
) -> DataFrame:
    """Count the shared IDs per source pair that would still match if compared by text or by width class."""
    length = col("length")
    match_keys = {
        "same_width": array((length == width).cast("string")),
        "same_text": array(length.cast("string")),
    }
    return (
        pairwise_overlap(
            _extract_id_formats(df, column, source), source, "id", match_keys
        )
        .groupBy(*pair_columns(source))
        .agg(
            sum_counts("ids").alias("shared"),
            *[sum_counts("ids", col(name)).alias(name) for name in match_keys]
        )
        .withColumn("lost", expr("shared - same_width"))
        .withColumn("lost_share", expr("lost / shared"))
    )
