"""Load and apply manually maintained mapping tables, and match requested labels to those in the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from tabaudit.functions.aggregates import (
    count_rows,
    count_source_rows,
    sum_counts,
    total,
)
from tabaudit.functions.columns import any_of, first_match, alias_columns
from tabaudit.functions.labels import leading_code, normalize_label
from tabaudit.functions.numbers import or_zero
from tabaudit.functions.text import clean_text
from tabaudit.operators.joins import join_lookup, union_sources

# Placeholders that represent a blank value in a mapping table.
BLANK_TOKENS = ("(空白)", "（空白）", "<空白>", "空白")


def load_mapping(
    pairs: DataFrame, by: Sequence[str] = (), blank_tokens: Sequence[str] = BLANK_TOKENS
) -> DataFrame:
    """Deduplicate ``(orig, mapped)`` pairs to one row per ``orig`` to prevent join fan-out.

    Pairs without a target are dropped. An ``orig`` with several targets is a conflict and maps to null.
    """
    orig = clean_text("orig")
    target_count = count_distinct("mapped")
    return (
        pairs.select(
            *by,
            *alias_columns(
                orig=when(~orig.isin(*blank_tokens), orig), mapped=clean_text("mapped")
            )
        )
        .where("mapped IS NOT NULL")
        .groupBy(*by, "orig")
        .agg(
            *alias_columns(
                mapped=when(target_count == 1, F.min("mapped")),
                entries=count_rows(),
                targets=target_count,
                is_conflict=target_count > 1,
            )
        )
    )


def _join_mapping(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.where("NOT is_conflict").selectExpr(
        "orig AS _orig", "mapped AS _target"
    )
    return join_lookup(df.withColumn("_orig", clean_text(column)), lookup, ["_orig"])


def remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values using a mapping from :func:`load_mapping`, leaving unmapped values unchanged."""
    return (
        _join_mapping(df, column, mapping)
        .withColumn(column, coalesce("_target", column))
        .select(*df.columns)
    )


def mapping_coverage(
    df: DataFrame, column: str, mapping: DataFrame, amount: str
) -> DataFrame:
    """Return the row count and total amount for each matched target and each unmapped value."""
    value_totals = df.groupBy(column).agg(
        count_source_rows(df, "row_count").alias("row_count"),
        total(amount).alias(amount),
    )
    distinct_originals = count_distinct(struct("_orig"))
    return (
        _join_mapping(value_totals, column, mapping)
        .groupBy(
            col("_target").isNotNull().alias("is_mapped"),
            coalesce("_target", "_orig").alias(column),
        )
        .agg(
            *alias_columns(
                originals=distinct_originals, row_count=sum_counts("row_count")
            ),
            total(amount).alias(amount)
        )
    )


def find_unmapped_values(
    df: DataFrame, column: str, mapping: DataFrame, amount: str
) -> DataFrame:
    """Return each unmapped value with its row count and total amount."""
    return (
        mapping_coverage(df, column, mapping, amount)
        .where("NOT is_mapped")
        .select(column, "row_count", amount)
    )


def match_requested_labels(
    labels: DataFrame,
    column: str,
    count_column: str,
    requested: DataFrame,
    completed: DataFrame,
    keywords: Sequence[str],
) -> DataFrame:
    """Match each requested label against the counted ``labels``, with status ``exact``, ``near`` or ``missing``.

    Unmatched labels that contain a keyword and are not in ``completed`` are added with status ``candidate``.
    """
    label = col(column)
    labels = labels.where(label.isNotNull())
    requested_keys = requested.select(
        label.alias("wanted"), normalize_label(column).alias("_key")
    )
    best_match = F.min(
        struct((label != col("wanted")).alias("is_near"), column, count_column)
    )
    statuses = {"missing": label.isNull(), "near": col("is_near")}
    matches = (
        requested_keys.join(
            labels.withColumn("_key", normalize_label(column)), "_key", "left"
        )
        .groupBy("wanted")
        .agg(best_match.alias("closest"))
        .select("wanted", "closest.*")
        .select(
            "wanted",
            column,
            first_match(statuses, "exact").alias("status"),
            or_zero(count_column).alias(count_column),
        )
    )
    candidates = (
        labels.where(
            any_of([lit(False), *(label.contains(keyword) for keyword in keywords)])
        )
        .join(
            matches.select(column).union(completed.select(column)), column, "left_anti"
        )
        .select(column, count_column, lit("candidate").alias("status"))
    )
    return union_sources([matches, candidates])


def find_code_range_gaps(
    labels: DataFrame, column: str, requested: DataFrame, completed: DataFrame
) -> DataFrame:
    """Add each label's leading ``code`` and a ``code_status``: ``wanted``, ``done``, ``gap`` or ``outside``.

    A gap is a code within the requested range that is neither requested nor completed. Codes compare as strings.
    """
    code = col("code")

    def extract_codes(df: DataFrame, flag_column: str) -> DataFrame:
        return df.select(
            leading_code(column).alias("code"), lit(True).alias(flag_column)
        ).distinct()

    requested_codes = extract_codes(requested, "_wanted")
    min_code, max_code = (
        requested_codes.agg(agg_func("code")).scalar() for agg_func in (F.min, F.max)
    )
    statuses = {
        "wanted": col("_wanted"),
        "done": col("_done"),
        "gap": code.between(min_code, max_code),
    }
    return (
        labels.withColumn("code", leading_code(column))
        .where(code.isNotNull())
        .join(requested_codes, "code", "left")
        .join(extract_codes(completed, "_done"), "code", "left")
        .select(
            *labels.columns,
            "code",
            first_match(statuses, "outside").alias("code_status")
        )
    )
