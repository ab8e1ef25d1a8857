"""Resolve one canonical name per code and audit the reliability of the result.

Operators pre-aggregate to the distinct names in use, so validation runs per name rather than per row.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    when,
)

from tabaudit.functions.aggregates import (
    count_rows,
    latest,
    sum_count_columns,
    sum_counts,
    total,
    totals,
)
from tabaudit.functions.columns import first_match, alias_columns
from tabaudit.functions.labels import (
    NO_ORIGIN,
    latest_valid_name_aggs,
    is_junk,
    is_valid_name,
)
from tabaudit.functions.numbers import cents, or_zero
from tabaudit.operators.aggregation import cardinalities, pre_aggregate
from tabaudit.operators.joins import join_lookup
from tabaudit.operators.ranking import number_rows, concat_group_values, top_rows
from tabaudit.workspace import materialize


class NameColumns(NamedTuple):
    """Columns used in name resolution: the code, primary and fallback names, month and amount."""

    code: str
    primary: str
    fallback: str
    period: str
    amount: str

    @property
    def candidates(self) -> tuple[str, str]:
        """The name columns in order of preference."""
        return self.primary, self.fallback


def _aggregate_by_code(
    df: DataFrame, name_cols: NameColumns, *columns: str
) -> DataFrame:
    """Compute the row count and total amount, grouped by non-null code and ``columns``."""
    rows_with_code = df.where(isnotnull(name_cols.code))
    return rows_with_code.groupBy(name_cols.code, *columns).agg(
        count_rows().alias("row_count"), *totals([name_cols.amount])
    )


def _count_and_amount_aggs(name_cols: NameColumns) -> list[Column]:
    return [*sum_count_columns(["row_count"]), *totals([name_cols.amount])]


def _period_range_aggs(period: str) -> list[Column]:
    return alias_columns(
        first_period=F.min(period),
        last_period=F.max(period),
        months=count_distinct(period),
    )


def resolve_names(df: DataFrame, name_cols: NameColumns) -> DataFrame:
    """Return the latest valid name and its origin for each non-null code, preferring primary over fallback names."""
    observed_names = pre_aggregate(
        df.where(isnotnull(name_cols.code)),
        [name_cols.code, *name_cols.candidates, name_cols.period],
    )
    return observed_names.groupBy(name_cols.code).agg(
        *latest_valid_name_aggs(name_cols.candidates, name_cols.period)
    )


def apply_names(
    df: DataFrame, resolved: DataFrame, name_cols: NameColumns
) -> DataFrame:
    """Replace each row's primary name with the resolved name for its code. Rows with a null code get a null name."""
    return join_lookup(
        df.drop(name_cols.primary),
        resolved.select(name_cols.code, name_cols.primary),
        [name_cols.code],
    )


def name_review(
    df: DataFrame, name_cols: NameColumns, attributes: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return a per-code summary and a detail table of every distinct ``name`` by code and ``kind``.

    The summary has the resolved name, a ``status`` giving the reason for review, and the count and first few
    examples of each code's valid, invalid and fallback names.
    """
    code = name_cols.code
    primary = col(name_cols.primary)
    usage = materialize(
        _aggregate_by_code(
            df, name_cols, *name_cols.candidates, name_cols.period, *attributes
        )
    )
    code_stats = usage.groupBy(code).agg(
        *latest_valid_name_aggs(name_cols.candidates, name_cols.period),
        *_count_and_amount_aggs(name_cols),
        sum_counts("row_count", primary.isNull()).alias("blank_rows"),
        *_period_range_aggs(name_cols.period),
        *[F.min(attribute).alias(attribute) for attribute in attributes],
    )
    kinds = {
        "usable": when(is_valid_name(primary), primary),
        "junk": when(is_junk(primary), primary),
        "fallback": when(is_valid_name(name_cols.fallback), col(name_cols.fallback)),
    }
    classified_names = pre_aggregate(usage, [code, *name_cols.candidates]).select(
        code, *alias_columns(**kinds)
    )
    names = materialize(
        classified_names.unpivot(code, list(kinds), "kind", "name").dropna().distinct()
    )
    name_examples = concat_group_values(names, [code, "kind"], "name", "names")
    name_stats = (
        names.groupBy(code, "kind")
        .count()
        .join(name_examples, [code, "kind"])
        .groupBy(code)
        .pivot("kind", list(kinds))
        .agg(*alias_columns(count=F.max("count"), names=F.max("names")))
    )
    statuses = {
        "no_name": col("origin") == NO_ORIGIN,
        "fallback_used": col("origin") == name_cols.fallback,
        "several_names": col("usable_count") > 1,
        "has_junk": col("junk_count") > 0,
    }
    summary = (
        code_stats.join(name_stats, code, "left")
        .fillna(
            {f"{kind}_count": 0 for kind in kinds}
            | {f"{kind}_names": "" for kind in kinds}
        )
        .withColumnsRenamed({name_cols.primary: "final_name", "name_origin": "origin"})
        .withColumn("status", first_match(statuses, "normal"))
    )
    return summary, names


def name_coverage(df: DataFrame, name_cols: NameColumns) -> DataFrame:
    """Return a single-row summary of each name column's code coverage and variant counts."""
    usage = _aggregate_by_code(df, name_cols, *name_cols.candidates)
    per_code = usage.groupBy(name_cols.code).agg(
        *alias_columns(
            names=count_distinct(name_cols.primary),
            fallbacks=count_distinct(name_cols.fallback),
            usable=bool_or(is_valid_name(name_cols.primary)),
            amount=total(name_cols.amount),
        )
    )
    name_count = col("names")
    fallback_count = col("fallbacks")
    amount = col("amount")
    has_only_fallback = (name_count == 0) & (fallback_count > 0)
    has_neither = (name_count == 0) & (fallback_count == 0)
    return per_code.agg(
        *alias_columns(
            codes=count_rows(),
            with_name=count_if(name_count > 0),
            with_fallback=count_if(fallback_count > 0),
            only_fallback=count_if(has_only_fallback),
            neither=count_if(has_neither),
            only_fallback_amount=total(when(has_only_fallback, amount)),
            neither_amount=total(when(has_neither, amount)),
            unusable_with_fallback=count_if(~col("usable") & (fallback_count > 0)),
            multi_name=count_if(name_count > 1),
            multi_fallback=count_if(fallback_count > 1),
            max_names=or_zero(F.max(name_count)),
            max_fallbacks=or_zero(F.max(fallback_count)),
        )
    )


def column_agreement(df: DataFrame, name_cols: NameColumns) -> DataFrame:
    """Return a single-row summary counting rows where the two names match, differ, or one or both are null."""
    name = col(name_cols.primary)
    fallback = col(name_cols.fallback)
    return df.agg(
        *alias_columns(
            rows_equal=count_if(name == fallback),
            rows_differ=count_if(name != fallback),
            rows_only_name=count_if(name.isNotNull() & fallback.isNull()),
            rows_only_fallback=count_if(name.isNull() & fallback.isNotNull()),
            rows_neither=count_if(name.isNull() & fallback.isNull()),
        )
    )


def name_rescue(df: DataFrame, name_cols: NameColumns, master: DataFrame) -> DataFrame:
    """Report whether codes without a valid primary name can be resolved from the fallback or ``master_name``."""
    unnamed_codes = (
        _aggregate_by_code(df, name_cols, *name_cols.candidates)
        .groupBy(name_cols.code)
        .agg(
            *[
                bool_or(is_valid_name(column)).alias(column)
                for column in name_cols.candidates
            ],
            *_count_and_amount_aggs(name_cols),
        )
        .where(~col(name_cols.primary))
    )
    has_fallback = col(name_cols.fallback)
    outcomes = {name_cols.fallback: has_fallback, "master": isnotnull("master_name")}
    return unnamed_codes.join(
        master.select(name_cols.code, "master_name"), name_cols.code, "left"
    ).select(
        name_cols.code,
        *alias_columns(
            outcome=first_match(outcomes, "lost"),
            master_name=when(~has_fallback, col("master_name")),
        ),
        "row_count",
        name_cols.amount,
    )


def top_invalid_names(df: DataFrame, name_cols: NameColumns, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent invalid names with their ``junk_rank``, row count, code count and amount."""
    per_name = (
        df.groupBy(name_cols.primary, name_cols.code)
        .agg(count_rows().alias("row_count"), *totals([name_cols.amount]))
        .groupBy(name_cols.primary)
        .agg(
            *_count_and_amount_aggs(name_cols),
            *alias_columns(
                codes=count(name_cols.code), is_junk=bool_or(is_junk(name_cols.primary))
            ),
        )
    )
    top_names = top_rows(
        per_name.where("is_junk"),
        [desc("row_count"), name_cols.primary],
        k,
        rank="junk_rank",
    )
    return top_names.select(
        name_cols.primary, "junk_rank", "row_count", "codes", name_cols.amount
    )


def find_invalid_latest_names(df: DataFrame, name_cols: NameColumns) -> DataFrame:
    """Return the codes whose latest name is invalid, along with their latest valid name, if any."""
    observed_names = pre_aggregate(
        df, [name_cols.code, name_cols.primary, name_cols.period]
    ).dropna()
    latest_entry = latest(name_cols.primary, name_cols.period)
    latest_valid_entry = latest(
        name_cols.primary, name_cols.period, is_valid_name(name_cols.primary)
    )
    name_aggs = alias_columns(
        latest_name=latest_entry["value"],
        latest_period=latest_entry["order"],
        better_name=latest_valid_entry["value"],
    )
    return (
        observed_names.groupBy(name_cols.code)
        .agg(*name_aggs)
        .where(is_junk("latest_name"))
    )


def top_codes_by_name_variants(
    df: DataFrame,
    name_cols: NameColumns,
    threshold: int = 4,
    k: int = 30,
    max_examples: int = 5,
) -> DataFrame:
    """Return the ``k`` codes with the most distinct names in either column, with their most frequent fallback names."""
    code = name_cols.code
    fallback = name_cols.fallback
    usage = materialize(_aggregate_by_code(df, name_cols, *name_cols.candidates))
    variant_counts = cardinalities(
        usage,
        {"name_variants": name_cols.primary, "fallback_variants": fallback},
        [code],
    )
    max_variants = greatest("name_variants", "fallback_variants")
    top_codes = top_rows(
        variant_counts.where(max_variants > threshold),
        [max_variants.desc(), code],
        k,
        rank="variant_rank",
    )
    fallback_usage = (
        usage.join(broadcast(top_codes), code)
        .groupBy(*top_codes.columns, fallback)
        .agg(*_count_and_amount_aggs(name_cols))
    )
    top_names = concat_group_values(
        fallback_usage.dropna(subset=fallback),
        [code],
        fallback,
        "top_names",
        [desc("row_count"), fallback],
        max_examples,
    )
    return (
        fallback_usage.groupBy(*top_codes.columns)
        .agg(*_count_and_amount_aggs(name_cols))
        .join(top_names, code, "left")
        .fillna("", "top_names")
    )


def find_catch_all_codes(
    df: DataFrame, name_cols: NameColumns, threshold: int = 5, max_examples: int = 3
) -> DataFrame:
    """For each name column, rank all codes with more than ``threshold`` names and list their most frequent names."""
    group_keys = ["name_column", name_cols.code]
    amount_column = f"code_{name_cols.amount}"
    usage = _aggregate_by_code(df, name_cols, *name_cols.candidates)
    unpivoted = usage.unpivot(
        [name_cols.code, "row_count", name_cols.amount],
        list(name_cols.candidates),
        "name_column",
        "name",
    )
    name_stats = materialize(
        unpivoted.where("name IS NOT NULL")
        .groupBy(*group_keys, "name")
        .agg(*_count_and_amount_aggs(name_cols))
    )
    code_stats = name_stats.groupBy(*group_keys).agg(
        *alias_columns(variants=count_rows(), code_rows=sum_counts("row_count")),
        cents(total(name_cols.amount)).alias(amount_column),
    )
    catch_all_codes = code_stats.where(col("variants") > threshold)
    ranked = number_rows(
        catch_all_codes,
        [desc("variants"), name_cols.code],
        ["name_column"],
        "code_rank",
    )
    top_names = top_rows(
        name_stats, [desc("row_count"), "name"], max_examples, group_keys, "name_rank"
    )
    return top_names.join(ranked, group_keys).select(
        *group_keys,
        "name_rank",
        "name",
        col("row_count").alias("name_rows"),
        "code_rank",
        "variants",
        "code_rows",
        amount_column,
    )


def name_history(
    df: DataFrame, name_cols: NameColumns, codes: Sequence[str] = ()
) -> DataFrame:
    """Return each code's (primary, fallback) name pairs with period ranges and totals, limited to ``codes`` if given."""
    filtered = df.where(col(name_cols.code).isin(*codes)) if codes else df
    pairs = (
        _aggregate_by_code(filtered, name_cols, *name_cols.candidates, name_cols.period)
        .groupBy(name_cols.code, *name_cols.candidates)
        .agg(*_period_range_aggs(name_cols.period), *_count_and_amount_aggs(name_cols))
        .withColumn(name_cols.amount, cents(name_cols.amount))
    )
    ranked = number_rows(
        pairs,
        [desc(name_cols.amount), *name_cols.candidates],
        [name_cols.code],
        "pair_rank",
    )
    return ranked.withColumn("pair_rank", col("pair_rank").cast("int"))
