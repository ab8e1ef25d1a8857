"""Row-level data quality rules and functional dependency checks, with the amounts affected by violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from tabaudit.functions.aggregates import (
    count_rows,
    count_source_rows,
    sum_counts,
    total,
    totals,
)
from tabaudit.functions.columns import any_of, first_match, alias_columns
from tabaudit.functions.text import is_blank, or_empty
from tabaudit.operators.joins import join_on, union_sources
from tabaudit.operators.ranking import concat_group_values
from tabaudit.workspace import materialize


def check_rules(
    df: DataFrame,
    rules: Mapping[str, Column],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``violations``, ``row_share`` and each measure's affected sum and share, per group and rule.

    Rows are pre-aggregated by the combination of rules they violate, so the table is scanned only once.
    """
    violation_patterns = df.groupBy(*by, array(*rules.values()).alias("_broken")).agg(
        count_source_rows(df, "row_count").alias("_rows"), *totals(measures)
    )
    if not by:
        # Add a placeholder row so that an empty table still reports every rule.
        violation_patterns = union_sources(
            [violation_patterns, df.sparkSession.range(1, numPartitions=1).select()]
        )
    is_violation = get("_broken", "_rule")
    violation_sums = {
        measure: total(when(is_violation, col(measure))) for measure in measures
    }
    return (
        violation_patterns.select(
            "*", posexplode(lit(list(rules))).alias("_rule", "rule_name")
        )
        .groupBy(*by, "rule_name")
        .agg(
            sum_counts("_rows", is_violation).alias("violations"),
            try_divide(sum_counts("_rows", is_violation), sum_counts("_rows")).alias(
                "row_share"
            ),
            *alias_columns(**violation_sums),
            *[
                try_divide(subtotal, total(measure)).alias(f"{measure}_share")
                for measure, subtotal in violation_sums.items()
            ],
        )
    )


def blank_key_impact(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run :func:`check_rules` for blank values in each key column, and in ``any`` of them."""
    blank_rules = {key: is_blank(key) for key in keys}
    results = check_rules(
        df, {**blank_rules, "any": any_of(blank_rules.values())}, measures
    )
    return results.withColumnsRenamed(
        {"rule_name": "key_column", "violations": "blank_rows"}
    )


def _attribute_values(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    combinations = df.select(*keys, *attributes).distinct()
    values = combinations.unpivot(list(keys), list(attributes), "attribute", "value")
    return values.withColumn("value", or_empty("value")).distinct()


def check_functional_dependency(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Summarize violations of each attribute's functional dependency on ``key``. Blanks do not count as variants."""
    variant_counts = (
        _attribute_values(df.where(col(key).isNotNull()), [key], attributes)
        .groupBy(key, "attribute")
        .agg(count_if(col("value") != "").alias("variants"))
    )
    return variant_counts.groupBy("attribute").agg(
        *alias_columns(
            key_count=count_rows(),
            ambiguous_keys=count_if(col("variants") > 1),
            max_variants=F.max("variants"),
            mean_variants=avg("variants"),
        )
    )


def attribute_drift(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Find keys with multiple values for an attribute, and classify the drift as ``blank_only`` or ``real_change``."""
    group_cols = [*keys, "attribute"]
    values = materialize(_attribute_values(df, keys, attributes))
    has_value = col("value") != ""
    drifted_keys = (
        values.groupBy(*group_cols)
        .agg(
            *alias_columns(variants=count_if(has_value), has_blank=bool_or(~has_value))
        )
        .where("variants + int(has_blank) > 1")
        .withColumn(
            "drift", first_match({"blank_only": col("variants") == 1}, "real_change")
        )
    )
    return join_on(
        drifted_keys,
        concat_group_values(values.where(has_value), group_cols, "value", "examples"),
        group_cols,
    )


def find_backfill_candidates(
    df: DataFrame, key: str, attribute: str, amount: str
) -> DataFrame:
    """Find keys with a null attribute: ``fillable`` if another row for the key has a value, otherwise ``orphan``."""
    is_missing = col(attribute).isNull()
    return (
        df.groupBy(key)
        .agg(
            *alias_columns(
                status=first_match({"fillable": count(attribute) > 0}, "orphan"),
                blank_rows=count_if(is_missing),
                named_rows=count(attribute),
            ),
            total(when(is_missing, col(amount))).alias(f"blank_{amount}"),
        )
        .where("blank_rows > 0")
    )
