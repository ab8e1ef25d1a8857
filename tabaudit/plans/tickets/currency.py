"""Infer missing collection currencies using a model trained on rows with a known currency.

The model is naive Bayes with two features. The ratio of collected to declared tax is an exchange rate, whose
logarithm is modelled per currency with a heavy-tailed Student's t-distribution, so that a doubled or mistyped amount
is not misclassified as a rare currency. The selling office distinguishes currencies with similar rates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count_if,
    greatest,
    isnotnull,
    lit,
    ln,
    map_from_entries,
    percentile,
    rint,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from tabaudit.errors import LayoutError
from tabaudit.functions.aggregates import count_rows
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.numbers import or_zero
from tabaudit.functions.text import text_or_empty
from tabaudit.operators.aggregation import with_share
from tabaudit.operators.joins import join_lookup
from tabaudit.plans.catalog import query
from tabaudit.plans.tickets.model import FILE_KEYS, TicketData, with_amounts
from tabaudit.sources.sinks import write_json_reports, write_table
from tabaudit.workspace import materialize, materialize_with_metric, new_run_folder

# Hold out one in every N labelled rows from training to evaluate accuracy.
HOLDOUT_MODULUS = 5

# Upper bound on distinct three-letter codes. Higher cardinality means the column does not hold currency codes.
POSSIBLE_CURRENCIES = 26**3

DEGREES_OF_FREEDOM = 4
# Lower bound on the scale of the log rate, for currencies that are pegged or have only one observation.
MIN_SPREAD = 0.015
# Pseudo-count used to smooth each office's currency distribution towards the global prior.
OFFICE_PRIOR_ROWS = 10


def _fit_rate_distributions(training: DataFrame) -> DataFrame:
    """Estimate each currency's ``prior`` and the quartile-based ``centre`` and ``spread`` of its log ratio."""
    # Rounding the log ratio to three decimals keeps cardinality low, so exact quartiles need little memory.
    quartiles = percentile(rint(col("log_ratio") * 1000) / 1000, [0.25, 0.5, 0.75])
    spread = greatest((quartiles[2] - quartiles[0]) / 1.5, lit(MIN_SPREAD))
    rates = training.groupBy("currency").agg(
        *alias_columns(rows=count_rows(), centre=quartiles[1], spread=spread)
    )
    rates, currency_count = materialize_with_metric(rates, count_rows())
    if currency_count > POSSIBLE_CURRENCIES:
        raise LayoutError(f"the currency column has {currency_count} distinct values")
    return with_share(rates, "rows", "prior")


def _fit_office_priors(training: DataFrame) -> DataFrame:
    counts = training.groupBy("office", "currency").count()
    return counts.groupBy("office").agg(
        map_from_entries(collect_list(struct("currency", "count"))).alias("mix")
    )


def _posterior_score(rate: Column) -> Column:
    """Compute the unnormalised posterior of one currency for the current row."""
    residual = (col("log_ratio") - rate["centre"]) / rate["spread"]
    density = (
        F.pow(
            1 + residual * residual / DEGREES_OF_FREEDOM, -(DEGREES_OF_FREEDOM + 1) / 2
        )
        / rate["spread"]
    )
    office_prior = (
        or_zero(try_element_at("mix", rate["currency"]))
        + OFFICE_PRIOR_ROWS * rate["prior"]
    )
    return struct(
        *alias_columns(weight=density * office_prior, currency=rate["currency"])
    )


def predict_currencies(records: DataFrame) -> DataFrame:
    """Return ``predicted_ccy`` and ``confidence`` for each unlabelled or held-out row with positive amounts."""
    features = materialize(
        with_amounts(records).select(
            *FILE_KEYS,
            "row_no",
            "currency",
            *alias_columns(
                office=text_or_empty("office_id"),
                log_ratio=ln("collected") - ln("declared"),
            ),
        )
    ).where("log_ratio IS NOT NULL")
    is_training = isnotnull("currency") & (col("row_no") % HOLDOUT_MODULUS != 0)
    training = features.where(is_training)
    rates = (
        _fit_rate_distributions(training)
        .agg(sort_array(collect_list(struct("*"))))
        .scalar()
    )
    best_score = array_max("scores")
    total_weight = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + score["weight"]
    )
    return (
        join_lookup(
            features.where(~is_training), _fit_office_priors(training), ["office"]
        )
        .withColumn("rates", rates)
        .withColumn("scores", transform("rates", _posterior_score))
        .select(
            *FILE_KEYS,
            "row_no",
            *alias_columns(
                stated_ccy=col("currency"),
                predicted_ccy=best_score["currency"],
                confidence=try_divide(best_score["weight"], total_weight),
            ),
        )
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy on the held-out rows for each stated currency."""
    correct = count_if(col("predicted_ccy") == col("stated_ccy"))
    held_out = predictions.where("stated_ccy IS NOT NULL").groupBy("stated_ccy")
    return held_out.agg(
        *alias_columns(
            held_out=count_rows(), correct=correct, accuracy=correct / count_rows()
        )
    )


def infer_currencies(records: DataFrame, out_dir: str) -> DataFrame:
    """Write the predictions and a report of their accuracy on the held-out rows."""
    predictions = write_table(
        predict_currencies(records), f"{out_dir}/predictions.parquet"
    )
    write_json_reports(
        {"held_out_accuracy": held_out_accuracy(predictions)}, f"{out_dir}/reports"
    )
    return predictions


@query
def tax_currency_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the collection currency where it is missing from an export.

    One prediction per unlabelled or held-out row with positive amounts. Also writes an accuracy report for the
    held-out rows.
    """
    return infer_currencies(
        TicketData.load(spark, data_dir).records(),
        new_run_folder(spark, "currency_inference"),
    )
