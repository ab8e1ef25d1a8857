"""Audits of the two product name columns: the staff-entered item name and the back-office system name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tabaudit.functions.aggregates import count_rows, totals
from tabaudit.operators import names, quality
from tabaudit.operators.cleaning import round_amounts
from tabaudit.operators.joins import salted_join, merge_aggregates
from tabaudit.plans.catalog import publish, query
from tabaudit.plans.retail.detail_sheets import extract_master
from tabaudit.plans.retail.model import PRODUCT_NAME_COLUMNS
from tabaudit.sources.tables import Tables, load
from tabaudit.workspace import materialize

PRODUCT_ATTRIBUTES = ("item_name", "system_name", "category")

REVIEW_COLUMNS = (
    "item_code",
    "status",
    "final_name",
    "origin",
    "usable_count",
    "junk_count",
    "usable_names",
    "row_count",
    "blank_rows",
    "months",
    "first_period",
    "last_period",
    "category",
    "net",
)


def _rename_to_retail_columns(df: DataFrame) -> DataFrame:
    """Map generic operator column names to retail ones: ``fallback`` to ``system`` and ``amount`` to ``net``."""
    return df.toDF(
        *[
            name.replace("fallback", "system").replace("amount", "net")
            for name in df.columns
        ]
    )


def review_names(detail: DataFrame) -> dict[str, DataFrame]:
    """Build the name review reports: flagged codes by descending net, all their names, and totals per status.

    ``review_list`` counts each kind of name and shows only the first six. ``all_names`` has the full set.
    """
    codes, all_names = names.name_review(detail, PRODUCT_NAME_COLUMNS, ["category"])
    codes = materialize(_rename_to_retail_columns(codes))
    flagged = codes.where("status != 'normal'").select(
        *REVIEW_COLUMNS, "junk_names", "system_count", "system_names"
    )
    status_totals = codes.groupBy("status").agg(
        count_rows().alias("codes"), *totals(["net"])
    )
    return {
        "review_list": round_amounts(flagged, ["net"]).orderBy(
            desc("net"), "item_code"
        ),
        "all_names": salted_join(
            all_names, flagged, ["item_code"], "left_semi"
        ).replace("fallback", "system", "kind"),
        "statuses": round_amounts(status_totals, ["net"]),
    }


@query
def name_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item codes whose names need manual review.

    One row per code that has no name, falls back to the system name, has multiple usable names or has invalid
    names. The stored list is sorted by descending net, and a separate report lists all names for these codes.
    """
    return publish(
        "name_review", review_names(load(spark, data_dir, "pos_detail"))
    ).select(*REVIEW_COLUMNS)


@query
def name_column_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the item name and system name columns to help decide which to prefer.

    Returns a single row with each column's code coverage and variant counts, and the row-level agreement
    between the two.
    """
    detail = load(spark, data_dir, "pos_detail")
    metrics = merge_aggregates(
        [
            names.name_coverage(detail, PRODUCT_NAME_COLUMNS),
            names.column_agreement(detail, PRODUCT_NAME_COLUMNS),
        ]
    )
    comparison = round_amounts(
        _rename_to_retail_columns(metrics), ["only_system_net", "neither_net"]
    )
    return publish("name_comparison", {"name_comparison": comparison})


@query
def name_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue still has no product name after all fallbacks are applied.

    One row per code without a usable item name. ``outcome`` is ``system_name``, ``master`` or ``lost``.
    """
    tables = Tables(spark, data_dir)
    master = extract_master(tables.sheets("detail"))
    return round_amounts(
        names.name_rescue(tables.read("pos_detail"), PRODUCT_NAME_COLUMNS, master),
        ["net"],
    )


@query
def name_backfill_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify missing item names by whether they can be backfilled from other rows with the same code.

    One row per code, including the null code, that has at least one row with a missing name.
    """
    candidates = quality.find_backfill_candidates(
        load(spark, data_dir, "pos_detail"), "item_code", "item_name", "net"
    )
    return round_amounts(candidates, ["blank_net"])


@query
def junk_name_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invalid names by row count so that the validation rules can be reviewed.

    One row for each of the 20 most frequent invalid names.
    """
    return round_amounts(
        names.top_invalid_names(
            load(spark, data_dir, "pos_detail"), PRODUCT_NAME_COLUMNS
        ),
        ["net"],
    )


@query
def latest_name_is_junk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that would resolve to an invalid name without name validation.

    One row per code whose latest name is invalid, along with the name selected instead.
    """
    return names.find_invalid_latest_names(
        load(spark, data_dir, "pos_detail"), PRODUCT_NAME_COLUMNS
    )


@query
def most_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank codes by distinct name count to find catch-all codes that have no single correct name.

    One row for each of the top 30 codes, among those with more than four distinct names in either column.
    """
    codes = _rename_to_retail_columns(
        names.top_codes_by_name_variants(
            load(spark, data_dir, "pos_detail"), PRODUCT_NAME_COLUMNS
        )
    )
    return round_amounts(codes, ["net"]).selectExpr(
        "item_code",
        "variant_rank",
        "name_variants",
        "system_variants",
        "row_count",
        "net",
        "top_names AS top_system_names",
    )


@query
def code_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full name history of each code, for investigating naming conflicts.

    One row per code, item name and system name, with its months and revenue, ranked by net within the code.
    """
    return names.name_history(load(spark, data_dir, "pos_detail"), PRODUCT_NAME_COLUMNS)


@query
def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish renamed or recategorised products from those that only have missing values.

    One row per code and attribute with multiple distinct values. Null and empty count as the same value.
    """
    rows_with_code = load(spark, data_dir, "pos_detail").where("item_code IS NOT NULL")
    return quality.attribute_drift(rows_with_code, ["item_code"], PRODUCT_ATTRIBUTES)


@query
def code_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which product attributes are functionally dependent on the code and need not be grouping keys.

    One row per attribute, with the number of codes that have multiple non-blank values for it.
    """
    return quality.check_functional_dependency(
        load(spark, data_dir, "pos_detail"), "item_code", PRODUCT_ATTRIBUTES
    )


@query
def catch_all_code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent product names recorded under catch-all codes.

    For each code and name column with more than five distinct names, returns one row for each of the top three.
    """
    return names.find_catch_all_codes(
        load(spark, data_dir, "pos_detail"), PRODUCT_NAME_COLUMNS
    )
