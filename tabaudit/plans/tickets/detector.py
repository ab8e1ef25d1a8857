"""Audits of the duplicate detector's outputs: flagged rows and summary workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    length,
    lower,
    max_by,
    struct,
    substring,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_counts, total
from tabaudit.functions.cells import has_value
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.dates import month_label, normalize_day
from tabaudit.functions.numbers import to_count, to_number
from tabaudit.functions.text import or_empty
from tabaudit.operators.aggregation import summarize_decisions, value_counts
from tabaudit.operators.cleaning import transform_columns, clean_columns, round_amounts
from tabaudit.operators.duplicates import group_provenance, sample_groups
from tabaudit.operators.headers import read_named_sheets
from tabaudit.operators.joins import join_lookup, merge_aggregates, with_group_total
from tabaudit.operators.ranking import number_rows
from tabaudit.operators.reconcile import (
    amount_discrepancy,
    flag_coverage,
    reconcile_row_counts,
)
from tabaudit.plans.catalog import publish, query
from tabaudit.plans.tickets.model import (
    FILE_KEYS,
    PERSONAL_DATA_DIR,
    Reports,
    TicketData,
    with_amounts,
)
from tabaudit.sources.sinks import write_json_reports, write_table
from tabaudit.workspace import materialize, new_run_folder

RUN_KEYS = ["folder", "details_file"]
SHEET_KEYS = ["folder", "workbook", "sheet_no"]

# The detector's decision label prefixes and tax band labels.
DECISIONS = {"keep": "Keep", "adjust": "Adjust", "tbc": "TBC"}
RATE_BANDS = {"a": "A", "b": "B", "c": "C"}
MISSING_FX_LABEL = "Missing FX"

SAMPLE_GROUPS = 20
FLAGGED_TEXT_COLUMNS = (
    "duplicate_set_key",
    "source_file",
    "tkt_num",
    "coupon_number",
    "flight_no",
    "flight_date",
    "total_amount",
    "proposed_adjustment",
)


def _clean_flagged_rows(data: TicketData) -> DataFrame:
    derived_columns = {
        "flight_day": normalize_day("flight_date"),
        "amount": to_number("total_amount"),
    }
    return clean_columns(
        data.flagged().withColumns(derived_columns), FLAGGED_TEXT_COLUMNS
    )


def decisions(data: TicketData) -> DataFrame:
    """Count rows by decision and sum the adjustment amount per detector run and source file."""
    summary = summarize_decisions(
        _clean_flagged_rows(data),
        [*RUN_KEYS, "source_file"],
        "proposed_adjustment",
        DECISIONS,
        "amount",
    )
    file_summary = materialize(summary.drop("keep_amount", "tbc_amount"))
    with_run_totals = with_group_total(
        file_summary, "adjust_amount", RUN_KEYS, "details_adjust_amount"
    )
    return round_amounts(with_run_totals, ["adjust_amount", "details_adjust_amount"])


def decision_labels(data: TicketData) -> DataFrame:
    """Return the row count and share of each full decision label per detector run."""
    return value_counts(_clean_flagged_rows(data), ["proposed_adjustment"], RUN_KEYS)


def provenance(data: TicketData) -> DataFrame:
    """Count each detector run's duplicate groups by whether they span multiple files and days."""
    return group_provenance(
        _clean_flagged_rows(data),
        "duplicate_set_key",
        "source_file",
        "flight_day",
        RUN_KEYS,
    )


def write_group_samples(
    data: TicketData, out_dir: str, max_groups: int = SAMPLE_GROUPS
) -> DataFrame:
    """Write all rows of the first groups in each sample class as personal data, separate from the reports."""
    sampled_rows = sample_groups(
        _clean_flagged_rows(data),
        "duplicate_set_key",
        "flight_day",
        "row_no",
        RUN_KEYS,
        max_groups,
    )
    samples = sampled_rows.select(
        *RUN_KEYS, "row_no", "sample_class", "group_rank", *FLAGGED_TEXT_COLUMNS
    )
    return write_table(samples, f"{out_dir}/{PERSONAL_DATA_DIR}/samples.parquet")


def groups_drawn(samples: DataFrame) -> DataFrame:
    """Count sampled groups per run and sample class. Reports must not expose any other sample data."""
    return samples.groupBy(*RUN_KEYS, "sample_class").agg(
        F.max("group_rank").alias("groups")
    )


def flagged_months(data: TicketData) -> DataFrame:
    """Compare flagged row counts with the folder's source row counts per detector run and month."""
    source = data.records().withColumn("month_label", month_label("flight_yearmonth"))
    flagged = data.flagged().withColumn("month_label", month_label("flight_month"))
    return flag_coverage(
        source, flagged.where(data.is_selected()), *RUN_KEYS, "month_label"
    )


def overcharges(data: TicketData) -> DataFrame:
    """Compare each file's proposed adjustments with its discrepancy between collected and declared tax."""
    discrepancies = (
        with_amounts(data.records())
        .groupBy(*FILE_KEYS)
        .agg(*amount_discrepancy("collected", "declared"))
    )
    flagged = _clean_flagged_rows(data).where(
        isnotnull("source_file") & data.is_selected()
    )
    adjustments = summarize_decisions(
        flagged,
        FILE_KEYS,
        "proposed_adjustment",
        {"adjust": DECISIONS["adjust"]},
        "amount",
    )
    file_totals = (
        merge_aggregates([discrepancies, adjustments], FILE_KEYS)
        .fillna(0)
        .where("differing_rows + adjust_rows > 0")
    )
    return round_amounts(file_totals, ["discrepancy", "adjust_amount"]).selectExpr(
        *FILE_KEYS,
        "differing_rows",
        "adjust_rows",
        "discrepancy",
        "adjust_amount",
        "CASE WHEN discrepancy > 0 THEN adjust_amount / discrepancy END AS explained_share",
    )


def row_counts(data: TicketData) -> Reports:
    """Reconcile each file's row count with the detector's last reported count, with a pass/fail result per folder."""
    findings = data.findings()
    column_aliases = {
        "source_file": ["Source_File"],
        "claimed": ["Total_Ticket_Number_Count"],
    }
    reported_counts = (
        read_named_sheets(findings, SHEET_KEYS, "summary pivot", column_aliases)
        .where(~lower("source_file").startswith("grand") & data.is_selected())
        .groupBy(*FILE_KEYS)
        .agg(
            max_by(to_count("claimed"), struct("workbook", "sheet_no", "row_no")).alias(
                "reported_rows"
            )
        )
    )
    actual_counts = (
        data.files()
        .join(findings.select("folder").distinct(), "folder", "left_semi")
        .join(data.data_rows().groupBy(*FILE_KEYS).count(), FILE_KEYS, "left")
        .selectExpr(*FILE_KEYS, "ifnull(count, 0) AS actual_rows")
    )
    reconciled = materialize(
        reconcile_row_counts(actual_counts, reported_counts, FILE_KEYS)
    )
    folder_aggs = alias_columns(
        files=count_rows(),
        failed_files=count_if("failed"),
        unread_files=count_if(col("status") == "source_only"),
        passed=~bool_or("failed"),
    )
    return {
        "files": reconciled,
        "folder_verdicts": reconciled.groupBy("folder").agg(*folder_aggs),
    }


def issue_summary(data: TicketData) -> DataFrame:
    """Return each validation issue, numbered within its sheet, with the sheet's count for that issue type."""
    column_aliases = {
        "issue_type": ["Issue_Type"],
        "details": ["Details"],
        "source_file": ["Source_File"],
    }
    rows = read_named_sheets(
        data.findings(), SHEET_KEYS, "validation", column_aliases
    ).where(has_value("cells"))
    issues = transform_columns(rows, column_aliases, or_empty).select(
        *SHEET_KEYS, "row_no", *column_aliases
    )
    numbered = number_rows(issues, [*column_aliases, "row_no"], SHEET_KEYS)
    type_keys = [*SHEET_KEYS, "issue_type"]
    with_type_counts = join_lookup(
        numbered,
        issues.groupBy(*type_keys).agg(count_rows().alias("type_count")),
        type_keys,
    )
    return with_type_counts.select(*issues.columns, "type_count", "line_no")


def band_crosstab(data: TicketData) -> DataFrame:
    """Pivot row counts and amounts by tax band for each summary workbook and year."""
    column_aliases = {
        "band": ["Rate Range"],
        "month": ["Flight YearMonth", "Month"],
        "rows": ["Row_Count"],
        "amount": ["Total_Amount_HKD", "Total Amount(HKD)"],
    }
    band_rows = read_named_sheets(
        data.findings(), SHEET_KEYS, "rate range", column_aliases
    ).where(has_value("cells"))
    year = when(length("month") >= 4, substring("month", 1, 4)).otherwise("?")
    band, amount = col("band"), col("amount")
    known_bands = RATE_BANDS | {"missing_fx": MISSING_FX_LABEL}
    amount_aggs = {
        f"amount_{name}": total(when(band == label, amount))
        for name, label in RATE_BANDS.items()
    }
    amount_aggs["amount_total"] = total(amount)
    crosstab = (
        band_rows.withColumns(
            {
                "band": or_empty("band"),
                "rows": to_count("rows"),
                "amount": to_number("amount"),
            }
        )
        .groupBy("folder", "workbook", year.alias("year_label"))
        .agg(
            *[
                sum_counts("rows", band == label).alias(f"rows_{name}")
                for name, label in known_bands.items()
            ],
            *alias_columns(
                rows_other=sum_counts("rows", ~band.isin(*known_bands.values())),
                **amount_aggs,
            ),
        )
    )
    return round_amounts(crosstab, amount_aggs)


@query
def findings_decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the refunds implied by the detector's decisions.

    One row per detector run and source file, with Keep, Adjust and TBC row counts and the adjustment amount.
    """
    data = TicketData.load(spark, data_dir)
    return publish(
        "decisions",
        {"decisions": decisions(data), "decision_labels": decision_labels(data)},
    )


@query
def decision_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of full decision labels, which include the detector's reasons.

    One row per detector run and label.
    """
    return decision_labels(TicketData.load(spark, data_dir))


@query
def flagged_group_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check duplicate groups for likely false positives: a multi-day group is unlikely to be a double charge.

    Up to four rows per detector run, by whether a group spans files and whether it spans days.
    """
    return provenance(TicketData.load(spark, data_dir))


@query
def flagged_group_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample duplicate groups for a spot check.

    All rows of the first twenty single-day and twenty multi-day groups of each detector run. They are stored as
    personal data.
    """
    out_dir = new_run_folder(spark, "samples")
    samples = write_group_samples(TicketData.load(spark, data_dir), out_dir)
    write_json_reports({"groups_drawn": groups_drawn(samples)}, f"{out_dir}/reports")
    return samples


@query
def flag_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why some months have no findings.

    One row per detector run and month, with the flagged row count and the folder's source row count.
    """
    return flagged_months(TicketData.load(spark, data_dir))


@query
def overcharge_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether duplicates account for the tax that was collected but not declared.

    One row per file with differing amounts or with adjustments; ``explained_share`` is the adjustment amount
    divided by the discrepancy.
    """
    return overcharges(TicketData.load(spark, data_dir))


@query
def ticket_row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the detector read every ticket file in full and no unexpected files.

    One row per file that exists or that the detector reports as read. A separate report gives pass/fail per folder.
    """
    return publish("row_counts", row_counts(TicketData.load(spark, data_dir)))


@query
def validation_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input validation issues in the detector's summary workbooks.

    One row per issue, numbered within its sheet by type and details, with the count for its issue type.
    """
    return issue_summary(TicketData.load(spark, data_dir))


@query
def rate_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the detector could price the duplicates in every year.

    One row per summary workbook and year, with row counts and amounts per tax band; ``rows_missing_fx`` should be 0.
    """
    return band_crosstab(TicketData.load(spark, data_dir))
