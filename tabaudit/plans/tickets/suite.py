"""Single entry point for the thirteen ticket audits, each of which writes to its own report folder."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, split

from tabaudit.errors import CheckFailed
from tabaudit.functions.aggregates import count_rows
from tabaudit.functions.columns import alias_columns
from tabaudit.operators.profiling import outlier_context
from tabaudit.plans.catalog import query
from tabaudit.plans.stages import is_finished, run_stage, compute_signature
from tabaudit.plans.tickets import detector, intake, numbering, repeats, taxes
from tabaudit.plans.tickets.model import FILE_KEYS, TABLE_NAMES, Reports, TicketData
from tabaudit.sources import storage
from tabaudit.sources.sinks import write_json_reports
from tabaudit.workspace import (
    materialize,
    new_run_folder,
    run_concurrently,
    scratch_folder,
)

CONTENTS_MARKER = "_REPORTS"


@dataclass(frozen=True)
class AuditOptions:
    """Output directory and audit-specific settings."""

    out_dir: str
    outlier_above: float = taxes.OUTLIER_THRESHOLD
    sample_groups: int = detector.SAMPLE_GROUPS
    old_system: tuple[str, ...] = repeats.OLD_SYSTEM
    new_system: tuple[str, ...] = repeats.NEW_SYSTEM


@dataclass(frozen=True)
class Audit:
    """An audit's report builder and the ``AuditOptions`` fields passed to it after the data argument."""

    build: Callable[..., Reports]
    options: tuple[str, ...] = ()


def _tables(
    **builders: Callable[[TicketData], DataFrame],
) -> Callable[[TicketData], Reports]:
    return lambda data: {name: build(data) for name, build in builders.items()}


def _audit_ticket_numbers(data: TicketData) -> Reports:
    format_reports = {
        "shapes": numbering.count_number_formats(data),
        "check_digits": numbering.check_digits(data),
    }
    return (
        numbering.leading_zeros(data) | numbering.prefix_evidence(data) | format_reports
    )


def _audit_system_overlap(
    data: TicketData, old: Sequence[str], new: Sequence[str]
) -> Reports:
    return {"classes": repeats.system_overlap(data, old, new)}


def _audit_tax_outliers(data: TicketData, threshold: float) -> Reports:
    outliers = materialize(taxes.find_outliers(data, threshold))
    context = outlier_context(outliers, FILE_KEYS, taxes.CONTEXT_COLUMNS)
    return taxes.tax_outliers(data, outliers) | {
        "context": context,
        "rate_matches": taxes.rate_matches(outliers),
    }


def _audit_samples(data: TicketData, out_dir: str, groups: int) -> Reports:
    return {
        "groups_drawn": detector.groups_drawn(
            detector.write_group_samples(data, out_dir, groups)
        )
    }


AUDITS = {
    "column_profile": Audit(
        _tables(columns=intake.column_profile, empty_rows=intake.empty_rows)
    ),
    "intake": Audit(_tables(files=intake.file_intake, amount_fill=intake.amount_fill)),
    "headers": Audit(_tables(headers=intake.header_renames)),
    "months": Audit(
        _tables(months=intake.month_coverage, flagged_months=detector.flagged_months)
    ),
    "detection_holes": Audit(repeats.detection_holes),
    "folder_overlap": Audit(
        _tables(
            folder_pairs=repeats.folder_overlap,
            sets=repeats.set_classes,
            transfer_gaps=repeats.gap_histogram,
        )
    ),
    "system_overlap": Audit(_audit_system_overlap, ("old_system", "new_system")),
    "ticket_numbers": Audit(_audit_ticket_numbers),
    "tax_amounts": Audit(taxes.tax_amounts),
    "tax_outliers": Audit(_audit_tax_outliers, ("outlier_above",)),
    "row_counts": Audit(detector.row_counts),
    "detector_outputs": Audit(
        _tables(
            decisions=detector.decisions,
            decision_labels=detector.decision_labels,
            provenance=detector.provenance,
            validation_issues=detector.issue_summary,
            rate_bands=detector.band_crosstab,
            overcharges=detector.overcharges,
        )
    ),
    "samples": Audit(_audit_samples, ("out_dir", "sample_groups")),
}


def run_audits(
    data: TicketData, options: AuditOptions, names: Sequence[str] = tuple(AUDITS)
) -> DataFrame:
    """Run the named audits, write to ``out_dir/reports/<audit>``, and return each report's status and row count.

    Audits already completed with the same tables, file selection and options are skipped. When multiple audits
    run, they share one materialized copy of the parsed records, which is deleted afterwards.
    """
    spark = data.tables.spark
    reports_dir = f"{options.out_dir}/reports"
    if unknown := sorted(set(names) - set(AUDITS)):
        raise ValueError(f"unknown audits: {', '.join(unknown)}")
    if data.fragments and data.files().isEmpty():
        raise CheckFailed(
            f"no ticket file or folder contains any of: {', '.join(data.fragments)}"
        )
    listings = [
        tables.listing(
            *[name for name in TABLE_NAMES if storage.exists(spark, tables.path(name))]
        )
        for tables in (data.tables, *data.additions)
    ]
    input_signature = compute_signature(data.fragments, *listings)
    settings = {
        name: [getattr(options, option) for option in AUDITS[name].options]
        for name in names
    }
    signatures = {
        name: compute_signature((input_signature, settings[name])) for name in names
    }
    pending = [
        name
        for name in names
        if not is_finished(spark, f"{reports_dir}/{name}", signatures[name])
    ]

    def run_audit(name: str, source: TicketData) -> list[tuple[str, str, str]]:
        marker_path = f"{reports_dir}/{name}/{CONTENTS_MARKER}"

        def write_reports() -> None:
            report_names = write_json_reports(
                AUDITS[name].build(source, *settings[name]), f"{reports_dir}/{name}"
            )
            storage.write_marker(spark, marker_path, " ".join(report_names))

        status = run_stage(
            spark, f"{reports_dir}/{name}", signatures[name], write_reports
        )
        return [
            (name, report, status)
            for report in storage.read_marker(spark, marker_path).split()
        ]

    with scratch_folder(spark) as scratch:
        source = data.parsed_once(scratch) if len(pending) > 1 else data
        results = run_concurrently(
            spark, {name: partial(run_audit, name, source) for name in names}
        )
    return _summary(
        spark, reports_dir, [row for rows in results.values() for row in rows]
    )


def _summary(
    spark: SparkSession, reports_dir: str, reports: list[tuple[str, str, str]]
) -> DataFrame:
    lines = spark.read.text(
        [f"{reports_dir}/{audit}/{report}" for audit, report, _ in reports]
    )
    path_parts = split("_metadata.file_path", "/")
    counts = (
        lines.select(
            *alias_columns(
                audit=element_at(path_parts, -3), report=element_at(path_parts, -2)
            )
        )
        .groupBy("audit", "report")
        .agg(count_rows().alias("row_count"))
    )
    reports_df = spark.createDataFrame(
        reports, "audit string, report string, status string"
    )
    return reports_df.join(counts, ["audit", "report"], "left").fillna(0, "row_count")


@query
def ticket_audit_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit suite on all ticket files.

    One row per report written by the thirteen audits, with its status and row count.
    """
    return run_audits(
        TicketData.load(spark, data_dir),
        AuditOptions(new_run_folder(spark, "ticket_audits")),
    )
