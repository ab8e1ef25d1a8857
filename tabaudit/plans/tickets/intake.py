"""Ingest ticket exports: conform them to the standard schema and run data quality checks on each file."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tabaudit.functions.aggregates import count_rows, sum_count_columns
from tabaudit.functions.cells import clean_cells, has_value
from tabaudit.functions.columns import first_match, alias_columns
from tabaudit.functions.dates import month_label, normalize_day
from tabaudit.functions.identifiers import normalize_id
from tabaudit.functions.numbers import or_zero
from tabaudit.functions.text import clean_text, trimmed
from tabaudit.operators import ordering
from tabaudit.operators.cleaning import coerce_numbers
from tabaudit.operators.coverage import fill_period_gaps
from tabaudit.operators.headers import (
    audit_renames,
    conform_columns,
    merge_dictionaries,
    standardize_headers,
)
from tabaudit.operators.joins import join_lookup, join_on
from tabaudit.operators.profiling import (
    profile_columns,
    profile_patterns,
    profile_values,
)
from tabaudit.plans.catalog import publish, query
from tabaudit.plans.tickets.model import (
    EXTRA_COLUMNS,
    FILE_KEYS,
    SENSITIVE_COLUMNS,
    SENSITIVE_HEADERS,
    TICKET_WIDTH,
    TicketData,
)
from tabaudit.sources.inbox import file_folder, file_name
from tabaudit.sources.sinks import write_json_reports, write_tables
from tabaudit.sources.tables import TICKET_COLUMNS, Tables, load
from tabaudit.workspace import materialize, new_run_folder

# Columns required by the duplicate detector.
REQUIRED_COLUMNS = (
    "tkt_num",
    "flight_no",
    "flight_date",
    "tkt_set_num",
    "psr_currency",
    "psr_amt",
    "original_psr_curr",
    "original_psr_amt",
)
OPTIONAL_COLUMNS = (
    "coupon_number",
    "flight_yearmonth",
    "collected_tax",
    "gap_scheduled",
    "gap_flown",
)
AMOUNT_COLUMNS = ("psr_amt", "original_psr_amt", "collected_tax")


def _split_headers_and_rows(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each export's first sheet into its ``headers`` and its non-empty data rows."""
    first_sheet = raw_df.where("sheet_no = 1").select("source_file", "row_no", "cells")
    headers = first_sheet.where("row_no = 1").selectExpr(
        "source_file", "cells AS headers"
    )
    return headers, first_sheet.where((col("row_no") > 1) & has_value("cells"))


def _build_column_bindings(headers: DataFrame) -> DataFrame:
    """Build column bindings from a header table, including the label and index of each unmapped column."""

    def describe_unmapped_column(name: Column, index: Column) -> Column:
        is_first = array_position("columns", name) == index + 1
        label = when(is_first, name).otherwise(
            concat_ws("#", name, (index + 1).cast("string"))
        )
        is_standard = is_first & array_contains(lit(list(TICKET_COLUMNS)), name)
        return when(
            name.isNull() | ~is_standard,
            struct(*alias_columns(name=label, index=index)),
        )

    ordered_names = sort_array(collect_list(struct("col_no", "standard_name")))[
        "standard_name"
    ]
    bindings = headers.groupBy("source_file").agg(
        *alias_columns(header_row=lit(1), columns=ordered_names)
    )
    return bindings.withColumn(
        "leftovers", array_compact(transform("columns", describe_unmapped_column))
    )


def build_conformed_tables(
    raw_df: DataFrame, dictionary: DataFrame
) -> dict[str, DataFrame]:
    """Conform raw exports to ``ticket_records`` with standard column names, keeping each row's full ``file_path``.

    Unknown and duplicate columns are kept in ``other_columns`` as name/value pairs. ``ticket_files`` and
    ``ticket_headers`` record which columns each file has, since the union loses that information.
    """
    header_rows, rows = _split_headers_and_rows(raw_df)
    headers = materialize(standardize_headers(header_rows, ["source_file"], dictionary))

    def extract_unmapped_cell(column: Column) -> Column:
        return struct(
            *alias_columns(
                name=column["name"], value=clean_text(get("cells", column["index"]))
            )
        )

    tickets = conform_columns(
        rows,
        _build_column_bindings(headers),
        ["source_file"],
        TICKET_COLUMNS,
        keep_unbound=True,
    ).select(
        "source_file",
        "row_no",
        *TICKET_COLUMNS,
        *alias_columns(
            ticket_key=normalize_id("tkt_num"),
            flight_day=when(isnotnull("flight_date"), normalize_day("flight_date")),
            other_columns=transform("leftovers", extract_unmapped_cell),
        ),
    )
    tables = {
        "ticket_records": tickets,
        "ticket_files": header_rows,
        "ticket_headers": headers,
    }
    return {name: _split_source_path(table) for name, table in tables.items()}


def read_columns(
    raw_df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Select raw export columns by case-insensitive standard name, and list each ``column_name`` found per file."""
    header_rows, rows = _split_headers_and_rows(raw_df)
    headers = standardize_headers(header_rows, ["source_file"], dictionary)
    bindings = materialize(
        _build_column_bindings(
            headers.withColumn("standard_name", lower("standard_name"))
        ).drop("leftovers")
    )
    requested = bindings.select("*", explode(lit(list(columns))).alias("column_name"))
    present = requested.where("array_contains(columns, lower(column_name))").select(
        "source_file", "column_name"
    )
    return (
        conform_columns(
            rows, bindings, ["source_file"], {name: [name.lower()] for name in columns}
        ),
        present,
    )


def conform_ticket_sheets(
    raw_df: DataFrame, dictionary: DataFrame, out_dir: str
) -> DataFrame:
    """Write the tables from :func:`build_conformed_tables` and return ``ticket_records``."""
    written_tables = write_tables(build_conformed_tables(raw_df, dictionary), out_dir)
    write_json_reports(
        {"dictionary_conflicts": merge_dictionaries(dictionary).where("is_conflict")},
        f"{out_dir}/reports",
    )
    return written_tables["ticket_records"]


def _split_source_path(df: DataFrame) -> DataFrame:
    """Split the path in ``source_file`` into the folder and file name that the audits use as file keys."""
    with_file_path = df.withColumnRenamed("source_file", "file_path")
    return with_file_path.select(
        *alias_columns(folder=file_folder(), source_file=file_name()), "*"
    )


def profile_raw_columns(raw_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Profile every raw export column that has a header, using the original header before any renaming.

    Any column may contain personal data, so values are shown only for allowlisted (``is_open``) columns: standard or
    extra columns whose header is not listed as sensitive and is not mapped to a sensitive column by any dictionary.
    All others report only counts, lengths and patterns.
    """
    header_rows, rows = _split_headers_and_rows(raw_df)
    column_keys = ["source_file", "col_no", "header"]
    value_counts = (
        join_lookup(
            rows,
            header_rows.withColumn("headers", clean_cells("headers")),
            ["source_file"],
            "inner",
        )
        .select(
            "source_file",
            posexplode(arrays_zip("headers", "cells")).alias("index", "cell"),
        )
        .where("cell.headers IS NOT NULL")
        .groupBy(
            "source_file",
            *alias_columns(
                col_no=col("index") + 1,
                header=col("cell.headers"),
                value=clean_text("cell.cells"),
            ),
        )
        .agg(count_rows().alias("row_count"))
    )
    sensitive_renames = dictionary.where(col("standard_name").isin(*SENSITIVE_COLUMNS))
    sensitive_aliases = sensitive_renames.select(
        *alias_columns(lowered=lower("raw_header"), renamed=lit(True))
    ).distinct()
    allowlist = [
        name.lower()
        for name in (*TICKET_COLUMNS, *EXTRA_COLUMNS)
        if name not in SENSITIVE_COLUMNS
    ]
    sensitivity_flags = (
        standardize_headers(header_rows, ["source_file"], dictionary)
        .withColumn("lowered", lower("header"))
        .join(sensitive_aliases, "lowered", "left")
        .withColumn(
            "is_sensitive",
            col("lowered").isin(*SENSITIVE_HEADERS) | isnotnull("renamed"),
        )
        .withColumn(
            "is_open", lower("standard_name").isin(allowlist) & ~col("is_sensitive")
        )
        .select(*column_keys, "is_sensitive", "is_open")
    )
    counts_with_flags = join_lookup(
        materialize(value_counts), sensitivity_flags, column_keys, "inner"
    )
    value_profile = profile_values(
        counts_with_flags, sensitivity_flags.columns, ~col("is_open")
    )
    return join_on(
        value_profile,
        profile_patterns(counts_with_flags, column_keys),
        column_keys,
        "left",
    )


def column_profile(data: TicketData) -> DataFrame:
    """Profile every standard column of every file, using the unparsed records."""
    return profile_columns(
        replace(data, parsed=None).data_rows(),
        FILE_KEYS,
        TICKET_COLUMNS,
        SENSITIVE_COLUMNS,
    )


def empty_rows(data: TicketData) -> DataFrame:
    """Count the data rows, interior empty rows and trailing empty rows in each file."""
    return ordering.blank_row_runs(data.records(), FILE_KEYS, "row_no", col("has_data"))


def header_renames(data: TicketData) -> DataFrame:
    """Report the effect of a case-sensitive rename on each header, without reading any data rows."""
    return audit_renames(data.files(), FILE_KEYS, data.dictionary())


def file_intake(data: TicketData) -> DataFrame:
    """Report each file's missing required columns, available optional columns and unexpected ticket number lengths."""
    has_unexpected_length = ~length(trimmed("tkt_num")).isin(0, TICKET_WIDTH)
    counts = (
        data.data_rows()
        .groupBy(*FILE_KEYS)
        .agg(
            *alias_columns(
                row_count=count_rows(), off_width_rows=count_if(has_unexpected_length)
            )
        )
    )
    files = data.with_column_flags(
        data.files().select(*FILE_KEYS), REQUIRED_COLUMNS + OPTIONAL_COLUMNS
    )
    missing_required = concat_ws(
        ",", *[when(~col(f"has_{column}"), column) for column in REQUIRED_COLUMNS]
    )
    return (
        files.join(counts, FILE_KEYS, "left")
        .fillna(0, ["row_count", "off_width_rows"])
        .withColumn("missing_required", missing_required)
        .selectExpr(
            *FILE_KEYS,
            "missing_required",
            "has_coupon_number AS has_coupon",
            "has_flight_yearmonth AS has_month",
            "has_collected_tax",
            "has_gap_scheduled OR has_gap_flown AS has_gap",
            "has_collected_tax AND NOT has_psr_amt AS uses_fallback",
            "row_count",
            "off_width_rows",
            "try_divide(off_width_rows, row_count) AS off_width_share",
        )
    )


def amount_fill(data: TicketData) -> DataFrame:
    """Classify each file's amount columns as absent, empty or filled, and compute their fill and non-zero rates."""
    count_aggs = [
        struct(
            *alias_columns(filled=count(column), non_zero=count_if(col(column) != 0))
        ).alias(column)
        for column in AMOUNT_COLUMNS
    ]
    amounts = coerce_numbers(data.data_rows(), AMOUNT_COLUMNS)
    counts = amounts.groupBy(*FILE_KEYS).agg(
        count_rows().alias("row_count"), *count_aggs
    )

    def build_fill_stats(column: str) -> Column:
        filled = or_zero(f"{column}.filled")
        non_zero = or_zero(f"{column}.non_zero")
        status = first_match(
            {"absent": ~col(f"has_{column}"), "empty": filled == 0}, "filled"
        )
        metrics = alias_columns(
            row_count=or_zero("row_count"), filled=filled, non_zero=non_zero
        )
        return struct(*alias_columns(column_name=lit(column), status=status), *metrics)

    return (
        data.with_column_flags(data.files().select(*FILE_KEYS), AMOUNT_COLUMNS)
        .join(counts, FILE_KEYS, "left")
        .select(*FILE_KEYS, inline(array(*map(build_fill_stats, AMOUNT_COLUMNS))))
        .selectExpr(
            "*",
            "try_divide(filled, row_count) AS fill_rate",
            "try_divide(non_zero, filled) AS non_zero_rate",
        )
    )


def month_coverage(data: TicketData) -> DataFrame:
    """Count rows by month label per file and per folder (null ``source_file``), filling month gaps with zero."""
    counts = (
        data.data_rows()
        .groupBy(*FILE_KEYS, "flight_yearmonth")
        .agg(count_rows().alias("row_count"))
        .withColumn("source_file", explode(array("source_file", lit(None))))
        .groupBy(*FILE_KEYS, month_label("flight_yearmonth").alias("month_label"))
        .agg(*sum_count_columns(["row_count"]))
    )
    return fill_period_gaps(counts, "month_label", FILE_KEYS).fillna(0, "row_count")


@query
def ticket_sheets_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform new ticket exports to the standard schema so they can be audited together.

    One row per non-empty source row, with the matching keys ``ticket_key`` and ``flight_day``.
    """
    tables = Tables(spark, data_dir)
    raw_df = tables.sheets("tickets")
    dictionary = tables.read("header_dictionary")
    records = conform_ticket_sheets(
        raw_df, dictionary, new_run_folder(spark, "ticket_sheets")
    )
    return records.drop(*FILE_KEYS, "other_columns").withColumnRenamed(
        "file_path", "source_file"
    )


@query
def header_dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged header mappings that the jobs will apply.

    One row per raw header, with the dictionary that takes precedence and the names it overrides.
    """
    return merge_dictionaries(load(spark, data_dir, "header_dictionary"))


@query
def ticket_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the headers in each file that a case-sensitive rename would mishandle.

    One row per non-blank header. ``upper_only`` headers are silently skipped; colliding headers map to the same
    name.
    """
    return publish(
        "header_audit", {"headers": header_renames(TicketData.load(spark, data_dir))}
    )


@query
def ticket_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ticket file meets the requirements for duplicate detection.

    One row per file, with its missing required columns, available optional columns and count of ticket
    numbers with an unexpected length.
    """
    return publish(
        "intake_audit", {"files": file_intake(TicketData.load(spark, data_dir))}
    )


@query
def ticket_amount_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that would report zero tax only because their amounts are missing.

    One row per file and amount column, classified as absent, empty or filled.
    """
    return amount_fill(TicketData.load(spark, data_dir))


@query
def ticket_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the standard columns of each ticket file in a form that is safe to share.

    One row per file and column. Columns with personal data report counts only.
    """
    return publish(
        "column_profile", {"columns": column_profile(TicketData.load(spark, data_dir))}
    )


@query
def raw_ticket_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a new ticket export to help identify its unknown columns.

    One row per file and header, before any renaming. Only allowlisted columns show values; the others
    report counts, lengths and patterns such as ``A-9``.
    """
    tables = Tables(spark, data_dir)
    return profile_raw_columns(
        tables.sheets("tickets"), tables.read("header_dictionary")
    )


@query
def blank_row_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain row count differences between tools: most drop trailing empty rows but keep interior ones.

    One row per ticket file, with counts of data rows, interior empty rows and trailing empty rows.
    """
    return empty_rows(TicketData.load(spark, data_dir))


@query
def ticket_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in monthly coverage for which ticket data still needs to be requested.

    One row per file and month label, classified as present, missing or malformed. Rows with a null ``source_file``
    are folder-level totals.
    """
    return publish(
        "month_coverage", {"months": month_coverage(TicketData.load(spark, data_dir))}
    )
