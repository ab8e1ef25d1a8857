"""Profile ticket number formats and check whether dropped leading zeros can be safely restored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, length, lit, substring, when

from tabaudit.functions.aggregates import count_rows, sum_count_columns
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.identifiers import CheckDigitRule, restore_zeros
from tabaudit.functions.text import clean_text
from tabaudit.operators import identifiers
from tabaudit.operators.aggregation import with_share
from tabaudit.operators.cleaning import transform_columns
from tabaudit.operators.overlap import join_source_metrics
from tabaudit.plans.catalog import publish, query
from tabaudit.plans.tickets.model import FILE_KEYS, TICKET_WIDTH, Reports, TicketData
from tabaudit.workspace import materialize_parquet

PREFIX_DIGITS = 3
ABSENT, BLANK = "(absent)", "(blank)"

# Check-digit schemes in use for 13-digit documents, with and without the issuer's prefix.
CHECK_DIGIT_RULES = (
    CheckDigitRule(first=1, last=12, modulus=7, check=13),
    CheckDigitRule(first=4, last=12, modulus=7, check=13),
    CheckDigitRule(first=4, last=13, modulus=7),
    CheckDigitRule(first=1, last=13, modulus=7),
    CheckDigitRule(first=1, last=12, modulus=11, check=13),
)


def count_number_formats(data: TicketData) -> DataFrame:
    """Count ticket numbers by file, length and format."""
    return identifiers.profile_id_formats(
        data.records(), "tkt_num", FILE_KEYS, TICKET_WIDTH
    )


def check_digits(data: TicketData) -> DataFrame:
    """Compute each check-digit rule's pass rate per folder, for full-length and zero-padded ticket numbers."""
    return identifiers.check_digit_rates(
        data.records(), "tkt_num", ["folder"], TICKET_WIDTH, CHECK_DIGIT_RULES
    )


def leading_zeros(data: TicketData) -> Reports:
    """Count cross-folder matches missed by string comparison, and the non-numeric IDs excluded from that check."""
    ticket_counts = materialize_parquet(
        data.records().groupBy("folder", "tkt_num").agg(count_rows().alias("row_count"))
    )
    pairs = identifiers.normalization_gain(
        ticket_counts, "tkt_num", "folder", TICKET_WIDTH
    )
    mixed_width_counts = identifiers.count_mixed_width_ids(
        ticket_counts, "tkt_num", "folder", TICKET_WIDTH
    )
    non_digit_formats = identifiers.profile_id_formats(
        ticket_counts, "tkt_num", ["folder"], TICKET_WIDTH
    ).where("id_form != 'digits'")
    return {
        "lost_matches": join_source_metrics(pairs, mixed_width_counts, "folder").select(
            *pairs.columns, "mixed_a", "mixed_b"
        ),
        "non_digit_numbers": non_digit_formats.groupBy("folder", "id_form").agg(
            *sum_count_columns(["row_count", "distinct_ids"])
        ),
    }


def _airline_mix(data: TicketData, rows: DataFrame, **extra: Column) -> DataFrame:
    """Compute row counts and shares by folder, the ``extra`` columns, ``issuer`` and ``carrier``."""
    airline_columns = {"tkt_stk": "issuer", "flight_carrier": "carrier"}

    def build_label(column: str) -> Column:
        return when(
            col(f"has_{column}"), ifnull(clean_text(column), lit(BLANK))
        ).otherwise(ABSENT)

    counts_by_file = rows.groupBy(
        *FILE_KEYS, *alias_columns(**extra), *airline_columns
    ).agg(count_rows().alias("row_count"))
    counts = (
        transform_columns(
            data.with_column_flags(counts_by_file, list(airline_columns)),
            airline_columns,
            build_label,
        )
        .withColumnsRenamed(airline_columns)
        .groupBy("folder", *extra, *airline_columns.values())
        .agg(*sum_count_columns(["row_count"]))
    )
    return with_share(counts, "row_count", "row_share", ["folder"])


def prefix_evidence(data: TicketData) -> Reports:
    """Report raw and zero-padded prefixes of wrong-length numbers by airline, plus the overall airline distribution."""
    wrong_length_df = identifiers.filter_numeric_ids(data.records(), "tkt_num").where(
        length("tkt_num") != TICKET_WIDTH
    )
    prefixes = {
        "raw_prefix": substring("tkt_num", 1, PREFIX_DIGITS),
        "padded_prefix": substring(
            restore_zeros("tkt_num", TICKET_WIDTH), 1, PREFIX_DIGITS
        ),
    }
    return {
        "prefixes": _airline_mix(data, wrong_length_df, **prefixes),
        "airline_mix": _airline_mix(data, data.data_rows()),
    }


@query
def ticket_number_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose ticket numbers were corrupted by spreadsheet formatting.

    One row per file, length and format (digits, decimal_point or other). The output contains no ticket numbers.
    """
    return count_number_formats(TicketData.load(spark, data_dir))


@query
def check_digit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use check digits, if present, to verify that zero-padding restores the original ticket numbers.

    One row per folder, candidate rule and population (native or padded), with a verdict for the folder.
    """
    return check_digits(TicketData.load(spark, data_dir))


@query
def ticket_leading_zero_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates that go undetected because one folder's ticket numbers lost their leading zeros.

    One row per pair of folders that share tickets by numeric value, with how many also match as strings.
    """
    return publish("leading_zeros", leading_zeros(TicketData.load(spark, data_dir)))


@query
def ticket_prefix_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the issuer prefix to check whether zero-padding restores short ticket numbers.

    One row per folder, raw prefix, padded prefix, issuer and carrier. Padding is correct if each issuer
    maps to a single prefix.
    """
    return publish("prefix_evidence", prefix_evidence(TicketData.load(spark, data_dir)))


@query
def ticket_airline_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline airline distribution for comparison with suspicious subsets.

    One row per folder, issuer and carrier. A missing column and an empty cell have different labels.
    """
    data = TicketData.load(spark, data_dir)
    return _airline_mix(data, data.data_rows())
