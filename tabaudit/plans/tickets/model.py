"""Ticket table access and column parsing shared by all audits."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabaudit.functions.dates import normalize_day
from tabaudit.functions.identifiers import normalize_id
from tabaudit.functions.numbers import to_number
from tabaudit.functions.text import clean_text, contains_any, text_or_empty
from tabaudit.operators.cleaning import has_data
from tabaudit.operators.headers import audit_columns, standardize_headers
from tabaudit.operators.joins import join_lookup, union_sources
from tabaudit.sources.storage import TemporaryFolder
from tabaudit.sources.tables import TICKET_COLUMNS, Tables
from tabaudit.workspace import materialize_parquet

Reports = dict[str, DataFrame]

FILE_KEYS = ["folder", "source_file"]
DEPARTURE_KEYS = ["ticket_key", "flight", "flight_day"]
TABLE_NAMES = (
    "ticket_records",
    "ticket_files",
    "header_dictionary",
    "flagged_rows",
    "findings_rows",
)

TICKET_WIDTH = 13
# Normalized key of the all-zero placeholder that exports use for a missing number.
PLACEHOLDER_KEY = "0"

# Columns that identify a passenger. Their values never appear in a report.
SENSITIVE_COLUMNS = (
    "tkt_num",
    "tkt_set_num",
    "coupon_number",
    "pax_surname",
    "endorsement",
)
# Lowercase export headers of columns with personal data, whether or not a header dictionary maps them.
SENSITIVE_HEADERS = (
    "matching key",
    "filter_pax",
    "pax_title",
    "pax_surname",
    "pax_given_name",
    "seat_number",
    "boarding_number",
    "booking_reference",
    "eb_emd_no",
    "endorsement",
    "tkt_num",
    "tkt no",
    "ticket number",
    "ticket_no",
    "ticket no",
    "tkt_nbr",
    "orig_issue_tkt_num",
    "original orig issue tkt num",
    "tkt_set_num",
    "original tkt set num",
    "coupon_number",
)
# Journey and payment columns outside the standard schema that contain no personal data.
EXTRA_COLUMNS = (
    "Category 2",
    "Inbound Region",
    "Arrival Region",
    "inbound_dep_station",
    "O/D",
    "collect_amount_type",
    "With Collected Tax",
    "sector",
    "cabin",
)
# Subfolder alongside the reports for the few outputs that must contain personal data.
PERSONAL_DATA_DIR = "personal_data"


def _add_missing_columns(records: DataFrame, **columns: Column) -> DataFrame:
    """Add the columns that are not already present. Spark prunes any that go unused."""
    return records.withColumns(
        {
            name: column
            for name, column in columns.items()
            if name not in records.columns
        }
    )


def with_match_keys(records: DataFrame) -> DataFrame:
    """Add normalized ``ticket_key``, ``flight`` and ``flight_day``, plus ``set_key`` if ``tkt_set_num`` exists."""
    set_columns = (
        {"set_key": normalize_id("tkt_set_num")}
        if "tkt_set_num" in records.columns
        else {}
    )
    flight_columns = {
        "flight": text_or_empty("flight_no"),
        "flight_day": normalize_day("flight_date"),
    }
    return _add_missing_columns(
        records, ticket_key=normalize_id("tkt_num"), **set_columns, **flight_columns
    )


def with_amounts(records: DataFrame) -> DataFrame:
    """Add the numeric tax amounts ``collected`` and ``declared``, and the cleaned ``currency``."""
    amounts = {
        "collected": to_number("collected_tax"),
        "declared": to_number("remit_amount"),
    }
    return _add_missing_columns(records, **amounts, currency=clean_text("collect_ccy"))


@dataclass(frozen=True)
class TicketData:
    """The ticket tables, filtered to files whose name or folder contains any substring in ``fragments``.

    The detector runs on whole folders, so its outputs are filtered to the folders of those files. Exports
    in ``additions`` are unioned with those in ``tables``.
    """

    tables: Tables
    fragments: Sequence[str] = ()
    additions: Sequence[Tables] = ()
    by_file_name: bool = True
    parsed: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, fragments: Sequence[str] = ()
    ) -> "TicketData":
        """Load the tables in ``data_dir``, selecting all files if ``fragments`` is empty."""
        return cls(Tables(spark, data_dir), tuple(fragments))

    def is_selected(self) -> Column:
        """Return a predicate that matches rows from the selected files."""
        if not self.fragments:
            return lit(True)
        folder_matches = contains_any("folder", self.fragments)
        return (
            folder_matches | contains_any("source_file", self.fragments)
            if self.by_file_name
            else folder_matches
        )

    def whole_folders(self) -> "TicketData":
        """Return a copy that filters by folder name only, for audits where a partial folder would be misleading."""
        return replace(self, by_file_name=False)

    def parsed_once(self, scratch: TemporaryFolder) -> "TicketData":
        """Return a copy with parsed keys, dates and amounts materialized for reuse, and free-text columns dropped."""
        parsed_df = with_amounts(with_match_keys(self.records()))
        return replace(
            self,
            parsed=materialize_parquet(
                parsed_df.drop("pax_surname", "endorsement", "coupon_number"), scratch
            ),
        )

    def files(self) -> DataFrame:
        """Return one row per selected export, with its headers."""
        return self._exports("ticket_files").where(self.is_selected())

    def records(self) -> DataFrame:
        """Return all rows of the selected exports, with a ``has_data`` flag."""
        df = self._exports("ticket_records") if self.parsed is None else self.parsed
        return _add_missing_columns(df, has_data=has_data(TICKET_COLUMNS)).where(
            self.is_selected()
        )

    def data_rows(self) -> DataFrame:
        """Return the non-empty rows of the selected exports."""
        return self.records().where("has_data")

    def dictionary(self) -> DataFrame:
        """Return the mappings from raw headers to standard column names."""
        return self.tables.read("header_dictionary")

    def flagged(self) -> DataFrame:
        """Return the rows flagged by the detector."""
        return self._in_selected_folders(self.tables.read("flagged_rows"))

    def findings(self) -> DataFrame:
        """Return the raw rows of the detector's summary workbooks."""
        return self._in_selected_folders(self.tables.read("findings_rows"))

    def with_column_flags(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``has_<column>`` flags for each row's file, since nulls cannot distinguish missing from empty columns."""
        flags = audit_columns(
            standardize_headers(self.files(), FILE_KEYS, self.dictionary()),
            FILE_KEYS,
            columns,
        )
        return join_lookup(df, flags, FILE_KEYS).fillna(
            False, [f"has_{column}" for column in columns]
        )

    def _exports(self, name: str) -> DataFrame:
        return union_sources(
            tables.read(name) for tables in (self.tables, *self.additions)
        )

    def _in_selected_folders(self, df: DataFrame) -> DataFrame:
        if not self.fragments:
            return df
        return join_lookup(
            df, self.files().select("folder").distinct(), ["folder"], "left_semi"
        )
