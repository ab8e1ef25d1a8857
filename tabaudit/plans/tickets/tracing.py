"""Match departures from new exports and the detector's proposed adjustments against the full ticket history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count_if,
    explode,
    ifnull,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tabaudit.functions.aggregates import count_rows, totals
from tabaudit.functions.columns import first_match, alias_columns
from tabaudit.functions.numbers import to_number
from tabaudit.functions.text import trimmed
from tabaudit.operators.cleaning import round_amounts
from tabaudit.operators.joins import salted_join, merge_aggregates
from tabaudit.plans.catalog import publish, query
from tabaudit.plans.tickets.detector import DECISIONS, RUN_KEYS
from tabaudit.plans.tickets.intake import REQUIRED_COLUMNS, build_conformed_tables
from tabaudit.plans.tickets.model import (
    DEPARTURE_KEYS,
    PLACEHOLDER_KEY,
    Reports,
    TicketData,
    with_match_keys,
)
from tabaudit.sources.sinks import (
    read_partitions,
    replace_partitions,
    source_partition_key,
    write_json_reports,
)
from tabaudit.sources.tables import Tables
from tabaudit.workspace import (
    materialize,
    new_run_folder,
    scratch_folder,
    materialize_parquet,
)

NEW_EXPORTS_DIR = "new_exports"

# Join keys required in addition to the ticket key for each match type, from weakest to strongest.
JOIN_KEYS_BY_MATCH_TYPE = {
    "different_days": [],
    "same_day": ["flight_day"],
    "same_departure": ["flight_day", "flight"],
}


def screen_exports(
    raw_df: DataFrame, dictionary_df: DataFrame, history_df: DataFrame, out_dir: str
) -> DataFrame:
    """Load raw exports into ``out_dir/new_exports`` and count each export's tickets by match type.

    Tickets are matched against the history and all other stored exports. Reloading a file overwrites its rows, so
    it never matches itself. Audits read the stored exports as one of the ``additions`` to the history.
    """
    spark = raw_df.sparkSession
    exports_dir = f"{out_dir}/{NEW_EXPORTS_DIR}"
    tables = {
        name: df.select("*", source_partition_key("file_path"))
        for name, df in build_conformed_tables(raw_df, dictionary_df).items()
    }
    loaded_files_df = materialize(
        raw_df.selectExpr("source_file AS file_path").distinct()
    )
    for name in ("ticket_files", "ticket_records"):
        replace_partitions(
            tables[name],
            f"{exports_dir}/{name}.parquet",
            loaded_files_df.select(source_partition_key("file_path")),
        )
    exports_df = read_partitions(
        spark, f"{exports_dir}/ticket_records.parquet", tables["ticket_records"].schema
    )

    headers_by_file = (
        tables["ticket_headers"]
        .join(loaded_files_df, "file_path", "right")
        .groupBy("file_path")
    )
    missing_columns_df = headers_by_file.agg(
        array_except(lit(list(REQUIRED_COLUMNS)), collect_set("standard_name")).alias(
            "missing"
        )
    )
    with scratch_folder(spark) as scratch:
        inputs = exports_df.fillna("", "flight_day"), history_df.withColumn(
            "file_path", lit(None)
        )
        export_keys_df, history_keys_df = (
            with_match_keys(df).select("file_path", *DEPARTURE_KEYS) for df in inputs
        )
        departures_df = materialize_parquet(
            export_keys_df.union(history_keys_df)
            .where("ticket_key IS NOT NULL")
            .distinct(),
            scratch,
        )
        row_counts_df = exports_df.groupBy("file_path").agg(
            count_rows().alias("row_count")
        )
        file_stats_df = merge_aggregates(
            [row_counts_df, _count_ticket_matches(departures_df)], ["file_path"]
        ).join(loaded_files_df, "file_path")
        reports = {
            "screening": file_stats_df.fillna(0),
            "missing_required": missing_columns_df,
        }
        renamed_reports = {
            name: df.withColumnRenamed("file_path", "source_file")
            for name, df in reports.items()
        }
        return write_json_reports(renamed_reports, f"{out_dir}/reports")["screening"]


def _count_ticket_matches(departures_df: DataFrame) -> DataFrame:
    """Count each new file's tickets by their strongest cross-file match. History rows have a null ``file_path``."""
    key_arrays = array(
        *[
            array(*columns).cast("array<string>")
            for columns in JOIN_KEYS_BY_MATCH_TYPE.values()
        ]
    )
    match_keys_df = departures_df.select(
        "file_path", "ticket_key", explode(key_arrays).alias("detail")
    )
    source = ifnull("file_path", lit(""))
    grouped = match_keys_df.groupBy("ticket_key", "detail")
    shared_keys_df = grouped.agg(
        (F.min(source) != F.max(source)).alias("shared")
    ).where("shared")
    joined_df = salted_join(
        match_keys_df.where("file_path IS NOT NULL"),
        shared_keys_df,
        ["ticket_key", "detail"],
        "left",
    )
    match_strength = F.max(when(col("shared"), size("detail")))
    tickets_df = joined_df.groupBy("file_path", "ticket_key").agg(
        match_strength.alias("strength")
    )
    match_counts = {
        name: count_if(col("strength") == len(columns))
        for name, columns in reversed(JOIN_KEYS_BY_MATCH_TYPE.items())
    }
    agg_exprs = alias_columns(
        tickets=count_rows(), **match_counts, unseen=count_if(isnull("strength"))
    )
    return tickets_df.groupBy("file_path").agg(*agg_exprs)


def verify_adjustments(data: TicketData) -> Reports:
    """Check Adjust rows against records from all folders, returning ``evidence`` totals and row-level ``rows``."""
    day_keys = ["ticket_key", "flight_day"]
    has_ticket = ifnull(col("ticket_key") != PLACEHOLDER_KEY, lit(False))
    records_df = with_match_keys(replace(data, fragments=()).records())
    departures_df = materialize_parquet(
        records_df.groupBy(*DEPARTURE_KEYS)
        .agg(count_rows().alias("records"))
        .where(has_ticket)
    )
    multi_flight_days_df = (
        departures_df.groupBy(*day_keys)
        .agg(count_rows().alias("flights"))
        .where("flights > 1")
    )
    adjustments_df = with_match_keys(data.flagged()).where(
        trimmed("proposed_adjustment").startswith(DECISIONS["adjust"])
    )
    charges_df = materialize_parquet(
        adjustments_df.select(
            *RUN_KEYS,
            "row_no",
            *DEPARTURE_KEYS,
            to_number("total_amount").alias("amount"),
        )
    )
    evidence_rules = {
        "no_ticket": ~has_ticket,
        "not_found": isnull("records"),
        "repeated": col("records") > 1,
        "same_day": isnotnull("flights"),
    }
    joined_df = salted_join(
        charges_df,
        departures_df.join(multi_flight_days_df, day_keys, "left"),
        DEPARTURE_KEYS,
        "left",
    )
    classified_df = materialize_parquet(
        joined_df.select(
            *RUN_KEYS,
            "row_no",
            first_match(evidence_rules, "single").alias("evidence"),
            "amount",
        )
    )
    totals_df = classified_df.groupBy(*RUN_KEYS, "evidence").agg(
        count_rows().alias("row_count"), *totals(["amount"])
    )
    return {"evidence": round_amounts(totals_df, ["amount"]), "rows": classified_df}


@query
def new_ticket_export_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming exports for tickets that have already been recorded.

    Returns one row per new file, with ticket counts for same departure, same day, different days and unseen.
    """
    tables = Tables(spark, data_dir)
    raw_df = tables.sheets("tickets")
    dictionary_df = tables.read("header_dictionary")
    return screen_exports(
        raw_df,
        dictionary_df,
        tables.read("ticket_records"),
        new_run_folder(spark, "screening"),
    )


@query
def adjustment_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate how much of the proposed refund amount is supported by duplicate departure records.

    Returns one row per detector run and evidence type. A report lists each Adjust row's position, omitting the ticket.
    """
    return publish("adjustments", verify_adjustments(TicketData.load(spark, data_dir)))
