"""Audit duplicate tickets within ticket sets, across folders, and between the old and new systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from tabaudit.functions.aggregates import sum_count_columns
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.numbers import to_number
from tabaudit.functions.text import contains_any
from tabaudit.operators.aggregation import cardinalities, value_counts
from tabaudit.operators.cleaning import clean_columns
from tabaudit.operators.duplicates import classify_groups, key_ambiguity
from tabaudit.operators.joins import merge_aggregates
from tabaudit.operators.overlap import classify_overlap, join_source_metrics
from tabaudit.operators.sketches import approx_overlap
from tabaudit.plans.catalog import publish, query
from tabaudit.plans.tickets.model import (
    DEPARTURE_KEYS,
    FILE_KEYS,
    Reports,
    TicketData,
    with_match_keys,
)
from tabaudit.workspace import materialize_parquet

ROUTE = ("flight_dep_station", "flight_arr_station")
OVERLAP_CLASSES = ["same_departure", "same_day", "different_days"]

# File name substrings that identify each source system.
OLD_SYSTEM, NEW_SYSTEM = ("legacy",), ("ledger",)

# Exclusive bounds, in days, for a plausible transfer gap.
GAP_RANGE = (-1, 40)


def detection_holes(data: TicketData) -> Reports:
    """Report detection errors caused by processing files with and without a coupon column separately.

    Tickets are never compared across the two file types. Matching on ticket and flight without the date, or on
    ticket set without the flight, flags separate departures as duplicates.
    """
    group_keys = ["folder"]
    keyed_df = with_match_keys(
        data.with_column_flags(data.data_rows(), ["coupon_number"])
    )
    df = materialize_parquet(
        keyed_df.select(*group_keys, "has_coupon_number", "set_key", *DEPARTURE_KEYS)
    )
    has_coupon = col("has_coupon_number")
    no_coupon_df = df.where(~has_coupon & (col("flight") != ""))
    ticketed_df = df.where("ticket_key IS NOT NULL")
    aggregates = [
        df.groupBy(*group_keys).agg(
            *alias_columns(
                coupon_rows=count_if(has_coupon), plain_rows=count_if(~has_coupon)
            )
        ),
        key_ambiguity(
            df,
            ["ticket_key"],
            ["has_coupon_number"],
            group_keys,
            "tickets",
            "split_tickets",
        ).drop("tickets"),
        key_ambiguity(
            no_coupon_df,
            ["ticket_key", "flight"],
            ["flight_day"],
            group_keys,
            "ticket_flights",
            "multi_day_ticket_flights",
        ),
        key_ambiguity(
            ticketed_df,
            ["set_key"],
            ["flight", "flight_day"],
            group_keys,
            "ticket_sets",
            "multi_flight_sets",
        ),
    ]
    files = data.with_column_flags(data.files().select(*FILE_KEYS), ["coupon_number"])
    return {
        "holes": merge_aggregates(aggregates, group_keys).fillna(0),
        "files_without_coupon": files.where(~has_coupon).select(*FILE_KEYS),
    }


def folder_overlap(data: TicketData) -> DataFrame:
    """Count shared tickets per folder pair, by whether they match on departure, day or route."""
    df = clean_columns(with_match_keys(data.whole_folders().records()), ROUTE)
    pairs = classify_overlap(df, "folder", "ticket_key", "flight", "flight_day", ROUTE)
    ticket_counts = cardinalities(df, {"tickets": "ticket_key"}, ["folder"])
    return join_source_metrics(pairs, ticket_counts, "folder").select(
        "folder_a", "folder_b", "tickets_a", "tickets_b", *pairs.columns[2:]
    )


def system_overlap(
    data: TicketData, old: Sequence[str] = OLD_SYSTEM, new: Sequence[str] = NEW_SYSTEM
) -> DataFrame:
    """Count tickets in both systems by overlap class. ``old`` and ``new`` are each system's file name substrings."""
    records = data.records().where(contains_any("source_file", [*old, *new]))
    keyed_df = with_match_keys(records).withColumn(
        "is_old", contains_any("source_file", old)
    )
    return (
        classify_overlap(keyed_df, "is_old", "ticket_key", "flight", "flight_day")
        .agg(*sum_count_columns(["shared", *OVERLAP_CLASSES]))
        .unpivot("shared", OVERLAP_CLASSES, "overlap_class", "tickets")
        .selectExpr(
            "overlap_class", "tickets", "try_divide(tickets, shared) AS ticket_share"
        )
    )


def set_classes(data: TicketData) -> DataFrame:
    """Classify each folder's multi-row ticket sets as duplicates, connections or independent departures."""
    classes = classify_groups(
        with_match_keys(data.records()), "set_key", "flight", "flight_day", ["folder"]
    )
    return classes.toDF(*[column.replace("group", "set") for column in classes.columns])


def gap_histogram(data: TicketData) -> DataFrame:
    """Count rows by folder and whole days since the inbound flight, preferring ``gap_scheduled`` if a file has it."""
    df = data.with_column_flags(data.records(), ["gap_scheduled", "gap_flown"])
    raw_gap = when(col("has_gap_scheduled"), col("gap_scheduled")).when(
        col("has_gap_flown"), col("gap_flown")
    )
    gap, (low, high) = col("gap"), GAP_RANGE
    gaps = df.withColumn("gap", to_number(raw_gap)).where((gap > low) & (gap < high))
    return value_counts(
        gaps.withColumn("gap_days", gap.cast("int")), ["gap_days"], ["folder"]
    )


@query
def ticket_detection_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify potential false negatives and false positives in the duplicate detector's matching rules.

    One row per folder, counting tickets split between files with and without coupons, and match keys that span
    multiple departures.
    """
    return publish("detection_holes", detection_holes(TicketData.load(spark, data_dir)))


@query
def ticket_folder_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges across folders, which a per-folder detector misses.

    One row per pair of folders that share tickets. ``route_only`` counts likely codeshares: same day and route,
    but a different flight number.
    """
    return publish(
        "folder_overlap",
        {"folder_pairs": folder_overlap(TicketData.load(spark, data_dir))},
    )


@query
def approx_folder_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ticket overlap between folders in a single inexpensive pass.

    One row per pair of folders, computed from sketches with a standard error of about 0.3%.
    """
    pairs = approx_overlap(
        with_match_keys(TicketData.load(spark, data_dir).records()),
        "folder",
        "ticket_key",
    )
    return pairs.toDF(*[column.replace("ids", "tickets") for column in pairs.columns])


@query
def ticket_system_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges from the period when both tax systems were in use.

    Three rows, classifying the tickets present in both systems as same departure, same day or different days.
    """
    return publish(
        "system_overlap", {"classes": system_overlap(TicketData.load(spark, data_dir))}
    )


@query
def ticket_set_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a shared ticket set reliably indicates a duplicate.

    One row per folder and class of multi-row set: duplicate, connection or independent.
    """
    return set_classes(TicketData.load(spark, data_dir))


@query
def transfer_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many passengers were in same-day transit and therefore tax-exempt.

    One row per folder and whole number of days since the inbound flight, from 0 to 39.
    """
    return gap_histogram(TicketData.load(spark, data_dir))
