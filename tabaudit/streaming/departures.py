"""Detect duplicate departures as ticket files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, isnull, lit

from tabaudit.functions.columns import alias_columns
from tabaudit.operators.joins import union_sources
from tabaudit.plans.catalog import query
from tabaudit.plans.tickets.model import (
    DEPARTURE_KEYS,
    FILE_KEYS,
    PERSONAL_DATA_DIR,
    PLACEHOLDER_KEY,
    with_match_keys,
)
from tabaudit.sources.tables import Tables
from tabaudit.streaming.runner import catch_up, deduplicate_stream
from tabaudit.streaming.sinks import KeyedTable
from tabaudit.workspace import new_run_folder


def watch_departures(records: DataFrame, out_dir: str) -> DataFrame:
    """Upsert a finding for each ticket, flight and day with multiple rows, and return all findings so far.

    Streaming aggregations do not support distinct counts, and a set of files per departure could grow without
    bound. Instead, each departure is deduplicated per file and per folder, and the resulting rows are counted.
    """
    departures_df = (
        with_match_keys(records)
        .where(col("ticket_key") != PLACEHOLDER_KEY)
        .select(*DEPARTURE_KEYS, *FILE_KEYS)
    )
    sources_df = departures_df.withColumn(
        "source_file", explode(array("source_file", lit(None)))
    )
    count_aggs = alias_columns(
        row_count=count_if(isnull("folder")),
        folders=count("folder") - count("source_file"),
        files=count("source_file"),
    )
    duplicates_df = (
        union_sources(
            [
                departures_df.select(*DEPARTURE_KEYS),
                deduplicate_stream(sources_df, sources_df.columns),
            ]
        )
        .groupBy(*DEPARTURE_KEYS)
        .agg(*count_aggs)
        .where("row_count > 1")
    )
    findings = KeyedTable(
        f"{out_dir}/{PERSONAL_DATA_DIR}/repeat_departures",
        DEPARTURE_KEYS,
        duplicates_df.schema,
    )
    catch_up(duplicates_df, "update", findings.upsert, f"{out_dir}/{PERSONAL_DATA_DIR}")
    return findings.read(records.sparkSession)


@query
def stream_repeat_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate charges as ticket files arrive.

    Returns one row per ticket, flight and day with multiple records. Findings and state are stored as personal
    data.
    """
    return watch_departures(
        Tables(spark, data_dir).stream("ticket_records"),
        new_run_folder(spark, "stream_departures"),
    )
