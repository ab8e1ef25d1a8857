"""Incrementally update control totals and product names as sales files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, substring, to_json, unhex

from tabaudit.functions.aggregates import count_rows, totals
from tabaudit.functions.labels import latest_valid_name_aggs
from tabaudit.operators.cleaning import round_amounts
from tabaudit.plans.catalog import query
from tabaudit.plans.retail.model import MEASURES, PRODUCT_NAME_COLUMNS
from tabaudit.sources import storage
from tabaudit.sources.sinks import read_if_present, write_table
from tabaudit.sources.tables import DETAIL_AMOUNT_COLUMNS, DETAIL_TEXT_COLUMNS, Tables
from tabaudit.streaming.runner import catch_up, deduplicate_stream
from tabaudit.streaming.sinks import KeyedTable
from tabaudit.workspace import new_run_folder

SHA256_BYTES = 32
# Digests are incompressible, so they dominate the shuffle size. At this length, the probability of any collision
# among a trillion distinct lines is below 1e-14.
DIGEST_BYTES = 16
DIGEST_MARKER = "_DIGEST_BYTES"


def _resolve_digest_length(spark: SparkSession, out_dir: str) -> int:
    """Return the stream's original digest length. Changing it would break deduplication against existing state.

    New checkpoints record the length in a marker file. Checkpoints without one use full-length digests.
    """
    checkpoint_dir = f"{out_dir}/checkpoint"
    marker_path = f"{checkpoint_dir}/{DIGEST_MARKER}"
    if not storage.exists(spark, checkpoint_dir):
        storage.write_marker(spark, marker_path, str(DIGEST_BYTES))
    return int(storage.read_marker(spark, marker_path) or SHA256_BYTES)


def maintain_totals(lines: DataFrame, out_dir: str) -> DataFrame:
    """Update ``monthly_totals.parquet`` from a stream of sales lines, counting duplicate lines once."""
    # Adding 0 normalizes -0.0 to 0.0. The deduplication key is a prefix of the line's SHA-256 digest.
    content = struct(
        *DETAIL_TEXT_COLUMNS,
        *[(col(amount) + 0.0).alias(amount) for amount in DETAIL_AMOUNT_COLUMNS],
    )
    digest = substring(
        unhex(sha2(to_json(content), 256)),
        1,
        _resolve_digest_length(lines.sparkSession, out_dir),
    )
    distinct_df = deduplicate_stream(
        lines.select(digest.alias("digest"), "period", *MEASURES), ["digest"]
    )
    monthly_df = round_amounts(
        distinct_df.groupBy("period").agg(
            count_rows().alias("row_count"), *totals(MEASURES)
        ),
        MEASURES,
    )
    path = f"{out_dir}/monthly_totals.parquet"

    def overwrite_totals(batch_df: DataFrame, _batch_id: int) -> None:
        write_table(batch_df, path)

    catch_up(monthly_df, "complete", overwrite_totals, out_dir)
    return read_if_present(lines.sparkSession, path, monthly_df.schema)


def maintain_names(lines: DataFrame, out_dir: str) -> DataFrame:
    """Update the ``product_names`` table from a stream of sales lines. State is one small row per item code."""
    names_df = (
        lines.where("item_code IS NOT NULL")
        .groupBy("item_code")
        .agg(
            *latest_valid_name_aggs(
                PRODUCT_NAME_COLUMNS.candidates, PRODUCT_NAME_COLUMNS.period
            ),
            count_rows().alias("row_count"),
        )
    )
    table = KeyedTable(f"{out_dir}/product_names", ["item_code"], names_df.schema)
    catch_up(names_df, "update", table.upsert, out_dir)
    return table.read(lines.sparkSession)


@query
def stream_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly totals as sales files arrive, ignoring duplicate lines.

    Returns one row per month, aggregated over the distinct lines seen so far.
    """
    return maintain_totals(
        Tables(spark, data_dir).stream("pos_detail"),
        new_run_folder(spark, "stream_totals"),
    )


@query
def stream_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update product names as sales files arrive, without reprocessing earlier files.

    Returns one row per item code, with the name that a batch run over the same files would choose.
    """
    return maintain_names(
        Tables(spark, data_dir).stream("pos_detail"),
        new_run_folder(spark, "stream_names"),
    )
