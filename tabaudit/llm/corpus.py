"""Shared input preparation for the operators that compare documents.

Each id identifies one document. Rows with a null id cannot be reported on and are dropped. Rows with the same id
are deduplicated, keeping the one whose text sorts last. Null text is treated as an empty string. Other columns
are ignored, so their names cannot cause collisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
)

from tabaudit.functions.aggregates import count_rows, sum_counts
from tabaudit.operators.joins import join_lookup
from tabaudit.workspace import scratch_folder, materialize_parquet


def or_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(column, lit("")).alias(column)


def wrap_rows(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the key and nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(col(key).cast("long").alias(key), struct("*").alias("row"))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per non-null key. Only keys are shuffled unless duplicates exist."""
    keyed_df = df.where(col(key).isNotNull())
    if (
        keyed_df.groupBy(key)
        .agg(count_rows().alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return keyed_df
    window = Window.partitionBy(key).orderBy(
        col("row")[order_by].desc(), col("row").cast("string")
    )
    return (
        wrap_rows(keyed_df, key)
        .withColumn("place", row_number().over(window))
        .where("place = 1")
        .select("row.*")
    )


def documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, deduplicated by ``doc_id``."""
    return deduplicate_by_key(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), or_empty("text"), *extra_cols
        )
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.select(sum_counts(octet_length("text"))).first()[0]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``original`` for each document that duplicates one with a smaller id.

    Texts are compared by SHA-256 digest to avoid shuffling them.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        digest = unhex(sha2("text", 256)).alias("digest")
        digests = materialize_parquet(
            docs.select(
                "doc_id", octet_length("text").cast("long").alias("n_bytes"), digest
            ),
            scratch,
        )
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("original"), count_rows().alias("members")
        )
        members = join_lookup(
            digests, groups.where("members > 1").drop("members"), ["digest"], "inner"
        )
        return materialize_parquet(members.where("doc_id != original").drop("digest"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id``, preserving all columns of ``docs``."""
    return join_lookup(
        wrap_rows(docs), excluded_docs.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")
