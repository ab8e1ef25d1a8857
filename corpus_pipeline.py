"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate and tokenise.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the reference tables ``labels`` and ``benchmark``.
All but the last preserve the input columns, including extra columns of any name. Stages drop rows with a null id,
deduplicate by id, process texts without truncation, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size

from tabaudit.llm.bpe import Vocabulary, round_trip
from tabaudit.llm.corpus import deduplicate_by_key, exclude_documents
from tabaudit.llm.decontamination import find_contamination
from tabaudit.llm.jaccard import find_similar_groups
from tabaudit.llm.lines import remove_repeated_lines
from tabaudit.llm.quality import classify, select_trusted_ids
from tabaudit.sources.tables import load
from tabaudit.workspace import eager_shuffle_cleanup, new_run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    predictions = classify(docs, select_trusted_ids(load(spark, sf_dir, "labels")))
    return exclude_documents(deduplicate_by_key(docs), predictions.where("NOT keep"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, update ``n_chars`` and drop documents that become blank as a result."""
    cleaned = remove_repeated_lines(docs).where(r"n_removed = 0 OR text RLIKE r'\S'")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", char_length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Documents with null text or no words are always kept."""
    return exclude_documents(
        deduplicate_by_key(docs),
        find_similar_groups(docs).where("doc_id != component_id"),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null text or no words are kept."""
    contamination = find_contamination(docs, load(spark, sf_dir, "benchmark"))
    return exclude_documents(
        deduplicate_by_key(docs), contamination.where("size(hit_words) > 0")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the token ``ids``, the ``decoded`` text and ``n_tokens``. Null text yields no tokens."""
    return round_trip(deduplicate_by_key(docs), Vocabulary()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to shared storage and read back by the next stage."""
    run_dir = new_run_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with eager_shuffle_cleanup(spark):
            result.write.option("compression", "zstd").parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs
