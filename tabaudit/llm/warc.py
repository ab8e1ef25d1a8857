"""Read and write web archives (WARC, ISO 28500) as DataFrames, with a content-addressed store to deduplicate payloads.

A *record* is a row with binary ``header`` and ``payload`` columns. The header is everything before the payload,
including the HTTP header, so concatenating the two reproduces the record byte for byte.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    sha1,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabaudit.functions.aggregates import count_rows
from tabaudit.llm.corpus import deduplicate_by_key, or_empty
from tabaudit.operators.joins import join_lookup, salted_join
from tabaudit.sources.tables import load
from tabaudit.workspace import (
    eager_shuffle_cleanup,
    new_run_folder,
    materialize_parquet,
)

REVISIT_BYTES = 1000
FILE_RECORDS = 10_000
BATCH_BYTES = 4 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTENT_LENGTH_HEADER = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
HTTP_CONTENT_TYPE_HEADER = re.compile(rb"(?im)^content-type:[ \t]*application/http")
HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")

RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)
STORED_HEADERS_SCHEMA = "file string, offset long, header binary, payload_sha256 binary, record_sha256 binary"
STORED_PAYLOADS_SCHEMA = "payload_sha256 binary, payload binary"


def page_records(
    pages: DataFrame, revisit_bytes: int = REVISIT_BYTES, fetched_at: str = UNKNOWN_DATE
) -> DataFrame:
    """Build one WARC record per page from its ``page_id``, ``url`` and ``html``.

    Among pages with identical payloads of at least ``revisit_bytes``, the highest id becomes the response record
    and the rest become revisit records with no payload. Null html gives an empty payload, and html is never
    truncated. A null url becomes ``about:blank``, and line breaks in a url are percent-encoded. Ids are handled
    like document ids (:mod:`tabaudit.llm.corpus`), other columns are ignored, and empty input gives no records.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", or_empty("html")), "page_id", "html"
    )
    pages = pages.withColumn("payload", col("html").cast("binary"))
    large_pages = pages.where(length("payload") >= revisit_bytes)
    digests = materialize_parquet(
        large_pages.select("page_id", _sha256("payload").alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("response"), count_rows().alias("pages")
    )
    revisits = join_lookup(
        digests, groups.where("pages > 1"), ["digest"], "inner"
    ).where("page_id != response")
    joined = join_lookup(pages, revisits.select("page_id", "response"), ["page_id"])

    is_revisit = col("response").isNotNull()
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        length("payload"),
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": expr(
            r"replace(replace(ifnull(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Refers-To": _record_id("response"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (octet_length(http_header) + length(payload)).cast("string"),
    }
    header_lines = [
        concat(lit(f"{name}: "), value) for name, value in warc_fields.items()
    ]
    header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_header)
    return joined.select(
        header.cast("binary").alias("header"), payload.alias("payload")
    )


def write_warc(
    records: DataFrame, path: str, max_records_per_file: int = FILE_RECORDS
) -> None:
    """Write records to a new directory of WARC files, each compressed as a single gzip stream."""
    # Casting to string preserves the bytes, and the text writer only appends the line separator.
    content = records.select(concat("header", "payload").cast("string"))
    write_options = {
        "maxRecordsPerFile": max_records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    with eager_shuffle_cleanup(records.sparkSession):
        content.write.options(**write_options).text(
            path, compression="gzip", lineSep=RECORD_END.decode()
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, with their source ``file`` and uncompressed ``offset``.

    Each file is loaded into memory as stored (2 GB at most) and decompressed as a stream. A corrupt file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _record_batches(name, content.as_py())

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        parse_files, from_arrow_schema(RECORDS_SCHEMA)
    )


def archive(records: DataFrame, path: str) -> None:
    """Write :func:`read_warc` output to a new directory as all ``headers`` and deduplicated ``payloads``.

    Payloads are keyed by a SHA-256 computed here; the weaker digest declared in the header is not trusted.
    """
    hashed = records.select(*RECORDS_SCHEMA.names).withColumn(
        "payload_sha256", _sha256("payload")
    )
    tables = {
        "headers": hashed.withColumn(
            "record_sha256", _sha256(concat("header", "payload"))
        ).drop("payload"),
        "payloads": hashed.select("payload_sha256", "payload").distinct(),
    }
    with eager_shuffle_cleanup(records.sparkSession):
        for name, table in tables.items():
            table.write.option("compression", "zstd").parquet(f"{path}/{name}")


def restore(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the original records from an archive. Reading a record with missing or altered bytes fails the job."""
    headers = spark.read.schema(STORED_HEADERS_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(STORED_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    checksum_matches = _sha256(concat("header", "payload")) == col("record_sha256")
    error_message = format_string(
        "the archive no longer holds the record at byte %s of %s", "offset", "file"
    )
    joined = salted_join(headers, payloads, ["payload_sha256"], "left")
    return joined.where(assert_true(checksum_matches, error_message).isNull()).select(
        *RECORDS_SCHEMA.names
    )


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, returning null if it is missing or empty."""
    warc_header = substring_index(col("header").cast("string"), RECORD_END.decode(), 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        lit(""),
    )


def _sha256(content: Column | str) -> Column:
    return unhex(sha2(content, 256))


def _record_id(page_id_col: str) -> Column:
    return concat(lit("<urn:page:"), col(page_id_col).cast("string"), lit(">"))


def _page_id(field_name: str) -> Column:
    return regexp_extract(header_field(field_name), r"<urn:page:(-?\d+)>", 1).try_cast(
        "long"
    )


def _record_batches(name: str, content: bytes) -> Iterator[pa.RecordBatch]:
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    rows, buffered_bytes = [], 0
    for offset, header, payload in _split_records(name, stream):
        rows.append((name, offset, header, payload))
        buffered_bytes += len(header) + len(payload)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=RECORDS_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=RECORDS_SCHEMA)


def _split_records(name: str, stream: BinaryIO) -> Iterator[tuple[int, bytes, bytes]]:
    offset = 0
    while warc_header := stream.readline():
        while (
            warc_header.startswith(b"WARC/")
            and not warc_header.endswith(RECORD_END)
            and (line := stream.readline())
        ):
            warc_header += line
        length_match = CONTENT_LENGTH_HEADER.search(warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"{name} has no complete WARC record at byte {offset}")
        payload_start = (
            HTTP_HEADER_END.search(block).end()
            if HTTP_CONTENT_TYPE_HEADER.search(warc_header)
            else 0
        )
        yield offset, warc_header + block[:payload_start], block[payload_start:]
        offset += len(warc_header) + len(block) + len(RECORD_END)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages as WARC files, archive and restore them, and return each restored page's metadata."""
    run_dir = new_run_folder(spark, "web-archive")
    write_warc(page_records(load(spark, sf_dir, "pages")), f"{run_dir}/warc")
    archive(read_warc(spark, f"{run_dir}/warc"), run_dir)
    metadata = restore(spark, run_dir).select(
        _page_id("WARC-Record-ID").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        _page_id("WARC-Refers-To").alias("refers_to"),
    )
    records = materialize_parquet(metadata)
    responses = records.where("record_type = 'response'")
    payloads = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(salted_join(revisits, payloads, ["refers_to"], "left"))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
responses AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM responses
"""
