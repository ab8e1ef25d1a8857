"""Test that WARC files round-trip through the archive byte for byte. All pages and corruption are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, lit

from tabaudit.llm import warc
from tests.comparison import assert_same_table, run_sql
from tests.support import row_multiset, make_df, write_input

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, payload string, response string"
)
LARGE, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    *[
        (page_id, f"http://example.org/{page_id}", LARGE, "clash", "clash")
        for page_id in range(-2, 40)
    ],
    (50, None, SMALL),
    (51, "http://example.org/\r\nWARC-Type: revisit", SMALL),
    (52, "", None),
    (53, "", ""),
    (
        54,
        "http://example.org/é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 200_000,
    ),
]


def make_warc_record(record_type: bytes, content_type: bytes, block: bytes) -> bytes:
    header_template = (
        b"WARC/1.0\r\nwarc-type:  %s\r\nContent-Type: %s\r\ncontent-length: %d\r\n\r\n"
    )
    return (
        header_template % (record_type, content_type, len(block)) + block + b"\r\n\r\n"
    )


THIRD_PARTY_RECORDS = [
    make_warc_record(b"warcinfo", b"application/warc-fields", b"software: none\r\n"),
    make_warc_record(
        b"response",
        b"application/http",
        b"HTTP/1.0 200 OK\r\nX: \xe9\r\n\r\n\xff\x00\r\n\r\n\xfe",
    ),
    make_warc_record(b"resource", b"image/png", b"\xff\x00\r\n\r\n\xfe"),
    make_warc_record(b"request", b"application/http", b"GET / HTTP/1.0\n\n"),
]


@pytest.fixture
def crawl(tmp_path):
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (crawl_dir / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS * 30))
    )
    return str(crawl_dir)


def test_third_party_files_round_trip_with_deduplicated_payloads(crowded, crawl, out):
    warc.archive(warc.read_warc(crowded, crawl), out)
    assert crowded.read.parquet(f"{out}/payloads").count() == 3
    warc.write_warc(
        warc.restore(crowded, out).orderBy("file", "offset"), f"{out}/again"
    )
    files = sorted(Path(out, "again").glob("*.gz"))
    assert (
        b"".join(gzip.decompress(file.read_bytes()) for file in files)
        == b"".join(THIRD_PARTY_RECORDS) * 31
    )


@pytest.mark.parametrize(
    "damage", [lambda df: df.withColumn("payload", lit(b"?")), lambda df: df.limit(1)]
)
def test_restore_raises_on_corrupt_or_missing_payload(spark, crawl, out, damage):
    warc.archive(warc.read_warc(spark, crawl), out)
    spark.read.parquet(f"{out}/headers").write.parquet(f"{out}/damaged/headers")
    damage(spark.read.parquet(f"{out}/payloads")).write.parquet(
        f"{out}/damaged/payloads"
    )
    with pytest.raises(PySparkException, match="no longer holds"):
        warc.restore(spark, f"{out}/damaged").select("file").collect()


def test_read_warc_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS)[:-9])
    with pytest.raises(PySparkException, match="no complete WARC record"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_large_duplicate_payloads_become_revisits_of_max_id_and_rows_are_deduplicated(
    spark,
):
    rows = [
        (1, "u", LARGE),
        (2, "u", LARGE),
        (2, "u", LARGE),
        (3, "u", SMALL),
        (4, "u", SMALL),
        (None, "u", LARGE),
    ]
    records_df = warc.page_records(make_df(spark, PAGES_SCHEMA, rows))
    fields = map(warc.header_field, ["WARC-Record-ID", "WARC-Type", "WARC-Refers-To"])
    assert row_multiset(records_df.select(*fields, length("payload"))) == {
        ("<urn:page:1>", "revisit", "<urn:page:2>", 0): 1,
        ("<urn:page:2>", "response", None, 1000): 1,
        ("<urn:page:3>", "response", None, 999): 1,
        ("<urn:page:4>", "response", None, 999): 1,
    }


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_archived_pages_matches_reference_sql_on_edge_cases(crowded, tmp_path, pages):
    write_input(tmp_path / "pages.parquet", PAGES_SCHEMA, pages)
    assert_same_table(
        warc.archived_pages(crowded, str(tmp_path)).toArrow(),
        run_sql(warc.ARCHIVED_PAGES_SQL, tmp_path),
    )


def test_archived_pages_matches_reference_sql_on_pages_table(spark, small_tables):
    expected = run_sql(warc.ARCHIVED_PAGES_SQL, small_tables)
    assert_same_table(warc.archived_pages(spark, small_tables).toArrow(), expected)
