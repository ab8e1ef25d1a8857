"""Check that streaming matches batch results regardless of arrival order, batch size or a failed micro-batch."""

import os
import time
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabaudit.sources.tables import Tables
from tabaudit.streaming import departures, runner, sales
from tabaudit.streaming.departures_sql import STREAM_REPEAT_DEPARTURES_SQL
from tabaudit.streaming.sales_sql import (
    STREAM_DEDUPLICATED_TOTALS_SQL,
    STREAM_PRODUCT_NAMES_SQL,
)
from tabaudit.streaming.sinks import KeyedTable
from tests.comparison import assert_same_table, run_sql
from tests.support import row_multiset, list_data_files, make_df, write_input

STREAMS = {
    "totals": (
        sales,
        sales.maintain_totals,
        "pos_detail",
        STREAM_DEDUPLICATED_TOTALS_SQL,
    ),
    "names": (sales, sales.maintain_names, "pos_detail", STREAM_PRODUCT_NAMES_SQL),
    "departures": (
        departures,
        departures.watch_departures,
        "ticket_records",
        STREAM_REPEAT_DEPARTURES_SQL,
    ),
}


def stopping_after_the_write(stream, mode, sink, out_dir):
    def write_then_fail(batch_df, batch_id):
        sink(batch_df, batch_id)
        raise InterruptedError

    runner.catch_up(stream, mode, write_then_fail, out_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, odd_tables, tmp_path, out, monkeypatch, name
):
    module, run_stream, table_name, sql = STREAMS[name]
    source_table = pq.read_table(f"{odd_tables}/{table_name}.parquet")
    shuffled_indices = Random(4).sample(range(len(source_table)), len(source_table))
    input_dir = tmp_path / f"{table_name}.parquet"
    input_dir.mkdir()
    # Use few state partitions: each is a RocksDB instance that must be opened on every restart.
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "2")

    def add_file_and_run(part):
        pq.write_table(
            source_table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )
        # Backdate each file's modification time to a year before the previous file's.
        os.utime(input_dir / f"{part}.parquet", (0, time.time() - part * 365 * 86400))
        return run_stream(
            Tables(spark, str(tmp_path)).stream(table_name, files_per_batch=1), out
        )

    add_file_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(module, "catch_up", stopping_after_the_write)
        add_file_and_run(1)
    assert_same_table(add_file_and_run(2).toArrow(), run_sql(sql, odd_tables))
    assert all(
        spark.conf.get(setting, None) is None for setting in runner.STATE_SETTINGS
    )


@pytest.mark.parametrize(("marked", "digest_bytes"), [(True, 16), (False, 32)])
def test_resent_rows_are_deduplicated_using_original_digest_format(
    spark, tmp_path, out, marked, digest_bytes
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    if not marked:
        os.makedirs(f"{out}/checkpoint")

    def add_file_and_run(name, records):
        rows = [record | {"source_file": name} for record in records]
        write_input(
            tmp_path / "pos_detail.parquet" / f"{name}.parquet", "pos_detail", rows
        )
        totals_df = sales.maintain_totals(
            Tables(spark, str(tmp_path)).stream("pos_detail"), out
        )
        return row_multiset(totals_df, "period", "row_count", "net")

    # Synthetic records that differ only in which fields are null, empty or zero.
    records = [
        {},
        {"city": ""},
        {"company": ""},
        {"net": 0.0},
        {"net": 2.5},
        {"net": 2.5, "discount": 0.0},
    ]
    assert add_file_and_run("first", records * 2) == {(None, 6, 5.0): 1}
    assert add_file_and_run("empty", []) == {(None, 6, 5.0): 1}
    resent_records = [*records, {"net": -0.0}, {"period": "", "net": 2.5}]
    assert add_file_and_run("resent", resent_records) == {
        (None, 6, 5.0): 1,
        ("", 1, 2.5): 1,
    }

    operators_df = spark.read.format("state-metadata").load(f"{out}/checkpoint")
    operator_id = operators_df.where("operatorName = 'dedupe'").first().operatorId
    state_df = spark.read.format("statestore").load(
        f"{out}/checkpoint", operatorId=operator_id
    )
    assert row_multiset(state_df.selectExpr("length(key.digest)")) == {
        (digest_bytes,): 7
    }


def test_upsert_writes_only_changed_rows_until_compaction(spark, out):
    initial_df = make_df(
        spark, "key string, value int", [(str(number), number) for number in range(40)]
    )
    table = KeyedTable(out, ["key"], initial_df.schema, compact_after=3)
    expected = dict(initial_df.collect())
    assert table.read(spark).collect() == []
    table.upsert(initial_df, 0)
    files_before = list_data_files(out)
    for batch_id in (1, 2, 3, 3, 4):
        table.upsert(
            make_df(
                spark,
                "key string, value int",
                [("7", -batch_id), (f"new{batch_id}", 0)],
            ),
            batch_id,
        )
        expected |= {"7": -batch_id, f"new{batch_id}": 0}
        assert dict(table.read(spark).collect()) == expected
    assert files_before <= list_data_files(out)
    assert row_multiset(spark.read.parquet(out), "batch_id") == {
        (0,): 40,
        (1,): 2,
        (2,): 2,
        (3,): 43,
        (4,): 2,
    }
    assert not [file for file in table.read(spark).inputFiles() if "batch_id=0" in file]
