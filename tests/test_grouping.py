"""Test that aggregations on large tables scale their partition count with row count. All sales data is synthetic."""

import re
from collections import Counter

import pytest

from tabaudit.operators import grouping
from tabaudit.operators.duplicates import count_copies, deduplicate_exact
from tabaudit.operators.joins import ROWS_PER_TASK_SETTING
from tabaudit.plans.retail.detail_audits import analyse_keys
from tabaudit.plans.retail.detail_audits_sql import KEY_ANALYSIS_REPORT_SQL
from tabaudit.sources.tables import load
from tests.comparison import assert_same_table, run_sql
from tests.support import row_multiset, make_df, write_input


@pytest.mark.parametrize("hot_copies", [0, 500])
def test_dedup_bounds_partition_size_and_preaggregates_only_hot_rows(
    spark, tmp_path, monkeypatch, capsys, hot_copies
):
    session = spark.newSession()
    path = tmp_path / "50% of lines.parquet"
    session.conf.set(ROWS_PER_TASK_SETTING, "200")
    monkeypatch.setattr(grouping, "SMALL_TABLE_BYTES", 0)
    rows = [
        (str(n % 700) if n % 99 else None, [0.0, -0.0, None][n % 3], f"file {n}")
        for n in range(1000)
    ]
    rows += [("hot", None, "file")] * hot_copies
    write_input(path, "code string, net double, source_file string", rows)
    counts_df = deduplicate_exact(session.read.parquet(str(path)), ["source_file"])
    counts_df.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == [str(len(rows) // 50)]
    assert plan.count("Exchange") == 1 + bool(hot_copies)
    assert row_multiset(counts_df) == Counter(
        (*row, count) for row, count in Counter(row[:2] for row in rows).items()
    )


def test_rollup_uses_smaller_partitions_and_repartitions_hot_key_rows_by_all_columns(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    path = tmp_path / "lines.parquet"
    session.conf.set(ROWS_PER_TASK_SETTING, "400")
    monkeypatch.setattr(grouping, "SMALL_TABLE_BYTES", 0)
    rows = [(str(n % 400) if n % 5 else None, float(n)) for n in range(1000)]
    write_input(path, "code string, net double", rows)
    code_rollup = grouping.Rollup(["code"], [lambda df: count_copies(df, ["code"])])
    counts_df = deduplicate_exact(session.read.parquet(str(path)), [], then=code_rollup)
    counts_df.explain()
    partition_specs = re.findall(
        r"hashpartitioning\((.*)\), REPARTITION_BY_NUM",
        re.sub(r"#\d+", "", capsys.readouterr().out),
    )
    assert partition_specs == ["code, 20", "code, net, 8"]
    assert dict(counts_df.collect()) == Counter(code for code, _ in rows)


@pytest.mark.parametrize("small_bytes", [0, grouping.SMALL_TABLE_BYTES])
def test_key_analysis_handles_nulls_duplicates_and_hot_keys(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(grouping, "SMALL_TABLE_BYTES", small_bytes)
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "400")
    amounts = [0.0, -0.0, None, 1.25, -7.5]
    rows = [
        {"store_id": str(n % 40), "spec": str(n % 3), "net": amounts[n % 7 % 5]}
        for n in range(300)
    ]
    rows += [{"spec": str(n % 70), "net": amounts[n % 4]} for n in range(200)]
    rows += [{"store_id": "", "period": "2024-01", "net": 0.1}] * 150
    write_input(
        tmp_path / "pos_detail.parquet",
        "pos_detail",
        [row | {"source_file": "a"} for row in rows],
    )
    report_df = analyse_keys(load(session, str(tmp_path), "pos_detail"))
    assert_same_table(
        report_df.toArrow(), run_sql(KEY_ANALYSIS_REPORT_SQL, str(tmp_path))
    )


def test_key_analysis_returns_zero_counts_and_null_sizes_for_empty_input(
    spark, tmp_path
):
    write_input(tmp_path / "pos_detail.parquet", "pos_detail", [])
    for detail_df in (
        make_df(spark, "pos_detail", []),
        load(spark, str(tmp_path), "pos_detail"),
    ):
        assert row_multiset(analyse_keys(detail_df)) == {(0,) * 14 + (None,) * 3: 1}
