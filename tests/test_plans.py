"""Check physical plans for performance problems that small test data would not otherwise reveal."""

import re

import pytest

from tabaudit.operators import grouping
from tabaudit.operators.names import resolve_names
from tabaudit.plans.catalog import all_queries
from tabaudit.plans.retail.consolidation import consolidate, read_channel_mapping
from tabaudit.plans.retail.incremental import MonthlyAggregate
from tabaudit.plans.retail.model import PRODUCT_NAME_COLUMNS
from tabaudit.plans.tickets.intake import column_profile, header_renames
from tabaudit.plans.tickets.model import TicketData
from tabaudit.sources.tables import Tables, load
from tests.support import make_df


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def named_plan(spark, small_tables, plan_of):
    return lambda name: plan_of(all_queries()[name](spark, small_tables))


@pytest.fixture
def written_plans(spark, monkeypatch, capsys):
    """Capture the physical plan of each DataFrame written during the test, in write order."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write

    def write_spy(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write.fget(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return plans


def test_key_analysis_shuffles_large_table_once(
    spark, odd_tables, written_plans, monkeypatch
):
    monkeypatch.setattr(grouping, "SMALL_TABLE_BYTES", 0)
    all_queries()["key_analysis_report"](spark, odd_tables)
    assert len(re.findall(r"Exchange .*store_id", "".join(written_plans))) == 1


@pytest.mark.parametrize(("second_month", "merges"), [("2024-02", 0), ("2024-01", 1)])
def test_incremental_load_reaggregates_only_if_files_share_a_month(
    spark, out, written_plans, second_month, merges
):
    rows = [
        {"source_file": "a", "period": "2024-01"},
        {"source_file": "b", "period": second_month},
    ]
    MonthlyAggregate(spark, out).apply_load(make_df(spark, "pos_detail", rows))
    _file_months_plan, contributions_plan, aggregate_plan = written_plans
    assert (
        len(re.findall(r"Exchange .*store_id", aggregate_plan))
        == aggregate_plan.count("REBALANCE")
        == merges
    )
    assert contributions_plan.count("REBALANCE") == 1


def test_consolidation_shuffles_sales_once_without_python_udfs(
    spark, small_tables, plan_of
):
    plan = plan_of(
        consolidate(
            load(spark, small_tables, "pos_detail"),
            read_channel_mapping(spark, small_tables),
        )
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\((?:store_id|item_code)", plan)) == 1
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_resolve_names_hash_aggregates_before_sorting(spark, small_tables, plan_of):
    plan = plan_of(
        resolve_names(load(spark, small_tables, "pos_detail"), PRODUCT_NAME_COLUMNS)
    )
    assert plan.rindex("HashAggregate") > plan.rindex("Sort")


@pytest.mark.parametrize(
    "name", ["monthly_control_totals", "detail_month_coverage", "tax_outlier_context"]
)
def test_query_branches_share_one_scan(named_plan, name):
    assert named_plan(name).count("FileScan") == 1


def test_column_profile_scans_once_and_applies_top_k_limit_before_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(column_profile(TicketData.load(spark, small_tables)))
    assert plan.count("FileScan") == 1 and re.search("WindowGroupLimit .*Partial", plan)


def test_unpivot_does_not_shuffle(named_plan):
    plan = named_plan("wide_to_long")
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(named_plan):
    assert "ReadSchema: struct<period:string>" in named_plan("date_dimension")
    assert re.search(
        r"PushedFilters: .*EqualTo\(dataset,detail\).*\(row_no,10\)",
        named_plan("detail_header_match"),
    )
    assert "PushedFilters: [In(category" in named_plan("delivery_part_plan")


def test_header_audit_reads_no_data_rows(spark, small_tables):
    assert not [
        file
        for file in header_renames(TicketData.load(spark, small_tables)).inputFiles()
        if "records" in file
    ]


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("consolidate_monthly", "pos_detail", 2),
        ("consolidate_deduplicated", "pos_detail", 2),
        ("star_schema_export", "pos_detail", 2),
        ("detail_to_sku_delivery", "pos_detail", 2),
        ("key_analysis_report", "pos_detail", 1),
        ("delivery_gate", "delivered_rows", 3),
        ("ticket_detection_holes", "ticket_records", 1),
        ("ticket_leading_zero_audit", "ticket_records", 1),
        ("ticket_audit_suite", "ticket_records", 2),
    ],
)
def test_job_and_reports_stay_within_large_table_scan_limit(
    spark, odd_tables, monkeypatch, name, table, most
):
    original_read = Tables.read
    rows_read = spark.sparkContext.accumulator(0)
    row_count = load(spark, odd_tables, table).count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_spy(tables, table_name):
        df = original_read(tables, table_name)
        return df.mapInArrow(count_rows, df.schema) if table_name == table else df

    monkeypatch.setattr(Tables, "read", read_spy)
    all_queries()[name](spark, odd_tables).collect()
    assert row_count <= rows_read.value <= most * row_count
