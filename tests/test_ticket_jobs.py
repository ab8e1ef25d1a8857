"""Tests for ticket audits, families, cardinality estimates and currency inference, using synthetic tickets."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tabaudit.errors import CheckFailed
from tabaudit.operators.sketches import approx_cardinalities, approx_overlap
from tabaudit.plans.retail.detail_audits import approx_key_cardinalities
from tabaudit.plans.retail.detail_audits_sql import KEY_CARDINALITIES_SQL
from tabaudit.plans.tickets import (
    currency,
    detector_files,
    families,
    intake,
    repeats,
    tracing,
)
from tabaudit.plans.tickets.model import PERSONAL_DATA_DIR, TicketData
from tabaudit.plans.tickets.suite import AUDITS, AuditOptions, run_audits
from tabaudit.sources.tables import load
from tests.comparison import run_sql
from tests.support import (
    row_multiset,
    list_data_files,
    make_df,
    report,
    make_sheet_xml,
    workbook,
    write_input,
)


def reference_normalize_id(text):
    text = (text or "").strip()
    return (
        str(int(text.split(".")[0]))
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text)
        else text
    )


def read_ticket_records(data_dir):
    return pq.read_table(f"{data_dir}/ticket_records.parquet").to_pylist()


def brute_force_families(records):
    adjacency = defaultdict(set)
    for record in records:
        ticket, ticket_set = ("ticket", reference_normalize_id(record["tkt_num"])), (
            "set",
            reference_normalize_id(record["tkt_set_num"]),
        )
        if ticket[1] not in ("", "0"):
            adjacency[ticket].add(ticket)
            if ticket_set[1] not in ("", "0"):
                adjacency[ticket].add(ticket_set)
                adjacency[ticket_set].add(ticket)
    rows = set()
    for start in adjacency:
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        tickets = [key for kind, key in component if kind == "ticket"]
        rows |= {
            (ticket, min(tickets), len(tickets), len(component) - len(tickets))
            for ticket in tickets
        }
    return Counter(rows)


@pytest.fixture(scope="module")
def audited(spark, small_tables, tmp_path_factory):
    options = AuditOptions(str(tmp_path_factory.mktemp("audits")))
    return options, run_audits(TicketData.load(spark, small_tables), options).collect()


def test_suite_writes_reports_for_every_audit(audited):
    options, summary = audited
    assert {row.audit for row in summary} == set(AUDITS) and len(AUDITS) == 13
    for row in summary:
        report_rows = report(f"{options.out_dir}/reports/{row.audit}/{row.report}")
        assert (row.status, row.row_count) == ("ran", len(report_rows))


def test_reports_exclude_personal_data(audited, small_tables):
    out_dir = Path(audited[0].out_dir)
    report_text = "".join(
        file.read_text("utf-8") for file in (out_dir / "reports").rglob("*.json")
    )
    pii_cols = ("tkt_num", "tkt_set_num", "pax_surname", "endorsement")
    pii_values = {
        (record[column] or "").strip()
        for record in read_ticket_records(small_tables)
        for column in pii_cols
    }
    assert not [
        value
        for value in pii_values
        if len(value.strip("0")) > 5 and value in report_text
    ]
    assert list_data_files(out_dir / PERSONAL_DATA_DIR)


def test_suite_reruns_only_audits_affected_by_changed_option(
    spark, audited, small_tables
):
    out_dir = audited[0].out_dir
    files_before = list_data_files(f"{out_dir}/reports/intake")
    summary_df = run_audits(
        TicketData.load(spark, small_tables), AuditOptions(out_dir, sample_groups=1)
    )
    assert row_multiset(summary_df.where("status != 'skipped'"), "audit") == {
        ("samples",): 1
    }
    assert {
        row["groups"] for row in report(f"{out_dir}/reports/samples/groups_drawn")
    } == {1}
    assert list_data_files(f"{out_dir}/reports/intake") == files_before


def test_audits_filter_by_file_or_folder_name_case_insensitively(
    spark, odd_tables, out
):
    run_audits(
        TicketData.load(spark, odd_tables, ["PARTNER", "b_ledger"]),
        AuditOptions(out),
        ["intake"],
    )
    files = row_multiset(
        load(spark, odd_tables, "ticket_files"), "folder", "source_file"
    )
    assert {
        (row["folder"], row["source_file"])
        for row in report(f"{out}/reports/intake/files")
    } == {
        (folder, name)
        for folder, name in files
        if folder == "partner" or name == "b_LEDGER.xlsx"
    }
    with pytest.raises(CheckFailed, match="no ticket file"):
        run_audits(
            TicketData.load(spark, odd_tables, ["nowhere"]),
            AuditOptions(out),
            ["intake"],
        )


def test_conform_preserves_unmapped_columns_and_distinguishes_missing_from_empty(
    spark, out
):
    sheet = [["Tkt No", "Cabin", "psr_amt", "TKT NO"], ["007", " Y ", None, "008"]]
    raw_df = make_df(
        spark,
        "sheet_rows",
        [("tickets", "own/a.xlsx", 1, "tab", n, row) for n, row in enumerate(sheet, 1)],
    )
    records_df = intake.conform_ticket_sheets(
        raw_df, make_df(spark, "header_dictionary", [("d", "TKT NO", "tkt_num")]), out
    )
    (record,) = records_df.collect()
    assert (record.folder, record.source_file, record.ticket_key) == (
        "own",
        "a.xlsx",
        "7",
    )
    assert dict(record.other_columns) == {"Cabin": "Y", "tkt_num#4": "008"}
    standard_names = row_multiset(
        spark.read.parquet(f"{out}/ticket_headers.parquet"), "standard_name"
    )
    assert standard_names == {("tkt_num",): 2, ("Cabin",): 1, ("psr_amt",): 1}


def test_folder_overlap_is_empty_when_filter_matches_only_file_names(spark, odd_tables):
    assert not repeats.folder_overlap(TicketData.load(spark, odd_tables)).isEmpty()
    assert repeats.folder_overlap(
        TicketData.load(spark, odd_tables, [".xlsx"])
    ).isEmpty()


def test_profile_redacts_personal_data_in_unmapped_columns(spark):
    # Synthetic passenger data.
    sheet = [
        ["Passenger Name", "Document No", "Cabin"],
        ["Doe, Jö", "1234567890123", "Y"],
    ]
    raw_df = make_df(
        spark,
        "sheet_rows",
        [("tickets", "a.xlsx", 1, "tab", n, row) for n, row in enumerate(sheet, 1)],
    )
    profile_df = intake.profile_raw_columns(
        raw_df, make_df(spark, "header_dictionary", [])
    )
    assert row_multiset(
        profile_df, "header", "top_texts", "max_value", "max_length", "top_shapes"
    ) == Counter(
        [
            ("Passenger Name", None, None, 7, "A, A×1"),
            ("Document No", None, None, 13, "9×1"),
            ("Cabin", "Y×1", None, 1, "A×1"),
        ]
    )


def test_screening_matches_other_files_but_not_previous_version_of_same_file(
    spark, out
):
    def screen_file(name, *rows):
        sheet = enumerate([["tkt_num", "flight_no", "flight_date"], *rows], 1)
        raw_df = make_df(
            spark, "sheet_rows", [("tickets", name, 1, "tab", *row) for row in sheet]
        )
        return [
            tuple(row)
            for row in tracing.screen_exports(
                raw_df, dictionary_df, history_df, out
            ).collect()
        ]

    dictionary_df = make_df(spark, "header_dictionary", [])
    history_rows = [
        {"tkt_num": key, "flight_no": "X1", "flight_date": "45000"} for key in "123"
    ]
    history_df = make_df(spark, "ticket_records", history_rows)
    rows = [
        ["01", "X1", "2023-03-15"],
        ["1", "X9"],
        ["2.0", "X2", "2023-03-15 10:00"],
        ["3"],
        ["4"],
        [None, "X1"],
    ]
    assert (
        screen_file("own/a", *rows)
        == screen_file("own/a", *rows)
        == [("own/a", 6, 4, 1, 1, 1, 1)]
    )
    assert screen_file("own/b", ["4", " "], ["5"]) == [("own/b", 2, 2, 1, 0, 0, 1)]
    assert "psr_amt" in report(f"{out}/reports/missing_required")[0]["missing"]


def test_ingest_details_resolves_header_aliases_and_casts_types(spark, out):
    legacy_csv = 'TKT_SET_NUM, total amount ,Month,Total Amount(HKD)\n\né,9,2024-01,"1,200.5"\n s \n'.encode(
        "cp1252"
    )
    files = {
        "x/own/a_Duplicate_Details.csv": legacy_csv,
        "DUPLICATE_DETAILS.csv": b"",
        "b_duplicate_details.csv": b"\x81",
    }
    inbox = [
        (n, *file)
        for n, file in enumerate(
            [("x/own/a_Duplicate_Details.csv", b"Month\ngone"), *files.items()]
        )
    ]
    df = detector_files.ingest_details(
        make_df(spark, "inbox_files", [*inbox, (9, "other.csv", legacy_csv)]), out
    )
    expected = [("own", 2, "é", "2024-01", 1200.5), ("own", 3, "s", None, None)]
    assert row_multiset(
        df, "folder", "row_no", "duplicate_set_key", "flight_month", "amount"
    ) == Counter(expected)
    reports_dir = f"{out}/reports/detector_details"
    assert len(report(f"{reports_dir}/missing_columns")) == 6
    invalid_files = report(f"{reports_dir}/empty_files") + report(
        f"{reports_dir}/unreadable_files"
    )
    assert [row["file_id"] for row in invalid_files] == [2, 3]


def test_ingest_summaries_preserves_non_empty_rows_and_cell_positions(
    spark, tmp_path, out
):
    rate_bands_xml = make_sheet_xml([[" a", None, 2, " "], [], ["Grand Total"]])
    content = workbook(
        {"Notes": make_sheet_xml([[" "]]), "RATE RANGE 1": rate_bands_xml}
    )
    paths = [
        "own/x_Duplicate_Analysis.xlsx",
        "own/~$x_Duplicate_Analysis.xlsx",
        "own/tickets.xlsx",
    ]
    write_input(
        tmp_path / "inbox_files.parquet",
        "inbox_files",
        [(n, path, content) for n, path in enumerate(paths)],
    )
    df = detector_files.detector_summaries_ingest(spark, str(tmp_path))
    expected = [
        (2, 1, "rate range", 3, "a |  | 2"),
        (2, 3, "rate range", 1, "Grand Total"),
    ]
    assert row_multiset(
        df, "sheet_no", "row_no", "sheet_kind", "cell_count", "row_text"
    ) == Counter(expected)
    detector_files.ingest_summaries(make_df(spark, "inbox_files", []), out)
    assert report(f"{out}/reports/detector_summaries/found") == [
        {"workbooks": 0, "none_found": True}
    ]


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_families_match_brute_force_connected_components(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert row_multiset(
        families.ticket_families(spark, data_dir)
    ) == brute_force_families(read_ticket_records(data_dir))


def test_families_link_long_chains_but_not_placeholders_or_colliding_ticket_and_set_keys(
    spark,
):
    ticket_ids = Random(5).sample(range(1000, 1200), 200)
    edges = [
        (str(ticket), f"S{index + offset}")
        for index, ticket in enumerate(ticket_ids)
        for offset in (0, 1)
    ]
    edges += [
        ("1", "000"),
        ("2", "0"),
        ("0", "S0"),
        ("0", "T"),
        ("3", "T"),
        ("4", "3"),
        ("05.0", None),
        (None, "U"),
    ]
    records = [
        {"tkt_num": ticket, "tkt_set_num": ticket_set} for ticket, ticket_set in edges
    ]
    assert row_multiset(
        families.find_families(make_df(spark, "ticket_records", records))
    ) == brute_force_families(records)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_approx_key_cardinalities_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = {
        (row.is_total, row.period): row
        for row in approx_key_cardinalities(spark, data_dir).collect()
    }
    exact_counts = run_sql(KEY_CARDINALITIES_SQL, data_dir).to_pylist()
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["is_total"], row["period"]]
        assert estimate.row_count == row["row_count"]
        for column in ("stores", "codes", "key_count"):
            assert estimate[column] == pytest.approx(row[column], rel=0.02, abs=1)


def test_overlap_estimates_cover_every_pair_of_folders(spark, odd_tables):
    tickets = defaultdict(set)
    for record in read_ticket_records(odd_tables):
        if key := reference_normalize_id(record["tkt_num"]):
            tickets[record["folder"]].add(key)
    assert row_multiset(repeats.approx_folder_overlap(spark, odd_tables)) == Counter(
        (
            a,
            b,
            len(tickets[a]),
            len(tickets[b]),
            len(tickets[a] | tickets[b]),
            len(tickets[a] & tickets[b]),
        )
        for a, b in combinations(sorted(tickets), 2)
    )


def test_sketch_estimates_are_within_tolerance_at_high_cardinality(spark):
    ids_df = spark.range(3_000_000).selectExpr(
        "string(id DIV 1000000) AS source", "string(id % 1800000) AS id"
    )
    pairs = {
        (row.source_a, row.source_b): row
        for row in approx_overlap(ids_df, "source", "id").collect()
    }
    for pair, overlap in {
        ("0", "1"): 200_000,
        ("0", "2"): 800_000,
        ("1", "2"): 200_000,
    }.items():
        assert pairs[pair].union_ids == pytest.approx(2_000_000 - overlap, rel=0.015)
        assert pairs[pair].shared == pytest.approx(
            overlap, abs=0.01 * (2_000_000 - overlap)
        )
    total_row = (
        approx_cardinalities(ids_df, {"ids": ["id"]}, ["source"])
        .where("is_total")
        .first()
    )
    assert total_row.ids == pytest.approx(1_800_000, rel=0.025)


def test_currency_inference_meets_holdout_accuracy_thresholds(
    spark, medium_tables, out
):
    predictions_df = currency.infer_currencies(
        load(spark, medium_tables, "ticket_records"), out
    )
    assert predictions_df.where(
        "confidence IS NULL OR confidence NOT BETWEEN 0 AND 1"
    ).isEmpty()
    scores = report(f"{out}/reports/held_out_accuracy")
    non_hkd_scores = [score for score in scores if score["stated_ccy"] != "HKD"]
    for group, min_accuracy in ((scores, 0.98), (non_hkd_scores, 0.9)):
        assert (
            sum(score["correct"] for score in group)
            >= min_accuracy * sum(score["held_out"] for score in group)
            > 0
        )


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_tables):
    records_df = load(spark, odd_tables, "ticket_records")
    relabelled_df = records_df.withColumn(
        "collect_ccy", expr("if(row_no % 5 = 0, 'XXX', collect_ccy)")
    )
    columns = ("folder", "source_file", "row_no", "predicted_ccy", "confidence")
    predictions = row_multiset(currency.predict_currencies(records_df), *columns)
    assert (
        predictions
        and row_multiset(currency.predict_currencies(relabelled_df), *columns)
        == predictions
    )


def test_predictions_are_null_without_training_rows(spark):
    amounts = [
        (5, "HKD", "120", "120"),
        (6, " ", "1,200", "120"),
        (7, "HKD", "0", "120"),
        (8, None, "-1", "-1"),
    ]
    rows = [
        dict(zip(("row_no", "collect_ccy", "collected_tax", "remit_amount"), row))
        for row in amounts
    ]
    predictions_df = currency.predict_currencies(
        make_df(spark, "ticket_records", rows)
    ).drop("folder", "source_file")
    assert row_multiset(predictions_df) == Counter(
        [(5, "HKD", None, None), (6, None, None, None)]
    )
