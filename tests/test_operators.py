"""Compare operators with plain Python results, mostly using a session that forces the large-data code paths."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tabaudit.errors import CheckFailed, LayoutError
from tabaudit.operators import cleaning, joins, ordering, ranking, reconcile, reshape
from tabaudit.operators.components import _collapse_chunks, connected_components
from tabaudit.operators.coverage import check_domain
from tabaudit.operators.duplicates import detect_grain_anomalies
from tabaudit.operators.quality import blank_key_impact
from tests.support import row_multiset, make_df

SKEWED_SCHEMA = "key string, position bigint, value bigint"


def make_skewed_rows(count=300):
    """Return ``(key, position, value)`` rows, about half with one hot key and some with a null key."""
    rng = Random(1)
    return [
        (rng.choice(["hot"] * 3 + ["a", "b", None]), 3 * n, rng.randrange(40))
        for n in range(count)
    ]


def group_rows_by_key(rows):
    return {
        key: [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    }


@pytest.fixture
def skewed(strained):
    return make_df(strained, SKEWED_SCHEMA, make_skewed_rows())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(strained, how):
    labels = {"hot": "H", None: "N", "rare": "R", "unused": "U"}
    rows = [*make_skewed_rows(), ("rare", 1, 1), ("rare and unlisted", 2, 2)]
    lookup_df = make_df(strained, "key string, label string", list(labels.items()))
    joined_df = joins.join_lookup(
        make_df(strained, SKEWED_SCHEMA, rows), lookup_df, ["key"], how
    )
    expected_rows = [
        row
        for row in rows
        if how == "left" or (row[0] in labels) != (how == "left_anti")
    ]
    assert row_multiset(joined_df) == Counter(
        (*row, labels.get(row[0])) if how in ("left", "inner") else row
        for row in expected_rows
    )


def test_salting_spreads_duplicate_rows_across_partitions(strained):
    df = strained.range(600, numPartitions=6).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    joined_df = joins.join_lookup(
        df, strained.range(-1, 600).selectExpr("id AS key", "-id AS label"), ["key"]
    )
    partition_counts = row_multiset(joined_df.select("label", spark_partition_id()))
    # Duplicates get one salt per input partition, and two of the six salts hash to the same shuffle partition.
    assert sorted(
        count for (label, _), count in partition_counts.items() if label == 1
    ) == [50, 50, 50, 50, 100]


def test_salting_scales_to_thousands_of_hot_keys(strained):
    df = strained.range(3000 * 64, numPartitions=4).selectExpr("id % 3000 AS key")
    joined_df = joins.join_lookup(
        df, strained.range(3000).selectExpr("id AS key", "-id AS label"), ["key"]
    )
    partition_counts = row_multiset(joined_df.select("label", spark_partition_id()))
    assert (
        partition_counts.total() == 3000 * 64
        and Counter(partition_counts.values())[64] < 30
    )


@pytest.mark.parametrize("listed", [0, 3, cleaning.MAX_FILTER_VALUES + 1])
def test_allowlist_of_any_size_returns_each_matching_row_once(strained, listed):
    allowed_df = make_df(
        strained, "id bigint", [(None,), *[(2 * n,) for n in range(listed)]] * 2
    )
    df = make_df(strained, "id bigint", [(None,), *[(n,) for n in range(500)]])
    assert row_multiset(
        cleaning.filter_allowed_values(df, "id", allowed_df)
    ) == Counter((2 * n,) for n in range(listed))


def test_rows_are_numbered_within_groups_across_partitions(skewed):
    numbered_df = ranking.number_rows(
        skewed, [desc("value"), "position"], ["key"], size="size"
    )
    assert row_multiset(numbered_df, "position", "line_no", "size") == Counter(
        (row[1], line_no, len(rows))
        for rows in group_rows_by_key(make_skewed_rows()).values()
        for line_no, row in enumerate(
            sorted(rows, key=lambda row: (-row[2], row[1])), 1
        )
    )


def test_rows_are_numbered_globally_across_partitions(skewed):
    numbered_df = ranking.number_rows(skewed, ["position"])
    assert row_multiset(numbered_df, "position", "line_no") == Counter(
        (3 * n, n + 1) for n in range(300)
    )


def test_top_rows_is_exact_for_large_k(strained):
    top_df = ranking.top_rows(
        strained.range(5000).selectExpr("id", "id % 2 AS key"), ["id"], 1200, ["key"]
    )
    assert row_multiset(top_df, "id", "rank") == Counter(
        (n, n // 2 + 1) for n in range(2400)
    )


def test_upper_median(skewed):
    medians = {
        key: sorted(row[2] for row in rows)[len(rows) // 2]
        for key, rows in group_rows_by_key(make_skewed_rows()).items()
    }
    assert (
        dict(
            ranking.upper_median(
                skewed, "value", "position", ["key"], "median"
            ).collect()
        )
        == medians
    )


def test_head_per_source_spans_blocks_and_flags_truncation(skewed):
    head_df = ordering.head_per_source(skewed, ["key"], "position", 70, block_rows=50)
    assert row_multiset(head_df, "position", "line_no", "truncated") == Counter(
        (row[1], line_no, len(rows) > 70)
        for rows in group_rows_by_key(make_skewed_rows()).values()
        for line_no, row in enumerate(rows[:70], 1)
    )


def test_check_order_detects_violations_across_block_boundaries(skewed):
    violations_df = ordering.check_order(
        skewed, ["key"], ["position"], ["value"], block_rows=10
    )
    assert row_multiset(
        violations_df, "position", "fault", "previous_position"
    ) == Counter(
        (row[1], "duplicate" if row[2] == prev_row[2] else "out_of_order", prev_row[1])
        for rows in group_rows_by_key(make_skewed_rows()).values()
        for prev_row, row in pairwise(rows)
        if row[2] <= prev_row[2]
    )


def test_assign_parts_never_splits_a_month_even_above_row_cap(spark):
    month_sizes = {"m1": 6, "m2": 6, "m3": 6, "m4": 12, "m5": 1}
    df = make_df(
        spark, "period string", [(month,) for month in Counter(month_sizes).elements()]
    )
    plan = (
        ordering.assign_parts(df, "period", [10, 13])
        .orderBy("row_cap", "period")
        .collect()
    )
    assert [
        part
        for part, _ in groupby(
            (row.row_cap, row.part_no, row.part_name, row.part_rows) for row in plan
        )
    ] == [
        *[
            (10, part_no, f"{month}~{month}", size)
            for part_no, (month, size) in enumerate(month_sizes.items(), 1)
        ],
        (13, 1, "m1~m2", 12),
        (13, 2, "m3~m3", 6),
        (13, 3, "m4~m5", 13),
    ]


def test_connected_components_handles_long_shuffled_chain_and_star_graph(spark):
    chain = [f"c{n:03d}" for n in Random(2).sample(range(120), 120)]
    edges = [
        *pairwise(chain),
        *[("z", f"s{n:02d}") for n in range(50)],
        ("self", "self"),
    ]
    components_df = connected_components(
        make_df(spark, "a string, b string", edges), "a", "b", chunk_edges=25
    )
    expected = [(node, "c000") for node in chain if node != "c000"]
    assert row_multiset(components_df) == Counter(
        [*expected, ("z", "s00"), *[(f"s{n:02d}", "s00") for n in range(1, 50)]]
    )


def test_connected_components_prunes_hub_edges_after_first_iteration(
    spark, monkeypatch
):
    edge_counts = []

    def collapse_chunks_spy(edges_df, chunk_edges):
        edge_counts.append(edges_df.count())
        return _collapse_chunks(edges_df, chunk_edges)

    monkeypatch.setattr(
        "tabaudit.operators.components._collapse_chunks", collapse_chunks_spy
    )
    chain = Random(3).sample(range(40), 40)
    edges = [*pairwise(chain), *[(39, node) for node in range(40, 2040)]]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), "a", "b", chunk_edges=8
    )
    assert row_multiset(components_df) == Counter((node, 0) for node in range(1, 2040))
    assert len(edge_counts) > 2
    assert max(edge_counts[1:]) < len(chain)


def test_wide_format_distinguishes_zero_from_no_activity(spark):
    long_df = make_df(
        spark,
        "key string, period string, qty double",
        [(None, "2024-01", 5.0), (None, "2024-01", -5.0)],
    )
    wide_df = reshape.to_wide(
        long_df, ["key"], "period", ["qty"], ["2024-01", "2024-02"]
    )
    assert wide_df.first().asDict() == {
        "key": None,
        "qty_2024_01": 0.0,
        "qty_2024_02": None,
    }
    assert row_multiset(reshape.to_long(wide_df, ["key"], ["qty"])) == {
        (None, "2024-01", 0.0): 1
    }


def test_to_wide_raises_for_month_without_column(spark):
    long_df = make_df(
        spark, "key string, period string, qty double", [("a", "2030-01", 5.0)]
    )
    with pytest.raises(Exception, match="2030-01 has no column"):
        reshape.to_wide(long_df, ["key"], "period", ["qty"], ["2024-01"]).collect()


@pytest.mark.parametrize(
    "columns",
    ["qty_2024_01 net_2024_02", "qty_2024_01", "qty_2024_01 net_2024_01 qty_at_2", "a"],
)
def test_to_long_rejects_inconsistent_month_columns(spark, columns):
    wide_df = make_df(
        spark, ", ".join(f"{column} double" for column in columns.split()), []
    )
    with pytest.raises(LayoutError):
        reshape.to_long(wide_df, [], ["qty", "net"])


def test_swapped_months_reconcile_in_total_but_not_by_month(spark):
    wide_df = make_df(spark, "qty_2024_01 double, qty_2024_02 double", [(1.0, 2.0)])
    swapped_df = make_df(
        spark, "period string, qty double", [("2024-01", 2.0), ("2024-02", 1.0)]
    )
    reconcile.assert_checks_passed(
        reconcile.reconcile_wide_long(wide_df, swapped_df, ["qty"], []), "totals"
    )
    with pytest.raises(CheckFailed, match="2024-01"):
        reconcile.assert_checks_passed(
            reconcile.reconcile_wide_long(wide_df, swapped_df, ["qty"], ["period"]),
            "months",
        )


def test_reconciliation_tolerates_half_a_cent_and_rejects_extra_groups(spark):
    schema = "period string, net double"
    source_df = make_df(
        spark, schema, [("near", 1.0), ("far", 1.0), ("lost", 1.0), (None, 0.0)]
    )
    output_df = make_df(
        spark, schema, [("near", 1.004), ("far", 1.006), ("extra", 0.0)]
    )
    results_df = reconcile.reconcile_totals(
        source_df, output_df, ["net"], ["period"]
    ).select("period", "passed")
    assert dict(results_df.collect()) == {
        "near": True,
        "far": False,
        "lost": False,
        None: True,
        "extra": False,
    }


def test_grain_anomalies_use_upper_median_as_baseline(spark):
    def classify_anomalies(days_by_period):
        rows = [
            (period, "key", f"day{day}")
            for period, days in days_by_period.items()
            for day in days
        ]
        df = make_df(spark, "period string, key string, day string", rows)
        anomalies_df = detect_grain_anomalies(
            df, ["key"], ["day"], "period", {"days": "day"}
        ).where("is_anomaly")
        return dict(anomalies_df.select("period", "verdict").collect())

    assert classify_anomalies({"a": "1", "b": "1", "c": "12", "d": "123"}) == {}
    assert classify_anomalies(
        {**dict.fromkeys("abcd", "1"), "daily": "1234", "sales": "1111", "both": "1123"}
    ) == {
        "daily": "other_dimensions",
        "sales": "transaction_level",
        "both": "mixed",
    }


def test_checks_report_results_for_empty_input(spark):
    empty_df = make_df(spark, "channel string, net double", [])
    assert row_multiset(check_domain(empty_df, "channel", ["a"])) == {
        ("a", 0, "absent"): 1
    }
    impact_df = blank_key_impact(empty_df, ["channel"], ["net"])
    expected = [("channel", 0, 0.0, None), ("any", 0, 0.0, None)]
    assert row_multiset(
        impact_df, "key_column", "blank_rows", "net", "net_share"
    ) == Counter(expected)
