"""Check that every query with reference SQL matches it exactly, on both realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tabaudit.plans.catalog import all_queries
from tests.comparison import assert_same_table, run_sql, get_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Cases run concurrently because each is too small to use all cores."""

    def submit_query(pool, name, tables, session):
        spark = request.getfixturevalue(session)
        data_dir = request.getfixturevalue(tables)
        return pool.submit(lambda: QUERIES[name](spark, data_dir).toArrow())

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"], case["session"]): submit_query(pool, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "session"),
    [("small_tables", "spark"), ("odd_tables", "spark"), ("odd_tables", "strained")],
)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, tables, session):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(tables)
    )
    assert_same_table(results[name, tables, session].result(), expected)


def test_assert_same_table_detects_mismatch(small_tables, odd_tables):
    sql = get_reference_sql(QUERIES["blank_key_impact"])
    with pytest.raises(AssertionError):
        assert_same_table(run_sql(sql, small_tables), run_sql(sql, odd_tables))
