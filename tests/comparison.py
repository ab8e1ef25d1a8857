"""Helpers for comparing query results with their reference SQL."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tabaudit.plans.catalog import Query


def get_reference_sql(query: Query) -> str | None:
    """Return the query's ``<NAME>_SQL`` constant from its sibling ``_sql`` module, or None if there is none."""
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(
        importlib.import_module(module), f"{query.__name__.upper()}_SQL", None
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with each table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indexes = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )

    def sort_key(row: tuple) -> list:
        return [(row[index] is None, row[index]) for index in sort_indexes]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows
