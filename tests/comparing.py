"""Helpers for comparing a job's output with the result of its reference SQL."""

import math
from numbers import Real

import duckdb
import pyarrow as pa

from yieldmap.sources.tables import SCHEMAS, table_path
from yieldmap.statements import load_statement


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(actual: pa.Table, name: str, data_dir: str) -> None:
    """Assert that columns, non-timestamp types and rows match, ignoring row order and floating-point rounding."""
    expected = run_duckdb_query(data_dir, load_statement(name))
    assert actual.schema.names == expected.schema.names
    assert [
        str(dtype) for dtype in actual.schema.types if not pa.types.is_timestamp(dtype)
    ] == [
        str(dtype)
        for dtype in expected.schema.types
        if not pa.types.is_timestamp(dtype)
    ]
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: list, expected: list) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    rounded_floats = [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, Real):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
