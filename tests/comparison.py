"""Compare Spark and DuckDB results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "raw_yellow",
    "raw_green",
    "bronze_yellow",
    "bronze_green",
    "synced_trips",
    "sheet_lines",
    "quality_rules",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    return pa.table(_connect_duckdb(data_dir).sql(query))


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as tuples, using Arrow so that the system time zone doesn't affect timestamps."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(query, data_dir)
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance for summation order."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected, missing = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    mismatches = [
        (left, right)
        for left, right in zip(unexpected, missing, strict=False)
        if not _rows_approx_equal(left, right)
    ]
    assert len(unexpected) == len(
        missing
    ), f"{actual_counts.total()} rows instead of {expected_counts.total()}; unexpected {unexpected[:3]}, missing {missing[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as (found, expected) {mismatches[:2]}"


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Copy the input tables into DuckDB, since Parquet statistics omit NaN and would mislead predicate pushdown."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet(?)",
            [f"{data_dir}/{table}.parquet"],
        )
    return connection


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count each distinct row. NaNs are mapped to one object so that they match, as tuples check identity first."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(math.nan if value != value else value for value in row) for row in rows
    )


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), [
        f"{value:.6e}" for value in floats
    ]


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        a is b
        or a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, abs_tol=1e-9)
        )
        for a, b in zip(left, right, strict=True)
    )
