"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

TABLES = ("geolocation", "trucks", "trucks_mg", "uploads", "upload_lines")


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _rows(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal, with a tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, types and rows match the SQL result, in order if it is sorted.

    Returns the number of rows.
    """
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    is_sorted = sql.strip().splitlines()[-1].startswith(("ORDER BY", "LIMIT"))
    assert_same_rows(_rows(actual), _rows(expected), is_sorted)
    return actual.num_rows


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as plain tuples, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def column(df: DataFrame, expr: Column | str) -> list:
    """Collect the values of one column or expression."""
    return [row[0] for row in df.select(expr).collect()]
