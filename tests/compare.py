"""Assertion helpers for comparing a DataFrame with a reference SQL result or expected rows."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from gaugeworks.dataset import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(query: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a dataset folder and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def sql_rows(query: str, folder: str) -> list[tuple]:
    return run_sql(query, folder)[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match `expected`, comparing doubles with a tolerance and all other values exactly."""
    actual = collect_rows(df)
    expected = list(expected)
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, query: str, folder: str, ordered: bool = False
) -> None:
    expected_dtypes, expected_rows = run_sql(query, folder)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected_rows, ordered)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on `df`, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
