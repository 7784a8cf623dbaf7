"""Helpers for order-insensitive row comparison and for running reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from clickstrata.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def get_formatted_plan(df: DataFrame) -> str:
    """Return the query plan that ``explain("formatted")`` would print."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return non_floats, floats


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(result)
                if isinstance(result, DataFrame)
                else map(tuple, result)
            ),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            matches
        ), f"got {actual_row}, wanted {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the reference SQL result."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)
