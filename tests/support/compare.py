"""Helpers for comparing results regardless of row order."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from paytide.schemas import FEED_SCHEMAS


def collect_rows(result) -> list[tuple]:
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (``report_month`` by default)."""
    return [row[name] for row in df.orderBy(*(order_by or ["report_month"])).collect()]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual, expected = sorted(collect_rows(actual), key=_row_sort_key), sorted(
        collect_rows(expected), key=_row_sort_key
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
    ]
    assert (len(actual), mismatches[:2]) == (len(expected), [])


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the feeds in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            path = Path(data_dir, f"{feed}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance / 100, abs_tol=tolerance
        )
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
