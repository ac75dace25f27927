"""Helpers for order-insensitive row comparison, DuckDB reference queries and plan inspection."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame or row list to sorted tuples; nested lists and structs become tuples."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(_normalise_value, rows), key=_sort_key)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order, including duplicates; floats may differ by ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert _is_close(
            row, expected_row, tolerance
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, query: str, folder) -> None:
    """Assert that columns and rows match a DuckDB query over the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
