"""Helpers for comparing Spark results with DuckDB results and rows computed in Python."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from tickloom.schemas import INPUT_TABLES


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def collect_rows(df):
    """Collect rows as tuples, with naive UTC timestamps regardless of the local time zone."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_rows(df), expected.fetchall())


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if isinstance(value, (str, bytes, int, datetime))
    ]
    return exact_values, [
        (value is None, 0 if value is None else value) for value in row
    ]
