"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from skyledger.schemas import DATASET_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table found in `data_dir`."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value: object) -> object:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple]:
    """Sort by the non-float columns first, so that floating-point error cannot reorder rows."""
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    float_indices = {
        index
        for row in normalized
        for index, v in enumerate(row)
        if isinstance(v, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is not None, v)
            for index, v in enumerate(row)
            if index not in float_indices
        ]
        return exact_key, [
            (row[i] is not None, round(row[i] or 0, 6)) for i in sorted(float_indices)
        ]

    return sorted(normalized, key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df`, or only the given columns, as sorted tuples with timestamps in UTC."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence[object]]) -> None:
    """Assert that `df` has exactly the expected rows, in any order, with a tolerance for doubles."""
    actual_rows = rows_of(df)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(map(_close, got, want)), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB result of `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, expected.fetchall())
