"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.sources.schemas import RAW_TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_sql(data_dir: str, sql: str, **table_overrides: str) -> list[tuple]:
    """Return the DuckDB rows for ``sql``. ``table_overrides`` maps raw tables to replacement queries."""
    connection = connect(data_dir)
    for name, query in table_overrides.items():
        connection.execute(f"CREATE TABLE other_{name} AS {query}")
    for name in table_overrides:
        connection.execute(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM other_{name}"
        )
    return connection.sql(sql).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats are compared with a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` over ``data_dir``."""
    expected = connect(data_dir).sql(sql)
    types = [str(dtype).lower().replace(" ", "") for dtype in expected.types]
    expected_dtypes = [
        (c, _SPARK_TYPES.get(t, t))
        for c, t in zip(expected.columns, types, strict=True)
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` is collected, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
