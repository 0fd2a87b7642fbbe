"""Compare Spark results with DuckDB's, or with each other, ignoring row order."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "raw_messages",
    "order_events",
    "inventory_events",
    "user_activity_events",
    "event_archive",
)

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def query_records(query: str, data_dir: str) -> list[dict]:
    return connect_duckdb(data_dir).sql(query).to_arrow_table().to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as plain dictionaries with timezone-aware UTC timestamps."""
    if any("struct<" in dtype for _, dtype in df.dtypes):
        # Arrow rejects a null struct with a non-nullable field, so cast to make fields nullable.
        df = df.select([df[name].cast(dtype) for name, dtype in df.dtypes])
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan; after an action, this is the final AQE plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected = connect_duckdb(data_dir).sql(query)
    types = [str(data_type).lower() for data_type in expected.types]
    expected_dtypes = [
        (name, _SPARK_TYPE_NAMES.get(t, t)) for name, t in zip(expected.columns, types)
    ]
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, expected.to_arrow_table().to_pylist())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match in any order, with a float tolerance for summation order."""
    actual_rows, expected_rows = (
        sorted(
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            rows_match = row.keys() == expected_row.keys() and all(
                _values_match(row[k], expected_row[k]) for k in row
            )
            assert (
                rows_match
            ), f"{row} != {expected_row} (of {len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        (v is None, "" if isinstance(v, float) else str(v)) for v in values
    ]
    return non_float_key, [
        math.inf if math.isnan(v) else v for v in values if isinstance(v, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
