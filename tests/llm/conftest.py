from __future__ import annotations

from collections.abc import Callable

import duckdb
import pytest


@pytest.fixture
def corpus_sql(shop_data: str) -> Callable[[str], list[dict]]:
    """Return a function that runs a DuckDB query against the sample ``documents`` table."""
    connection = duckdb.connect()
    connection.read_parquet(f"{shop_data}/documents.parquet").to_view("documents")
    return lambda query: connection.sql(query).to_arrow_table().to_pylist()
