"""Build small tables, messages and data directories. All ids, names and addresses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shopwire.functions.times import utc
from shopwire.model import SPECS, EventSpec

DEFAULT_TIMESTAMP = utc("2025-03-01 12:00")

_MESSAGE_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "publish_time": pa.timestamp("us", "UTC"),
        "value": pa.binary(),
    }
)
_SCHEMAS = {
    "raw_messages": _MESSAGE_SCHEMA,
    "event_archive": pa.schema({"path": pa.string(), "body": pa.string()}),
    **{spec.table: to_arrow_schema(spec.schema) for spec in SPECS},
}


def make_event(spec: EventSpec, **values: object) -> dict:
    """Build an event table row; unspecified columns without a default are null."""
    defaults = {"event_type": spec.event_type, "ingestion_time": DEFAULT_TIMESTAMP}
    return dict.fromkeys(spec.schema.names) | defaults | values


def make_payload(spec: EventSpec, **values: object) -> str:
    return json.dumps(
        {"event_type": spec.event_type, **values}, default=datetime.isoformat
    )


def make_message(
    message_id: int, value: str | bytes, publish_time: datetime = DEFAULT_TIMESTAMP
) -> dict:
    encoded = value.encode() if isinstance(value, str) else value
    return {"message_id": message_id, "publish_time": publish_time, "value": encoded}


def make_archive_path(event_type: str, timestamp: datetime) -> str:
    return f"archive/{event_type}/{timestamp:%Y/%m/%d/%H/%M}/{event_type}_{timestamp:%Y%m%d%H%M%S%f}.json"


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), _SCHEMAS[table]))


def make_events_df(spark: SparkSession, spec: EventSpec, *rows: dict) -> DataFrame:
    return make_df(spark, spec.table, (make_event(spec, **row) for row in rows))


def make_messages_df(spark: SparkSession, *payloads: str | bytes) -> DataFrame:
    """Build a DataFrame of raw messages with sequential ids starting at 0."""
    return make_df(
        spark,
        "raw_messages",
        (make_message(n, value) for n, value in enumerate(payloads)),
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as Parquet and return its path; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def publish_messages(source_dir: Path, rows: list[dict]) -> None:
    """Atomically add a file of messages to a stream's source directory."""
    source_dir.mkdir(exist_ok=True)
    name = f"{len(list(source_dir.iterdir()))}.parquet"
    temp_path = source_dir / f".{name}"
    pq.write_table(pa.Table.from_pylist(rows, _MESSAGE_SCHEMA), temp_path)
    temp_path.rename(source_dir / name)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
