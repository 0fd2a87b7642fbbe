"""Ingest the message backlog, using publish time as ingestion time so runs are reproducible."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shopwire.model import ACTIVITY, INVENTORY, ORDERS, EventSpec
from shopwire.operators.reshape import flatten, report_per_table
from shopwire.operators.validation import rejected_records
from shopwire.plans.workspace import Workspace
from shopwire.sources.datasets import read_all_events, read_backlog, stream_backlog
from shopwire.sources.loads import content_load_id
from shopwire.sources.messages import BROKER_CLOCK
from shopwire.streaming.ingest import (
    load_messages,
    start_archiving,
    start_ingest,
    start_table_ingest,
    read_stored_records,
)


def ingest_event_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream the backlog into all sinks and return record counts per sink and day."""
    workspace = Workspace(spark, output_dir)
    messages = stream_backlog(spark, data_dir)
    query = start_ingest(
        messages,
        workspace.warehouse,
        workspace.archive,
        workspace.checkpoint,
        BROKER_CLOCK,
    )
    query.awaitTermination()
    records = read_stored_records(workspace.warehouse, workspace.archive)
    return records.groupBy("sink", "day").agg(count("*").alias("records"))


def ingest_order_events(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream order events into their table and return its contents, one row per item."""
    return _ingest_one_type(spark, data_dir, output_dir, ORDERS)


def ingest_inventory_events(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream inventory events into their table and return its contents."""
    return _ingest_one_type(spark, data_dir, output_dir, INVENTORY)


def ingest_user_activity_events(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream user activity events into their table and return its contents."""
    return _ingest_one_type(spark, data_dir, output_dir, ACTIVITY)


def archive_event_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    by_minute: bool = False,
) -> DataFrame:
    """Stream all routed messages into the archive and return its contents."""
    workspace = Workspace(spark, output_dir)
    archive = replace(workspace.archive, by_minute=by_minute)
    messages = stream_backlog(spark, data_dir)
    start_archiving(
        messages, archive, workspace.checkpoint, BROKER_CLOCK
    ).awaitTermination()
    return archive.scan().select("event_type", "ingestion_time", "path", "body")


def quarantine_rejected_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected messages and return them with hex-encoded payloads."""
    rejects = Workspace(spark, output_dir).warehouse.rejects
    backlog = read_backlog(spark, data_dir)
    rejects.append(
        rejected_records(backlog, BROKER_CLOCK), content_load_id("backlog", backlog)
    )
    return rejects.read().select(
        "message_id",
        "event_type",
        "reason",
        "ingestion_time",
        F.hex("value").alias("value_hex"),
    )


def append_backlog_to_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Seed the tables, batch-append the backlog, and count old and new rows per table and day."""
    warehouse = Workspace(spark, output_dir).warehouse
    warehouse.seed_tables(read_all_events(spark, data_dir))
    backlog = read_backlog(spark, data_dir)
    load_id = content_load_id("backlog", backlog)
    load_messages(backlog, warehouse, load_id, clock=BROKER_CLOCK)
    tables = warehouse.read_tables()
    stored_rows = report_per_table(
        tables, lambda df, _: df.select("event_date", "load_id")
    )
    is_added = col("load_id") == load_id
    return stored_rows.groupBy("table_name", "event_date").agg(
        count_if(~is_added).alias("rows_before"),
        count_if(is_added).alias("rows_added"),
        count("*").alias("rows_after"),
    )


def _ingest_one_type(
    spark: SparkSession, data_dir: str, output_dir: str | None, spec: EventSpec
) -> DataFrame:
    workspace = Workspace(spark, output_dir)
    table = workspace.warehouse.table(spec)
    checkpoint = f"{workspace.checkpoint}-{spec.table}"
    messages = stream_backlog(spark, data_dir)
    start_table_ingest(messages, table, checkpoint, BROKER_CLOCK).awaitTermination()
    return flatten(table.read().drop("load_id"))
