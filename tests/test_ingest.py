"""End-to-end tests for the ingestion job: sources, metrics, ingestion time and failure recovery."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from shopwire.maintenance.compaction import compact_table
from shopwire.model import ACTIVITY, INVENTORY, ORDERS
from shopwire.sources.loads import RecordLog
from shopwire.sources.messages import (
    BROKER_CLOCK,
    KAFKA_FIELDS,
    MessageFields,
    read_message_stream,
)
from shopwire.streaming.ingest import (
    METRICS_NAME,
    load_messages,
    start_ingest,
    read_stored_records,
)
from tests.builders import (
    DEFAULT_TIMESTAMP,
    make_message,
    make_messages_df,
    make_payload,
    publish_messages,
)
from tests.comparing import collect_records
from tests.faults import inject_failure

# Synthetic payloads: one valid per event type, then one type mismatch, one unrouted and two invalid.
MIXED_PAYLOADS = [
    make_payload(
        ORDERS,
        order_id="o1",
        order_date="2019-05-05T10:00:00Z",
        items=[{"quantity": 2}],
    ),
    make_payload(INVENTORY, inventory_id="i1", quantity_change=3),
    make_payload(
        ACTIVITY, timestamp="2025-02-24T23:30:00-05:00", metadata={"platform": "web"}
    ),
    make_payload(INVENTORY, inventory_id="i2", quantity_change=0.5),
    '{"event_type":"payment"}',
    '{"event_type":',
    b"\xff{}",
]


def run_ingest(
    spark, workspace, source_dir, clock=BROKER_CLOCK, source_format="parquet"
):
    stream = read_message_stream(
        spark, str(source_dir), source_format, maxFilesPerTrigger="1"
    )
    sinks = (workspace.warehouse, workspace.archive)
    query = start_ingest(stream, *sinks, workspace.checkpoint, clock)
    query.awaitTermination()
    return query


def stored(workspace):
    return read_stored_records(workspace.warehouse, workspace.archive)


def test_messages_are_routed_to_sinks_and_counted_once(spark, workspace, tmp_path):
    publish_messages(
        tmp_path / "in",
        [make_message(n, payload) for n, payload in enumerate(MIXED_PAYLOADS)],
    )
    query = run_ingest(spark, workspace, tmp_path / "in")

    assert Counter((row.sink, str(row.day)) for row in stored(workspace).collect()) == {
        ("order_events", "2019-05-05"): 1,
        ("inventory_events", "None"): 1,
        ("user_activity_events", "2025-02-25"): 1,
        ("archive/order", "2025-03-01"): 1,
        ("archive/inventory", "2025-03-01"): 2,
        ("archive/user_activity", "2025-03-01"): 1,
        ("rejected_records", "2025-03-01"): 4,
    }
    metrics = query.recentProgress[0].observedMetrics[METRICS_NAME].asDict()
    assert metrics == {"messages": 7, "rejected_messages": 4, "invalid_messages": 2}


def test_processing_time_trigger_keeps_ingesting_new_messages(
    spark, workspace, tmp_path
):
    (tmp_path / "in").mkdir()
    stream = read_message_stream(spark, str(tmp_path / "in"))
    sinks = (workspace.warehouse, workspace.archive)
    query = start_ingest(stream, *sinks, workspace.checkpoint, interval="1 second")
    try:
        for count in (1, 2):
            publish_messages(tmp_path / "in", [make_message(count, MIXED_PAYLOADS[0])])
            query.processAllAvailable()
            assert workspace.warehouse.table(ORDERS).read().count() == count
    finally:
        query.stop()


def test_ingestion_time_defaults_to_current_time_and_is_stable_on_retry(
    spark, workspace, tmp_path
):
    publish_messages(
        tmp_path / "in",
        [make_message(n, payload) for n, payload in enumerate(MIXED_PAYLOADS)],
    )
    started_at = datetime.now(UTC)
    with inject_failure(RecordLog, "append"), pytest.raises(StreamingQueryException):
        run_ingest(spark, workspace, tmp_path / "in", clock=None)
    failed_at = datetime.now(UTC)
    run_ingest(spark, workspace, tmp_path / "in", clock=None)

    (ingestion_time,) = {
        row["ingestion_time"] for row in collect_records(stored(workspace))
    }
    assert started_at <= ingestion_time <= failed_at


def test_text_source_reads_one_message_per_line_and_preserves_bytes(
    spark, workspace, tmp_path
):
    lines = [
        payload if isinstance(payload, bytes) else payload.encode()
        for payload in MIXED_PAYLOADS
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "events.jsonl").write_bytes(b"\n".join(lines))
    run_ingest(spark, workspace, tmp_path / "in", source_format="text")

    assert {
        row["value"] for row in collect_records(workspace.warehouse.rejects.read())
    } == set(lines[3:])
    assert workspace.warehouse.table(ORDERS).read().first()["items"][0].quantity == 2


def test_kafka_message_ids_are_unique_across_partitions(spark):
    rows = [(0, 7, DEFAULT_TIMESTAMP, b"a"), (1, 7, DEFAULT_TIMESTAMP, None)]
    schema = "partition INT, offset LONG, timestamp TIMESTAMP, value BINARY"
    kafka_df = spark.createDataFrame(rows, schema)
    assert collect_records(KAFKA_FIELDS.to_messages(kafka_df)) == [
        make_message(7, b"a"),
        make_message(2**48 + 7, b""),
    ]


def test_batch_load_preserves_existing_rows_and_is_idempotent(spark, workspace):
    for load_id in ("monday", "tuesday", "tuesday"):
        metrics = load_messages(
            make_messages_df(spark, *MIXED_PAYLOADS), workspace.warehouse, load_id
        )
    assert metrics["invalid_messages"] == 2
    assert [df.count() for df in workspace.warehouse.read_tables().values()] == [
        2,
        2,
        2,
    ]
    assert workspace.warehouse.rejects.read().count() == 8
    assert stored(workspace).select("ingestion_time").distinct().count() == 2


def test_calendar_boundary_timestamps_do_not_fail_ingestion(spark, workspace):
    timestamps = [
        "0001-01-01T00:00:00+01:00",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31T23:30:00-01:00",
    ]
    messages_df = make_messages_df(
        spark, *(make_payload(ACTIVITY, timestamp=text) for text in timestamps)
    )
    for load_id in ("first", "second"):
        load_messages(messages_df, workspace.warehouse, load_id)
    table = workspace.warehouse.table(ACTIVITY)
    compacted_days = compact_table(table)
    assert compacted_days == ["+10000-01-01", "0000-12-31", "0001-01-01", "1582-10-10"]
    daily_counts_df = (
        table.read().selectExpr("string(event_date) AS day").groupBy("day").count()
    )
    assert dict(daily_counts_df.collect()) == dict.fromkeys(compacted_days, 2)


@pytest.mark.parametrize("source_format", ["parquet", "text"])
def test_late_arriving_month_old_file_is_ingested(
    spark, workspace, tmp_path, source_format
):
    source_dir = tmp_path / "in"
    source_dir.mkdir()

    def write_source_file(index: int, days_old: int) -> None:
        if source_format == "text":
            (source_dir / f"{index}.text").write_text(MIXED_PAYLOADS[0])
        else:
            publish_messages(source_dir, [make_message(index, MIXED_PAYLOADS[0])])
        os.utime(
            source_dir / f"{index}.{source_format}",
            (time.time() - days_old * 86_400,) * 2,
        )

    write_source_file(0, days_old=0)
    run_ingest(spark, workspace, source_dir, source_format=source_format)
    write_source_file(1, days_old=31)
    run_ingest(spark, workspace, source_dir, source_format=source_format)
    assert workspace.warehouse.table(ORDERS).read().count() == 2


def test_arbitrary_source_format_is_read_with_field_mapping(spark, workspace):
    payload_expr = (
        "to_json(named_struct('event_type', 'order', 'order_id', string(value)))"
    )
    fields = MessageFields("value", "timestamp", f"if(value > 0, {payload_expr}, NULL)")
    stream = read_message_stream(
        spark, None, "rate-micro-batch", fields=fields, rowsPerBatch="3"
    )
    sinks = (workspace.warehouse, workspace.archive)
    start_ingest(stream, *sinks, workspace.checkpoint).awaitTermination()
    orders = workspace.warehouse.table(ORDERS).read().collect()
    assert sorted(row.order_id for row in orders) == ["1", "2"]
    assert workspace.warehouse.rejects.read().select(
        "message_id", "value"
    ).collect() == [(0, b"")]
