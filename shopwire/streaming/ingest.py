"""Ingest a message stream into three event tables, an archive and a reject log.

Each message is parsed once. Accepted messages go to their event type's table and the rest go to
the reject log. Every routed message is also archived, even if it fails schema validation. There is
no deduplication, late data is never dropped, and a bad payload cannot fail the job.

A batch contains at least one whole source file, so its size is unbounded. It is validated and
staged in shared storage, where each sink reads only the columns it needs, in bounded splits.

All sinks write a batch under the same load id, and writes are idempotent per load id. Restarting
after a crash between two sinks therefore leaves each record stored exactly once.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    octet_length,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopwire.model import EVENT_TYPES, EventSpec
from shopwire.operators.layout import repartition_messages
from shopwire.operators.messages import (
    PARSE_ERRORS,
    archive_body,
    is_routed,
    serialize_events,
)
from shopwire.operators.reshape import union_by_name
from shopwire.operators.validation import (
    extract_accepted_events,
    select_accepted_rows,
    judge_messages,
    select_rejected_rows,
)
from shopwire.session import run_concurrently, staged
from shopwire.sources.archive import Archive
from shopwire.sources.event_tables import EventTable
from shopwire.sources.files import Versions
from shopwire.sources.loads import validate_load_id
from shopwire.sources.warehouse import Warehouse
from shopwire.streaming.batches import batch_load_id, start_batches

METRICS_NAME = "ingest"

_log = logging.getLogger(__name__)


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    archive: Archive,
    checkpoint: str,
    clock: Column | str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the full ingestion job on a message stream, creating any missing tables.

    ``clock`` sets ``ingestion_time`` and defaults to the current UTC time. Each progress report
    includes the counters ``messages``, ``rejected_messages`` and ``invalid_messages`` under
    ``observedMetrics["ingest"]``.
    """
    warehouse.create_missing_tables()
    specs = warehouse.stored_specs()
    prepared = _prepare_batch(messages, clock, specs, with_body=True).observe(
        METRICS_NAME, *_counter_aggregates()
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(batch) as staged_batch:
            _write_to_sinks(
                staged_batch, specs, warehouse, archive, batch_load_id(batch, batch_id)
            )

    return start_batches(prepared, write_batch, checkpoint, interval)


def start_table_ingest(
    messages: DataFrame,
    table: EventTable,
    checkpoint: str,
    clock: Column | str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job that ingests into a single table, creating it if it is missing."""
    table.create_if_needed()

    def write_batch(events: DataFrame, batch_id: int) -> None:
        with staged(events) as staged_events:
            table.append(staged_events, batch_load_id(events, batch_id))

    events = extract_accepted_events(messages, table.stored_spec(), clock)
    return start_batches(events, write_batch, checkpoint, interval)


def start_archiving(
    messages: DataFrame,
    archive: Archive,
    checkpoint: str,
    clock: Column | str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job that writes only to the archive, which needs no validation."""

    def write_batch(events: DataFrame, batch_id: int) -> None:
        archive.append(events, batch_load_id(events, batch_id))

    return start_batches(
        serialize_events(messages, clock), write_batch, checkpoint, interval
    )


def load_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    archive: Archive | None = None,
    clock: Column | str | None = None,
) -> dict[str, int]:
    """Batch-ingest messages with the same rules as the streaming job and return the counters.

    The load is append-only and idempotent per ``load_id``. Messages are validated once and staged
    in shared storage, where each sink reads only what it needs. Without a ``clock``,
    ``ingestion_time`` is the start of the load's first attempt, so it is consistent across sinks.
    """
    warehouse.create_missing_tables()
    specs = warehouse.stored_specs()
    clock = lit(_get_first_attempt_time(warehouse, load_id)) if clock is None else clock
    prepared = _prepare_batch(
        repartition_messages(messages), clock, specs, with_body=archive is not None
    )
    with staged(prepared) as staged_batch:
        return _write_to_sinks(staged_batch, specs, warehouse, archive, load_id)


def read_stored_records(warehouse: Warehouse, archive: Archive) -> DataFrame:
    """Return the ``sink``, partition ``day`` and ``ingestion_time`` of every stored record."""
    sinks = [
        (events, lit(spec.table), col("event_date"))
        for spec, events in warehouse.read_tables().items()
    ]
    sinks.append(
        (warehouse.rejects.read(), lit("rejected_records"), col("ingestion_date"))
    )
    archive_name = concat(lit("archive/"), "event_type")
    sinks.append((archive.lines(), archive_name, to_date("ingestion_hour")))
    return union_by_name(
        records.select(sink.alias("sink"), day.alias("day"), "ingestion_time")
        for records, sink, day in sinks
    )


def summarize_sinks(warehouse: Warehouse, archive: Archive) -> DataFrame:
    """Return the record count and ingestion time range of each sink.

    Rejected records are broken down by reason and include their total payload bytes.
    """
    non_rejects = read_stored_records(warehouse, archive).filter(
        "sink != 'rejected_records'"
    )
    rejects = warehouse.rejects.read().withColumn("sink", lit("rejected_records"))
    return (
        union_by_name([non_rejects, rejects])
        .groupBy("sink", "reason")
        .agg(
            count("*").alias("records"),
            F.min("ingestion_time").alias("first_stamp"),
            F.max("ingestion_time").alias("last_stamp"),
            F.sum(octet_length("value")).alias("payload_bytes"),
        )
    )


def _get_first_attempt_time(warehouse: Warehouse, load_id: str) -> datetime:
    store = Versions(
        warehouse.spark, f"{warehouse.root}/load_times/{validate_load_id(load_id)}"
    )
    if store.latest() is None:
        store.commit(store.draft(), started=datetime.now(UTC).isoformat())
    return datetime.fromisoformat(store.note(store.latest())["started"])


def _prepare_batch(
    messages: DataFrame,
    clock: Column | str | None,
    specs: Sequence[EventSpec],
    with_body: bool,
) -> DataFrame:
    """Classify messages and select only what the sinks need, since the result is staged."""
    body = when(is_routed() & with_body, archive_body())
    return judge_messages(messages, clock, specs).select(
        "message_id",
        "event_type",
        "ingestion_time",
        "reason",
        when(isnotnull("reason"), col("value")).alias("value"),
        body.alias("body"),
        *EVENT_TYPES,
    )


def _counter_aggregates() -> list[Column]:
    return [
        count("*").alias("messages"),
        count("reason").alias("rejected_messages"),
        count_if(col("reason").isin(*PARSE_ERRORS)).alias("invalid_messages"),
    ]


def _write_to_sinks(
    batch: DataFrame,
    specs: Sequence[EventSpec],
    warehouse: Warehouse,
    archive: Archive | None,
    load_id: str,
) -> dict[str, int]:
    """Write a staged batch to all sinks concurrently and return its counters."""
    counters = batch.agg(*_counter_aggregates()).first().asDict()
    writes = [(archive, batch.filter(isnotnull("body")))] if archive is not None else []
    writes += [
        (warehouse.table(spec), select_accepted_rows(batch, spec)) for spec in specs
    ]
    writes.append((warehouse.rejects, select_rejected_rows(batch)))
    run_concurrently(
        batch.sparkSession, [partial(sink.append, df, load_id) for sink, df in writes]
    )
    _log.info("Stored load %s: %s", load_id, counters)
    return counters
