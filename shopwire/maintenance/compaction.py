"""Compact small files into larger ones without changing the data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    split_part,
    when,
)

from shopwire.functions.json_values import to_single_line
from shopwire.operators.joins import join_lookup
from shopwire.operators.messages import screen_messages
from shopwire.session import materialize, staged
from shopwire.sources.archive import Archive, archive_files_to_messages, stamp_in_body
from shopwire.sources.event_tables import (
    LOAD_SEPARATOR,
    EventTable,
    day_partition_value,
)
from shopwire.sources.loads import RecordLog, content_load_id


def compact_table(
    table: EventTable, max_loads: int = 1, days: Iterable[str] | None = None
) -> list[str]:
    """Rewrite the day partitions that hold more than ``max_loads`` loads and return their names.

    Only ``days`` are considered, if given. Each load is clustered independently, so late-arriving
    rows gradually degrade a partition's key clustering. Raise ``max_loads`` to keep a few late rows
    from triggering the rewrite of a large partition.
    """
    table.create_if_needed()
    days = table.days() if days is None else days
    fragmented_days = sorted(day for day in days if table.count_loads(day) > max_loads)
    if fragmented_days:
        table.rewrite(fragmented_days)
    return fragmented_days


def compact_orders_and_report(table: EventTable) -> DataFrame:
    """Compact the order table and report each day's row count and before/after file counts."""
    file_count = count_distinct("_metadata.file_path")
    load_count = count_distinct(
        split_part("_metadata.file_name", lit(LOAD_SEPARATOR), lit(2))
    )
    before_df = materialize(
        table.read()
        .groupBy("event_date")
        .agg(load_count.alias("loads"), file_count.alias("files_before"))
    )
    is_rewritten = day_partition_value("event_date").isin(compact_table(table))
    after_df = (
        table.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("orders"),
            file_count.alias("files_after"),
        )
    )
    return join_lookup(after_df, before_df, ["event_date"]).select(
        "event_date",
        "row_count",
        "orders",
        "loads",
        is_rewritten.alias("rewritten"),
        "files_before",
        "files_after",
    )


def compact_event_files(
    files_df: DataFrame,
    archive: Archive,
    quarantine_log: RecordLog,
    load_id: str | None = None,
) -> None:
    """Compact single-event files into JSON Lines in ``archive``.

    Every body that is a JSON object, valid event or not, is kept unchanged apart from line breaks.
    Other bodies are quarantined with their paths. Rerunning a ``load_id`` overwrites that load. The
    default id is derived from the files, so reruns are idempotent and different files are appended.
    """
    load_id = load_id or content_load_id("compacted", files_df.select("path", "body"))
    classified_df = screen_messages(archive_files_to_messages(files_df)).select(
        "path",
        col("value").alias("body"),
        col("filed_under").alias("event_type"),
        col("error").alias("reason"),
        "ingestion_time",
        when(isnotnull("error"), "damaged")
        .when(stamp_in_body("value") == col("ingestion_time"), "stamped")
        .otherwise("unstamped")
        .alias("state"),
    )
    with staged(classified_df, "state") as staged_df:
        quarantine_log.append(staged_df.filter("state = 'damaged'"), load_id)
        lines_df = staged_df.withColumn("body", to_single_line(col("body")))
        archive.append(lines_df.filter("state = 'stamped'"), load_id)
        archive.append_unstamped(lines_df.filter("state = 'unstamped'"), load_id)
