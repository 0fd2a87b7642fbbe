"""Read the archive, and rebuild, repair and audit the tables from it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, to_date

from shopwire.functions.times import WEEK, hour_start, utc
from shopwire.maintenance.compaction import compact_event_files
from shopwire.maintenance.erasure import ARCHIVE_STORE, erase_users
from shopwire.maintenance.retention import expire_days
from shopwire.model import ACTIVITY, INVENTORY, ORDERS, SPECS, STRING, EventSpec, column
from shopwire.operators.orders import item_count, select_order_overview
from shopwire.operators.reshape import fill_with_zeros, report_per_table, union_by_name
from shopwire.plans.activity import GUEST_ACCOUNT
from shopwire.plans.workspace import PERIOD_END, Workspace
from shopwire.session import materialize, run_concurrently
from shopwire.sources.archive import Archive, scan_event_files
from shopwire.sources.datasets import (
    read_all_events,
    read_archive_export,
    read_events,
    read_orders,
)
from shopwire.sources.exports import parse_date_from_path
from shopwire.sources.warehouse import Warehouse

ARCHIVE_START = utc("2025-02-20")

_log = logging.getLogger(__name__)


def scan_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    event_type: str = ORDERS.event_type,
    start: datetime = utc("2025-02-20 06:30"),
    end: datetime = PERIOD_END - WEEK,
    archive_root: str | None = None,
) -> DataFrame:
    """Read archived events by type and time range, by default those too old for time travel.

    If ``archive_root`` is set, read the directories written by ingestion instead of the export.
    """
    if archive_root:
        return Archive(spark, archive_root).scan([event_type], start, end)
    files = read_archive_export(spark, data_dir, to_parse=False)
    return scan_event_files(files, [event_type], start, end)


def compact_archive_hourly(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the archive into hourly JSON Lines files, and count events and files per hour."""
    workspace = Workspace(spark, output_dir)
    compact_event_files(
        _read_archive_files(spark, data_dir),
        workspace.archive,
        workspace.warehouse.set_aside,
    )
    quarantined = workspace.warehouse.set_aside.read().select(
        "event_type", hour_start("ingestion_time").alias("ingestion_hour"), "path"
    )
    return (
        union_by_name([workspace.archive.lines(), quarantined])
        .groupBy("event_type", "ingestion_hour")
        .agg(
            count("file").alias("events"),
            count("path").alias("set_aside"),
            count_distinct("file").alias("files"),
        )
    )


def expire_days_to_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    keep_from: date = (PERIOD_END - WEEK).date(),
) -> DataFrame:
    """Seed the tables and archive, move expired partitions to the archive, and count rows per day.

    The archive is compressed because plain JSON takes over ten times the space of those partitions.
    """
    workspace = Workspace(spark, output_dir)
    warehouse = workspace.warehouse
    archive = replace(workspace.archive, compression="gzip")
    warehouse.seed_tables(read_all_events(spark, data_dir))
    compact_event_files(
        _read_archive_files(spark, data_dir), archive, warehouse.set_aside
    )
    group_cols = ["table_name", "event_date"]

    def count_rows_per_day(count_col: str) -> DataFrame:
        event_dates = report_per_table(
            warehouse.read_tables(), lambda df, _: df.select("event_date")
        )
        return event_dates.groupBy(group_cols).agg(count("*").alias(count_col))

    counts_before = materialize(count_rows_per_day("rows_before"))
    jobs = [
        partial(expire_days, warehouse.table(spec), archive, keep_from)
        for spec in SPECS
    ]
    archived_counts = report_per_table(
        dict(zip(SPECS, run_concurrently(spark, jobs))), lambda counts, _: counts
    )
    return fill_with_zeros(
        union_by_name(
            [counts_before, archived_counts, count_rows_per_day("rows_after")]
        ),
        counts_before.select(group_cols),
    )


def erase_user_data(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    user_ids: Sequence[str] | None = (GUEST_ACCOUNT,),
) -> DataFrame:
    """Seed orders, activity and the archive, erase the given users, and count records per day.

    Superseded directories still contain the users' data. They are logged for manual deletion.
    """
    workspace = Workspace(spark, output_dir)
    warehouse = workspace.warehouse
    export = workspace.export
    events_by_spec = {
        spec: read_events(spark, data_dir, spec) for spec in (ORDERS, ACTIVITY)
    }
    files = read_archive_export(spark, data_dir)
    run_concurrently(
        spark,
        [partial(warehouse.seed_tables, events_by_spec), partial(export.seed, files)],
    )
    users_to_erase = spark.createDataFrame(
        [(user_id,) for user_id in user_ids or ()], "id STRING"
    )
    changes = erase_users(users_to_erase, warehouse, export.read(), export.replace_days)

    tables = [warehouse.table(spec) for spec in events_by_spec]
    if folders := [
        folder for store in (*tables, export) for folder in store.superseded_folders()
    ]:
        _log.warning(
            "Erased values remain in %d folders under %s",
            len(folders),
            workspace.folder,
        )
        _log.info("Destroy these to finish the erasure:\n%s", "\n".join(folders))
    ingestion_date = to_date("ingestion_time").alias("ingestion_date")
    dates_by_store = {
        table.spec.table: table.read().select(ingestion_date) for table in tables
    }
    dates_by_store[ARCHIVE_STORE] = export.read().select(parse_date_from_path())
    stored_records = union_by_name(
        df.withColumn("store", lit(store)) for store, df in dates_by_store.items()
    )
    remaining_counts = stored_records.groupBy("store", "ingestion_date").agg(
        count("*").alias("remaining")
    )
    return fill_with_zeros(
        union_by_name([changes, remaining_counts]),
        changes.select("store", "ingestion_date"),
    )


def _read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_event_files(read_archive_export(spark, data_dir))
