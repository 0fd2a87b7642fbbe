"""The nightly pipeline for one backlog: load, redrive, compact and refresh."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopwire.maintenance.compaction import compact_table
from shopwire.maintenance.daily_revenue import DailyRevenue
from shopwire.maintenance.redrive import get_redrive_ids, redrive_rejects
from shopwire.model import ORDERS, SPECS, EventSpec
from shopwire.operators.layout import day_partition_filter
from shopwire.session import run_concurrently
from shopwire.sources.archive import Archive
from shopwire.sources.event_tables import NULL_PARTITION
from shopwire.sources.loads import content_load_id
from shopwire.sources.messages import BROKER_CLOCK
from shopwire.sources.warehouse import Warehouse
from shopwire.streaming.ingest import load_messages


def run_load_cycle(
    backlog: DataFrame,
    warehouse: Warehouse,
    revenue: DailyRevenue,
    archive: Archive | None = None,
) -> dict[str, int]:
    """Append a backlog, redrive its rejects, compact the affected days and refresh their revenue.

    The load id is derived from the backlog's content, and every step resumes from its persisted
    progress. A new backlog is therefore appended, while rerunning the same one, finished or
    interrupted, only completes any remaining work. Returns the ingestion counters.
    """
    load_id = content_load_id("backlog", backlog)
    orders = warehouse.table(ORDERS)
    orders.create_if_needed()
    revenue.seed(orders.read())
    counters = load_messages(backlog, warehouse, load_id, archive, BROKER_CLOCK)
    redrive_rejects(warehouse, archive)
    load_ids = [load_id, *get_redrive_ids(warehouse, load_id)]

    def get_affected_days(spec: EventSpec) -> set[str]:
        return set().union(*map(warehouse.table(spec).days_of, load_ids))

    jobs = [
        partial(compact_table, warehouse.table(spec), days=get_affected_days(spec))
        for spec in SPECS
    ]
    run_concurrently(warehouse.spark, jobs)
    day_filter = day_partition_filter(
        "event_date",
        (None if day == NULL_PARTITION else day for day in get_affected_days(ORDERS)),
    )
    revenue.refresh(
        orders.read().filter(day_filter & col("load_id").isin(load_ids)), load_id
    )
    return counters
