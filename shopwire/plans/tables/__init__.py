"""Create, maintain and summarize the stored tables, and run time travel queries on them."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    to_date,
)

from shopwire.functions.times import DAY, WEEK, in_range, utc
from shopwire.maintenance import time_travel
from shopwire.maintenance.daily_revenue import DailyRevenue
from shopwire.maintenance.deduplication import deduplicate_tables
from shopwire.maintenance.load_cycle import run_load_cycle
from shopwire.maintenance.redrive import redrive_outcomes, redrive_rejects
from shopwire.model import ACTIVITY, INVENTORY, ORDER_STATUS_SEQUENCE, ORDERS, EventSpec
from shopwire.operators import layout
from shopwire.operators.reshape import flatten, report_per_table, union_by_name
from shopwire.operators.validation import extract_accepted_events, rejected_records
from shopwire.plans.workspace import PERIOD_END, THREE_DAYS_AGO, Workspace
from shopwire.quality.layout import clustering_report
from shopwire.sources.datasets import read_all_events, read_backlog, read_orders
from shopwire.sources.loads import content_load_id
from shopwire.sources.messages import BROKER_CLOCK

_ORDER_SEQUENCE_SQL = f"ingestion_time, zeroifnull(array_position(array{ORDER_STATUS_SEQUENCE}, status)), status"

# Spark SQL over the current order table and a snapshot of each of the three event tables.
ORDER_AUDIT_SQL = f"""
WITH present AS (
    SELECT order_id, max(struct({_ORDER_SEQUENCE_SQL}, customer_id)) AS now
    FROM order_events GROUP BY order_id
), past AS (
    SELECT order_id, max(struct({_ORDER_SEQUENCE_SQL})) AS earlier
    FROM orders_then GROUP BY order_id
)
SELECT earlier IS NOT NULL AS existed_then, earlier.status AS status_then, now.status AS status_now,
    count(*) AS orders, count(inventory_id) AS booked_orders,
    count(user_id) AS known_customer_orders
FROM present
LEFT JOIN past USING (order_id)
LEFT JOIN (SELECT DISTINCT inventory_id FROM inventory_then) ON inventory_id = order_id
LEFT JOIN (SELECT DISTINCT user_id FROM activity_then) ON user_id <=> now.customer_id
GROUP BY ALL
"""


def recreate_event_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recreate and backfill the three tables, then count rows and clustering keys per day."""
    warehouse = Workspace(spark, output_dir).warehouse
    warehouse.replace_tables(read_all_events(spark, data_dir))

    def select_cluster_keys(events: DataFrame, spec: EventSpec) -> DataFrame:
        return events.select("event_date", array(*spec.cluster_by).alias("key"))

    return (
        report_per_table(warehouse.read_tables(), select_cluster_keys)
        .groupBy("table_name", "event_date")
        .agg(count("*").alias("row_count"), count_distinct("key").alias("cluster_keys"))
    )


def partition_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest ingestion time for each date partition of the history."""
    return _summarize_day_partitions(read_all_events(spark, data_dir))


def cluster_within_partitions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the historical events and report size and file clustering per date partition."""
    warehouse = Workspace(spark, output_dir).warehouse
    warehouse.replace_tables(read_all_events(spark, data_dir))
    return clustering_report(warehouse.read_tables())


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: datetime = THREE_DAYS_AGO,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Summarize each table's date partitions as of a timestamp within the last week."""
    tables = read_all_events(spark, data_dir)
    return _summarize_day_partitions(
        {spec: time_travel.table_as_of(df, instant, now) for spec, df in tables.items()}
    )


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: datetime = THREE_DAYS_AGO,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Return the order table as of a timestamp within the last week, one row per item."""
    return flatten(time_travel.table_as_of(read_orders(spark, data_dir), instant, now))


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier: datetime = THREE_DAYS_AGO,
    later: datetime = PERIOD_END,
) -> DataFrame:
    """List orders that were inserted or updated between two snapshots."""
    return time_travel.snapshot_diff(read_orders(spark, data_dir), earlier, later)


def sql_time_travel(
    spark: SparkSession, data_dir: str, *, now: datetime = PERIOD_END
) -> DataFrame:
    """Audit order status changes in one query that reads each table as of a different time."""
    tables = {spec.table: df for spec, df in read_all_events(spark, data_dir).items()}
    snapshots = {
        "orders_then": (ORDERS.table, now - 3 * DAY),
        "inventory_then": (INVENTORY.table, now - DAY),
        "activity_then": (ACTIVITY.table, now - WEEK),
    }
    return time_travel.query_snapshots(spark, ORDER_AUDIT_SQL, tables, snapshots, now)


def deduplicate_event_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated event tables and count the duplicates removed per day."""
    target = Workspace(spark, output_dir).warehouse
    return deduplicate_tables(read_all_events(spark, data_dir), target)


def redrive_rejected_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected backlog messages, redrive repairable ones, and return each outcome."""
    warehouse = Workspace(spark, output_dir).warehouse
    backlog = read_backlog(spark, data_dir)
    load_id = content_load_id("backlog", backlog)
    warehouse.rejects.append(rejected_records(backlog, BROKER_CLOCK), load_id)
    redrive_rejects(warehouse)
    return redrive_outcomes(warehouse).drop("value")


def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Seed daily revenue from the order table, refresh it from the backlog, and return it."""
    revenue = _open_daily_revenue(Workspace(spark, output_dir))
    revenue.seed(read_orders(spark, data_dir))
    backlog = read_backlog(spark, data_dir)
    load_id = content_load_id("orders", backlog)
    revenue.refresh(extract_accepted_events(backlog, ORDERS, BROKER_CLOCK), load_id)
    is_refreshed = col("refreshed_by").eqNullSafe(load_id)
    return revenue.read().withColumn("refreshed", is_refreshed).drop("refreshed_by")


def nightly_load_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cuts: str | None = "2025-03-03,2025-03-06",
) -> DataFrame:
    """Load, repair, compact and refresh per backlog batch, then return daily totals per store.

    ``cuts`` is a comma-separated list of publish times that each start a new batch, if any.
    """
    workspace = Workspace(spark, output_dir)
    warehouse = workspace.warehouse
    revenue = _open_daily_revenue(workspace)
    warehouse.seed_tables(read_all_events(spark, data_dir))
    backlog = read_backlog(spark, data_dir)
    for start, end in pairwise(
        [None, *sorted(map(utc, cuts.split(",") if cuts else ())), None]
    ):
        run_load_cycle(
            backlog.filter(in_range(BROKER_CLOCK, start, end)), warehouse, revenue
        )

    def build_group_keys(store_name: str, date_col: Column | str) -> list[Column]:
        return [lit(store_name).alias("store"), to_date(date_col).alias("day")]

    still_rejected = redrive_outcomes(warehouse).filter(isnotnull("reason_after"))
    store_dfs = [
        *(
            df.select(build_group_keys(spec.table, "event_date"))
            for spec, df in warehouse.read_tables().items()
        ),
        still_rejected.select(build_group_keys("rejected_records", "ingestion_time")),
        revenue.read().select(
            *build_group_keys("daily_revenue", "order_day"), "orders", "revenue"
        ),
    ]
    record_count = F.sum(coalesce("orders", lit(1))).alias("records")
    return (
        union_by_name(store_dfs)
        .groupBy("store", "day")
        .agg(record_count, F.sum("revenue").alias("revenue"))
    )


def _open_daily_revenue(workspace: Workspace) -> DailyRevenue:
    return DailyRevenue(workspace.warehouse.spark, f"{workspace.folder}/daily_revenue")


def _summarize_day_partitions(tables: dict[EventSpec, DataFrame]) -> DataFrame:
    by_partition = report_per_table(tables, layout.partition_by_event_date).groupBy(
        "table_name", "event_date"
    )
    return by_partition.agg(
        count("*").alias("row_count"),
        F.max("ingestion_time").alias("last_ingestion_time"),
    )
