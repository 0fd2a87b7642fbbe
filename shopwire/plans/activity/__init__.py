"""Reports on user activity and its conversion to orders."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shopwire.analytics import activity, customers, estimates, lookups
from shopwire.functions.times import utc
from shopwire.model import ACTIVITY
from shopwire.plans.workspace import (
    FIRST_DAY,
    LAST_DAY,
    PERIOD_END,
    PERIOD_START,
    Workspace,
)
from shopwire.sources.datasets import read_activity, read_orders, read_table
from shopwire.sources.loads import build_load_writer

GUEST_ACCOUNT = "7c1e5a90-3b2d-4f68-9a47-d05e8c6b21f3"


def user_interactions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = utc("2025-02-01"),
    end: datetime = PERIOD_END,
    user_id: str | None = GUEST_ACCOUNT,
    activity_type: str | None = "view_product",
) -> DataFrame:
    """Look up activity events in a time range by user or activity type."""
    table = read_table(spark, data_dir, ACTIVITY)
    return lookups.user_interactions(table, start, end, user_id, activity_type)


def activity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and sessions per day and activity type."""
    return activity.activity_trends(read_activity(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reported session."""
    return activity.summarize_sessions(read_activity(spark, data_dir))


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive activities within a session."""
    return activity.compute_activity_transitions(read_activity(spark, data_dir))


def retention_cohorts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Compute retention for weekly cohorts of new users."""
    return activity.compute_cohort_retention(read_activity(spark, data_dir), start, end)


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count new users and rolling 1-, 7- and 28-day active users for each day."""
    return activity.rolling_active_users(
        read_activity(spark, data_dir), first_day, last_day
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that share sessions or private addresses."""
    return activity.linked_user_groups(read_activity(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write user sketches per day and platform, then estimate active users over longer periods."""
    path = f"{Workspace(spark, output_dir).folder}/user_sketches"
    sketches = estimates.build_daily_user_sketches(read_activity(spark, data_dir))
    build_load_writer(sketches, "day").parquet(path)
    stored_sketches = spark.read.schema(estimates.SKETCH_SCHEMA).parquet(path)
    return estimates.estimate_active_users(stored_sketches)


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the users and IP addresses that account for a large share of all activity."""
    return estimates.find_heavy_hitters(
        read_activity(spark, data_dir), ["user_id", "ip_address"], share
    )


def orders_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order status message with its customer's activity."""
    return customers.enrich_orders_with_activity(
        *_read_orders_and_activity(spark, data_dir)
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders and engagement."""
    return customers.summarize_customers(*_read_orders_and_activity(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per day at each funnel stage: login, product view, then order."""
    return customers.purchase_funnel(*_read_orders_and_activity(spark, data_dir))


def order_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the last session and platform before it."""
    return customers.compute_last_touch_attribution(
        *_read_orders_and_activity(spark, data_dir)
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, *, now: datetime = PERIOD_END
) -> DataFrame:
    """List the carts that did not convert to an order within a day."""
    return customers.find_abandoned_carts(
        *_read_orders_and_activity(spark, data_dir), now
    )


def _read_orders_and_activity(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, data_dir), read_activity(spark, data_dir)
