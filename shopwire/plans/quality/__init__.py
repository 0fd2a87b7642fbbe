"""Data quality checks for the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopwire.analytics.estimates import estimate_lag_quantiles
from shopwire.functions.times import MINUTE, WEEK
from shopwire.model import ACTIVITY, INVENTORY
from shopwire.plans.workspace import PERIOD_END, PERIOD_START
from shopwire.quality import arrivals, tables
from shopwire.sources.datasets import (
    read_activity,
    read_all_events,
    read_events,
    read_inventory,
    read_orders,
)


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stock movements whose quantity or reason is outside the allowed values."""
    return tables.check_value_domains(read_inventory(spark, data_dir))


def profile_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, empty strings and distinct values of every field."""
    return tables.profile_tables(read_all_events(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure referential integrity across the three event tables."""
    readers = (read_orders, read_inventory, read_activity)
    return tables.check_relationships(*(reader(spark, data_dir) for reader in readers))


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose total does not reconcile with their line items."""
    return tables.order_total_audit(read_orders(spark, data_dir))


def order_status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-order status events that arrived after a later lifecycle status."""
    return tables.order_status_regressions(read_orders(spark, data_dir))


def order_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose customer, date, items, address or total changed between messages."""
    return tables.order_amendments(read_orders(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inconsistent spellings of statuses, countries, reasons, activities and platforms."""
    return tables.label_spellings(read_all_events(spark, data_dir))


def warehouse_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late events and missing or inaccurate timestamps per warehouse."""
    return arrivals.warehouse_reporting(read_inventory(spark, data_dir))


def ingestion_pauses(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: int = 60,
    end: datetime | None = None,
) -> DataFrame:
    """List each table's ingestion gaps longer than ``minutes``, including ongoing gaps."""
    return arrivals.ingestion_pauses(
        read_all_events(spark, data_dir), minutes * MINUTE, end
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days it takes for all rows of each event date to arrive."""
    return arrivals.summarize_late_arrivals(read_all_events(spark, data_dir))


def ingestion_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = PERIOD_START + WEEK,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Flag drops and spikes in hourly ingestion volume."""
    return arrivals.compute_volume_alerts(read_all_events(spark, data_dir), start, end)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag quantiles, excluding orders as their timestamp isn't per message."""
    events_by_spec = {
        spec: read_events(spark, data_dir, spec) for spec in (INVENTORY, ACTIVITY)
    }
    return estimate_lag_quantiles(events_by_spec)
