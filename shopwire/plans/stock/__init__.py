"""Inventory reports, including those that join stock movements with orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopwire.analytics import lookups, stock, supply
from shopwire.functions.times import utc
from shopwire.model import INVENTORY
from shopwire.plans.workspace import PERIOD_END, THREE_DAYS_AGO
from shopwire.sources.datasets import read_inventory, read_orders, read_table

BEST_SELLER = "e4b07d52-91ac-4c3e-b6f8-2a7d19c05e64"


def stock_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = utc("2025-01-27 12:00"),
    end: datetime = utc("2025-02-24 12:00"),
    product_id: str | None = BEST_SELLER,
    warehouse_id: str | None = None,
) -> DataFrame:
    """Return the stock movements for a product or warehouse within a time range."""
    table = read_table(spark, data_dir, INVENTORY)
    return lookups.get_stock_movements(table, start, end, product_id, warehouse_id)


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net stock level per product and warehouse."""
    return stock.stock_levels(read_inventory(spark, data_dir))


def stock_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing stock level for each day with stock movements."""
    return stock.compute_stock_level_history(read_inventory(spark, data_dir))


def stock_restatement(
    spark: SparkSession, data_dir: str, *, instant: datetime = THREE_DAYS_AGO
) -> DataFrame:
    """Show how late-arriving movements changed the stock levels reported as of ``instant``."""
    return stock.compute_stock_restatement(read_inventory(spark, data_dir), instant)


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-stock periods per product and warehouse."""
    return stock.stockout_periods(read_inventory(spark, data_dir))


def stock_flow_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each warehouse's weekly stock inflows and outflows by reason."""
    return stock.compute_stock_flow_by_reason(read_inventory(spark, data_dir))


def days_of_stock_cover(
    spark: SparkSession, data_dir: str, *, now: datetime = PERIOD_END
) -> DataFrame:
    """Estimate days of stock cover at the recent sales rate."""
    return stock.compute_days_of_stock_cover(read_inventory(spark, data_dir), now)


def stock_age_fifo(
    spark: SparkSession, data_dir: str, *, now: datetime = PERIOD_END
) -> DataFrame:
    """Compute the age of on-hand stock using FIFO."""
    return stock.stock_age_fifo(read_inventory(spark, data_dir), now)


def orders_with_inventory_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order status events to the stock movements recorded under their order ID."""
    return supply.join_orders_with_inventory_events(
        *_read_orders_and_inventory(spark, data_dir)
    )


def order_items_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its product's net stock level."""
    return supply.enrich_order_items_with_stock(
        *_read_orders_and_inventory(spark, data_dir)
    )


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with the stock level as of the order time."""
    return supply.compute_stock_at_order_time(
        *_read_orders_and_inventory(spark, data_dir)
    )


def reconcile_orders_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units shipped against units recorded as sold."""
    return supply.reconcile_orders_with_stock(
        *_read_orders_and_inventory(spark, data_dir)
    )


def allocate_stock_to_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to unshipped orders, oldest first."""
    return supply.allocate_stock_to_open_orders(
        *_read_orders_and_inventory(spark, data_dir)
    )


def _read_orders_and_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, data_dir), read_inventory(spark, data_dir)
