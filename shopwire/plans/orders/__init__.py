"""Order and product reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shopwire.analytics import lookups, orders, products
from shopwire.functions.times import utc
from shopwire.model import ORDERS
from shopwire.plans.workspace import FIRST_DAY, LAST_DAY
from shopwire.sources.datasets import read_orders, read_table


def order_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = utc("2025-02-01"),
    end: datetime = utc("2025-02-15"),
    status: str | None = "shipped",
    customer_id: str | None = None,
) -> DataFrame:
    """Return the status events for orders placed within a time range."""
    table = read_table(spark, data_dir, ORDERS)
    return lookups.order_history(table, start, end, status, customer_id)


def current_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each order."""
    return orders.get_current_order_status(read_orders(spark, data_dir))


def order_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order's events into status validity periods."""
    return orders.build_order_status_periods(read_orders(spark, data_dir))


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping and delivery lead times per country."""
    return orders.compute_fulfilment_times(read_orders(spark, data_dir))


def open_orders_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count the open orders at the end of each day."""
    return orders.open_orders_by_day(read_orders(spark, data_dir), first_day, last_day)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by day, country and status."""
    return orders.revenue_rollup(read_orders(spark, data_dir))


def top_products_by_country(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank the top-selling products in each country."""
    return products.get_top_products_by_country(read_orders(spark, data_dir), top)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily unit price history of each product."""
    return products.compute_product_price_history(read_orders(spark, data_dir))


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that appear in the same orders."""
    return products.find_products_bought_together(
        read_orders(spark, data_dir), min_baskets
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the co-purchase graph."""
    return products.product_rank(read_orders(spark, data_dir))
