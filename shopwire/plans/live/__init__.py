"""Update live views from the backlog. Reusing an ``output_dir`` resumes the view stored there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwire.operators.orders import select_order_overview
from shopwire.plans.workspace import Workspace
from shopwire.sources.datasets import read_inventory, read_orders, stream_backlog
from shopwire.streaming.activity import ActivityWindows, UserSessions
from shopwire.streaming.monitoring import ErrorRate
from shopwire.streaming.orders import OrderStatus, OrdersWithRecentViews, StalledOrders
from shopwire.streaming.redeliveries import StockLevels, UniqueEvents
from shopwire.streaming.views import LiveView


def stream_upsert_order_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each order, seeded from the order table."""
    view = _open_view(OrderStatus, spark, output_dir)
    view.load_history(read_orders(spark, data_dir))
    return select_order_overview(view.catch_up(stream_backlog(spark, data_dir)))


def stream_stock_levels(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain stock levels per product and warehouse, seeded from the inventory table."""
    view = _open_view(StockLevels, spark, output_dir)
    view.load_history(read_inventory(spark, data_dir))
    return view.catch_up(stream_backlog(spark, data_dir))


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream so each accepted message is emitted once."""
    return _open_view(UniqueEvents, spark, output_dir).catch_up(
        stream_backlog(spark, data_dir)
    )


def stream_error_rate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Monitor the hourly message rejection rate."""
    return _open_view(ErrorRate, spark, output_dir).catch_up(
        stream_backlog(spark, data_dir)
    )


def stream_activity_windows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count events and users per platform over one-hour sliding windows."""
    return _open_view(ActivityWindows, spark, output_dir).catch_up(
        stream_backlog(spark, data_dir)
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group each user's activity into sessions."""
    return _open_view(UserSessions, spark, output_dir).catch_up(
        stream_backlog(spark, data_dir)
    )


def stream_orders_with_recent_views(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Enrich each new order with the product views that preceded it."""
    return _open_view(OrdersWithRecentViews, spark, output_dir).catch_up(
        stream_backlog(spark, data_dir)
    )


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each order that is still waiting after two days."""
    return _open_view(StalledOrders, spark, output_dir).catch_up(
        stream_backlog(spark, data_dir)
    )


def _open_view[View: LiveView](
    kind: type[View], spark: SparkSession, output_dir: str | None
) -> View:
    return kind(spark, f"{Workspace(spark, output_dir).folder}/views/{kind.__name__}")
