"""Reports that combine orders and inventory: reconciliation, stock availability and allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from shopwire.analytics.stock import compute_net_stock_by_product
from shopwire.functions.aggregates import total
from shopwire.operators.joins import join_many_to_many, join_lookup
from shopwire.operators.orders import current_orders, explode_order_lines, sequence_key
from shopwire.operators.reshape import union_by_name
from shopwire.operators.timeline import (
    compute_hot_key_slices,
    join_as_of,
    with_range_blocks,
    with_running_aggregates,
)

UNSHIPPED_STATUSES = ("pending", "processing")
SHIPPED_STATUSES = ("shipped", "delivered")

_ORDER_LINE_COLUMNS = ["order_id", "line_no", "product_id", "quantity"]


def join_orders_with_inventory_events(
    orders: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Join each order status message to every stock movement recorded under its order id."""
    messages = orders.select(
        "order_id", "status", col("ingestion_time").alias("order_ingestion_time")
    )
    movements = inventory.select(
        col("inventory_id").alias("order_id"),
        "product_id",
        "warehouse_id",
        "quantity_change",
        "reason",
        col("timestamp").alias("movement_time"),
    )
    return join_many_to_many(messages, movements, "order_id")


def enrich_order_items_with_stock(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add net stock to each status message's order lines; null if the product has no movements."""
    lines = explode_order_lines(orders).select(
        "order_id", "status", "ingestion_time", "line_no", "product_id", "quantity"
    )
    return join_lookup(lines, compute_net_stock_by_product(inventory), ["product_id"])


def compute_stock_at_order_time(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each order line with the product's stock across all warehouses as of order time."""
    lines = explode_order_lines(current_orders(orders, "order_date", "items")).select(
        *_ORDER_LINE_COLUMNS, "order_date"
    )
    movements = inventory.withColumnRenamed("timestamp", "order_date")
    product_ids = inventory.select("product_id").union(
        orders.select(explode("items.product_id"))
    )
    slices = compute_hot_key_slices(product_ids, "order_date")
    net_change_agg = (F.sum, col("quantity_change"))
    joined = join_as_of(
        lines, movements, "product_id", "order_date", slices, moved=net_change_agg
    )
    has_join_keys = isnotnull("product_id") & isnotnull("order_date")
    stock_at_order_time = when(has_join_keys, coalesce("moved", lit(0)))
    return joined.select(
        *lines.columns,
        stock_at_order_time.alias("stock_then"),
        (stock_at_order_time >= col("quantity")).alias("in_stock"),
    )


def reconcile_orders_with_stock(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare units in orders that ever shipped with inventory units booked as sold, by product."""
    order_summaries = orders.groupBy("order_id").agg(
        F.max(sequence_key("items"))["items"].alias("items"),
        bool_or(col("status").isin(*SHIPPED_STATUSES)).alias("was_shipped"),
    )
    shipped_lines = explode_order_lines(order_summaries.filter("was_shipped")).select(
        "product_id", "quantity"
    )
    sales = inventory.filter(col("reason") == "sale").select(
        "product_id", "quantity_change"
    )
    return (
        union_by_name([shipped_lines, sales])
        .filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            total("quantity").alias("units_shipped"),
            (-total("quantity_change")).alias("units_booked"),
        )
        .withColumn("difference", col("units_shipped") - col("units_booked"))
    )


def allocate_stock_to_open_orders(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Allocate net stock to unshipped order lines, oldest order first, and report backorders.

    Each line is allocated from the stock remaining after all earlier lines, so a running sum of
    demand replaces sequential processing.
    """
    latest_orders = current_orders(orders, "status", "order_date", "items")
    lines = (
        explode_order_lines(
            latest_orders.filter(col("status").isin(*UNSHIPPED_STATUSES))
        )
        .filter("product_id IS NOT NULL AND quantity > 0")
        .select(
            *_ORDER_LINE_COLUMNS, isnull("order_date").alias("undated"), "order_date"
        )
    )
    sort_cols = ["undated", "order_date", "order_id", "line_no"]
    quantity = col("quantity")
    with_blocks = with_range_blocks(lines, "product_id", *sort_cols)
    with_demand = with_running_aggregates(
        with_blocks, ["product_id"], sort_cols, col("block"), demand=(F.sum, quantity)
    )
    available_stock = greatest(col("net_stock") - (col("demand") - quantity), lit(0))
    allocated = least(quantity, available_stock)
    return join_lookup(
        with_demand, compute_net_stock_by_product(inventory), ["product_id"]
    ).select(
        *_ORDER_LINE_COLUMNS,
        allocated.alias("allocated"),
        (quantity - allocated).alias("backordered"),
    )
