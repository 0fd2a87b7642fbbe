"""Inventory reports. Stock is the sum of movements from a zero balance and can be negative."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    to_date,
    try_divide,
    when,
)

from shopwire.functions.aggregates import total
from shopwire.functions.times import DAY, in_range, utc, week_start
from shopwire.model import MOVEMENT_REASONS
from shopwire.operators.timeline import compute_hot_key_slices, with_running_aggregates

STOCK_KEY_COLUMNS = ["product_id", "warehouse_id"]

_FLOW_COLUMNS = {
    "restock": "restocked",
    "sale": "sold",
    "return": "returned",
    "damage": "damaged",
}


def stock_levels(inventory: DataFrame) -> DataFrame:
    """Compute net stock per product and warehouse, including movements with a null timestamp."""
    return inventory.groupBy(*STOCK_KEY_COLUMNS).agg(
        total("quantity_change").alias("stock"),
        count("*").alias("movements"),
        F.max("timestamp").alias("last_movement_time"),
    )


def compute_net_stock_by_product(inventory: DataFrame) -> DataFrame:
    """Compute ``net_stock`` across all warehouses for each non-null ``product_id``."""
    movements = inventory.filter(isnotnull("product_id"))
    return movements.groupBy("product_id").agg(
        total("quantity_change").alias("net_stock")
    )


def compute_stock_level_history(inventory: DataFrame) -> DataFrame:
    """Compute net change and closing stock per product and warehouse on each day with movements."""
    daily_changes = (
        inventory.filter(isnotnull("timestamp"))
        .groupBy(*STOCK_KEY_COLUMNS, to_date("timestamp").alias("event_date"))
        .agg(total("quantity_change").alias("net_change"))
    )
    running_window = Window.partitionBy(*STOCK_KEY_COLUMNS).orderBy("event_date")
    return daily_changes.withColumn(
        "closing_stock", F.sum("net_change").over(running_window)
    )


def compute_stock_restatement(inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Return stock at ``as_of``, both as reported then and as restated by late-arriving events."""
    was_ingested = col("ingestion_time") <= utc(as_of)
    return (
        inventory.filter(col("timestamp") <= utc(as_of))
        .groupBy(*STOCK_KEY_COLUMNS)
        .agg(
            total("quantity_change", was_ingested).alias("reported_stock"),
            total("quantity_change").alias("restated_stock"),
            count_if(~was_ingested).alias("late_movements"),
        )
    )


def stockout_periods(inventory: DataFrame) -> DataFrame:
    """Find contiguous periods of zero or negative stock for each product and warehouse.

    Movements with the same timestamp are netted. An ongoing stockout has a null ``out_until``.
    """
    movements = inventory.dropna(subset=[*STOCK_KEY_COLUMNS, "timestamp"])
    window_args = (
        STOCK_KEY_COLUMNS,
        ["timestamp"],
        compute_hot_key_slices(movements.select(*STOCK_KEY_COLUMNS), "timestamp"),
    )
    net_changes = movements.groupBy(*STOCK_KEY_COLUMNS, "timestamp").agg(
        total("quantity_change").alias("change")
    )
    event_time = col("timestamp")
    level = col("level")
    change = col("change")
    levels = with_running_aggregates(
        net_changes,
        *window_args,
        level=(F.sum, change),
        first_moved=(F.min, event_time),
    )
    is_stockout = level <= 0
    was_stockout = (level - change <= 0) & (event_time > col("first_moved"))
    # Keep only the rows within each stockout period and the row that ends it.
    stockout_rows = with_running_aggregates(
        levels.filter(is_stockout | was_stockout),
        *window_args,
        out_from=(F.max, when(~was_stockout, event_time)),
    )
    return stockout_rows.groupBy(*STOCK_KEY_COLUMNS, "out_from").agg(
        F.max(when(~is_stockout, event_time)).alias("out_until"),
        F.min(level).alias("lowest_level"),
    )


def compute_stock_flow_by_reason(inventory: DataFrame) -> DataFrame:
    """Compute weekly opening stock, changes by reason and closing stock for each warehouse."""
    reason = col("reason")
    flow_conditions = {name: reason == value for value, name in _FLOW_COLUMNS.items()}
    flow_conditions["other_change"] = isnull(reason) | ~reason.isin(*MOVEMENT_REASONS)
    weekly_flows = (
        inventory.filter(isnotnull("timestamp"))
        .groupBy("warehouse_id", week_start("timestamp").alias("week_start"))
        .agg(
            total("quantity_change").alias("net"),
            *(
                total("quantity_change", condition).alias(name)
                for name, condition in flow_conditions.items()
            ),
        )
    )
    closing_stock = F.sum("net").over(
        Window.partitionBy("warehouse_id").orderBy("week_start")
    )
    return weekly_flows.select(
        "warehouse_id",
        "week_start",
        (closing_stock - col("net")).alias("opening_stock"),
        *flow_conditions,
        closing_stock.alias("closing_stock"),
    )


def compute_days_of_stock_cover(
    inventory: DataFrame, now: datetime, lookback_days: int = 28
) -> DataFrame:
    """Compute days of stock cover at the average sales rate over the last ``lookback_days``.

    Cover is null for in-stock products with no sales in that window.
    """
    is_recent_sale = (
        (col("reason") == "sale")
        & (col("quantity_change") < 0)
        & in_range("timestamp", start=now - lookback_days * DAY)
    )
    levels = (
        _get_movements_before(inventory, now)
        .groupBy(*STOCK_KEY_COLUMNS)
        .agg(
            total("quantity_change").alias("stock"),
            (-total("quantity_change", is_recent_sale)).alias("units_sold"),
        )
    )
    cover_days = try_divide(col("stock") * float(lookback_days), "units_sold")
    return levels.withColumn(
        "days_of_cover", when(col("stock") > 0, cover_days).otherwise(0.0)
    )


def stock_age_fifo(inventory: DataFrame, now: datetime) -> DataFrame:
    """Break down remaining stock by receipt date and age, assuming FIFO depletion."""
    change = col("quantity_change")
    received = col("units_received")
    daily_flows = (
        _get_movements_before(inventory, now)
        .groupBy(*STOCK_KEY_COLUMNS, to_date("timestamp").alias("received_date"))
        .agg(
            total(change, change > 0).alias("units_received"),
            total(change, change < 0).alias("out"),
        )
    )
    stock_window = Window.partitionBy(*STOCK_KEY_COLUMNS)
    cumulative_received = F.sum(received).over(stock_window.orderBy("received_date"))
    cumulative_remaining = cumulative_received + F.sum("out").over(stock_window)
    return daily_flows.select(
        *STOCK_KEY_COLUMNS,
        "received_date",
        received,
        least(received, cumulative_remaining).alias("units_left"),
        datediff(lit(utc(now).date()), "received_date").alias("age_days"),
    ).filter("units_left > 0")


def _get_movements_before(inventory: DataFrame, now: datetime) -> DataFrame:
    return inventory.dropna(subset=STOCK_KEY_COLUMNS).filter(
        in_range("timestamp", end=now)
    )
