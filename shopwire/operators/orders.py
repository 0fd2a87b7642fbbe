"""Derive current order state from status messages, and explode orders into line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from shopwire.model import ORDER_STATUS_SEQUENCE, ORDERS

# Tie-breakers, in priority order, for rows of an order with the same ingestion time and status.
_TIE_BREAKERS = (
    "customer_id",
    "order_date",
    "total_amount",
    "shipping_address",
    "items",
)
_ALL_COLUMNS = tuple(name for name in ORDERS.schema.names if name != "order_id")


def order_status_rank() -> Column:
    """Rank the status from 1 (pending) to 4 (delivered), or 0 for any other value or null."""
    return coalesce(
        array_position(lit(list(ORDER_STATUS_SEQUENCE)), col("status")), lit(0)
    )


def sequence_key(*columns: str) -> Column:
    """Build a struct sort key for an order's rows that includes ``columns`` (all by default).

    Rows sort by ingestion time, then status rank, then the remaining values, so results don't
    depend on input order. Tie-breakers after the last requested column cannot change the result
    and are omitted, which lets most reports avoid reading ``items``.
    """
    requested_cols = columns or _ALL_COLUMNS
    num_tie_breakers = max(
        (n for n, name in enumerate(_TIE_BREAKERS, 1) if name in requested_cols),
        default=0,
    )
    other_cols = [
        name
        for name in requested_cols
        if name not in ("ingestion_time", "status", *_TIE_BREAKERS)
    ]
    rank = order_status_rank().alias("rank")
    return struct(
        "ingestion_time", rank, "status", *_TIE_BREAKERS[:num_tie_breakers], *other_cols
    )


def current_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and ``columns`` (all by default) from the latest record of each order.

    Uses an aggregate rather than a window, so partial aggregation reduces each order to one row per
    task before the shuffle.
    """
    latest = orders.groupBy("order_id").agg(F.max(sequence_key(*columns)).alias("row"))
    return latest.select(
        "order_id", *(f"row.{name}" for name in columns or _ALL_COLUMNS)
    )


def explode_order_lines(orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``items`` into one row per item, with a 1-based ``line_no`` and the item's fields.

    With ``keep_empty``, an order without items produces one row with nulls in those columns.
    """
    other_cols = [name for name in orders.columns if name != "items"]
    explode = posexplode_outer if keep_empty else posexplode
    items = orders.select(*other_cols, explode("items").alias("position", "item"))
    return items.select(*other_cols, (col("position") + 1).alias("line_no"), "item.*")


def item_count() -> Column:
    return coalesce(array_size("items"), lit(0))


def select_order_overview(orders: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by the flattened order columns used in reports."""
    return orders.select(
        *leading_cols,
        "order_id",
        "customer_id",
        "order_date",
        "status",
        item_count().alias("item_count"),
        "shipping_address.country",
        "total_amount",
        "ingestion_time",
    )
