"""Look up events by time range and clustering keys, the access pattern the table layout targets.

On a stored table, the time range prunes date partitions and the keys enable file skipping within
each partition. An omitted key matches all values, including null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopwire.model import ACTIVITY, INVENTORY, ORDERS, EventSpec
from shopwire.operators.layout import filter_events_between
from shopwire.operators.orders import select_order_overview
from shopwire.operators.reshape import flatten


def order_history(
    orders: DataFrame,
    start: datetime,
    end: datetime,
    status: str | None = None,
    customer_id: str | None = None,
) -> DataFrame:
    """Return current and historical status messages for orders placed in a time range."""
    return select_order_overview(
        _filter_events(
            orders, ORDERS, start, end, status=status, customer_id=customer_id
        )
    )


def get_stock_movements(
    inventory: DataFrame,
    start: datetime,
    end: datetime,
    product_id: str | None = None,
    warehouse_id: str | None = None,
) -> DataFrame:
    """Return stock movements in a time range."""
    return _filter_events(
        inventory,
        INVENTORY,
        start,
        end,
        product_id=product_id,
        warehouse_id=warehouse_id,
    )


def user_interactions(
    activity: DataFrame,
    start: datetime,
    end: datetime,
    user_id: str | None = None,
    activity_type: str | None = None,
) -> DataFrame:
    """Return activity events in a time range, with session and platform as top-level columns."""
    filtered = _filter_events(
        activity, ACTIVITY, start, end, user_id=user_id, activity_type=activity_type
    )
    return flatten(filtered)


def _filter_events(
    events: DataFrame,
    spec: EventSpec,
    start: datetime,
    end: datetime,
    **key_filters: str | None,
) -> DataFrame:
    filtered = filter_events_between(events, spec, start, end)
    for name, value in key_filters.items():
        if value is not None:
            filtered = filtered.filter(col(name) == value)
    return filtered.select(*spec.schema.names).drop("event_type")
