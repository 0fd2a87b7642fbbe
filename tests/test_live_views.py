"""Streaming views must not depend on message order, batch boundaries, restarts or retries."""

from __future__ import annotations

from datetime import timedelta

import pytest

from shopwire.functions.times import HOUR
from shopwire.model import ACTIVITY, INVENTORY, ORDERS
from shopwire.sources.datasets import read_inventory, read_orders
from shopwire.sources.messages import read_message_stream
from shopwire.streaming.activity import ActivityWindows, UserSessions
from shopwire.streaming.monitoring import ErrorRate
from shopwire.streaming.orders import OrderStatus, OrdersWithRecentViews, StalledOrders
from shopwire.streaming.redeliveries import StockLevels, UniqueEvents
from tests.builders import (
    DEFAULT_TIMESTAMP,
    make_message,
    make_payload,
    publish_messages,
)
from tests.comparing import collect_records
from tests.faults import list_data_files

MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)

VIEWS = {
    "stream_upsert_order_status": OrderStatus,
    "stream_stock_levels": StockLevels,
    "stream_drop_redeliveries": UniqueEvents,
    "stream_error_rate": ErrorRate,
    "stream_activity_windows": ActivityWindows,
    "stream_user_sessions": UserSessions,
    "stream_orders_with_recent_views": OrdersWithRecentViews,
    "stream_stalled_orders": StalledOrders,
}
HISTORY_READERS = {OrderStatus: read_orders, StockLevels: read_inventory}


@pytest.fixture
def feed(spark, set_conf, tmp_path):
    """Provide a function that publishes a batch, restarts a view and returns its result."""
    set_conf("spark.sql.shuffle.partitions", "2")

    def run_batch(view_cls, *messages):
        publish_messages(tmp_path / "in", list(messages))
        stream = read_message_stream(
            spark, str(tmp_path / "in"), maxFilesPerTrigger="1"
        )
        return view_cls(spark, str(tmp_path / "view")).catch_up(stream)

    return run_batch


def test_late_event_merges_two_sessions(feed):
    def make_activity_message(minutes: int) -> dict:
        event_time = DEFAULT_TIMESTAMP + minutes * MINUTE
        return make_message(
            minutes, make_payload(ACTIVITY, user_id="ann", timestamp=event_time)
        )

    assert (
        feed(UserSessions, make_activity_message(0), make_activity_message(60)).count()
        == 2
    )
    assert collect_records(feed(UserSessions, make_activity_message(30))) == [
        {
            "user_id": "ann",
            "started_at": DEFAULT_TIMESTAMP,
            "ended_at": DEFAULT_TIMESTAMP + HOUR,
            "events": 3,
        }
    ]


def test_stalled_order_alert_fires_after_deadline_and_clears_only_for_on_time_update(
    feed,
):
    deadline = DEFAULT_TIMESTAMP + 48 * HOUR

    def make_status_message(status: str, publish_time) -> dict:
        return make_message(
            0, make_payload(ORDERS, order_id="o1", status=status), publish_time
        )

    assert feed(
        StalledOrders,
        make_status_message("pending", DEFAULT_TIMESTAMP),
        make_message(1, "junk", deadline),
    ).isEmpty()
    assert feed(StalledOrders, make_message(2, "junk", deadline + TICK)).count() == 1
    assert (
        feed(StalledOrders, make_status_message("shipped", deadline + TICK)).count()
        == 1
    )
    assert feed(StalledOrders, make_status_message("cancelled", deadline)).isEmpty()


def test_recent_views_include_late_events_across_midnight(feed):
    order_time = DEFAULT_TIMESTAMP.replace(hour=0, minute=10)
    order = make_payload(
        ORDERS,
        order_id="o1",
        customer_id="ann",
        status="pending",
        order_date=order_time,
    )

    def make_view_message(message_id: int, time_before_order: timedelta) -> dict:
        fields = {
            "user_id": "ann",
            "activity_type": "view_product",
            "timestamp": order_time - time_before_order,
        }
        return make_message(message_id, make_payload(ACTIVITY, **fields))

    initial_df = feed(
        OrdersWithRecentViews,
        make_message(0, order),
        make_view_message(1, 30 * MINUTE + TICK),
    )
    assert initial_df.first().recent_views == 0
    assert (
        feed(OrdersWithRecentViews, make_view_message(2, 30 * MINUTE))
        .first()
        .recent_views
        == 1
    )
    (final_row,) = collect_records(
        feed(
            OrdersWithRecentViews,
            make_view_message(3, MINUTE),
            make_view_message(3, MINUTE),
            make_view_message(4, -TICK),
        )
    )
    assert (final_row["recent_views"], final_row["last_view_time"]) == (
        2,
        order_time - MINUTE,
    )


def test_recent_views_handle_minimum_order_date(feed):
    order_fields = {
        "customer_id": "ann",
        "status": "pending",
        "order_date": "0001-01-01",
    }
    result_df = feed(
        OrdersWithRecentViews,
        make_message(0, make_payload(ORDERS, order_id="o1", **order_fields)),
    )
    assert result_df.select("recent_views").collect() == [(0,)]


@pytest.mark.parametrize(
    "kind",
    [OrderStatus, StalledOrders, OrdersWithRecentViews, UniqueEvents, StockLevels],
)
def test_batch_skips_files_from_other_hours(feed, tmp_path, kind):
    def make_hourly_batch(hour: int) -> list[dict]:
        timestamp = DEFAULT_TIMESTAMP + hour * HOUR
        order_fields = {
            "customer_id": "ann",
            "status": "pending",
            "order_date": timestamp,
        }
        order = make_payload(ORDERS, order_id=f"o{hour}", **order_fields)
        movement = make_payload(INVENTORY, inventory_id="i", quantity_change=1)
        return [
            make_message(hour, order, timestamp),
            make_message(100 + hour, movement, timestamp),
        ]

    feed(kind, *make_hourly_batch(0), *make_hourly_batch(8))
    for path in list_data_files(tmp_path / "view"):
        path.write_text("corrupted on purpose, so that reading this file would fail")
    files_before = list_data_files(tmp_path / "view")
    feed(kind, *make_hourly_batch(4))
    assert list_data_files(tmp_path / "view") > files_before


def test_stock_levels_return_null_on_int64_overflow_and_preserve_state(feed):
    def make_inventory_message(message_id: int, product_id: str, quantity: int) -> dict:
        payload = make_payload(
            INVENTORY, inventory_id="i", product_id=product_id, quantity_change=quantity
        )
        return make_message(message_id, payload)

    def update_stock_levels(*messages: dict) -> dict:
        return dict(
            feed(StockLevels, *messages).select("product_id", "stock").collect()
        )

    max_int64 = 2**63 - 1
    first_batch = [
        make_inventory_message(0, "huge", max_int64),
        make_inventory_message(1, "huge", 5),
        make_inventory_message(2, "mug", 2),
    ]
    assert update_stock_levels(*first_batch) == {"huge": None, "mug": 2}
    assert update_stock_levels(make_inventory_message(3, "huge", -max_int64)) == {
        "huge": 5,
        "mug": 2,
    }
