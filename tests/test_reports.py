"""Test reports on small synthetic datasets against hand-computed results."""

from __future__ import annotations

import unicodedata
from datetime import date

import pytest

from shopwire.functions.times import DAY, HOUR, MINUTE, utc
from shopwire.model import ACTIVITY, INVENTORY, ORDERS
from shopwire.plans.catalog import PLANS
from tests.builders import make_event, make_message, write_data_folder
from tests.comparing import collect_records

NOON = utc("2025-02-10 12:00")


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a plan on the given events and returns a set of row tuples."""

    def run_report(
        plan_name: str, *events: dict, messages: tuple[dict, ...] = (), **plan_kwargs
    ) -> set[tuple]:
        tables = {"raw_messages": list(messages)}
        for event in events:
            tables.setdefault(f"{event['event_type']}_events", []).append(event)
        records = collect_records(
            PLANS[plan_name](
                spark, write_data_folder(tmp_path, **tables), **plan_kwargs
            )
        )
        distinct_rows = {tuple(record.values()) for record in records}
        assert len(distinct_rows) == len(records)
        return distinct_rows

    return run_report


def make_inventory_event(
    quantity: int | None, event_time, product_id: str = "mug", **extra_fields: object
) -> dict:
    stock_key = {"product_id": product_id, "warehouse_id": "north"}
    return make_event(
        INVENTORY,
        **stock_key,
        quantity_change=quantity,
        timestamp=event_time,
        **extra_fields,
    )


def test_label_spellings_detect_case_separator_and_unicode_variants(report):
    canonical, decomposed = (
        unicodedata.normalize(form, "Île Maravel") for form in ("NFC", "NFD")
    )
    countries = (
        [canonical] * 3
        + [decomposed] * 2
        + ["île_maravel", "Ile Maravel", "Elsewhere", None]
    )
    orders = [
        make_event(ORDERS, shipping_address={"country": country})
        for country in countries
    ]
    assert report("label_spellings", *orders) == {
        ("order_events", "shipping_address.country", decomposed, 2, canonical, 3),
        ("order_events", "shipping_address.country", "île_maravel", 1, canonical, 3),
    }


def test_ingestion_gaps_include_ongoing_gap(report):
    orders = [
        make_event(ORDERS, ingestion_time=NOON + hours * HOUR)
        for hours in (-3, -2, 0.5)
    ]
    movements = [
        make_event(INVENTORY, ingestion_time=NOON + hours * HOUR) for hours in range(11)
    ]
    closed_gap = ("order_events", NOON - 2 * HOUR, NOON + HOUR / 2, 150.0)
    assert report("ingestion_pauses", *orders, *movements) == {
        closed_gap,
        ("order_events", NOON + HOUR / 2, None, 570.0),
    }
    assert report("ingestion_pauses", *orders, *movements, end=NOON + HOUR) == {
        closed_gap
    }
    assert report("ingestion_pauses", *movements, end=NOON + 12 * HOUR) == {
        ("inventory_events", NOON + 10 * HOUR, None, 120.0)
    }


def test_warehouse_reporting_counts_missing_future_and_late_timestamps(report):
    event_times = [None, NOON + MINUTE, NOON - HOUR, NOON - HOUR - MINUTE, NOON - DAY]
    movements = [
        make_inventory_event(1, event_time, ingestion_time=NOON)
        for event_time in event_times
    ]
    assert report("warehouse_reporting", *movements) == {("north", 5, 1, 1, 2, 2, NOON)}


def test_duplicate_message_counts_distinguish_redeliveries_from_resends(report):
    first_day_messages = [make_message(1, "a", NOON)] * 2 + [
        make_message(2, "a", NOON),
        make_message(3, "b", NOON),
    ]
    messages = (
        *first_day_messages,
        make_message(4, "b", NOON + DAY),
        make_message(5, "c", NOON + DAY),
    )
    assert report("repeated_messages", messages=messages) == {
        (date(2025, 2, 10), 4, 1, 1),
        (date(2025, 2, 11), 2, 0, 1),
    }


def test_order_amendments_ignore_status_only_changes(report):
    assert report(
        "order_amendments",
        make_event(ORDERS, order_id="same", status="pending", total_amount=5.0),
        make_event(ORDERS, order_id="same", status="shipped", total_amount=5.0),
        make_event(ORDERS, order_id="amended", total_amount=5.0),
        make_event(ORDERS, order_id="amended", total_amount=6.0, customer_id="ann"),
    ) == {("amended", 2, True, False, False, False, True)}


def test_purchase_funnel_requires_steps_in_order_within_one_day(report):
    def make_funnel_events(
        user_id: str, view_hours: float, order_hours: float
    ) -> list[dict]:
        view_time = NOON + view_hours * HOUR
        order_time = NOON + order_hours * HOUR
        return [
            make_event(
                ACTIVITY, user_id=user_id, activity_type="login", timestamp=NOON
            ),
            make_event(
                ACTIVITY,
                user_id=user_id,
                activity_type="view_product",
                timestamp=view_time,
            ),
            make_event(
                ORDERS, order_id=user_id, customer_id=user_id, order_date=order_time
            ),
        ]

    events = (
        make_funnel_events("at once", 0, 0)
        + make_funnel_events("next morning", 1, 23.9)
        + make_funnel_events("too late", 1, 24)
    )
    events += make_funnel_events("orders first", 2, 1) + make_funnel_events(
        "views first", -1, 1
    )
    assert report("purchase_funnel", *events) == {(NOON.date(), 5, 4, 2)}


def test_stockout_periods_aggregate_movements_with_same_timestamp(report):
    changes = [(0, 5), (1, -9), (1, 9), (2, -5), (3, -2), (4, None), (5, 3), (6, -1)]
    assert report(
        "stockout_periods",
        *(make_inventory_event(q, NOON + h * HOUR) for h, q in changes),
    ) == {
        ("mug", "north", NOON + 2 * HOUR, NOON + 5 * HOUR, -2),
        ("mug", "north", NOON + 6 * HOUR, None, 0),
    }


def test_order_backlog_carries_forward_and_includes_reopened_orders(report):
    status_changes = {
        "2025-02-16": "pending",
        "2025-02-18": "delivered",
        "2025-02-28 23:59": "shipped",
    }
    order_events = [
        make_event(
            ORDERS,
            order_id="o",
            order_date=NOON,
            status=status,
            ingestion_time=utc(timestamp),
        )
        for timestamp, status in status_changes.items()
    ]
    backlog_rows = report("open_orders_by_day", *order_events)
    assert len(backlog_rows) == 141
    assert {row for row in backlog_rows if any(row[2:])} == {
        (date(2025, 2, 16), "pending", 1, 0),
        (date(2025, 2, 17), "pending", 1, 1),
        (date(2025, 2, 28), "shipped", 1, 1),
    }


def test_fifo_consumes_oldest_stock_regardless_of_withdrawal_time(report):
    changes = [(-1, -7), (0, 2), (0, 3), (1, 4), (2, 1), (30, -50)]
    movements = [
        make_inventory_event(quantity, NOON + days * DAY) for days, quantity in changes
    ]
    sold_out_movements = [
        make_inventory_event(1, NOON, "cup"),
        make_inventory_event(-2, NOON, "cup"),
    ]
    assert report("stock_age_fifo", *movements, *sold_out_movements) == {
        ("mug", "north", date(2025, 2, 11), 4, 2, 18),
        ("mug", "north", date(2025, 2, 12), 1, 1, 17),
    }
