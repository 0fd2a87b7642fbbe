"""Tests for user data erasure. All IDs, addresses and malformed payloads are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopwire.functions.times import DAY, HOUR
from shopwire.model import ACTIVITY, ORDERS
from shopwire.plans.archive import erase_user_data
from shopwire.sources.exports import ArchiveExport
from tests.builders import (
    DEFAULT_TIMESTAMP,
    make_archive_path,
    make_event,
    make_payload,
    write_data_folder,
)
from tests.faults import StagedFailure, list_data_files, inject_failure

USERS = ("user-a", "usér-bb", "user-a")
ADDRESS = {"street": "1 Secret Lane", "city": "Nowhere", "country": "Neverland"}
PAYLOADS = {
    "own": make_payload(ACTIVITY, user_id="user-a"),
    "escaped": make_payload(ACTIVITY, user_id="usér-bb"),
    "cut": '{"note":"é","user_id":"usér-bb',
    "user_and_customer": make_payload(
        ORDERS, order_id="3", user_id="user-a", customer_id="user-a"
    ),
    "linked_by_table": make_payload(
        ORDERS, order_id="1", shipping_address=ADDRESS, extra=[1e100]
    ),
    "repeated_key": '{"order_id":"2","customer_id":"other","customer_id":"user-a"}',
    "miscased": make_payload(ACTIVITY, user_id="USER-A"),
    "cut_earlier": '{"user_id":"user-',
    "empty": "",
}
PATHS = {
    name: make_archive_path("order", DEFAULT_TIMESTAMP + hours * HOUR)
    for hours, name in enumerate(PAYLOADS)
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    def make_order(order_id: str, customer_id: str | None) -> dict:
        ids = {"order_id": order_id, "customer_id": customer_id}
        return make_event(
            ORDERS,
            **ids,
            order_date=DEFAULT_TIMESTAMP,
            shipping_address=ADDRESS,
            total_amount=2.0,
        )

    files = {PATHS[name]: body for name, body in PAYLOADS.items()}
    files |= {
        "stray.tmp": '["user-a"]',
        make_archive_path("order", DEFAULT_TIMESTAMP - DAY): "{}",
    }
    return write_data_folder(
        tmp_path / "data",
        order_events=[
            *(
                make_order("1", "user-a"),
                make_order("1", None),
                make_order("2", "other"),
                make_order("3", None),
            ),
            make_event(
                ORDERS,
                order_id="4",
                customer_id="other",
                order_date=DEFAULT_TIMESTAMP - DAY,
            ),
        ],
        user_activity_events=[
            make_event(ACTIVITY, user_id=user)
            for user in ("user-a", "user-a", "user-a ", None)
        ],
        event_archive=[{"path": path, "body": body} for path, body in files.items()],
    )


def run_erasure(
    workspace, data_dir: str, user_ids: tuple[str, ...] = USERS
) -> dict[tuple, tuple]:
    options = {"output_dir": workspace.folder, "user_ids": user_ids}
    report_df = erase_user_data(workspace.warehouse.spark, data_dir, **options)
    return {tuple(row[:2]): tuple(row[2:]) for row in report_df.collect()}


def assert_erased(workspace) -> None:
    orders, activity = (workspace.warehouse.table(spec) for spec in (ORDERS, ACTIVITY))
    orders_df = orders.read().select(
        "order_id", "customer_id", "shipping_address", "total_amount"
    )
    assert sorted(map(tuple, orders_df.collect())) == [
        *((order_id, None, None, 2.0) for order_id in "1123"),
        ("4", "other", None, None),
    ]
    assert {row.user_id for row in activity.read().collect()} == {"user-a ", None}

    bodies = dict(workspace.export.read().collect())
    redacted_fields = {"customer_id": None, "shipping_address": None}
    for name in ("linked_by_table", "repeated_key"):
        assert (
            json.loads(bodies.pop(PATHS[name]))
            == json.loads(PAYLOADS[name]) | redacted_fields
        )
    unchanged_bodies = {
        PATHS[name]: PAYLOADS[name] for name in ("miscased", "cut_earlier", "empty")
    }
    assert bodies == unchanged_bodies | {
        make_archive_path("order", DEFAULT_TIMESTAMP - DAY): "{}"
    }

    stores = (orders, activity, workspace.export)
    superseded_dirs = [
        Path(folder) for store in stores for folder in store.superseded_folders()
    ]
    assert not [
        folder
        for folder in superseded_dirs
        if str((DEFAULT_TIMESTAMP - DAY).date()) in folder.name
    ]
    for file in list_data_files(workspace.folder):
        values = str(pq.ParquetFile(file).read().to_pylist())
        if any(
            pii in values for pii in ("Secret Lane", "'user-a'", '"user-a"', "r-bb")
        ):
            assert file.parent in superseded_dirs


def test_erasure_leaves_user_data_only_in_superseded_directories(workspace, data_dir):
    today = DEFAULT_TIMESTAMP.date()
    yesterday = (DEFAULT_TIMESTAMP - DAY).date()
    assert run_erasure(workspace, data_dir) == {
        ("order_events", today): (0, 4, 5),
        ("user_activity_events", today): (2, 0, 2),
        ("event_archive", today): (4, 2, 5),
        ("event_archive", yesterday): (0, 0, 1),
        ("event_archive", None): (1, 0, 0),
    }
    assert_erased(workspace)

    files_before = set(workspace.export.read().inputFiles())
    for user_ids in (USERS, ()):
        assert {
            counts[:2] for counts in run_erasure(workspace, data_dir, user_ids).values()
        } == {(0, 0)}
    assert set(workspace.export.read().inputFiles()) == files_before


def test_retry_redacts_archived_orders_after_table_customer_ids_are_erased(
    workspace, data_dir
):
    with inject_failure(ArchiveExport, "replace_days"), pytest.raises(StagedFailure):
        run_erasure(workspace, data_dir)
    assert (
        workspace.warehouse.table(ORDERS)
        .read()
        .filter("customer_id = 'user-a'")
        .isEmpty()
    )
    run_erasure(workspace, data_dir)
    assert_erased(workspace)
