"""Tests for time travel, redriving rejected messages and incremental table updates."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull

from shopwire.functions.times import DAY, HOUR, WEEK, utc
from shopwire.maintenance import daily_revenue, load_cycle
from shopwire.maintenance.compaction import compact_table
from shopwire.maintenance.daily_revenue import DailyRevenue
from shopwire.maintenance.redrive import redrive_outcomes, redrive_rejects
from shopwire.maintenance.time_travel import query_snapshots, table_as_of
from shopwire.model import ORDERS
from shopwire.plans import ingestion, tables
from shopwire.sources.files import Versions
from shopwire.sources.loads import RecordLog
from shopwire.sources.messages import BROKER_CLOCK
from shopwire.sources.state_tables import StateTable
from shopwire.streaming.ingest import load_messages
from tests.builders import (
    DEFAULT_TIMESTAMP,
    make_event,
    make_events_df,
    make_message,
    make_messages_df,
    make_payload,
    write_data_folder,
)
from tests.comparing import assert_same_rows, collect_records
from tests.faults import (
    StagedFailure,
    list_data_files,
    inject_failure,
    inject_failure_after,
)


def test_time_travel_is_inclusive_and_rejects_out_of_range_timestamps(spark):
    timestamps = [DEFAULT_TIMESTAMP - WEEK, DEFAULT_TIMESTAMP - DAY, DEFAULT_TIMESTAMP]
    orders_df = make_events_df(
        spark, ORDERS, *({"ingestion_time": timestamp} for timestamp in timestamps)
    )
    assert [
        table_as_of(orders_df, as_of, now=DEFAULT_TIMESTAMP).count()
        for as_of in timestamps
    ] == [1, 2, 3]
    with pytest.raises(ValueError, match="future"):
        table_as_of(orders_df, DEFAULT_TIMESTAMP + HOUR, now=DEFAULT_TIMESTAMP)
    with pytest.raises(ValueError, match="archive"):
        table_as_of(orders_df, DEFAULT_TIMESTAMP - WEEK - HOUR, now=DEFAULT_TIMESTAMP)


def test_redrive_recovers_messages_exactly_once_across_crashes_and_new_rejects(
    spark, workspace
):
    warehouse = workspace.warehouse

    def load_invalid_messages(order_id: str) -> None:
        # Synthetic invalid payloads: one that can be repaired and one that cannot.
        messages_df = make_messages_df(
            spark, f'{{"event_type":"ORDER","order_id":"{order_id}"}}', b"\xff"
        )
        load_messages(messages_df, warehouse, order_id, clock=BROKER_CLOCK)

    load_invalid_messages("a")
    redrive_rejects(warehouse, workspace.archive)
    load_invalid_messages("b")
    with inject_failure(Versions, "commit"), pytest.raises(StagedFailure):
        redrive_rejects(warehouse, workspace.archive)
    load_invalid_messages("c")
    redrive_rejects(warehouse, workspace.archive)
    files_before = list_data_files(workspace.folder)
    redrive_rejects(warehouse, workspace.archive)

    assert list_data_files(workspace.folder) == files_before
    orders = collect_records(warehouse.table(ORDERS).read().orderBy("order_id"))
    ingestion_times = [(row["order_id"], row["ingestion_time"]) for row in orders]
    assert ingestion_times == [(order_id, DEFAULT_TIMESTAMP) for order_id in "abc"]
    assert workspace.archive.scan().count() == 3
    unrecovered_df = redrive_outcomes(warehouse).filter(isnotnull("reason_after"))
    assert [row["value"] for row in collect_records(unrecovered_df)] == [b"\xff"] * 3


def test_revenue_refresh_moves_orders_and_writes_only_affected_partitions(
    spark, tmp_path
):
    def make_order(
        order_id: str, day: int | None, status: str, delay_hours: int = 0
    ) -> dict:
        return {
            "order_id": order_id,
            "order_date": day and utc(f"2025-02-0{day}"),
            "status": status,
            "total_amount": 2.5,
            "ingestion_time": DEFAULT_TIMESTAMP + delay_hours * HOUR,
        }

    revenue = DailyRevenue(spark, str(tmp_path))
    history = [
        make_order("moves", 1, "pending"),
        make_order("stays", 2, "pending"),
        make_order("stale", 3, "shipped"),
    ]
    revenue.seed(make_events_df(spark, ORDERS, *history))
    files_before = {path.name + path.parent.name for path in list_data_files(tmp_path)}

    updates = [
        make_order("moves", None, "shipped", 1),
        make_order("stale", 4, "pending", -1),
    ]
    updates_df = make_events_df(spark, ORDERS, *updates)
    for _ in range(2):
        revenue.refresh(updates_df, "news")
        assert set(revenue.read().collect()) == {
            (None, "shipped", 1, 2.5, "news"),
            (date(2025, 2, 2), "pending", 1, 2.5, None),
            (date(2025, 2, 3), "shipped", 1, 2.5, "news"),
        }
    files_after = {path.name + path.parent.name for path in list_data_files(tmp_path)}
    assert files_before <= files_after and not [
        name for name in files_after - files_before if "2025-02-02" in name
    ]

    later_updates_df = make_events_df(
        spark, ORDERS, make_order("moves", 2, "pending", 2)
    )
    with inject_failure_after(daily_revenue, "move"), pytest.raises(StagedFailure):
        revenue.refresh(later_updates_df, "later")
    revenue.refresh(later_updates_df, "later")
    assert set(revenue.read().collect()) == {
        (date(2025, 2, 2), "pending", 2, 5.0, "later"),
        (date(2025, 2, 3), "shipped", 1, 2.5, "news"),
    }
    assert_same_rows(spark.read.parquet(revenue.summary_path), revenue.read())


def test_state_table_upserts_and_deletes_across_retries_and_compactions(
    spark, tmp_path
):
    schema = "key STRING, value INT"
    table = StateTable(spark, str(tmp_path), schema, keys=("key",))
    batches = [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {None: 4},
        {},
        {"a": 5, "b": None},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            assert dict(table.read(before=batch_id).collect()) == expected
            batch_df = spark.createDataFrame(list(changes.items()), schema)
            table.upsert(batch_df, batch_id, remove=isnull("value"))
            if batch_id % 2 == 0:
                table.fold()
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(table.read().collect()) == expected
    superseded_files = {
        path
        for folder in table.superseded_folders()
        for path in list_data_files(folder)
    }
    assert (
        len(table.read().inputFiles())
        == len(list_data_files(tmp_path) - superseded_files)
        == 2
    )


def test_state_table_merge_is_idempotent_across_retries_and_compactions(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    schema = "key STRING, value BIGINT"
    table = StateTable(spark, str(tmp_path), schema, keys=("key",), merge=sum_by_key)
    for batch_id in (0, 1, 1, 2, 2):
        batch_df = spark.createDataFrame([("a", 1), ("a", 2), (None, batch_id)], schema)
        table.upsert(batch_df, batch_id)
        table.fold()
    assert dict(table.read().collect()) == {"a": 9, None: 3}


def test_single_query_reads_multiple_snapshots_and_current_table(spark):
    timestamps = [
        DEFAULT_TIMESTAMP - WEEK,
        DEFAULT_TIMESTAMP - DAY,
        DEFAULT_TIMESTAMP,
        DEFAULT_TIMESTAMP + HOUR,
    ]
    current_tables = {
        "orders": make_events_df(
            spark, ORDERS, *({"ingestion_time": timestamp} for timestamp in timestamps)
        )
    }
    snapshots = {
        "old": ("orders", DEFAULT_TIMESTAMP - WEEK),
        "recent": ("orders", DEFAULT_TIMESTAMP - DAY),
    }
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name})" for name in (*snapshots, "orders")
    )
    result_df = query_snapshots(
        spark,
        f"SELECT {count_subqueries}",
        current_tables,
        snapshots,
        DEFAULT_TIMESTAMP,
    )
    assert result_df.first() == (1, 2, 3)
    for name, as_of in (
        ("orders", DEFAULT_TIMESTAMP),
        ("soon", DEFAULT_TIMESTAMP + HOUR),
        ("gone", DEFAULT_TIMESTAMP - 2 * WEEK),
    ):
        with pytest.raises(ValueError):
            query_snapshots(
                spark,
                "SELECT 1",
                current_tables,
                {name: ("orders", as_of)},
                DEFAULT_TIMESTAMP,
            )


def test_redrive_recovers_from_post_load_crash_after_compaction(spark, workspace):
    warehouse = workspace.warehouse

    def load_invalid_message(order_id: str) -> None:
        messages_df = make_messages_df(
            spark, f'{{"event_type":"ORDER","order_id":"{order_id}"}}'
        )
        load_messages(messages_df, warehouse, order_id, clock=BROKER_CLOCK)

    load_messages(
        make_messages_df(spark, make_payload(ORDERS, order_id="0")), warehouse, "sound"
    )
    load_invalid_message("a")
    with inject_failure(RecordLog, "append"), pytest.raises(StagedFailure):
        redrive_rejects(warehouse)
    assert compact_table(warehouse.table(ORDERS))
    load_invalid_message("b")
    redrive_rejects(warehouse)
    assert sorted(
        row.order_id for row in warehouse.table(ORDERS).read().collect()
    ) == list("0ab")
    assert [row.table_name for row in redrive_outcomes(warehouse).collect()] == [
        ORDERS.table
    ] * 2


@pytest.fixture
def nights(tmp_path) -> list[str]:
    """Return data directories for two nightly backlogs, with the second listed twice.

    Both share the same order history. Each has one valid order and one synthetic invalid order.
    """

    def write_backlog(amount: float) -> str:
        valid_payload = make_payload(
            ORDERS,
            order_id=str(amount),
            order_date=DEFAULT_TIMESTAMP,
            total_amount=amount,
        )
        invalid_payload = (
            f'{{"event_type":"Order","order_id":"f{amount}","total_amount":{amount}}}'
        )
        return write_data_folder(
            tmp_path / str(amount),
            order_events=[
                make_event(
                    ORDERS,
                    order_id="old",
                    order_date=DEFAULT_TIMESTAMP,
                    total_amount=1.0,
                )
            ],
            raw_messages=[
                make_message(0, valid_payload),
                make_message(1, invalid_payload),
            ],
        )

    return [write_backlog(10.0), write_backlog(100.0), write_backlog(100.0)]


def test_backlog_loads_are_incremental_and_idempotent(spark, tmp_path, nights):
    def run_nightly(plan):
        for data_dir in nights:
            result_df = plan(spark, data_dir, output_dir=str(tmp_path / plan.__name__))
        return result_df

    assert run_nightly(tables.refresh_daily_revenue).first()[2:] == (3, 111.0, True)
    assert (
        run_nightly(tables.redrive_rejected_messages)
        .dropna(subset="table_name")
        .count()
        == 2
    )
    assert run_nightly(ingestion.quarantine_rejected_messages).count() == 2
    assert run_nightly(ingestion.append_backlog_to_tables).first()[2:] == (2, 1, 3)


def test_interrupted_nightly_cycle_can_be_retried(spark, workspace, nights):
    def run_cycle(data_dir: str):
        return tables.nightly_load_cycle(
            spark, data_dir, output_dir=workspace.folder, cuts=None
        )

    run_cycle(nights[0])
    for failure_point in ((load_cycle, "redrive_rejects"), (DailyRevenue, "_publish")):
        with inject_failure(*failure_point), pytest.raises(StagedFailure):
            run_cycle(nights[1])
    for data_dir in nights[1:]:
        assert set(run_cycle(data_dir).collect()) == {
            ("order_events", DEFAULT_TIMESTAMP.date(), 3, None),
            ("order_events", None, 2, None),
            ("daily_revenue", DEFAULT_TIMESTAMP.date(), 3, 111.0),
            ("daily_revenue", None, 2, 110.0),
        }
