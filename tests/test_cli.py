"""Tests for the CLI and the Spark session helpers shared by all jobs."""

from __future__ import annotations

import shlex
from datetime import UTC, datetime
from unittest import mock

import pytest

from shopwire.cli import main
from shopwire.functions.times import DAY
from shopwire.model import ORDERS
from shopwire.session import run_concurrently, new_scratch_path
from tests.builders import (
    DEFAULT_TIMESTAMP,
    make_archive_path,
    make_message,
    make_payload,
    publish_messages,
)
from tests.faults import StagedFailure, list_data_files


@pytest.fixture
def shopwire(spark, tmp_path, capsys):
    """Provide a CLI runner that expands TABLES, ARCHIVE and SOURCE to options and returns stdout."""
    options = {
        "TABLES": ["--namespace", tmp_path.name, "--tables", f"{tmp_path}/tables"],
        "ARCHIVE": ["--archive", f"{tmp_path}/archive"],
        "SOURCE": ["--source", f"{tmp_path}/in", "--option", "maxFilesPerTrigger=1"],
    }

    def run(command: str) -> str:
        main(
            [
                arg
                for token in shlex.split(command)
                for arg in options.get(token, [token])
            ]
        )
        return capsys.readouterr().out

    return run


def test_end_to_end_workflow_from_ingestion_to_replay(
    spark, shopwire, tmp_path, caplog
):
    wrong_case_payload = '{"event_type":"Order","order_id":"b"}'
    publish_messages(
        tmp_path / "in",
        [
            make_message(1, make_payload(ORDERS, order_id="a")),
            make_message(2, wrong_case_payload),
        ],
    )
    date_range = "--start 2025-03-01 --end 2025-03-02"

    shopwire(f"ingest SOURCE TABLES ARCHIVE --checkpoint {tmp_path}/c --clock broker")
    assert "'rejected_messages': 1, 'invalid_messages': 0" in caplog.text
    shopwire("redrive TABLES ARCHIVE")
    assert "order_events: 1 days rewritten" in shopwire("compact TABLES")
    (superseded_dir,) = shopwire("superseded TABLES").splitlines()
    assert len(list_data_files(superseded_dir)) == 2
    assert "2025" not in shopwire(f"reconcile TABLES ARCHIVE {date_range}")
    assert "removed" not in shopwire(f"restore order TABLES ARCHIVE {date_range}")
    shopwire("replay TABLES ARCHIVE")
    orders_df = spark.table(f"{tmp_path.name}.order_events")
    assert {row.order_id for row in orders_df.collect()} == {"a", "b"}

    assert "0.5|" in shopwire(f"follow error_rate SOURCE --folder {tmp_path}/errors")
    shopwire(f"seed order_status TABLES --folder {tmp_path}/status")
    assert " b|" in shopwire(f"follow order_status SOURCE --folder {tmp_path}/status")
    assert shopwire(f"fold order_status --folder {tmp_path}/status") == ""


def test_replay_does_not_restore_erased_customer(spark, shopwire, tmp_path):
    payloads = [
        make_payload(ORDERS, order_id=name, customer_id=name)
        for name in ("leaves", "stays")
    ]
    publish_messages(
        tmp_path / "in",
        [
            make_message(message_id, payload)
            for message_id, payload in enumerate(payloads)
        ],
    )
    (tmp_path / "users").write_text("leaves\n\n")
    shopwire(f"ingest SOURCE TABLES ARCHIVE --checkpoint {tmp_path}/c --clock broker")

    erase_command = (
        f"erase TABLES ARCHIVE --users {tmp_path}/users --new-archive {tmp_path}"
    )
    with pytest.raises(SystemExit, match="outside"):
        shopwire(f"{erase_command}/archive/new")
    assert shopwire(f"{erase_command}/new").splitlines()[-1] == f"{tmp_path}/archive"
    shopwire(f"replay TABLES --archive {tmp_path}/new")
    orders_df = spark.table(f"{tmp_path.name}.order_events").select(
        "order_id", "customer_id"
    )
    assert dict(orders_df.collect()) == {"leaves": None, "stays": "stays"}


def test_expire_after_nightly_cycle(shopwire, tmp_path):
    payload = make_payload(
        ORDERS, order_id="a", order_date="2025-01-01", total_amount=2
    )
    publish_messages(tmp_path / "in", [make_message(1, payload)])
    shopwire(f"cycle --backlog {tmp_path}/in --fold TABLES ARCHIVE")
    output = shopwire("expire order --keep-from 2025-02-01 TABLES ARCHIVE")
    assert "|2025-01-01|1|0|" in output.replace(" ", "")


def test_backfilled_column_is_retained_and_populated_by_later_loads(shopwire, tmp_path):
    def ingest(order_id: str, points: object) -> None:
        payload = make_payload(ORDERS, order_id=order_id, items=[], points=points)
        publish_messages(tmp_path / "in", [make_message(0, payload)])
        shopwire(f"ingest SOURCE TABLES ARCHIVE --checkpoint {tmp_path}/c")

    ingest("early", 300)
    shopwire(
        "backfill order points TABLES ARCHIVE --type bigint --description 'Loyalty points'"
    )
    snapshot_time = datetime.now(UTC).isoformat()
    ingest("late", 21)
    ingest("unfit", "many")
    shopwire("compact TABLES")

    select_totals = "SELECT sum(points), count(*) FROM"
    query = f"sql '{select_totals} order_events UNION ALL {select_totals} order_events_then UNION ALL {select_totals} early'"
    snapshot_options = (
        f"--as-of {snapshot_time} --snapshot early order_events {snapshot_time}"
    )
    assert "|321|2|\n|300|1|\n|300|1|" in shopwire(
        f"{query} TABLES {snapshot_options}"
    ).replace(" ", "")
    assert "early" in shopwire("report current_order_status TABLES")


def test_per_event_files_are_migrated_by_date_range(shopwire, tmp_path):
    for ingestion_time, order_id in (
        (DEFAULT_TIMESTAMP, "first"),
        (DEFAULT_TIMESTAMP + DAY, "second"),
    ):
        path = tmp_path / "old" / make_archive_path("order", ingestion_time)
        path.parent.mkdir(parents=True)
        path.write_text(
            make_payload(ORDERS, order_id=order_id, ingestion_time=ingestion_time)
        )
    for day in (1, 2, 2):
        date_range = f"--start 2025-03-0{day} --end 2025-03-0{day + 1}"
        shopwire(f"migrate --files {tmp_path}/old/archive TABLES ARCHIVE {date_range}")
    output = shopwire("scan order ARCHIVE --start 2025-01-01 --end 2026-01-01")
    assert (output.count("first"), output.count("second")) == (1, 1)


def test_missing_table_directory_raises_and_is_not_created(shopwire, tmp_path):
    with pytest.raises(FileNotFoundError):
        shopwire("compact TABLES")
    assert not (tmp_path / "tables").exists()


def test_plan_accepts_cli_parameters(spark, tmp_path, awkward_data):
    base_args = ["run", "order_history", "--data", awkward_data]
    main(
        [
            *base_args,
            "--set",
            "status=",
            "--set",
            "end=2025-02-02",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/out")
    assert saved_df.select("status").distinct().count() > 1
    assert saved_df.filter("date(order_date) != '2025-02-01'").isEmpty()
    with pytest.raises(SystemExit, match="no parameter colour"):
        main([*base_args, "--set", "colour=red"])


def test_plans_are_listed_with_descriptions(capsys):
    main(["plans"])
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session)


def test_run_concurrently_finishes_all_actions_before_raising(spark):
    actions = [mock.Mock(side_effect=StagedFailure), mock.Mock()]
    with pytest.raises(StagedFailure):
        run_concurrently(spark, actions)
    assert actions[1].called
