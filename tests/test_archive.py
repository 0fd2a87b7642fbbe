"""Tests for writing, scanning and compacting the archive, and recovering tables from it."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from shopwire.functions.times import utc
from shopwire.maintenance.compaction import compact_event_files
from shopwire.model import ACTIVITY, ORDERS
from shopwire.operators.messages import serialize_events
from shopwire.plans import archive as archive_plans
from shopwire.plans import ingestion, stages
from shopwire.sources.archive import read_event_files, scan_event_files
from shopwire.sources.messages import BROKER_CLOCK
from shopwire.streaming.ingest import load_messages
from tests.builders import (
    DEFAULT_TIMESTAMP,
    make_archive_path,
    make_df,
    make_message,
    make_messages_df,
    make_payload,
    read_rows,
)
from tests.comparing import assert_same_rows, collect_records
from tests.plain_rules import parse_exact_json, is_routed

YEAR_BOUNDARY_TIMESTAMPS = [
    utc(time)
    for time in (
        "2024-12-31 22:59:59.999999",
        "2024-12-31 23:10",
        "2024-12-31 23:30",
        "2025-01-15 08:00",
        "2025-02-01 00:59:59.999999",
        "2025-02-01 01:00",
    )
]


def to_canonical_json(value: object) -> str:
    return json.dumps(
        value, sort_keys=True, default=lambda number: number.as_integer_ratio()
    )


def create_event_files_df(spark, *files: tuple[str, str]):
    rows = ({"path": path, "body": body} for path, body in files)
    return scan_event_files(make_df(spark, "event_archive", rows))


@pytest.mark.parametrize("folder", ["shop_data", "awkward_data"])
@pytest.mark.parametrize(
    "plan", [ingestion.archive_event_stream, stages.serialize_events]
)
def test_archive_preserves_values_of_all_routed_messages(spark, request, plan, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for message in read_rows(data_dir, "raw_messages"):
        if is_routed(message["value"]):
            ingestion_time = message["publish_time"].isoformat(timespec="microseconds")
            body = parse_exact_json(message["value"].decode()) | {
                "ingestion_time": ingestion_time
            }
            expected.append(
                (body["event_type"], message["publish_time"], to_canonical_json(body))
            )

    archived = collect_records(plan(spark, data_dir))
    actual = [
        (
            row["event_type"],
            row["ingestion_time"],
            to_canonical_json(parse_exact_json(row["body"])),
        )
        for row in archived
    ]
    assert sorted(actual) == sorted(expected)
    rows_with_path = [row for row in archived if "path" in row]
    assert all(
        r["path"] == make_archive_path(r["event_type"], r["ingestion_time"])
        for r in rows_with_path
    )


@pytest.mark.parametrize(
    "value",
    [
        *(
            str(2**53 + 1),
            "9" * 60,
            "-1e999",
            "1e100",
            "12345678901234567891e1",
            '":1e5,"',
        ),
        *map(
            json.dumps,
            (chr(0xD83D), "\\ud83d", "\\" + chr(0xDE00) + "\N{GRINNING FACE}"),
        ),
    ],
)
def test_extreme_values_serialize_losslessly_to_one_line(spark, value):
    payload = f'{{"event_type":"order",\n"n":1,"ingestion_time":0,\r\n"n":[{value}]}}\n'
    body = serialize_events(make_messages_df(spark, payload), BROKER_CLOCK).first().body
    assert (
        len(body.splitlines())
        == body.count('"n"')
        == body.count('"ingestion_time"')
        == 1
    )
    ingestion_metadata = {"ingestion_time": "2025-03-01T12:00:00.000000+00:00"}
    assert parse_exact_json(body) == parse_exact_json(payload) | ingestion_metadata


@pytest.mark.parametrize(
    ("by_minute", "compression"), [(False, "none"), (True, "gzip")]
)
def test_scan_prunes_partitions_by_event_type_and_hour(
    spark, workspace, by_minute, compression
):
    archive = replace(workspace.archive, by_minute=by_minute, compression=compression)
    messages = [
        make_message(0, make_payload(spec), time)
        for spec in (ORDERS, ACTIVITY)
        for time in YEAR_BOUNDARY_TIMESTAMPS
    ]
    archive.append(
        serialize_events(make_df(spark, "raw_messages", messages), BROKER_CLOCK), "only"
    )

    scanned_df = archive.scan(
        ["order", "inventory"], YEAR_BOUNDARY_TIMESTAMPS[2], YEAR_BOUNDARY_TIMESTAMPS[5]
    )
    assert (
        sorted(row["ingestion_time"] for row in collect_records(scanned_df))
        == YEAR_BOUNDARY_TIMESTAMPS[2:5]
    )
    partitions = {
        "/".join(path.split("/archive/")[1].split("/")[:5])
        for path in scanned_df.inputFiles()
    }
    assert partitions == {
        "event_type=order/year=2024/month=12/day=31/hour=23",
        "event_type=order/year=2025/month=01/day=15/hour=08",
        "event_type=order/year=2025/month=02/day=01/hour=00",
    }
    assert all(("minute=" in path) == by_minute for path in scanned_df.inputFiles())
    scan_options = {
        "start": YEAR_BOUNDARY_TIMESTAMPS[2],
        "end": YEAR_BOUNDARY_TIMESTAMPS[5],
        "archive_root": archive.root,
    }
    assert_same_rows(
        archive_plans.scan_archive(spark, workspace.folder, **scan_options), scanned_df
    )


def test_scan_skips_directories_emptied_by_retention(workspace):
    Path(workspace.archive.root, "event_type=order/year=2020/month=01").mkdir(
        parents=True
    )
    assert workspace.archive.scan().isEmpty()


def test_per_event_files_are_read_by_time_range(spark, tmp_path):
    archive_paths = [
        make_archive_path("order", time) for time in YEAR_BOUNDARY_TIMESTAMPS
    ]
    for archive_path in [
        *archive_paths,
        archive_paths[3] + ".tmp",
        make_archive_path("inventory", YEAR_BOUNDARY_TIMESTAMPS[3]),
    ]:
        path = tmp_path / archive_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("{\n}")
    filters = (["order"], YEAR_BOUNDARY_TIMESTAMPS[2], YEAR_BOUNDARY_TIMESTAMPS[5])
    files_df = scan_event_files(
        read_event_files(spark, f"{tmp_path}/archive", *filters), *filters
    )
    actual = sorted((row.path, row.body) for row in files_df.collect())
    assert actual == [(archive_path, "{\n}") for archive_path in archive_paths[2:5]]


def test_compaction_preserves_ingestion_time_regardless_of_body(spark, workspace):
    bodies = [
        "{}",
        *(
            make_payload(ORDERS, ingestion_time=time)
            for time in (YEAR_BOUNDARY_TIMESTAMPS[2], DEFAULT_TIMESTAMP)
        ),
    ]
    files = list(zip([*YEAR_BOUNDARY_TIMESTAMPS[:2], DEFAULT_TIMESTAMP], bodies))
    for batch in (files[:1], files[1:], files[1:]):
        files_df = create_event_files_df(
            spark, *((make_archive_path("order", time), body) for time, body in batch)
        )
        compact_event_files(files_df, workspace.archive, workspace.warehouse.set_aside)
    archived = collect_records(workspace.archive.scan().orderBy("ingestion_time"))
    assert [(row["ingestion_time"], row["body"]) for row in archived] == files
    assert workspace.archive.lines().count() == 3
    assert (
        workspace.archive.scan(
            ["order"], YEAR_BOUNDARY_TIMESTAMPS[1], YEAR_BOUNDARY_TIMESTAMPS[2]
        ).count()
        == 1
    )


def test_events_exceeding_parser_limits_are_loaded_and_archived(spark, workspace):
    # Synthetic edge cases: deep nesting, a long number and a long key, each under an unknown key.
    edge_cases = [
        '"x":' + "[" * 999 + "]" * 999,
        '"x":' + '{"a\\"":[1e5,' * 3000 + '"]\\ud83d"' + "]}" * 3000,
        '"x":' + "7" * 1001,
        f'"{"k" * 50_001}":{{"{"l" * 50_001}":2}}',
    ]
    prefix = (
        '{"event_type":"order","ingestion_time":0,"order_id":"first","order_id":"o",'
    )
    messages_df = make_messages_df(
        spark, *(f"{prefix}{edge_case}}}" for edge_case in edge_cases)
    )
    load_messages(
        messages_df, workspace.warehouse, "extremes", workspace.archive, BROKER_CLOCK
    )
    assert (
        workspace.warehouse.table(ORDERS).read().filter("order_id = 'o'").count() == 4
    )
    archived = collect_records(workspace.archive.scan())
    assert [
        sum(edge_case in row["body"] for row in archived) for edge_case in edge_cases
    ] == [1] * 4
    for row in archived:
        assert row["ingestion_time"] == DEFAULT_TIMESTAMP
        assert (
            row["body"].count('"ingestion_time"')
            == row["body"].count('"order_id"')
            == 1
        )
