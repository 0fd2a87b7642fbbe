"""Tests for event table creation, file layout, reopening and compaction."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from shopwire.analytics.lookups import order_history
from shopwire.functions.times import utc
from shopwire.maintenance.compaction import compact_orders_and_report, compact_table
from shopwire.maintenance.deduplication import deduplicate_tables
from shopwire.model import ACTIVITY, ORDERS, SPECS
from shopwire.plans import tables as table_plans
from shopwire.plans.plain_sql import load_plain_sql
from shopwire.quality.layout import clustering_report
from shopwire.sources import event_tables
from shopwire.sources.datasets import read_activity, read_orders
from shopwire.sources.event_tables import NULL_PARTITION, EventTable
from shopwire.sources.files import Versions
from tests.builders import make_events_df
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    query_records,
)
from tests.faults import (
    StagedFailure,
    list_data_files,
    inject_failure,
    inject_failure_after,
)

MONDAY = utc("2025-02-03 10:00")
TUESDAY = utc("2025-02-04 10:00")


def create_orders_df(spark, *order_dates):
    rows = (
        {"order_id": f"o{n}", "order_date": order_date}
        for n, order_date in enumerate(order_dates)
    )
    return make_events_df(spark, ORDERS, *rows)


def content(table: EventTable) -> list[dict]:
    return collect_records(table.read().drop("load_id"))


def make_unregistered_table(table: EventTable) -> EventTable:
    """Reopen the table's directories under a new catalog namespace to simulate a later session."""
    reopened = replace(table, namespace=f"{table.namespace}_later")
    reopened.create_if_needed()
    return reopened


@pytest.fixture
def scattered(spark, workspace) -> EventTable:
    """Create an orders table with two loads in the Monday and null partitions, one in Tuesday's."""
    table = workspace.warehouse.table(ORDERS)
    table.create_if_needed()
    table.append(create_orders_df(spark, MONDAY, TUESDAY, None), "first")
    table.append(create_orders_df(spark, MONDAY, MONDAY, None), "second")
    return table


@pytest.mark.parametrize("spec", SPECS, ids=lambda spec: spec.table)
def test_new_table_is_empty_with_descriptions_and_partitioning(spark, workspace, spec):
    table = workspace.warehouse.table(spec)
    table.create_if_needed()
    columns = spark.catalog.listColumns(table.name)
    assert table.read().isEmpty()
    assert spark.catalog.getTable(table.name).description == spec.description
    assert all(column.description for column in columns)
    assert [column.name for column in columns] == [
        *spec.schema.names,
        "load_id",
        "event_date",
    ]
    assert [column.name for column in columns if column.isPartition] == ["event_date"]


def test_replace_discards_rows_but_retains_files(spark, workspace, scattered):
    old_files = list_data_files(workspace.folder)
    scattered.create_or_replace(create_orders_df(spark, TUESDAY))
    assert (
        scattered.read().count()
        == make_unregistered_table(scattered).read().count()
        == 1
    )
    assert list_data_files(*scattered.superseded_folders()) == old_files


def test_failed_replace_preserves_existing_table(spark, scattered):
    with inject_failure(Versions, "commit"), pytest.raises(StagedFailure):
        scattered.create_or_replace(create_orders_df(spark, TUESDAY))
    assert (
        scattered.read().count()
        == make_unregistered_table(scattered).read().count()
        == 6
    )


def test_create_does_not_overwrite_unrelated_table_with_same_name(spark, workspace):
    table = workspace.warehouse.table(ORDERS)
    spark.sql(f"CREATE NAMESPACE {table.namespace}")
    spark.range(3).write.saveAsTable(table.name)
    for create in (table.create_if_needed, table.create_or_replace):
        with pytest.raises(ValueError, match=table.name):
            create()
    assert spark.table(table.name).count() == 3


def test_append_preserves_other_loads_in_static_overwrite_mode(
    spark, set_conf, scattered
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "static")
    scattered.append(create_orders_df(spark, MONDAY), "third")
    assert scattered.read().count() == 7


def test_append_rejects_path_traversal_in_load_id(spark, scattered):
    with pytest.raises(ValueError, match="load id"):
        scattered.append(create_orders_df(spark, MONDAY), "../elsewhere")


def test_lookup_prunes_partitions_and_pushes_down_filters(workspace, scattered):
    for path in list_data_files(workspace.folder):
        if "2025-02-03" not in str(path):
            path.write_text(
                "corrupted on purpose, so that reading this file would fail"
            )
    start, end = utc("2025-02-03"), utc("2025-02-04")
    assert len(order_history(scattered.read(), start, end).collect()) == 3
    plan = get_physical_plan(
        order_history(scattered.read(), start, end, "shipped", "ann")
    )
    assert "EqualTo(status,shipped)" in plan and "EqualTo(customer_id,ann)" in plan


def test_large_partition_is_split_into_sorted_non_overlapping_files(
    spark, set_conf, workspace, shop_data
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    is_view = col("activity_type") == "view_product"
    skewed_user_id = when(is_view, "5-hot").otherwise(col("user_id"))
    overrides = {"timestamp": lit(MONDAY), "user_id": skewed_user_id}
    table = workspace.warehouse.table(ACTIVITY)
    table.create_or_replace(
        read_activity(spark, shop_data).withColumns(overrides).repartition(16)
    )

    (partition_stats,) = clustering_report({ACTIVITY: table.read()}).collect()
    assert (partition_stats.files, partition_stats.overlapping_files) == (8, 0)
    for path in list_data_files(workspace.folder):
        keys = pq.ParquetFile(path).read(columns=ACTIVITY.cluster_by)
        sort_order = [(name, "ascending") for name in ACTIVITY.cluster_by]
        assert keys == keys.sort_by(sort_order, null_placement="at_start")
        assert len(keys) < partition_stats.row_count / 4


def test_stored_history_is_complete_and_clustered(spark, awkward_data):
    report_df = table_plans.cluster_within_partitions(spark, awkward_data)
    compare_cols = ["table_name", "event_date", "row_count"]
    partitions = query_records(load_plain_sql("partition_by_event_date"), awkward_data)
    expected = [
        {name: partition[name] for name in compare_cols} for partition in partitions
    ]
    assert_same_rows(report_df.select(compare_cols), expected)
    assert report_df.filter("overlapping_files > 0 OR bytes = 0").isEmpty()


def test_compaction_removes_file_overlap_between_loads(spark, workspace, awkward_data):
    table = workspace.warehouse.table(ORDERS)
    table.create_or_replace(read_orders(spark, awkward_data))
    table.append(read_orders(spark, awkward_data), "again")
    assert (
        clustering_report({ORDERS: table.read()})
        .filter("overlapping_files > 0")
        .count()
        > 0
    )
    compact_table(table)
    assert (
        clustering_report({ORDERS: table.read()})
        .filter("overlapping_files > 0")
        .isEmpty()
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(scattered):
    rows = content(scattered)
    files = set(scattered.read().inputFiles())
    report = {
        str(row[0]): tuple(row[1:])
        for row in compact_orders_and_report(scattered).collect()
    }
    assert report == {
        "2025-02-03": (3, 2, 2, True, 2, 1),
        "2025-02-04": (1, 1, 1, False, 1, 1),
        "None": (2, 1, 2, True, 2, 1),
    }
    (unchanged_file,) = files & set(scattered.read().inputFiles())
    assert "2025-02-04" in unchanged_file
    assert_same_rows(content(scattered), rows)
    assert compact_table(scattered) == []


@pytest.mark.parametrize("step", [(Versions, "commit"), (EventTable, "_swap_in")])
def test_failed_compaction_can_be_retried(scattered, step):
    rows = content(scattered)
    with inject_failure(*step), pytest.raises(StagedFailure):
        compact_table(scattered)
    assert_same_rows(content(scattered), rows)
    compact_table(scattered)
    assert [scattered.count_loads(day) for day in scattered.days()] == [1, 1, 1]
    assert_same_rows(content(scattered), rows)
    assert_same_rows(content(make_unregistered_table(scattered)), rows)


def test_loads_during_rewrite_and_later_retries_apply_exactly_once(
    spark, workspace, scattered
):
    def append_during_rewrite(df, _):
        scattered.append(create_orders_df(spark, None), "meanwhile")
        return df

    scattered.rewrite(scattered.days(), append_during_rewrite)
    scattered.append(create_orders_df(spark, MONDAY, MONDAY, None), "second")
    assert compact_table(scattered) == [NULL_PARTITION]
    assert (
        scattered.read().count()
        == make_unregistered_table(scattered).read().count()
        == 7
    )

    superseded_files = {
        path
        for folder in scattered.superseded_folders()
        for path in list_data_files(folder)
    }
    paths = scattered.read().select("_metadata.file_path").collect()
    active_files = {Path(row.file_path.removeprefix("file:")) for row in paths}
    assert list_data_files(workspace.folder) - superseded_files == active_files


def test_retry_completes_partial_load_after_compaction(spark, scattered):
    scattered.append(create_orders_df(spark, MONDAY), "crashed")
    compact_table(scattered)
    scattered.append(create_orders_df(spark, MONDAY, TUESDAY, None), "crashed")
    assert (
        scattered.read().count()
        == make_unregistered_table(scattered).read().count()
        == 9
    )


def test_in_place_deduplication_is_idempotent(workspace, scattered):
    warehouse = workspace.warehouse
    reports = (
        deduplicate_tables({ORDERS: scattered.read()}, warehouse) for _ in range(2)
    )
    assert [tuple(report_df.first())[2:] for report_df in reports] == [
        (6, 4, 2),
        (4, 4, 0),
    ]


def test_catalog_has_one_partition_per_day_regardless_of_load_count(spark, scattered):
    scattered.append(create_orders_df(spark, MONDAY, TUESDAY), "third")
    assert scattered.days() == ["2025-02-03", "2025-02-04", NULL_PARTITION]
    assert [scattered.count_loads(day) for day in scattered.days()] == [3, 2, 2]


def test_readers_see_no_duplicates_during_compaction(spark, scattered, monkeypatch):
    monkeypatch.setattr(event_tables, "_DAYS_PER_REWRITE", 1)
    original_sql, row_counts = spark.sql, []

    def run_and_count(statement):
        result = original_sql(statement)
        if statement.startswith("ALTER") and "PARTITION" in statement:
            row_counts.append(scattered.read().count())
        return result

    with mock.patch.object(spark, "sql", run_and_count):
        compact_table(scattered)
    assert row_counts == [6, 6]


def test_reopening_reads_only_latest_rewrite_commit(spark, workspace, scattered):
    compact_table(scattered)
    scattered.append(create_orders_df(spark, TUESDAY), "third")
    compact_table(scattered)
    older_commit, _ = sorted(Path(workspace.folder).rglob("rewrites/*/_commit.json"))
    older_commit.write_text(
        "corrupted on purpose, so that reading this note would fail"
    )
    assert make_unregistered_table(scattered).read().count() == 7


def test_retry_after_failure_between_partitions_loads_exactly_once(spark, scattered):
    with inject_failure_after(event_tables, "move"), pytest.raises(StagedFailure):
        scattered.append(create_orders_df(spark, MONDAY, TUESDAY, None), "crashed")
    compact_table(scattered)
    scattered.append(create_orders_df(spark, MONDAY, TUESDAY, None), "crashed")
    assert (
        scattered.read().count()
        == make_unregistered_table(scattered).read().count()
        == 9
    )


def test_file_arriving_just_after_partition_swap_is_preserved(spark, scattered):
    original_move = event_tables.move

    def compact_then_move(*args):
        with mock.patch.object(event_tables, "move", original_move):
            compact_table(scattered)
        original_move(*args)

    with mock.patch.object(event_tables, "move", compact_then_move):
        scattered.append(create_orders_df(spark, MONDAY), "slow")
    assert scattered.read().count() == 7
