"""Compare plans with their reference SQL and check the resulting Spark physical plans."""

from __future__ import annotations

import pytest

from shopwire.plans.catalog import PLANS
from shopwire.plans.plain_sql import has_plain_sql, load_plain_sql
from shopwire.sources.datasets import CATALOG_PREFIX, read_all_events
from tests.comparing import assert_matches_sql, get_physical_plan

PLANS_WITH_REFERENCE_SQL = [name for name in PLANS if has_plain_sql(name)]

# Physical operators that compare every pair of rows or serialize rows to Python workers.
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")

# These plans return rows even for empty input, or trigger Spark actions before returning.
SENSITIVE_TO_EMPTY_TABLES = [
    "ingest_event_stream",
    "count_invalid_messages",
    "redrive_rejected_messages",
    "refresh_daily_revenue",
    "nightly_load_cycle",
    "expire_days_to_archive",
    "erase_user_data",
    "profile_event_tables",
    "check_relationships",
    "ingestion_volume_alerts",
    "open_orders_by_day",
    "revenue_rollup",
    "product_rank",
    "rolling_active_users",
    "linked_user_groups",
    "approx_heavy_hitters",
    "stream_stalled_orders",
]


def test_plans_read_catalog_tables_with_partition_pruning(
    spark, workspace, awkward_data
):
    workspace.warehouse.replace_tables(read_all_events(spark, awkward_data))
    catalog_source = CATALOG_PREFIX + workspace.warehouse.namespace
    for plan_name in ("orders_as_of", "check_value_domains", "user_interactions"):
        assert_matches_sql(
            PLANS[plan_name](spark, catalog_source),
            load_plain_sql(plan_name),
            awkward_data,
        )
    assert ">= 2025-02-01)" in get_physical_plan(
        PLANS["user_interactions"](spark, catalog_source)
    )
    with pytest.raises(ValueError, match="folder of exports"):
        PLANS["count_invalid_messages"](spark, catalog_source)


def test_dates_use_utc_regardless_of_session_time_zone(spark, set_conf, awkward_data):
    set_conf("spark.sql.session.timeZone", "Asia/Kolkata")
    result_df = PLANS["activity_trends"](spark, awkward_data)
    assert_matches_sql(result_df, load_plain_sql("activity_trends"), awkward_data)
