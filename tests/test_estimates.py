"""Tests comparing approximate aggregations with exact results."""

from __future__ import annotations

import math

import pytest

from shopwire.analytics.estimates import find_heavy_hitters
from shopwire.plans import activity, quality
from shopwire.plans.plain_sql import load_plain_sql
from tests.comparing import collect_records, query_records

DATA_DIR_FIXTURES = ["large_shop_data", "awkward_data"]


def index_by_key(rows: list[dict], *key_cols: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[name] for name in key_cols): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_active_users_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key_cols = ("grain", "period_start", "platform")
    estimates = index_by_key(
        collect_records(activity.approx_active_users(spark, data_dir)), *key_cols
    )
    exact = index_by_key(
        query_records(load_plain_sql("exact_active_users"), data_dir), *key_cols
    )
    assert estimates.keys() == exact.keys()
    for key, row in exact.items():
        assert estimates[key]["events"] == row["events"]
        assert estimates[key]["approx_users"] == pytest.approx(row["users"], rel=0.05)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_lag_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key_cols = ("table_name", "ingestion_date")
    estimates = index_by_key(
        collect_records(quality.approx_lag_quantiles(spark, data_dir)), *key_cols
    )
    exact = index_by_key(
        query_records(load_plain_sql("sorted_lags"), data_dir), *key_cols
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        lags = exact[key]["lags"]
        assert row["events"] == len(lags)
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(lags)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(lags)) + 1, len(lags)
            )
            assert (
                lags[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= lags[max_rank - 1]
            )


def test_finds_heavy_hitter_among_nulls_and_rare_values(spark):
    user_id_expr = "CASE WHEN id % 1000 = 0 THEN '' WHEN id % 10 = 0 THEN string(id) END AS user_id"
    events_df = spark.range(0, 200_000, 1, 7).selectExpr(user_id_expr)
    assert find_heavy_hitters(events_df, ["user_id"]).collect() == [
        ("user_id", "", 200, 20_000)
    ]
