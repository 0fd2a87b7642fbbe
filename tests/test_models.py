"""Evaluate the models against held-out data and simple baselines, and check for data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, mode, when

from shopwire.functions.times import DAY, HOUR, WEEK
from shopwire.ml import anomalies, churn, delivery, demand, recommendations, segments
from shopwire.model import ACTIVITY, INVENTORY, ORDERS
from shopwire.plans import models
from shopwire.plans.models import A_WEEK_AGO, TWO_WEEKS_AGO
from shopwire.sources.datasets import read_activity, read_inventory, read_orders
from tests.builders import DEFAULT_TIMESTAMP, make_events_df, read_rows
from tests.comparing import assert_same_rows, collect_records


def test_demand_forecast_beats_last_week_baseline(spark, large_shop_data):
    known_products = set()
    last_week_units = Counter()
    actual_units = Counter()
    for row in read_rows(large_shop_data, "inventory_events"):
        product_id = row["product_id"]
        event_time = row["timestamp"]
        units = -(row["quantity_change"] or 0)
        if (
            row["reason"] == "sale"
            and product_id is not None
            and event_time
            and units > 0
        ):
            actual_units[product_id] += units * (
                A_WEEK_AGO <= event_time < A_WEEK_AGO + WEEK
            )
            if max(event_time, row["ingestion_time"]) < A_WEEK_AGO:
                known_products.add(product_id)
                last_week_units[product_id] += units * (event_time >= A_WEEK_AGO - WEEK)

    rows = models.forecast_product_demand(spark, large_shop_data).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (p, last_week_units[p], actual_units[p]) for p in known_products
    )
    total_abs_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert total_abs_error < 0.85 * sum(
        abs(last_week_units[p] - actual_units[p]) for p in known_products
    )


def test_demand_forecast_is_robust_to_single_outlier(spark):
    def make_sale(weeks_ago: int, units: int) -> dict:
        event_time = DEFAULT_TIMESTAMP - weeks_ago * WEEK
        time_fields = {"timestamp": event_time, "ingestion_time": event_time}
        return {
            "product_id": "mug",
            "reason": "sale",
            "quantity_change": -units,
            **time_fields,
        }

    sales = [
        *(make_sale(weeks_ago, 10) for weeks_ago in range(1, 6)),
        make_sale(3, 4_000_000_000),
    ]
    forecast_df = demand.forecast_product_demand(
        make_events_df(spark, INVENTORY, *sales), DEFAULT_TIMESTAMP
    )
    assert 9 < forecast_df.first().forecast_units < 15


@pytest.mark.parametrize("folder", ["shop_data", "large_shop_data"])
def test_return_probabilities_meet_auc_and_calibration_thresholds(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    known_users, returning_users = set(), set()
    for row in read_rows(data_dir, "user_activity_events"):
        if row["user_id"] is not None and row["timestamp"]:
            if max(row["timestamp"], row["ingestion_time"]) < A_WEEK_AGO:
                known_users.add(row["user_id"])
            if A_WEEK_AGO <= row["timestamp"] < A_WEEK_AGO + WEEK:
                returning_users.add(row["user_id"])

    rows = models.predict_user_return(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (user_id, user_id in returning_users) for user_id in known_users
    )
    positive_scores, negative_scores = (
        np.array([r.return_probability for r in rows if r.returned == label])
        for label in (1, 0)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc > 0.72
    assert (
        abs(
            np.concatenate([positive_scores, negative_scores]).mean()
            - len(positive_scores) / len(rows)
        )
        < 0.06
    )


@pytest.mark.parametrize("regular_visits", [range(1, 30), [3, 20]])
def test_return_model_handles_perfectly_separable_or_identical_users(
    spark, regular_visits
):
    visits = [("gone", 20), *(("regular", days_ago) for days_ago in regular_visits)]
    rows = (
        {
            "user_id": user_id,
            "timestamp": DEFAULT_TIMESTAMP - days_ago * DAY,
            "ingestion_time": DEFAULT_TIMESTAMP - days_ago * DAY,
        }
        for user_id, days_ago in visits
    )
    predictions_df = churn.predict_user_return(
        make_events_df(spark, ACTIVITY, *rows), DEFAULT_TIMESTAMP
    )
    probabilities = dict(
        predictions_df.select("user_id", "return_probability").collect()
    )
    assert 0 < probabilities["gone"] <= probabilities["regular"] < 1


def test_delivery_predictions_beat_median_baseline(spark, large_shop_data):
    first_seen = defaultdict(dict)
    history = read_rows(large_shop_data, "order_events")
    for row in sorted(history, key=lambda row: row["ingestion_time"]):
        first_seen[row["order_id"]].setdefault(row["status"], row["ingestion_time"])
    delivery_hours = {
        order_id: (status_times["delivered"] - status_times["pending"]) / HOUR
        for order_id, status_times in first_seen.items()
        if "delivered" in status_times
        and status_times.get("pending") == min(status_times.values())
    }
    median_hours = median(
        h
        for o, h in delivery_hours.items()
        if first_seen[o]["delivered"] < TWO_WEEKS_AGO
    )

    rows = models.predict_delivery_time(spark, large_shop_data).collect()
    assert all(
        row.actual_hours == pytest.approx(delivery_hours.get(row.order_id))
        for row in rows
    )
    delivered_orders = [row for row in rows if row.actual_hours is not None]
    assert len(delivered_orders) > 1000
    total_abs_error = sum(
        abs(row.predicted_hours - row.actual_hours) for row in delivered_orders
    )
    assert total_abs_error < 0.85 * sum(
        abs(median_hours - row.actual_hours) for row in delivered_orders
    )


def test_delivery_model_scores_only_orders_starting_as_pending_at_or_after_cutoff(
    spark,
):
    rows = [
        ("new", "pending", 0),
        ("new", "delivered", 0),
        ("old", "pending", -1),
        ("old", "pending", 1),
        ("odd", "pending", 2),
        ("odd", None, 2),
    ]
    history = (
        {"order_id": o, "status": s, "ingestion_time": DEFAULT_TIMESTAMP + h * HOUR}
        for o, s, h in rows
    )
    (prediction,) = collect_records(
        delivery.predict_delivery_time(
            make_events_df(spark, ORDERS, *history), DEFAULT_TIMESTAMP
        )
    )
    assert tuple(prediction.values()) == (
        "new",
        DEFAULT_TIMESTAMP,
        0.0,
        delivery.DEFAULT_HOURS,
    )


def split_purchases_at_cutoff(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the products each customer bought before the cutoff, and those at or after it."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for row in read_rows(data_dir, "order_events"):
        product_ids = {item["product_id"] for item in row["items"] or [] if item} - {
            None
        }
        if product_ids and row["customer_id"] is not None:
            split = (
                train_purchases
                if row["ingestion_time"] < TWO_WEEKS_AGO
                else holdout_purchases
            )
            split[row["customer_id"]] |= product_ids
    return train_purchases, holdout_purchases


def get_validated_recommendations(spark, data_dir: str) -> dict[str, set]:
    train_purchases, _ = split_purchases_at_cutoff(data_dir)
    all_products = set().union(*train_purchases.values())
    rows_by_customer = defaultdict(list)
    for row in sorted(models.recommend_products(spark, data_dir).collect()):
        rows_by_customer[row.customer_id].append(row)
    assert rows_by_customer.keys() <= train_purchases.keys()
    for customer_id, purchased in train_purchases.items():
        rows, candidates = rows_by_customer[customer_id], all_products - purchased
        assert [row.suggestion_no for row in rows] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert all(math.inf > a.score >= b.score for a, b in zip(rows, rows[1:]))
    return {
        customer_id: {row.product_id for row in rows}
        for customer_id, rows in rows_by_customer.items()
    }


def test_recommendations_beat_popularity_baseline(spark, large_shop_data):
    model_recs = get_validated_recommendations(spark, large_shop_data)
    train_purchases, holdout_purchases = split_purchases_at_cutoff(large_shop_data)
    popularity_ranking = [
        p
        for p, _ in Counter(
            p for purchased in train_purchases.values() for p in purchased
        ).most_common()
    ]
    baseline_recs = {
        c: set([p for p in popularity_ranking if p not in train_purchases[c]][:10])
        for c in train_purchases
    }
    model_hits = sum(
        bool(model_recs[customer_id] & holdout_purchases[customer_id])
        for customer_id in train_purchases
    )
    baseline_hits = sum(
        bool(baseline_recs[customer_id] & holdout_purchases[customer_id])
        for customer_id in train_purchases
    )
    assert model_hits > 1.5 * baseline_hits


def test_recommendations_are_complete_on_edge_case_data(spark, awkward_data):
    assert get_validated_recommendations(spark, awkward_data)


def test_recommends_remaining_product_when_all_others_are_purchased(spark):
    def make_order(customer_id: str, product_ids: str) -> dict:
        return {
            "customer_id": customer_id,
            "items": [{"product_id": p} for p in product_ids],
        }

    orders_df = make_events_df(
        spark, ORDERS, make_order("ann", "abcdefghijklmnop"), make_order("bo", "z")
    )
    rows = recommendations.recommend_products(
        orders_df, DEFAULT_TIMESTAMP + DAY
    ).collect()
    assert [row.product_id for row in rows if row.customer_id == "ann"] == ["z"]
    assert len(rows) == 11


@pytest.mark.parametrize(
    ("model", "read", "outcome"),
    [
        (demand.forecast_product_demand, read_inventory, "actual_units"),
        (churn.predict_user_return, read_activity, "returned"),
        (recommendations.recommend_products, read_orders, "none"),
    ],
)
def test_rows_ingested_after_cutoff_do_not_leak_into_predictions(
    spark, shop_data, model, read, outcome
):
    full_df = read(spark, shop_data)
    pre_cutoff_df = full_df.filter(col("ingestion_time") < A_WEEK_AGO)
    assert_same_rows(
        *(model(df, A_WEEK_AGO).drop(outcome) for df in (full_df, pre_cutoff_df))
    )


def test_statuses_after_cutoff_do_not_leak_into_delivery_predictions(spark, shop_data):
    orders_df = read_orders(spark, shop_data)
    is_holdout_delivery = (col("ingestion_time") >= TWO_WEEKS_AGO) & (
        col("status") == "delivered"
    )
    delayed_time = when(is_holdout_delivery, col("ingestion_time") + WEEK).otherwise(
        col("ingestion_time")
    )

    def get_predictions(df) -> dict[str, float]:
        predictions_df = delivery.predict_delivery_time(df, TWO_WEEKS_AGO)
        return dict(predictions_df.select("order_id", "predicted_hours").collect())

    original = get_predictions(orders_df)
    with_delay = get_predictions(orders_df.withColumn("ingestion_time", delayed_time))
    assert original and original.items() <= with_delay.items()


@pytest.mark.parametrize("folder", ["shop_data", "large_shop_data"])
def test_segmentation_converges_with_low_within_cluster_variance(
    spark, request, folder
):
    rows = models.segment_customers(spark, request.getfixturevalue(folder)).collect()
    features = np.log1p([[row.recency_days, row.orders, row.spend] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() < 0.33 * (features**2).sum()


def test_segmentation_uses_only_paid_past_orders_and_handles_identical_customers(spark):
    orders = [("ann", 4.0, -1), ("bo", 4.0, -1), ("bo", 9.0, 0), (None, 9.0, -1)]
    orders += [("bo", amount, -1) for amount in (math.nan, math.inf, 0.0, -1.0, None)]
    rows = (
        {
            "order_id": str(n),
            "customer_id": c,
            "total_amount": amount,
            "order_date": DEFAULT_TIMESTAMP + d * DAY,
        }
        for n, (c, amount, d) in enumerate(orders)
    )
    segments_df = segments.segment_customers(
        make_events_df(spark, ORDERS, *rows), now=DEFAULT_TIMESTAMP
    )
    assert sorted(segments_df.collect()) == [
        ("ann", 1, 1, 4.0, 0),
        ("bo", 1, 1, 4.0, 0),
    ]


def test_flags_injected_bot_and_hijacked_sessions(spark, shop_data):
    # Three synthetic sessions: a fast scraper, a slow brute-force login and a session hijack.
    rng = random.Random(1)
    activity_df = read_activity(spark, shop_data)
    most_common_user_agent = activity_df.agg(mode("user_agent")).first()[0]

    def make_activity(
        session_id: str, offset_seconds: int, activity_type: str, **overrides: str
    ) -> dict:
        return {
            "metadata": {"session_id": session_id},
            "timestamp": DEFAULT_TIMESTAMP + timedelta(seconds=offset_seconds),
            "activity_type": activity_type,
            "user_id": session_id,
            "ip_address": "192.0.2.1",
            "user_agent": most_common_user_agent,
        } | overrides

    def make_hijacked_activity(n: int) -> dict:
        activity_type = rng.choice(["search", "view_product"])
        return make_activity(
            "stolen", 90 * n, activity_type, ip_address=f"198.51.100.{n}"
        )

    injected_events = [make_activity("scraper", n, "view_product") for n in range(100)]
    injected_events += [make_activity("guesser", 600 * n, "login") for n in range(15)]
    injected_events += map(make_hijacked_activity, range(4))
    scored_df = anomalies.detect_unusual_sessions(
        activity_df.union(make_events_df(spark, ACTIVITY, *injected_events))
    )

    flagged_sessions = dict(
        scored_df.filter("is_unusual").select("session_id", "main_signal").collect()
    )
    expected = {
        "scraper": "peak_events_per_minute",
        "guesser": "mix_surprise",
        "stolen": "addresses",
    }
    assert expected.items() <= flagged_sessions.items()
    assert len(flagged_sessions) < 0.01 * scored_df.count()


@pytest.mark.parametrize("folder", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    ("plan", "is_sane"),
    [
        (models.forecast_product_demand, "forecast_units BETWEEN 0 AND 1e9"),
        (models.predict_user_return, "return_probability BETWEEN 0 AND 1"),
        (models.predict_delivery_time, "predicted_hours > 0 AND predicted_hours < 1e9"),
        (models.segment_customers, "segment BETWEEN 0 AND 4"),
        (models.detect_unusual_sessions, "anomaly_score BETWEEN 0 AND 1e9"),
    ],
)
def test_model_outputs_stay_in_range_on_sparse_or_empty_data(
    spark, request, folder, plan, is_sane
):
    result_df = plan(spark, request.getfixturevalue(folder))
    assert result_df.filter(f"({is_sane}) IS NOT TRUE").isEmpty()
