"""Customer reports that join orders to activity on ``customer_id`` = ``user_id``.

The join key is not unique in either table, and the shared guest account is a hot key in both. To
avoid a many-to-many join, each report either pre-aggregates one side to one row per key or unions
both sides into a single timeline.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from shopwire.analytics.activity import get_session_events
from shopwire.functions.aggregates import total
from shopwire.functions.times import DAY, in_range
from shopwire.operators.joins import join_lookup
from shopwire.operators.orders import current_orders
from shopwire.operators.reshape import union_by_name
from shopwire.operators.timeline import compute_hot_key_slices, join_as_of


def enrich_orders_with_activity(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Add the customer's activity count and latest activity time to each order status message."""
    user_stats = (
        activity.filter(isnotnull("user_id"))
        .groupBy(col("user_id").alias("customer_id"))
        .agg(
            count("*").alias("activity_count"),
            F.max("timestamp").alias("last_activity_time"),
        )
    )
    messages = orders.select("order_id", "customer_id", "status", "ingestion_time")
    return join_lookup(messages, user_stats, ["customer_id"]).fillna(
        0, "activity_count"
    )


def summarize_customers(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Return order and engagement metrics for each customer present in either table."""
    is_cancelled = col("status").eqNullSafe("cancelled")
    order_stats = (
        current_orders(orders, "status", "customer_id", "order_date", "total_amount")
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            count_if(is_cancelled).alias("cancelled_orders"),
            total("total_amount", ~is_cancelled).alias("spend"),
            F.min("order_date").alias("first_order_time"),
            F.max("order_date").alias("last_order_time"),
        )
    )
    activity_stats = (
        activity.filter(isnotnull("user_id"))
        .groupBy(col("user_id").alias("customer_id"))
        .agg(
            count_distinct("metadata.session_id").alias("sessions"),
            count_distinct(to_date("timestamp")).alias("active_days"),
            F.max("timestamp").alias("last_activity_time"),
        )
    )
    metric_cols = ["orders", "cancelled_orders", "spend", "sessions", "active_days"]
    profiles = order_stats.join(activity_stats, "customer_id", "full")
    return profiles.withColumns({name: zeroifnull(name) for name in metric_cols})


def purchase_funnel(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Count daily users at each funnel step (login, product view, order) within 24 hours of login.

    A user enters the funnel at their first login of the day and advances on the earliest
    qualifying event for each step.
    """
    valid_events = activity.dropna(subset=["user_id", "timestamp"])
    logged_in = (
        valid_events.filter(col("activity_type") == "login")
        .groupBy("user_id", to_date("timestamp").alias("login_date"))
        .agg(F.min("timestamp").alias("login_at"))
        .withColumn("reached_at", col("login_at"))
    )
    viewed = _advance_funnel(
        logged_in, valid_events.filter(col("activity_type") == "view_product")
    )
    ordered = _advance_funnel(viewed, _get_order_timestamps(orders))
    steps = {"logged_in": logged_in, "viewed": viewed, "ordered": ordered}
    step_flags = union_by_name(
        df.select("login_date", lit(1).alias(name)) for name, df in steps.items()
    )
    return step_flags.groupBy("login_date").agg(
        *(count(name).alias(name) for name in steps)
    )


def compute_last_touch_attribution(
    orders: DataFrame, activity: DataFrame, lookback_window: timedelta = DAY
) -> DataFrame:
    """Attribute each order to the customer's latest activity in the lookback window, if any."""
    touches = activity.select(
        col("user_id").alias("customer_id"),
        col("timestamp").alias("order_date"),
        struct(
            col("timestamp").alias("touch_time"),
            "metadata.session_id",
            "metadata.platform",
            "activity_type",
        ).alias("action"),
    )
    latest_orders = current_orders(orders, "customer_id", "order_date")
    slices = compute_hot_key_slices(
        union_by_name([orders, touches]).select("customer_id"), "order_date"
    )
    last_touch_agg = (F.max, col("action"))
    joined = join_as_of(
        latest_orders,
        touches,
        "customer_id",
        "order_date",
        slices,
        touch=last_touch_agg,
    )
    is_in_window = col("touch.touch_time") >= col("order_date") - lookback_window
    attributed = joined.withColumn("touch", when(is_in_window, col("touch")))
    return attributed.select(*latest_orders.columns, "touch.*")


def find_abandoned_carts(
    orders: DataFrame, activity: DataFrame, now: datetime, timeout: timedelta = DAY
) -> DataFrame:
    """Return expired carts whose user placed no order between the first addition and expiry.

    A cart is one user's add-to-cart events in one session. It expires ``timeout`` after the last
    addition; carts that have not expired by ``now`` are excluded.
    """
    is_addition = (col("activity_type") == "add_to_cart") & isnotnull("user_id")
    additions = get_session_events(activity).filter(is_addition)
    order_times = _get_order_timestamps(orders)
    carts = additions.groupBy("user_id", "session_id").agg(
        F.min("timestamp").alias("first_added"),
        F.max("timestamp").alias("last_added"),
        count_distinct("timestamp").alias("additions"),
    )
    carts_with_expiry = carts.withColumn("timestamp", col("last_added") + timeout)
    expired = join_as_of(
        carts_with_expiry.filter(in_range("timestamp", end=now)),
        order_times,
        "user_id",
        "timestamp",
        compute_hot_key_slices(
            union_by_name([additions, order_times]).select("user_id"), "timestamp"
        ),
        last_order=(F.max, col("timestamp")),
    )
    return expired.filter("last_order IS NULL OR last_order < first_added").select(
        *carts.columns
    )


def _get_order_timestamps(orders: DataFrame) -> DataFrame:
    return orders.select("customer_id", "order_date").toDF("user_id", "timestamp")


def _advance_funnel(previous_step: DataFrame, events: DataFrame) -> DataFrame:
    """Advance each funnel entry to its user's earliest qualifying event; drop unmatched entries.

    An entry can only advance on its login date or the next day, so each event joins to at most two
    entries.
    """
    eligible_days = array("login_date", date_add("login_date", 1))
    entries = previous_step.withColumn("day", explode(eligible_days))
    candidates = events.select(
        "user_id", "timestamp", to_date("timestamp").alias("day")
    )
    event_time = col("timestamp")
    return (
        join_lookup(candidates, entries, ["user_id", "day"], "inner")
        .filter(
            (event_time >= col("reached_at")) & (event_time < col("login_at") + DAY)
        )
        .groupBy("user_id", "login_date", "login_at")
        .agg(F.min(event_time).alias("reached_at"))
    )
