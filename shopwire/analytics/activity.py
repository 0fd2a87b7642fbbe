"""Engagement reports: active users, retention and session behaviour."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from shopwire.functions.times import DAY, in_range, seconds_between, week_start
from shopwire.operators.graph import connected_components
from shopwire.operators.joins import join_lookup
from shopwire.operators.reshape import build_date_spine, fill_with_zeros
from shopwire.operators.timeline import compute_hot_key_slices, with_adjacent_rows
from shopwire.session import materialize

ROLLING_DAYS = (1, 7, 28)


def activity_trends(activity: DataFrame) -> DataFrame:
    """Count events and exact distinct users and sessions per day and activity type."""
    return activity.groupBy(
        to_date("timestamp").alias("event_date"), "activity_type"
    ).agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        count_distinct("metadata.session_id").alias("sessions"),
    )


def summarize_sessions(activity: DataFrame) -> DataFrame:
    """Return the time range, counts and first and last activity of each client-reported session."""
    timed_activity = when(
        isnotnull("activity_type"), struct("timestamp", "activity_type")
    )
    return (
        get_session_events(activity)
        .groupBy("session_id")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("events"),
            count_if(col("activity_type") == "view_product").alias("product_views"),
            count_distinct("user_id").alias("users"),
            F.min(timed_activity)["activity_type"].alias("first_activity"),
            F.max(timed_activity)["activity_type"].alias("last_activity"),
        )
    )


def compute_activity_transitions(activity: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of transitions between activities within a session.

    A null ``to_activity`` marks the end of a session.
    """
    sort_cols = ["timestamp", "activity_type"]
    events = get_session_events(activity).select("session_id", *sort_cols).dropna()
    slices = compute_hot_key_slices(events.select("session_id"), "timestamp")
    transitions = (
        with_adjacent_rows(events.distinct(), ["session_id"], sort_cols, slices)
        .groupBy(
            col("activity_type").alias("from_activity"),
            col("next.activity_type").alias("to_activity"),
        )
        .agg(
            count("*").alias("transitions"),
            avg(seconds_between("timestamp", "next.timestamp")).alias("mean_seconds"),
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_activity")
    )
    return transitions.select(
        "from_activity",
        "to_activity",
        "transitions",
        share.alias("share"),
        "mean_seconds",
    )


def compute_cohort_retention(
    activity: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute weekly retention, with cohorts based on each user's first active week in a period."""
    user_weeks = (
        activity.filter(isnotnull("user_id") & in_range("timestamp", start, end))
        .select("user_id", week_start("timestamp").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    user_counts = user_weeks.groupBy("cohort_week", offset).agg(
        count("*").alias("active_users")
    )
    # Every user is active in their cohort week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return user_counts.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def rolling_active_users(
    activity: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count daily new users and exact distinct users over trailing 1-, 7- and 28-day windows.

    Each active day counts a user only on dates not already covered by their previous active day.
    This reduces distinct counts over overlapping windows to simple sums.
    """
    max_window = max(ROLLING_DAYS)
    # Older dates only show that a user isn't new, so clamp them to just before the longest window.
    clamped_date = greatest(to_date("timestamp"), lit(first_day - max_window * DAY))
    active_days = (
        activity.dropna(subset=["user_id", "timestamp"])
        .select("user_id", clamped_date.alias("active_on"))
        .filter(col("active_on") <= last_day)
        .distinct()
    )
    prev_active_on = lag("active_on").over(
        Window.partitionBy("user_id").orderBy("active_on")
    )
    gap_counts = (
        active_days.select(
            "active_on", datediff("active_on", prev_active_on).alias("gap")
        )
        .groupBy("active_on", "gap")
        .count()
        .withColumn("later", explode(sequence(lit(0), lit(max_window - 1))))
    )
    day_offset = col("later")
    is_new = isnull("gap")

    def count_incremental_users(days: int) -> Column:
        is_newly_covered = (day_offset < days) & (
            is_new | (day_offset + col("gap") >= days)
        )
        return when(is_newly_covered, col("count")).alias(f"users_{days}d")

    counts = gap_counts.select(
        date_add("active_on", day_offset).alias("day"),
        when(is_new & (day_offset == 0), col("count")).alias("new_users"),
        *map(count_incremental_users, ROLLING_DAYS),
    )
    date_spine = build_date_spine(activity.sparkSession, first_day, last_day)
    return fill_with_zeros(
        counts.filter(col("day").between(first_day, last_day)), date_spine
    )


def linked_user_groups(
    activity: DataFrame, max_users_per_address: int = 5
) -> DataFrame:
    """Group users into connected components linked by shared sessions or IP addresses.

    An address with more than ``max_users_per_address`` users is treated as a gateway and ignored.
    Each user gets an edge only to the minimum user id of a session or address, which yields the
    same components as generating all pairwise edges.
    """
    clients = activity.select("user_id", "metadata.session_id", "ip_address")
    user_clients = materialize(clients.filter(isnotnull("user_id")).distinct())
    join_keys = ["kind", "value"]
    identifiers = (
        user_clients.unpivot("user_id", None, *join_keys)
        .filter(col("value") != "")
        .distinct()
    )
    is_linkable = (col("kind") == "session_id") | (
        col("users") <= max_users_per_address
    )
    shared_identifiers = (
        identifiers.groupBy(*join_keys)
        .agg(F.min("user_id").alias("least_user"), count("*").alias("users"))
        .filter((col("users") > 1) & is_linkable)
    )
    components = connected_components(
        join_lookup(identifiers, shared_identifiers, join_keys, "inner"),
        "user_id",
        "least_user",
    )
    members = components.toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    users = user_clients.select("user_id").distinct().join(members, "user_id", "left")
    user_groups = users.withColumn("group_id", coalesce("group_id", "user_id"))
    return join_lookup(user_groups, group_sizes, ["group_id"]).fillna(1, "group_size")


def get_session_events(activity: DataFrame) -> DataFrame:
    """Return events that have a session id and timestamp, adding a ``session_id`` column."""
    events = activity.withColumn("session_id", col("metadata.session_id"))
    return events.filter(isnotnull("session_id") & isnotnull("timestamp"))
