"""Live views of user activity, by event time."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    lit,
    when,
    window,
)

from shopwire.functions.aggregates import total
from shopwire.functions.times import time_bucket
from shopwire.model import ACTIVITY
from shopwire.operators.validation import extract_accepted_events
from shopwire.sources.messages import BROKER_CLOCK
from shopwire.sources.state_tables import StateTable
from shopwire.streaming.views import LiveView

_WINDOW_KEY = ("window_start", "platform")


class ActivityWindows(LiveView):
    """Event counts and exact distinct user counts per platform, over sliding windows.

    A window's users are never collected into a single state value. State holds one small entry per
    window and user, and each batch counts only the users whose entries it created.
    """

    output_mode = "update"
    length = "1 hour"
    slide = "15 minutes"

    @property
    def table(self) -> StateTable:
        schema = "window_start TIMESTAMP, platform STRING, events BIGINT, users BIGINT"
        return StateTable(
            self.spark,
            f"{self.folder}/windows",
            schema,
            _WINDOW_KEY,
            merge=_aggregate_window_changes,
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        events_df = extract_accepted_events(messages, ACTIVITY, BROKER_CLOCK).select(
            window("timestamp", self.length, self.slide)["start"].alias("window_start"),
            "metadata.platform",
            "user_id",
            # Constant within a micro-batch and across its retries, so it identifies the batch.
            current_timestamp().alias("batch_time"),
        )
        user_keys = [*_WINDOW_KEY, "user_id"]
        is_new_user = isnotnull("user_id") & (
            F.min("batch_time") == F.max("batch_time")
        )
        return (
            events_df.groupingSets([user_keys, list(_WINDOW_KEY)], *user_keys)
            .agg(count("*").alias("events"), is_new_user.cast("bigint").alias("users"))
            .drop("user_id")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class UserSessions(LiveView):
    """Per-user sessions: sequences of events with no period of inactivity longer than ``gap``.

    Spark's ``session_window`` emits a session only after the watermark closes it, then drops late
    events. Here each batch stores its partial sessions and the table merges those within ``gap``,
    so a late event can extend a session or merge two, regardless of their age.
    """

    gap = timedelta(minutes=30)

    @property
    def table(self) -> StateTable:
        return StateTable(
            self.spark,
            f"{self.folder}/visits",
            "user_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, events BIGINT",
            keys=("user_id",),
            merge=partial(join_visits, gap=self.gap),
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        events_df = extract_accepted_events(messages, ACTIVITY, BROKER_CLOCK)
        return events_df.dropna(subset=["user_id", "timestamp"]).select(
            "user_id",
            col("timestamp").alias("started_at"),
            col("timestamp").alias("ended_at"),
            lit(1).alias("events"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def join_visits(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same ``gap``-sized time bucket always merge, so they are aggregated
    before the shuffle. This limits skew: the window gets one row per bucket even for hot users.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
    ]
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("started_at")
    return (
        visits.groupBy("user_id", time_bucket(start, gap))
        .agg(*session_aggs)
        .withColumn("opening", when(start <= previous_end + gap, None).otherwise(start))
        .withColumn("visit", F.max("opening").over(user_window))
        .groupBy("user_id", "visit")
        .agg(*session_aggs)
        .drop("visit")
    )


def _aggregate_window_changes(changes: DataFrame) -> DataFrame:
    # Event counts are running totals, so the maximum is the total for the whole window.
    metrics = (F.max("events").alias("events"), total("users").alias("users"))
    return changes.groupBy(*_WINDOW_KEY).agg(*metrics)
