"""Live views of orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from shopwire.functions.json_values import may_contain_string
from shopwire.functions.times import MINUTE, time_bucket
from shopwire.model import ACTIVITY, ORDERS
from shopwire.operators.joins import join_lookup
from shopwire.operators.messages import payload_text
from shopwire.operators.orders import current_orders
from shopwire.operators.timeline import join_as_of
from shopwire.operators.validation import extract_accepted_events, judge_messages
from shopwire.session import cached
from shopwire.sources.loads import HourlyLog
from shopwire.sources.messages import BROKER_CLOCK
from shopwire.sources.state_tables import StateTable
from shopwire.streaming.views import LiveView

CLOSING_STATUSES = ("shipped", "delivered", "cancelled")

_ONE_MICROSECOND = timedelta(microseconds=1)


class OrderStatus(LiveView):
    """The current row of every order, with all its columns.

    The current row is chosen by the order's event sequence, not by write time. A batch can thus be
    upserted without reading the table, and a late-arriving message never overwrites a newer row.
    """

    @property
    def table(self) -> StateTable:
        path = f"{self.folder}/orders"
        schema = ORDERS.schema.toDDL()
        return StateTable(
            self.spark, path, schema, keys=("order_id",), merge=current_orders
        )

    def load_history(self, orders: DataFrame) -> None:
        """Seed the view from the stored order table, unless it is already populated."""
        self.table.seed(orders)

    def changes(self, messages: DataFrame) -> DataFrame:
        return extract_accepted_events(messages, ORDERS, BROKER_CLOCK)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class StalledOrders(LiveView):
    """Alerts for orders not shipped, delivered or cancelled within ``patience`` of going pending.

    Timeouts use stream time: the latest publish time of any message, valid or not. A closing
    message published by the deadline clears the alert, however late it is processed.

    An order is in alert when its stored deadline is before the stored stream time. A batch thus
    writes only its own orders and the stream time, and inactive orders time out without being read.
    """

    output_mode = "update"
    patience = timedelta(hours=48)

    @property
    def table(self) -> StateTable:
        """Pending and overdue orders, plus a null-id sentinel row that holds the stream time."""
        schema = "order_id STRING, pending_since TIMESTAMP, stream_time TIMESTAMP"
        return StateTable(
            self.spark, f"{self.folder}/watched", schema, keys=("order_id",)
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        # Non-order messages only advance stream time, so drop their payloads before parsing.
        value = when(
            may_contain_string(payload_text(), ORDERS.event_type), col("value")
        )
        classified = judge_messages(
            messages.withColumn("value", value), BROKER_CLOCK, [ORDERS]
        )
        # Also group every message under a null id, so that group always tracks the stream time.
        order_id = when(isnull("reason"), col("order.order_id"))
        group_key = explode(array_distinct(array(order_id, lit(None))))
        status = col("order.status")
        ingestion_time = col("ingestion_time")
        by_order = classified.withColumn("order_id", group_key).groupBy("order_id")
        return by_order.agg(
            F.min(when(status == "pending", ingestion_time)).alias("pending_since"),
            F.min(when(status.isin(*CLOSING_STATUSES), ingestion_time)).alias(
                "closed_at"
            ),
            F.max(ingestion_time).alias("stream_time"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_sentinel = isnull("order_id")
        closed_in_time = col("closed_at") <= col("pending_since") + self.patience
        updates = batch.filter(is_sentinel | isnotnull("pending_since"))
        self.table.upsert(updates, batch_id, remove=closed_in_time & ~is_sentinel)

    def read(self) -> DataFrame:
        state = self.table.read()
        is_sentinel = isnull("order_id")
        stream_time = state.filter(is_sentinel).agg(F.max("stream_time")).scalar()
        deadline = (col("pending_since") + self.patience).alias("deadline")
        orders = state.filter(~is_sentinel).select(
            "order_id", "pending_since", deadline
        )
        return orders.filter(col("deadline") < stream_time)


class OrdersWithRecentViews(LiveView):
    """New orders enriched with the customer's product views in the preceding ``span``.

    A stream-stream join would keep unbounded state for both sides and pair every guest account
    order with every guest view. Instead, both sides go into one log partitioned by event hour.
    Each batch recomputes only the orders it can affect, using cumulative view counts.
    """

    # Must divide an hour evenly, so each time bucket falls within a single log partition.
    span = timedelta(minutes=30)

    @property
    def timeline(self) -> HourlyLog:
        """The log of pending orders and product views. Views have a null ``order_id``."""
        schema = (
            "message_id BIGINT, customer_id STRING, time TIMESTAMP, order_id STRING"
        )
        return HourlyLog(self.spark, f"{self.folder}/timeline", schema, "time")

    @property
    def table(self) -> StateTable:
        schema = (
            "message_id BIGINT, order_id STRING, customer_id STRING, order_date TIMESTAMP, "
            "recent_views BIGINT, last_view_time TIMESTAMP"
        )
        return StateTable(
            self.spark, f"{self.folder}/enriched", schema, keys=("message_id",)
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        text = payload_text()
        is_candidate = may_contain_string(text, "pending") | may_contain_string(
            text, "view_product"
        )
        classified = judge_messages(
            messages.filter(is_candidate), BROKER_CLOCK, [ORDERS, ACTIVITY]
        )
        is_new_order = col("order.status") == "pending"
        is_view = col("user_activity.activity_type") == "view_product"
        return classified.filter(isnull("reason") & (is_new_order | is_view)).select(
            "message_id",
            coalesce("order.customer_id", "user_activity.user_id").alias("customer_id"),
            coalesce("order.order_date", "user_activity.timestamp").alias("time"),
            "order.order_id",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(
            batch.union(self._earlier_nearby(batch)).distinct()
        ) as events:
            orders = events.filter("order_id IS NOT NULL")
            views = events.filter("order_id IS NULL")
            self.table.upsert(count_recent_views(orders, views, self.span), batch_id)
            self.timeline.append(
                batch.dropna(subset=["customer_id", "time"]), f"batch-{batch_id}"
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def _earlier_nearby(self, batch: DataFrame) -> DataFrame:
        """Return the logged orders a batch can affect and the logged views needed for the counts.

        Time is split into buckets of length ``span``. A new event can affect orders in its own
        bucket and the next, and those orders count views in their own bucket and the previous one.
        """
        bucket = time_bucket("time", self.span)
        bucket_offsets = [(0, True), (1, True), (-1, False), (0, False), (1, False)]
        key_structs = [
            struct((bucket + offset).alias("stretch"), lit(is_order).alias("is_order"))
            for offset, is_order in bucket_offsets
        ]
        join_keys = batch.select("customer_id", inline(array(*key_structs))).dropna()
        bucket_start = timestamp_seconds(col("stretch") * self.span.total_seconds())
        logged = self.timeline.near(
            join_keys.select(bucket_start.alias("time"))
        ).withColumns({"stretch": bucket, "is_order": isnotnull("order_id")})
        return join_lookup(
            logged, join_keys.distinct(), join_keys.columns, "semi"
        ).select(*batch.columns)


def count_recent_views(
    orders: DataFrame, views: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count the views in each order's lookback window as a difference of cumulative counts."""
    order_columns = ["message_id", "order_id", "customer_id", "order_date"]
    time = col("time")
    window_bounds = orders.withColumn("order_date", time).select(
        *order_columns,
        explode(array(time, time - lookback - _ONE_MICROSECOND)).alias("time"),
    )
    running_aggs = {"views": (F.sum, lit(1)), "last": (F.max, time)}
    minute_bucket = time_bucket("time", MINUTE)
    joined = join_as_of(
        window_bounds,
        views,
        "customer_id",
        "time",
        minute_bucket,
        is_cached=True,
        **running_aggs,
    )
    cumulative_views = zeroifnull("views")
    recent_views = F.max(cumulative_views) - F.min(cumulative_views)
    return joined.groupBy(*order_columns).agg(
        recent_views.alias("recent_views"),
        when(recent_views > 0, F.max("last")).alias("last_view_time"),
    )
