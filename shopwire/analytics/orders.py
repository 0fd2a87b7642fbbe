"""Order lifecycle reports: current status, status history, fulfilment time, backlog and revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    equal_null,
    explode,
    floor,
    greatest,
    grouping_id,
    isnull,
    lead,
    lit,
    sequence,
    to_date,
    when,
)

from shopwire.functions.aggregates import total
from shopwire.functions.times import hours_between
from shopwire.operators.joins import join_lookup
from shopwire.operators.orders import (
    current_orders,
    select_order_overview,
    sequence_key,
    order_status_rank,
)
from shopwire.operators.reshape import build_date_spine, fill_with_zeros
from shopwire.operators.timeline import (
    compute_hot_key_slices,
    with_adjacent_rows,
    with_running_aggregates,
)

OPEN_STATUSES = ("pending", "processing", "shipped")
FULFILMENT_STAGES = ("shipped", "delivered")


def get_current_order_status(orders: DataFrame) -> DataFrame:
    """Return the current state of each order. Nulls are not forward-filled from earlier rows."""
    return select_order_overview(current_orders(orders))


def build_order_status_periods(orders: DataFrame) -> DataFrame:
    """Build each order's status history as numbered SCD Type 2 periods for point-in-time joins.

    A period is valid from its first message until the next period begins; the last is open-ended.
    """
    updates = (
        orders.groupBy("order_id", "ingestion_time", "status")
        .agg(count("*").alias("messages"))
        .withColumn("rank", order_status_rank())
    )
    slices = compute_hot_key_slices(orders.select("order_id"), "ingestion_time")
    window_args = (["order_id"], ["ingestion_time", "rank", "status"], slices)
    is_period_start = isnull("previous") | ~equal_null("previous.status", "status")
    ends_at = when(~equal_null("next.status", "status"), col("next.ingestion_time"))
    with_end_times = with_adjacent_rows(updates, *window_args).withColumn(
        "ends_at", ends_at
    )
    numbered = with_running_aggregates(
        with_end_times, *window_args, period_no=(F.sum, is_period_start.cast("bigint"))
    )
    return numbered.groupBy(
        "order_id", col("period_no").cast("int").alias("period_no")
    ).agg(
        F.min("status").alias("status"),
        F.min("ingestion_time").alias("valid_from"),
        F.max("ends_at").alias("valid_to"),
        F.sum("messages").alias("messages"),
    )


def compute_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Compute exact median, p90 and maximum hours from order placement to each stage, per country.

    Spark's exact percentile buffers a group's values in memory, and one country has a third of all
    orders. To handle this skew, durations are ranked in slices and percentiles derived from ranks.
    """
    stage_times = [
        F.min(when(col("status") == stage, col("ingestion_time"))).alias(stage)
        for stage in FULFILMENT_STAGES
    ]
    group_cols = ["country", "stage"]
    durations = (
        orders.groupBy("order_id")
        .agg(
            F.max(sequence_key("order_date", "shipping_address")).alias("row"),
            *stage_times,
        )
        .select("row.shipping_address.country", "row.order_date", *FULFILMENT_STAGES)
        .unpivot(["country", "order_date"], FULFILMENT_STAGES, "stage", "reached_at")
        .select(*group_cols, hours_between("order_date", "reached_at").alias("hours"))
        .filter("hours >= 0")
        .groupBy(*group_cols, "hours")
        .count()
    )
    ranked = with_running_aggregates(
        durations,
        group_cols,
        ["hours"],
        floor(col("hours") * 60),
        position=(F.sum, col("count")),
    )
    group_stats = durations.groupBy(*group_cols).agg(
        F.sum("count").alias("orders"), F.max("hours").alias("max_hours")
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("position") * 100 >= col("orders") * percent, col("hours"))
        )

    return (
        join_lookup(ranked, group_stats, group_cols, "inner")
        .groupBy(*group_cols, "orders")
        .agg(
            percentile(50).alias("median_hours"),
            percentile(90).alias("p90_hours"),
            F.max("max_hours").alias("max_hours"),
        )
    )


def open_orders_by_day(orders: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count end-of-day open orders per status, and how many of them are over a week old.

    An order's end-of-day status carries forward until the next day with a message. Identical
    intervals are aggregated before being exploded into daily rows.
    """
    messages = orders.withColumn(
        "since", greatest(to_date("ingestion_time"), lit(first_day))
    )
    end_of_day_states = (
        messages.filter(col("since") <= last_day)
        .groupBy("order_id", "since")
        .agg(F.max(sequence_key("order_date")).alias("row"))
    )
    next_change = lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    intervals = end_of_day_states.select(
        "row.status",
        "since",
        coalesce(date_sub(next_change, 1), lit(last_day)).alias("until"),
        date_add(to_date("row.order_date"), 7).alias("old_from"),
    )
    counts = (
        intervals.filter(col("status").isin(*OPEN_STATUSES))
        .groupBy(*intervals.columns)
        .agg(count("*").alias("orders"))
        .withColumn("day", explode(sequence("since", "until")))
        .withColumn(
            "older_than_week", when(col("day") >= col("old_from"), col("orders"))
        )
        .select("day", "status", "orders", "older_than_week")
    )
    date_spine = build_date_spine(orders.sparkSession, first_day, last_day)
    return fill_with_zeros(
        counts, date_spine.withColumn("status", explode(lit(list(OPEN_STATUSES))))
    )


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up order counts, customer counts and revenue by day, country and status.

    The result includes subtotals and a grand total. ``level`` is the number of grouping columns,
    which distinguishes a subtotal from a null dimension value.
    """
    columns = [
        "status",
        "customer_id",
        "order_date",
        "total_amount",
        "shipping_address",
    ]
    latest_orders = current_orders(orders, *columns).withColumns(
        {"order_day": to_date("order_date"), "country": col("shipping_address.country")}
    )
    dimensions = ["order_day", "country", "status"]
    rollup = latest_orders.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("level"),
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        total("total_amount").alias("revenue"),
    )
    # A rollup of empty input has no grand total row, so add one explicitly.
    grand_total = orders.sparkSession.range(0, 1, 1, 1).select(
        lit(0).alias("level"), *(lit(None).alias(name) for name in dimensions)
    )
    return fill_with_zeros(rollup, grand_total)
