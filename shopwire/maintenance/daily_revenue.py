"""An incrementally refreshed summary table of orders by day and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    flatten,
    lit,
    to_date,
)

from shopwire.functions.aggregates import total
from shopwire.operators.layout import collect_distinct_days, day_partition_filter
from shopwire.operators.orders import current_orders, sequence_key
from shopwire.operators.reshape import union_by_name
from shopwire.session import configure, materialize
from shopwire.sources.event_tables import day_name
from shopwire.sources.files import Versions, exists, make_folder, move
from shopwire.sources.loads import validate_load_id
from shopwire.sources.state_tables import StateTable

# The columns the summary needs, plus all those that can determine an order's current row.
_ORDER_COLUMNS = (
    "ingestion_time",
    "status",
    "customer_id",
    "order_date",
    "total_amount",
)
_SUMMARY_SCHEMA = (
    "status STRING, orders BIGINT, revenue DOUBLE, refreshed_by STRING, order_day DATE"
)


class DailyRevenue:
    """Order counts and revenue by day and status, counting each order once by its current row.

    ``summary_path`` is a plain Parquet table, partitioned by day. A narrow state table of current
    orders is stored alongside it. A refresh uses that state to find the days its orders move from
    and to, re-aggregates only those days and swaps their partitions. Unlike applying deltas, this
    does not accumulate floating-point error.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.summary_path = f"{folder}/summary"
        self.orders = StateTable(
            spark,
            f"{folder}/orders",
            "order_day DATE, order_id STRING, ingestion_time TIMESTAMP, status STRING, "
            "customer_id STRING, order_date TIMESTAMP, total_amount DOUBLE",
            keys=("order_day", "order_id"),
            partition_by=("order_day",),
        )
        self._runs = Versions(spark, f"{folder}/runs")

    def seed(self, orders: DataFrame) -> None:
        """Build the initial summary from a full order table, unless a summary already exists."""
        if self._runs.latest() is None:
            self.orders.seed(_with_order_day(current_orders(orders, *_ORDER_COLUMNS)))
            self._publish(self.orders.read(), None)

    def refresh(self, new_orders_df: DataFrame, load_id: str) -> None:
        """Apply new order rows to the summary. Reapplying a processed load is a no-op."""
        marker_path = f"{self.folder}/loads/{validate_load_id(load_id)}"
        latest_run = self._runs.latest()
        if latest_run is None:
            raise ValueError(
                f"There is no summary under {self.folder} yet; seed it first"
            )
        if exists(self.spark, marker_path):
            return
        incoming_df = materialize(current_orders(new_orders_df, *_ORDER_COLUMNS))
        self.orders.upsert(
            self._order_changes(incoming_df), self._next_batch(), col("has_left")
        )
        # This also picks up changes from any refresh that was interrupted before publishing.
        self._publish(
            self.orders.changes(since=self._runs.note(latest_run)["next_batch"]),
            load_id,
        )
        make_folder(self.spark, marker_path)

    def read(self) -> DataFrame:
        """Read the summary. ``refreshed_by`` is the last load to rewrite the row's day, if any."""
        summary_df = (
            configure(self.spark)
            .read.schema(_SUMMARY_SCHEMA)
            .parquet(self.summary_path)
        )
        return summary_df.select("order_day", *summary_df.columns[:-1])

    def _next_batch(self) -> int:
        return max(self.orders.batches(), default=-1) + 1

    def _publish(self, changes_df: DataFrame, load_id: str | None) -> None:
        """Re-aggregate the affected days, moving their old partitions to the run directory."""
        days = collect_distinct_days(changes_df, "order_day")
        run_path = self._runs.draft()
        grouped = (
            self.orders.read()
            .filter(day_partition_filter("order_day", days))
            .groupBy("order_day", "status")
        )
        totals_df = grouped.agg(
            count("*").alias("orders"), total("total_amount").alias("revenue")
        )
        summary_df = totals_df.withColumn("refreshed_by", lit(load_id).cast("string"))
        summary_df.repartition("order_day").write.partitionBy("order_day").parquet(
            f"{run_path}/new"
        )
        make_folder(self.spark, self.summary_path)
        for partition in (f"order_day={day_name(day)}" for day in days):
            live_path = f"{self.summary_path}/{partition}"
            for source, target in (
                (live_path, f"{run_path}/replaced/{partition}"),
                (f"{run_path}/new/{partition}", live_path),
            ):
                if exists(self.spark, source):
                    move(self.spark, source, target)
        self._runs.commit(run_path, next_batch=self._next_batch())

    def _order_changes(self, incoming_df: DataFrame) -> DataFrame:
        """Return each affected order's current row, plus a tombstone for any day it moved from."""
        existing_df = self.orders.read(matching=incoming_df.select("order_id"))
        merged_df = (
            union_by_name(
                [incoming_df, existing_df.withColumn("stored_days", array("order_day"))]
            )
            .groupBy("order_id")
            .agg(
                F.max(sequence_key(*_ORDER_COLUMNS)).alias("row"),
                flatten(collect_list("stored_days")).alias("was"),
            )
        )
        current_day = to_date("row.order_date")
        affected_days = array_union(array(current_day), "was")
        return merged_df.withColumn("order_day", explode(affected_days)).select(
            "order_day",
            "order_id",
            "row.*",
            (~equal_null("order_day", current_day)).alias("has_left"),
        )


def _with_order_day(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_day", to_date("order_date"))
