"""Predict how long a new order will take to be delivered."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    percentile_approx,
    trim,
    when,
)

from shopwire.functions.times import hours_between, in_range
from shopwire.operators.joins import join_lookup
from shopwire.operators.orders import sequence_key
from shopwire.session import materialize

# Number of deliveries at which a country's median has the same weight as the overall median.
PRIOR_DELIVERIES = 5
# Fallback prediction when there is no delivery history.
DEFAULT_HOURS = 72.0


def predict_delivery_time(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and predicted delivery hours for orders received at or after ``cutoff``.

    The prediction is the median of earlier deliveries to the same country, which minimizes the
    absolute error, shrunk towards the overall median for small samples.
    """
    deliveries = materialize(_build_delivery_records(orders))
    history = deliveries.filter(
        in_range("delivered_at", end=cutoff) & (col("actual_hours") > 0)
    )
    median = percentile_approx("actual_hours", 0.5)
    overall_median = coalesce(history.agg(median).scalar(), lit(DEFAULT_HOURS))
    weight = count("*") / (count("*") + PRIOR_DELIVERIES)
    by_country = history.groupBy("country").agg(
        median.alias("median"), weight.alias("trust")
    )

    received = deliveries.filter(in_range("received_at", start=cutoff))
    new_orders = join_lookup(received, by_country, ["country"])
    predicted = expr("overall + zeroifnull(trust * (median - overall))")
    return new_orders.withColumn("overall", overall_median).select(
        "order_id", "received_at", "actual_hours", predicted.alias("predicted_hours")
    )


def _build_delivery_records(orders: DataFrame) -> DataFrame:
    """Return the destination and first delivery time of each order that started as pending."""
    delivered_at = when(col("status") == "delivered", col("ingestion_time"))
    return (
        orders.groupBy("order_id")
        .agg(
            F.min(sequence_key("shipping_address")).alias("first"),
            F.min(delivered_at).alias("delivered_at"),
        )
        .filter(col("first.status") == "pending")
        .select(
            "order_id",
            lower(trim("first.shipping_address.country")).alias("country"),
            col("first.ingestion_time").alias("received_at"),
            "delivered_at",
            hours_between("first.ingestion_time", "delivered_at").alias("actual_hours"),
        )
    )
