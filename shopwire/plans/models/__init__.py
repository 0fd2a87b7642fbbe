"""Train and apply the models. Each cutoff leaves a holdout period for evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopwire.functions.times import WEEK
from shopwire.ml import anomalies, churn, delivery, demand, recommendations, segments
from shopwire.plans.workspace import PERIOD_END
from shopwire.sources.datasets import read_activity, read_inventory, read_orders

A_WEEK_AGO = PERIOD_END - WEEK
TWO_WEEKS_AGO = PERIOD_END - 2 * WEEK


def forecast_product_demand(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = A_WEEK_AGO
) -> DataFrame:
    """Forecast unit demand per product for the week after the cutoff."""
    return demand.forecast_product_demand(read_inventory(spark, data_dir), cutoff)


def predict_user_return(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = A_WEEK_AGO
) -> DataFrame:
    """Predict the probability that each user returns in the week after the cutoff."""
    return churn.predict_user_return(read_activity(spark, data_dir), cutoff)


def predict_delivery_time(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TWO_WEEKS_AGO
) -> DataFrame:
    """Predict delivery time in hours for orders received after the cutoff."""
    return delivery.predict_delivery_time(read_orders(spark, data_dir), cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TWO_WEEKS_AGO
) -> DataFrame:
    """Recommend ten new products to each customer."""
    return recommendations.recommend_products(read_orders(spark, data_dir), cutoff)


def segment_customers(
    spark: SparkSession, data_dir: str, *, now: datetime = PERIOD_END
) -> DataFrame:
    """Group customers into five segments based on their ordering patterns."""
    return segments.segment_customers(read_orders(spark, data_dir), now)


def detect_unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for anomalies and flag likely bots and account abuse."""
    return anomalies.detect_unusual_sessions(read_activity(spark, data_dir))
