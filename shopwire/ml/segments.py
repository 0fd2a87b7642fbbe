"""Cluster customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import sys
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, isnotnull, lit, log1p

from shopwire.functions.times import in_range, utc
from shopwire.operators.orders import current_orders
from shopwire.session import materialize


def segment_customers(
    orders: DataFrame, now: datetime, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's recency, order count, spend and k-means segment.

    The features are log-transformed and standardized so that neither their scales nor a few very
    large customers dominate the clustering.
    """
    amount = col("total_amount")
    customers = materialize(
        current_orders(orders, "customer_id", "order_date", "total_amount")
        .filter(isnotnull("customer_id") & in_range("order_date", end=now))
        .filter((amount > 0) & (amount <= sys.float_info.max))
        .groupBy("customer_id")
        .agg(
            datediff(lit(utc(now).date()), F.max("order_date")).alias("recency_days"),
            count("*").alias("orders"),
            F.sum(amount).alias("spend"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))

    log_features = array(*map(log1p, ["recency_days", "orders", "spend"]))
    training_data = customers.withColumn("point", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The block solver fails if there are fewer distinct points than segments.
        KMeans(
            k=num_segments,
            predictionCol="segment",
            seed=seed,
            maxIter=50,
            tol=1e-2,
            solver="row",
        ),
    ]
    model = Pipeline(stages=stages).fit(training_data)
    return model.transform(training_data).select(*customers.columns, "segment")
