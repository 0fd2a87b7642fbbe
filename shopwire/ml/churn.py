"""Predict which users will be active again in the coming week."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from shopwire.functions.times import DAY, WEEK, in_range, seconds_between, utc
from shopwire.session import materialize

HISTORY_DAYS = 28


def predict_user_return(activity: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each user known at ``cutoff`` returns within a week.

    A logistic regression is trained on a cutoff one week earlier, for which labels are available.
    The result also includes the actual outcome.
    """
    history = activity.filter(in_range("ingestion_time", end=cutoff))
    training_data = materialize(_build_user_features(history, cutoff - WEEK))
    users = _build_user_features(activity, cutoff)
    num_examples, num_returned = training_data.agg(
        count("*"), count_if("returned")
    ).first()
    if 0 < num_returned < num_examples:
        # With so few features, this solver needs far fewer passes than LogisticRegression's.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-4
        )
        model = estimator.fit(
            training_data.withColumn("label", col("returned").cast("double"))
        )
        users = model.transform(users)
        probability = col("prediction")
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed return rate.
        probability = lit((num_returned + 1) / (num_examples + 2))
    return users.select("user_id", "returned", probability.alias("return_probability"))


def _build_user_features(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Build each user's ``features`` at ``as_of`` and the ``returned`` label for the next week."""
    is_known = in_range("timestamp", end=as_of) & in_range("ingestion_time", end=as_of)
    age_days = seconds_between("timestamp", lit(utc(as_of))) / DAY.total_seconds()
    days_ago = col("days_ago")
    # A bitmask of active days needs only a simple aggregate, regardless of the user's event volume.
    day_bit = when(days_ago < HISTORY_DAYS, expr("shiftleft(1L, int(days_ago))"))
    profiles = (
        activity.filter(isnotnull("user_id") & in_range("timestamp", end=as_of + WEEK))
        .withColumn("days_ago", when(is_known, least(age_days, lit(HISTORY_DAYS))))
        .groupBy("user_id")
        .agg(
            zeroifnull(bit_or(day_bit)).alias("days"),
            F.min(days_ago).alias("recency"),
            F.max(days_ago).alias("tenure"),
            bool_or(in_range("timestamp", start=as_of)).alias("returned"),
        )
        .filter(isnotnull("recency"))
    )
    active_days = [
        bit_count(col("days").bitwiseAND(2**n - 1)) for n in (7, 14, HISTORY_DAYS)
    ]
    features = array(*map(log1p, [*active_days, "recency", "tenure"]))
    return profiles.select(
        "user_id", "returned", array_to_vector(features).alias("features")
    )
