"""Forecast each product's sales for the coming week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    greatest,
    least,
    lit,
    sort_array,
    transform,
)

from shopwire.functions.aggregates import total
from shopwire.functions.times import WEEK, in_range
from shopwire.session import materialize

HISTORY_WEEKS = 4


class Smoothing(NamedTuple):
    """An exponentially weighted mean of recent weeks, with a weekly decay factor of ``decay``.

    ``offset`` is subtracted because a slow-moving product's typical week is below its mean.
    """

    decay: float
    offset: float

    def forecast(self, weeks: Sequence[Column]) -> Column:
        weights = [self.decay**lag for lag in range(len(weeks))]
        mean = sum(
            units * (weight / sum(weights)) for units, weight in zip(weeks, weights)
        )
        return greatest(mean - self.offset, lit(0.0))


SMOOTHING_CANDIDATES = [
    Smoothing(*params) for params in product((1.0, 0.7, 0.4, 0.1), (0.0, 0.4))
]


def forecast_product_demand(inventory: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each known product's forecast and sales in the week before and after ``cutoff``."""
    history = materialize(_aggregate_weekly_sales(inventory, cutoff))
    model = _select_best_smoothing(history)
    return history.withColumn("recent", _cap_outliers(0)).select(
        "product_id",
        col("weeks")[0].alias("last_week_units"),
        "actual_units",
        model.forecast(_recent_week_columns()).alias("forecast_units"),
    )


def _aggregate_weekly_sales(inventory: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate each product's unit sales known at the cutoff into ``weeks``, latest first."""
    units = -col("quantity_change")
    is_known = in_range("timestamp", end=cutoff) & in_range(
        "ingestion_time", end=cutoff
    )

    def in_week(start: datetime) -> Column:
        return in_range("timestamp", start, start + WEEK)

    week_filters = [
        is_known & in_week(cutoff - lag * WEEK) for lag in range(1, HISTORY_WEEKS + 2)
    ]
    return (
        inventory.filter(
            "reason = 'sale' AND product_id IS NOT NULL AND quantity_change < 0"
        )
        .groupBy("product_id")
        .agg(
            array(*(total(units, week_filter) for week_filter in week_filters)).alias(
                "weeks"
            ),
            total(units, in_week(cutoff)).alias("actual_units"),
            bool_or(is_known).alias("is_known"),
        )
        .filter("is_known")
    )


def _select_best_smoothing(history: DataFrame) -> Smoothing:
    """Select the candidate with the lowest absolute error, holding out the last known week."""
    weeks = _recent_week_columns()
    last_week = col("weeks")[0]
    errors = [
        total(F.abs(model.forecast(weeks) - last_week))
        for model in SMOOTHING_CANDIDATES
    ]
    scores = list(history.withColumn("recent", _cap_outliers(1)).agg(*errors).first())
    return SMOOTHING_CANDIDATES[scores.index(min(scores))]


def _cap_outliers(skip_weeks: int) -> Column:
    """Return the input weeks, capped relative to the second highest to limit a data entry error."""
    weeks = F.slice("weeks", skip_weeks + 1, HISTORY_WEEKS)
    upper_bound = sort_array(weeks, asc=False)[1] * 2.0 + 5
    return transform(weeks, lambda units: least(units, upper_bound))


def _recent_week_columns() -> list[Column]:
    return [col("recent")[lag] for lag in range(HISTORY_WEEKS)]
