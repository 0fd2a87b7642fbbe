"""Reports based on fixed-size sketches, for when an exact result would need too large a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    to_date,
    when,
    xxhash64,
)

from shopwire.functions.times import seconds_between, week_start
from shopwire.model import EventSpec
from shopwire.operators.reshape import report_per_table

SKETCH_SCHEMA = "day DATE, platform STRING, events BIGINT, users BINARY"

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

_LAG_PERCENTILES = (50, 95, 99)


def build_daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of user ids per day and platform."""
    return (
        activity.dropna(subset=["user_id", "timestamp"])
        .groupBy(to_date("timestamp").alias("day"), "metadata.platform")
        .agg(
            count("*").alias("events"),
            # Hash the id first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K).alias("users"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time users per platform without rescanning the events."""

    def build_period(grain: str, start: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), start.cast("date").alias("period_start")
        )

    periods = array(
        build_period("day", col("day")),
        build_period("week", week_start("day")),
        build_period("all", lit(None)),
    )
    return (
        sketches.select("*", inline(periods))
        .groupBy("grain", "period_start", "platform")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_lag_quantiles(
    tables: Mapping[EventSpec, DataFrame], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p95 and p99 ingestion lag in seconds, per table and ingestion date."""

    def compute_lags(events: DataFrame, spec: EventSpec) -> DataFrame:
        return events.filter(isnotnull(spec.time_column)).select(
            to_date("ingestion_time").alias("ingestion_date"),
            seconds_between(spec.time_column, "ingestion_time").alias("lag"),
        )

    quantiles = [percent / 100 for percent in _LAG_PERCENTILES]
    estimates = percentile_approx("lag", quantiles, int(1 / rank_error))
    return (
        report_per_table(tables, compute_lags)
        .groupBy("table_name", "ingestion_date")
        .agg(
            count("*").alias("events"),
            *(
                estimates[i].alias(f"p{p}_seconds")
                for i, p in enumerate(_LAG_PERCENTILES)
            ),
        )
    )


def find_heavy_hitters(
    events: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return values that account for at least ``min_share`` of a field's non-null values.

    The first pass finds candidates with no false negatives, using memory that depends only on
    ``min_share``. The second counts only those candidates, so neither pass shuffles the long tail.
    """
    candidates_by_field = events.stat.freqItems(list(fields), min_share / 2).first()

    def build_entry(field: str, candidates: list[str | None]) -> Column:
        value = col(field)
        candidate = when(
            value.isin([item for item in candidates if item is not None]), value
        )
        entry = struct(lit(field).alias("field"), candidate.alias("value"))
        return when(isnotnull(value), entry)

    entries = array(*map(build_entry, fields, candidates_by_field))
    counts = events.select(inline(entries)).groupBy("field", "value").count()
    return counts.select(
        "field",
        col("value").alias("field_value"),
        col("count").alias("approx_events"),
        F.sum("count").over(Window.partitionBy("field")).alias("total_events"),
    ).filter(
        isnotnull("field_value")
        & (col("approx_events") / col("total_events") >= min_share)
    )
