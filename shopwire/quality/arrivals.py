"""Ingestion monitoring: late-arriving data, gaps and volume anomalies."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    get,
    hour,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    sort_array,
    to_date,
    when,
)

from shopwire.functions.times import (
    HOUR,
    WEEK,
    hour_start,
    in_range,
    seconds_between,
    time_bucket,
    utc,
)
from shopwire.model import EventSpec
from shopwire.operators.reshape import fill_with_zeros, report_per_table

# Alert when hourly volume falls below or rises above these multiples of the baseline.
DROP_FACTOR = 0.25
SPIKE_FACTOR = 2
# Below this baseline, random variation alone would cross those thresholds.
MIN_EXPECTED_ROWS = 10


def summarize_late_arrivals(tables: Mapping[EventSpec, DataFrame]) -> DataFrame:
    """Compute the cumulative share of each event date's rows by arrival delay in calendar days."""

    def compute_delays(events: DataFrame, spec: EventSpec) -> DataFrame:
        event_date = to_date(spec.time_column)
        return events.filter(isnotnull(spec.time_column)).select(
            event_date.alias("event_date"),
            datediff("ingestion_time", event_date).alias("days_late"),
        )

    partition_cols = ["table_name", "event_date"]
    by_delay = report_per_table(tables, compute_delays).groupBy(
        *partition_cols, "days_late"
    )
    counts = by_delay.agg(count("*").alias("row_count"))
    date_window = Window.partitionBy(*partition_cols)
    cumulative_count = F.sum("row_count").over(date_window.orderBy("days_late"))
    return counts.withColumn(
        "share_arrived", cumulative_count / F.sum("row_count").over(date_window)
    )


def compute_volume_alerts(
    tables: Mapping[EventSpec, DataFrame], start: datetime, end: datetime
) -> DataFrame:
    """Compare each table's hourly row count with that hour's median over the prior seven days.

    Every hour from ``start`` up to ``end`` is included, so outages appear as hours with zero rows.
    """
    lookback_start = utc(start).replace(minute=0, second=0, microsecond=0) - WEEK

    def select_ingestion_hours(events: DataFrame, _: EventSpec) -> DataFrame:
        return events.filter(in_range("ingestion_time", lookback_start, end)).select(
            hour_start("ingestion_time").alias("ingestion_hour"),
            lit(1).alias("row_count"),
        )

    counts = report_per_table(tables, select_ingestion_hours)
    hours = sequence(lit(lookback_start), lit(utc(end)), lit(HOUR))
    time_spine = (
        counts.sparkSession.range(0, 1, 1, 1)
        .select(explode(lit([spec.table for spec in tables])).alias("table_name"))
        .withColumn("ingestion_hour", explode(hours))
    )
    same_hour_window = Window.partitionBy("table_name", hour("ingestion_hour")).orderBy(
        "ingestion_hour"
    )
    prior_week_counts = collect_list("row_count").over(
        same_hour_window.rowsBetween(-7, -1)
    )
    row_count = col("row_count")
    expected = col("expected")
    alert = (
        when(expected < MIN_EXPECTED_ROWS, "none")
        .when(row_count < expected * DROP_FACTOR, "drop")
        .when(row_count > expected * SPIKE_FACTOR, "spike")
        .otherwise("none")
    )
    return (
        fill_with_zeros(counts, time_spine)
        .withColumn("expected", get(sort_array(prior_week_counts), 3))
        .filter(in_range("ingestion_hour", start, end))
        .withColumn("alert", alert)
    )


def ingestion_pauses(
    tables: Mapping[EventSpec, DataFrame],
    gap_threshold: timedelta,
    end: datetime | None = None,
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive ingestion times in each table.

    A gap still open at ``end`` has a null ``resumed_at`` and is measured up to ``end``, which
    defaults to the latest ingestion time across all tables. A gap cannot fit inside a time bucket
    of size ``gap_threshold``, so only each bucket's first and last timestamps need to be sorted.
    """

    def compute_bucket_bounds(events: DataFrame, _: EventSpec) -> DataFrame:
        ingested_events = (
            events.filter(col("ingestion_time") <= utc(end)) if end else events
        )
        return ingested_events.groupBy(
            time_bucket("ingestion_time", gap_threshold).alias("interval")
        ).agg(
            F.min("ingestion_time").alias("first"),
            F.max("ingestion_time").alias("paused_at"),
        )

    resumed_at = lead("first").over(
        Window.partitionBy("table_name").orderBy("interval")
    )
    end_time = lit(utc(end)) if end else F.max("paused_at").over(Window.partitionBy())
    gap_minutes = (seconds_between("paused_at", "until") / 60).alias("minutes")
    return (
        report_per_table(tables, compute_bucket_bounds)
        .withColumns(
            {"resumed_at": resumed_at, "until": coalesce(resumed_at, end_time)}
        )
        .filter(col("until") > col("paused_at") + gap_threshold)
        .select("table_name", "paused_at", "resumed_at", gap_minutes)
    )


def warehouse_reporting(
    inventory: DataFrame, late_threshold: timedelta = HOUR
) -> DataFrame:
    """Summarize timeliness and timestamp quality per warehouse to gauge stock data reliability.

    A high ``on_the_hour`` count indicates rounded timestamps. A high ``dated_ahead`` count
    (event time later than ingestion time) indicates clock skew.
    """
    event_time = col("timestamp")
    ingestion_time = col("ingestion_time")
    return inventory.groupBy("warehouse_id").agg(
        count("*").alias("movements"),
        count_if(isnull(event_time)).alias("undated"),
        count_if(event_time > ingestion_time).alias("dated_ahead"),
        count_if(event_time < ingestion_time - late_threshold).alias("late"),
        count_if(event_time == hour_start(event_time)).alias("on_the_hour"),
        F.max(ingestion_time).alias("last_report_time"),
    )
