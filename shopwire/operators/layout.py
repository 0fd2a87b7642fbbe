"""Partition and cluster events for storage, and read time ranges with partition pruning."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, spark_partition_id, to_date

from shopwire.functions.times import in_range, utc
from shopwire.model import EventSpec

_SMALL_BATCH_MESSAGES = 1000
_MESSAGES_PER_TASK = 250_000


def partition_by_event_date(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Add ``event_date``, the UTC date of the event time, or null if the event time is null."""
    return events.withColumn("event_date", to_date(spec.time_column))


def cluster_within_partitions(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Range-partition and sort events by date and clustering keys.

    Each day's files then cover non-overlapping key ranges, so lookups can skip nearly all of them
    using file statistics. The source partition id is the last range column, which lets a hot key
    span adjacent files even if its rows are exact duplicates.

    Spark samples the input to find the range boundaries, so cache it if it is expensive to compute.
    """
    keys = ["event_date", *spec.cluster_by]
    return (
        events.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*keys)
    )


def repartition_messages(messages: DataFrame) -> DataFrame:
    """Repartition a batch evenly across all cores, with a bounded partition size.

    Parsing costs far more than the shuffle. Messages are stored by time, so a few days of data
    occupy only a few input splits regardless of volume. The source partition id is hashed with the
    message id so that redeliveries don't all land in one partition.
    """
    count = messages.count()
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if count <= _SMALL_BATCH_MESSAGES:
        return messages
    num_partitions = cores * math.ceil(count / (cores * _MESSAGES_PER_TASK))
    return messages.repartition(num_partitions, "message_id", spark_partition_id())


def filter_events_between(
    events: DataFrame, spec: EventSpec, start: datetime, end: datetime
) -> DataFrame:
    """Return events with an event time from ``start`` (inclusive) to ``end`` (exclusive).

    Spark doesn't know that ``event_date`` is derived from the event time, so stored tables are also
    filtered on that column to enable partition pruning.
    """
    if "event_date" in events.columns:
        inclusive_end = utc(end) - timedelta(microseconds=1)
        events = events.filter(
            col("event_date").between(utc(start).date(), inclusive_end.date())
        )
    return events.filter(in_range(spec.time_column, start, end))


def collect_distinct_days(df: DataFrame, time_col: Column | str) -> set[str | None]:
    """Collect the distinct dates in ``time_col``, for pruning the partitions of another read.

    The result size is bounded by the number of calendar days. Dates are returned as ISO strings
    because producers send years outside Python's supported range.
    """
    days = df.select(to_date(time_col).alias("day")).distinct()
    return {day for (day,) in days.select(col("day").cast("string")).collect()}


def day_partition_filter(column: str, days: Iterable[str | None]) -> Column:
    """Build a partition filter for the given days, where None selects the null partition."""
    days = set(days)
    in_days = col(column).isin(sorted(days - {None}))
    return in_days | isnull(column) if None in days else in_days
