"""Skew-resistant window operations that never send all of a hot key's rows to one task.

A plain window over ``user_id`` would sort the guest account's entire history on one core. These
operators split a hot key's rows into slices and process the slices in parallel. Only one or two
summary rows per slice go through a window over the whole key, so that window's size depends on the
time span rather than the data volume. Results match the plain window regardless of the slicing.

``slice_id`` numbers the slices and must be non-decreasing along ``order``. It is null for all rows
of a key that needs no slicing, and None if no key does. Use ``compute_hot_key_slices`` to build it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shopwire.functions.times import DAY, time_bucket
from shopwire.operators.joins import join_lookup
from shopwire.operators.reshape import union_by_name
from shopwire.session import materialize, get_shuffle_partitions

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
type Running = tuple[Callable[[Column | str], Column], Column]

_SAMPLE_FRACTION = 0.01
_SLICES_PER_TASK_AND_DAY = 4


def compute_hot_key_slices(keys: DataFrame, time_col: str) -> Column | None:
    """Bucket ``time_col`` into slices for keys with more than half an average partition's rows.

    ``keys`` holds the key columns of the input. Counts come from a sample, which affects only
    partitioning. Fewer than two keys per partition can exceed the threshold, so the list is short.
    """
    num_partitions = get_shuffle_partitions(keys.sparkSession)
    key = xxhash64(*keys.columns)
    counts = keys.sample(_SAMPLE_FRACTION, seed=0).rollup(key.alias("key")).count()
    top_counts = dict(counts.orderBy(desc("count")).take(2 * num_partitions))
    sample_size = top_counts.pop(None, 0)
    hot_keys = [
        key_hash
        for key_hash, count in top_counts.items()
        if count > sample_size / num_partitions / 2
    ]
    slice_width = DAY / (num_partitions * _SLICES_PER_TASK_AND_DAY)
    return (
        when(key.isin(hot_keys), time_bucket(time_col, slice_width))
        if hot_keys
        else None
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_id: Column | None,
    **aggregates: Running,
) -> DataFrame:
    """Add each named running aggregate over the key's rows up to and including the current row."""
    with_inputs = df.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    def build_window_exprs(
        partition_by: Sequence[str], order_by: Sequence[Column | str], frame_end: int
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: expr.over(frame) for name, expr in agg_exprs.items()}

    if slice_id is None:
        return with_inputs.withColumns(build_window_exprs(keys, order, frame_end=0))

    sliced = with_inputs.withColumn("_slice", slice_id)
    prior_slice_aggs = (
        sliced.filter(isnotnull("_slice"))
        .groupBy(*keys, "_slice")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(build_window_exprs(keys, ["_slice"], frame_end=-1))
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_carried", lit(True))
    )
    is_input_row = isnull("_carried")
    return (
        union_by_name([sliced, prior_slice_aggs])
        .withColumns(
            build_window_exprs([*keys, "_slice"], [is_input_row, *order], frame_end=0)
        )
        .filter(is_input_row)
        .drop("_slice", "_carried")
    )


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_id: Column | None
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of the ``order`` columns per key.

    ``order`` must be unique within a key.
    """

    def build_lag_lead(*extra_keys: Column) -> dict[str, Column]:
        order_struct = struct(*order)
        window = Window.partitionBy(*keys, *extra_keys).orderBy(*order)
        return {
            "previous": lag(order_struct).over(window),
            "next": lead(order_struct).over(window),
        }

    if slice_id is None:
        return df.withColumns(build_lag_lead())

    slice_col = col("_slice")
    sliced = df.withColumn("_slice", slice_id).withColumns(build_lag_lead(slice_col))
    # Link a key's slice boundary rows in one window partition; interior rows stay distributed.
    interior_slice = when(isnotnull("previous") & isnotnull("next"), slice_col)
    filled_cols = {
        name: coalesce(name, cross_slice)
        for name, cross_slice in build_lag_lead(slice_col).items()
    }
    return (
        sliced.withColumn("_slice", interior_slice)
        .withColumns(filled_cols)
        .drop("_slice")
    )


def join_as_of(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    slice_id: Column | None,
    is_cached: bool = False,
    **aggregates: Running,
) -> DataFrame:
    """As-of join each probe row to aggregates of the facts with its key at or before its timestamp.

    Both sides must have the ``key`` and ``time_col`` columns, and nulls in them never match. The
    inputs are unioned into one timeline rather than joined pairwise, so the cost is linear in the
    row count. Slicing scans the timeline several times, so it is materialized unless ``is_cached``
    indicates that the input is already cached.
    """
    values = (value.alias(name) for name, (_, value) in aggregates.items())
    valid_facts = facts.dropna(subset=[key, time_col]).select(key, time_col, *values)
    timeline = union_by_name([probes.withColumn("_probe", lit(True)), valid_facts])
    running_aggs = {
        name: (agg_fn, col(name)) for name, (agg_fn, _) in aggregates.items()
    }

    def join_via_window(df: DataFrame) -> DataFrame:
        return with_running_aggregates(
            df, [key], [time_col, "_probe"], None, **running_aggs
        ).filter("_probe")

    if slice_id is None:
        return join_via_window(timeline).drop("_probe")

    # Slicing cannot split rows that share a timestamp, so a hot key's facts and probes are reduced
    # to one row per timestamp. Its probes are then joined to those rows, which lets Spark split
    # skewed partitions. Probes with a null timestamp get no match.
    timeline = timeline if is_cached else materialize(timeline)
    is_hot = isnotnull(slice_id) | isnull(time_col)
    agg_exprs = (agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    per_timestamp = (
        timeline.filter(isnotnull(slice_id)).groupBy(key, time_col).agg(*agg_exprs)
    )
    lookup_df = with_running_aggregates(
        per_timestamp, [key], [time_col], slice_id, **running_aggs
    )
    hot_results = join_lookup(
        timeline.filter(is_hot & col("_probe")).drop(*aggregates),
        lookup_df,
        [key, time_col],
    )
    return (
        join_via_window(timeline.filter(~is_hot))
        .unionByName(hot_results)
        .drop("_probe")
    )


def with_range_blocks(df: DataFrame, *order: str) -> DataFrame:
    """Add ``block``, a slice id for orderings that have no usable time column.

    Blocks are range partitions of roughly equal size. Their boundaries are sampled and would differ
    between evaluations, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )
