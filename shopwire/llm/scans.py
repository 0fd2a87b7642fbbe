"""Distributed running sums and maxima using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id, struct, zeroifnull

from shopwire.llm.runtime import checkpoint


def prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named running sums and maxima over the preceding rows of each group.

    The current row is excluded, so a group's first row gets 0 for sums and null for maxima.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, each
    range is scanned independently, and only its total is propagated to later ranges. Computing the
    range boundaries evaluates ``df`` an extra time, so materialize it first if it is expensive.
    """
    aggs = {name: (F.sum, expr) for name, expr in sums.items()}
    aggs |= {name: (F.max, expr) for name, expr in (maxima or {}).items()}
    range_key = struct(*group_cols, spark_partition_id().alias("_number"))
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn("_range", range_key)
    )

    def build_preceding_window(
        partition_cols: list[str], sort_cols: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    carry_window = build_preceding_window(
        [f"_range.{name}" for name in group_cols], ["_range._number"]
    )
    local_window = build_preceding_window(["_range"], order_cols)
    totals = partitioned.groupBy("_range").agg(
        *[fn(expr).alias(name) for name, (fn, expr) in aggs.items()]
    )
    carry = struct(
        *[fn(name).over(carry_window).alias(name) for name, (fn, _) in aggs.items()]
    )
    scanned = partitioned.withColumns(
        {name: fn(expr).over(local_window) for name, (fn, expr) in aggs.items()}
    )

    def merge_partials(name: str) -> Column:
        local = col(name)
        carry_in = col("_carried")[name]
        return (
            zeroifnull(local) + zeroifnull(carry_in)
            if name in sums
            else greatest(local, carry_in)
        )

    joined = scanned.join(totals.select("_range", carry.alias("_carried")), "_range")
    return joined.select(
        *df.columns, *[merge_partials(name).alias(name) for name in aggs]
    )
