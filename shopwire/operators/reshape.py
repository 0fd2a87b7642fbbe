"""Union, flatten and zero-fill tables for reporting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.types import ArrayType, StructType

from shopwire.functions.aggregates import total
from shopwire.model import EventSpec
from shopwire.operators.orders import explode_order_lines


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def report_per_table(
    tables: Mapping[EventSpec, DataFrame],
    report_fn: Callable[[DataFrame, EventSpec], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to each event table and union the results, with ``table_name`` first."""
    return union_by_name(
        report_fn(events, spec).select(lit(spec.table).alias("table_name"), "*")
        for spec, events in tables.items()
    )


def flatten(events: DataFrame) -> DataFrame:
    """Flatten nested columns. Orders explode to one row per item, or a single row if they have none."""
    columns = []
    for field in events.schema:
        if isinstance(field.dataType, ArrayType):
            columns += ["line_no", *field.dataType.elementType.names]
        elif isinstance(field.dataType, StructType):
            columns.append(f"{field.name}.*")
        else:
            columns.append(field.name)
    return (
        explode_order_lines(events, keep_empty=True) if "line_no" in columns else events
    ).select(*columns)


def build_date_spine(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Return one ``day`` row for each date from ``first_day`` to ``last_day``, inclusive."""
    return spark.range(0, 1, 1, 1).select(
        explode(sequence(lit(first_day), lit(last_day))).alias("day")
    )


def fill_with_zeros(counts: DataFrame, spine: DataFrame) -> DataFrame:
    """Sum ``counts`` by the columns of ``spine``, with zeros for spine rows that have no counts."""
    measures = [
        total(name).alias(name) for name in counts.columns if name not in spine.columns
    ]
    return union_by_name([spine, counts]).groupBy(*spine.columns).agg(*measures)
