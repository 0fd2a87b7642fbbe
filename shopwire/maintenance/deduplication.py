"""Deduplicate events delivered or inserted more than once. Ingestion does not deduplicate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from shopwire.model import EventSpec
from shopwire.operators.reshape import report_per_table
from shopwire.session import materialize
from shopwire.sources.warehouse import Warehouse


def deduplicate_events(events_df: DataFrame, spec: EventSpec) -> DataFrame:
    """Deduplicate on all columns except ``ingestion_time``, keeping the earliest timestamp."""
    key_columns = [name for name in spec.schema.names if name != "ingestion_time"]
    min_ingestion_time = F.min("ingestion_time").alias("ingestion_time")
    return (
        events_df.groupBy(*key_columns)
        .agg(min_ingestion_time)
        .select(*spec.schema.names)
    )


def deduplicate_tables(
    tables: Mapping[EventSpec, DataFrame], target: Warehouse
) -> DataFrame:
    """Write the deduplicated tables to ``target`` and report the rows removed per table and day."""
    # Materialize the counts first, since writing to ``target`` may replace the input tables.
    before_df = materialize(_count_rows_per_day(tables, "rows_before"))
    target.replace_tables(
        {spec: deduplicate_events(df, spec) for spec, df in tables.items()}
    )
    after_df = _count_rows_per_day(
        {spec: target.table(spec).read() for spec in tables}, "rows_kept"
    )
    return (
        before_df.join(after_df, ["table_name", "ingestion_date"], "left")
        .fillna(0, "rows_kept")
        .withColumn("rows_removed", col("rows_before") - col("rows_kept"))
    )


def _count_rows_per_day(
    tables: Mapping[EventSpec, DataFrame], count_column: str
) -> DataFrame:
    ingestion_date = to_date("ingestion_time").alias("ingestion_date")
    dates_df = report_per_table(tables, lambda df, _: df.select(ingestion_date))
    return dates_df.groupBy(*dates_df.columns).agg(count("*").alias(count_column))
