"""Check whether the file layout of the stored tables supports efficient lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from shopwire.model import EventSpec
from shopwire.operators.reshape import report_per_table


def clustering_report(tables: Mapping[EventSpec, DataFrame]) -> DataFrame:
    """Count rows, bytes, files and overlapping files per table and date partition.

    A file overlaps if its clustering key range starts inside another file's range, so lookups in
    the overlap must read both. Incremental loads add overlapping files; compaction removes them.
    """

    def compute_file_key_ranges(events: DataFrame, spec: EventSpec) -> DataFrame:
        cluster_key = array(*spec.cluster_by)
        return events.groupBy(
            "event_date", "_metadata.file_path", "_metadata.file_size"
        ).agg(
            count("*").alias("row_count"),
            F.min(cluster_key).alias("low"),
            F.max(cluster_key).alias("high"),
        )

    partition_cols = ["table_name", "event_date"]
    preceding_files_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("low", "high")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        report_per_table(tables, compute_file_key_ranges)
        .withColumn("overlaps", col("low") < F.max("high").over(preceding_files_window))
        .groupBy(*partition_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("file_size").alias("bytes"),
            count("*").alias("files"),
            count_if("overlaps").alias("overlapping_files"),
        )
    )
