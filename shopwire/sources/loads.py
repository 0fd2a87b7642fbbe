"""Datasets whose appends are keyed by load ID, which makes retries idempotent."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_date, xxhash64
from pyspark.sql.types import StructType

from shopwire.functions.times import HOUR, time_bucket, utc
from shopwire.session import configure
from shopwire.sources.files import exists


def validate_load_id(load_id: str) -> str:
    """Validate and return a load ID, which must be usable in a directory name without escaping."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
        raise ValueError(
            f"A load id may hold only letters, digits, '_', '.' and '-': {load_id!r}"
        )
    return load_id


def range_load_id(job: str, start: datetime, end: datetime) -> str:
    """Return a deterministic load ID for a job and time range."""
    return f"{job}-{utc(start):%Y%m%dT%H%M%S}-{utc(end):%Y%m%dT%H%M%S}"


def content_load_id(job: str, df: DataFrame) -> str:
    """Return a load ID from the job and a content hash that ignores row order and file layout."""
    fingerprint = df.agg(count("*"), F.sum(xxhash64("*").cast("decimal(20,0)"))).first()
    return f"{job}-{hashlib.sha256(repr(tuple(fingerprint)).encode()).hexdigest()[:16]}"


def with_dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a partitioned writer to overwrite only the partitions it has rows for."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def build_load_writer(
    df: DataFrame, *partition_by: str, **load_partition: str | int
) -> DataFrameWriter:
    """Build a dynamic-overwrite writer for ``df`` with a constant trailing partition column.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    rebalanced_df = df.hint("rebalance", *partition_by)
    load_df = rebalanced_df.withColumns(
        {name: lit(value) for name, value in load_partition.items()}
    )
    return with_dynamic_overwrite(
        load_df.write.partitionBy(*partition_by, *load_partition)
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)


@dataclass(frozen=True)
class RecordLog:
    """A Parquet log partitioned by the date of ``ingestion_time`` and by ``load_id``."""

    spark: SparkSession
    path: str
    schema: str

    period_column: ClassVar[str] = "ingestion_date"
    period_type: ClassVar[str] = "DATE"

    def period(self) -> Column:
        return to_date("ingestion_time")

    def append(self, records_df: DataFrame, load_id: str) -> None:
        """Append records as one load. A retry with the same ID overwrites the earlier attempt."""
        columns = StructType.fromDDL(self.schema).names
        output_df = records_df.select(*columns, self.period().alias(self.period_column))
        build_load_writer(
            output_df, self.period_column, load_id=validate_load_id(load_id)
        ).parquet(self.path)

    def read(self, periods: Iterable[str | int] | None = None) -> DataFrame:
        """Read all records, or only those in ``periods`` without listing other partitions."""
        schema = (
            f"{self.schema}, {self.period_column} {self.period_type}, load_id STRING"
        )
        candidate_paths = [self.path]
        if periods is not None and exists(self.spark, self.path):
            candidate_paths = [
                f"{self.path}/{self.period_column}={period}" for period in periods
            ]
        existing_paths = [path for path in candidate_paths if exists(self.spark, path)]
        if not existing_paths:
            return empty_dataframe(self.spark, schema)
        reader = configure(self.spark).read.schema(schema).option("basePath", self.path)
        return reader.parquet(*existing_paths)


@dataclass(frozen=True)
class HourlyLog(RecordLog):
    """A log for per-micro-batch lookups, partitioned by the hour of ``time_column``."""

    time_column: str = "ingestion_time"

    period_column: ClassVar[str] = "epoch_hour"
    period_type: ClassVar[str] = "BIGINT"

    def period(self) -> Column:
        return time_bucket(self.time_column, HOUR)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the hourly partitions that match the ``time_column`` values in ``df``."""
        hours = df.select(self.period().alias("hour")).dropna().distinct().collect()
        return self.read(hour for (hour,) in hours)
