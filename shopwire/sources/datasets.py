"""Read the inputs of a plan from its ``data_dir``.

``data_dir`` is a directory with exports of the backlog, event tables and archive, as NAME.parquet.
Plans that need only event tables also accept ``catalog:NAMESPACE``, to read them from the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwire.model import ACTIVITY, INVENTORY, ORDERS, SPECS, EventSpec
from shopwire.session import configure
from shopwire.sources.files import is_smaller_than
from shopwire.sources.messages import MESSAGE_SCHEMA, read_message_stream

CATALOG_PREFIX = "catalog:"

_BACKLOG_FILE = "raw_messages.parquet"
_ARCHIVE_FILE = "event_archive.parquet"

# With less than this per core, a Parquet file has too few row groups to keep all cores busy.
_SMALL_BYTES_PER_CORE = 4 * 1024 * 1024
# Some live views cache a few columns of a micro-batch, which should fit in cluster memory.
_BATCH_BYTES_PER_CORE = 32 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, spec: EventSpec) -> DataFrame:
    """Read the table for one event type, including any partition columns."""
    if data_dir.startswith(CATALOG_PREFIX):
        table_name = f"{data_dir.removeprefix(CATALOG_PREFIX)}.{spec.table}"
        configure(spark).catalog.refreshTable(table_name)
        return spark.table(table_name)
    return (
        configure(spark)
        .read.schema(spec.schema)
        .parquet(f"{data_dir}/{spec.table}.parquet")
    )


def read_events(spark: SparkSession, data_dir: str, spec: EventSpec) -> DataFrame:
    """Read events of one type, selecting only the columns in the spec's schema."""
    return read_table(spark, data_dir, spec).selectExpr(*spec.schema.names)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, ORDERS)


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, INVENTORY)


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, ACTIVITY)


def read_all_events(spark: SparkSession, data_dir: str) -> dict[EventSpec, DataFrame]:
    return {spec: read_events(spark, data_dir, spec) for spec in SPECS}


def read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages pending ingestion."""
    path = _export_path(data_dir, _BACKLOG_FILE)
    return _repartition_if_small(
        configure(spark).read.schema(MESSAGE_SCHEMA).parquet(path), path
    )


def stream_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog in size-limited micro-batches of whole files."""
    path = _export_path(data_dir, _BACKLOG_FILE)
    # A file stream needs a directory or a glob. The braces make a glob, which can match a file too.
    source_glob = f"{data_dir}/{{{_BACKLOG_FILE}}}"
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    stream = read_message_stream(
        spark, source_glob, maxBytesPerTrigger=str(batch_bytes)
    )
    return _repartition_if_small(stream, path)


def read_archive_export(
    spark: SparkSession, data_dir: str, to_parse: bool = True
) -> DataFrame:
    """Read the export of a file-per-event archive as rows of ``path`` and ``body``."""
    path = _export_path(data_dir, _ARCHIVE_FILE)
    files = configure(spark).read.schema("path STRING, body STRING").parquet(path)
    return _repartition_if_small(files, path) if to_parse else files


def _export_path(data_dir: str, file_name: str) -> str:
    if data_dir.startswith(CATALOG_PREFIX):
        raise ValueError(
            f"This plan needs {file_name}, so it can run only on a folder of exports"
        )
    return f"{data_dir}/{file_name}"


def _repartition_if_small(payloads: DataFrame, path: str) -> DataFrame:
    """Repartition a small input across all cores, as JSON parsing costs far more than a shuffle."""
    spark = payloads.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if is_smaller_than(spark, path, cores * _SMALL_BYTES_PER_CORE):
        return payloads.repartition(cores)
    return payloads
