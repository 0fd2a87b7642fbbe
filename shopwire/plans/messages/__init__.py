"""Data quality reports for the message backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwire.quality import messages as reports
from shopwire.sources.datasets import read_backlog


def count_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that are not valid JSON objects, grouped by cause."""
    return reports.count_invalid_messages(read_backlog(spark, data_dir))


def validate_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routed messages that fail schema validation, per field."""
    return reports.count_schema_violations(read_backlog(spark, data_dir))


def unrouted_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event types that have no route."""
    return reports.summarize_unrouted_event_types(read_backlog(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys sent by producers that are not in the table schemas."""
    return reports.detect_schema_drift(read_backlog(spark, data_dir))


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily duplicate messages from broker redeliveries and producer retries."""
    return reports.repeated_messages(read_backlog(spark, data_dir))
