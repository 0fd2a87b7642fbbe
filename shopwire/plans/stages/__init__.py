"""Run ingestion on the backlog up to a given stage and return the intermediate result.

These are dry runs, for tracing a message or testing a producer change before it is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnotnull,
    map_keys,
    octet_length,
)

from shopwire.functions.archive_paths import DEFAULT_BASE, build_archive_path
from shopwire.functions.json_values import members
from shopwire.functions.times import hour_start
from shopwire.model import ACTIVITY, INVENTORY, ORDERS, EventSpec
from shopwire.operators import messages, validation
from shopwire.operators.reshape import flatten
from shopwire.plans.workspace import Workspace
from shopwire.sources.datasets import read_backlog, stream_backlog
from shopwire.sources.messages import BROKER_CLOCK, MESSAGE_SCHEMA


def read_message_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the raw stream to Parquet for replay and return hourly delivery and byte counts."""
    workspace = Workspace(spark, output_dir)
    raw_path = f"{workspace.folder}/recording"
    writer = stream_backlog(spark, data_dir).writeStream.trigger(availableNow=True)
    query = writer.start(
        raw_path, "parquet", checkpointLocation=f"{raw_path}-checkpoint"
    )
    query.awaitTermination()
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(raw_path)
        .groupBy(hour_start("publish_time").alias("publish_hour"))
        .agg(
            count("*").alias("deliveries"), F.sum(octet_length("value")).alias("bytes")
        )
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event type and key count, or its parse error."""
    key_count = array_size(map_keys(members(col("document")))).alias("keys")
    return _read_parsed_messages(spark, data_dir).select(
        "message_id", "error", "event_type", key_count
    )


def drop_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload text of messages that are valid JSON objects."""
    return _select_payload_text(
        messages.drop_invalid_messages(_read_screened_messages(spark, data_dir))
    )


def stamp_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message's ingestion time and whether it overrides a producer's value."""
    overrides_producer = isnotnull(messages.get_document_field("ingestion_time")).alias(
        "overrides_producer"
    )
    valid_messages = messages.drop_invalid_messages(
        _read_parsed_messages(spark, data_dir)
    )
    return valid_messages.select("message_id", "ingestion_time", overrides_producer)


def route_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload text of messages routed to orders, before schema validation."""
    return _select_payload_text(_read_routed_messages(spark, data_dir, ORDERS))


def route_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload text of messages routed to inventory, before schema validation."""
    return _select_payload_text(_read_routed_messages(spark, data_dir, INVENTORY))


def route_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload text of messages routed to user activity, before schema validation."""
    return _select_payload_text(_read_routed_messages(spark, data_dir, ACTIVITY))


def split_unrouted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload text of valid messages that match no route."""
    _, unrouted = messages.split_unrouted(_read_screened_messages(spark, data_dir))
    return _select_payload_text(unrouted)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast routed order events to their schema, one row per item, with null for failed casts."""
    return _read_conformed_events(spark, data_dir, ORDERS)


def conform_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast routed inventory events to their schema, with null for failed casts."""
    return _read_conformed_events(spark, data_dir, INVENTORY)


def conform_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast routed user activity events to their schema, with null for failed casts."""
    return _read_conformed_events(spark, data_dir, ACTIVITY)


def enforce_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing required field in each routed message."""
    return _find_invalid_fields(spark, data_dir, validation.MISSING_REQUIRED)


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field with a type mismatch in each routed message."""
    return _find_invalid_fields(spark, data_dir, validation.TYPE_MISMATCH)


def archive_paths(
    spark: SparkSession, data_dir: str, *, base: str = DEFAULT_BASE
) -> DataFrame:
    """Build the archive path for each routed message and count the messages per path."""
    routed, _ = messages.split_unrouted(_read_screened_messages(spark, data_dir))
    path = build_archive_path(col("event_type"), col("ingestion_time"), base)
    return routed.groupBy(path.alias("path")).agg(count("*").alias("events"))


def serialize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each routed message to the line that would be written to the archive."""
    return messages.serialize_events(read_backlog(spark, data_dir), BROKER_CLOCK)


def _read_timestamped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.stamp_ingestion_time(read_backlog(spark, data_dir), BROKER_CLOCK)


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_messages(_read_timestamped_messages(spark, data_dir))


def _read_screened_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.screen_messages(_read_timestamped_messages(spark, data_dir))


def _read_routed_messages(
    spark: SparkSession, data_dir: str, spec: EventSpec
) -> DataFrame:
    return messages.route_messages(_read_timestamped_messages(spark, data_dir), spec)


def _select_payload_text(df: DataFrame) -> DataFrame:
    payload = col("value").cast("string").alias("payload")
    return df.select("message_id", "event_type", "ingestion_time", payload)


def _read_conformed_events(
    spark: SparkSession, data_dir: str, spec: EventSpec
) -> DataFrame:
    conformed = validation.conform(_read_routed_messages(spark, data_dir, spec), [spec])
    return flatten(conformed.select("message_id", f"{spec.event_type}.*"))


def _find_invalid_fields(spark: SparkSession, data_dir: str, problem: str) -> DataFrame:
    invalid_fields = validation.explode_invalid_fields(
        _read_screened_messages(spark, data_dir)
    )
    return invalid_fields.filter(col("problem") == problem).select(
        "message_id", "event_type", "field"
    )
