"""Data quality reports on producer errors. Each takes raw messages and counts every delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    flatten,
    inline,
    lit,
    map_entries,
    sha2,
    struct,
    to_date,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shopwire.functions.json_values import get_array_elements, get_json_type, members
from shopwire.functions.regular_payloads import is_canonical_payload
from shopwire.model import SPECS, EventSpec
from shopwire.operators.messages import (
    PARSE_ERRORS,
    parse_messages,
    payload_text,
    screen_messages,
    get_document_field,
    split_unrouted,
)
from shopwire.operators.validation import explode_invalid_fields


def count_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return one row counting all messages and, by cause, those that aren't a JSON object."""
    return screen_messages(messages).agg(
        count("*").alias("messages"),
        count("error").alias("invalid_messages"),
        *(count_if(col("error") == cause).alias(cause) for cause in PARSE_ERRORS),
    )


def count_schema_violations(messages: DataFrame) -> DataFrame:
    """Count routed messages with a type mismatch or a missing required value, per field."""
    violations = explode_invalid_fields(screen_messages(messages)).groupBy(
        "event_type", "field", "problem"
    )
    return violations.agg(count("*").alias("messages"))


def summarize_unrouted_event_types(messages: DataFrame) -> DataFrame:
    """Count well-formed unrouted messages by ``event_type``, with first and last seen times."""
    _, unrouted = split_unrouted(screen_messages(messages))
    return unrouted.groupBy(
        get_json_type(get_document_field("event_type")).alias("json_kind"),
        col("event_type").alias("type_name"),
    ).agg(*_occurrence_aggregates())


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report routed message keys absent from the table schema, with first and last seen times."""
    candidates = messages.filter(
        ~is_canonical_payload(payload_text(), SPECS, unknown_key=False)
    )
    keys_by_type = [
        when(col("event_type") == s.event_type, _unknown_keys(s)) for s in SPECS
    ]
    return (
        parse_messages(candidates)
        .select("event_type", "publish_time", inline(coalesce(*keys_by_type)))
        .groupBy("event_type", "parent", "key_name", "json_kind")
        .agg(*_occurrence_aggregates())
    )


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Count duplicate deliveries per day, split into broker redeliveries and producer resends.

    A message counts as ``redelivered`` if its id repeats. It counts as ``resent`` if the same
    payload arrived earlier under another id, which deduplicating by message id would not catch.
    """
    digest = unhex(sha2("value", 256)).alias("digest")
    payload_counts = messages.groupBy(
        digest, to_date("publish_time").alias("publish_date")
    ).agg(count("*").alias("deliveries"), count_distinct("message_id").alias("ids"))
    is_new = col("publish_date") == F.min("publish_date").over(
        Window.partitionBy("digest")
    )
    return (
        payload_counts.withColumn("is_new", is_new)
        .groupBy("publish_date")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            (F.sum("deliveries") - F.sum("ids")).alias("redelivered"),
            (F.sum("ids") - count_if("is_new")).alias("resent"),
        )
    )


def _unknown_keys(spec: EventSpec) -> Column:
    """Return a message's distinct unknown keys, at the top level and in known nested columns."""
    key_arrays = [
        _unknown_object_keys(array(members(col("document"))), spec.schema, parent="")
    ]
    for field in spec.message_schema:
        value = get_document_field(field.name)
        if isinstance(field.dataType, StructType):
            key_arrays.append(
                _unknown_object_keys(array(members(value)), field.dataType, field.name)
            )
        elif isinstance(field.dataType, ArrayType):
            items = transform(get_array_elements(value), members)
            key_arrays.append(
                _unknown_object_keys(items, field.dataType.elementType, field.name)
            )
    return array_distinct(_flatten_non_null(array(*key_arrays)))


def _unknown_object_keys(objects: Column, schema: StructType, parent: str) -> Column:
    entries = _flatten_non_null(transform(objects, map_entries))
    return transform(
        F.filter(entries, lambda entry: ~entry["key"].isin(schema.names)),
        lambda entry: struct(
            lit(parent).alias("parent"),
            entry["key"].alias("key_name"),
            get_json_type(entry["value"]).alias("json_kind"),
        ),
    )


def _flatten_non_null(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _occurrence_aggregates() -> list[Column]:
    return [
        count("*").alias("messages"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    ]
