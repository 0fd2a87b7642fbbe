"""Parse, timestamp and route messages. All steps support batch and streaming, without a shuffle.

A message is a row with its payload in ``value``. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    date_format,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    struct,
    try_validate_utf8,
    when,
)

from shopwire.functions.json_values import (
    append_field,
    as_string,
    is_object,
    may_contain_string,
    get_field,
    parse_json_strict,
    serialize_with_field,
)
from shopwire.functions.regular_payloads import (
    is_canonical_payload,
    extract_canonical_event_type,
)
from shopwire.model import EVENT_TYPES, SPECS, EventSpec

INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
NOT_AN_OBJECT = "not_an_object"
PARSE_ERRORS = (INVALID_UTF8, INVALID_JSON, NOT_AN_OBJECT)

# ISO 8601 with microseconds and a numeric offset, the ingestion time format of archived events.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a column's expression into every downstream filter on it, which would parse a
    message many times. Passing the values through a generator blocks that predicate pushdown.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def payload_text() -> Column:
    return col("value").cast("string")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode each payload as strict UTF-8 and parse it as exactly one JSON object.

    Adds ``document``, the parsed payload as a variant; ``error``, set if that is not an object; and
    ``event_type``, set if that field is a string. For duplicate keys, the last value is used.
    """
    return _parse_irregular(messages.withColumn("is_regular", lit(False))).drop(
        "is_regular"
    )


def screen_messages(
    messages: DataFrame, specs: Sequence[EventSpec] = SPECS
) -> DataFrame:
    """Like ``parse_messages``, but canonical payloads (``is_regular``) skip the ``document`` parse."""
    return _parse_irregular(
        messages.withColumn("is_regular", is_canonical_payload(payload_text(), specs))
    )


def get_document_field(key: str) -> Column:
    """Return a top-level field of ``document`` as a variant, or null if the key is absent."""
    return get_field(col("document"), key)


def stamp_ingestion_time(
    messages: DataFrame, time_col: Column | str | None = None
) -> DataFrame:
    """Set ``ingestion_time`` from a column or expression, ignoring any producer-supplied value.

    Defaults to the current timestamp. In a stream, that is the micro-batch start time, which is
    checkpointed, so a retried batch gets the same timestamps.
    """
    if time_col is None:
        time_col = current_timestamp()
    return messages.withColumn(
        "ingestion_time", col(time_col) if isinstance(time_col, str) else time_col
    )


def drop_invalid_messages(parsed: DataFrame) -> DataFrame:
    """Keep only the messages that parsed as JSON objects."""
    return parsed.filter(isnull("error"))


def is_routed() -> Column:
    """Check whether ``event_type`` exactly matches a known event type. Never null."""
    return coalesce(col("event_type").isin(*EVENT_TYPES), lit(False))


def split_unrouted(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the valid messages into ``(routed, unrouted)`` DataFrames."""
    valid = drop_invalid_messages(parsed)
    return valid.filter(is_routed()), valid.filter(~is_routed())


def route_messages(messages: DataFrame, spec: EventSpec) -> DataFrame:
    """Screen and keep the messages of one type, prefiltering on raw text to avoid needless parsing."""
    candidates = messages.filter(may_contain_string(payload_text(), spec.event_type))
    return screen_messages(candidates, [spec]).filter(
        col("event_type") == spec.event_type
    )


@cache
def archive_body() -> Column:
    """Serialize a screened, routed, timestamped message to a JSON line, keeping nulls and unknown keys."""
    text = payload_text()
    timestamp = date_format("ingestion_time", TIMESTAMP_TEXT_FORMAT)
    can_append = col("is_regular") & ~text.contains('"ingestion_time"')
    appended = append_field(
        text, "ingestion_time", concat(lit('"'), timestamp, lit('"'))
    )
    return when(can_append, appended).otherwise(
        serialize_with_field(text, "ingestion_time", timestamp)
    )


def serialize_events(
    messages: DataFrame, time_col: Column | str | None = None
) -> DataFrame:
    """Convert routable raw messages to archive records, whether or not they pass schema validation."""
    routed, _ = split_unrouted(
        screen_messages(stamp_ingestion_time(messages, time_col))
    )
    return routed.select("event_type", "ingestion_time", archive_body().alias("body"))


def _parse_irregular(messages: DataFrame) -> DataFrame:
    text = payload_text()
    is_canonical = col("is_regular")
    document = col("document")
    parsed = when(~is_canonical, _parsed_payload())
    error = (
        when(is_canonical | is_object(document), None)
        .when(isnotnull(document), NOT_AN_OBJECT)
        .when(~is_valid_utf8(text), INVALID_UTF8)
        .otherwise(INVALID_JSON)
    )
    event_type = when(is_canonical, extract_canonical_event_type(text)).otherwise(
        as_string(get_document_field("event_type"))
    )
    return with_columns_once(
        messages.withColumn("document", parsed),
        {"error": error, "event_type": event_type},
    )


# Like ``archive_body``, this is cached because building the expression takes hundreds of JVM calls.
@cache
def _parsed_payload() -> Column:
    return parse_json_strict(try_validate_utf8(payload_text()))
