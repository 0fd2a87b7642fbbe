"""Repair common producer errors in payloads where the intended value is unambiguous."""

from __future__ import annotations

import codecs
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    startswith,
    substr,
    to_json,
    translate,
    trim,
    when,
)

from shopwire.functions.json_values import (
    append_field,
    as_string,
    is_object,
    parse_json_strict,
    to_single_line,
)
from shopwire.model import ACTIVITY
from shopwire.operators.messages import parse_messages, get_document_field


def repair_payloads(messages: DataFrame) -> DataFrame:
    """Apply three repairs to the payload in ``value``, each only where needed.

    1. Strip one leading byte-order mark (BOM).
    2. Trim spaces from ``event_type`` and lowercase its ASCII letters.
    3. Decode an activity's ``metadata`` if it is a string containing a single JSON object.

    Corrected fields are appended to the JSON text, where they override the originals. All other
    values therefore stay exactly as they were sent.
    """
    value = col("value")
    after_bom = substr(value, lit(len(codecs.BOM_UTF8) + 1))
    without_bom = when(startswith(value, lit(codecs.BOM_UTF8)), after_bom).otherwise(
        value
    )
    parsed = parse_messages(messages.withColumn("value", without_bom))

    event_type = translate(
        trim("event_type"), string.ascii_uppercase, string.ascii_lowercase
    )
    text = to_single_line(value.cast("string"))
    with_normalized_type = append_field(
        text, "event_type", to_json(event_type.cast("variant"))
    )
    text = when(event_type != col("event_type"), with_normalized_type).otherwise(text)

    metadata = as_string(get_document_field("metadata"))
    is_double_encoded = (event_type == ACTIVITY.event_type) & is_object(
        parse_json_strict(metadata)
    )
    text = when(is_double_encoded, append_field(text, "metadata", metadata)).otherwise(
        text
    )
    repaired = when(isnotnull("event_type"), text.cast("binary")).otherwise(value)
    return parsed.withColumn("value", repaired).select(*messages.columns)
