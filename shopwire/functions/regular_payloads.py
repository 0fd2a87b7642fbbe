"""Regex-based fast path for validating payloads against their table schema.

Producers serialize their own record types, so nearly all payloads of a type share a format: one
line, ``event_type`` first, then the table's fields in schema order with the expected types. One
regex match proves that such a *canonical* payload is valid JSON, conforms to the schema and has no
duplicate keys, at a tenth of the cost of field-by-field validation.

The regex never rejects a payload: anything it doesn't match falls back to full validation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, substring_index
from pyspark.sql.types import ArrayType, DataType, StructType

from shopwire.model import BIGINT, DOUBLE, STRING, TIMESTAMP, EventSpec

# Well within the limits of Spark's JSON parsers.
_MAX_BYTES = 1_000_000

# Exclude U+FFFD, because invalid UTF-8 bytes are decoded to it before matching.
_UNESCAPED_CHARS_PATTERN = r"[#-\[\]-~ !]+|[\x80-\x{fffc}\x{10000}-\x{10ffff}]"
_ESCAPE_PATTERN = r'\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{XDigit}{4}'

# Dates that are valid in every year, which excludes February 29.
_MONTH_DAY_PATTERN = (
    r"(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_TIME_OF_DAY_PATTERN = (
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)"
)

_SCALAR_PATTERNS = {
    STRING: f'"(?:{_UNESCAPED_CHARS_PATTERN}|{_ESCAPE_PATTERN})*+"',
    BIGINT: r"(?:0|-?[1-9]\d{0,17})",
    DOUBLE: r"(?:0|-?[1-9]\d{0,14})(?:\.\d{1,17})?",
    TIMESTAMP: rf'"(?:19|20)\d\d-{_MONTH_DAY_PATTERN}T{_TIME_OF_DAY_PATTERN}"',
}


def is_canonical_payload(
    text: Column, specs: Sequence[EventSpec], unknown_key: bool = True
) -> Column:
    """Return whether a payload is a canonically formatted event that one of ``specs`` accepts.

    The schema fields may be followed by one unknown scalar field (if ``unknown_key`` is true) and
    then by ``ingestion_time``.
    """
    event_patterns = "|".join(_build_event_pattern(spec, unknown_key) for spec in specs)
    ingestion_time_pattern = _build_optional_field_pattern(
        "ingestion_time", _SCALAR_PATTERNS[STRING]
    )
    pattern = rf'\A\{{"event_type": ?(?:{event_patterns}){ingestion_time_pattern}\}}\z'
    return (octet_length(text) <= _MAX_BYTES) & text.rlike(pattern)


def extract_canonical_event_type(text: Column) -> Column:
    """Extract the event type of a canonical payload, which is its second quoted string."""
    return substring_index(substring_index(text, '"', 4), '"', -1)


def _build_event_pattern(spec: EventSpec, unknown_key: bool) -> str:
    pattern = f'"{re.escape(spec.event_type)}"'
    for field in spec.message_schema:
        key_pattern = re.escape(field.name)
        value_pattern = _build_value_pattern(field.dataType)
        if field.name in spec.required or isinstance(field.dataType, ArrayType):
            pattern += f', ?"{key_pattern}": ?{value_pattern}'
        else:
            pattern += _build_optional_field_pattern(
                key_pattern, f"{value_pattern}|null"
            )
    if unknown_key:
        known_keys = "|".join(map(re.escape, spec.schema.names))
        scalar_pattern = (
            f"{_SCALAR_PATTERNS[STRING]}|{_SCALAR_PATTERNS[DOUBLE]}|true|false|null"
        )
        pattern += _build_optional_field_pattern(
            rf'(?!(?:{known_keys})")[\w.-]{{1,100}}', scalar_pattern
        )
    return pattern


def _build_value_pattern(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        element_pattern = _build_value_pattern(data_type.elementType)
        return rf"\[(?:{element_pattern}(?:, ?(?=\{{)|(?=\])))*+\]"
    if isinstance(data_type, StructType):
        field_patterns = (
            f'"{re.escape(f.name)}": ?(?:{_build_value_pattern(f.dataType)}|null)'
            for f in data_type
        )
        return rf"\{{{', ?'.join(field_patterns)}\}}"
    return _SCALAR_PATTERNS[data_type]


def _build_optional_field_pattern(key_pattern: str, value_pattern: str) -> str:
    return f'(?:, ?"{key_pattern}": ?(?:{value_pattern}))?+'
