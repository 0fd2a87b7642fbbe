"""Parse, convert and serialize JSON values stored as Spark variants.

Spark's built-in casts are too lenient for ingestion: they read ``5.5`` as 5, ``true`` as 1 and
``"2025"`` as 2025-01-01. The converters here return null for a value that doesn't match the target
type, and never raise on malformed input.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    lower,
    map_concat,
    map_filter,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shopwire.functions.json_masks import (
    NUMBER_MARKER,
    let,
    mask_beyond_limits,
    mask_lone_surrogates,
    mask_numbers,
    may_exceed_limits,
    unmask,
)

_NUMBER_PATTERN = (
    rf"\A(?:{NUMBER_MARKER})?(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)\z"
)
_TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)\z"
)

# Randomized so that a payload cannot forge the marker.
_END_MARKER = uuid.uuid4().hex


def parse_json_strict(text: Column) -> Column:
    """Parse exactly one RFC 8259 document into a variant, returning null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with an end marker, which is the second element only if nothing else follows.
    Content that the parser would alter or reject is masked; the converters here handle the masks.
    """
    wrapped = _parse_masked(concat(lit("["), text, lit(f',{{"{_END_MARKER}":0}}]')))

    def extract_single_value(values: Column) -> Column:
        marker = try_variant_get(values, f"$[1].{_END_MARKER}", "variant")
        return when(isnotnull(marker), try_variant_get(values, "$[0]", "variant"))

    return let(wrapped, extract_single_value)


def is_object(value: Column) -> Column:
    return isnotnull(try_variant_get(value, "$", "struct<>"))


def members(value: Column) -> Column:
    """Return a JSON object's members as a map, or null if the value is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def get_field(value: Column, key: str) -> Column:
    return try_variant_get(value, f"$['{key}']", "variant")


def get_array_elements(value: Column) -> Column:
    """Return a JSON array's elements, or null if the value is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def is_present(value: Column) -> Column:
    """Return whether the value is neither missing nor JSON null."""
    return isnotnull(value) & ~is_variant_null(value)


def get_json_type(value: Column) -> Column:
    """Return the JSON type name: absent, null, string, number, boolean, array or object."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(isnull(value), "absent")
        .when(is_variant_null(value), "null")
        .when(
            (type_name == "STRING") & _extract_text(value).startswith(NUMBER_MARKER),
            "number",
        )
        .when(type_name.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(type_name))
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return a JSON string unchanged, or null for any other type."""
    text = _extract_text(value)
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(NUMBER_MARKER), text
    )


def as_double(value: Column) -> Column:
    """Convert a finite JSON number, quoted or unquoted, to a double."""
    return let(
        _extract_matching_text(value, _NUMBER_PATTERN).try_cast("double"),
        lambda number: when(F.abs(number) <= sys.float_info.max, number),
    )


def as_bigint(value: Column) -> Column:
    """Convert a 64-bit integer in any JSON number notation, quoted or unquoted, to a bigint."""
    return let(
        _extract_matching_text(value, _NUMBER_PATTERN),
        lambda text: coalesce(text.try_cast("bigint"), _parse_exact_integer(text)),
    )


def as_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 date with an optional time and offset, truncated to microseconds."""
    return _extract_matching_text(value, _TIMESTAMP_PATTERN).try_cast("timestamp")


_SCALAR_CONVERTERS = {
    "string": as_string,
    "double": as_double,
    "bigint": as_bigint,
    "timestamp": as_timestamp,
}


def unpack(value: Column, data_type: DataType) -> Column:
    """Unpack a variant into the structs and arrays of ``data_type`` in a single pass.

    Scalar fields remain variants. A struct or array that is missing or has the wrong type is null.
    """
    return try_variant_get(value, "$", _to_variant_schema(data_type))


def as_type(unpacked: Column, data_type: DataType) -> Column:
    """Convert an unpacked value to ``data_type``, with null for missing or invalid fields."""
    if isinstance(data_type, ArrayType):
        return transform(unpacked, lambda item: as_type(item, data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            as_type(unpacked[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(isnotnull(unpacked), struct(*fields))
    if data_type.simpleString() not in _SCALAR_CONVERTERS:
        raise TypeError(
            f"Messages cannot carry a field of type {data_type.simpleString()}"
        )
    return _SCALAR_CONVERTERS[data_type.simpleString()](unpacked)


def may_contain_string(text: Column, string: str) -> Column:
    """Prefilter JSON without parsing: a key or string can only appear literally or with escapes."""
    return text.contains(f'"{string}"') | text.contains("\\")


def to_single_line(text: Column) -> Column:
    """Trim valid JSON and remove raw line breaks and tabs, which only occur between tokens."""
    for whitespace in "\n\r\t":
        text = replace(text, lit(whitespace))
    return trim(text)


def append_field(text: Column, key: str, value_text: Column) -> Column:
    """Append a field to a trimmed, non-empty JSON object, overriding any field with that key."""
    # Slice as bytes, because finding a string's last character requires scanning the whole string.
    unclosed = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    return concat(unclosed, lit(f',"{key}":'), value_text, lit("}"))


def serialize_with_field(text: Column, key: str, value: Column) -> Column:
    """Serialize a JSON object on one line, deduplicating keys and setting ``key`` to ``value``."""
    parsed = _parse_masked(mask_lone_surrogates(text))
    other_fields = map_filter(members(parsed), lambda name, _: name != key)
    new_field = create_map(lit(key), value.cast("variant"))
    return let(to_json(map_concat(other_fields, new_field)), unmask)


def _parse_masked(text: Column) -> Column:
    def parse(masked: Column) -> Column:
        fallback = when(
            may_exceed_limits(masked), try_parse_json(mask_beyond_limits(masked))
        )
        return coalesce(try_parse_json(masked), fallback)

    return let(mask_numbers(text), parse)


def _to_variant_schema(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_to_variant_schema(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (f"`{f.name}`:{_to_variant_schema(f.dataType)}" for f in data_type)
        return f"struct<{','.join(fields)}>"
    return "variant"


def _extract_text(value: Column) -> Column:
    return try_variant_get(value, "$", "string")


def _extract_matching_text(value: Column, pattern: str) -> Column:
    """Return the text captured by ``pattern``, or an empty string, which later casts reject."""
    return regexp_extract(_extract_text(value), pattern, 1)


def _parse_exact_integer(text: Column) -> Column:
    """Parse decimal or scientific notation as a bigint, returning null unless it is exact.

    The conversion is exact if it loses no significant digits. The magnitude is checked first,
    because casting a value like ``1e-999999999`` to decimal would hang.
    """
    rounded = text.try_cast("decimal(20,0)").try_cast("bigint")
    digits = _extract_significant_digits(text)
    magnitude = F.abs(text.try_cast("double"))
    exact_integer = when(
        digits == _extract_significant_digits(rounded.cast("string")), rounded
    )
    return when(magnitude.between(1, 1e19), exact_integer).when(
        (magnitude == 0) & (digits == ""), 0
    )


def _extract_significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[-.]|[eE].*", ""), lit("0"))
