"""Mask JSON content that Spark's parser would alter or reject, and restore it afterwards.

The parser converts numbers with an exponent or over 38 digits to doubles, and unpaired surrogates
to question marks. It rejects numbers over 1,000 digits, keys over 50,000 characters and nesting
over 1,000 levels. Each such fragment is replaced by a string that starts with a random marker.
Masking keeps valid JSON valid and invalid JSON invalid, so Spark still does all the parsing.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    expr,
    from_json,
    least,
    lit,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Randomized so that a payload cannot forge a marker.
_MARKER_PREFIX = f"~{secrets.token_hex(8)}"
NUMBER_MARKER = f"{_MARKER_PREFIX}n"
_KEY, _NESTED, _QUOTE, _BACKSLASH = (f"{_MARKER_PREFIX}{suffix}" for suffix in "kjqb")

_MAX_KEY_LENGTH = 40_000
_MAX_NESTING_DEPTH = 500

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INEXACT_NUMBER_PATTERN = r"(?=-?(?:[\d.]{38}|[\d.]++[eE]))-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}\]])"
# Both patterns resume at the end of the previous match, so never inside a string or escape.
_UP_TO_INEXACT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?!{_INEXACT_NUMBER_PATTERN})[-\d][-+.\deE]*+)*+)({_INEXACT_NUMBER_PATTERN})'
_UP_TO_LONE_SURROGATE_PATTERN = (
    r"\G((?:[^\\]++|\\u[dD][89abAB]\w\w\\u[dD][c-fC-F]|\\(?!u[dD][89a-fA-F]).)*+)\\"
)
_TOKEN_PATTERN = (
    rf'(?s){_STRING_PATTERN}(?:[ \t\n\r]*+:)?|[\[\]{{}}]|[^"\[\]{{}}]++|".*+'
)

_UNLIMITED_DEPTH_OPTIONS = {
    "maxNestingDepth": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def mask_numbers(text: Column) -> Column:
    """Quote numbers that a variant cannot store exactly, prefixing them with ``NUMBER_MARKER``."""
    return regexp_replace(text, _UP_TO_INEXACT_NUMBER_PATTERN, f'$1"{NUMBER_MARKER}$2"')


def mask_lone_surrogates(text: Column) -> Column:
    return regexp_replace(text, _UP_TO_LONE_SURROGATE_PATTERN, f"$1{_BACKSLASH}")


def may_exceed_limits(text: Column) -> Column:
    return octet_length(text) > 2 * _MAX_NESTING_DEPTH


def mask_beyond_limits(text: Column) -> Column:
    """Mask oversized keys and deeply nested values. Slow, so use it only after parsing fails."""
    return let(
        array_join(transform(_tokenize(text), _mask_long_key), ""), _mask_deep_values
    )


def unmask(text: Column) -> Column:
    """Restore the original text of all masked fragments in serialized JSON."""
    unmasked = regexp_replace(text, f'"{_NESTED}([^"]*+)"', "$1")
    unmasked = _apply_replacements(unmasked, {_QUOTE: '"', _BACKSLASH: "\\"})
    unmasked = regexp_replace(
        unmasked, rf'"{_KEY}\w+":({_STRING_PATTERN}),"{_KEY}\w+"', "$1"
    )
    unmasked = regexp_replace(unmasked, f'"{NUMBER_MARKER}([^"]*+)"', "$1")
    return when(text.contains(_MARKER_PREFIX), unmasked).otherwise(text)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark does not eliminate common subexpressions inside conditional branches.
    """
    return transform(array(value), func)[0]


def _tokenize(text: Column) -> Column:
    """Split JSON into keys (with their colon), other strings, brackets and the text in between."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _mask_long_key(token: Column) -> Column:
    """Replace an oversized key with two short keys that hold the original key and its value."""
    key_prefix = concat(lit(f'"{_KEY}'), md5(rtrim(token, lit(": \t\n\r"))))
    members = concat(
        key_prefix, lit('a":'), rtrim(token, lit(":")), lit(","), key_prefix
    )
    is_long_key = (octet_length(token) > _MAX_KEY_LENGTH) & token.rlike(
        rf"\A{_STRING_PATTERN}\s*+:\z"
    )
    return when(is_long_key, concat(members, lit('b":'))).otherwise(token)


def _mask_deep_values(text: Column) -> Column:
    """Mask values nested deeper than ``_MAX_NESTING_DEPTH``.

    The text is split wherever it crosses that depth, so odd-indexed segments are the deep values.
    """

    def scan_token(state: Column, token: Column) -> Column:
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        depth = state["depth"] + depth_delta
        end = state["end"] + octet_length(token)
        split_offset = when(depth_delta > 0, state["end"]).otherwise(end)
        crosses_limit = (depth_delta != 0) & (
            least(depth, state["depth"]) == _MAX_NESTING_DEPTH
        )
        split_offsets = when(
            crosses_limit, array_append(state["cuts"], split_offset)
        ).otherwise(state["cuts"])
        return struct(
            depth.alias("depth"), end.alias("end"), split_offsets.alias("cuts")
        )

    def split_segments(state: Column) -> Column:
        data = text.cast("binary")
        split_offsets = state["cuts"]
        starts = array_prepend(split_offsets, 0)
        ends = array_append(split_offsets, state["end"])
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    def mask_segment(segment: Column, index: Column) -> Column:
        # from_json validates fields outside the requested schema, at any depth.
        probe = concat(lit('{"skipped":'), segment, lit(',"valid":true}'))
        is_valid = from_json(probe, "valid BOOLEAN", _UNLIMITED_DEPTH_OPTIONS)["valid"]
        escaped = _apply_replacements(
            segment, {"\\": _BACKSLASH, '"': _QUOTE, "\n": "", "\r": "", "\t": ""}
        )
        masked = concat(lit(f'"{_NESTED}'), escaped, lit('"'))
        return when((index % 2 == 1) & is_valid, masked).otherwise(segment)

    initial_state = expr(
        "named_struct('depth', 0, 'end', 0, 'cuts', cast(array() AS ARRAY<INT>))"
    )
    return array_join(
        transform(
            aggregate(_tokenize(text), initial_state, scan_token, split_segments),
            mask_segment,
        ),
        "",
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
