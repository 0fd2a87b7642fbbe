"""Plain Python reference implementation of message validation, applied one payload at a time."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime
from decimal import Decimal

from pyspark.sql.types import ArrayType, DataType, StructType

from shopwire.functions.times import utc
from shopwire.model import BIGINT, DOUBLE, SPECS, STRING, TIMESTAMP

NUMBER_PATTERN = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


class TypeMismatchError(Exception):
    pass


def parse_exact_json(text: str) -> object:
    """Parse JSON with numbers as Decimal to preserve precision, rejecting NaN and Infinity."""

    def reject_constant(constant: str) -> None:
        raise json.JSONDecodeError(constant, text, 0)

    return json.loads(
        text, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
    )


def validate_payload(payload: bytes) -> tuple[str | None, dict | None]:
    """Return (None, typed fields) for a valid payload, otherwise (rejection reason, None)."""
    try:
        event = parse_exact_json(payload.decode())
    except UnicodeDecodeError:
        return "invalid_utf8", None
    except json.JSONDecodeError:
        return "invalid_json", None
    if not isinstance(event, dict):
        return "not_an_object", None
    spec = next(
        (spec for spec in SPECS if spec.event_type == event.get("event_type")), None
    )
    if spec is None:
        return "unrouted", None
    try:
        fields = _coerce_value(event, spec.message_schema)
    except TypeMismatchError:
        return "type_mismatch", None
    if any(fields[name] is None for name in spec.required):
        return "missing_required", None
    return None, fields


def is_routed(payload: bytes) -> bool:
    return validate_payload(payload)[0] in (None, "type_mismatch", "missing_required")


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return [] if isinstance(data_type, ArrayType) else None
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: _coerce_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if (
        isinstance(data_type, ArrayType)
        and isinstance(value, list)
        and None not in value
    ):
        return [_coerce_value(item, data_type.elementType) for item in value]
    if data_type == STRING and isinstance(value, str):
        return value
    if (
        data_type == TIMESTAMP
        and isinstance(value, str)
        and TIMESTAMP_PATTERN.fullmatch(value)
    ):
        return _time(value)
    if isinstance(value, Decimal) or (
        isinstance(value, str) and NUMBER_PATTERN.fullmatch(value)
    ):
        number = Decimal(value)
        if data_type == DOUBLE and math.isfinite(number):
            return float(number)
        if data_type == BIGINT and -(2**63) <= number < 2**63 and number == int(number):
            return int(number)
    raise TypeMismatchError


def _time(text: str) -> datetime:
    try:
        return utc(text)
    except ValueError:
        raise TypeMismatchError from None
