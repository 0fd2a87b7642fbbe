"""Validate screened messages and conform them to their table's schema.

Canonical payloads are known to match the schema, so they are parsed directly with ``from_json``.
All others are unpacked and validated field by field. Messages must have been screened with the same
``specs`` passed here.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    exists,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from shopwire.functions.json_values import as_type, is_present, unpack
from shopwire.model import SPECS, EventSpec
from shopwire.operators.messages import (
    is_routed,
    payload_text,
    route_messages,
    screen_messages,
    get_document_field,
    stamp_ingestion_time,
    with_columns_once,
)

UNROUTED = "unrouted"
TYPE_MISMATCH = "type_mismatch"
MISSING_REQUIRED = "missing_required"


def conform(screened: DataFrame, specs: Sequence[EventSpec] = SPECS) -> DataFrame:
    """Validate messages and add a struct of typed fields per event type, named after the type.

    Unknown keys are dropped. Missing or mistyped fields become null, or empty for arrays.
    """
    event_structs = {spec.event_type: _build_event_struct(spec) for spec in specs}
    return _with_reject_reason(screened, specs, event_structs)


def validate(screened: DataFrame, specs: Sequence[EventSpec] = SPECS) -> DataFrame:
    """Add ``reason``, the message's first rejection reason, or null if it is accepted.

    Unknown keys and values outside a declared domain do not cause rejection.
    """
    return _with_reject_reason(screened, specs, {})


def explode_invalid_fields(
    screened: DataFrame, specs: Sequence[EventSpec] = SPECS
) -> DataFrame:
    """Explode routed messages into one row per invalid ``field`` and its ``problem``.

    Other messages produce no rows. Nested fields use dotted names, and the children of a mistyped
    field are not checked.
    """
    errors = array_compact(coalesce(*map(_field_errors, specs)))
    non_canonical = _with_extracted_fields(screened.filter(~col("is_regular")), specs)
    return non_canonical.select(*screened.columns, inline(errors))


def judge_messages(
    messages: DataFrame,
    time_col: Column | str | None = None,
    specs: Sequence[EventSpec] = SPECS,
) -> DataFrame:
    """Timestamp, screen and conform raw messages without dropping any rows."""
    return conform(
        screen_messages(stamp_ingestion_time(messages, time_col), specs), specs
    )


def select_accepted_rows(
    validated: DataFrame, spec: EventSpec, *extra_cols: str
) -> DataFrame:
    """Select the accepted messages of one type in its table's schema, followed by ``extra_cols``."""
    accepted = validated.filter(
        isnull("reason") & (col("event_type") == spec.event_type)
    )
    payload_fields = spec.message_schema.names
    columns = [
        f"{spec.event_type}.{name}" if name in payload_fields else name
        for name in spec.schema.names
    ]
    return accepted.select(*columns, *extra_cols)


def extract_accepted_events(
    messages: DataFrame,
    spec: EventSpec,
    time_col: Column | str | None = None,
    *extra_cols: str,
) -> DataFrame:
    """Convert raw messages to rows of one table, skipping work needed only for other event types."""
    routed = route_messages(stamp_ingestion_time(messages, time_col), spec)
    return select_accepted_rows(conform(routed, [spec]), spec, *extra_cols)


def select_rejected_rows(validated: DataFrame) -> DataFrame:
    """Select the rejected messages with their original bytes and rejection reason."""
    rejected = validated.filter(isnotnull("reason"))
    return rejected.select(
        "message_id", "value", "event_type", "reason", "ingestion_time"
    )


def rejected_records(
    messages: DataFrame, time_col: Column | str | None = None
) -> DataFrame:
    """Convert raw messages to reject log rows, skipping work needed only for the event tables."""
    screened = screen_messages(stamp_ingestion_time(messages, time_col))
    return select_rejected_rows(validate(screened.filter(~col("is_regular"))))


def _with_reject_reason(
    screened: DataFrame, specs: Sequence[EventSpec], extra_cols: dict[str, Column]
) -> DataFrame:
    reason = coalesce(
        "error", when(~is_routed(), UNROUTED), *map(_first_validation_error, specs)
    )
    validated = with_columns_once(
        _with_extracted_fields(screened, specs), {"reason": reason, **extra_cols}
    )
    return validated.drop(
        *map(_raw_column_name, specs), *map(_typed_column_name, specs)
    )


def _with_extracted_fields(
    screened: DataFrame, specs: Sequence[EventSpec]
) -> DataFrame:
    """Add the document's schema fields for each event type, as both raw and typed values."""
    document = col("document")
    raw_cols = {
        _raw_column_name(spec): _when_event_type(
            spec, unpack(document, spec.message_schema)
        )
        for spec in specs
    }
    return screened.withColumns(raw_cols).withColumns(
        {_typed_column_name(s): _cast_raw_fields(s) for s in specs}
    )


def _raw_column_name(spec: EventSpec) -> str:
    return f"_{spec.event_type}_parts"


def _typed_column_name(spec: EventSpec) -> str:
    return f"_{spec.event_type}_typed"


def _build_event_struct(spec: EventSpec) -> Column:
    parsed = from_json(payload_text(), spec.message_schema.simpleString())
    return _when_event_type(
        spec, when(col("is_regular"), parsed).otherwise(col(_typed_column_name(spec)))
    )


# The next four functions are cached because each makes hundreds of JVM calls to build its result.


@cache
def _cast_raw_fields(spec: EventSpec) -> Column:
    raw, columns = col(_raw_column_name(spec)), []
    for field in spec.message_schema:
        value = as_type(raw[field.name], field.dataType)
        if isinstance(field.dataType, ArrayType):
            value = coalesce(value, array())
        columns.append(value.alias(field.name))
    return when(isnotnull(raw), struct(*columns))


@cache
def _build_field_checks(spec: EventSpec) -> dict[str, dict[str, Column]]:
    """Map each error type, most severe first, to the failure condition of each applicable field."""
    return {
        TYPE_MISMATCH: dict(_build_type_checks(spec)),
        MISSING_REQUIRED: {
            name: ~is_present(get_document_field(name)) for name in spec.required
        },
    }


@cache
def _first_validation_error(spec: EventSpec) -> Column:
    errors = [
        when(reduce(operator.or_, checks.values()), error_type)
        for error_type, checks in _build_field_checks(spec).items()
        if checks
    ]
    return when(isnotnull(_raw_column_name(spec)), coalesce(*errors))


@cache
def _field_errors(spec: EventSpec) -> Column:
    errors = [
        when(failed, struct(lit(name).alias("field"), lit(error_type).alias("problem")))
        for error_type, checks in _build_field_checks(spec).items()
        for name, failed in checks.items()
    ]
    return when(isnotnull(_raw_column_name(spec)), array(*errors))


def _build_type_checks(spec: EventSpec) -> Iterator[tuple[str, Column]]:
    """Yield the dotted name and type mismatch condition for each column and its nested fields."""
    for column in spec.message_schema:
        name, data_type = column.name, column.dataType
        raw = col(f"{_raw_column_name(spec)}.{name}")
        typed = col(f"{_typed_column_name(spec)}.{name}")
        if isinstance(data_type, ArrayType):
            yield name, _is_type_mismatch(get_document_field(name), raw) | exists(
                typed, isnull
            )
            for field in data_type.elementType.names:
                mismatches = zip_with(raw[field], typed[field], _is_type_mismatch)
                yield f"{name}.{field}", array_contains(mismatches, True)
        elif isinstance(data_type, StructType):
            yield name, _is_type_mismatch(get_document_field(name), raw)
            for field in data_type.names:
                yield f"{name}.{field}", _is_type_mismatch(raw[field], typed[field])
        else:
            yield name, _is_type_mismatch(raw, typed)


def _is_type_mismatch(value: Column, typed: Column) -> Column:
    """Check whether a value is present in the payload but null after casting."""
    return isnull(typed) & is_present(value)


def _when_event_type(spec: EventSpec, value: Column) -> Column:
    return when(col("event_type") == spec.event_type, value)
