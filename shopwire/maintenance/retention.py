"""Expire a table's old date partitions, deleting rows only once the archive can restore them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from shopwire.functions.times import utc
from shopwire.maintenance.recovery import judge_files
from shopwire.model import EventSpec
from shopwire.operators.bags import count_copies, count_up_to
from shopwire.operators.layout import collect_distinct_days, partition_by_event_date
from shopwire.operators.messages import TIMESTAMP_TEXT_FORMAT, screen_messages
from shopwire.operators.reshape import union_by_name
from shopwire.operators.validation import select_accepted_rows, conform
from shopwire.session import materialize, staged
from shopwire.sources.archive import Archive
from shopwire.sources.event_tables import EventTable, day_name, day_partition_value
from shopwire.sources.loads import content_load_id, empty_dataframe

_COUNTS_SCHEMA = "event_date DATE, already_archived BIGINT, newly_archived BIGINT"
_MESSAGE_JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_TEXT_FORMAT,
    "ignoreNullFields": "false",
}


def expire_days(table: EventTable, archive: Archive, keep_from: date) -> DataFrame:
    """Delete rows dated before ``keep_from``, first archiving any missing from the archive.

    Rows are matched to replayed events as multisets, so each duplicate is archived exactly once,
    even if a run is repeated or resumed. Undated rows are retained, as are rows that fail a JSON
    round trip, such as those with a NaN amount.
    Returns the ``already_archived`` and ``newly_archived`` row counts per ``event_date``.
    """
    table.create_if_needed()
    spec = table.stored_spec()
    counts = [empty_dataframe(table.spark, _COUNTS_SCHEMA)]

    def archive_and_drop(df: DataFrame, days: tuple[str, ...]) -> DataFrame:
        with staged(_with_round_trip_check(df, spec), "returns") as checked:
            expiring = _normalize_null_arrays(checked.filter("returns"), spec)
            with _match_with_archive(expiring, days, spec, archive) as row_counts:
                counts.append(_archive_missing_rows(row_counts, spec, archive))
            return materialize(checked.filter("NOT returns").drop("returns"))

    expired = table.read().filter(col("event_date") < keep_from)
    table.rewrite(
        map(day_name, collect_distinct_days(expired, "event_date")), archive_and_drop
    )
    return union_by_name(counts)


def _normalize_null_arrays(
    df: DataFrame, spec: EventSpec, *extra_columns: str
) -> DataFrame:
    """Replace null arrays with empty ones to match replayed rows, which never have null arrays."""
    array_columns = [
        field.name for field in spec.schema if isinstance(field.dataType, ArrayType)
    ]
    filled = df.withColumns({name: coalesce(name, array()) for name in array_columns})
    return filled.select(*spec.schema.names, *extra_columns)


def _serialize_body(spec: EventSpec) -> Column:
    return to_json(struct(*spec.schema.names), _MESSAGE_JSON_OPTIONS)


def _with_round_trip_check(df: DataFrame, spec: EventSpec) -> DataFrame:
    """Add a ``returns`` flag: whether the row is valid and unchanged after a JSON round trip."""
    events = _normalize_null_arrays(
        df.withColumn("stored", struct("*")), spec, "stored"
    )
    # Validation adds its own columns, so save the fields to compare in a struct first.
    originals = events.withColumn("sent", struct(*spec.message_schema.names))
    validated = conform(
        screen_messages(originals.withColumn("value", _serialize_body(spec)), [spec]),
        [spec],
    )
    is_unchanged = isnull("reason") & equal_null(spec.event_type, "sent")
    return validated.select("stored.*", is_unchanged.alias("returns"))


@contextmanager
def _match_with_archive(
    expiring: DataFrame, days: tuple[str, ...], spec: EventSpec, archive: Archive
) -> Iterator[DataFrame]:
    """Yield expiring rows with their counts in the table (``in_left``) and archive (``in_right``).

    Identical rows share an ``ingestion_time``. If the archive has no events for ``days`` on a row's
    ingestion date, the row cannot match, so it is passed through unaggregated to avoid a shuffle.
    """
    files = archive.scan([spec.event_type], *_get_ingestion_time_range(expiring))
    replayed = select_accepted_rows(judge_files(files, [spec]), spec)
    with staged(
        replayed.filter(day_partition_value(spec.time_column).isin(*days))
    ) as archived:
        archived_days = [
            day_name(day) for day in collect_distinct_days(archived, "ingestion_time")
        ]
        may_match = day_partition_value("ingestion_time").isin(archived_days)
        unmatched = expiring.filter(~may_match).withColumns(
            {"in_left": lit(1), "in_right": lit(0)}
        )
        row_counts = count_copies(expiring.filter(may_match), archived)
        with staged(row_counts.filter("in_left > 0")) as compared:
            yield union_by_name([compared, unmatched])


def _archive_missing_rows(
    row_counts: DataFrame, spec: EventSpec, archive: Archive
) -> DataFrame:
    row_counts = row_counts.withColumn(
        "missing", expr("greatest(in_left - in_right, 0)")
    )
    load_id = content_load_id(
        f"expired-{spec.event_type}", row_counts.filter("missing > 0")
    )
    duplicates = count_up_to(row_counts.filter("missing > 1"), "missing", "copy")
    archive.append(
        union_by_name([row_counts.filter("missing = 1"), duplicates]),
        load_id,
        _serialize_body(spec),
    )
    by_date = partition_by_event_date(row_counts, spec).groupBy("event_date")
    already_archived = F.sum(col("in_left") - col("missing")).alias("already_archived")
    return materialize(
        by_date.agg(already_archived, F.sum("missing").alias("newly_archived"))
    )


def _get_ingestion_time_range(df: DataFrame) -> tuple[datetime, datetime]:
    micros = unix_micros("ingestion_time")
    bounds = df.agg(zeroifnull(F.min(micros)), zeroifnull(F.max(micros)) + 1).first()
    start, end = (utc("1970-01-01") + timedelta(microseconds=bound) for bound in bounds)
    return start, end
