"""Build and parse logical archive paths, which encode an event's type and ingestion time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    lit,
    regexp_replace,
    substring_index,
    when,
)

# Path layout: BASE/TYPE/<folders>/TYPE_<timestamp>.json.
FOLDER_FORMAT = "yyyy/MM/dd/HH/mm"
TIMESTAMP_FORMAT = "yyyyMMddHHmmssSSSSSS"

DEFAULT_BASE = "archive"

_TIMESTAMP_FILENAME_PATTERN = (
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{6})\.json\z"
)


def build_archive_path(
    event_type: Column, ingestion_time: Column, base: str = DEFAULT_BASE
) -> Column:
    """Build an event's archive path. Paths of the same event type sort chronologically."""
    filename = concat(
        event_type,
        lit("_"),
        date_format(ingestion_time, TIMESTAMP_FORMAT),
        lit(".json"),
    )
    folders = date_format(ingestion_time, FOLDER_FORMAT)
    return concat_ws("/", lit(base.rstrip("/")), event_type, folders, filename)


def extract_path_event_type(path: Column) -> Column:
    """Return the path segment that holds the event type in a well-formed path."""
    return substring_index(substring_index(path, "/", -7), "/", 1)


def extract_path_timestamp(path: Column) -> Column:
    """Parse the timestamp suffix of a path, returning null if it is missing or invalid."""
    suffix = substring_index(path, "_", -1)
    iso_timestamp = regexp_replace(
        suffix, _TIMESTAMP_FILENAME_PATTERN, "$1-$2-$3 $4:$5:$6.$7"
    )
    return when(
        suffix.rlike(_TIMESTAMP_FILENAME_PATTERN), iso_timestamp.try_cast("timestamp")
    )
