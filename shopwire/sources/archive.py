"""Archive of all routed events as timestamped JSON, partitioned by event type and ingestion time.

The archive is retained beyond the tables' time travel window and keeps fields their schemas omit,
so it is the source of truth for rebuilding them. Two layouts can be read, both as rows of ``path``,
``event_type``, ``ingestion_time`` and ``body``:

- JSON Lines in partition directories, written by ingestion (``Archive``);
- one file per event, named as in ``functions.archive_paths`` (``scan_event_files``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    date_trunc,
    from_json,
    lit,
    make_timestamp,
    substring_index,
    when,
)

from shopwire.functions.archive_paths import (
    DEFAULT_BASE,
    build_archive_path,
    extract_path_timestamp,
    extract_path_event_type,
)
from shopwire.functions.json_values import as_string, get_field, parse_json_strict
from shopwire.functions.times import hour_start, in_range, utc
from shopwire.model import EVENT_TYPES
from shopwire.operators.messages import with_columns_once
from shopwire.session import configure
from shopwire.sources.files import exists, list_names, matches_any
from shopwire.sources.loads import (
    RecordLog,
    validate_load_id,
    empty_dataframe,
    with_dynamic_overwrite,
)

# Time partition columns below the event type, with the date format of each.
_TIME_PARTITION_FORMATS = {
    "year": "yyyy",
    "month": "MM",
    "day": "dd",
    "hour": "HH",
    "minute": "mm",
}

_LINE_SCHEMA = "value STRING, event_type STRING, year INT, month INT, day INT, hour INT, load_id STRING"

# Load id suffix for bodies that lack their actual ingestion time, which is kept in a side table.
_UNSTAMPED = ".unstamped"


@dataclass(frozen=True)
class Archive:
    """JSON Lines under ``root/event_type=/year=/month=/day=/hour=[/minute=]/load_id=``.

    ``by_minute`` must be the same for all writers of one root.
    """

    spark: SparkSession
    root: str
    by_minute: bool = False
    compression: str = "none"

    def append(
        self, events: DataFrame, load_id: str, body: Column | str = "body"
    ) -> None:
        """Write rows of ``event_type``, ``ingestion_time`` and a one-line ``body`` as one load.

        An expression for ``body`` is evaluated after the rebalance, so its result is not shuffled.
        """
        levels = [
            level
            for level in _TIME_PARTITION_FORMATS
            if self.by_minute or level != "minute"
        ]
        with_period = events.withColumn(
            "_period", date_trunc(levels[-1], "ingestion_time")
        )
        lines = with_period.hint("rebalance", "event_type", "_period").select(
            body,
            "event_type",
            *(
                date_format("_period", _TIME_PARTITION_FORMATS[name]).alias(name)
                for name in levels
            ),
            lit(validate_load_id(load_id)).alias("load_id"),
        )
        writer = with_dynamic_overwrite(
            lines.write.partitionBy("event_type", *levels, "load_id")
        )
        writer.text(self.root, compression=self.compression)

    def append_unstamped(self, events: DataFrame, load_id: str) -> None:
        """Append bodies that lack their timestamp unchanged, storing it in a side table."""
        if not events.isEmpty():
            self._stamps.append(events, load_id)
            self.append(events, load_id + _UNSTAMPED)

    def scan(
        self,
        event_types: Sequence[str] = EVENT_TYPES,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read events of the given types ingested from ``start`` inclusive to ``end`` exclusive.

        ``path`` is the event's logical path, shared by all redeliveries of a message.
        """
        lines = self.lines(event_types, start, end).filter(
            ~col("load_id").endswith(_UNSTAMPED)
        )
        events = with_columns_once(lines, {"ingestion_time": col("ingestion_time")})
        if exists(self.spark, self._stamps.path):
            side_table_events = self._stamps.read().filter(
                col("event_type").isin(*event_types)
            )
            events = events.unionByName(side_table_events, allowMissingColumns=True)
        path = build_archive_path(col("event_type"), col("ingestion_time"))
        return events.filter(in_range("ingestion_time", start, end)).select(
            path.alias("path"), "event_type", "ingestion_time", "body"
        )

    def lines(
        self,
        event_types: Sequence[str] = EVENT_TYPES,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read lines and their file paths, listing only the hourly partitions overlapping a range.

        If a line's timestamp is missing or outside its partition, ``ingestion_time`` falls back to
        the start of the partition's hour. ``scan`` returns the actual timestamp.
        """
        spark = configure(self.spark)
        parent_dirs = [f"{self.root}/event_type={name}" for name in event_types]
        if globs := _build_range_globs(spark, parent_dirs, start, end):
            lines = (
                spark.read.schema(_LINE_SCHEMA)
                .option("basePath", self.root)
                .text(globs)
            )
            lines = lines.withColumn("file", col("_metadata.file_path"))
        else:
            lines = empty_dataframe(spark, f"{_LINE_SCHEMA}, file STRING")
        hour = make_timestamp("year", "month", "day", "hour", lit(0), lit(0))
        valid_timestamp = when(hour_start("own_stamp") == hour, col("own_stamp"))
        return lines.withColumn("own_stamp", stamp_in_body("value")).select(
            "event_type",
            hour.alias("ingestion_hour"),
            coalesce(valid_timestamp, hour).alias("ingestion_time"),
            "load_id",
            "file",
            col("value").alias("body"),
        )

    @property
    def _stamps(self) -> RecordLog:
        schema = "event_type STRING, ingestion_time TIMESTAMP, body STRING"
        return RecordLog(self.spark, f"{self.root}/_beside/stamps", schema)


@cache
def stamp_in_body(body: str) -> Column:
    """Extract ``ingestion_time`` from an archived body, or null if it is missing."""
    options = {"maxNestingDepth": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}
    fast_path = from_json(body, "ingestion_time STRING", options)["ingestion_time"]
    # Fall back to a full parse only if the timestamp is missing or a key is too long for from_json.
    fallback = as_string(get_field(parse_json_strict(col(body)), "ingestion_time"))
    return coalesce(fast_path, fallback).try_cast("timestamp")


def read_event_files(
    spark: SparkSession,
    root: str,
    event_types: Sequence[str] = EVENT_TYPES,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read per-event files from the hourly directories overlapping a range, as path and body.

    The root in ``path`` is replaced with ``archive``, as ``scan_event_files`` expects by default.
    """
    parent_dirs = [f"{root}/{name}" for name in event_types]
    globs = _build_range_globs(configure(spark), parent_dirs, start, end)
    if not globs:
        return empty_dataframe(spark, "path STRING, body STRING")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(globs)
    )
    path = concat_ws("/", lit(DEFAULT_BASE), substring_index("path", "/", -7))
    return files.select(path.alias("path"), col("content").cast("string").alias("body"))


def scan_event_files(
    files: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    start: datetime | None = None,
    end: datetime | None = None,
    base_path: str = DEFAULT_BASE,
) -> DataFrame:
    """Filter rows of ``path`` and ``body`` to archive files of the given types and time range.

    A row's path must exactly match the path built from its event type and timestamp, so temporary
    and misplaced files are skipped. Bodies are returned unchanged, even if corrupt.
    """
    path = col("path")
    # Paths sort chronologically, so this predicate is pushed down and skips whole row groups.
    path_filter = lit(False)
    for name in event_types:
        prefix = f"{base_path.rstrip('/')}/{name}/"
        lower_bound = (
            build_archive_path(lit(name), lit(utc(start)), base_path)
            if start
            else prefix
        )
        upper_bound = (
            build_archive_path(lit(name), lit(utc(end)), base_path)
            if end
            else f"{prefix}~"
        )
        path_filter |= path.between(lower_bound, upper_bound)
    candidates = with_columns_once(
        files.filter(path_filter),
        {
            "event_type": extract_path_event_type(path),
            "ingestion_time": extract_path_timestamp(path),
        },
    )
    return candidates.filter(
        (
            path
            == build_archive_path(col("event_type"), col("ingestion_time"), base_path)
        )
        & in_range("ingestion_time", start, end)
    ).select("path", "event_type", "ingestion_time", "body")


def archive_files_to_messages(files: DataFrame) -> DataFrame:
    """Convert archived events to messages to revalidate; ``event_type`` becomes ``filed_under``."""
    return files.withColumnsRenamed({"body": "value", "event_type": "filed_under"})


def _build_range_globs(
    spark: SparkSession,
    parent_dirs: list[str],
    start: datetime | None,
    end: datetime | None,
) -> list[str]:
    """Build a compact list of globs covering a time range in year/month/day/hour directory trees.

    Only directories on the range boundaries are traversed here. The hourly directories are left
    for Spark to list in parallel.
    """
    first_hour = utc(start).timetuple()[:4] if start else None
    last_hour = (utc(end) - timedelta(microseconds=1)).timetuple()[:4] if end else None

    def iter_globs(directory: str, period: tuple[int, ...]) -> Iterator[str]:
        depth = len(period)
        if (first_hour and period < first_hour[:depth]) or (
            last_hour and period > last_hour[:depth]
        ):
            return
        if depth == 4 or not any(
            bound and period == bound[:depth] for bound in (first_hour, last_hour)
        ):
            yield directory + "/*" * (4 - depth)
            return
        for name in list_names(spark, directory):
            if (partition_value := name.rpartition("=")[2]).isdecimal():
                yield from iter_globs(
                    f"{directory}/{name}", (*period, int(partition_value))
                )

    return [
        glob
        for parent in parent_dirs
        for glob in iter_globs(parent, ())
        if matches_any(spark, glob)
    ]
