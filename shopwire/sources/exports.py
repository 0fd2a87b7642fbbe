"""A file-per-event archive, stored as Parquet rows so that individual days can be overwritten."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from shopwire.functions.archive_paths import (
    build_archive_path,
    extract_path_timestamp,
    extract_path_event_type,
)
from shopwire.model import EVENT_TYPES
from shopwire.operators.layout import day_partition_filter
from shopwire.session import configure
from shopwire.sources.event_tables import day_name
from shopwire.sources.files import Versions, list_names
from shopwire.sources.loads import empty_dataframe

_SCHEMA = "path STRING, body STRING"
_DAY_PARTITION_PREFIX = "ingestion_date="


def parse_date_from_path() -> Column:
    """Return the UTC date of the timestamp in ``path``, or null if it is not a valid event path."""
    path = col("path")
    event_type = extract_path_event_type(path)
    timestamp = extract_path_timestamp(path)
    is_event = event_type.isin(*EVENT_TYPES) & (
        path == build_archive_path(event_type, timestamp)
    )
    return when(is_event, to_date(timestamp)).alias("ingestion_date")


@dataclass(frozen=True)
class ArchiveExport:
    """``path`` and ``body`` rows in ``root/VERSION/ingestion_date=D``, including non-event files.

    A version stores only the partitions it changed; its commit metadata lists all current ones.
    """

    spark: SparkSession
    root: str

    def seed(self, files_df: DataFrame) -> None:
        """Initialize the export from ``files_df`` unless it already exists."""
        if self._versions.latest() is None:
            self._commit(files_df, [])

    def read(self) -> DataFrame:
        if not (partition_paths := self._places()):
            return empty_dataframe(self.spark, _SCHEMA)
        reader = (
            configure(self.spark)
            .read.schema(_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return reader.parquet(*(f"{self.root}/{path}" for path in partition_paths))

    def replace_days(self, files_df: DataFrame, days: Collection[str | None]) -> None:
        """Overwrite the partitions for ``days`` from ``files_df``. None selects non-event files."""
        if days:
            replaced_dirs = {_DAY_PARTITION_PREFIX + day_name(day) for day in days}
            unchanged = [
                path for path in self._places() if basename(path) not in replaced_dirs
            ]
            dated_df = files_df.select("path", "body", parse_date_from_path())
            self._commit(
                dated_df.filter(day_partition_filter("ingestion_date", days)), unchanged
            )

    def superseded_folders(self) -> list[str]:
        """List directories that new queries no longer read and a retention policy can expire."""
        versions = list_names(self.spark, self.root)
        all_paths = {path for version in versions for path in self._days_in(version)}
        return [
            f"{self.root}/{path}" for path in sorted(all_paths - set(self._places()))
        ]

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.root)

    def _places(self) -> list[str]:
        latest = self._versions.latest()
        return self._versions.note(latest)["places"] if latest else []

    def _days_in(self, version: str) -> list[str]:
        names = list_names(self.spark, f"{self.root}/{version}")
        return [
            f"{version}/{name}"
            for name in names
            if name.startswith(_DAY_PARTITION_PREFIX)
        ]

    def _commit(self, files_df: DataFrame, unchanged_paths: list[str]) -> None:
        version = self._versions.draft()
        dated_df = files_df.select("path", "body", parse_date_from_path()).hint(
            "rebalance", "ingestion_date"
        )
        sorted_df = dated_df.sortWithinPartitions("ingestion_date", "path")
        sorted_df.write.partitionBy("ingestion_date").parquet(version)
        self._versions.commit(
            version, places=unchanged_paths + self._days_in(basename(version))
        )
