"""The three event tables, plus the logs of rejected messages and quarantined files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopwire.model import SPECS, EventSpec
from shopwire.session import run_concurrently
from shopwire.sources.event_tables import EventTable
from shopwire.sources.files import exists
from shopwire.sources.loads import RecordLog

REJECT_SCHEMA = "message_id BIGINT, value BINARY, event_type STRING, reason STRING, ingestion_time TIMESTAMP"
QUARANTINE_SCHEMA = "path STRING, body STRING, event_type STRING, reason STRING, ingestion_time TIMESTAMP"


@dataclass(frozen=True)
class Warehouse:
    """Tables named ``namespace.TYPE_events``, stored under the absolute path or URI ``root``."""

    spark: SparkSession
    namespace: str
    root: str

    @classmethod
    def open(cls, spark: SparkSession, namespace: str, root: str) -> Warehouse:
        """Open an existing warehouse and register its tables in this session."""
        if not any(exists(spark, f"{root}/{spec.table}") for spec in SPECS):
            raise FileNotFoundError(f"There are no event tables under {root}")
        warehouse = cls(spark, namespace, root)
        warehouse.create_missing_tables()
        return warehouse

    def table(self, spec: EventSpec) -> EventTable:
        return EventTable(self.spark, spec, self.namespace, self.root)

    @property
    def rejects(self) -> RecordLog:
        """Messages rejected during ingestion, with the raw payload and rejection reason."""
        return RecordLog(self.spark, f"{self.root}/rejected_records", REJECT_SCHEMA)

    @property
    def set_aside(self) -> RecordLog:
        """Archive files quarantined during a replay or restore, with the reason."""
        return RecordLog(self.spark, f"{self.root}/set_aside_files", QUARANTINE_SCHEMA)

    def stored_specs(self) -> list[EventSpec]:
        """Return the specs to use when loading the tables, including backfilled columns."""
        return [self.table(spec).stored_spec() for spec in SPECS]

    def create_missing_tables(self) -> None:
        run_concurrently(
            self.spark, [self.table(spec).create_if_needed for spec in SPECS]
        )

    def replace_tables(self, events: Mapping[EventSpec, DataFrame]) -> None:
        """Create or replace each spec's table with the given events."""
        jobs = [
            partial(self.table(spec).create_or_replace, df)
            for spec, df in events.items()
        ]
        run_concurrently(self.spark, jobs)

    def seed_tables(self, events: Mapping[EventSpec, DataFrame]) -> None:
        """Create missing tables from the given events. Existing tables keep their data."""
        missing_specs = [spec for spec in events if not self.table(spec).exists()]
        self.replace_tables({spec: events[spec] for spec in missing_specs})
        self.create_missing_tables()

    def read_tables(self) -> dict[EventSpec, DataFrame]:
        return {spec: self.table(spec).read() for spec in self.stored_specs()}
