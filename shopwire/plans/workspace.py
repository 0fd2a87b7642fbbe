"""Default reporting period and output locations for the plans."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from shopwire.functions.times import DAY, utc
from shopwire.session import new_scratch_path
from shopwire.sources.archive import Archive
from shopwire.sources.exports import ArchiveExport
from shopwire.sources.warehouse import Warehouse

PERIOD_START = utc("2025-01-13")
PERIOD_END = utc("2025-03-01")
FIRST_DAY = PERIOD_START.date()
LAST_DAY = PERIOD_END.date() - DAY
THREE_DAYS_AGO = PERIOD_END - 3 * DAY


class Workspace:
    """An output directory for a warehouse, an archive, its export and a streaming checkpoint.

    The table namespace is derived from the path, so later runs there reuse the same tables.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.folder = output_dir.rstrip("/") if output_dir else new_scratch_path(spark)
        namespace = f"shopwire_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        self.warehouse = Warehouse(spark, namespace, f"{self.folder}/tables")
        self.archive = Archive(spark, f"{self.folder}/archive")
        self.export = ArchiveExport(spark, f"{self.folder}/event_archive")
        self.checkpoint = f"{self.folder}/checkpoint"
