"""Event tables: external Parquet tables, partitioned by day and clustered within each partition.

Each generation of a table, ``ROOT/order_events/GENERATION``, has this storage layout::

    days/event_date=D/         the partition's files, until it is first rewritten
    rewrites/N/event_date=D/   the partition's files as of rewrite N
    rewritten/event_date=D/N   marker that the partition has switched to rewrite N
    loads/ID/ATTEMPT/          staging area for a load's files before they move into partitions

Replacing a table creates a new generation, and rewriting a partition atomically updates its catalog
location. Neither modifies existing files, so running queries are unaffected and mistakes can be
rolled back. The directory layout is sufficient to re-register the table in an empty catalog.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import batched
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date
from pyspark.sql.types import StructType

from shopwire.model import EventSpec
from shopwire.operators.layout import cluster_within_partitions, partition_by_event_date
from shopwire.session import configure
from shopwire.sources.files import Versions, exists, list_names, make_folder, move
from shopwire.sources.loads import validate_load_id, empty_dataframe

# Spark's placeholder for null in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Files added by a load are suffixed with this separator and the load ID.
LOAD_SEPARATOR = "@"

_DAY_PARTITION_PREFIX = "event_date="
_DAYS_PER_REWRITE = 64
_DAYS_PER_STATEMENT = 100
# Table properties that track the catalog's state. Each is set last, marking its step as complete.
_GENERATION_PROPERTY = "shopwire.generation"
_REWRITE_PROPERTY = "shopwire.rewrite"

type Change = Callable[[DataFrame, tuple[str, ...]], DataFrame]


def day_name(day: str | None) -> str:
    return day or NULL_PARTITION


def day_partition_value(time_column: str) -> Column:
    return coalesce(to_date(time_column).cast("string"), lit(NULL_PARTITION))


@dataclass(frozen=True)
class EventTable:
    """The table for one event type, with the spec's columns plus ``load_id`` and ``event_date``.

    Days are given as partition values: an ISO 8601 date or ``NULL_PARTITION``.
    """

    spark: SparkSession
    spec: EventSpec
    namespace: str
    root: str

    @property
    def name(self) -> str:
        return f"{self.namespace}.{self.spec.table}"

    def exists(self) -> bool:
        return self._generations.latest() is not None

    def stored_spec(self) -> EventSpec:
        """Return the spec with the table's stored schema, including backfilled columns."""
        generation = self._generations.latest()
        if generation is None:
            return self.spec
        schema = StructType.fromJson(self._generations.note(generation)["schema"])
        return replace(self.spec, schema=schema)

    def create_if_needed(self) -> None:
        """Create or register the table in this session as needed, preserving existing data."""
        generation = self._generations.latest()
        in_catalog = self.spark.catalog.tableExists(self.name)
        if generation is None and in_catalog:
            raise ValueError(f"{self.name} exists, but is not stored under {self.root}")
        if generation is None:
            self.create_or_replace()
            return
        layout = _PartitionLocations(self.spark, generation)
        if not in_catalog or self._property(_GENERATION_PROPERTY) != basename(
            generation
        ):
            self._register(layout)
        if rewrite_path := layout.rewrites.latest():
            # The rewrite may have been interrupted between its commit and the catalog swap.
            self._swap_in(layout, rewrite_path)

    def create_or_replace(self, events: DataFrame | None = None) -> None:
        """Create or replace the table, empty or from ``events``, which may read from this table."""
        catalog = configure(self.spark).catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"Dropping {self.name} would delete its files; drop it yourself first"
            )
        generation = self._generations.draft()
        if events is None:
            make_folder(self.spark, f"{generation}/days")
        else:
            self._write(
                _with_load_id(events, self.spec, "initial"), f"{generation}/days"
            )
        self._generations.commit(generation, schema=self.spec.schema.jsonValue())
        self._register(_PartitionLocations(self.spark, generation))

    def append(self, events: DataFrame, load_id: str) -> None:
        """Append events as one load. A retry with the same ID adds only the missing partitions.

        The load is committed to a staging directory, then its files are moved into partitions. A
        file moves only once, so retries never duplicate it, even after compaction. ``events`` is
        evaluated twice, so cache or stage it if it is expensive to compute.
        """
        configure(events.sparkSession)
        layout = self._folders()
        attempts = layout.attempts(load_id)
        if committed_days := self.days_of(load_id):
            events = events.filter(
                ~day_partition_value(self.spec.time_column).isin(committed_days)
            )
        attempt_path = attempts.draft()
        self._write(_with_load_id(events, self.stored_spec(), load_id), attempt_path)
        attempts.commit(attempt_path, days=_days_in(self.spark, attempt_path))
        self._add_days(layout.deliver(load_id))

    def rewrite(self, days: Iterable[str], transform: Change | None = None) -> None:
        """Compact each day partition into a few clustered files, in bounded batches of days.

        ``transform`` takes a batch's rows (including ``load_id``) and days, and returns replacement
        rows for those days. Concurrent ingestion is safe: newly added files are carried over.
        Only one rewrite of a table may run at a time.
        """
        self.create_if_needed()
        layout = self._folders()
        schema = f"{self.stored_spec().schema.toDDL()}, load_id STRING"
        for day_batch in batched(sorted(days), _DAYS_PER_REWRITE):
            sources = {day: layout.place(day) for day in day_batch}
            paths = [
                path for path in map(layout.path, sources.values()) if self._has(path)
            ]
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            df = (
                reader.parquet(*paths) if paths else empty_dataframe(self.spark, schema)
            )
            input_files_by_day = defaultdict(list)
            for *_, partition_dir, name in (
                path.split("/") for path in df.inputFiles()
            ):
                input_files_by_day[
                    partition_dir.removeprefix(_DAY_PARTITION_PREFIX)
                ].append(name)
            rewrite_path = layout.rewrites.draft()
            self._write(transform(df, day_batch) if transform else df, rewrite_path)
            layout.rewrites.commit(
                rewrite_path, sources=sources, absorbed=input_files_by_day
            )
            self._swap_in(layout, rewrite_path)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows added by streams or other sessions."""
        configure(self.spark).catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def days(self) -> list[str]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [row.partition.removeprefix(_DAY_PARTITION_PREFIX) for row in partitions]

    def days_of(self, load_id: str) -> set[str]:
        """Return the days to which a load added rows."""
        attempts = self._folders().attempts(load_id)
        return {
            day
            for attempt in attempts.committed()
            for day in attempts.note(attempt)["days"]
        }

    def count_loads(self, day: str) -> int:
        """Count a day's separately clustered file groups: its last full write plus later loads."""
        layout = self._folders()
        file_names = _list_data_files(self.spark, layout.path(layout.place(day)))
        return len({name.partition(LOAD_SEPARATOR)[2] for name in file_names})

    def superseded_folders(self) -> list[str]:
        """List directories that new queries no longer read and a retention policy can expire."""
        self.create_if_needed()
        layout = self._folders()
        old_dirs = (
            path for day in layout.rewritten_days() for path in layout.places(day)[:-1]
        )
        return [
            *self._generations.committed()[:-1],
            *filter(self._has, map(layout.path, old_dirs)),
        ]

    @property
    def _generations(self) -> Versions:
        return Versions(self.spark, f"{self.root}/{self.spec.table}")

    def _folders(self) -> _PartitionLocations:
        generation = self._generations.latest()
        if generation is None:
            raise ValueError(f"{self.name} has not been created under {self.root}")
        return _PartitionLocations(self.spark, generation)

    def _has(self, path: str) -> bool:
        return exists(self.spark, path)

    def _write(self, df: DataFrame, folder: str) -> None:
        clustered_df = cluster_within_partitions(
            partition_by_event_date(df, self.spec), self.spec
        )
        clustered_df.write.partitionBy("event_date").parquet(folder)

    def _register(self, layout: _PartitionLocations) -> None:
        """Register the table and its current partition locations without replaying its history."""
        sql = self.spark.sql
        sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {_quote_sql_string(self.root)}"
        )
        sql(f"DROP TABLE IF EXISTS {self.name}")
        sql(f"""
            CREATE TABLE {self.name} (
                {self.stored_spec().schema.toDDL()},
                load_id STRING COMMENT 'The batch or job that brought the row',
                event_date DATE COMMENT 'UTC date of {self.spec.time_column}')
            USING parquet
            PARTITIONED BY (event_date)
            LOCATION {_quote_sql_string(layout.path("days"))}
            COMMENT {_quote_sql_string(self.spec.description)}
            TBLPROPERTIES ('shopwire.clustered_by' = '{",".join(self.spec.cluster_by)}')
        """)
        self._add_days(layout.locations())
        self._set_property(_GENERATION_PROPERTY, basename(layout.generation))

    def _property(self, name: str) -> str | None:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            name
        )

    def _set_property(self, name: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{name}' = '{value}')"
        )

    def _swap_in(self, layout: _PartitionLocations, rewrite_path: str) -> None:
        """Idempotently publish a committed rewrite to the catalog, one partition at a time."""
        metadata = layout.rewrites.note(rewrite_path)
        if self._property(_REWRITE_PROPERTY) == basename(rewrite_path):
            for day in metadata["sources"]:
                layout.take_over(rewrite_path, day, metadata)
            return
        registered = set(self.days())
        for day in metadata["sources"]:
            self._relocate(
                day, layout.take_over(rewrite_path, day, metadata), day in registered
            )
        self._set_property(_REWRITE_PROPERTY, basename(rewrite_path))

    def _relocate(self, day: str, location: str, is_registered: bool) -> None:
        alter = f"ALTER TABLE {self.name}"
        if is_registered and _list_data_files(self.spark, location):
            self.spark.sql(
                f"{alter} {_partition_clause(day)} SET LOCATION {_quote_sql_string(location)}"
            )
            return
        if is_registered:
            self.spark.sql(f"{alter} DROP IF EXISTS {_partition_clause(day)}")
        # The partition is new, or a concurrent load wrote to it while it was being dropped.
        if _list_data_files(self.spark, location):
            self._add_days({day: location})

    def _add_days(self, locations: Mapping[str, str]) -> None:
        for batch in batched(locations.items(), _DAYS_PER_STATEMENT):
            clauses = " ".join(
                f"{_partition_clause(day)} LOCATION {_quote_sql_string(path)}"
                for day, path in batch
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")


@dataclass(frozen=True)
class _PartitionLocations:
    """Partition locations of a generation. ``place`` and ``places`` return paths relative to it."""

    spark: SparkSession
    generation: str

    @property
    def rewrites(self) -> Versions:
        return Versions(self.spark, self.path("rewrites"))

    def attempts(self, load_id: str) -> Versions:
        return Versions(self.spark, self.path(f"loads/{validate_load_id(load_id)}"))

    def path(self, relative_path: str) -> str:
        return f"{self.generation}/{relative_path}"

    def rewritten_days(self) -> list[str]:
        return _days_in(self.spark, self.path("rewritten"))

    def places(self, day: str) -> list[str]:
        """Return every relative path a partition has had, with the current one last."""
        rewrites = list_names(
            self.spark, self.path(f"rewritten/{_DAY_PARTITION_PREFIX}{day}")
        )
        return [
            f"days/{_DAY_PARTITION_PREFIX}{day}",
            *(f"rewrites/{name}/{_DAY_PARTITION_PREFIX}{day}" for name in rewrites),
        ]

    def place(self, day: str) -> str:
        return self.places(day)[-1]

    def locations(self) -> dict[str, str]:
        """Return the current location of each non-empty partition, keyed by day."""
        rewritten = {day: self.path(self.place(day)) for day in self.rewritten_days()}
        original_days = set(_days_in(self.spark, self.path("days"))) - rewritten.keys()
        non_empty = {
            day: path
            for day, path in rewritten.items()
            if _list_data_files(self.spark, path)
        }
        return non_empty | {
            day: self.path(f"days/{_DAY_PARTITION_PREFIX}{day}")
            for day in original_days
        }

    def deliver(self, load_id: str) -> dict[str, str]:
        """Move a load's committed files into their partitions and return those locations."""
        attempts, locations = self.attempts(load_id), {}
        for attempt in attempts.committed():
            for day in attempts.note(attempt)["days"]:
                source = f"{attempt}/{_DAY_PARTITION_PREFIX}{day}"
                partition_dir = self.place(day)
                for name in _list_data_files(self.spark, source):
                    new_name = f"{name.removesuffix('.parquet')}{LOAD_SEPARATOR}{load_id}.parquet"
                    move(
                        self.spark,
                        f"{source}/{name}",
                        self.path(f"{partition_dir}/{new_name}"),
                    )
                if partition_dir != (partition_dir := self.place(day)):
                    # A concurrent rewrite relocated the partition and may have missed these files.
                    rewrite_path = self.path(partition_dir.rpartition("/")[0])
                    self.take_over(rewrite_path, day, self.rewrites.note(rewrite_path))
                locations[day] = self.path(partition_dir)
        return locations

    def take_over(self, rewrite_path: str, day: str, metadata: dict) -> str:
        """Switch a partition to a rewrite, carrying over files added since the rewrite read it."""
        make_folder(
            self.spark,
            self.path(
                f"rewritten/{_DAY_PARTITION_PREFIX}{day}/{basename(rewrite_path)}"
            ),
        )
        source = self.path(metadata["sources"][day])
        target = f"{rewrite_path}/{_DAY_PARTITION_PREFIX}{day}"
        for name in set(_list_data_files(self.spark, source)) - set(
            metadata["absorbed"].get(day, ())
        ):
            move(self.spark, f"{source}/{name}", f"{target}/{name}")
        return target


def _with_load_id(events: DataFrame, spec: EventSpec, load_id: str) -> DataFrame:
    return events.select(*spec.schema.names, lit(load_id).alias("load_id"))


def _days_in(spark: SparkSession, folder: str) -> list[str]:
    return [
        name.removeprefix(_DAY_PARTITION_PREFIX)
        for name in list_names(spark, folder)
        if name.startswith(_DAY_PARTITION_PREFIX)
    ]


def _list_data_files(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.startswith("part-")]


def _partition_clause(day: str) -> str:
    return f"PARTITION (event_date = {'NULL' if day == NULL_PARTITION else _quote_sql_string(day)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
