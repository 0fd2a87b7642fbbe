"""Keyed result tables that are updated incrementally, one batch at a time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import StructType

from shopwire.operators.joins import join_lookup
from shopwire.session import configure
from shopwire.sources.files import Versions, list_names
from shopwire.sources.loads import empty_dataframe, with_dynamic_overwrite


@dataclass(frozen=True)
class StateTable:
    """A keyed merge-on-read table: a base snapshot plus a change log, since Parquet has no MERGE.

    Each batch writes only changed rows to its own partition, so update cost scales with the batch
    rather than the table, and a retry overwrites only its own output. Reads merge only the changed
    keys. ``fold`` runs as a separate job to compact the change log into the base snapshot.

    ``partition_by`` lists key columns for partition pruning. By default the latest row per key is
    kept; set ``merge`` to combine a key's rows with an aggregation instead, such as a sum.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        return self._bases.latest() is not None or bool(self.batches())

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists."""
        if not self.exists():
            self._write_base(self._merged(df), folded_before=0)

    def upsert(
        self, changes_df: DataFrame, batch_id: int, remove: Column | None = None
    ) -> None:
        """Write one batch of rows to the change log.

        Without ``merge``, keys must be unique, and rows that match ``remove`` delete their key.
        """
        if self.merge and remove is not None:
            raise ValueError("Keys cannot be removed from a table that merges its rows")
        is_removed = lit(False) if remove is None else coalesce(remove, lit(False))
        log_df = self._merged(changes_df).select(
            *self._columns, is_removed.alias("removed")
        )
        batch_df = log_df.hint("rebalance", *self.partition_by).withColumn(
            "batch", lit(batch_id)
        )
        with_dynamic_overwrite(
            batch_df.write.partitionBy("batch", *self.partition_by)
        ).parquet(self._changes)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to batch ``before`` even if it already ran.

        ``matching`` holds distinct values of a subset of the key columns to filter the read by.
        """

        def filter_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if matching is None
                else join_lookup(df, matching, matching.columns, "semi")
            )

        base_path = self._bases.latest()
        log_df = filter_keys(self.changes(self._folded_before(base_path), before))
        if base_path is None:
            return self._resolved(log_df)
        snapshot_df = configure(self.spark).read.schema(self.schema).parquet(base_path)
        base_df = filter_keys(snapshot_df).select(*self._columns)
        changed_keys_df = log_df.select(*self.keys)
        if self.merge:
            log_df = join_lookup(base_df, changed_keys_df, self.keys, "semi").union(
                log_df.select(*self._columns)
            )
        return join_lookup(base_df, changed_keys_df, self.keys, "anti").union(
            self._resolved(log_df)
        )

    def changes(self, since: int, before: int | None = None) -> DataFrame:
        """Read a batch range's changes, with ``removed`` and ``batch``, listing only its files."""
        schema = f"{self.schema}, removed BOOLEAN, batch BIGINT"
        batch_ids = [
            n for n in self.batches() if n >= since and (before is None or n < before)
        ]
        if not batch_ids:
            return empty_dataframe(self.spark, schema)
        reader = (
            configure(self.spark).read.schema(schema).option("basePath", self._changes)
        )
        return reader.parquet(*map(self._batch_folder, batch_ids))

    def batches(self) -> list[int]:
        name_parts = (
            name.partition("=") for name in list_names(self.spark, self._changes)
        )
        return sorted(
            int(batch_id) for column, _, batch_id in name_parts if column == "batch"
        )

    def fold(self) -> None:
        """Compact changes into a new base snapshot to keep reads fast. Concurrent writes are safe.

        The latest batch is excluded because it may still be retried.
        """
        batch_ids = self.batches()
        folded_before = self._folded_before(self._bases.latest())
        if any(batch_id >= folded_before for batch_id in batch_ids[:-1]):
            self._write_base(
                self.read(before=batch_ids[-1]), folded_before=batch_ids[-1]
            )

    def superseded_folders(self) -> list[str]:
        """List directories that new queries no longer read and a retention policy can expire."""
        folded_before = self._folded_before(self._bases.latest())
        compacted = [
            self._batch_folder(batch)
            for batch in self.batches()
            if batch < folded_before
        ]
        return self._bases.committed()[:-1] + compacted

    @property
    def _bases(self) -> Versions:
        return Versions(self.spark, f"{self.path}/bases")

    @property
    def _changes(self) -> str:
        return f"{self.path}/changes"

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._changes}/batch={batch_id}"

    def _folded_before(self, base_path: str | None) -> int:
        return self._bases.note(base_path)["folded_before"] if base_path else 0

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df.select(*self._columns)) if self.merge else df

    def _resolved(self, df: DataFrame) -> DataFrame:
        return (self._merged(df) if self.merge else self._written_last(df)).select(
            *self._columns
        )

    def _written_last(self, log_df: DataFrame) -> DataFrame:
        values = struct(
            *(name for name in self._columns if name not in self.keys), "removed"
        )
        latest_df = log_df.groupBy(*self.keys).agg(max_by(values, "batch").alias("row"))
        return latest_df.select(*self.keys, "row.*").filter(~col("removed"))

    def _write_base(self, df: DataFrame, folded_before: int) -> None:
        base_path = self._bases.draft()
        rebalanced_df = df.select(*self._columns).hint("rebalance", *self.partition_by)
        rebalanced_df.write.partitionBy(list(self.partition_by)).parquet(base_path)
        self._bases.commit(base_path, folded_before=folded_before)
