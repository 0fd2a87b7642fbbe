"""Base class for live views."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopwire.sources.state_tables import StateTable
from shopwire.streaming.batches import start_batches


class LiveView(ABC):
    """A materialized view that is updated incrementally from the message stream.

    Events can arrive days late, so views set no watermark, drop no late data, and timestamp
    messages with their publish time. Results are therefore independent of message order, batch
    boundaries, restarts and retries.

    A view stores its checkpoint and tables in the same ``folder``, because the batch ids in the
    tables are only valid for that checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query from the view's checkpoint; without ``interval``, stop once caught up."""
        checkpoint = f"{self.folder}/checkpoint"
        changes = self.changes(messages)
        return start_batches(
            changes, self.apply, checkpoint, interval, self.output_mode
        )

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all available messages and return the result."""
        self.start(messages).awaitTermination()
        return self.read()

    def fold(self) -> list[str]:
        """Compact the stored batches to keep reads fast, and return the superseded directories.

        Run this daily as a separate job alongside the stream, so it never blocks a micro-batch.
        """
        if self.table is None:
            return []
        self.table.fold()
        return self.table.superseded_folders()

    @property
    def table(self) -> StateTable | None:
        """The keyed state table that the view updates, if it has one."""
        return None

    @abstractmethod
    def changes(self, messages: DataFrame) -> DataFrame:
        """Transform raw messages into the streaming DataFrame whose batches go to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""
