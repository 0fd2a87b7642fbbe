"""Live views that count each message exactly once, even if the broker redelivers it.

A redelivery can arrive days later, so message ids cannot be expired. To avoid an unbounded state
store, they are kept in a log partitioned by publish hour. All deliveries of a message share that
hour, so a batch reads only the partitions for its own hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from shopwire.analytics.stock import STOCK_KEY_COLUMNS
from shopwire.functions.aggregates import total
from shopwire.model import EVENT_TYPES, INVENTORY, SPECS
from shopwire.operators.validation import extract_accepted_events, judge_messages
from shopwire.session import cached, staged
from shopwire.sources.loads import HourlyLog
from shopwire.sources.messages import BROKER_CLOCK
from shopwire.sources.state_tables import StateTable
from shopwire.streaming.views import LiveView

_SUM_TYPE = "DECIMAL(38, 0)"


def deduplicate_deliveries(batch: DataFrame, log: HourlyLog, load_id: str) -> DataFrame:
    """Deduplicate a cached or staged batch by ``message_id``, dropping ids logged by other loads.

    The log is first filtered to the batch's ids, so for a small batch it is scanned, not shuffled.
    """
    other_loads = log.near(batch).filter(col("load_id") != load_id)
    seen = other_loads.join(batch.select("message_id").distinct(), "message_id", "semi")
    return batch.dropDuplicates(["message_id"]).join(seen, "message_id", "anti")


class UniqueEvents(LiveView):
    """Deduplicated accepted messages, each a full typed event in a column named after its type."""

    @property
    def log(self) -> HourlyLog:
        events_ddl = ", ".join(
            f"`{s.event_type}` {s.message_schema.simpleString()}" for s in SPECS
        )
        schema = f"message_id BIGINT, event_type STRING, ingestion_time TIMESTAMP, {events_ddl}"
        return HourlyLog(self.spark, f"{self.folder}/events", schema)

    def changes(self, messages: DataFrame) -> DataFrame:
        accepted = judge_messages(messages, BROKER_CLOCK).filter(isnull("reason"))
        return accepted.select(
            "message_id", "event_type", "ingestion_time", *EVENT_TYPES
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        with staged(batch) as events:
            self.log.append(deduplicate_deliveries(events, self.log, load_id), load_id)

    def read(self) -> DataFrame:
        """Return an index of the events; the full records are in ``log``."""
        return self.log.read().select(
            "message_id",
            "event_type",
            coalesce(*(f"{s.event_type}.{s.id_column}" for s in SPECS)).alias(
                "entity_id"
            ),
            coalesce(*(f"{s.event_type}.{s.time_column}" for s in SPECS)).alias(
                "event_time"
            ),
            "ingestion_time",
        )


class StockLevels(LiveView):
    """Stock per product and warehouse, with each streamed movement applied exactly once.

    Sums are stored as 38-digit decimals, so an overflow cannot fail the stream. A stock level reads
    as null while it is outside the BIGINT range.
    """

    @property
    def table(self) -> StateTable:
        schema = f"product_id STRING, warehouse_id STRING, stock {_SUM_TYPE}, streamed_movements BIGINT"
        return StateTable(
            self.spark,
            f"{self.folder}/levels",
            schema,
            tuple(STOCK_KEY_COLUMNS),
            merge=_aggregate_stock_changes,
        )

    @property
    def applied(self) -> HourlyLog:
        schema = "message_id BIGINT, ingestion_time TIMESTAMP"
        return HourlyLog(self.spark, f"{self.folder}/applied", schema)

    def load_history(self, inventory: DataFrame) -> None:
        """Seed the opening stock from stored movements, unless the view is already populated."""
        self.table.seed(_to_stock_changes(inventory, streamed=0))

    def changes(self, messages: DataFrame) -> DataFrame:
        movements = extract_accepted_events(
            messages, INVENTORY, BROKER_CLOCK, "message_id"
        )
        return movements.select(
            "message_id", "ingestion_time", *STOCK_KEY_COLUMNS, "quantity_change"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        with cached(batch), cached(
            deduplicate_deliveries(batch, self.applied, load_id)
        ) as movements:
            self.applied.append(movements, load_id)
            self.table.upsert(_to_stock_changes(movements, streamed=1), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().withColumn("stock", col("stock").try_cast("bigint"))


def _to_stock_changes(movements: DataFrame, streamed: int) -> DataFrame:
    stock = col("quantity_change").cast(_SUM_TYPE).alias("stock")
    return movements.select(
        *STOCK_KEY_COLUMNS, stock, lit(streamed).alias("streamed_movements")
    )


def _aggregate_stock_changes(changes: DataFrame) -> DataFrame:
    measures = ("stock", "streamed_movements")
    return changes.groupBy(*STOCK_KEY_COLUMNS).agg(
        *(total(name).alias(name) for name in measures)
    )
