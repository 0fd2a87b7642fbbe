"""The event types. One spec per type drives routing, validation, table layout and archiving."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

# The normal order lifecycle, in sequence. Other statuses can also occur.
ORDER_STATUS_SEQUENCE = ("pending", "processing", "shipped", "delivered")

# Expected values for a stock movement. Violations are reported but never rejected.
MOVEMENT_REASONS = ("restock", "sale", "return", "damage")
QUANTITY_RANGE = (-100, 100)


def column(name: str, data_type: DataType, description: str) -> StructField:
    """Build a nullable field with ``description`` as its catalog comment."""
    return StructField(name, data_type, metadata={"comment": description})


def record(*fields: StructField) -> StructType:
    return StructType(list(fields))


@dataclass(frozen=True)
class EventSpec:
    """Schema, key columns and table layout for one event type."""

    event_type: str
    description: str
    schema: StructType
    id_column: str
    label_column: str
    time_column: str
    cluster_by: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"{self.event_type}_events"

    @property
    def message_schema(self) -> StructType:
        """The payload schema, without ``event_type`` and ``ingestion_time`` (set by ingestion)."""
        return record(
            *(f for f in self.schema if f.name not in ("event_type", "ingestion_time"))
        )

    def with_column(self, field: StructField) -> EventSpec:
        """Return a copy of this spec with ``field`` appended to the schema."""
        if field.name.lower() in map(str.lower, self.schema.names):
            raise ValueError(f"{self.table} already has a column {field.name}")
        return replace(self, schema=record(*self.schema, field))


_EVENT_TYPE = column("event_type", STRING, "Name of the route that the message took")
_INGESTION_TIME = column(
    "ingestion_time", TIMESTAMP, "When ingestion stamped the message"
)

_ITEM = record(
    column("product_id", STRING, "The product ordered"),
    column("product_name", STRING, "Its name as shown to the customer"),
    column("quantity", BIGINT, "Units ordered"),
    column("price", DOUBLE, "Price paid per unit"),
)
_ADDRESS = record(
    column("street", STRING, "Street and house number"),
    column("city", STRING, "Town or city"),
    column("country", STRING, "Country, as the producer spells it"),
)
_SESSION = record(
    column("session_id", STRING, "The session that the client reported"),
    column("platform", STRING, "Kind of client, such as web or mobile"),
)

ORDERS = EventSpec(
    event_type="order",
    description="One row per status message of an order; each repeats the whole order",
    schema=record(
        _EVENT_TYPE,
        column("order_id", STRING, "The order that the message is about"),
        column(
            "customer_id",
            STRING,
            "Who ordered; usually a user_id of the activity table",
        ),
        column(
            "order_date", TIMESTAMP, "When the customer ordered, whatever the status"
        ),
        column(
            "status",
            STRING,
            "Stage that the order had reached, such as pending or shipped",
        ),
        column("items", ArrayType(_ITEM), "The order lines, in the sequence sent"),
        column("shipping_address", _ADDRESS, "Where the order goes"),
        column(
            "total_amount",
            DOUBLE,
            "Order value as sent; never recomputed from the lines",
        ),
        _INGESTION_TIME,
    ),
    id_column="order_id",
    label_column="status",
    time_column="order_date",
    cluster_by=("status", "customer_id"),
    required=("order_id",),
)

INVENTORY = EventSpec(
    event_type="inventory",
    description="One row per stock movement; their sum is the stock level",
    schema=record(
        _EVENT_TYPE,
        column(
            "inventory_id", STRING, "Id under which the warehouse booked the movement"
        ),
        column("product_id", STRING, "The product that moved"),
        column("warehouse_id", STRING, "The warehouse where it moved"),
        column(
            "quantity_change",
            BIGINT,
            "Units in (positive) or out, normally -100 to 100",
        ),
        column(
            "reason", STRING, "Why it moved, normally restock, sale, return or damage"
        ),
        column("timestamp", TIMESTAMP, "When it moved"),
        _INGESTION_TIME,
    ),
    id_column="inventory_id",
    label_column="reason",
    time_column="timestamp",
    cluster_by=("product_id", "warehouse_id"),
    required=("inventory_id",),
)

ACTIVITY = EventSpec(
    event_type="user_activity",
    description="One row per action of a user in the shop, the basis of engagement reports",
    schema=record(
        _EVENT_TYPE,
        column("user_id", STRING, "Who acted; often unknown before a login"),
        column("activity_type", STRING, "What they did, such as login or view_product"),
        column("ip_address", STRING, "Network address of the client"),
        column("user_agent", STRING, "How the client software names itself"),
        column("timestamp", TIMESTAMP, "When they did it"),
        column("metadata", _SESSION, "The session that the action belongs to"),
        _INGESTION_TIME,
    ),
    id_column="user_id",
    label_column="activity_type",
    time_column="timestamp",
    cluster_by=("user_id", "activity_type"),
)

SPECS = (ORDERS, INVENTORY, ACTIVITY)
EVENT_TYPES = tuple(spec.event_type for spec in SPECS)
