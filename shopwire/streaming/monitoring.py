"""A live view of message stream health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from shopwire.functions.times import hour_start
from shopwire.operators.messages import PARSE_ERRORS, screen_messages
from shopwire.operators.validation import (
    MISSING_REQUIRED,
    TYPE_MISMATCH,
    UNROUTED,
    validate,
)
from shopwire.sources.messages import BROKER_CLOCK
from shopwire.sources.state_tables import StateTable
from shopwire.streaming.views import LiveView


class ErrorRate(LiveView):
    """Delivery and reject counts per publish hour, with an alert on a high reject rate."""

    output_mode = "update"
    alert_above = 0.1
    min_messages = 20

    @property
    def table(self) -> StateTable:
        schema = (
            "window_start TIMESTAMP, messages BIGINT, invalid BIGINT, unrouted BIGINT, "
            "unfit BIGINT, reject_rate DOUBLE, alert BOOLEAN"
        )
        return StateTable(
            self.spark, f"{self.folder}/hours", schema, keys=("window_start",)
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        reason = col("reason")
        delivery_count = count("*")
        reject_rate = count(reason) / delivery_count
        alert = (delivery_count >= self.min_messages) & (reject_rate > self.alert_above)
        return (
            validate(screen_messages(messages))
            .groupBy(hour_start(BROKER_CLOCK).alias("window_start"))
            .agg(
                delivery_count.alias("messages"),
                count_if(reason.isin(*PARSE_ERRORS)).alias("invalid"),
                count_if(reason == UNROUTED).alias("unrouted"),
                count_if(reason.isin(TYPE_MISMATCH, MISSING_REQUIRED)).alias("unfit"),
                reject_rate.alias("reject_rate"),
                alert.alias("alert"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
