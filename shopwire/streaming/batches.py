"""Run streaming queries that write to their sinks through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopwire.session import configure, settings


def start_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent.

    With an ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without one, it
    processes all available data and terminates.
    """
    configure(stream_df.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams. The batch write jobs are
        # stateless and need it to split skewed keys and size their output files.
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def batch_load_id(batch_df: DataFrame, batch_id: int) -> str:
    """Return the current micro-batch's load ID, stable across retries and unique across queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError(
            "A batch can be named only while its streaming query handles it"
        )
    return f"{query_id}-{batch_id}"
