"""Redrive rejected messages after applying safe payload repairs.

The reject log is never modified. A run first records which reject partitions it claims, and then
the outcome of every message. An interrupted run is resumed with the same partitions and load id
before a new run starts, so no recovered event is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from shopwire.model import EVENT_TYPES, EventSpec
from shopwire.operators.layout import collect_distinct_days, repartition_messages
from shopwire.operators.messages import archive_body
from shopwire.operators.repair import repair_payloads
from shopwire.operators.validation import select_accepted_rows, judge_messages
from shopwire.session import run_concurrently, staged
from shopwire.sources.archive import Archive
from shopwire.sources.files import Versions, exists, make_folder
from shopwire.sources.loads import RecordLog, empty_dataframe
from shopwire.sources.warehouse import Warehouse

OUTCOME_SCHEMA = (
    "message_id BIGINT, ingestion_time TIMESTAMP, reason_before STRING, reason_after STRING, "
    "table_name STRING, value BINARY"
)

_REJECT_PARTITION_COLUMNS = ["ingestion_date", "load_id"]
_CLAIMS_SCHEMA = "ingestion_date DATE, load_id STRING, redrive_id STRING"


def redrive_rejects(warehouse: Warehouse, archive: Archive | None = None) -> None:
    """Append rejects that are valid after repair to their tables, preserving ``ingestion_time``.

    Pass ``archive`` to archive them as well; otherwise a later restore would remove them.
    """
    runs = _runs(warehouse)
    _finish_latest_run(warehouse, archive)
    claims = _read_claimed_partitions(warehouse)
    unclaimed = (
        warehouse.rejects.read()
        .select(_REJECT_PARTITION_COLUMNS)
        .distinct()
        .join(claims, _REJECT_PARTITION_COLUMNS, "anti")
    )
    if not unclaimed.isEmpty():
        run_path = runs.draft()
        new_claims = unclaimed.withColumn(
            "redrive_id", lit(_build_redrive_id(run_path))
        )
        claims.unionByName(new_claims).hint("rebalance").write.parquet(
            f"{run_path}/claims"
        )
        runs.commit(run_path)
        _finish_latest_run(warehouse, archive)


def redrive_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each redriven message with its raw payload and target table or new reject reason."""
    return _get_outcome_log(warehouse).read().drop(*_REJECT_PARTITION_COLUMNS)


def get_redrive_ids(warehouse: Warehouse, load_id: str) -> list[str]:
    """Return the load ids under which a load's recovered rejects were stored (normally one)."""
    claims = _read_claimed_partitions(warehouse).filter(col("load_id") == load_id)
    return [row.redrive_id for row in claims.select("redrive_id").distinct().collect()]


def _runs(warehouse: Warehouse) -> Versions:
    return Versions(warehouse.spark, f"{warehouse.root}/redrives")


def _get_outcome_log(warehouse: Warehouse) -> RecordLog:
    return RecordLog(
        warehouse.spark, f"{warehouse.root}/redrive_outcomes", OUTCOME_SCHEMA
    )


def _build_redrive_id(run_path: str) -> str:
    return f"redrive-{basename(run_path)}"


def _read_claimed_partitions(warehouse: Warehouse) -> DataFrame:
    """Read the reject log partitions claimed by any run. The latest run lists all of them."""
    if run_path := _runs(warehouse).latest():
        return warehouse.spark.read.schema(_CLAIMS_SCHEMA).parquet(f"{run_path}/claims")
    return empty_dataframe(warehouse.spark, _CLAIMS_SCHEMA)


def _finish_latest_run(warehouse: Warehouse, archive: Archive | None) -> None:
    spark = warehouse.spark
    run_path = _runs(warehouse).latest()
    if run_path is None or exists(spark, f"{run_path}/finished"):
        return
    load_id = _build_redrive_id(run_path)
    claims = _read_claimed_partitions(warehouse).filter(col("redrive_id") == load_id)
    rejects = warehouse.rejects.read(collect_distinct_days(claims, "ingestion_date"))
    warehouse.create_missing_tables()
    specs = warehouse.stored_specs()
    claimed_rejects = repartition_messages(
        rejects.join(claims, _REJECT_PARTITION_COLUMNS, "semi")
    )
    with staged(_revalidate_rejects(claimed_rejects, specs)) as classified:
        loads = [
            (warehouse.table(spec), select_accepted_rows(classified, spec))
            for spec in specs
        ]
        if archive is not None:
            loads.append((archive, classified.filter(isnull("reason"))))
        run_concurrently(
            spark, [partial(sink.append, df, load_id) for sink, df in loads]
        )
        _get_outcome_log(warehouse).append(
            classified.withColumnRenamed("reason", "reason_after"), load_id
        )
    make_folder(spark, f"{run_path}/finished")


def _revalidate_rejects(rejects: DataFrame, specs: Sequence[EventSpec]) -> DataFrame:
    originals = rejects.select(
        "message_id",
        "ingestion_time",
        "value",
        col("value").alias("original"),
        col("reason").alias("reason_before"),
    )
    is_accepted = isnull("reason")
    table_name = coalesce(
        *(when(col("event_type") == s.event_type, s.table) for s in specs)
    )
    return judge_messages(repair_payloads(originals), "ingestion_time", specs).select(
        "message_id",
        "ingestion_time",
        "reason_before",
        "reason",
        when(is_accepted, table_name).alias("table_name"),
        col("original").alias("value"),
        "event_type",
        when(is_accepted, archive_body()).alias("body"),
        *EVENT_TYPES,
    )
