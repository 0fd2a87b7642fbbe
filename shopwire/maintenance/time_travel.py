"""Read point-in-time snapshots of a table.

Ingestion is append-only, so a snapshot is a filter on ``ingestion_time``. It cannot show rows that
were later deleted or updated manually; use ``recovery`` to restore those from the archive.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, when

from shopwire.functions.times import WEEK, utc
from shopwire.operators.orders import select_order_overview, sequence_key


def table_as_of(
    table: DataFrame,
    as_of: datetime,
    now: datetime | None = None,
    retention: timedelta = WEEK,
) -> DataFrame:
    """Return rows ingested at or before ``as_of``, which must be within ``retention`` of now."""
    as_of = utc(as_of)
    now = utc(now or datetime.now(UTC))
    if as_of > now:
        raise ValueError(f"{as_of} lies in the future")
    if as_of < now - retention:
        raise ValueError(
            f"{as_of} is over {retention} ago; scan the archive for older history"
        )
    return table.filter(col("ingestion_time") <= as_of)


def query_snapshots(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    snapshots: Mapping[str, tuple[str, datetime]],
    now: datetime | None = None,
) -> DataFrame:
    """Register current tables and historical snapshots as temp views, then run a SQL statement.

    ``snapshots`` maps each extra view name to a table and a timestamp within the last week, so a
    statement can compare any number of them. If ``now`` is given, the current tables are read as of
    that time.
    """
    if name_conflicts := snapshots.keys() & tables.keys():
        raise ValueError(
            f"{min(name_conflicts)} names the present table; give the snapshot another name"
        )
    if unknown := {table for table, _ in snapshots.values()} - tables.keys():
        raise ValueError(
            f"There is no table {min(unknown)}; choose from {sorted(tables)}"
        )
    views = {
        name: table_as_of(df, now, now) if now else df for name, df in tables.items()
    }
    for name, (table, as_of) in snapshots.items():
        views[name] = table_as_of(tables[table], as_of, now)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def snapshot_diff(orders: DataFrame, earlier: datetime, later: datetime) -> DataFrame:
    """Return the changes between two order snapshots as ``removed`` and ``added`` rows.

    A new order produces one row, an updated order two, and an unchanged resend none. Both states
    of an order are computed in a single aggregation to avoid a join.
    """

    def state_at(as_of: datetime) -> Column:
        return F.max(when(col("ingestion_time") <= utc(as_of), sequence_key()))

    def drop_ingestion_time(state_column: str) -> Column:
        return col(state_column).dropFields("ingestion_time")

    changes = (
        orders.filter(col("ingestion_time") <= max(utc(earlier), utc(later)))
        .groupBy("order_id")
        .agg(state_at(earlier).alias("removed"), state_at(later).alias("added"))
        .filter(
            ~equal_null(drop_ingestion_time("removed"), drop_ingestion_time("added"))
        )
        .unpivot("order_id", ["removed", "added"], "change", "row")
        .filter(isnotnull("row"))
    )
    return select_order_overview(
        changes.select("change", "order_id", "row.*"), "change"
    )
