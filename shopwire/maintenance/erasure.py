"""Erase user data from the activity table, the order table and the archive.

After erasure, no query, replay or restore returns the users' data. As with any rewrite, superseded
files remain in storage with the original values: erasure is complete only once the operator has
permanently deleted each store's ``superseded_folders``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    parse_json,
    sequence,
    to_date,
    transform,
    when,
)

from shopwire.functions.json_values import as_string, is_present, serialize_with_field
from shopwire.model import ACTIVITY, ORDERS
from shopwire.operators.joins import join_lookup
from shopwire.operators.layout import collect_distinct_days
from shopwire.operators.messages import (
    parse_messages,
    get_document_field,
    with_columns_once,
)
from shopwire.operators.reshape import union_by_name
from shopwire.session import materialize, run_concurrently, staged
from shopwire.sources.event_tables import EventTable, day_name
from shopwire.sources.exports import parse_date_from_path
from shopwire.sources.files import Versions
from shopwire.sources.warehouse import Warehouse

ARCHIVE_STORE = "event_archive"

_PII_COLUMNS = ("customer_id", "shipping_address")
_REDACTED_ORDERS_SCHEMA = "order_id STRING, _is_found BOOLEAN"

# Callback that writes the archive, given all retained files and the ingestion dates that changed.
type ReplaceFiles = Callable[[DataFrame, set[str | None]], None]


def erase_users(
    user_ids: DataFrame,
    warehouse: Warehouse,
    archive_files: DataFrame,
    replace_files: ReplaceFiles,
) -> DataFrame:
    """Delete the users' records and redact the customer ID and shipping address from their orders.

    ``user_ids`` is a single-column DataFrame of any size. IDs are matched exactly and nulls are
    ignored. ``archive_files`` is the full archive, with ``path`` and ``body`` columns. Only a
    payload's top-level string fields are matched; a payload that is not a JSON object is deleted
    if it contains an ID as a substring. An order belongs to a user if any of its records, in any
    store, has that user as its ``customer_id``.

    Only affected date partitions are rewritten. The order IDs are persisted before any rewrite, so
    retrying an interrupted run produces the same final state. Returns the ``deleted`` and
    ``redacted`` record counts per ``store`` and ``ingestion_date``.
    """
    activity = warehouse.table(ACTIVITY)
    orders = warehouse.table(ORDERS)
    for table in (activity, orders):
        table.create_if_needed()
    distinct_ids = user_ids.toDF("id").dropna().distinct()
    with (
        staged(distinct_ids) as users,
        staged(_parse_event_files(archive_files)) as payloads,
    ):
        marker = _ErasureMarker(
            users, _record_redacted_orders(warehouse, users, [orders.read(), payloads])
        )
        jobs = [
            partial(_erase_rows, activity, marker.mark_activity),
            partial(_erase_rows, orders, marker.mark_orders, _PII_COLUMNS),
            partial(_erase_payloads, marker.mark_bodies(payloads), replace_files),
        ]
        counts = union_by_name(run_concurrently(warehouse.spark, jobs))
    agg_exprs = [F.sum(name).alias(name) for name in ("deleted", "redacted")]
    return counts.groupBy("store", "ingestion_date").agg(*agg_exprs)


@dataclass(frozen=True)
class _ErasureMarker:
    """Adds ``_deleted`` and ``_redacted`` flags to each record."""

    users: DataFrame
    orders: DataFrame

    def mark_activity(self, df: DataFrame) -> DataFrame:
        return self._naming_user(df, "user_id", "_deleted").withColumn(
            "_redacted", lit(False)
        )

    def mark_orders(self, df: DataFrame) -> DataFrame:
        has_pii = isnotnull("customer_id") | isnotnull("shipping_address")
        return self._with_redacted(df.withColumn("_deleted", lit(False)), has_pii)

    def mark_bodies(self, payloads: DataFrame) -> DataFrame:
        matched_paths = materialize(
            _find_paths_containing_ids(payloads.filter("is_damaged"), self.users)
        )
        with_user_flag = self._naming_user(payloads, "user_id", "_is_user")
        with_match_flags = _flag_matches(
            with_user_flag, matched_paths, "path", "_mentions"
        )
        marked = with_match_flags.withColumn(
            "_deleted", col("_is_user") | col("_mentions")
        )
        return self._with_redacted(marked, col("is_personal"))

    def _naming_user(self, df: DataFrame, join_key: str, flag_column: str) -> DataFrame:
        return _flag_matches(df, self.users.toDF(join_key), join_key, flag_column)

    def _with_redacted(self, df: DataFrame, has_pii: Column) -> DataFrame:
        with_customer_flag = self._naming_user(df, "customer_id", "_is_customer")
        # For orders matched only by a previous run, skip records that are already redacted.
        matches_order = isnotnull("_is_found") & (col("_is_found") | has_pii)
        should_redact = ~col("_deleted") & (col("_is_customer") | matches_order)
        return join_lookup(with_customer_flag, self.orders, ["order_id"]).withColumn(
            "_redacted", should_redact
        )


def _flag_matches(
    df: DataFrame, lookup: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    joined = join_lookup(df, lookup.withColumn(flag_column, lit(True)), [join_key])
    return joined.withColumn(flag_column, isnotnull(flag_column))


def _parse_event_files(files: DataFrame) -> DataFrame:
    has_customer, has_address = (
        is_present(get_document_field(key)) for key in _PII_COLUMNS
    )
    return parse_messages(files.select("path", col("body").alias("value"))).select(
        "path",
        col("value").alias("body"),
        parse_date_from_path(),
        isnotnull("error").alias("is_damaged"),
        (has_customer | has_address).alias("is_personal"),
        *(
            as_string(get_document_field(key)).alias(key)
            for key in ("user_id", "customer_id", "order_id")
        ),
    )


def _find_paths_containing_ids(payloads: DataFrame, users: DataFrame) -> DataFrame:
    """Return the paths of payloads that contain a user ID, by joining on ID-length byte n-grams."""
    ids = users.select(col("id").cast("binary").alias("stretch"))
    id_lengths = ids.agg(collect_set(length("stretch"))).first()[0]
    id_length = explode(lit(id_lengths).cast("array<int>")).alias("width")
    with_id_length = payloads.select(
        "path", col("body").cast("binary").alias("bytes"), id_length
    )
    start_positions = sequence(lit(1), length("bytes") - col("width") + 1)
    ngrams = transform(
        start_positions, lambda start: col("bytes").substr(start, col("width"))
    )
    exploded = with_id_length.filter("width <= length(bytes)").withColumn(
        "stretch", explode(ngrams)
    )
    return exploded.join(ids, "stretch", "left_semi").select("path").distinct()


def _record_redacted_orders(
    warehouse: Warehouse, users: DataFrame, source_dfs: list[DataFrame]
) -> DataFrame:
    """Merge the users' order IDs into the persisted list of redacted orders and return the list.

    The list contains no user IDs.
    """
    version_store = Versions(warehouse.spark, f"{warehouse.root}/redacted_orders")
    reader = warehouse.spark.read.schema(_REDACTED_ORDERS_SCHEMA)
    customer_orders = union_by_name(
        df.select("order_id", "customer_id").dropna() for df in source_dfs
    )
    matched_orders = customer_orders.join(
        users.toDF("customer_id"), "customer_id", "left_semi"
    )
    orders = matched_orders.select("order_id", lit(True).alias("_is_found"))
    if previous_path := version_store.latest():
        orders = orders.union(
            reader.parquet(previous_path).withColumn("_is_found", lit(False))
        )
    draft_path = version_store.draft()
    orders.groupBy("order_id").agg(
        bool_or("_is_found").alias("_is_found")
    ).write.parquet(draft_path)
    version_store.commit(draft_path)
    return reader.parquet(draft_path)


def _erase_rows(
    table: EventTable,
    mark: Callable[[DataFrame], DataFrame],
    blanked: tuple[str, ...] = (),
) -> DataFrame:
    def apply_erasure(df: DataFrame, _: tuple[str, ...]) -> DataFrame:
        redaction_exprs = {name: when(~col("_redacted"), col(name)) for name in blanked}
        return (
            mark(df)
            .filter("NOT _deleted")
            .withColumns(redaction_exprs)
            .select(*df.columns)
        )

    marked = mark(table.read()).withColumn("ingestion_date", to_date("ingestion_time"))
    counts = _count_erasure_actions(
        marked, table.spec.table, "ingestion_date", "event_date"
    )
    table.rewrite(map(day_name, _get_changed_days(counts, "event_date")), apply_erasure)
    return counts


def _erase_payloads(marked: DataFrame, replace_files: ReplaceFiles) -> DataFrame:
    counts = _count_erasure_actions(marked, ARCHIVE_STORE, "ingestion_date")
    retained_files = marked.filter("NOT _deleted").select("path", "body", "_redacted")
    for key in _PII_COLUMNS:
        redacted_body = serialize_with_field(col("body"), key, parse_json(lit("null")))
        body = when(col("_redacted"), redacted_body).otherwise(col("body"))
        retained_files = with_columns_once(retained_files, {"body": body})
    replace_files(
        retained_files.select("path", "body"),
        _get_changed_days(counts, "ingestion_date"),
    )
    return counts


def _count_erasure_actions(marked: DataFrame, store: str, *days: str) -> DataFrame:
    agg_exprs = [count_if(f"_{name}").alias(name) for name in ("deleted", "redacted")]
    return materialize(
        marked.groupBy(*days).agg(*agg_exprs).withColumn("store", lit(store))
    )


def _get_changed_days(counts: DataFrame, date_column: str) -> set[str | None]:
    return collect_distinct_days(counts.filter("deleted + redacted > 0"), date_column)
