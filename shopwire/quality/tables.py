"""Data quality checks that validate stored values against the data model's constraints."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shopwire.functions.aggregates import total
from shopwire.model import (
    MOVEMENT_REASONS,
    ORDER_STATUS_SEQUENCE,
    QUANTITY_RANGE,
    STRING,
    EventSpec,
)
from shopwire.operators.bags import count_copies
from shopwire.operators.joins import join_lookup
from shopwire.operators.orders import current_orders, item_count, order_status_rank
from shopwire.operators.reshape import fill_with_zeros, report_per_table, union_by_name
from shopwire.session import materialize, use_small_tasks

# Totals within half a cent are treated as equal.
AMOUNT_TOLERANCE = 0.005

# Columns that should be identical across all status messages of an order.
ORDER_TERMS = ("customer_id", "order_date", "items", "shipping_address", "total_amount")

# The free-text fields that reports group by, per event type.
LABEL_FIELDS = {
    "order": ("status", "shipping_address.country"),
    "inventory": ("reason",),
    "user_activity": ("activity_type", "metadata.platform"),
}

# Even if all are distinct, this many short values take only a few hundred megabytes to count.
_VALUES_PER_TASK = 4_000_000


def check_value_domains(inventory: DataFrame) -> DataFrame:
    """Flag movements with a quantity or reason outside its domain. Nulls are not violations."""
    violations = {
        "quantity_out_of_range": ~col("quantity_change").between(*QUANTITY_RANGE),
        "reason_unlisted": ~col("reason").isin(*MOVEMENT_REASONS),
    }
    return (
        inventory.drop("event_type")
        .withColumns(violations)
        .fillna(False, list(violations))
    )


def profile_tables(tables: Mapping[EventSpec, DataFrame]) -> DataFrame:
    """Count the values, nulls, empty strings and exact distinct values of every scalar field.

    Tasks hold their distinct values in memory, so each reads just one field of a small split.
    Larger tables get more tasks rather than larger ones.
    """
    labels, field_dfs, value_count = [], [], 0
    for spec, events in tables.items():
        for array_name, fields in _group_scalar_fields(spec).items():
            rows = (
                events.select(explode(array_name).alias(array_name))
                if array_name
                else events
            )
            value_count += rows.count() * len(fields)
            for name, data_type in fields.items():
                value = col(name).alias(data_type.simpleString())
                field_dfs.append(rows.select(lit(len(labels)).alias("id"), value))
                table = lit(spec.table).alias("table_name")
                labels.append(struct(table, lit(name).alias("field")))

    values = union_by_name(field_dfs)
    spark = values.sparkSession
    field_ids = spark.range(len(labels)).toDF("id")
    with use_small_tasks(spark, value_count // _VALUES_PER_TASK):
        profiles = materialize(fill_with_zeros(_count_values(values), field_ids))
    labelled = profiles.withColumn("label", array(*labels)[col("id").cast("int")])
    return labelled.select("label.*", *profiles.drop("id").columns)


def check_relationships(
    orders: DataFrame, inventory: DataFrame, activity: DataFrame
) -> DataFrame:
    """Check referential integrity by counting orphaned source keys and rows per relationship."""
    ordered_products = orders.select(explode("items.product_id"))
    relationships = {
        "customer_to_user": (orders.select("customer_id"), activity.select("user_id")),
        "order_to_inventory": (
            orders.select("order_id"),
            inventory.select("inventory_id"),
        ),
        "product_to_order_item": (inventory.select("product_id"), ordered_products),
    }
    return union_by_name(
        _count_orphans(name, source, target)
        for name, (source, target) in relationships.items()
    )


def order_total_audit(orders: DataFrame) -> DataFrame:
    """Return orders whose total does not match the sum of their items or cannot be checked."""
    items_sum = aggregate(
        "items", lit(0.0), lambda acc, item: acc + item.quantity * item.price
    )
    items_total = when(item_count() > 0, items_sum)
    difference = F.abs(col("total_amount") - col("items_total"))
    finding = (
        when(item_count() == 0, "no_items")
        .when(isnull(difference), "incomplete")
        .when(difference > AMOUNT_TOLERANCE, "mismatch")
    )
    return (
        current_orders(orders, "total_amount", "items")
        .withColumn("items_total", items_total)
        .select("order_id", finding.alias("finding"), "total_amount", "items_total")
        .filter(isnotnull("finding"))
    )


def order_status_regressions(orders: DataFrame) -> DataFrame:
    """Return status messages that arrived after a higher-ranked one and may mask order progress.

    Only the first timestamp of each status is needed, so an order's history fits one narrow row.
    """
    status = col("status")
    ingestion_time = col("ingestion_time")
    updates = (
        orders.filter(status.isin(*ORDER_STATUS_SEQUENCE))
        .select("order_id", status, ingestion_time)
        .distinct()
    )
    first_seen = (
        updates.groupBy("order_id")
        .pivot("status", list(ORDER_STATUS_SEQUENCE))
        .agg(F.min(ingestion_time))
    )

    def detect_regression_from(rank: int, name: str) -> Column:
        reached = struct(
            lit(name).alias("reached_status"), col(name).alias("reached_at")
        )
        return when(
            (order_status_rank() < rank) & (col(name) < ingestion_time), reached
        )

    regressions = [
        detect_regression_from(rank, name)
        for rank, name in enumerate(ORDER_STATUS_SEQUENCE, 1)
    ]
    return (
        join_lookup(updates, first_seen, ["order_id"], "inner")
        .withColumn("reached", coalesce(*reversed(regressions)))
        .filter(isnotnull("reached"))
        .select(*updates.columns, "reached.*")
    )


def order_amendments(orders: DataFrame) -> DataFrame:
    """Return orders whose ``ORDER_TERMS`` differ across messages, with a change flag per column."""

    def has_changed(name: str) -> Column:
        # Wrap the value in a struct so that min and max don't skip nulls.
        return F.min(struct(name)) != F.max(struct(name))

    flags = {f"{name}_changed": has_changed(name) for name in ORDER_TERMS}
    flagged_orders = orders.groupBy("order_id").agg(
        count("*").alias("messages"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    return flagged_orders.filter(greatest(*flags))


def label_spellings(tables: Mapping[EventSpec, DataFrame]) -> DataFrame:
    """Return labels that are spelling variants of a more frequent label.

    Variants differ only in case, Unicode form, whitespace, dashes or underscores. Reports compare
    strings exactly, so they miss these rows or group them separately.
    """

    def extract_labels(events: DataFrame, spec: EventSpec) -> DataFrame:
        fields = list(LABEL_FIELDS[spec.event_type])
        values = map_from_arrays(lit(fields), array(*fields))
        return events.select(explode(values).alias("field", "spelling")).dropna()

    grouped = report_per_table(tables, extract_labels).groupBy(
        "table_name", "field", "spelling"
    )
    normalized = collate(regexp_replace("spelling", r"[ \t\n\r_-]", ""), "UNICODE_CI")
    label_window = Window.partitionBy("table_name", "field", normalized)
    by_frequency = label_window.orderBy(desc("row_count"), "spelling")
    most_common = {
        f"usual_{name}": first(name).over(by_frequency)
        for name in ("spelling", "row_count")
    }
    spelling_counts = grouped.agg(count("*").alias("row_count")).withColumns(
        most_common
    )
    return spelling_counts.filter("spelling != usual_spelling")


def _group_scalar_fields(spec: EventSpec) -> dict[str | None, dict[str, DataType]]:
    """Group dotted field names and types by their parent array column (None if there is none)."""
    fields: dict[str | None, dict[str, DataType]] = {None: {}}
    for column in spec.schema:
        name, data_type = column.name, column.dataType
        if isinstance(data_type, ArrayType):
            fields[name] = {
                f"{name}.{f.name}": f.dataType for f in data_type.elementType
            }
        elif isinstance(data_type, StructType):
            fields[None] |= {f"{name}.{f.name}": f.dataType for f in data_type}
        else:
            fields[None][name] = data_type
    return fields


def _count_values(values: DataFrame) -> DataFrame:
    """Compute partial counts per field and distinct value. The input has a column per data type."""
    type_columns = values.drop("id").columns
    occurrences = col("count")
    is_null = reduce(operator.and_, map(isnull, type_columns))
    value_counts = values.groupBy("id", *type_columns).count()
    return value_counts.select(
        "id",
        occurrences.alias("value_count"),
        when(is_null, occurrences).alias("null_count"),
        when(col(STRING.simpleString()) == "", occurrences).alias("empty_count"),
        (~is_null).cast("bigint").alias("distinct_count"),
    )


def _count_orphans(
    relationship: str, source: DataFrame, target: DataFrame
) -> DataFrame:
    key_counts = count_copies(source.toDF("key"), target.toDF("key")).filter(
        "in_left > 0"
    )
    is_orphan = isnotnull("key") & (col("in_right") == 0)
    return key_counts.agg(
        lit(relationship).alias("relationship"),
        total("in_left").alias("source_rows"),
        total("in_left", isnull("key")).alias("null_rows"),
        count("key").alias("source_keys"),
        count_if(is_orphan).alias("orphan_keys"),
        total("in_left", is_orphan).alias("orphan_rows"),
    )
