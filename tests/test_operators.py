"""Test that skew-resistant operators match reference implementations and distribute hot keys."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shopwire.functions.times import time_bucket
from shopwire.model import ORDERS
from shopwire.operators.baskets import (
    find_frequent_pairs,
    build_order_baskets,
    count_partners,
)
from shopwire.operators.graph import connected_components
from shopwire.operators.joins import join_many_to_many, join_lookup
from shopwire.operators.orders import current_orders
from shopwire.operators.timeline import (
    compute_hot_key_slices,
    join_as_of,
    with_range_blocks,
    with_adjacent_rows,
    with_running_aggregates,
)
from shopwire.sources.datasets import read_orders
from tests.builders import make_events_df
from tests.comparing import assert_same_rows, get_physical_plan


def apply_reference_window(window_expr: Column) -> Column:
    return window_expr.over(Window.partitionBy("key").orderBy("time", "id"))


@pytest.fixture
def skewed(spark, set_conf) -> DataFrame:
    """Return four days of rows, half of which share one hot key.

    Also disables AQE partition coalescing and automatic broadcast joins.
    """
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    return spark.range(0, 4000, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 51 > 0 THEN string(id % 101) END AS key",
        "timestamp_seconds(pmod(hash(id), 576) * 600 - 86400) AS time",
        "nullif(pmod(hash(id, 1), 9) - 4, 0) AS amount",
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(params=["every key", "hot keys", "no key"])
def slices(request, skewed) -> Column | None:
    if request.param == "hot keys":
        return compute_hot_key_slices(skewed.select("key"), "time")
    return time_bucket("time") if request.param == "every key" else None


def test_slices_only_hot_keys_including_null(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key",
        "timestamp_seconds(id % 86400) AS time",
    )
    sliced_df = df.withColumn("slice", compute_hot_key_slices(df.select("key"), "time"))
    slice_counts_df = (
        sliced_df.dropna(subset="slice").groupBy("key").agg(count_distinct("slice"))
    )
    assert dict(slice_counts_df.collect()) == {-1: 32, None: 32}
    assert compute_hot_key_slices(df.select("id"), "time") is None
    assert compute_hot_key_slices(df.select("key").limit(0), "time") is None


def test_running_aggregates_match_reference_window_and_distribute_hot_key(
    skewed, slices
):
    amount = col("amount")
    result_df = with_running_aggregates(
        skewed,
        ["key"],
        ["time", "id"],
        slices,
        sum=(F.sum, amount),
        low=(F.min, amount),
    )
    expected_cols = {
        "sum": apply_reference_window(F.sum(amount)),
        "low": apply_reference_window(F.min(amount)),
    }
    assert_same_rows(result_df, skewed.withColumns(expected_cols))
    assert slices is None or get_max_partition_fraction(result_df) < 0.25


def test_range_blocks_split_hot_key_without_time_column(skewed):
    blocks_df = with_range_blocks(skewed.drop("time"), "key", "id")
    ranked_df = with_running_aggregates(
        blocks_df, ["key"], ["id"], col("block"), rank=(F.sum, lit(1))
    )
    expected_rank = row_number().over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        ranked_df.drop("block"), skewed.drop("time").withColumn("rank", expected_rank)
    )
    assert blocks_df.groupBy("block").count().agg(F.max("count")).first()[0] < 1000


def test_adjacent_rows_match_lag_and_lead_and_distribute_hot_key(skewed, slices):
    result_df = with_adjacent_rows(skewed, ["key"], ["time", "id"], slices)
    sort_key = struct("time", "id")
    expected_cols = {
        "previous": apply_reference_window(lag(sort_key)),
        "next": apply_reference_window(lead(sort_key)),
    }
    assert_same_rows(result_df, skewed.withColumns(expected_cols))
    assert slices is None or get_max_partition_fraction(result_df) < 0.25


def test_as_of_join_matches_reference_range_join(skewed, slices):
    df = skewed.withColumn("time", when(col("id") % 13 > 0, col("time")))
    probes_df = df.filter("id < 400").drop("amount")
    facts_df = df.filter("id >= 300")
    joined_df = probes_df.alias("p").join(
        facts_df.alias("f"), expr("p.key = f.key AND f.time <= p.time"), "left"
    )
    expected_df = joined_df.groupBy("p.id", "p.key", "p.time").agg(
        F.sum("amount").alias("sum")
    )
    result_df = join_as_of(
        probes_df, facts_df, "key", "time", slices, sum=(F.sum, col("amount"))
    )
    assert_same_rows(result_df, expected_df)


def test_lookup_join_splits_hot_key_when_aggregate_is_not_broadcast(set_conf, skewed):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    expected_count = F.count("*").over(Window.partitionBy("key"))
    assert_same_rows(joined_df, skewed.withColumn("count", expected_count))
    assert "skew=true" in get_physical_plan(joined_df)
    assert get_max_partition_fraction(joined_df) < 0.25


def test_many_to_many_join_distributes_key_skewed_on_both_sides(skewed):
    left_df = skewed.filter("id % 19 = 0").select("key", "amount")
    right_df = skewed.filter("id % 17 = 0").select("key", lit("copy").alias("note"))
    joined_df = join_many_to_many(left_df, right_df, "key", tile=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 0.3
    assert "Generate" not in get_physical_plan(
        join_many_to_many(left_df, right_df, "key")
    )


def test_current_orders_prunes_unused_columns(spark, awkward_data):
    orders_df = read_orders(spark, awkward_data)
    pruned_df = current_orders(orders_df, "order_date")
    assert_same_rows(pruned_df, current_orders(orders_df).select(pruned_df.columns))
    assert "items" not in get_physical_plan(
        pruned_df
    ) and "partial_max" in get_physical_plan(pruned_df)


def test_connected_components_on_long_chain_star_and_ring(spark):
    nodes = random.Random(3).sample(range(9000), 5300)
    chain = nodes[:5000]
    star = nodes[5000:5290]
    ring = nodes[5290:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(ring, ring[1:] + ring),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a INT, b INT"), "a", "b"
    )
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def create_baskets_df(spark, product_lists) -> DataFrame:
    rows = (
        {"order_id": str(n), "items": [{"product_id": product} for product in products]}
        for n, products in enumerate(product_lists)
    )
    return build_order_baskets(make_events_df(spark, ORDERS, *rows))


def test_large_basket_optimization_preserves_pair_and_partner_counts(spark):
    rng = random.Random(5)
    products = [f"p{n:02d}" for n in range(40)]
    basket_sizes = (rng.choice([1, 2, 3, 9, 20]) for _ in range(25))
    product_lists = [sorted(rng.sample(products, size)) for size in basket_sizes]
    product_lists += product_lists[:4]
    pair_counts = Counter(
        pair for basket in product_lists for pair in combinations(basket, 2)
    )

    baskets_df = create_baskets_df(spark, product_lists)
    expected_pairs = [
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    ]
    assert sorted(find_frequent_pairs(baskets_df, 3, small=3).collect()) == sorted(
        expected_pairs
    )
    expected_partner_counts = Counter(
        product for pair in pair_counts for product in pair
    )
    assert (
        dict(count_partners(baskets_df, small=3).collect()) == expected_partner_counts
    )


def test_basket_with_all_products_avoids_pair_explosion(spark):
    all_products = [f"p{n:05d}" for n in range(60_000)]
    baskets_df = create_baskets_df(
        spark, [all_products, all_products[:2], [*all_products[:2], "extra"]]
    )
    assert find_frequent_pairs(baskets_df, 3).collect() == [("p00000", "p00001", 3)]
    counts_df = count_partners(baskets_df).groupBy("partners").count()
    assert dict(counts_df.collect()) == {2: 1, 59_999: 59_998, 60_000: 2}
