"""Recommend products that a customer has not bought yet.

Customers are clustered by label propagation over the customer-product graph (Raghavan et al.,
"Near linear time algorithm to detect community structures in large-scale networks", 2007), then
recommended their group's top products. No step generates product pairs or customer pairs, so the
cost is linear in the number of purchases, even for hot keys like the guest account or best seller.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shopwire.functions.times import in_range
from shopwire.operators.bags import count_up_to
from shopwire.operators.joins import join_lookup
from shopwire.operators.reshape import union_by_name
from shopwire.operators.timeline import with_range_blocks, with_running_aggregates
from shopwire.session import materialize

# Products bought by more than this share of customers are too common to be useful group seeds.
STAPLE_SHARE = 0.1
# Groups merge with every iteration, so too many iterations would collapse them into one.
ITERATIONS = 2

_PURCHASE_KEY = ["customer_id", "product_id"]


def recommend_products(
    orders: DataFrame, cutoff: datetime, count: int = 10
) -> DataFrame:
    """Recommend ``count`` new products per customer, based on orders ingested before ``cutoff``.

    Top products in the customer's group score above 1. Globally popular products are the fallback
    and score 1 or less, so a list is short only if the customer has bought nearly everything.
    """
    purchases = _get_distinct_purchases(
        orders.filter(in_range("ingestion_time", end=cutoff))
    )
    customers = materialize(_cluster_customers(purchases))
    rankings = _rank_products_by_group(
        join_lookup(purchases, customers.drop("owned"), ["customer_id"], "inner")
    )

    # At most ``owned`` ranked products are already purchased, so the top ``owned + count`` suffice.
    ranks = count_up_to(
        customers.withColumn("depth", col("owned") + count), "depth", "rank"
    )
    group_ranks = ranks.withColumn("group", explode(array("group", lit(None))))
    score = isnotnull("group").cast("int") + 1 / col("rank")
    candidates = join_lookup(group_ranks, rankings, ["group", "rank"], "inner").select(
        *_PURCHASE_KEY, score.alias("score")
    )

    score_window = Window.partitionBy("customer_id").orderBy(desc("score"))
    return (
        union_by_name(
            [candidates, purchases.select(*_PURCHASE_KEY, lit(True).alias("is_owned"))]
        )
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(isnull("is_owned"))
        .withColumn("suggestion_no", row_number().over(score_window))
        .filter(col("suggestion_no") <= count)
        .select("customer_id", "suggestion_no", "product_id", "score")
    )


def _get_distinct_purchases(orders: DataFrame) -> DataFrame:
    """Return distinct purchases with counts per customer (``owned``) and product (``buyers``)."""
    order_lines = orders.select(
        "customer_id", explode("items.product_id").alias("product_id")
    )
    pairs = order_lines.dropna().distinct()
    product_counts = pairs.groupBy("customer_id").agg(F.count("*").alias("owned"))
    buyer_counts = pairs.groupBy("product_id").agg(F.count("*").alias("buyers"))
    return materialize(
        join_lookup(
            join_lookup(pairs, buyer_counts, ["product_id"]),
            product_counts,
            ["customer_id"],
        )
    )


def _cluster_customers(purchases: DataFrame) -> DataFrame:
    """Assign each customer a ``group``, identified by the hash of its seed product.

    A customer starts in the group of their most popular product. Each iteration then assigns
    products by a weighted vote of their buyers, and customers by a vote of their products.
    """
    num_customers = purchases.agg(count_distinct("customer_id")).first()[0]
    popularity = when(col("buyers") <= num_customers * STAPLE_SHARE, col("buyers"))
    seeds = purchases.withColumns(
        {"group": xxhash64("product_id"), "votes": popularity}
    )
    assignments = _select_top_voted_group(seeds, "customer_id", "owned")
    for _ in range(ITERATIONS):
        by_buyer = join_lookup(
            purchases, assignments.drop("owned"), ["customer_id"], "inner"
        )
        votes = by_buyer.groupBy("product_id", "group").agg(
            F.sum(_purchase_weight()).alias("votes")
        )
        by_product = join_lookup(
            purchases,
            _select_top_voted_group(votes, "product_id"),
            ["product_id"],
            "inner",
        )
        votes = by_product.groupBy("customer_id", "owned", "group").agg(
            F.count("*").alias("votes")
        )
        assignments = _select_top_voted_group(votes, "customer_id", "owned")
    return assignments


def _select_top_voted_group(votes: DataFrame, *keys: str) -> DataFrame:
    return votes.groupBy(*keys).agg(
        F.max(struct("votes", "group"))["group"].alias("group")
    )


def _rank_products_by_group(purchases: DataFrame) -> DataFrame:
    """Rank products within each group. The null group holds the global ranking."""
    totals = purchases.rollup("product_id", "group").agg(
        (-F.sum(_purchase_weight())).alias("less_weight"),
        (-F.max("buyers")).alias("fewer_buyers"),
    )
    order_by = ["less_weight", "fewer_buyers", "product_id"]
    blocks = with_range_blocks(
        totals.filter(isnotnull("product_id")), "group", *order_by
    )
    ranked = with_running_aggregates(
        blocks, ["group"], order_by, col("block"), rank=(F.sum, lit(1))
    )
    return ranked.select("group", "rank", "product_id")


def _purchase_weight() -> Column:
    """Down-weight customers with many purchases. Integer weights keep sums deterministic."""
    return ceil(1000 / sqrt("owned"))
