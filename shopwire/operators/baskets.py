"""Compute exact product co-occurrence without generating all pairs for the largest orders.

A basket of n products yields n^2 pairs, so one bulk order can cost more than millions of ordinary
ones. Small baskets are exploded into pairs directly, at a bounded cost per product. A product's
largest baskets are excluded from pair generation and only probed for pairs found elsewhere. The
remaining large baskets are expanded with a tiled join distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
)

from shopwire.operators.joins import join_many_to_many, join_lookup
from shopwire.operators.orders import current_orders
from shopwire.operators.reshape import union_by_name
from shopwire.session import materialize

SMALL_BASKET = 64


def build_order_baskets(orders: DataFrame) -> DataFrame:
    """Materialize the distinct, non-empty sets of ``products`` in current orders.

    ``weight`` is the number of orders with that set and ``basket`` is its surrogate key.
    """
    products = sort_array(array_distinct(array_compact("items.product_id")))
    return materialize(
        current_orders(orders, "items")
        .groupBy(products.alias("products"))
        .agg(count("*").alias("weight"))
        .withColumns(
            {"size": array_size("products"), "basket": monotonically_increasing_id()}
        )
        .filter("size > 0")
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per ``basket`` and ``product``, with the basket's ``size`` and ``weight``."""
    return baskets.select(
        "basket", "size", "weight", explode("products").alias("product")
    )


def find_frequent_pairs(
    baskets: DataFrame, min_orders: int, small: int = SMALL_BASKET
) -> DataFrame:
    """Return pairs (``product < partner``) whose ``together`` count is at least ``min_orders``.

    A frequent pair must still appear after excluding any ``min_orders - 1`` of the product's
    orders, so up to that many are excluded from pair generation. A product with fewer orders than
    that generates no pairs from them, however large they are.
    """
    large_items = explode_baskets(baskets.filter(col("size") > small))
    excluded = _get_largest_baskets_per_product(
        large_items.filter("weight = 1"), min_orders - 1
    )
    candidates = (
        _generate_product_pairs(baskets, large_items, excluded, small)
        .filter("product < partner")
        .groupBy("product", "partner")
        .agg(F.sum("weight").alias("listed"))
    )
    pairs = _probe_excluded_baskets(candidates, excluded, large_items).groupBy(
        "product", "partner"
    )
    pair_counts = pairs.agg((F.max("listed") + count("found")).alias("together"))
    return pair_counts.filter(col("together") >= min_orders)


def count_partners(baskets: DataFrame, small: int = SMALL_BASKET) -> DataFrame:
    """Count distinct co-purchased products (``partners``) for each ``product`` that has any.

    The count is the other products in its largest basket plus those found only in other baskets.
    """
    large_items = explode_baskets(baskets.filter(col("size") > small))
    excluded = _get_largest_baskets_per_product(large_items, 1)
    candidates = (
        _generate_product_pairs(baskets, large_items, excluded, small)
        .select("product", "partner")
        .distinct()
    )
    unmatched = _probe_excluded_baskets(
        candidates.filter("product != partner"), excluded, large_items
    ).filter(isnull("found"))
    counts = [
        unmatched.select("product", lit(1).alias("partners")),
        excluded.select("product", (col("size") - 1).alias("partners")),
    ]
    return (
        union_by_name(counts)
        .groupBy("product")
        .agg(F.sum("partners").alias("partners"))
    )


def _get_largest_baskets_per_product(basket_items: DataFrame, top_n: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("product").orderBy(desc("size"), "basket")
    )
    ranked = basket_items.select("product", "basket", "size", rank.alias("place"))
    return materialize(ranked.filter(col("place") <= top_n).drop("place"))


def _generate_product_pairs(
    baskets: DataFrame, large_items: DataFrame, excluded: DataFrame, small: int
) -> DataFrame:
    """Generate (``product``, ``partner``, ``weight``) rows from all non-excluded baskets."""
    small_basket_pairs = (
        baskets.filter(col("size").between(2, small))
        .select("products", "weight", explode("products").alias("product"))
        .select("product", explode("products").alias("partner"), "weight")
    )
    included = large_items.join(excluded, ["product", "basket"], "anti").drop("size")
    partners = large_items.select("basket", col("product").alias("partner"))
    return small_basket_pairs.unionByName(
        join_many_to_many(included, partners, "basket").drop("basket")
    )


def _probe_excluded_baskets(
    pairs: DataFrame, excluded: DataFrame, large_items: DataFrame
) -> DataFrame:
    """Join pairs to their product's excluded baskets, setting ``found`` if the partner is there."""
    partners = large_items.select(
        "basket", col("product").alias("partner"), lit(1).alias("found")
    )
    probes = join_lookup(pairs, excluded.select("product", "basket"), ["product"])
    return join_lookup(probes, partners, ["basket", "partner"])
