"""Product reports: best sellers, price history and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    to_date,
)

from shopwire.functions.aggregates import total
from shopwire.operators.baskets import (
    find_frequent_pairs,
    explode_baskets,
    build_order_baskets,
    count_partners,
)
from shopwire.operators.joins import join_lookup
from shopwire.operators.orders import current_orders, explode_order_lines
from shopwire.session import cached, materialize

_ITERATIONS_PER_CHECKPOINT = 5
# At three numbers per score row, this keeps the broadcast under 100 MB. Larger tables are shuffled.
_MAX_BROADCAST_SCORES = 1_000_000


def get_top_products_by_country(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by units sold per shipping country, excluding cancelled orders."""
    latest_orders = current_orders(orders, "status", "shipping_address", "items")
    non_cancelled = latest_orders.filter(~col("status").eqNullSafe("cancelled"))
    sales = (
        _get_valid_order_lines(
            non_cancelled.select("order_id", "shipping_address.country", "items")
        )
        .groupBy("country", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            count_distinct("order_id").alias("orders"),
            total(col("quantity") * col("price")).alias("revenue"),
        )
    )
    # Spark applies the per-country top-N limit within each task before shuffling for this window.
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("units"), "product_id")
    )
    ranked = sales.select(
        "country", rank.alias("sales_rank"), "product_id", "units", "orders", "revenue"
    )
    return ranked.filter(col("sales_rank") <= top_n)


def compute_product_price_history(orders: DataFrame) -> DataFrame:
    """Compute each product's min, max and quantity-weighted mean unit price per day with sales."""
    daily_prices = (
        _get_valid_order_lines(current_orders(orders, "order_date", "items"))
        .filter(isnotnull("order_date") & isnotnull("price"))
        .groupBy("product_id", to_date("order_date").alias("order_day"))
        .agg(
            F.sum("quantity").alias("units"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (F.sum(col("quantity") * col("price")) / F.sum("quantity")).alias(
                "avg_price"
            ),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("order_day")
    return daily_prices.withColumn(
        "previous_avg_price", lag("avg_price").over(product_window)
    )


def find_products_bought_together(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their lift."""
    baskets = build_order_baskets(orders)
    total_baskets = baskets.agg(F.sum("weight").cast("double")).scalar()
    support = explode_baskets(baskets).groupBy("product").agg(F.sum("weight"))
    pairs = find_frequent_pairs(baskets, min_baskets).toDF(
        "product_a", "product_b", "baskets_both"
    )
    for side in "ab":
        join_key = f"product_{side}"
        pairs = join_lookup(
            pairs, support.toDF(join_key, f"baskets_{side}"), [join_key], "inner"
        )
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn(
        "lift", col("baskets_both") * total_baskets / lift_denominator
    )


def product_rank(
    orders: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of orders with both products.

    The edges are never materialized. Scores propagate from products to their baskets and then to
    each basket's other products, which gives the same sums in time linear in the order line count.
    """
    baskets = build_order_baskets(orders)
    basket_items = explode_baskets(baskets)
    link_weight = F.sum(col("weight") * (col("size") - 1)).alias("link_weight")
    weighted_degrees = basket_items.groupBy("product").agg(link_weight)
    products = materialize(
        weighted_degrees.withColumn("node", monotonically_increasing_id())
    )
    is_isolated = col("link_weight") == 0
    num_nodes, num_isolated = products.agg(count("*"), count_if(is_isolated)).first()
    num_nodes = max(num_nodes, 1)

    # Isolated nodes only receive the uniform base score, so a single scalar represents them all.
    base_score = 1 / num_nodes
    scores = (
        products.filter(~is_isolated)
        .drop("product")
        .withColumn("score", lit(base_score))
    )
    basket_nodes = join_lookup(
        basket_items.filter("size > 1"), products, ["product"], "inner"
    )
    contribution = col("score") / col("link_weight")
    incoming_score = (
        F.sum(contribution).over(Window.partitionBy("basket")) - contribution
    ) * col("weight")
    with cached(
        basket_nodes.select("basket", "weight", "node").repartition("basket")
    ) as lines:
        for iteration in range(1, iterations + 1):
            base_score = (1 - damping + damping * num_isolated * base_score) / num_nodes
            score_lookup = (
                broadcast(scores) if num_nodes <= _MAX_BROADCAST_SCORES else scores
            )
            scores = (
                join_lookup(lines, score_lookup, ["node"], "inner")
                .withColumn("received", incoming_score)
                .groupBy("node", "link_weight")
                .agg((F.sum("received") * damping + base_score).alias("score"))
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)

    return (
        products.join(scores, "node", "left")
        .join(count_partners(baskets), "product", "left")
        .select(
            col("product").alias("product_id"),
            coalesce("partners", lit(0)).alias("neighbours"),
            coalesce("score", lit(base_score)).alias("score"),
        )
    )


def _get_valid_order_lines(orders: DataFrame) -> DataFrame:
    return explode_order_lines(orders).filter("product_id IS NOT NULL AND quantity > 0")
