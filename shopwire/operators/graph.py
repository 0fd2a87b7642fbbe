"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from shopwire.operators.joins import join_lookup
from shopwire.session import materialize, staged


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, a chain of n nodes takes about
    log n iterations, and no task holds all the neighbours of a node.
    """
    endpoints = (src_column, dst_column)
    links = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    # A checkpoint would keep its plan's size estimate, whose digit count quadruples each iteration
    # until planning takes hours. A staged table has accurate size statistics.
    with ExitStack() as stack:
        links = stack.enter_context(staged(links.filter("node != root").distinct()))
        while not _is_star_forest(links):
            links = stack.enter_context(staged(_small_star(_large_star(links))))
        return materialize(links)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""

    def build_endpoint(name: str) -> Column:
        return struct(col(name).alias("id"), lit(name == "node").alias("has_root"))

    endpoints = edges.select(
        inline(array(build_endpoint("node"), build_endpoint("root")))
    )
    has_extra_edges = bool_or("has_root") & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
