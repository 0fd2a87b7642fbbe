"""Skew-resistant joins for inputs where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    equal_null,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Caps the size of the broadcast table of tiled keys. Less skewed keys are joined without salting.
_MAX_TILED_KEYS = 10_000
_MAX_TILES_PER_SIDE = 4096
_SAMPLED_PER_TILE = 20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with one or a few rows per key.

    The join is null-safe, so drop null keys from ``lookup_df`` if they should not match.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits the skewed
    partitions of ``df``. Splitting requires both sides to come directly from a shuffle, and a plain
    equi-join would not reshuffle a table that was just aggregated by the join keys. The null-safe
    comparison hashes differently, which forces that shuffle.
    """
    key_aliases = {key: f"_{key}_looked_up" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, tile: int = 1000
) -> DataFrame:
    """Inner join on a key that may repeat on both sides, salting keys with a large fan-out.

    Spark detects skew from a task's input size, so it misses a key whose modest m and n input rows
    produce m * n output rows. Such keys are salted into tiles of about ``tile`` rows per side, which
    are distributed across tasks. The keys are found by sampling, which affects only partitioning.
    If there are none, this falls back to a plain join and Spark picks the strategy.
    """
    fraction = min(1.0, _SAMPLED_PER_TILE / tile)
    keys = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    m = count_if("_is_left") / fraction
    n = count_if(~col("_is_left")) / fraction
    tile_counts = (
        _tile_count(m, tile).alias("_row"),
        _tile_count(n, tile).alias("_column"),
    )
    key_stats = (
        keys.dropna()
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(*tile_counts, (m * n).alias("_results"))
    )
    skewed_keys = key_stats.filter(col("_results") > tile * tile).orderBy(
        desc("_results"), key
    )
    if not (top_keys := skewed_keys.take(_MAX_TILED_KEYS)):
        return left.join(right, key)
    tile_grid = broadcast(
        left.sparkSession.createDataFrame(top_keys, skewed_keys.schema).drop("_results")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # The partition id also spreads exact duplicates and, unlike a random salt, is stable on retry.
        salt = xxhash64(*df.columns, spark_partition_id())
        return (
            df.join(tile_grid, key, "left")
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(salt, salt_col) + 1)
            .withColumn(replica_col, explode(sequence(lit(1), replica_col)))
        )

    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row").hint("merge"),
        [key, "_row", "_column"],
    )
    return joined.drop("_row", "_column")


def _tile_count(row_count: Column, tile: int) -> Column:
    return least(ceil(row_count / tile), lit(_MAX_TILES_PER_SIDE))
