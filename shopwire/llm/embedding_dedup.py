"""Group near-duplicate vectors by sorting on random-hyperplane LSH keys (Charikar, 2002).

Each pass hashes vectors to keys of random hyperplane signs and sorts by key, so similar vectors
tend to be close together. Each vector is compared, in tiles, with a window of its neighbours and
with all vectors that share its key prefix. The recall guarantee therefore depends only on the
shared prefix, regardless of cluster density.

A pair is counted only in the first pass that compares it. Tasks can therefore return link counts
and a spanning forest, and merging the passes never materializes the pairs. Exact duplicates are
collapsed beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    zeroifnull,
)

from shopwire.llm import arrays
from shopwire.llm.runtime import prepare_session, checkpoint
from shopwire.llm.scans import prefix_scan
from shopwire.operators.graph import connected_components
from shopwire.operators.joins import join_lookup

_KEY_BITS = 62


@dataclass(frozen=True)
class SortPassConfig:
    """The number of sort passes and the shared key prefix length that guarantees a comparison."""

    count: int
    prefix_bits: int
    seed: int

    @classmethod
    def planned(
        cls, n_vectors: int, threshold: float, window: int, recall: float, seed: int
    ) -> SortPassConfig:
        """Size prefix buckets to about ``window`` vectors and use enough passes for ``recall``."""
        bits = max(1, math.ceil(math.log2(max(n_vectors, 1) / window)))
        recall_per_pass = min(recall, (1 - math.acos(threshold) / math.pi) ** bits)
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-recall_per_pass)), bits, seed
        )

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bit_weights = 1 << np.arange(_KEY_BITS)[::-1]
        for batch in batches:
            for rows, vectors in _group_by_dimension(batch["vector"]):
                ids = batch["vec_id"].take(rows)
                for pass_id in range(self.count):
                    rng = np.random.default_rng([self.seed, pass_id])
                    signs = (
                        vectors @ rng.standard_normal((vectors.shape[1], _KEY_BITS)) > 0
                    )
                    keys = {
                        "pass": np.full(len(rows), pass_id),
                        "key": signs @ bit_weights,
                    }
                    yield pa.record_batch(keys | {"vec_id": ids})


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    window: int = 128,
    recall: float = 0.999,
    tile_size: int = 1024,
    seed: int = 1,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in float64, is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept``. At any input size, a
    pair at the threshold is found with probability at least ``recall``. More similar pairs are more
    likely to be found, and exact duplicates always are.

    Vectors that are null, empty or zero, or that contain null or non-finite values, have no links.
    Vectors of different dimensions are never linked. Rows are deduplicated by ``vec_id``, with
    conflicts resolved by hash. Rows with a null id are dropped, other columns are ignored, and
    empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0 and tile_size > 0):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), and sizes be positive"
        )
    prepare_session(vectors.sparkSession)
    fingerprinted = checkpoint(_fingerprint_vectors(vectors))
    by_digest = fingerprinted.filter("digest IS NOT NULL").groupBy("digest")
    distinct = checkpoint(
        by_digest.agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    n_vectors = distinct.count()
    config = SortPassConfig.planned(n_vectors, threshold, window, recall, seed)
    ranked = distinct.drop("digest").join(
        _places(distinct, n_vectors, config, window), "vec_id"
    )
    tiles = _assign_tiles(ranked, tile_size).groupBy("pass", "low_tile", "high_tile")
    edges = checkpoint(
        tiles.applyInArrow(
            lambda tile: _compare_tile_vectors(tile, threshold, tile_size),
            "vec_id BIGINT, links BIGINT, linked_to BIGINT",
        )
    )

    link_counts = edges.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(edges, "vec_id", "linked_to").withColumnRenamed(
        "node", "vec_id"
    )
    groups = distinct.join(link_counts, "vec_id", "left").join(roots, "vec_id", "left")
    groups = groups.select(
        "digest",
        (zeroifnull("links") + col("copies") - 1).alias("links"),
        coalesce("root", "vec_id").alias("root"),
    )
    component_id = coalesce("root", "vec_id")
    return fingerprinted.join(groups, "digest", "left").select(
        "vec_id",
        zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _fingerprint_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per id with a content hash, ``digest``, that is null for invalid vectors."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector_type = "array<float>" if is_float32 else "array<double>"
    rows = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast(vector_type)
    )
    schema = f"vec_id BIGINT, vector {vector_type}, digest STRING"
    rows = rows.filter("vec_id IS NOT NULL").mapInArrow(_add_digests, schema)
    max_by_digest = F.max(struct("digest", "vector")).alias("chosen")
    return rows.groupBy("vec_id").agg(max_by_digest).select("vec_id", "chosen.*")


def _add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, offsets = _flatten_lists(batch["embedding"])
        n_nonfinite = np.diff(arrays.sizes_to_offsets(~np.isfinite(values))[offsets])
        n_nonzero = np.diff(arrays.sizes_to_offsets(values != 0)[offsets])
        digests = [
            xxhash.xxh3_128_hexdigest(values[a:b])
            for a, b in pairwise(offsets.tolist())
        ]
        digests = pa.array(
            digests, pa.string(), mask=(n_nonfinite > 0) | (n_nonzero == 0)
        )
        yield pa.record_batch([*batch.columns, digests], ["vec_id", "vector", "digest"])


def _places(
    distinct: DataFrame, n_vectors: int, config: SortPassConfig, window: int
) -> DataFrame:
    """Compute each vector's ``rank`` and candidate rank range, ``low`` to ``high``, per pass."""
    vectors = distinct.select("vec_id", "vector")
    keys = checkpoint(
        vectors.mapInArrow(config.keys, "pass BIGINT, key BIGINT, vec_id BIGINT")
    )
    ranked = prefix_scan(keys, ["pass"], ["key", "vec_id"], {"rank": lit(1)})
    ranked = ranked.withColumn(
        "prefix", shiftright("key", _KEY_BITS - config.prefix_bits)
    )
    rank_bounds = (F.min("rank").alias("first"), F.max("rank").alias("last"))
    buckets = ranked.groupBy("pass", "prefix").agg(*rank_bounds)
    low = least("first", greatest(col("rank") - window, lit(0))).alias("low")
    high = greatest("last", least(col("rank") + window, lit(n_vectors - 1))).alias(
        "high"
    )
    ranges = sort_array(collect_list(struct("pass", "rank", low, high))).alias("places")
    return (
        join_lookup(ranked, buckets, ["pass", "prefix"], "inner")
        .groupBy("vec_id")
        .agg(ranges)
    )


def _assign_tiles(ranked: DataFrame, tile_size: int) -> DataFrame:
    """For each pass, pair a vector's tile with every tile in its candidate range, itself too."""

    def tile_index(name: str) -> Column:
        return expr(f"{name} DIV {tile_size}")

    def pass_history(name: str) -> Column:
        return F.slice(col("places")[name], 1, col("pass").cast("int") + 1)

    # Checking whether a pair was already compared only needs the rank ranges of earlier passes.
    history = {"ranks": pass_history("rank"), "highs": pass_history("high")}
    rows = ranked.select("*", inline("places")).withColumns(history)
    rows = rows.withColumn(
        "other", explode(sequence(tile_index("low"), tile_index("high")))
    )
    low_tile = least(tile_index("rank"), "other").alias("low_tile")
    high_tile = greatest(tile_index("rank"), "other").alias("high_tile")
    return rows.select(
        "pass", low_tile, high_tile, "vec_id", "copies", "vector", *history
    )


def _compare_tile_vectors(tile: pa.Table, threshold: float, tile_size: int) -> pa.Table:
    """For each vector with new links, return their count and its local component's smallest id."""
    tile = tile.sort_by("vec_id").combine_chunks().to_batches()[0]
    pass_id, low_tile, high_tile = (
        tile[c][0].as_py() for c in ("pass", "low_tile", "high_tile")
    )
    ranks, highs = (
        _flatten_lists(tile[c])[0].reshape(len(tile), -1).T for c in ("ranks", "highs")
    )
    rank = ranks[pass_id]
    high = highs[pass_id]
    pairs = []
    for rows, vectors in _group_by_dimension(tile["vector"]):
        in_low = rank[rows] // tile_size == low_tile
        in_high = rank[rows] // tile_size == high_tile
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (
            vectors[in_low]
            @ vectors[in_high].T
            / np.outer(norms[in_low], norms[in_high])
        )
        left, right = np.nonzero(cosines >= threshold)
        pairs.append((rows[in_low][left], rows[in_high][right]))
    left, right = map(np.concatenate, zip(*pairs))
    keep_mask = (rank[left] < rank[right]) & (rank[right] <= high[left])
    left, right = left[keep_mask], right[keep_mask]
    for rank, high in zip(ranks[:pass_id], highs[:pass_id]):
        keep_mask = (rank[right] > high[left]) | (rank[left] > high[right])
        left, right = left[keep_mask], right[keep_mask]
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    )
    linked_to = ids[arrays.find_connected_components(len(tile), left, right)]
    edges = pa.table(
        {"vec_id": ids, "links": link_counts.astype(np.int64), "linked_to": linked_to}
    )
    return edges.filter(link_counts > 0)


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), arrays.sizes_to_offsets(
        sizes
    )


def _group_by_dimension(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and vectors for each distinct dimension.

    Vectors are scaled by powers of two to avoid overflow when squared.
    """
    values, offsets = _flatten_lists(lists)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        vectors = values[offsets[rows, None] + np.arange(dim)].astype(np.float64)
        yield rows, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
        )
