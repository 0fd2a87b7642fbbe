"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes independent minhashes for each of its L hash tables. Here each document
has two collections of sqrt(L) half keys, and each table's key combines one half from each
(Christiani, "Fast Locality-Sensitive Hashing Frameworks", 2019). With the defaults, 256 tables need
160 minhashes instead of 2,560. Documents that share an LSH key are candidates.

Candidates are verified against their full shingle sets in bounded-size tiles. Each tile returns a
spanning forest, so a bucket's full list of pairs is never materialized:

1. Deduplicate documents with identical shingle sets.
2. Assign each candidate to a tile of its *leader*, the most central document it shares a key with,
   and add the leader to all its tiles. This connects any number of near duplicates in linear time.
3. In buckets that still span multiple components and tiles, prune documents with too many shingles
   private to their component to match another. This empties buckets caused by boilerplate text.
4. Compare the remaining documents outside each bucket's main component with all other members,
   tile by tile, so every candidate pair that could merge two components is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shopwire.llm import arrays
from shopwire.llm.private_shingles import count_private_shingles
from shopwire.llm.runtime import prepare_session, checkpoint, materialize_with_stats
from shopwire.llm.texts import Texts, select_texts_with_id
from shopwire.operators.graph import connected_components
from shopwire.operators.joins import join_lookup

_SIGNATURES_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, digest STRING, halves ARRAY<BIGINT>"
)
_SHINGLE_SETS_SCHEMA = "doc_id BIGINT, halves ARRAY<BIGINT>, shingles BINARY"
_EDGES_SCHEMA = "one BIGINT, other BIGINT"
# Chunk size that keeps the shingles in the CPU cache while all hash functions are applied.
_SHINGLES_IN_CACHE = 1 << 16
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Banding:
    """LSH config: two collections of ``halves`` half keys of ``hashes_per_half`` minhashes each."""

    halves: int = 16
    hashes_per_half: int = 5
    seed: int = 1

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share an LSH key."""
        return (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2

    def half_keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row per shingle set: the first collection's half keys, then the second's."""
        num_hashes = 2 * self.halves * self.hashes_per_half
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=num_hashes, dtype=np.uint32
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        minhashes = np.zeros((num_hashes, len(bounds) - 1), np.uint64)
        for chunk in arrays.split_by_size(
            np.diff(bounds)[non_empty], _SHINGLES_IN_CACHE
        ):
            set_indices = non_empty[chunk]
            starts = bounds[set_indices] - bounds[set_indices[0]]
            values = (
                shingles[bounds[set_indices[0]] : bounds[set_indices[-1] + 1]].astype(
                    np.uint32
                )
                | 1
            )
            minhashes[:, set_indices] = [
                np.minimum.reduceat(values * m, starts) for m in multipliers | 1
            ]
        slots = np.arange(1, 2 * self.halves + 1, dtype=np.uint64)[:, None]
        keys = reduce(
            arrays.combine,
            np.split(minhashes, self.hashes_per_half),
            arrays.mix64(slots),
        )
        return keys.view(np.int64).T


@dataclass(frozen=True)
class TileSize:
    """Limits on the average tile size. A task compares documents within one tile or across two."""

    documents: int = 512
    shingles: int = 1 << 20


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    banding: Banding = Banding(),
    tile_size: TileSize = TileSize(),
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared as 64-bit
    hashes. Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the
    minimum ID in its connected component) and ``kept``. The threshold is inclusive.
    ``banding.recall`` gives the probability of finding a matching pair: by default 0.9965 at
    similarity 0.8 and 0.9998 at 0.85.

    A text shorter than ``shingle_words`` produces one shingle. A text that is null or has no words
    produces none and never matches. Long texts are not truncated. Rows with the same ``doc_id`` are
    treated as one document, using the largest shingle set. Rows with a null ID are dropped, other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_words must be positive"
        )
    prepare_session(docs.sparkSession)
    texts = select_texts_with_id(docs)
    signatures = texts.mapInArrow(
        partial(_compute_signatures, shingle_words, banding), _SIGNATURES_SCHEMA
    )
    largest_set = F.max(struct("n_shingles", "digest", "halves")).alias("set")
    signatures = checkpoint(
        signatures.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
    )
    unique_signatures = checkpoint(_deduplicate_signatures(signatures))
    candidates = checkpoint(_find_candidates(unique_signatures))
    candidate_texts = texts.join(
        materialize_with_stats(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    shingle_sets = candidate_texts.join(
        candidates.select("doc_id", "digest", "halves"), "doc_id"
    )
    shingle_sets = checkpoint(
        shingle_sets.mapInArrow(
            partial(_build_shingle_sets, shingle_words), _SHINGLE_SETS_SCHEMA
        )
    )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    components = _assign_components(
        candidates, shingle_sets, banding, threshold_ratio, tile_size
    )

    component = coalesce("component", "doc_id")
    digest_components = unique_signatures.join(components, "doc_id", "left").select(
        "digest", component.alias("component")
    )
    return signatures.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, with all its columns.

    If several rows share that ID, the longest text is kept, with ties broken by code point order.
    Rows with a null ID are dropped.
    """
    near_duplicate_ids = (
        group_near_duplicates(docs, threshold).filter("NOT kept").select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row")).filter("doc_id IS NOT NULL")
    retained_rows = rows.join(
        materialize_with_stats(near_duplicate_ids), "doc_id", "left_anti"
    )
    duplicate_ids = materialize_with_stats(
        rows.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    return (
        retained_rows
        if duplicate_ids.isEmpty()
        else _deduplicate_by_id(retained_rows, duplicate_ids)
    ).select("row.*")


def _deduplicate_by_id(rows: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep the longest text per ``doc_id``, shuffling only ``duplicate_ids`` rows for ranking."""
    window = Window.partitionBy("doc_id").orderBy(
        octet_length("row.text").desc(), "row.text"
    )
    duplicate_rows = rows.join(duplicate_ids, "doc_id", "left_semi")
    deduplicated = duplicate_rows.withColumn("place", row_number().over(window)).filter(
        "place = 1"
    )
    return rows.join(duplicate_ids, "doc_id", "left_anti").union(
        deduplicated.drop("place")
    )


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    signature_aggs = [first(name).alias(name) for name in ("n_shingles", "halves")]
    non_empty = signatures.filter("n_shingles > 0")
    return non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *signature_aggs
    )


def _find_candidates(unique_signatures: DataFrame) -> DataFrame:
    """Find documents with shared half keys in both collections, as only they can share an LSH key.

    ``slots`` holds the indices of the shared half keys. ``centrality`` sums their document counts
    and is highest for the original in a group of edited copies. A fractional hash of the ID breaks
    ties.
    """
    half_keys = unique_signatures.select(
        "doc_id", posexplode("halves").alias("slot", "half")
    )
    shared_half_keys = half_keys.groupBy("half").count().filter("count > 1")
    centrality = F.sum("count") + xxhash64("doc_id") / 2.0**64
    collision_aggs = (
        collect_list("slot").alias("slots"),
        centrality.alias("centrality"),
    )
    collisions = (
        join_lookup(half_keys, shared_half_keys, ["half"], "inner")
        .groupBy("doc_id")
        .agg(*collision_aggs)
    )
    candidates = unique_signatures.join(collisions, "doc_id")
    midpoint = F.size("halves") / 2
    return candidates.filter(
        (array_min("slots") < midpoint) & (array_max("slots") >= midpoint)
    )


def _get_shared_half_keys(banding: Banding, collection: int) -> Column:
    slots = F.filter("slots", lambda slot: floor(slot / banding.halves) == collection)
    return transform(slots, lambda slot: col("halves")[slot])


def _explode_lsh_keys(
    candidates: DataFrame, banding: Banding, *columns: str
) -> DataFrame:
    """Emit one row per LSH ``key``, pairing each shared first ``half`` with each shared second."""
    with_second_halves = candidates.withColumn(
        "seconds", _get_shared_half_keys(banding, 1)
    )
    exploded = with_second_halves.select(
        *columns, "seconds", explode(_get_shared_half_keys(banding, 0)).alias("half")
    )
    pairs = exploded.select(*columns, "half", explode("seconds").alias("second"))
    return pairs.select(*columns, "half", xxhash64("half", "second").alias("key"))


def _assign_components(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    banding: Banding,
    threshold: Fraction,
    size: TileSize,
) -> DataFrame:
    """Assign a connected ``component`` to each ``doc_id`` that shares an LSH key with another."""

    def merge_components(members: DataFrame, tasks: DataFrame) -> DataFrame:
        tiles = tasks.join(shingle_sets, "doc_id").groupBy("task")
        edges = tiles.applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, threshold), _EDGES_SCHEMA
        )
        roots = connected_components(edges, "one", "other").withColumnRenamed(
            "node", "component"
        )
        joined = members.join(roots, "component", "left")
        return joined.withColumn("component", coalesce("root", "component")).drop(
            "root"
        )

    with_leaders = checkpoint(
        candidates.drop("digest").join(_select_leaders(candidates, banding), "doc_id")
    )
    members = checkpoint(
        _assign_tiles(with_leaders, ["leader"], size).withColumn(
            "component", col("doc_id")
        )
    )
    doc_and_leader = explode(array("doc_id", "leader")).alias("doc_id")
    tasks = members.select(col("tile").alias("task"), doc_and_leader).distinct()
    members = checkpoint(
        merge_components(members, tasks.withColumn("component", col("doc_id")))
    )
    unresolved = _prune_by_overlap_bound(
        _retile_unresolved_buckets(members, banding, size),
        members,
        shingle_sets,
        threshold,
    )
    return merge_components(members, _meetings(unresolved)).select(
        "doc_id", "component"
    )


def _select_leaders(candidates: DataFrame, banding: Banding) -> DataFrame:
    lsh_keys = _explode_lsh_keys(candidates, banding, "doc_id", "centrality")
    leader_aggs = (
        F.max("centrality").alias("highest"),
        max_by("doc_id", "centrality").alias("best"),
    )
    buckets = (
        lsh_keys.groupBy("key")
        .agg(*leader_aggs, count("*").alias("size"))
        .filter("size > 1")
    )
    buckets_by_doc = join_lookup(lsh_keys, buckets, ["key"], "inner").groupBy("doc_id")
    return buckets_by_doc.agg(max_by("best", "highest").alias("leader"))


def _assign_tiles(members: DataFrame, group: list[str], size: TileSize) -> DataFrame:
    """Hash-partition each group's documents into as many tiles as ``size`` requires."""
    doc_cost = greatest(col("n_shingles"), lit(max(1, size.shingles // size.documents)))
    tile_counts = members.groupBy(group).agg(
        ceil(F.sum(doc_cost) / size.shingles).alias("tiles")
    )
    tile = xxhash64(*group, pmod(xxhash64("doc_id"), "tiles"))
    return (
        join_lookup(members, tile_counts, group, "inner")
        .withColumn("tile", tile)
        .drop("tiles")
    )


def _retile_unresolved_buckets(
    members: DataFrame, banding: Banding, size: TileSize
) -> DataFrame:
    """Return the members of buckets spanning multiple components and tiles, assigned to new tiles.

    From here on, buckets with the same first ``half`` are merged, so a document has sqrt(L) rows
    instead of L.
    """
    lsh_keys = _explode_lsh_keys(members, banding, "component", "tile", "centrality")
    is_unresolved = (F.min("component") != F.max("component")) & (
        F.min("tile") != F.max("tile")
    )
    main_component_aggs = (
        max_by("component", "centrality").alias("main"),
        F.max("centrality").alias("top"),
    )
    buckets = (
        lsh_keys.groupBy("half", "key")
        .agg(*main_component_aggs, is_unresolved.alias("open"))
        .filter("open")
    )
    buckets = checkpoint(
        buckets.groupBy("half").agg(max_by("main", "top").alias("main"))
    )

    # Tile documents outside their leader's component separately, so that a few such outliers
    # replicate a large component to only a few tasks.
    leader_components = members.select(
        col("doc_id").alias("leader"), col("component").alias("head")
    )
    flagged = members.join(leader_components, "leader").withColumn(
        "follows", expr("component = head")
    )
    half_key = explode(_get_shared_half_keys(banding, 0)).alias("half")
    tiled = _assign_tiles(checkpoint(flagged), ["head", "follows"], size)
    exploded = tiled.select("doc_id", "n_shingles", "component", "tile", half_key)
    return checkpoint(exploded.join(buckets, "half"))


def _prune_by_overlap_bound(
    unsettled: DataFrame,
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Drop documents that share too few shingles with other components to reach ``threshold``."""
    documents = unsettled.dropDuplicates(["doc_id"]).join(shingle_sets, "doc_id")
    total_shingles = members.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    private_counts = count_private_shingles(
        documents.dropDuplicates(["doc_id"]), total_shingles
    )
    set_size = col("n_shingles")
    can_match = (
        set_size - zeroifnull("private")
    ) * threshold.denominator >= set_size * threshold.numerator
    return checkpoint(
        unsettled.join(private_counts, "doc_id", "left").filter(can_match)
    )


def _meetings(unsettled: DataFrame, tiles_per_list: int = 4096) -> DataFrame:
    """Build comparison tasks covering all document pairs that share a bucket but not a component.

    A document outside a bucket's main component (``stray``) is paired with every tile in that
    bucket. Other documents are paired only with tiles containing such outliers. Tile IDs are
    collected in bounded-length arrays, so row size does not grow with bucket size.
    """
    members = unsettled.withColumn("stray", col("component") != col("main"))
    num_lists = 1 + unsettled.select("tile").distinct().count() // tiles_per_list
    join_flags = when(bool_or("stray"), lit([True, False])).otherwise(lit([True]))
    target_tiles = (
        members.groupBy("half", "tile")
        .agg(join_flags.alias("visitors"))
        .withColumn("stray", explode("visitors"))
        .groupBy("half", "stray", pmod("tile", lit(num_lists)).alias("list"))
        .agg(sort_array(collect_list("tile")).alias("tiles"))
    )
    doc_tile_pairs = (
        join_lookup(members, target_tiles, ["half", "stray"], "inner")
        .groupBy("doc_id", "component", "tile", "list")
        .agg(array_distinct(flatten(collect_set("tiles"))).alias("others"))
        .withColumn("other", explode("others"))
    )
    task_id = xxhash64(least("tile", "other"), greatest("tile", "other"))
    return doc_tile_pairs.select(task_id.alias("task"), "doc_id", "component")


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the offsets delimiting the texts."""
    words = Texts.of(texts).lower().words()
    word_counts = np.diff(words.bounds)
    # Pad each text so that one shorter than the shingle width still produces a window.
    padded_offsets = arrays.sizes_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = arrays.rolling_hash(padded, width)[
        arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    bounds = arrays.sizes_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    unique_indices = arrays.find_run_offsets(
        shingles, np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    )[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, bounds)


def _compute_digests(shingles: np.ndarray, bounds: np.ndarray) -> list[str]:
    return [
        xxhash.xxh3_128_hexdigest(shingles[start:end])
        for start, end in pairwise(bounds.tolist())
    ]


def _compute_signatures(
    width: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, bounds = _compute_shingles(batch["text"], width)
        half_keys = banding.half_keys(shingles, bounds)
        offsets = np.arange(0, half_keys.size + 1, half_keys.shape[1], dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "digest": pa.array(_compute_digests(shingles, bounds), pa.string()),
                "halves": pa.ListArray.from_arrays(offsets, half_keys.ravel()),
            }
        )


def _build_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, bounds = _compute_shingles(batch["text"], width)
        shingle_sets = batch.select(["doc_id", "halves"])
        shingle_sets = shingle_sets.append_column(
            "shingles", arrays.pack_binary(shingles, bounds)
        )
        # For duplicate IDs, keep only the row whose digest matches the document's signature.
        matching_rows = np.flatnonzero(
            np.equal(_compute_digests(shingles, bounds), batch["digest"].to_pylist())
        )
        first_indices = np.unique(
            batch["doc_id"].to_numpy()[matching_rows], return_index=True
        )[1]
        yield shingle_sets.take(matching_rows[first_indices])


def _verify_candidate_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify a tile's candidate pairs and return a spanning forest of the components they link."""
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    candidate_mask = component_indices[:, None] < component_indices
    half_keys = (
        tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    for collection in np.split(np.ascontiguousarray(half_keys.T), 2):
        candidate_mask &= (collection[:, :, None] == collection[:, None, :]).any(axis=0)
    left, right = np.nonzero(candidate_mask)
    if len(left):
        shingles, bounds = arrays.flatten(tile["shingles"], np.uint64)
        intersection = _compute_intersection_sizes(shingles, bounds)[left, right]
        set_sizes = np.diff(bounds)
        union = set_sizes[left] + set_sizes[right] - intersection
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        left, right = left[is_match], right[is_match]
    roots = components[
        arrays.find_connected_components(
            len(components), component_indices[left], component_indices[right]
        )
    ]
    return pa.table(
        {"one": components[roots != components], "other": roots[roots != components]}
    )


def _compute_intersection_sizes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets using incidence matrix products."""
    num_sets = len(bounds) - 1
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.find_run_offsets(shingles[order]))
    set_indices = np.repeat(np.arange(num_sets), np.diff(bounds))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = arrays.sizes_to_offsets(doc_freqs)
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        chunk_freqs = doc_freqs[start : start + _SHINGLES_PER_PRODUCT]
        columns = np.repeat(np.arange(len(chunk_freqs)), chunk_freqs)
        incidence = np.zeros((num_sets, len(chunk_freqs)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start] + len(columns)], columns
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
