"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

The mixture is a sequence of fixed-size word blocks. Block k of a source has the quotient
``target / (2k + 1)``, and the blocks with the highest quotients are selected. No allocation shrinks
as the total grows, so every prefix of the sequence is also proportionally apportioned: splitting it
into shards gives each shard integer quotas in the target proportions. Each source fills its quotas
with blocks from its documents in a seeded order, starting a new epoch when they are exhausted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shopwire.llm.runtime import checkpoint, materialize_with_stats
from shopwire.llm.scans import prefix_scan
from shopwire.operators.joins import join_lookup
from shopwire.session import configure, get_shuffle_partitions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BIDS_PER_STRIDE = 1 << 14

# Maps the ``source`` column to a weight column, in a DataFrame with one row per source.
type Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Return a weight function that looks up each source by name, defaulting to 0."""

    def get_weight(source: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), value) for name, value in weights.items()
        ]
        return coalesce(*cases, lit(0))

    return get_weight


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        position = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit(list(weights))[position % len(weights)]

    return get_weight


@dataclass(frozen=True)
class SourceMixture:
    """The sampling plan for a mixture, at three levels of granularity.

    - ``documents``: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
    - ``quotas``: the number of ``blocks`` per ``source`` and ``shard``.
    - ``pieces``: maps word span [``start``, ``end``) of ``doc_id`` to ``position`` in ``shard``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    blocks_per_shard: int = 8192,
    seed: int = 1,
) -> SourceMixture:
    """Sample ``share`` of the total word count of ``docs``, allocated across sources by weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources by weight. Each source meets its target to within about one block, and no
    word is sampled more than ``max_epochs`` times. Ties between quotients are broken by source in
    code point order, nulls first. The result is deterministic for a given seed, regardless of input
    partitioning.

    Text is split on ASCII whitespace. A text that is null or has no words has size 0, and long
    texts span as many blocks as needed. Null is treated as a regular source, and a source without a
    positive weight contributes nothing. Every row is a document, even if its ``doc_id`` is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if share < 0 or min(max_epochs, block_words, blocks_per_shard) < 1:
        raise ValueError(
            "share must not be negative, and the other limits must be positive"
        )
    configure(docs.sparkSession)
    word_count = (
        zeroifnull(regexp_count("text", lit(_WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    sort_key = xxhash64(lit(seed), "doc_id").alias("draw")
    doc_sizes = checkpoint(docs.select("doc_id", source_key, word_count, sort_key))
    sources = checkpoint(_compute_source_targets(doc_sizes, weights, share, max_epochs))
    blocks = _apportion_blocks(sources, max_epochs, block_words).withColumns(
        {
            "shard": expr(f"seat DIV {blocks_per_shard}"),
            "slot": col("seat") % blocks_per_shard,
        }
    )
    with_offsets = prefix_scan(
        doc_sizes, ["origin"], ["draw", "doc_id", "size"], {"offset": col("size")}
    )
    doc_offsets = checkpoint(with_offsets.drop("draw").join(sources, "origin"))
    spans = _select_blocks(doc_offsets, blocks, block_words)

    # The offset identifies a non-empty document within its source. Empty ones are never sampled.
    doc_keys = ["origin", "offset", "size"]
    sampled_counts = spans.groupBy(doc_keys).agg(
        F.sum(col("end") - col("start")).alias("taken")
    )
    documents = doc_offsets.join(sampled_counts, doc_keys, "left").withColumn(
        "taken", zeroifnull("taken")
    )
    return SourceMixture(
        documents.select(
            "doc_id", "origin.source", "size", "source_size", "target", "taken"
        ),
        blocks.groupBy("shard", "origin.source").agg(count("*").alias("blocks")),
        spans.select("shard", "position", "origin.source", "doc_id", "start", "end"),
    )


def repeat_documents(docs: DataFrame, mixture: SourceMixture) -> DataFrame:
    """Repeat each row of ``docs`` as many times as the mixture samples it, keeping all columns.

    A source's last block can end mid-document, so copy counts are rounded to the nearest integer.
    Rows with the same ``doc_id`` all get their average number of copies.
    """
    num_copies = (
        F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times")
    )
    copy_counts = mixture.documents.groupBy(col("doc_id").alias("id")).agg(num_copies)
    rows = docs.select("doc_id", struct("*").alias("row"))
    sampled_rows = rows.join(
        materialize_with_stats(copy_counts.filter("times > 0")), expr("doc_id <=> id")
    )
    return sampled_rows.select("row", explode(sequence(lit(1), "times"))).select(
        "row.*"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and its ``target`` word count using weighted water-filling."""
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight = greatest(weights(col("origin.source")).cast("double"), lit(0.0))
    sources = sources.withColumns(
        {"weight": weight, "limit": col("source_size") * max_epochs}
    )
    # Sort sources in the order they reach their limits. Each row computes the level (words per unit
    # weight) assuming all preceding sources are capped. This never overestimates the true level and
    # is exact for the first uncapped source, so take the maximum.
    window = Window.orderBy(try_divide("limit", "weight").asc_nulls_last(), "origin")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated_words = F.sum("limit").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    remaining_words = F.sum("source_size").over(full_window) * share - zeroifnull(
        allocated_words
    )
    with_levels = sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(
        "limit", col("weight") * zeroifnull(F.max("level").over(full_window))
    )
    return with_levels.select("origin", "source_size", target.alias("target"))


def _apportion_blocks(
    sources: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Select blocks by quotient, mapping each source's ``block`` to its mixture index, ``seat``."""
    total_target, num_sources = (
        agg_fn("target").over(Window.partitionBy()) for agg_fn in (F.sum, count)
    )
    total_blocks = F.round(F.round(total_target) / block_words).cast("bigint")
    # A source's block count is its target divided by a common divisor, rounded. Rounding loses at
    # most one block per source, which bounds the divisor and therefore each source's allocation.
    max_blocks = ceil(col("target") / total_target * (total_blocks + num_sources) + 0.5)
    available_blocks = expr(f"source_size * {max_epochs} DIV {block_words}")
    active_sources = sources.filter("target > 0").select(
        "origin",
        "target",
        total_blocks.alias("seats"),
        least(max_blocks, available_blocks).alias("bids"),
    )
    # Split candidate blocks into ranges so that a large source is exploded across many tasks.
    range_starts = sequence(lit(0), col("bids") - 1, lit(_BIDS_PER_STRIDE))
    ranges = active_sources.filter("bids > 0").withColumn(
        "first", explode(range_starts)
    )
    ranges = ranges.repartition(
        get_shuffle_partitions(sources.sparkSession), "origin", "first"
    )
    range_end = least(col("first") + _BIDS_PER_STRIDE, "bids") - 1
    candidates = ranges.withColumn("block", explode(sequence("first", range_end)))
    priority = (-col("target") / (2 * col("block") + 1)).alias("priority")
    candidates = candidates.select("origin", "block", "seats", priority)
    ranked = prefix_scan(candidates, [], ["priority", "origin"], {"seat": lit(1)})
    return checkpoint(ranked.filter("seat < seats").select("origin", "block", "seat"))


def _select_blocks(
    doc_offsets: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    """Split documents at block boundaries in each epoch and keep the spans in allocated blocks."""
    quotas = blocks.groupBy("origin").agg((count("*") * block_words).alias("quota"))
    sampled_docs = join_lookup(doc_offsets, quotas, ["origin"], "inner").filter(
        "size > 0 AND offset < quota"
    )
    epoch_offsets = sequence("offset", col("quota") - 1, "source_size")
    doc_epochs = sampled_docs.select(
        "origin", "doc_id", "offset", "size", explode(epoch_offsets).alias("begin")
    )
    overlapping_blocks = expr(
        f"sequence(begin DIV {block_words}, (begin + size - 1) DIV {block_words})"
    )
    spans = doc_epochs.withColumn("block", explode(overlapping_blocks)).join(
        blocks, ["origin", "block"]
    )
    offset_in_doc = col("block") * block_words - col("begin")
    return spans.withColumns(
        {
            "start": greatest(offset_in_doc, lit(0)),
            "end": least(offset_in_doc + block_words, "size"),
            "position": col("slot") * block_words + greatest(-offset_in_doc, lit(0)),
        }
    )
