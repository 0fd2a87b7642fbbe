"""Deduplicate byte strings with longest-previous-factor (LPF) arrays, keeping the first occurrence.

A single suffix array would be many times the size of the corpus, so it is built in partitions.
This relies on suffixes with the same first ``min_bytes`` bytes having the same anchor:

1. Count anchors to filter out suffixes with no match, which is most of them.
2. Deduplicate each slice of a block locally with an LPF array and emit only first occurrences. Even
   a passage found in a third of all documents is therefore shuffled only once per slice.
3. Bucket the remaining suffixes by anchor, with adjacent suffixes sharing their bytes. To avoid
   skew, suffixes with a hot anchor are bucketed by all ``min_bytes`` bytes instead. Build an LPF
   array per bucket.
4. Join the matches back to their blocks and remove them.

Hashes are only used for partitioning. Matching compares the actual bytes, so the result is exact.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwire.llm import arrays
from shopwire.llm.anchors import AnchorCounter, AnchorRuns
from shopwire.llm.blocks import (
    SPANS_TYPE,
    Block,
    BlockedCorpus,
    merge_spans_within_documents,
    group_spans_by_document,
)
from shopwire.llm.runtime import checkpoint
from shopwire.llm.suffix_arrays import longest_previous_factors
from shopwire.session import get_shuffle_partitions

# Buckets only reach this size if the entire corpus is duplicated.
_SUFFIXES_PER_BUCKET = 1 << 21

_SUFFIXES_SCHEMA = "bucket BIGINT, block BIGINT, doc_ids BINARY, starts BINARY, sizes BINARY, data BINARY"
_MATCHES_SCHEMA = "block BIGINT, starts BINARY, sizes BINARY"
_RESULT_SCHEMA = f"doc_id BIGINT, n_bytes BIGINT, removed {SPANS_TYPE}, kept BINARY"


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every ``min_bytes``-byte substring also found in a document with a smaller ``doc_id``.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``removed`` (maximal half-open byte
    spans) and ``kept``, which is binary because a span may split a UTF-8 character. Substrings are
    matched against the original input and never cross document boundaries. Repeats within a single
    document are kept.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts
    are never truncated. Rows sharing a ``doc_id`` each produce an output row and are not
    deduplicated against each other. Rows with a null ``doc_id`` are dropped, extra columns are
    ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    corpus = BlockedCorpus(docs)
    anchor_counter = AnchorCounter.sized_for(corpus, min_bytes, corpus.n_bytes)
    shared_anchors = checkpoint(anchor_counter.take(corpus, _get_block_bytes))
    n_buckets = max(
        get_shuffle_partitions(corpus.spark),
        math.ceil(corpus.n_bytes / _SUFFIXES_PER_BUCKET),
    )
    suffixes = corpus.join(
        shared_anchors,
        partial(_partition_suffixes, anchor_counter, n_buckets),
        _SUFFIXES_SCHEMA,
    )
    matches = suffixes.groupBy("bucket").applyInArrow(
        lambda bucket: _find_matches_in_bucket(bucket, min_bytes), _MATCHES_SCHEMA
    )
    return corpus.join(
        checkpoint(matches), partial(_remove_matches, anchor_counter), _RESULT_SCHEMA
    )


def _get_block_bytes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return block.texts.data, block.texts.bounds


def _get_doc_ids_at(block: Block, starts: np.ndarray) -> np.ndarray:
    return block.doc_ids[arrays.find_segment_indices(block.texts.bounds, starts)]


def _find_repeats_in_slice(
    block: Block, runs: AnchorRuns, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of a slice's duplicate suffixes and of their first occurrences."""
    # Only periodic text, such as a row of dashes, has an anchor run longer than one window.
    starts = runs.windows(runs.recurring() | (runs.sizes > width))
    if not len(starts):
        return starts, starts
    data = block.texts.data[starts[0] : starts[-1] + width]
    lengths, sources = longest_previous_factors(
        data, starts - starts[0], starts, width, width
    )
    return starts[lengths > 0], starts[arrays.find_roots(sources)[lengths > 0]]


def _partition_suffixes(
    census: AnchorCounter, buckets: int, block: Block, shared: pa.Table
) -> pa.Table:
    """Pack the block's fragments (adjacent suffixes and their bytes) into one row per bucket."""
    slices = census.slices(*_get_block_bytes(block))
    fragments = [_build_fragments(census, block, runs, shared) for runs in slices]
    partition_keys, starts, sizes = map(np.concatenate, zip(*fragments))
    partition_keys, order = arrays.sort_with_indices(
        (partition_keys % buckets).astype(np.int64)
    )
    starts, sizes, row_offsets = (
        starts[order],
        sizes[order],
        arrays.find_run_offsets(partition_keys),
    )
    lengths = sizes + census.width - 1
    chunks = arrays.split_by_size(lengths, 1 << 20)
    data = b"".join(
        block.texts.data[arrays.concat_ranges(starts[chunk], lengths[chunk])].data
        for chunk in chunks
    )
    return pa.table(
        {
            "bucket": partition_keys[row_offsets[:-1]],
            "block": np.full(len(row_offsets) - 1, block.number),
            "doc_ids": arrays.pack_binary(_get_doc_ids_at(block, starts), row_offsets),
            "starts": arrays.pack_binary(starts.astype(np.int32), row_offsets),
            "sizes": arrays.pack_binary(sizes.astype(np.int32), row_offsets),
            "data": arrays.pack_binary(
                np.frombuffer(data, np.uint8),
                arrays.sizes_to_offsets(lengths)[row_offsets],
            ),
        }
    )


def _build_fragments(
    census: AnchorCounter, block: Block, runs: AnchorRuns, shared_anchors: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the partition key, start offset and suffix count of each fragment a slice emits."""
    is_shared, is_hot = census.look_up(runs, shared_anchors)
    starts = runs.windows(is_shared)
    partition_keys = np.repeat(runs.anchors[is_shared], runs.sizes[is_shared])
    if is_hot.any():
        needs_rehash = np.repeat(is_hot[is_shared], runs.sizes[is_shared])
        data = block.texts.data[starts[0] : starts[-1] + census.width]
        hashes = arrays.rolling_hash(data, census.width)
        partition_keys[needs_rehash] = arrays.mix64(
            hashes[starts[needs_rehash] - starts[0]]
        )
    is_first_occurrence = ~arrays.is_in(
        starts, _find_repeats_in_slice(block, runs, census.width)[0]
    )
    starts = starts[is_first_occurrence]
    partition_keys = partition_keys[is_first_occurrence]
    bounds = arrays.find_run_offsets(
        partition_keys, starts - np.arange(len(starts)), _get_doc_ids_at(block, starts)
    )
    return partition_keys[bounds[:-1]], starts[bounds[:-1]], np.diff(bounds)


def _find_matches_in_bucket(bucket: pa.Table, width: int) -> pa.Table:
    """Return each block's runs of suffixes with a ``width``-byte match in an earlier document."""
    sizes, row_offsets = arrays.flatten(bucket["sizes"], np.int32)
    data = arrays.flatten(bucket["data"])[0]
    suffix_starts = arrays.concat_ranges(
        arrays.sizes_to_offsets(sizes + width - 1)[:-1], sizes
    )
    doc_ids = np.repeat(arrays.flatten(bucket["doc_ids"], np.int64)[0], sizes)
    is_match = (
        longest_previous_factors(data, suffix_starts, doc_ids, width, width)[0] > 0
    )
    block_ids = np.repeat(
        np.repeat(bucket["block"].to_numpy(), np.diff(row_offsets)), sizes
    )[is_match]
    starts = arrays.concat_ranges(arrays.flatten(bucket["starts"], np.int32)[0], sizes)[
        is_match
    ]
    run_offsets = arrays.find_run_offsets(block_ids, starts - np.arange(len(starts)))
    starts = starts[run_offsets[:-1]].astype(np.int32)
    sizes = np.diff(run_offsets).astype(np.int32)
    return pa.table(
        arrays.pack_by_key(
            "block", block_ids[run_offsets[:-1]], starts=starts, sizes=sizes
        )
    )


def _remove_matches(census: AnchorCounter, block: Block, matches: pa.Table) -> pa.Table:
    data, bounds = _get_block_bytes(block)
    starts, sizes = (
        arrays.flatten(matches[name], np.int32)[0] for name in ("starts", "sizes")
    )
    is_match = np.zeros(len(data), bool)
    for chunk in arrays.split_by_size(sizes, 1 << 20):
        is_match[arrays.concat_ranges(starts[chunk], sizes[chunk])] = True
    for runs in census.slices(data, bounds):
        duplicate_starts, first_starts = _find_repeats_in_slice(
            block, runs, census.width
        )
        in_earlier_doc = _get_doc_ids_at(block, first_starts) < _get_doc_ids_at(
            block, duplicate_starts
        )
        is_match[duplicate_starts] = is_match[first_starts] | in_earlier_doc
    run_offsets = np.union1d(arrays.find_run_offsets(is_match), bounds)
    is_match_run = is_match[run_offsets[:-1]]
    starts, ends = merge_spans_within_documents(
        bounds,
        run_offsets[:-1][is_match_run],
        run_offsets[1:][is_match_run] + census.width - 1,
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(bounds),
            "removed": group_spans_by_document(bounds, starts, ends),
            "kept": block.without(starts, ends),
        }
    )
