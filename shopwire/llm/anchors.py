"""Find candidate duplicate windows while shuffling only a small fraction of the corpus.

A window's *anchor* is its minimizer (Roberts et al., 2004): the minimum hash of its half-length
substrings. Identical windows have the same anchor and adjacent windows usually do too, so it is
enough to count one anchor per run of windows. A window whose anchor occurs once is guaranteed to be
unique. Hash collisions can only produce false positives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwire.llm import arrays
from shopwire.llm.blocks import Block, BlockedCorpus
from shopwire.session import get_shuffle_partitions

# Blocks are processed in slices of this many windows, regardless of document length.
_SLICE_SIZE = 1 << 19
_ANCHORS_PER_BUCKET = 1 << 20
# An anchor with more windows than this is a hot key, and partitioning by it would cause skew.
_HOT_ANCHOR_THRESHOLD = 1 << 16

_OCCURRENCES_SCHEMA = "bucket BIGINT, keys BINARY, windows BINARY, block BIGINT"
_SHARED_ANCHORS_SCHEMA = "block BIGINT, keys BINARY, crowded BINARY"


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows in one slice that share an anchor and a document."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def recurring(self) -> np.ndarray:
        """Return a mask of the runs whose anchor also occurs in another run of this slice."""
        sorted_anchors = np.sort(self.anchors)
        return arrays.is_in(
            self.anchors, sorted_anchors[1:][sorted_anchors[1:] == sorted_anchors[:-1]]
        )

    def windows(self, selected_runs: np.ndarray) -> np.ndarray:
        return arrays.concat_ranges(
            self.starts[selected_runs], self.sizes[selected_runs]
        )


@dataclass(frozen=True)
class AnchorCounter:
    """Counts the anchors of all windows of ``width`` symbols across ``buckets`` hash buckets."""

    width: int
    buckets: int

    @classmethod
    def sized_for(
        cls, corpus: BlockedCorpus, width: int, num_symbols: int
    ) -> AnchorCounter:
        estimated_runs = num_symbols * min(1, 4 / width)
        return cls(
            width,
            max(
                get_shuffle_partitions(corpus.spark),
                math.ceil(estimated_runs / _ANCHORS_PER_BUCKET),
            ),
        )

    def slices(
        self, symbols: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[AnchorRuns]:
        """Yield the anchor runs of each slice, excluding windows that cross a document boundary.

        At least one slice is yielded, even for empty input.
        """
        ngram_size = (self.width + 1) // 2
        for slice_start in range(0, max(1, len(symbols)), _SLICE_SIZE):
            hashes = arrays.rolling_hash(
                symbols[slice_start : slice_start + _SLICE_SIZE + self.width - 1],
                ngram_size,
            )
            anchors = arrays.rolling_min(hashes, self.width - ngram_size + 1)
            is_run_boundary = np.ones(len(anchors) + 1, bool)
            is_run_boundary[1:-1] = anchors[1:] != anchors[:-1]
            for boundaries in (doc_offsets, doc_offsets - self.width + 1):
                is_run_boundary[np.clip(boundaries - slice_start, 0, len(anchors))] = (
                    True
                )
            run_offsets = np.flatnonzero(is_run_boundary)
            starts = run_offsets[:-1] + slice_start
            within_doc = (
                starts + self.width
                <= doc_offsets[arrays.find_segment_indices(doc_offsets, starts) + 1]
            )
            yield AnchorRuns(
                starts[within_doc],
                np.diff(run_offsets)[within_doc],
                arrays.mix64(anchors[run_offsets[:-1][within_doc]]),
            )

    def take(
        self,
        corpus: BlockedCorpus,
        get_symbols: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Return, for each ``block``, the anchors that its slices share with any other slice.

        Each slice emits an anchor once, so even a hot anchor costs at most one row per block.
        """

        def count_occurrences(block: Block) -> pa.Table:
            slice_counts = [
                self._count(runs) for runs in self.slices(*get_symbols(block))
            ]
            keys, window_counts = map(np.concatenate, zip(*slice_counts))
            columns = {"keys": keys.astype(np.uint32), "windows": window_counts}
            rows = arrays.pack_by_key("bucket", keys >> 32, **columns)
            return pa.table(
                rows | {"block": np.full(len(rows["bucket"]), block.number)}
            )

        return (
            corpus.scan(count_occurrences, _OCCURRENCES_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(_find_shared_anchors, _SHARED_ANCHORS_SCHEMA)
        )

    def look_up(
        self, runs: AnchorRuns, shared_anchors: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: runs whose anchor occurs in another slice, and runs with a hot anchor."""
        shared_keys = arrays.flatten(shared_anchors["keys"], np.uint64)[0]
        hot_keys = shared_keys[arrays.flatten(shared_anchors["crowded"], bool)[0]]
        keys = self._keys(runs)
        return arrays.is_in(keys, shared_keys), arrays.is_in(keys, hot_keys)

    def _keys(self, runs: AnchorRuns) -> np.ndarray:
        """Build 64-bit keys: the bucket in the high 32 bits, then the anchor's low 32 bits."""
        return ((runs.anchors >> 32) % self.buckets << 32) | (runs.anchors & 0xFFFFFFFF)

    def _count(self, runs: AnchorRuns) -> tuple[np.ndarray, np.ndarray]:
        keys, key_indices = np.unique(self._keys(runs), return_inverse=True)
        window_counts = np.bincount(key_indices, runs.sizes)
        return keys, np.minimum(window_counts, np.iinfo(np.uint16).max).astype(
            np.uint16
        )


def _find_shared_anchors(sightings: pa.Table) -> pa.Table:
    keys, row_offsets = arrays.flatten(sightings["keys"], np.uint32)
    keys, sort_indices = arrays.sort_with_indices(keys.astype(np.int64))
    group_offsets = arrays.find_run_offsets(keys)
    slices_per_key = np.diff(group_offsets)
    window_counts = arrays.flatten(sightings["windows"], np.uint16)[0][sort_indices]
    is_hot = np.repeat(
        np.diff(arrays.sizes_to_offsets(window_counts)[group_offsets])
        > _HOT_ANCHOR_THRESHOLD,
        slices_per_key,
    )
    is_shared = np.repeat(slices_per_key > 1, slices_per_key)
    block_ids = np.repeat(sightings["block"].to_numpy(), np.diff(row_offsets))[
        sort_indices[is_shared]
    ]
    keys = keys[is_shared] | (sightings["bucket"][0].as_py() << 32)
    return pa.table(
        arrays.pack_by_key("block", block_ids, keys=keys, crowded=is_hot[is_shared])
    )
