"""Count each document's shingles that occur in no other component, to bound its similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwire.llm import arrays
from shopwire.session import get_shuffle_partitions

_SHINGLES_PER_BUCKET = 1 << 20
# A shingle in more than this many documents of a batch is emitted once and treated as shared.
_COMMON_SHINGLE_THRESHOLD = 16

_POSTINGS_SCHEMA = (
    "bucket BIGINT, shingles BINARY, doc_ids BINARY, components BINARY, common BINARY"
)


def count_private_shingles(shingle_sets: DataFrame, max_shingles: int) -> DataFrame:
    """Return a lower bound per ``doc_id`` on how many ``shingles`` occur in no other ``component``.

    ``max_shingles`` is an upper bound on the total shingle count and sets the number of buckets.
    Documents with a count of zero are omitted. The cost is linear regardless of how many sets share
    a shingle.
    """
    buckets = max(
        get_shuffle_partitions(shingle_sets.sparkSession),
        math.ceil(max_shingles / _SHINGLES_PER_BUCKET),
    )
    doc_shingles = shingle_sets.select("doc_id", "component", "shingles")
    return (
        doc_shingles.mapInArrow(partial(_partition_shingles, buckets), _POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda postings: _find_private_shingle_docs(postings, buckets),
            "bucket BIGINT, doc_ids BINARY",
        )
        .groupBy("bucket")
        .applyInArrow(_count_by_document, "doc_id BIGINT, private BIGINT")
    )


def _partition_shingles(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, bounds = arrays.flatten(batch["shingles"], np.uint64)
        order = np.argsort(shingles)
        run_offsets = arrays.find_run_offsets(shingles[order])
        is_common = np.diff(run_offsets) > _COMMON_SHINGLE_THRESHOLD
        emit_counts = np.where(is_common, 1, np.diff(run_offsets))
        order = order[arrays.concat_ranges(run_offsets[:-1], emit_counts)]
        row_indices = arrays.find_segment_indices(bounds, order)
        yield pa.record_batch(
            arrays.pack_by_key(
                "bucket",
                shingles[order] % buckets,
                shingles=shingles[order],
                doc_ids=batch["doc_id"].to_numpy()[row_indices],
                components=batch["component"].to_numpy()[row_indices],
                common=np.repeat(is_common, emit_counts),
            )
        )


def _find_private_shingle_docs(postings: pa.Table, buckets: int) -> pa.Table:
    shingles = arrays.flatten(postings["shingles"], np.uint64)[0]
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    components = arrays.flatten(postings["components"], np.int64)[0]
    reference_component = np.empty(len(unique_shingles), np.int64)
    is_shared = np.zeros(len(unique_shingles), bool)
    reference_component[shingle_ids] = components
    is_common = arrays.flatten(postings["common"], bool)[0]
    is_shared[
        shingle_ids[is_common | (reference_component[shingle_ids] != components)]
    ] = True
    doc_ids = arrays.flatten(postings["doc_ids"], np.uint64)[0][~is_shared[shingle_ids]]
    return pa.table(
        arrays.pack_by_key("bucket", arrays.mix64(doc_ids) % buckets, doc_ids=doc_ids)
    )


def _count_by_document(holders: pa.Table) -> pa.Table:
    doc_ids, counts = np.unique(
        arrays.flatten(holders["doc_ids"], np.int64)[0], return_counts=True
    )
    return pa.table({"doc_id": doc_ids, "private": counts})
