"""Compressed block storage for operators that make multiple passes over a corpus.

The texts are shuffled once into a checkpoint partitioned by block. Later joins shuffle only the
other side, so the texts are never shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, zeroifnull

from shopwire.llm.arrays import (
    sizes_to_offsets,
    flatten,
    merge_spans,
    find_segment_indices,
    pack_binary,
    split_by_size,
)
from shopwire.llm.runtime import BATCH_BYTES, prepare_session, checkpoint_by_key
from shopwire.llm.texts import Texts, select_texts_with_id

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"

_BLOCK_SCHEMA = "n_bytes BIGINT, doc_ids BINARY, bounds BINARY, texts BINARY"


@dataclass(frozen=True)
class Block:
    """A few megabytes of whole documents, in ascending ``doc_id`` order."""

    number: int
    doc_ids: np.ndarray
    texts: Texts

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> Block:
        doc_ids, offsets = (
            flatten(row[name], np.int64)[0] for name in ("doc_ids", "bounds")
        )
        data = np.frombuffer(
            zstandard.decompress(row["texts"][0].as_buffer()), np.uint8
        )
        return cls(row["block"][0].as_py(), doc_ids, Texts(data, offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each document's bytes with the given sorted, disjoint spans removed."""
        data, offsets = self.texts.data, self.texts.bounds
        boundaries = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, offsets)
        ]
        return pack_binary(data[keep_mask], offsets - removed_before)


class BlockedCorpus:
    """Blocks of ``doc_id`` and ``text``. Null ids are dropped and null texts treated as empty."""

    def __init__(self, docs: DataFrame) -> None:
        self.spark = prepare_session(docs.sparkSession)
        # Sort so that a retried task builds the same blocks regardless of input row order.
        texts = select_texts_with_id(docs).sortWithinPartitions("doc_id", "text")
        blocks = texts.mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
        self._rows = checkpoint_by_key(
            blocks.withColumn("block", monotonically_increasing_id()), "block"
        )
        self.n_bytes: int = self._rows.agg(zeroifnull(F.sum("n_bytes"))).first()[0]

    def scan(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from func(Block.of(batch.slice(row, 1))).to_batches()

        return self._rows.mapInArrow(map_blocks, schema)

    def join(
        self, other: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup with ``other`` on ``block`` and apply ``func`` to each block and its matches."""
        cogrouped = self._rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda row, matches: func(Block.of(row), matches), schema
        )


def merge_spans_within_documents(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans without crossing document boundaries."""
    doc_indices = find_segment_indices(offsets, starts)
    starts, ends = merge_spans(starts + doc_indices, ends + doc_indices)
    doc_indices = find_segment_indices(offsets + np.arange(len(offsets)), starts)
    return starts - doc_indices, ends - doc_indices


def group_spans_by_document(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group a block's sorted spans into one list per document, with document-relative offsets."""
    doc_starts = offsets[find_segment_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in split_by_size(
            np.diff(Texts.of(batch["text"]).bounds), 2 * BATCH_BYTES
        ):
            docs = batch[block_slice]
            texts = Texts.of(docs["text"])
            row = {
                "n_bytes": len(texts.data),
                "doc_ids": docs["doc_id"].to_numpy().tobytes(),
                "bounds": texts.bounds.tobytes(),
                "texts": zstandard.compress(texts.data, 3),
            }
            yield pa.RecordBatch.from_pylist([row])
