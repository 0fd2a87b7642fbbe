"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document into segments of a few megabytes of text. Each segment is one
Parquet row with its own term dictionary and a posting list for every term. Building and searching
therefore need no shuffle, and even the most frequent term is distributed as evenly as the corpus.

Words are runs of a-z, 0-9 and non-ASCII characters, after A-Z is lowercased. They are compared
as bytes, so matches are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from shopwire.llm import arrays
from shopwire.llm.runtime import prepare_session, write_large_rows
from shopwire.llm.texts import ALPHANUMERIC, Texts, select_texts_with_id

_SEGMENTS_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, n_words ARRAY<BIGINT>, "
    "terms BINARY, term_sizes BINARY, frequencies BINARY, gaps BINARY"
)
_MATCHES_SCHEMA = "doc_id BIGINT, item_id STRING, start BIGINT, end BIGINT"

# A posting packs the term ID into the high 32 bits and its position in the segment into the low 32.
_POSITION_MASK = (1 << 32) - 1
_CANDIDATE_BATCH_SIZE = 1 << 19
# Per-item overhead in a broadcast block, excluding the text.
_ITEM_BYTES = 64


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index stored at ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index the full ``text`` of rows with a non-null ``doc_id``. ``path`` must not exist."""
        spark = prepare_session(docs.sparkSession)
        write_large_rows(
            select_texts_with_id(docs).mapInArrow(
                _build_inverted_index, _SEGMENTS_SCHEMA
            ),
            path,
        )
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return the ``doc_id`` and ``n_words`` of every indexed row."""
        rows = inline(arrays_zip("doc_ids", "n_words")).alias("doc_id", "n_words")
        return self._segments().select(rows)

    def search(
        self, items: DataFrame, window: int, slack: int = 0, block_bytes: int = 4 << 20
    ) -> DataFrame:
        """Find every occurrence of any ``window`` consecutive words of an item's ``text``.

        A shorter item is searched as a single phrase, and an item with no words never matches.
        ``slack`` is the total number of extra words allowed between a phrase's words, which must
        stay in order; such a match ends at the earliest possible position. Returns ``doc_id``,
        ``item_id`` as a string, and the word span [``start``, ``end``). Overlapping or adjacent
        matches from the same item row are merged.

        Items are broadcast in blocks of ``block_bytes``, and the index is scanned once per block.
        """
        segments = self._segments()
        blocks = map(
            self.spark.sparkContext.broadcast, _iter_item_blocks(items, block_bytes)
        )
        matches = [
            segments.mapInArrow(
                partial(_search_segments, b, window, slack), _MATCHES_SCHEMA
            )
            for b in blocks
        ]
        return reduce(DataFrame.unionByName, matches)

    def _segments(self) -> DataFrame:
        return (
            prepare_session(self.spark).read.schema(_SEGMENTS_SCHEMA).parquet(self.path)
        )


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts, returning the vocabulary, term IDs and text offsets."""
    words = Texts.of(texts).lower().words(ALPHANUMERIC)
    encoded = words.to_arrow().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), words.bounds


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        terms, term_ids, bounds = _encode_terms(batch["text"])
        term_bytes, term_bounds = arrays.flatten(terms)
        positions = arrays.sort_with_indices(term_ids)[1]
        frequencies = np.bincount(term_ids)
        gaps = np.diff(positions, prepend=0)
        posting_offsets = arrays.sizes_to_offsets(frequencies)[:-1]
        gaps[posting_offsets] = positions[posting_offsets]
        segment = {
            "doc_ids": batch["doc_id"].to_numpy(),
            "n_words": np.diff(bounds),
            "terms": term_bytes.tobytes(),
            "term_sizes": arrays.to_byte_planes(np.diff(term_bounds)),
            "frequencies": arrays.to_byte_planes(frequencies),
            "gaps": arrays.to_byte_planes(gaps),
        }
        yield pa.RecordBatch.from_pylist([segment])


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    schema = pa.schema({"item_id": pa.string(), "text": pa.binary()})
    rows = items.select(col("item_id").cast("string"), col("text").cast("binary"))
    block, size_bytes = [], 0
    for item_id, text in rows.filter("text IS NOT NULL").toLocalIterator():
        if block and size_bytes + len(text) > block_bytes:
            yield pa.Table.from_pylist(block, schema)
            block, size_bytes = [], 0
        block.append({"item_id": item_id, "text": text})
        size_bytes += len(text) + _ITEM_BYTES
    yield pa.Table.from_pylist(block, schema)


class _Segment:
    def __init__(self, row: dict) -> None:
        self.doc_ids = np.array(row["doc_ids"], np.int64)
        self.bounds = arrays.sizes_to_offsets(np.array(row["n_words"], np.int64))
        term_bounds = arrays.sizes_to_offsets(
            arrays.from_byte_planes(row["term_sizes"])
        )
        self.terms = arrays.pack_binary(
            np.frombuffer(row["terms"], np.uint8), term_bounds
        )
        self.frequencies = arrays.from_byte_planes(row["frequencies"])
        self.firsts = arrays.sizes_to_offsets(self.frequencies)[:-1]
        prefix_sums = arrays.sizes_to_offsets(arrays.from_byte_planes(row["gaps"]))
        term_bases = (np.arange(len(self.terms)) << 32) - prefix_sums[self.firsts]
        postings = prefix_sums[1:] + np.repeat(term_bases, self.frequencies)
        self.postings = np.append(postings, np.iinfo(np.int64).max >> 1)

    def numbers_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each vocabulary word's term ID in this segment, or -1 if it is absent."""
        vocab_indices = pc.index_in(self.terms, vocabulary).fill_null(-1).to_numpy()
        term_ids = np.full(len(vocabulary), -1)
        term_ids[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(vocab_indices >= 0)
        return term_ids

    def distance(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's next occurrence, or past the segment end if none."""
        search_keys = (term_ids << 32) + positions
        return self.postings[np.searchsorted(self.postings, search_keys)] - search_keys

    def find(self, phrases: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices, starts and ends of all matches of equal-length ``phrases``.

        Candidate starts are the rarest term's positions minus its offset in the phrase. They are
        then filtered against the other terms' posting lists in ascending frequency order.
        """
        frequency_order = np.argsort(self.frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for chunk in arrays.split_by_size(
            self.frequencies[rarest_terms], _CANDIDATE_BATCH_SIZE
        ):
            counts = self.frequencies[rarest_terms[chunk]]
            rows = np.repeat(np.arange(chunk.start, chunk.stop), counts)
            postings = self.postings[
                arrays.concat_ranges(self.firsts[rarest_terms[chunk]], counts)
            ]
            starts = (postings & _POSITION_MASK) - frequency_order[rows, 0]
            for offsets in frequency_order.T[1:]:
                term_ids = phrases[rows, offsets[rows]]
                min_positions = starts + offsets[rows] - slack
                in_range = self.distance(term_ids, min_positions) <= 2 * slack
                rows, starts = rows[in_range], starts[in_range]
            ends = starts + phrases.shape[1]
            if slack:
                rows, starts, ends = self._in_order(phrases, rows, starts, slack)
            within_doc = (
                ends
                <= self.bounds[arrays.find_segment_indices(self.bounds, starts) + 1]
            )
            yield rows[within_doc], starts[within_doc], ends[within_doc]

    def _in_order(
        self, phrases: np.ndarray, rows: np.ndarray, max_starts: np.ndarray, slack: int
    ) -> tuple[np.ndarray, ...]:
        """Match each phrase's terms in order, from every start position allowed by ``slack``."""
        start_counts = np.full(len(rows), slack + 1)
        rows = np.repeat(rows, start_counts)
        starts = arrays.concat_ranges(max_starts - slack, start_counts)
        is_start = self.distance(phrases[rows, 0], starts) == 0
        rows = rows[is_start]
        starts = starts[is_start]
        skipped = np.zeros(is_start.sum(), np.int64)
        for offset in range(1, phrases.shape[1]):
            skipped += self.distance(phrases[rows, offset], starts + offset + skipped)
            within_slack = skipped <= slack
            rows = rows[within_slack]
            starts = starts[within_slack]
            skipped = skipped[within_slack]
        return rows, starts, starts + phrases.shape[1] + skipped


def _search_segments(
    block: Broadcast, window: int, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary, vocab_indices, bounds = _encode_terms(block.value["text"])
    word_counts = np.diff(bounds)
    phrase_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
    item_indices = np.repeat(np.arange(len(word_counts)), phrase_counts)
    phrase_starts = arrays.concat_ranges(bounds[:-1], phrase_counts)
    phrase_lengths = np.minimum(word_counts, window)[item_indices]
    for segment in (_Segment(row) for batch in batches for row in batch.to_pylist()):
        term_ids = segment.numbers_of(vocabulary)[vocab_indices]
        missing_cumsum = arrays.sizes_to_offsets(term_ids < 0)
        has_all_terms = (
            missing_cumsum[phrase_starts]
            == missing_cumsum[phrase_starts + phrase_lengths]
        )
        # Spans are keyed by item. A gap after each document prevents merging across documents.
        starts = ends = np.empty(0, np.int64)
        for length in np.unique(phrase_lengths[has_all_terms]):
            phrase_indices = np.flatnonzero(has_all_terms & (phrase_lengths == length))
            phrases = term_ids[phrase_starts[phrase_indices, None] + np.arange(length)]
            for rows, match_starts, match_ends in segment.find(phrases, slack):
                shift = (
                    item_indices[phrase_indices[rows]] << 32
                ) + arrays.find_segment_indices(segment.bounds, match_starts)
                starts = np.append(starts, match_starts + shift)
                ends = np.append(ends, match_ends + shift)
                starts, ends = arrays.merge_spans(starts, ends)
        doc_offsets = segment.bounds + np.arange(len(segment.bounds))
        doc_indices = arrays.find_segment_indices(doc_offsets, starts & _POSITION_MASK)
        yield from pa.table(
            {
                "doc_id": segment.doc_ids[doc_indices],
                "item_id": block.value["item_id"].take(starts >> 32),
                "start": (starts & _POSITION_MASK) - doc_offsets[doc_indices],
                "end": (ends & _POSITION_MASK) - doc_offsets[doc_indices],
            }
        ).to_batches()
