"""Store a corpus as token ids, compressed with a Re-Pair grammar per shard, with random access.

A store is a directory with two Parquet tables. ``shards`` has one row per shard: its document
metadata, plus its grammar rules, expansion lengths and final sequence as byte planes of 32-bit
integers. ``directory`` holds each shard's token offset within the corpus. It is written last, so
its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shopwire.llm import arrays
from shopwire.llm.grammar import Grammar
from shopwire.llm.runtime import prepare_session, write_large_rows
from shopwire.llm.scans import prefix_scan
from shopwire.llm.texts import select_texts_with_id
from shopwire.llm.tokenizing import default_tokenizer_path, load_encoder

_BYTE_PLANE_COLUMNS = ("left", "right", "lengths", "sequence")
_SHARDS_SCHEMA = (
    "first_doc_id BIGINT, last_doc_id BIGINT, n_tokens BIGINT, "
    "doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, terminals BIGINT, "
    "`left` BINARY, `right` BINARY, lengths BINARY, sequence BINARY"
)


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. Reads return ``ids`` as little-endian unsigned 32-bit integers."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        tokenizer_path: str | None = None,
        end_id: int = 0,
        shard_tokens: int = 1 << 18,
        min_count: int = 4,
    ) -> TokenStore:
        """Tokenize each ``text`` in full, append ``end_id``, and write in ascending ``doc_id`` order.

        ``path`` must not exist, and ``tokenizer_path`` must be readable on every executor. A shard
        holds whole documents totalling up to ``shard_tokens`` tokens, or a single longer document.
        A pair becomes a grammar rule if it can be replaced at least ``min_count`` times.

        A null or empty text encodes to just ``end_id``. Rows with a duplicate ``doc_id`` are all
        stored, sorted by text. Rows with a null ``doc_id`` are dropped, other columns are ignored,
        and empty input produces an empty store.
        """
        if end_id < 0 or shard_tokens < 1 or min_count < 2:
            raise ValueError(
                "end_id, shard_tokens and min_count must be at least 0, 1 and 2"
            )
        store = cls(prepare_session(docs_df.sparkSession), path)
        partitioned_df = select_texts_with_id(docs_df).repartitionByRange("doc_id")
        vocab_path = tokenizer_path or default_tokenizer_path()
        compress = partial(_encode_shards, vocab_path, end_id, shard_tokens, min_count)
        shards_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
            compress, _SHARDS_SCHEMA
        )
        shards_df = shards_df.withColumn("shard", monotonically_increasing_id())
        write_large_rows(shards_df, f"{path}/shards")
        sizes_df = store._shards().select("shard", "n_tokens")
        directory_df = prefix_scan(sizes_df, [], ["shard"], {"start": col("n_tokens")})
        directory_df.write.parquet(f"{path}/directory")
        return store

    def documents(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

        ``first`` and ``last`` are optional inclusive bounds on ``doc_id``.
        """
        limits = np.iinfo(np.int64)
        first = limits.min if first is None else first
        last = limits.max if last is None else last
        shards_df = self._located(
            (col("last_doc_id") >= first) & (col("first_doc_id") <= last)
        )
        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        return shards_df.mapInArrow(partial(_decode_documents, first, last), schema)

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the corpus tokens in ``[start, end)`` as ``start`` and ``ids`` per shard."""
        overlaps_range = (col("start") < end) & (col("start") + col("n_tokens") > start)
        first, last = (
            self._directory()
            .filter(overlaps_range)
            .agg(F.min("shard"), F.max("shard"))
            .first()
        )
        shards_df = self._located(col("shard").between(lit(first), lit(last)))
        return shards_df.mapInArrow(
            partial(_decode_range, start, end), "start BIGINT, ids BINARY"
        )

    def _shards(self) -> DataFrame:
        reader = prepare_session(self.spark).read.schema(
            f"{_SHARDS_SCHEMA}, shard BIGINT"
        )
        return reader.parquet(f"{self.path}/shards")

    def _directory(self) -> DataFrame:
        reader = self.spark.read.schema("shard BIGINT, n_tokens BIGINT, start BIGINT")
        return reader.parquet(f"{self.path}/directory")

    def _located(self, predicate: Column) -> DataFrame:
        return (
            self._shards()
            .filter(predicate)
            .join(self._directory().drop("n_tokens"), "shard")
        )


def _encode_shards(
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int,
    min_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoder = load_encoder(tokenizer_path)
        num_terminals = max(encoder.vocabulary_size, end_id + 1)
        ids, offsets = encoder.encode(batch["text"], end_id)
        doc_ids = batch["doc_id"].to_numpy()
        token_counts = np.diff(offsets)
        for doc_slice in arrays.split_by_size(token_counts, shard_tokens):
            grammar = Grammar.of(
                ids[offsets[doc_slice.start] : offsets[doc_slice.stop]],
                num_terminals,
                min_count,
            )
            header = {
                "first_doc_id": doc_ids[doc_slice.start],
                "last_doc_id": doc_ids[doc_slice.stop - 1],
                "n_tokens": token_counts[doc_slice].sum(),
                "doc_ids": doc_ids[doc_slice],
                "doc_tokens": token_counts[doc_slice],
                "terminals": num_terminals,
            }
            planes = {
                name: arrays.to_byte_planes(getattr(grammar, name))
                for name in _BYTE_PLANE_COLUMNS
            }
            yield pa.RecordBatch.from_pylist([header | planes])


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        planes = {
            name: arrays.from_byte_planes(shard[name]) for name in _BYTE_PLANE_COLUMNS
        }
        yield shard, Grammar(shard["terminals"], **planes)


def _decode_documents(
    first: int, last: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        doc_ids = np.array(shard["doc_ids"], np.int64)
        low = np.searchsorted(doc_ids, first)
        high = np.searchsorted(doc_ids, last, side="right")
        offsets = arrays.sizes_to_offsets(np.array(shard["doc_tokens"]))[
            low : max(low, high) + 1
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[low:high],
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.pack_binary(
                    grammar.decode(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )


def _decode_range(
    start: int, end: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        if len(ids := grammar.decode(start - shard["start"], end - shard["start"])):
            yield pa.record_batch(
                {"start": [max(start, shard["start"])], "ids": [ids.tobytes()]}
            )
