"""Store and tokenize a text batch as one byte array, with no Python object per text or word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopwire.llm.arrays import read_uint64_windows, flatten, mix64, pack_binary


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table mapping bytes in a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_WHITE_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
# For lowercased text: matches a-z, 0-9 and all non-ASCII bytes.
ALPHANUMERIC = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as binary, dropping rows with a null id."""
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    return texts.filter("doc_id IS NOT NULL")


@dataclass(frozen=True)
class Texts:
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        return cls(*flatten(column))

    def lower(self) -> Texts:
        """Return a copy with only the ASCII letters A-Z lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def translate(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def words(self, word_byte_table: bytes = NOT_WHITE_SPACE) -> Words:
        """Split each text into maximal runs of the bytes flagged in ``word_byte_table``."""
        is_word_byte = self.translate(word_byte_table).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Words as byte spans in ``data``, with each text's word offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        sizes = self.ends - self.starts
        windows = read_uint64_windows(self.data)
        seeds = mix64(np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64))
        prefixes = windows[self.starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip")
        hashes = mix64(seeds.take(sizes, mode="clip") ^ prefixes)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(sizes > offset)
            masks = _PREFIX_BYTE_MASKS.take(sizes[active] - offset, mode="clip")
            hashes[active] = mix64(
                hashes[active] ^ (windows[self.starts[active] + offset] & masks)
            )
        for idx in np.flatnonzero(sizes > _LONG_WORD_BYTES):
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        return pack_binary(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))
