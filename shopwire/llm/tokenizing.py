"""Encode batches of texts as token ids with the tokenizers library."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from shopwire.llm import arrays
from shopwire.llm.texts import Texts, build_byte_class_table

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_PIECES_KEPT = 1 << 20
_PIECES_PER_CALL = 2000
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]

# ASCII punctuation except "<", which starts special tokens.
_PUNCTUATION_PATTERN = r"[!-/:;=-@\[-`{-~]"
# A Latin or Cyrillic word with an optional leading space or newline and trailing punctuation.
_PLAIN_WORD_PATTERN = rf"\A[ \n]?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+{_PUNCTUATION_PATTERN}*\z"
_IS_PUNCTUATION = build_byte_class_table(_PUNCTUATION_PATTERN.encode())
_WORDS_PER_CALL = 128
# Sentinel bytes that never occur in UTF-8, so they take part in no BPE merge.
_BARRIER, _END_OF_PIECE = b"\xfe", b"\xff"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level vocabulary under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Return this worker's encoder, whose piece cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, much faster.

    A byte-level tokenizer never merges a word with the whitespace after it, so texts are split into
    pieces at those boundaries and the library encodes only the cache misses. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self._tokenizer = tokenizer
        self._model_alone = Tokenizer(tokenizer.model)
        self._by_piece = _is_plain_byte_level(tokenizer)
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, np.int32)
        self._sizes = self._uses = np.empty(0, np.int64)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids, with ``end_id`` after each text, and offsets. Nulls encode as empty."""
        encode = self._encode_by_piece if self._by_piece else self._encode_whole
        ids, offsets = encode(Texts.of(column))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = _decode_strings(arrays.pack_binary(texts.data, texts.bounds))
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        sizes = np.array([len(row) for row in ids], np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int32), arrays.sizes_to_offsets(
            sizes
        )

    def _encode_by_piece(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        self._forget_rare_pieces()
        piece_offsets = _find_piece_offsets(texts)
        pieces = arrays.pack_binary(texts.data, piece_offsets).dictionary_encode()
        cache_idx = self._look_up(pieces.dictionary)
        dict_idx = pieces.indices.to_numpy().astype(np.intp)
        starts = arrays.sizes_to_offsets(self._sizes)[cache_idx][dict_idx]
        sizes = self._sizes[cache_idx][dict_idx]
        offsets = arrays.sizes_to_offsets(sizes)[
            np.searchsorted(piece_offsets, texts.bounds)
        ]
        return self._ids[arrays.concat_ranges(starts, sizes)], offsets

    def _look_up(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        positions = pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_idx = np.full(len(unique_pieces), -1)
        cache_idx[positions[hits]] = hits
        self._uses[hits] += 1
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(unique_pieces.take(misses))
        return cache_idx

    def _learn(self, new_pieces: pa.Array) -> None:
        is_word = pc.match_substring_regex(
            new_pieces.view(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        sizes = np.empty(len(new_pieces), np.int64)
        word_ids, sizes[is_word] = self._encode_words(new_pieces.filter(is_word))
        other_ids, sizes[~is_word] = self._encode_pieces(new_pieces.filter(~is_word))
        ids = np.empty(sizes.sum(), np.int32)
        is_word_token = np.repeat(is_word, sizes)
        ids[is_word_token], ids[~is_word_token] = word_ids, other_ids
        self._ids, self._sizes = np.append(self._ids, ids), np.append(
            self._sizes, sizes
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._uses = np.pad(self._uses, (0, len(new_pieces)))

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, np.int32)]
        sizes = [np.empty(0, np.int64)]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            strings = _decode_strings(pieces[start : start + _PIECES_PER_CALL])
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            sizes.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(strings)
                )
            )
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode plain words, skipping the pre-tokenizer since their splits are known."""
        joined = Texts.of(pc.binary_join_element_wise(words, b"", _END_OF_PIECE))
        is_punct = joined.translate(_IS_PUNCTUATION)
        splits = (
            np.flatnonzero(
                (joined.data[:-1] == ord("\n")) | (is_punct[1:] > is_punct[:-1])
            )
            + 1
        )
        text = np.insert(joined.data, splits, ord(_BARRIER))
        word_ends = np.flatnonzero(text == ord(_END_OF_PIECE)) + 1
        mapped_text = _to_byte_level_alphabet(text.tobytes())
        offsets = [0, *word_ends[::_WORDS_PER_CALL], len(text)]
        encodings = self._model_alone.encode_batch_fast(
            [mapped_text[a:b] for a, b in pairwise(offsets)]
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        barrier_id, piece_end_id = map(
            self._tokenizer.token_to_id,
            _to_byte_level_alphabet(_BARRIER + _END_OF_PIECE),
        )
        ids = ids[ids != barrier_id]
        return (
            ids[ids != piece_end_id],
            np.diff(np.flatnonzero(ids == piece_end_id), prepend=-1) - 1,
        )

    def _forget_rare_pieces(self) -> None:
        if (
            len(self._pieces) > 1.25 * _PIECES_KEPT
            or len(self._ids) > 16 * _PIECES_KEPT
        ):
            most_used = np.argsort(-self._uses)[:_PIECES_KEPT]
            most_used = np.sort(
                most_used[np.cumsum(self._sizes[most_used]) <= 8 * _PIECES_KEPT]
            )
            starts, self._sizes = (
                arrays.sizes_to_offsets(self._sizes)[most_used],
                self._sizes[most_used],
            )
            self._ids = self._ids[arrays.concat_ranges(starts, self._sizes)]
            self._pieces, self._uses = (
                self._pieces.take(most_used),
                self._uses[most_used],
            )


def _decode_strings(column: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in column.to_numpy(zero_copy_only=False)
    ]


def _to_byte_level_alphabet(text: bytes) -> str:
    """Map bytes to the byte-level alphabet: visible bytes as Latin-1, the rest from U+0100 up."""
    is_remapped = np.array(
        [not chr(code).isprintable() or code == ord(" ") for code in range(256)]
    )
    alphabet = np.where(
        is_remapped, 255 + np.cumsum(is_remapped), np.arange(256)
    ).astype("<u2")
    return alphabet[np.frombuffer(text, np.uint8)].tobytes().decode("utf-16-le")


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether standard byte-level pre-tokenization is the only step before BPE merges."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    sentinels = set(_to_byte_level_alphabet(_BARRIER + _END_OF_PIECE))
    added_tokens = tokenizer.get_added_tokens_decoder()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and {token for token in tokenizer.get_vocab() if sentinels.intersection(token)}
        == sentinels
        and all(
            re.fullmatch(r"<\S+>", t.content) and not t.rstrip
            for t in added_tokens.values()
        )
    )


def _find_piece_offsets(texts: Texts) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines not preceded by whitespace."""
    data = texts.data
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte, second_prev_byte = (
        data.take(space_offsets - lag, mode="clip") for lag in (1, 2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = ~_build_white_space_suffix_table()[
        second_prev_byte, prev_byte
    ]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _build_white_space_suffix_table() -> np.ndarray:
    """Build a lookup table of the two-byte suffixes that may indicate trailing whitespace."""
    table = np.zeros((256, 256), bool)
    for encoded in _WHITE_SPACE:
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table
