"""Identify languages with averaged hashed subword embeddings and a linear softmax classifier.

Implements the fastText model of Joulin et al., "Bag of Tricks for Efficient Text Classification"
(2017). Subwords are n-grams of two to four UTF-8 bytes from a word and its surrounding spaces. The
model is trained by stochastic gradient descent on a bounded sample. Part of the sample is held out
for calibration, so the rejection threshold can be interpreted as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from shopwire.llm import arrays
from shopwire.llm.runtime import prepare_session
from shopwire.llm.sampling import balanced_sample
from shopwire.llm.texts import Texts

UNDETERMINED = "und"

_BUCKET_BITS = 16
_SPACE = ord(" ")
# Lowercases A-Z and maps non-alphabetic ASCII bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    v if v > 127 or chr(v).isalpha() else _SPACE for v in range(256)
).lower()
# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 16
_MIN_EXCERPT_CHARS = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Uses up to ``max_examples`` excerpts, each capped at ``excerpt_chars``."""

    max_examples: int = 8000
    excerpt_chars: int = 1000
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 0.5
    calibration_share: float = 0.2
    seed: int = 1


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier.

    Logits are ``mean(embeddings) @ output``, scaled by ``sharpness * subword_counts ** growth``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each text, without truncation."""
        # Both layers are linear, so each subword's contribution to each logit can be precomputed.
        logit_table = np.ascontiguousarray((self.embeddings @ self.output).T)
        sums = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        for rows, starts, buckets in _hash_subwords(texts):
            counts[rows] += np.add.reduceat(buckets > 0, starts, dtype=np.int32)
            for language, weights in enumerate(logit_table):
                sums[rows, language] += np.add.reduceat(weights.take(buckets), starts)
        return sums / np.maximum(counts, 1)[:, None], counts

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * subword_counts**self.growth)[:, None]
        )


def train_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a class-balanced sample of ``text`` and ``lang``.

    Excerpts vary in position and length, so the model is also calibrated for short texts. Rows with
    a null language or no letters are ignored, and duplicate rows count once. If no rows remain, the
    model has no languages. The result is independent of row order and partitioning.
    """
    prepare_session(labelled.sparkSession)
    valid = labelled.select("text", "lang").filter(
        col("lang").isNotNull() & _has_letter("text")
    )
    excerpts = valid.select(
        _sample_excerpt(config).alias("text"), col("lang").cast("string")
    )
    sample = balanced_sample(excerpts, "lang", config.max_examples, config.seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    order = np.random.default_rng(config.seed).permutation(len(labels))
    texts = sample["text"].combine_chunks().take(order)
    labels = labels[order]
    n_holdout = int(len(labels) * config.calibration_share)
    weights = _fit_sgd(texts[n_holdout:], labels[n_holdout:], len(languages), config)
    return _calibrate_temperature(
        LanguageModel(tuple(languages), *weights), texts[:n_holdout], labels[:n_holdout]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and a ``rejected`` flag.

    Only ``text`` is read, and it is never truncated. Documents scoring below ``min_confidence`` are
    rejected but still get the most likely language, with ties broken by name. If a text is null or
    has no letters, or the model has no languages, the row is labelled ``und`` with score 0 and
    rejected. Every input row, including duplicates, produces one output row. Existing columns with
    these three names are overwritten.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {
            "lang_pred": prediction["language"],
            "score": prediction["score"],
            "rejected": ~_is_confident(prediction, min_confidence),
        }
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Drop the rows that ``identify_languages`` would reject, leaving the columns unchanged."""
    return docs.filter(_is_confident(_predict_language(docs, model), min_confidence))


def _is_confident(prediction: Column, min_confidence: float) -> Column:
    return (prediction["score"] >= min_confidence) & (prediction["score"] > 0)


def _has_letter(name: str) -> Column:
    return col(name).rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    # The broadcast size is fixed by the bucket count and embedding dimensions: 4 MB by default.
    broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model = broadcast_model.value
        probs = np.zeros((len(texts), 1 + len(model.languages)))
        if model.languages:
            probs[:, 1:] = model.probabilities(*model.logits(texts))
        probs[texts.is_null().to_numpy(zero_copy_only=False)] = 0
        predicted = pa.array([UNDETERMINED, *model.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted, probs.max(axis=1)], ["language", "score"]
        )

    predict_udf = arrow_udf(predict, "STRUCT<language: STRING, score: DOUBLE>")
    return predict_udf(when(_has_letter("text"), col("text").cast("binary")))


def _sample_excerpt(config: TrainingConfig) -> Column:
    """Sample a substring of log-uniform length from the text, deterministically for each seed."""
    text_hash = xxhash64(lit(config.seed), "text")
    scale = F.pow(
        config.excerpt_chars / _MIN_EXCERPT_CHARS, pmod(text_hash, 1000) / 1000
    )
    length = (scale * _MIN_EXCERPT_CHARS).cast("int")
    start = pmod(
        shiftright(text_hash, 16), greatest(F.length("text") - length + 1, lit(1))
    )
    return col("text").substr(start.cast("int") + 1, length).cast("binary")


def _hash_subwords(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, row start offsets and per-position buckets by chunk and n-gram size.

    Bucket 0 is reserved for n-grams that cross a word boundary and so are not subwords.
    """
    binary_texts = texts.cast(pa.binary()).fill_null(b"")
    padded = Texts.of(pc.binary_join_element_wise(b" ", binary_texts, b" ", b""))
    normalized = np.append(
        padded.translate(_NORMALIZATION_TABLE), np.full(3, _SPACE, np.uint8)
    )
    for offset in range(0, len(padded.data), _CHUNK_BYTES):
        chunk = normalized[offset : offset + _CHUNK_BYTES + 3]
        n_bytes, in_word = len(chunk) - 3, chunk != _SPACE
        first, last = arrays.find_segment_indices(
            padded.bounds, [offset, offset + n_bytes - 1]
        )
        starts = np.maximum(padded.bounds[first : last + 1] - offset, 0)
        subword_masks = (
            in_word[:-3] | in_word[1:-2],
            in_word[1:-2],
            in_word[1:-2] & in_word[2:-1],
        )
        ngrams = chunk[:n_bytes].astype(np.uint32)
        for shift, is_subword in enumerate(subword_masks, 1):
            ngrams = ngrams << 8 | chunk[shift : shift + n_bytes]
            buckets = (
                ((ngrams * _HASH_MULTIPLIER) >> (32 - _BUCKET_BITS)) + 1
            ) * is_subword
            yield slice(first, last + 1), starts, buckets.astype(np.intp)


def _build_subword_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct subword buckets and their relative frequencies."""
    parts_by_text: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for rows, starts, buckets in _hash_subwords(texts):
        for parts, (start, end) in zip(
            parts_by_text[rows], pairwise([*starts, len(buckets)])
        ):
            parts.append(buckets[start:end][buckets[start:end] > 0].astype(np.int32))
    histograms = (
        np.unique(np.concatenate(parts), return_counts=True) for parts in parts_by_text
    )
    return [
        (buckets, (counts / counts.sum()).astype(np.float32))
        for buckets, counts in histograms
    ]


def _fit_sgd(
    texts: pa.Array, labels: np.ndarray, n_languages: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    dim = config.dimensions
    embeddings = np.zeros(((1 << _BUCKET_BITS) + 1, dim), np.float32)
    output = rng.normal(size=(dim, n_languages)).astype(np.float32)
    bags = _build_subword_bags(texts)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(config.epochs)])
    learning_rates = np.linspace(
        config.learning_rate, 0, len(order), endpoint=False
    ).tolist()
    for example, learning_rate in zip(order, learning_rates):
        buckets, frequencies = bags[example]
        vectors = embeddings[buckets]
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output)
        error[labels[example]] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, learning_rate * (output @ error)
        )
        output -= np.outer(learning_rate * hidden, error)
    return embeddings, output


def _calibrate_temperature(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid-search a temperature that decreases with text length to minimise held-out log loss."""
    if not len(labels):
        return model
    logits, subword_counts = model.logits(texts)

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, subword_counts)[
            np.arange(len(labels)), labels
        ]
        # Clip probabilities so that a few mislabelled examples do not flatten all scores.
        return -np.log(np.maximum(probs, 1e-3)).mean()

    grid = product(np.geomspace(0.01, 10, 31).tolist(), np.linspace(0, 1, 11).tolist())
    return min((replace(model, sharpness=s, growth=g) for s, g in grid), key=log_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
