"""Allow or block URLs by rule, falling back to logistic regression when no rule matches.

The model's features are hashed character n-grams of host and path, so it generalizes from a small
labelled table to unseen hosts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    ifnull,
    length,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from shopwire.llm import arrays
from shopwire.llm.runtime import prepare_session
from shopwire.llm.sampling import balanced_sample

ALLOW, BLOCK = "allow", "block"

_NUM_BUCKETS = 1 << 18
_NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    bias: float

    def block_chances(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        weight_sums = np.zeros(len(hosts))
        ngram_counts = np.zeros(len(hosts))
        for row_idx, buckets in _hash_ngrams(hosts, paths):
            weight_sums += np.bincount(row_idx, self.weights[buckets], len(hosts))
            ngram_counts += np.bincount(row_idx, minlength=len(hosts))
        return _sigmoid(self.bias + weight_sums / np.sqrt(np.maximum(ngram_counts, 1)))


def label_by_rules(urls_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``url`` and a ``blocked`` label for each URL that matches a rule."""
    verdict = _match_best_rule(rules, _extract_host(), _extract_path())["verdict"]
    return urls_df.select("url", (verdict == BLOCK).alias("blocked")).filter(
        "blocked IS NOT NULL"
    )


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 10_000,
    max_url_chars: int = 500,
    steps: int = 100,
    l2_penalty: float = 1e-4,
    seed: int = 1,
) -> UrlModel:
    """Train on a class-balanced sample of up to ``max_examples`` rows of ``url`` and ``blocked``.

    Rows with a null in either column are dropped, as are URLs longer than ``max_url_chars``, which
    bounds the sample size. Duplicate rows count once. If no rows remain, every score is 0.5.
    """
    prepare_session(labelled_df.sparkSession)
    valid_df = labelled_df.filter(
        col("blocked").isNotNull() & (length("url") <= max_url_chars)
    )
    examples_df = valid_df.select(
        _extract_host(), _extract_path(), col("blocked").cast("boolean")
    )
    sample = balanced_sample(examples_df, "blocked", max_examples, seed)
    if not len(sample):
        return UrlModel(np.zeros(_NUM_BUCKETS), 0.0)
    row_idx, buckets = map(
        np.concatenate, zip(*_hash_ngrams(sample["host"], sample["path"]))
    )
    return _fit_logistic_regression(
        row_idx, buckets, sample["blocked"].to_numpy(), steps, l2_penalty
    )


def classify_urls(
    urls_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, matched ``rule``, ``verdict`` and ``block_score`` for each ``url``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path runs from there to ``?`` or ``#``. The longest matching rule applies, and block rules win
    ties. If no rule matches, a URL is blocked when its score exceeds ``threshold``.

    A URL that is null, empty or lacks ``://`` has an empty host and path, so it gets the model's
    prior score. URLs are never truncated. Each input row yields one output row, including
    duplicates, and existing columns with those five names are overwritten.
    """
    # Safe to broadcast: the bucket count fixes the model size at 2 MB.
    broadcast_model = prepare_session(urls_df.sparkSession).sparkContext.broadcast(
        model
    )

    def score_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.block_chances(hosts, paths))

    block_score = arrow_udf(score_urls, "double")("host", "path")
    rule = _match_best_rule(rules, col("host"), col("path"))
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        urls_df.withColumns({"host": _extract_host(), "path": _extract_path()})
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": rule["verdict"],
                "block_score": block_score,
            }
        )
        .withColumn("verdict", coalesce("verdict", model_verdict))
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(ifnull(col("url"), lit("")), _HOST_AND_PATH_PATTERN, group)


def _extract_host() -> Column:
    return translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase).alias(
        "host"
    )


def _extract_path() -> Column:
    return _extract_url_part(2).alias("path")


def _match_best_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def to_struct(rule: Rule) -> Column:
        return struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict"))

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    cases = [when(rule.fits(host, path), to_struct(rule)) for rule in ranked_rules]
    return coalesce(*cases, lit(None).cast("STRUCT<name: STRING, verdict: STRING>"))


def _hash_ngrams(
    hosts: pa.Array, paths: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram row indices and hash buckets per field and size, using start and end markers."""
    for field_idx, column in enumerate((hosts, paths)):
        padded = [f"^{value}$" for value in column.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, padded), np.int64)
        for size in _NGRAM_SIZES:
            counts = np.maximum(lengths - size + 1, 0)
            starts = arrays.concat_ranges(arrays.sizes_to_offsets(lengths)[:-1], counts)
            hashes = arrays.mix64(
                arrays.rolling_hash(code_points, size)[starts] * 2 + field_idx
            )
            yield np.repeat(np.arange(len(counts)), counts), (
                hashes % _NUM_BUCKETS
            ).astype(np.intp)


def _fit_logistic_regression(
    row_idx: np.ndarray,
    buckets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    l2_penalty: float,
) -> UrlModel:
    """Minimize L2-regularized log loss by gradient descent with momentum."""
    num_examples = len(labels)
    learning_rate = 2.0
    momentum = 0.9
    values = 1 / np.sqrt(np.bincount(row_idx)[row_idx])
    # Model the bias as the weight of an extra constant feature.
    row_idx = np.append(row_idx, np.arange(num_examples))
    values = np.append(values, np.ones(num_examples))
    buckets = np.append(buckets, np.full(num_examples, _NUM_BUCKETS))
    weights = np.zeros(_NUM_BUCKETS + 1)
    velocity = np.zeros(_NUM_BUCKETS + 1)
    for _ in range(steps):
        errors = _sigmoid(np.bincount(row_idx, weights[buckets] * values)) - labels
        gradient = (
            np.bincount(buckets, errors[row_idx] * values) / num_examples
            + l2_penalty * weights
        )
        velocity = momentum * velocity - learning_rate * gradient
        weights += velocity
    return UrlModel(weights[:-1], float(weights[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
