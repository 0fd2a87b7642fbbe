"""Run each corpus operator on the tables in a data directory, using production parameters.

The directory contains ``documents``, ``pages``, ``embeddings`` and ``benchmark`` as NAME.parquet.
Results contain counts and digests instead of texts and ids, so runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from shopwire.llm.decontamination import find_contamination
from shopwire.llm.embedding_dedup import group_similar_vectors
from shopwire.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from shopwire.llm.minhash_dedup import group_near_duplicates
from shopwire.llm.mixing import cycling_weights, mix_sources
from shopwire.llm.substring_dedup import remove_repeated_passages
from shopwire.llm.suffix_dedup import remove_repeated_bytes
from shopwire.llm.token_shards import TokenStore
from shopwire.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from shopwire.session import configure, new_scratch_path

SOURCE_WEIGHTS = cycling_weights([1, 2, 3])
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def find_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document stats."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        _sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return per-document stats."""
    normalized_text = trim(
        regexp_replace("kept", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), min_words=50
    ).select(
        "doc_id",
        "n_words",
        _sum_span_lengths("removed").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids and return their offsets and checksums."""
    return write_and_summarize_tokens(read_corpus_table(spark, data_dir), output_dir)


def write_and_summarize_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write a token store and return its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    stored_docs = TokenStore.write(
        docs, output_dir or new_scratch_path(docs.sparkSession)
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def classify_document_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(label_by_rules(pages, URL_RULES))
    return classify_urls(pages, model, URL_RULES).drop("url")


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir), threshold=0.85)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    texts = docs.select("doc_id", _is_held_out().alias("held_out"), "text")
    return identify_languages(texts, train_corpus_language_model(docs)).drop("text")


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language ID model on the labelled documents, excluding the holdout set."""
    return train_language_model(docs.filter(~_is_held_out()))


def measure_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram from a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_corpus_table(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    mixture = mix_sources(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def find_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, group and keep flag at a 0.95 cosine similarity threshold."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _sum_span_lengths(spans_col: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
