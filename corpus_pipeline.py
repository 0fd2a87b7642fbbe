"""Training data pipeline: language ID, deduplication, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages except the last preserve the columns of
``docs``. Every stage accepts empty input, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwire.llm import queries
from shopwire.llm.decontamination import drop_contaminated
from shopwire.llm.language_id import drop_unidentified
from shopwire.llm.minhash_dedup import drop_near_duplicates
from shopwire.llm.mixing import mix_sources, repeat_documents
from shopwire.session import new_scratch_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low-confidence language prediction, including any with no letters.

    The model is trained on the labelled rows of ``docs``; if there are none, all rows are dropped.
    A null ``lang`` alone does not drop a row, and duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, queries.train_corpus_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (5-word shingle similarity >= 80%).

    Texts that are null or have no words never match as duplicates. Rows are also deduplicated by
    id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, threshold=0.8)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item.

    Texts that are null or have no words are kept. Rows with the same id are kept or dropped
    together, and rows with a null id are dropped.
    """
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each.

    A null source is treated as its own source. Texts that are null or have no words are never
    sampled, and duplicate rows count separately.
    """
    return repeat_documents(docs, mix_sources(docs, queries.SOURCE_WEIGHTS))


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write documents as compressed token ids and return each copy's location and checksum.

    A null or empty text encodes to just the end-of-document token. Copies of a document are stored
    contiguously, and rows with a null id are dropped.
    """
    return queries.write_and_summarize_tokens(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_quotes),
    ("source_mix", mix_to_weights),
    ("token_shards", write_token_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, passing intermediate results through shared storage."""
    scratch_dir = new_scratch_path(spark)
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
