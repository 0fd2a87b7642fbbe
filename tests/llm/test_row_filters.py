"""Tests for applying operator results to full document rows, with and without broadcast joins."""

from __future__ import annotations

from collections import Counter

import pytest

from shopwire.llm.decontamination import drop_contaminated
from shopwire.llm.minhash_dedup import drop_near_duplicates
from shopwire.llm.mixing import mix_sources, named_weights, repeat_documents
from tests.llm.corpus import create_docs_df, generate_text, with_clashing_columns


@pytest.fixture(params=[True, False], ids=["few", "too_many"])
def few_decisions(request, set_conf) -> bool:
    set_conf("spark.sql.autoBroadcastJoinThreshold", "16k" if request.param else "-1")
    return request.param


def round_trip_parquet(df, output_dir):
    df.write.parquet(str(output_dir / "docs"))
    return df.sparkSession.read.parquet(str(output_dir / "docs"))


def has_hash_shuffle(df) -> bool:
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def test_drops_near_duplicates_and_avoids_shuffle_when_broadcast(
    spark, tmp_path, few_decisions
):
    docs_df = round_trip_parquet(
        create_docs_df(spark, [(n, generate_text(n % 190, 300)) for n in range(200)]),
        tmp_path,
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert has_hash_shuffle(deduped_df) != few_decisions
    assert sorted(deduped_df.collect()) == sorted(
        docs_df.filter("doc_id < 190").collect()
    )


def test_duplicate_ids_keep_longest_text_with_lexicographic_tiebreak(spark):
    documents = [
        (1, "b b"),
        (1, "a a"),
        (1, "c"),
        (1, None),
        (2, None),
        (2, None),
        (None, "d"),
    ]
    documents += [(3, "e"), (4, "e"), (4, "e")]
    deduped_df = drop_near_duplicates(create_docs_df(spark, documents)).select(
        "doc_id", "text"
    )
    assert sorted(deduped_df.collect()) == [(1, "a a"), (2, None), (3, "e")]


def test_drops_contaminated_docs_and_avoids_shuffle_when_broadcast(
    spark, tmp_path, few_decisions
):
    docs_df = round_trip_parquet(
        create_docs_df(spark, [(n, generate_text(n, 300)) for n in range(200)]),
        tmp_path,
    )
    benchmark_df = spark.createDataFrame(
        [("q", generate_text(7, 12))], "item_id STRING, text STRING"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert has_hash_shuffle(clean_df) != few_decisions
    assert sorted(clean_df.collect()) == sorted(docs_df.filter("doc_id != 7").collect())


def test_repeats_documents_and_avoids_shuffle_when_broadcast(
    spark, tmp_path, few_decisions
):
    rows = [(n, generate_text(n, 256), "ab"[n % 2]) for n in range(200)]
    docs_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    docs_df = round_trip_parquet(with_clashing_columns(docs_df), tmp_path)
    mixed_df = repeat_documents(docs_df, mix_sources(docs_df, named_weights({"a": 1})))
    assert has_hash_shuffle(mixed_df) != few_decisions
    assert Counter(mixed_df.collect()) == dict.fromkeys(
        docs_df.filter("source = 'a'").collect(), 2
    )
