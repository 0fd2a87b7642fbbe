"""Per-stage and end-to-end tests for the pipeline from raw documents to token shards."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from shopwire.llm.queries import read_corpus_table
from tests.llm.corpus import read_rows, with_clashing_columns


def test_each_stage_drops_only_expected_documents(spark, shop_data, tmp_path):
    sample_df = read_corpus_table(spark, shop_data)
    texts = [
        row.text for row in sample_df.filter("lang = 'en' AND n_chars > 3000").take(60)
    ]
    # Reverse the word order to get synthetic English texts absent from the corpus and benchmark.
    clean_text, second_text, third_text = (
        " ".join(text.split()[::-1]) for text in texts[:3]
    )
    long_text = " ".join(" ".join(texts[3:]).split()[::-1])
    benchmark_text = read_rows(shop_data, "benchmark", "text")[0][0]
    injected_docs = {
        -9: None,
        -8: "",
        -7: "12345",
        -6: clean_text,
        -5: clean_text,
        -4: f"{clean_text} thend",
    }
    injected_docs |= {
        -3: f"{second_text} {benchmark_text}",
        -2: third_text,
        -1: long_text,
        None: second_text,
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_docs.items(), (-2, third_text)]
    ]
    docs_df = with_clashing_columns(
        sample_df.union(spark.createDataFrame(rows, sample_df.schema))
    )

    input_dtypes, counts = docs_df.dtypes, {}
    for stage_name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        run_stage(spark, docs_df, shop_data).write.parquet(str(tmp_path / stage_name))
        docs_df = spark.read.parquet(str(tmp_path / stage_name))
        counts[stage_name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    def get_injected_counts(stage: str) -> dict:
        return {
            doc_id: counts[stage][doc_id]
            for doc_id in injected_docs
            if counts[stage][doc_id]
        }

    assert get_injected_counts("language_id") == {
        -6: 1,
        -5: 1,
        -4: 1,
        -3: 1,
        -2: 2,
        -1: 1,
        None: 1,
    }
    assert get_injected_counts("near_dedup") == {-6: 1, -3: 1, -2: 1, -1: 1}
    assert get_injected_counts("decontamination") == {-6: 1, -2: 1, -1: 1}
    assert len(counts["decontamination"]) > 0.75 * sample_df.count()
    assert counts["source_mix"].keys() < counts["decontamination"].keys()
    assert 1 < max(counts["source_mix"].values()) <= 3
    assert counts["token_shards"] == counts["source_mix"]


@pytest.mark.parametrize("rows", [0, 200])
def test_full_pipeline_writes_contiguous_token_ranges(spark, shop_data, tmp_path, rows):
    for table in ("documents", "benchmark"):
        subset_df = read_corpus_table(spark, shop_data, table).limit(rows)
        subset_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    output_rows = (
        corpus_pipeline.run_pipeline(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert len(output_rows) >= rows / 2
    assert [row.doc_id for row in output_rows] == sorted(
        row.doc_id for row in output_rows
    )
    offsets = [0, *(row.start + row.n_tokens for row in output_rows)]
    assert [row.start for row in output_rows] == offsets[:-1]
