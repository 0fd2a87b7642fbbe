"""Tests for the size-limited, balanced sample used to train the classifiers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import array_repeat, col, explode

from shopwire.llm.sampling import balanced_sample


def test_duplicate_rows_do_not_affect_balanced_sample(spark):
    examples_df = spark.range(1030).select("id", (col("id") < 30).alias("is_rare"))
    duplicates_df = examples_df.filter("is_rare").withColumn(
        "id", explode(array_repeat("id", 1000))
    )
    sample = balanced_sample(
        examples_df.union(duplicates_df), "is_rare", limit=200, seed=1
    )
    label_counts = Counter(sample["is_rare"].to_pylist())
    assert label_counts[True] == 30
    assert 70 <= label_counts[False] <= 130
    assert (
        sample.to_pylist()
        == balanced_sample(examples_df, "is_rare", 200, seed=1).to_pylist()
    )
