"""Tests for assigning the documents in a large LSH bucket to comparison tasks."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from shopwire.llm.minhash_dedup import _meetings

SCHEMA = "doc_id BIGINT, component BIGINT, tile BIGINT, half BIGINT, main BIGINT"


def test_outliers_are_paired_with_entire_bucket_regardless_of_tile_list_size(spark):
    main_component = [
        (doc_id, 0, doc_id // 3, half_key, 0)
        for doc_id in range(30)
        for half_key in (1, 2)
    ]
    outliers = [(100, 100, -1, 1, 0), (100, 100, -1, 2, 0), (101, 101, -2, 2, 0)]
    unresolved_df = spark.createDataFrame(main_component + outliers, SCHEMA)
    rows = sorted(_meetings(unresolved_df, tiles_per_list=2).collect())
    assert rows == sorted(set(_meetings(unresolved_df).collect()))

    doc_ids_by_task = defaultdict(list)
    for row in rows:
        doc_ids_by_task[row.task].append(row.doc_id)
    candidate_pairs = {
        pair
        for doc_ids in doc_ids_by_task.values()
        for pair in combinations(doc_ids, 2)
    }
    assert candidate_pairs >= {
        (doc_id, outlier_id) for doc_id in range(30) for outlier_id in (100, 101)
    } | {(100, 101)}
    assert all(max(doc_ids) >= 100 for doc_ids in doc_ids_by_task.values())
