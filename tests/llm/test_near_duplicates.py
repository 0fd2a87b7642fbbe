"""Tests for near-duplicate document and vector detection against an all-pairs comparison."""

from __future__ import annotations

import math
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from shopwire.llm import minhash_dedup, queries
from shopwire.llm.embedding_dedup import SortPassConfig, group_similar_vectors
from shopwire.llm.minhash_dedup import Banding, TileSize, group_near_duplicates
from shopwire.llm.plain_sql import NEAR_DUPLICATE_DOCUMENTS_SQL
from shopwire.llm.private_shingles import count_private_shingles
from tests.comparing import assert_same_rows, collect_records
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_documents,
    apply_random_edits,
    normalize_documents,
    find_connected_components,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def reference_document_clusters(documents, threshold_pct: int) -> list[dict]:
    shingle_sets = {}
    for doc_id, text in normalize_documents(documents):
        words = text.lower().split()
        starts = range(max(len(words) - 4, min(len(words), 1)))
        shingles = {tuple(words[start : start + 5]) for start in starts}
        shingle_sets[doc_id] = max(shingles, shingle_sets.get(doc_id, set()), key=len)
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": root,
            "kept": n == root,
        }
        for n, root in find_connected_components(shingle_sets, edges).items()
    ]


def reference_vector_clusters(vectors: list[tuple[int, list | None]]) -> list[dict]:
    ids = {vec_id for vec_id, _ in vectors if vec_id is not None}
    valid_vectors = {
        vec_id: np.array(vector) / max(map(abs, vector))
        for vec_id, vector in vectors
        if vec_id in ids
        and any(vector or [])
        and np.isfinite(np.array(vector, float)).all()
    }
    edges = []
    for dim in {len(vector) for vector in valid_vectors.values()}:
        same_dim_ids = np.array(
            [vec_id for vec_id, vector in valid_vectors.items() if len(vector) == dim]
        )
        unit_vectors = np.array(
            [
                valid_vectors[vec_id] / np.linalg.norm(valid_vectors[vec_id])
                for vec_id in same_dim_ids
            ]
        )
        edges += same_dim_ids[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))
        ].tolist()
    degrees = dict(zip(*np.unique(edges, return_counts=True)))
    return [
        {
            "vec_id": n,
            "n_links": int(degrees.get(n, 0)),
            "component_id": root,
            "kept": n == root,
        }
        for n, root in find_connected_components(ids, edges).items()
    ]


def create_vectors_df(spark, vectors):
    vectors_df = spark.createDataFrame(
        vectors, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    return with_clashing_columns(vectors_df)


def test_clusters_edge_case_documents_with_inclusive_threshold(spark):
    def make_numbered_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    long_text = generate_text("long", 300_000)
    documents = make_edge_case_documents() + [
        (2000, long_text),
        (2001, apply_random_edits(long_text, 1, 2000)),
    ]
    documents += [(2002, long_text[: len(long_text) // 2])]
    # These pairs share 85 and 84 of 100 shingles: at and just below the Jaccard threshold.
    documents += [
        (3000, make_numbered_text("a", 104)),
        (3001, make_numbered_text("a", 89)),
    ]
    documents += [
        (3002, make_numbered_text("b", 104)),
        (3003, make_numbered_text("b", 88)),
    ]
    documents += [(4000, generate_text(4, 50))] * 2 + [
        (4001, generate_text(4, 50)),
        (4001, "two words"),
    ]
    actual = collect_records(
        group_near_duplicates(create_docs_df(spark, documents), 0.85)
    )
    assert_same_rows(actual, reference_document_clusters(documents, 85))
    dropped_ids = {
        row["doc_id"]
        for row in actual
        if not row["kept"] and 2000 <= row["doc_id"] < 5000
    }
    assert dropped_ids == {2001, 3001, 4001}


def test_clusters_larger_than_tile_size_match_reference(spark):
    base_text = generate_text("hot", 200)
    template = generate_text("template", 120)
    edit_chain = [generate_text("chain", 150)]
    for step in range(60):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    texts = [apply_random_edits(base_text, n, n % 6) for n in range(200)] + edit_chain
    # These texts are all similar enough to share LSH buckets, but each has only one near-duplicate.
    texts += [f"{template} {generate_text(n // 2, 25)} {n}" for n in range(120)]
    documents = [((n * 7919) % 1009, text) for n, text in enumerate(texts)]
    result_df = group_near_duplicates(
        create_docs_df(spark, documents), 0.85, tile_size=TileSize(16)
    )
    assert_same_rows(result_df, reference_document_clusters(documents, 85))


def test_documents_sharing_only_a_passage_are_not_compared_across_tiles(spark):
    passage = generate_text("passage", 100)
    docs_df = create_docs_df(
        spark, [(n, f"{passage} {generate_text(n, 25)}") for n in range(200)]
    )
    with mock.patch.object(
        minhash_dedup, "_meetings", wraps=minhash_dedup._meetings
    ) as spy:
        result_df = group_near_duplicates(docs_df, 0.85, tile_size=TileSize(16))
    assert result_df.filter("kept").count() == 200
    assert spy.call_args.args[0].isEmpty()


def test_counts_shingles_unique_to_one_component(spark):
    shingle_sets = [
        (1, 1, [10, 11, 12]),
        (2, 1, [11, 12, 13]),
        (-3, -3, [12, 14]),
        (4, 4, [12]),
    ]
    rows = [
        (doc_id, component, np.array(shingles, np.uint64).tobytes())
        for doc_id, component, shingles in shingle_sets
    ]
    shingles_df = spark.createDataFrame(
        rows, "doc_id BIGINT, component BIGINT, shingles BINARY"
    )
    assert dict(count_private_shingles(shingles_df, 9).collect()) == {1: 2, 2: 2, -3: 1}


def test_tensored_key_collision_rate_matches_predicted_recall():
    banding, num_pairs = Banding(), 2000
    shingles = np.random.default_rng(1).integers(
        1 << 64, size=(num_pairs, 100), dtype=np.uint64
    )
    offsets = np.arange(num_pairs + 1) * 80
    left_keys, right_keys = (
        banding.half_keys(shingles[:, n : n + 80].ravel(), offsets) for n in (0, 20)
    )
    has_collision = (
        (left_keys == right_keys).reshape(num_pairs, 2, -1).any(axis=2).all(axis=1)
    )
    assert has_collision.mean() == pytest.approx(banding.recall(0.6), abs=0.04)
    assert banding.recall(0.85) > 0.9998


def test_document_query_matches_reference_sql(spark, shop_data, corpus_sql):
    actual = collect_records(queries.find_near_duplicate_documents(spark, shop_data))
    assert not all(row["kept"] for row in actual)
    assert_same_rows(actual, corpus_sql(NEAR_DUPLICATE_DOCUMENTS_SQL))


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).collect() == []
    assert group_similar_vectors(create_vectors_df(spark, [])).collect() == []


def test_handles_edge_case_vectors_and_cluster_larger_than_window(spark):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=16)
    vectors = [
        *(centroid + 0.05 * rng.normal(size=(150, 16))),
        *rng.normal(size=(100, 16)),
    ]
    vectors = [vector.tolist() for vector in vectors] + [centroid.tolist()] * 40
    vectors += [
        None,
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
    ]
    vectors += [
        [math.inf, 1.0],
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [-1.0, -2.0],
    ]
    vectors += [[1.0, 2.0, 0.0], [1.0] * 5000, [2.0] * 5000]
    rows = [((n * 7919) % 1009, vector) for n, vector in enumerate(vectors)]
    rows += [rows[0], (None, vectors[0])]
    result_df = group_similar_vectors(
        create_vectors_df(spark, rows), window=4, tile_size=32
    )
    assert_same_rows(result_df, reference_vector_clusters(rows))


def test_high_recall_and_no_false_positives_near_cosine_threshold(spark):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.normal(size=(1500, 32, 2)))[0]
    cosines = np.where(np.arange(1500) % 3, 0.9501, 0.9499)[:, None]
    rotated = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    rows = list(enumerate(np.concatenate([planes[..., 0], rotated]).tolist()))
    expected_degrees = {
        row["vec_id"]: row["n_links"] for row in reference_vector_clusters(rows)
    }
    actual = group_similar_vectors(create_vectors_df(spark, rows), window=8).collect()
    assert all(row.n_links <= expected_degrees[row.vec_id] for row in actual)
    assert (
        sum(row.n_links for row in actual)
        >= 0.99 * sum(expected_degrees.values())
        >= 1980
    )


def test_sort_pass_config_scales_prefix_bits_and_meets_target_recall():
    for num_rows in (0, 1000, 10**6, 10**10):
        config = SortPassConfig.planned(num_rows, 0.95, 128, 0.999, seed=1)
        recall_per_pass = (1 - math.acos(0.95) / math.pi) ** config.prefix_bits
        assert num_rows / 2**config.prefix_bits <= 128
        assert 1 - (1 - recall_per_pass) ** config.count >= 0.999


def test_vector_query_matches_reference_on_sample_embeddings(spark, shop_data):
    expected = reference_vector_clusters(
        read_rows(shop_data, "embeddings", "vec_id", "embedding")
    )
    assert_same_rows(queries.find_near_duplicate_vectors(spark, shop_data), expected)
