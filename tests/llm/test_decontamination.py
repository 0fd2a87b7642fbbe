"""Tests for the positional index and contamination report against a brute-force scan."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from shopwire.llm import queries
from shopwire.llm.decontamination import find_contamination
from shopwire.llm.positional_index import PositionalIndex
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_documents,
    normalize_documents,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def tokenize_words(text: bytes) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))


def build_ngram_index(items, ngram_size: int) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words((text or "").encode())
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    return ngram_index


def reference_contamination_report(documents, items) -> list[dict]:
    ngram_index = build_ngram_index(items, 10)
    rows = []
    for doc_id, text in normalize_documents(documents):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(item_ids)
        row = {"doc_id": doc_id, "n_words": len(words), "n_hit": len(hit_positions)}
        rows.append(
            row
            | {
                "item_ids": sorted(map(str, matched_ids - {None})),
                "contaminated": bool(hit_positions),
            }
        )
    return rows


def create_items_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id BIGINT, text STRING")
    )


def test_contamination_report_matches_reference_on_edge_cases(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    passage = generate_text("passage", 70)
    long_text = generate_text("long", 200_000)
    items = [
        (10, passage),
        (9, passage[100:200].upper()),
        (9, "two, words!"),
        (3, "ha " * 12),
    ]
    items += [
        (4, None),
        (5, ""),
        (6, "?!"),
        (None, "one"),
        (7, long_text[-80:]),
        (8, generate_text("no", 30)),
    ]
    items += [(11, "GRÖßE"), (12, "Größe"), (13, "ends here starts there")]
    documents = [
        *make_edge_case_documents(),
        (2000, long_text),
        (2001, "it ends here"),
        (2002, "starts there"),
    ]
    documents += [(2003, passage)] * 2
    result_df = find_contamination(
        create_docs_df(spark, documents, partitions=1), create_items_df(spark, items)
    )
    assert_same_rows(result_df, reference_contamination_report(documents, items))


@pytest.mark.parametrize("slack", [0, 1, 3])
def test_proximity_search_across_multiple_item_blocks(spark, tmp_path, slack):
    documents = [(n, generate_text(n, n % 40, vocabulary=6)) for n in range(60)]
    items = [(n, generate_text(-n, n % 8, vocabulary=7)) for n in range(1, 17)]
    expected = set()
    for doc_id, text in normalize_documents(documents):
        words = tokenize_words(text)
        for ngram, item_ids in build_ngram_index(items, 4).items():
            for start in (n for n, word in enumerate(words) if word == ngram[0]):
                candidates = iter(
                    range(start, min(start + len(ngram) + slack, len(words)))
                )
                positions = [
                    next((n for n in candidates if words[n] == word), None)
                    for word in ngram
                ]
                if None not in positions:
                    hit_span = range(start, positions[-1] + 1)
                    expected |= {
                        (doc_id, str(item_id), n)
                        for item_id in item_ids
                        for n in hit_span
                    }
    PositionalIndex.build(create_docs_df(spark, documents), str(tmp_path / "index"))
    index = PositionalIndex(spark, str(tmp_path / "index"))
    matches = index.search(
        create_items_df(spark, items), 4, slack, block_bytes=500
    ).collect()
    hits = [(m.doc_id, m.item_id, n) for m in matches for n in range(m.start, m.end)]
    assert sorted(hits) == sorted(expected)


@pytest.mark.parametrize(
    "documents, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
    ids=["no documents", "no items", "no words"],
)
def test_find_contamination_handles_empty_inputs(spark, documents, items):
    result_df = find_contamination(
        create_docs_df(spark, documents), create_items_df(spark, items)
    )
    assert_same_rows(result_df, reference_contamination_report(documents, items))


def test_contamination_query_matches_reference_on_sample_corpus(spark, shop_data):
    expected = reference_contamination_report(
        read_rows(shop_data, "documents", "doc_id", "text"),
        read_rows(shop_data, "benchmark", "item_id", "text"),
    )
    assert any(row["contaminated"] for row in expected)
    for row in expected:
        item_ids = row.pop("item_ids")
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        row.update(n_items=len(item_ids), items_sha256=digest)
    assert_same_rows(
        queries.measure_benchmark_contamination(spark, shop_data), expected
    )
