"""Tests for byte- and passage-level deduplication against a dictionary of all sliding windows."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwire.llm import queries
from shopwire.llm.anchors import AnchorCounter
from shopwire.llm.blocks import BlockedCorpus
from shopwire.llm.plain_sql import REPEATED_PASSAGES_SQL
from shopwire.llm.substring_dedup import remove_repeated_passages
from shopwire.llm.suffix_arrays import longest_previous_factors
from shopwire.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import assert_same_rows, get_physical_plan, collect_records
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_documents,
    normalize_documents,
    generate_text,
    read_rows,
)


def compute_repeat_masks(
    sequences: list[tuple[int, bytes | tuple]], width: int
) -> list[list[bool]]:
    first_doc_by_window, masks = {}, []
    for doc_id, symbols in sequences:
        masks.append([False] * len(symbols))
        for start in range(len(symbols) - width + 1):
            if (
                first_doc_by_window.setdefault(symbols[start : start + width], doc_id)
                < doc_id
            ):
                masks[-1][start : start + width] = [True] * width
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = [
        list(run)
        for masked, run in groupby(range(len(mask)), mask.__getitem__)
        if masked
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def plain_bytes(documents, width: int) -> list[dict]:
    texts = normalize_documents(documents)
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": mask_to_spans(mask),
            "kept": bytes(byte for byte, masked in zip(text, mask) if not masked),
        }
        for (doc_id, text), mask in zip(texts, compute_repeat_masks(texts, width))
    ]


def plain_passages(documents, width: int) -> list[dict]:
    texts, rows = normalize_documents(documents), []
    tokenized_docs = [(doc_id, tuple(text.split())) for doc_id, text in texts]
    for (doc_id, text), mask in zip(texts, compute_repeat_masks(tokenized_docs, width)):
        words_with_mask = zip(re.findall(rb"\S+\s*", text), mask)
        deduped_text = re.match(rb"\s*", text)[0] + b"".join(
            word for word, masked in words_with_mask if not masked
        )
        row = {"doc_id": doc_id, "n_words": len(mask), "removed": mask_to_spans(mask)}
        rows.append(row | {"kept": deduped_text.decode()})
    return rows


PARAMETRIZE_REPEAT_REMOVERS = pytest.mark.parametrize(
    "remove, plain",
    [(remove_repeated_bytes, plain_bytes), (remove_repeated_passages, plain_passages)],
    ids=["bytes", "passages"],
)


@settings(deadline=None)
@given(st.text("ab\0", max_size=60), st.integers(1, 20), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, max_length, group_size):
    data = text.encode() + b"\xff" * max_length
    starts = np.arange(len(text))
    factors = longest_previous_factors(
        np.frombuffer(data, "u1"), starts, starts // group_size, 1, max_length
    )

    def common_prefix_length(i: int, j: int) -> int:
        return len(
            os.path.commonprefix([data[i : i + max_length], data[j : j + max_length]])
        )

    for start, length, source in zip(starts, *factors):
        earlier_starts = range(start - start % group_size)
        assert length == max(
            (common_prefix_length(start, candidate) for candidate in earlier_starts),
            default=0,
        )
        assert (
            source in earlier_starts and common_prefix_length(start, source) == length
            if length
            else source == start
        )


def test_keeps_first_occurrence_and_removes_repeats_in_later_documents(spark):
    docs_df = create_docs_df(
        spark, [(7, "x a b c\ny"), (3, "a b c a b c"), (9, "b c\ny")]
    )
    deduped_texts = {
        row.doc_id: row.kept for row in remove_repeated_passages(docs_df, 3).collect()
    }
    assert deduped_texts == {3: "a b c a b c", 7: "x y", 9: ""}
    deduped_texts = {
        row.doc_id: row.kept for row in remove_repeated_bytes(docs_df, 5).collect()
    }
    assert deduped_texts == {3: b"a b c a b c", 7: b"x\ny", 9: b""}


@PARAMETRIZE_REPEAT_REMOVERS
@pytest.mark.parametrize("width", [2, 9, 50])
def test_deduplicates_edge_case_documents_across_blocks(
    spark, set_conf, remove, plain, width
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    repeated_text = generate_text("twice", 80)
    documents = [
        *make_edge_case_documents(),
        (1001, repeated_text),
        (1001, repeated_text),
        (1002, repeated_text),
        (1002, "a"),
    ]
    assert_same_rows(
        remove(create_docs_df(spark, documents), width), plain(documents, width)
    )


@PARAMETRIZE_REPEAT_REMOVERS
def test_long_texts_are_not_truncated(spark, remove, plain):
    long_text = generate_text(
        "long", 560_000 if remove is remove_repeated_passages else 200_000, 1000
    )
    documents = [
        (1, long_text),
        (2, f"{generate_text(2, 99)} {long_text[-3000:]}"),
        (0, long_text[500_000:600_000]),
    ]
    documents += [(4, "z" * 600_000), (3, "z" * 50)]
    assert_same_rows(remove(create_docs_df(spark, documents)), plain(documents, 50))


def test_frequent_line_in_varied_contexts_is_flagged_as_skewed_and_matches_reference(
    spark,
):
    line = "All of this is made up for the test, line."
    documents = [
        (n, f"{generate_text(n, 6, 30)} {line} {generate_text(-n, 6, 30)}")
        for n in range(9000)
    ]
    docs_df = create_docs_df(spark, documents)
    corpus = BlockedCorpus(docs_df)
    anchor_counter = AnchorCounter.sized_for(corpus, 50, corpus.n_bytes)
    anchors_df = anchor_counter.take(
        corpus, lambda block: (block.texts.data, block.texts.bounds)
    )
    assert any(1 in row.crowded for row in anchors_df.collect())
    assert_same_rows(remove_repeated_bytes(docs_df), plain_bytes(documents, 50))


@PARAMETRIZE_REPEAT_REMOVERS
@pytest.mark.parametrize(
    "documents", [[], [(1, None), (2, "")]], ids=["no rows", "no text"]
)
def test_deduplication_handles_empty_input(spark, remove, plain, documents):
    assert_same_rows(remove(create_docs_df(spark, documents)), plain(documents, 50))


def test_shuffles_matches_but_not_document_text(spark):
    result_df = remove_repeated_bytes(create_docs_df(spark, [(1, "some text")]))
    assert (
        len(
            re.findall(r"^\(\d+\) Exchange", get_physical_plan(result_df), re.MULTILINE)
        )
        == 1
    )


def test_byte_query_matches_reference_on_sample_corpus(spark, shop_data):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in plain_bytes(read_rows(shop_data, "documents", "doc_id", "text"), 50)
    ]
    assert_same_rows(queries.find_repeated_bytes(spark, shop_data), expected)


def test_passage_query_matches_reference_sql(spark, shop_data, corpus_sql):
    actual = collect_records(queries.find_repeated_passages(spark, shop_data))
    assert any(0 < row["n_removed"] < row["n_words"] for row in actual)
    assert_same_rows(actual, corpus_sql(REPEATED_PASSAGES_SQL))
