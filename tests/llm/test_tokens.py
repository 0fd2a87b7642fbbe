"""Round-trip and tokenizer parity tests for encoding, Re-Pair shards and the separator scan."""

from __future__ import annotations

import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shopwire.llm import queries, tokenizing
from shopwire.llm.grammar import Grammar
from shopwire.llm.token_counts import count_tokens, list_token_files
from shopwire.llm.token_shards import TokenStore
from shopwire.llm.tokenizing import Encoder, default_tokenizer_path, load_encoder
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_documents,
    normalize_documents,
    generate_text,
    read_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *"  \n\n\t\r'sa7.,!èßÿ×日😀\x1c\x85\xa0\u2003\u3000",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def assert_encodes_like(
    tokenizer: Tokenizer, encoder: Encoder, texts: list[str | None]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=0)
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def reference_token_store(tokenizer: Tokenizer, documents) -> list[dict]:
    rows, start = [], 0
    for doc_id, text in normalize_documents(documents):
        ids = np.array(
            [*tokenizer.encode(text.decode(), add_special_tokens=False).ids, 0], "<u4"
        )
        rows.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids": ids.tobytes(),
            }
        )
        start += len(ids)
    return rows


@settings(deadline=None, max_examples=400)
@given(st.lists(st.none() | TEXTS, max_size=5))
def test_piecewise_encoding_matches_tokenizer(tokenizer, texts):
    assert_encodes_like(tokenizer, load_encoder(default_tokenizer_path()), texts)


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_PIECES_KEPT", 16)
    encoder = Encoder(Tokenizer.from_file(default_tokenizer_path()))
    for seed in range(10):
        assert_encodes_like(
            tokenizer, encoder, [generate_text(seed, 200, vocabulary=60)]
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(
        str(Path(default_tokenizer_path()).with_name("word_bpe_49k.json"))
    )
    assert_encodes_like(
        word_tokenizer,
        Encoder(word_tokenizer),
        ["Some  Words,\nhere.", None, "", "Größe"],
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=200), st.integers(2, 5), st.data())
def test_grammar_decodes_arbitrary_ranges(ids, min_count, data):
    grammar = Grammar.of(np.array(ids), 3, min_count)
    start, end = (data.draw(st.integers(0, len(ids) + 1)) for _ in range(2))
    assert grammar.decode(0, len(ids)).tolist() == ids
    assert grammar.decode(start, end).tolist() == ids[start:end]


def test_grammar_prefers_more_frequent_overlapping_pair():
    grammar = Grammar.of(np.array([1, 2, 3, 7, 1, 2, 3, 8, 2, 3]), 10, min_count=2)
    rules = list(zip(grammar.left, grammar.right, grammar.lengths))
    assert rules == [(2, 3, 2), (1, 10, 3)]
    assert grammar.sequence.tolist() == [11, 7, 11, 8, 10]


@pytest.mark.parametrize("period", [1, 1000])
def test_grammar_compresses_periodic_sequences(period):
    grammar = Grammar.of(np.arange(64_000) % period, 1000, min_count=2)
    assert len(grammar.sequence) < 20 and len(grammar.left) < period + 20


def test_token_store_round_trips_documents_and_token_ranges(spark, tokenizer, tmp_path):
    documents = [
        *make_edge_case_documents(),
        (5000, generate_text("long", 150_000)),
        (5001, "b"),
        (5001, "a"),
    ]
    documents += [(5001, "a"), (5002, "!<|endoftext|>!")]
    store = TokenStore.write(
        create_docs_df(spark, documents), str(tmp_path), shard_tokens=3000
    )
    expected = reference_token_store(tokenizer, documents)
    assert_same_rows(store.documents(), expected)
    assert_same_rows(
        store.documents(90, 400), [r for r in expected if 90 <= r["doc_id"] <= 400]
    )
    expected_bytes = b"".join(row["ids"] for row in expected)
    for start, end in [(0, 1), (2500, 12_345), (200_000, 200_007), (10**9, 10**9 + 1)]:
        chunks = sorted(store.tokens(start, end).collect())
        assert (
            b"".join(chunk.ids for chunk in chunks)
            == expected_bytes[4 * start : 4 * end]
        )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        TokenStore.write(create_docs_df(spark, []), str(tmp_path))


def test_empty_input_creates_empty_token_store(spark, tmp_path):
    assert (
        TokenStore.write(create_docs_df(spark, []), str(tmp_path)).documents().collect()
        == []
    )


def test_sample_corpus_round_trips_at_under_two_bytes_per_token(
    spark, tokenizer, shop_data, tmp_path
):
    expected = reference_token_store(
        tokenizer, read_rows(shop_data, "documents", "doc_id", "text")
    )
    for row in expected:
        row["ids_crc32"] = zlib.crc32(row.pop("ids"))
    assert_same_rows(queries.token_shards(spark, shop_data, str(tmp_path)), expected)
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert stored_bytes < 1.5 * sum(row["n_tokens"] for row in expected)


@pytest.mark.parametrize("dtype, block_bytes", [("<u2", 6), (">u4", 1 << 20)])
@pytest.mark.parametrize("by_range", [True, False])
def test_counts_tokens_in_documents_spanning_blocks(
    spark, tmp_path, dtype, block_bytes, by_range
):
    # 0x0100 next to 0x0001 contains the separator's bytes, but not aligned to a token boundary.
    ids_by_file = {
        "plain.bin": [5, 6, 0, 0, 0x0100, 0x0001, 0x0100, 0],
        "open end 100%.bin": [0, *[7] * 200, 0, 8, 9, 10, 11],
        "never ends.bin": [3] * 10,
        "empty.bin": [],
        "random.bin": np.random.default_rng(1).integers(6, size=500).tolist(),
    }
    expected = []
    for name, ids in ids_by_file.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype).tobytes() + b"\0")
        ends = [n for n, token in enumerate(ids) if token == 0] + [len(ids)] * any(
            ids[-1:]
        )
        for ordinal, (prev_end, end) in enumerate(pairwise([-1, *ends])):
            location = {"name": name, "ordinal": ordinal, "start": prev_end + 1}
            expected.append(
                location
                | {"n_tokens": end - prev_end - 1, "terminated": end < len(ids)}
            )
    files_df = list_token_files(spark, str(tmp_path))
    nulls_df = spark.createDataFrame(
        [(None, 8), ("file:/nowhere", None)], "file STRING, n_bytes LONG"
    )
    input_df = with_clashing_columns(
        files_df.union(files_df).unionByName(nulls_df, True)
    )
    counts_df = count_tokens(input_df, 0, dtype, block_bytes, by_range)
    result_df = counts_df.selectExpr(
        "substring_index(file, '/', -1) AS name", "* EXCEPT (file)"
    )
    assert_same_rows(result_df, expected)


def test_count_tokens_handles_empty_directory_and_rejects_out_of_range_end_id(
    spark, tmp_path
):
    files_df = list_token_files(spark, str(tmp_path))
    assert count_tokens(files_df, 0).collect() == []
    with pytest.raises(ValueError, match="must fit"):
        count_tokens(files_df, 70_000)
