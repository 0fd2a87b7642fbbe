"""Tests for source mixing against a reference that allocates one block at a time."""

from __future__ import annotations

from collections import Counter

import pytest

from shopwire.llm import queries
from shopwire.llm.mixing import cycling_weights, mix_sources, named_weights
from tests.comparing import assert_same_rows, get_physical_plan, collect_records
from tests.llm.corpus import generate_text, read_rows, with_clashing_columns

SOURCES = ["hot"] * 12 + ["Z", "a", "a", "é", "é", None, None]
ROWS = [
    (n, generate_text(n, 1 + n % 23), SOURCES[n % len(SOURCES)]) for n in range(190)
]
ROWS += [
    (200, None, "a"),
    (201, " \n", "wordless"),
    (202, "a b", "tiny"),
    (None, "x y z", "a"),
]
ROWS += [(203, generate_text("long", 3000), "hot"), ROWS[1]]


def create_docs_df(spark, rows):
    docs_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    return with_clashing_columns(docs_df)


def compute_source_sizes(rows) -> Counter:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    return sizes


def reference_target_sizes(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped_targets = {
        source: 1 + n % 3 for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


@pytest.fixture(scope="module")
def mix(spark):
    weights = cycling_weights([1, 2, 3])
    return mix_sources(
        create_docs_df(spark, ROWS), weights, block_words=8, blocks_per_shard=50
    )


def test_caps_targets_at_three_epochs_and_redistributes_excess(mix):
    rows = mix.documents.collect()
    sizes = compute_source_sizes(ROWS)
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in ROWS)
    assert {row.source: row.source_size for row in rows} == dict(sizes)
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_target_sizes(sizes)
    )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)


def test_shard_quotas_match_sainte_lague_apportionment(mix):
    sizes = compute_source_sizes(ROWS)
    allocated = Counter()
    quotas = Counter()
    targets = {row.source: row.target for row in mix.documents.collect()}
    for block_index in range(int(sizes.total() / 8 + 0.5)):
        eligible = [
            source
            for source in targets
            if (allocated[source] + 1) * 8 <= 3 * sizes[source]
        ]
        next_source = min(
            eligible,
            key=lambda s: (-targets[s] / (2 * allocated[s] + 1), s is not None, s),
        )
        allocated[next_source] += 1
        quotas[block_index // 50, next_source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == quotas
    sampled_words = dict(mix.documents.groupBy("source").sum("taken").collect())
    assert sampled_words == {source: 8 * allocated[source] for source in sizes}


def test_pieces_fill_shards_without_gaps_or_overlaps(mix):
    offset = 0
    for piece in mix.pieces.orderBy("shard", "position").collect():
        assert piece.shard * 400 + piece.position == offset and piece.start < piece.end
        offset += piece.end - piece.start
    assert abs(offset - compute_source_sizes(ROWS).total()) <= 4


def test_selection_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    def mix_with_seed(seed: int):
        docs_df = create_docs_df(spark, ROWS[::-1]).repartition(5)
        weights = cycling_weights([1, 2, 3])
        return mix_sources(
            docs_df, weights, block_words=8, blocks_per_shard=50, seed=seed
        ).documents

    assert_same_rows(mix_with_seed(1), mix.documents)
    assert not mix_with_seed(2).exceptAll(mix.documents).isEmpty()


def test_physical_plan_has_no_python_udfs(mix):
    assert not any(
        keyword in get_physical_plan(mix.documents)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_named_weights_exclude_unlisted_sources_and_respect_epoch_cap(spark):
    rows = [
        (1, "a b c d", "small"),
        (2, generate_text(2, 100), "unnamed"),
        (3, "e f", None),
    ]
    weights = named_weights({"small": 1, None: 0.5})
    result_df = mix_sources(
        create_docs_df(spark, rows), weights, block_words=2
    ).documents
    assert {row.doc_id: row.taken for row in result_df.collect()} == {1: 12, 2: 0, 3: 6}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_mix_sources_handles_empty_input(spark, rows):
    actual = mix_sources(
        create_docs_df(spark, rows), cycling_weights([1])
    ).documents.collect()
    assert [(row.size, row.target, row.taken) for row in actual] == [(0, 0.0, 0)] * len(
        rows
    )


def test_mixture_query_meets_targets_within_one_block(spark, shop_data):
    sizes = compute_source_sizes(
        read_rows(shop_data, "documents", "doc_id", "text", "source")
    )
    rows = collect_records(queries.source_mix(spark, shop_data))
    sampled_words = Counter()
    for row in rows:
        sampled_words[row["source"]] += row["taken"]
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(
        reference_target_sizes(sizes)
    )
    assert dict(sampled_words) == pytest.approx(reference_target_sizes(sizes), abs=128)
