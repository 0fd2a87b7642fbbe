"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

type Document = tuple[int | None, str | None]

# Column names the operators use internally, added to inputs to expose name collisions.
CLASHING_COLUMNS = (
    "block bucket start end size count digest kept row id key tile component offset origin times "
    "place n_words n_tokens ids shard draw target taken vector rank pass file_tokens"
).split()


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build duplicates, shared passages, repetitive texts and other edge cases, with random ids."""
    base = generate_text("base", 300)
    passage = generate_text("passage", 70)
    texts = [None, "", " \t\n", "one", "ONE", "two  words", None, "", "1 2 3 ... !!!"]
    texts += [base, base, base.upper(), base.replace(" ", "\n"), f"  {base}\r\n"]
    texts += [apply_random_edits(base, n, n % 7) for n in range(25)]
    texts += [
        f"{generate_text(n, n * 3)} {passage} {generate_text(-n, 40 - n)}"
        for n in range(40)
    ]
    texts += [passage[:49], passage[:50], passage[:51], " ".join(passage.split()[:49])]
    texts += [
        " ".join(passage.split()[:50]),
        f"{generate_text('own', 60)} and {generate_text('own', 60)}",
    ]
    texts += [
        "-" * 400,
        "-" * 50,
        "=" * 60,
        "ha " * 120,
        "ha " * 50,
        "ha ho " * 90,
        "ho ha " * 40,
    ]
    texts += [
        "Größe è\u00a0ß 日本語 😀 " * 30,
        "xè\u00a0ß 日本語 😀 Größe " * 20,
        "a\0b " * 60,
    ]
    texts += ["x" * 33 + suffix for suffix in "ab"] + [
        generate_text(n, 200, vocabulary=2) for n in "ab"
    ]
    ids = random.Random(1).sample(range(-50, 1000), len(texts))
    return [*zip(ids, texts), (2**62, base), (None, base)]


def create_docs_df(
    spark: SparkSession, documents: Iterable[Document], partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in [*CLASHING_COLUMNS, "a.b"]})


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def normalize_documents(documents: Iterable[Document]) -> list[tuple[int, bytes]]:
    """Drop null ids, encode the texts as UTF-8 (null as empty) and sort by id."""
    return sorted(
        (doc_id, (text or "").encode())
        for doc_id, text in documents
        if doc_id is not None
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
