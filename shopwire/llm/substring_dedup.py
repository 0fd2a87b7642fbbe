"""Remove repeated passages by compacting the corpus's de Bruijn graph, keeping the first copy.

Every k consecutive words are an edge from their first k - 1 words to their last, so a document is a
path. A *junction* is a node where paths meet, part, begin or end. Between two junctions lies a
nonbranching path, a *unitig*, which every document that enters it follows to its end. Compacting
by junctions (Minkin et al., 2017) takes a fixed number of joins however long the passages are:

1. The anchor census rules out the edges that occur once, which are most.
2. Grouping the other edges' nodes finds the junctions. Joined back, they cut paths into unitigs.
3. Each occurrence of a unitig is verified by a SHA-256 of the words at its source coordinates, and
   joined with the first document that has those very words.
4. The later occurrences return to their blocks, which cut them out.

Nodes are 64-bit hashes. If two collide, a unitig is cut in two, which changes no result.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopwire.llm import arrays
from shopwire.llm.anchors import AnchorCounter
from shopwire.llm.blocks import (
    SPANS_TYPE,
    Block,
    BlockedCorpus,
    merge_spans_within_documents,
    group_spans_by_document,
)
from shopwire.llm.runtime import checkpoint
from shopwire.llm.texts import Words
from shopwire.operators.joins import join_lookup

# The way through a node of a path that begins or ends there, or of paths that take different ways.
_NO_TRANSITION = 0

_VISITS_SCHEMA = "node BIGINT, way BIGINT, block BIGINT"
_UNITIGS_SCHEMA = "unitig BIGINT, digest BINARY, doc_id BIGINT, block BIGINT, start BIGINT, end BIGINT"
_RESULT_SCHEMA = f"doc_id BIGINT, n_words BIGINT, removed {SPANS_TYPE}, kept BINARY"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut out every ``min_words`` consecutive words that a document with a smaller id has too.

    Words are parted by ASCII white space and compared exactly. Returns per document ``doc_id``,
    ``n_words``, ``removed`` (the maximal half-open spans of words) and ``kept``, the text without
    those words and the white space after them. Passages are judged on the input and never cross
    documents; repeats within one document stay.

    A null text is empty, and a text under ``min_words`` stays whole. Texts of any length are read
    whole. Rows that repeat a ``doc_id`` each get a row and take nothing from each other. Rows
    without one are left out, other columns are ignored, and no rows give no rows.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    corpus = BlockedCorpus(docs)
    census = AnchorCounter.sized_for(corpus, min_words, corpus.n_bytes // 2)
    shared = checkpoint(census.take(corpus, _hash_words))
    junctions = checkpoint(
        _find_junctions(
            corpus.join(shared, partial(_emit_node_visits, census), _VISITS_SCHEMA)
        )
    )
    findings = shared.unionByName(junctions, allowMissingColumns=True)
    unitigs = checkpoint(
        corpus.join(findings, partial(_split_into_unitigs, census), _UNITIGS_SCHEMA)
    )
    result = corpus.join(
        checkpoint(_find_duplicate_occurrences(unitigs)),
        _remove_passages,
        _RESULT_SCHEMA,
    )
    return result.withColumn("kept", col("kept").cast("string"))


def _find_junctions(visits: DataFrame) -> DataFrame:
    """The visits of the nodes that two blocks pass in different ways."""
    # Both sides of the join read all columns, so they share this one shuffle.
    visits = visits.repartition("node")
    branches = (F.min("way") != F.max("way")) & (F.min("block") != F.max("block"))
    nodes = visits.groupBy("node").agg(branches.alias("branches")).filter("branches")
    return visits.join(nodes.select("node"), "node")


def _find_duplicate_occurrences(unitigs: DataFrame) -> DataFrame:
    same_words = ["unitig", "digest"]
    documents = (
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    repeated = (
        unitigs.groupBy(same_words).agg(*documents).filter("first_doc_id < last_doc_id")
    )
    later = join_lookup(unitigs, repeated, same_words, "inner").filter(
        "doc_id > first_doc_id"
    )
    return later.select("block", "start", "end")


def _hash_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = block.texts.words()
    return words.hashes(), words.bounds


@dataclass(frozen=True)
class _CandidatePaths:
    """The nodes along a block's edges that may be repeated, in the order of the text."""

    first_words: np.ndarray
    nodes: np.ndarray
    ways: np.ndarray

    @classmethod
    def of(
        cls, census: AnchorCounter, words: Words, findings: pa.Table
    ) -> _CandidatePaths:
        hashes, spans = words.hashes(), []
        for runs in census.slices(hashes, words.bounds):
            chosen = census.look_up(runs, findings)[0] | runs.recurring()
            spans.append((runs.starts[chosen], (runs.starts + runs.sizes)[chosen]))
        starts, ends = arrays.merge_spans(*map(np.concatenate, zip(*spans)))
        edges, width = ends - starts, census.width - 1
        along = hashes[arrays.concat_ranges(starts, edges + width)]
        at = arrays.concat_ranges(
            arrays.sizes_to_offsets(edges + width)[:-1], edges + 1
        )
        entering = along.take(at - 1, mode="clip")
        leaving = along.take(at + width, mode="clip")
        ways = arrays.combine(entering, leaving).view(np.int64) | 1
        bounds = arrays.sizes_to_offsets(edges + 1)
        ways[bounds[:-1]] = ways[bounds[1:] - 1] = _NO_TRANSITION
        nodes = arrays.rolling_hash(along, width)[at].view(np.int64)
        return cls(arrays.concat_ranges(starts, edges + 1), nodes, ways)

    def distinct_nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Each node once, with the one way in which the block passes it, if there is only one."""
        nodes, visited = np.unique(self.nodes, return_inverse=True)
        ways = np.empty(len(nodes), np.int64)
        ways[visited] = self.ways
        ways[visited[ways[visited] != self.ways]] = _NO_TRANSITION
        return nodes, ways


def _emit_node_visits(
    census: AnchorCounter, block: Block, findings: pa.Table
) -> pa.Table:
    nodes, ways = _CandidatePaths.of(
        census, block.texts.words(), findings
    ).distinct_nodes()
    return pa.table(
        {"node": nodes, "way": ways, "block": np.full(len(nodes), block.number)}
    )


def _split_into_unitigs(
    census: AnchorCounter, block: Block, findings: pa.Table
) -> pa.Table:
    """One row for each occurrence of a unitig, which is named after its first edge."""
    words = block.texts.words()
    paths = _CandidatePaths.of(census, words, findings)
    nodes, ways = paths.distinct_nodes()
    junctions = np.append(
        nodes[ways == _NO_TRANSITION], findings["node"].drop_null().to_numpy()
    )
    cuts = np.flatnonzero(arrays.is_in(paths.nodes, junctions))
    firsts, lasts = cuts[:-1], cuts[1:]
    # Paths begin and end in turn, so a cut is inside a path after an odd number of path ends.
    inside = np.cumsum(paths.ways[firsts] == _NO_TRANSITION) % 2 == 1
    firsts, lasts = firsts[inside], lasts[inside]
    starts = paths.first_words[firsts]
    ends = paths.first_words[lasts] + census.width - 1
    return pa.table(
        {
            "unitig": arrays.rolling_hash(paths.nodes.view(np.uint64), 2)[firsts].view(
                np.int64
            ),
            "digest": _compute_digests(words, starts, ends),
            "doc_id": block.doc_ids[arrays.find_segment_indices(words.bounds, starts)],
            "block": np.full(len(starts), block.number),
            "start": starts,
            "end": ends,
        }
    )


def _compute_digests(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    spaced, bounds = arrays.flatten(
        pc.binary_join_element_wise(words.to_arrow(), b"", b" ")
    )
    text = spaced.data
    spans = zip(bounds[starts].tolist(), bounds[ends].tolist())
    return pa.array(
        [hashlib.sha256(text[a:b]).digest()[:16] for a, b in spans], pa.binary()
    )


def _remove_passages(block: Block, passages: pa.Table) -> pa.Table:
    words = block.texts.words()
    spans = (passages["start"].to_numpy(), passages["end"].to_numpy())
    starts, ends = merge_spans_within_documents(words.bounds, *spans)
    next_words = np.append(words.starts, len(words.data))[ends]
    text_ends = block.texts.bounds[
        arrays.find_segment_indices(words.bounds, starts) + 1
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": np.diff(words.bounds),
            "removed": group_spans_by_document(words.bounds, starts, ends),
            "kept": block.without(
                words.starts[starts], np.minimum(next_words, text_ends)
            ),
        }
    )
