"""Detect benchmark contamination in training documents using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    expr,
    greatest,
    ifnull,
    sort_array,
    struct,
    zeroifnull,
)

from shopwire.llm.positional_index import PositionalIndex
from shopwire.llm.runtime import materialize_with_stats
from shopwire.session import new_scratch_path


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slack: int = 0,
    index_path: str | None = None,
) -> DataFrame:
    """Measure each document's overlap with benchmark items, using n-grams of ``window`` words.

    ``benchmark`` has ``item_id`` and ``text``; see ``PositionalIndex.search`` for matching rules.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match),
    ``item_ids`` (distinct, sorted strings) and ``contaminated``. Pass ``index_path`` to reuse the
    index later.

    In both inputs, null or wordless texts count as zero words and long texts are never truncated.
    Items with the same id count as one. Items with a null id contribute to ``n_hit`` but are not
    listed. Rows with a duplicate ``doc_id`` each produce a row with the combined hits for that id.
    Rows with a null ``doc_id`` are dropped and other columns are ignored. An empty benchmark
    produces no hits, and empty ``docs`` produces an empty result.
    """
    if window < 1 or slack < 0:
        raise ValueError("window must be positive and slack must not be negative")
    index = PositionalIndex.build(
        docs, index_path or new_scratch_path(docs.sparkSession)
    )
    matches = index.search(benchmark, window, slack).groupBy("doc_id")
    hits = matches.agg(
        _count_covered_words(sort_array(collect_set(struct("start", "end")))).alias(
            "n_hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return (
        index.documents()
        .join(hits, "doc_id", "left")
        .withColumns(
            {"n_hit": zeroifnull("n_hit"), "item_ids": ifnull("item_ids", array())}
        )
        .withColumn("contaminated", col("n_hit") > 0)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that ``find_contamination`` flags or that have a null id, keeping all columns."""
    flagged_ids = (
        find_contamination(docs, benchmark, window)
        .filter("contaminated")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row")).filter("doc_id IS NOT NULL")
    return rows.join(materialize_with_stats(flagged_ids), "doc_id", "left_anti").select(
        "row.*"
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    """Count the words in the union of the sorted spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_words = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(n_words.alias("words"), max_end.alias("reach"))

    initial = expr("named_struct('words', 0L, 'reach', 0L)")
    return aggregate(sorted_spans, initial, add_span, lambda acc: acc["words"])
