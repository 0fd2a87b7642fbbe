"""Draw a size-limited sample for training a classifier."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    xxhash64,
)

_MAX_LABELS = 1000
_HASH_RANGE = 1 << 53


def balanced_sample(
    examples: DataFrame, label_col: str, limit: int, seed: int
) -> pa.Table:
    """Sample up to ``limit`` distinct rows, roughly balanced across labels with enough rows.

    Rows are sampled by content hash, so row order, partitioning and duplicates have no effect.
    Labels must not be null. Raises ``ValueError`` if there are more than 1,000 distinct labels.
    """
    row_hash = xxhash64(lit(seed), *examples.columns)
    counts_df = examples.groupBy(label_col).agg(approx_count_distinct(row_hash))
    label_counts = counts_df.limit(_MAX_LABELS + 1).collect()
    if len(label_counts) > _MAX_LABELS:
        raise ValueError(f"{label_col} has more than {_MAX_LABELS} different values")
    if not label_counts:
        return examples.limit(0).toArrow()
    count_by_label = create_map(*[lit(value) for row in label_counts for value in row])
    hash_fraction = pmod(row_hash, _HASH_RANGE) / _HASH_RANGE
    # Estimate each row's rank in a random ordering of the distinct rows with its label.
    approx_rank = hash_fraction * count_by_label[col(label_col)]
    sampled_df = examples.filter(approx_rank < limit / len(label_counts)).distinct()
    return sampled_df.orderBy(approx_rank, *examples.columns).limit(limit).toArrow()
