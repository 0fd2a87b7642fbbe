"""Count tokens per document in flat, unindexed token files.

Each file contains fixed-width token ids, with an end-of-document (EOD) id after each document.
Files are split into blocks that are scanned for EOD ids independently. A prefix scan then gives
each block the number of documents that ended before it and the position of the last EOD id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    try_element_at,
)

from shopwire.llm.runtime import prepare_session, checkpoint
from shopwire.llm.scans import prefix_scan
from shopwire.session import get_shuffle_partitions

_BLOCK_SUMMARIES_SCHEMA = (
    "file STRING, offset BIGINT, ends ARRAY<BIGINT>, open_end BIGINT"
)

# (token offset in the file, token ids, whether this is the file's last block)
type Block = tuple[int, np.ndarray, bool]


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file`` and ``n_bytes`` for a directory or glob. ``content`` is only read if used."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select(
        col("path").alias("file"), col("length").alias("n_bytes"), "content"
    )


def count_tokens(
    files: DataFrame,
    end_id: int,
    dtype: str = "<u2",
    block_bytes: int = 8 << 20,
    by_range: bool = True,
) -> DataFrame:
    """Return ``file``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated`` for each document.

    ``files`` is the output of ``list_token_files``, and ``dtype`` is the NumPy type of the ids.
    Ordinals and starts are zero-based per file, and ``n_tokens`` excludes the EOD id. With
    ``by_range``, tasks use Arrow range reads (local, HDFS, S3, GCS or Azure), so files can be any
    size. Disable it for storage that only Spark can read; each file must then fit in task memory.

    Consecutive EOD ids delimit an empty document, and a document may span any number of blocks.
    Ids after a file's last EOD id form an unterminated document; a trailing partial id is ignored.
    Empty files and rows with a null in either required column are skipped. Files listed more than
    once are deduplicated, extra columns are ignored, and empty input produces empty output.
    """
    token_bytes = np.dtype(dtype).itemsize
    limits = np.iinfo(dtype)
    if not limits.min <= end_id <= limits.max or block_bytes < token_bytes:
        raise ValueError(
            f"end_id must fit {dtype}, and a block must hold at least one id"
        )
    prepare_session(files.sparkSession)
    block_tokens = block_bytes // token_bytes
    if by_range:
        input_df = _distribute_ranges(files, token_bytes, block_tokens)
        read = partial(_read_range, dtype)
    else:
        input_df = files.select("file", "content").dropna()
        read = partial(_split_file, dtype, block_tokens)
    summaries = input_df.mapInArrow(
        partial(_find_document_ends, end_id, read), _BLOCK_SUMMARIES_SCHEMA
    )
    summaries = checkpoint(
        summaries if by_range else summaries.dropDuplicates(["file", "offset"])
    )
    scan_aggs = {"ended": F.size("ends")}, {"last_end": try_element_at("ends", lit(-1))}
    scanned = prefix_scan(summaries, ["file"], ["offset"], *scan_aggs)

    # Pair each end with the previous one, since a document starts right after the previous end.
    ends = array_append("ends", col("open_end"))
    previous_ends = array_prepend("ends", coalesce("last_end", lit(-1)))
    spans = arrays_zip(ends.alias("end"), previous_ends.alias("previous"))
    doc_spans = scanned.select(
        "file", "ended", "open_end", posexplode(spans).alias("nth", "span")
    )
    end = col("span.end")
    start = col("span.previous") + 1
    return doc_spans.filter(end.isNotNull()).select(
        "file",
        (col("ended") + col("nth")).alias("ordinal"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (~end.eqNullSafe(col("open_end"))).alias("terminated"),
    )


def _distribute_ranges(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return block ``offset`` and ``size`` in tokens, evenly partitioned for any file size."""
    token_count = expr(f"max(n_bytes) DIV {token_bytes}").alias("file_tokens")
    file_sizes = (
        files.filter("file IS NOT NULL")
        .groupBy("file")
        .agg(token_count)
        .filter("file_tokens > 0")
    )
    offsets = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    blocks = file_sizes.withColumn("offset", explode(offsets))
    size = least(lit(block_tokens), col("file_tokens") - col("offset"))
    n_partitions = get_shuffle_partitions(files.sparkSession)
    return blocks.withColumn("size", size).repartition(n_partitions, "file", "offset")


def _read_range(dtype: str, row: dict) -> Iterator[Block]:
    offset = row["offset"]
    size = row["size"]
    token_bytes = np.dtype(dtype).itemsize
    # Hadoop paths are unescaped and use s3a://, while Arrow expects escaped URIs and s3://.
    uri = quote(row["file"].replace("s3a://", "s3://", 1), safe="/:@")
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        ids = np.frombuffer(
            file.read_at(size * token_bytes, offset * token_bytes), dtype, size
        )
    yield offset, ids, offset + size == row["file_tokens"]


def _split_file(dtype: str, size: int, row: dict) -> Iterator[Block]:
    ids = np.frombuffer(
        row["content"], dtype, len(row["content"]) // np.dtype(dtype).itemsize
    )
    for offset in range(0, len(ids), size):
        yield offset, ids[offset : offset + size], offset + size >= len(ids)


def _find_document_ends(
    end_id: int,
    read: Callable[[dict], Iterator[Block]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's EOD offsets, plus the EOF offset if the last document is unterminated."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        for offset, ids, is_last in read(row):
            ends = offset + np.flatnonzero(ids == end_id)
            unterminated_end = (
                offset + len(ids) if is_last and ids[-1] != end_id else None
            )
            yield pa.record_batch(
                {
                    "file": [row["file"]],
                    "offset": [offset],
                    "ends": pa.array([ends], pa.list_(pa.int64())),
                    "open_end": pa.array([unterminated_end], pa.int64()),
                }
            )
