"""Session setup, code distribution and materialization helpers for the corpus operators."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shopwire.session import configure, materialize, new_scratch_path, settings
from shopwire.sources.files import write_bytes

# Limit batches by bytes rather than rows so long documents don't inflate worker memory usage.
BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}

# By default, Parquet would buffer 100 multi-megabyte rows before checking the page size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

_contexts_with_code: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure the session and ship the package for operators that run Python on executors."""
    configure(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    if spark.sparkContext not in _contexts_with_code:
        _distribute_package(spark)
        _contexts_with_code.add(spark.sparkContext)
    return spark


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its upstream shuffle files."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df.select("*"))


def checkpoint_by_key(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` partitioned by ``key`` so later joins on that key don't reshuffle it."""
    # A checkpoint preserves its partitioning only when AQE is disabled.
    with settings(df.sparkSession, _DISABLE_AQE_CONF):
        return checkpoint(df.repartition(key).sortWithinPartitions(key))


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize a narrow ``df`` as a table in shared storage, for joining with the texts.

    Spark only knows a checkpoint's size after shuffling both sides of a join. A table's size is
    known at planning time, so one below the session's broadcast threshold avoids shuffling the
    texts. Larger tables fall back to a shuffle join with the same result.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    # Disable compression so the file size is a reasonable estimate of the broadcast size.
    df.write.parquet(path, compression="none")
    return spark.read.schema(df.schema).parquet(path)


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write multi-megabyte rows as Parquet. Fails if ``path`` already exists."""
    df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)


def _distribute_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
