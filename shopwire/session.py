"""Session configuration, shared scratch storage and concurrent execution of Spark actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shopwire.sources.files import temporary_folder

# Required for correctness: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values set by the cluster take precedence.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A batch is cached for seconds, and its mostly unique text isn't worth compressing.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keep files to a few hundred megabytes at most, however much one task writes.
    "spark.sql.files.maxRecordsPerFile": "2000000",
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams never drop late events, so their state belongs on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Task overhead is low in local mode, so let inputs of a few megabytes use all cores.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "256k",
}
# These default to hundreds of tasks. In local mode, one task per core is faster.
LOCAL_PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# Compressed values expand tenfold or more once a task loads them into a hash table.
_SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
}

# These only take effect at session startup. The cleaner removes unreferenced checkpoints.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}


def build_session(app_name: str = "shopwire") -> SparkSession:
    """Return a configured session; the master and resources come from ``spark-submit``."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS)
        .getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Every reader in ``sources`` calls this."""
    defaults = DEFAULT_SETTINGS
    if _is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        defaults = (
            defaults | LOCAL_SETTINGS | dict.fromkeys(LOCAL_PARALLELISM_KEYS, cores)
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_small_tasks(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily use small task inputs and at least ``min_partitions`` shuffle partitions."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            max(min_partitions, get_shuffle_partitions(spark))
        )
    }
    return settings(spark, _SMALL_TASK_SETTINGS | shuffle_conf)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory shared by all executors."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/shopwire-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to storage that survives executor loss, truncating lineage."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Temporarily stage ``rows`` as Parquet in shared storage for reuse across actions.

    Unlike caching, this uses no executor storage and survives executor loss, so it suits data
    that grows with the input. Each action reads only the columns and partitions that it needs.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, _get_checkpoint_root(spark)) as temp_dir:
        rows.write.partitionBy(list(partition_by)).parquet(
            f"{temp_dir}/rows", compression="snappy"
        )
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows").select(
            *rows.columns
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a bounded batch for reuse across actions. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so the cluster isn't idle while one commits.

    All actions finish before the first failure is raised. They inherit the caller's job group, so
    stopping a stream cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="shopwire-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root
