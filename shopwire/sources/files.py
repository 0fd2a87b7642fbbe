"""Utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession

_COMMIT_FILE = "_commit.json"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def matches_any(spark: SparkSession, glob: str) -> bool:
    fs, pattern = _resolve(spark, glob)
    return bool(fs.globStatus(pattern))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under ``parent`` and delete only that directory on exit."""
    path = f"{parent.rstrip('/')}/shopwire-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. No-op if ``target`` exists, as another job may have moved it."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    is_moved = not fs.exists(target_path) and fs.rename(source_path, target_path)
    if not is_moved and not fs.exists(target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_smaller_than(spark: SparkSession, path: str, limit_bytes: int) -> bool:
    """Check whether a file or directory is under ``limit_bytes``. False if it is nested."""
    fs, hadoop_path = _resolve(spark, path)
    total_bytes = 0
    for status in fs.listStatus(hadoop_path):
        total_bytes += status.getLen()
        if total_bytes >= limit_bytes or status.isDirectory():
            return False
    return True


@dataclass(frozen=True)
class Versions:
    """Versioned output directories under one root. Only committed versions are visible.

    A job writes to a draft directory and commits it last. If the job is interrupted, readers still
    see the previous version and the next attempt uses a new draft.
    """

    spark: SparkSession
    root: str

    def draft(self) -> str:
        """Return a new version path that sorts after all existing ones."""
        next_version = (
            max((int(name.partition("-")[0]) for name in self._names()), default=0) + 1
        )
        return f"{self.root}/{next_version:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, folder: str, **metadata: Any) -> None:
        """Atomically commit a draft, storing a small amount of metadata with it."""
        path = f"{folder}/{_COMMIT_FILE}"
        write_bytes(self.spark, f"{path}.pending", json.dumps(metadata).encode())
        move(self.spark, f"{path}.pending", path)

    def note(self, folder: str) -> dict[str, Any]:
        fs, hadoop_path = _resolve(self.spark, f"{folder}/{_COMMIT_FILE}")
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def committed(self) -> list[str]:
        """Return the paths of committed versions, oldest first."""
        return list(filter(self._is_committed, self._folders()))

    def latest(self) -> str | None:
        return next(filter(self._is_committed, reversed(self._folders())), None)

    def _names(self) -> list[str]:
        return [
            name for name in list_names(self.spark, self.root) if name[:8].isdigit()
        ]

    def _folders(self) -> list[str]:
        return [f"{self.root}/{name}" for name in self._names()]

    def _is_committed(self, folder: str) -> bool:
        return exists(self.spark, f"{folder}/{_COMMIT_FILE}")


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    path_class, hadoop_conf = _hadoop(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@cache
def _hadoop(context: SparkContext) -> tuple[Any, Any]:
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
