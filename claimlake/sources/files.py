"""Minimal helpers for direct access to any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _hadoop_path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, path: str) -> Any:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, including the file system scheme."""
    return (
        _get_file_system(spark, path)
        .makeQualified(_hadoop_path(spark, path))
        .toString()
    )


def list_file_sizes(spark: SparkSession, path: str, max_files: int) -> list[int] | None:
    """List file sizes at a path, or ``None`` if it has subdirectories or exceeds ``max_files``."""
    fs = _get_file_system(spark, path)
    hadoop_path = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatusIterator(hadoop_path)
    sizes = []
    while entries.hasNext():
        entry = entries.next()
        if entry.isDirectory() or len(sizes) == max_files:
            return None
        sizes.append(entry.getLen())
    return sizes


def get_size_and_file_count(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the number of files under a directory."""
    summary = _get_file_system(spark, path).getContentSummary(_hadoop_path(spark, path))
    return summary.getLength(), summary.getFileCount()


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten."""
    existing_paths = [
        path
        for path in paths
        if _get_file_system(spark, path).exists(_hadoop_path(spark, path))
    ]
    if not existing_paths:
        return None
    files = spark.read.load(
        existing_paths, format="binaryFile", recursiveFileLookup=True
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


class UniqueDirectory:
    """An output directory with a random name to avoid collisions."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex[:12]}"
        self.path = f"{parent}/{self.name}"
        self._spark = spark

    def discard(self) -> None:
        """Delete the directory recursively when its contents are not needed."""
        _get_file_system(self._spark, self.path).delete(
            _hadoop_path(self._spark, self.path), True
        )


class JsonMetadataStore:
    """A directory of small, immutable JSON entries, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._files = _get_file_system(spark, path)

    def create(self) -> None:
        self._files.mkdirs(_hadoop_path(self._spark, self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._note(name))

    def read(self, name: str) -> Any:
        stream = self._files.open(self._note(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, name: str, content: Any) -> None:
        """Write an entry to a hidden temporary file and rename it; fail if it already exists."""
        temp_path = self._note(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._note(name)):
            raise FileExistsError(f"Another writer has added {name} to {self.path}.")

    def _note(self, name: str) -> Any:
        return _hadoop_path(self._spark, f"{self.path}/{name}.json")
