"""Output tables backed by plain Parquet or JSON directories, for clusters without a table format.

Spark writes each change to a new directory under ``data/``. A numbered manifest under
``versions/`` then lists the paths that make up the table, so commits are atomic and a failed
writer leaves only orphan files. Stored rows are never overwritten or deleted from disk. Writes
within one application are serialized by a lock; two applications must not write to the same
table.

Manifests list directories, never files. A keyed write rewrites only the affected partitions. An
unpartitioned table is hash-bucketed by key instead, and its bucket count grows with its size.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import takewhile
from typing import Any, NamedTuple
from urllib.parse import unquote
from weakref import WeakValueDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.functions.json_text import WRITE_OPTIONS
from claimlake.operators.conform import align_column_types, merge_schemas
from claimlake.operators.frames import cached
from claimlake.operators.merge import MergeRule, merge_rows, replace_groups
from claimlake.sources.files import (
    UniqueDirectory,
    JsonMetadataStore,
    get_size_and_file_count,
)

# Directories relative to a table's ``data`` directory: whole writes, partitions or buckets.
Paths = Sequence[str]

# Files below this size are candidates for compaction.
SMALL_FILE_BYTES = 32 * 2**20
# Buckets are split when they reach this size, up to MAX_BUCKETS.
BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 2**14

_CHANGE_TYPE_COLUMN = "_effect"
_BUCKET_COLUMN = "key_bucket"
_COMPACTED_MARKER = "-compacted-"
_FORMAT_OPTIONS = {"parquet": {}, "json": WRITE_OPTIONS}

_table_locks: WeakValueDictionary[str, Any] = WeakValueDictionary()
_table_locks_guard = threading.Lock()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, layout and write mode.

    Batches are appended by default. A ``merge`` rule merges them by key, ``snapshot`` overwrites
    the whole table, and ``replace_by`` overwrites only the groups whose keys appear in the batch.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    merge: MergeRule | None = None
    snapshot: bool = False
    format: str = "parquet"
    replace_by: tuple[str, ...] = ()


class BatchId(NamedTuple):
    """Idempotency key for a writer's batch. A table commits each batch once, even on retries."""

    writer: str
    number: int


class WriteResult(NamedTuple):
    """Counts of the rows changed by one write."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class _BucketSpec(NamedTuple):
    """A table's bucketing columns and bucket count."""

    keys: tuple[str, ...] = ()
    buckets: int = 1

    def bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
            if self.buckets > 1
            else F.lit(0)
        )


def _parse_bucket_id(path: str) -> int:
    return int(path.partition(f"/{_BUCKET_COLUMN}=")[2] or 0)


@dataclass(frozen=True)
class _Manifest:
    """One table version: its paths, each writer's last batch, and any appended directory."""

    number: int = 0
    schema: Mapping[str, Any] = field(default_factory=StructType().jsonValue)
    paths: Paths = ()
    last_batches: Mapping[str, int] = field(default_factory=dict)
    appended: str | None = None
    bucket_keys: Sequence[str] = ()
    buckets: int = 1

    @property
    def layout(self) -> _BucketSpec:
        return _BucketSpec(tuple(self.bucket_keys), self.buckets)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def holds(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.writer, -1) >= batch.number
        )


class _ChangeSet(NamedTuple):
    """Rows to write, tagged with their change type, plus the schema and paths to retain."""

    rows: DataFrame
    schema: StructType
    kept_paths: Paths
    layout: _BucketSpec = _BucketSpec()
    is_append: bool = False


def _with_change_type(df: DataFrame, effect: str) -> DataFrame:
    return df.withColumn(_CHANGE_TYPE_COLUMN, F.lit(effect))


def _build_overwrite_changes(df: DataFrame) -> _ChangeSet:
    return _ChangeSet(
        _with_change_type(align_column_types(df, StructType()), "inserted"),
        StructType(),
        (),
    )


class Table:
    """A versioned table, created on first write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._data = f"{path}/data"
        self._notes = JsonMetadataStore(spark, f"{path}/versions")
        with _table_locks_guard:
            self._turn = _table_locks.setdefault(path, threading.Lock())

    def exists(self) -> bool:
        return self._has_version(1)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return self._rows(current.columns, current.paths)

    def read_before(self, batch: BatchId) -> DataFrame | None:
        """Read the last snapshot before ``batch`` was committed, or ``None`` if there is none."""
        version = self._current()
        while version.holds(batch):
            version = self._version(version.number - 1)
        return self._rows(version.columns, version.paths) if version.number else None

    def write(self, df: DataFrame, batch: BatchId | None = None) -> WriteResult:
        """Write a batch using the write mode in the table's spec."""
        if self.spec.merge:
            return self.merge(df, self.spec.merge, batch)
        if keys := self.spec.replace_by:
            combine = partial(replace_groups, keys=keys, effect=_CHANGE_TYPE_COLUMN)
            return self._by_key(df, keys, combine, batch)
        return self.replace(df, batch) if self.spec.snapshot else self.append(df, batch)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> WriteResult:
        """Append rows, cast to the table's column types. New columns are added to the schema."""

        def plan_changes(current: _Manifest) -> _ChangeSet:
            inserts_df = _with_change_type(
                align_column_types(df, current.columns), "inserted"
            )
            return _ChangeSet(
                inserts_df,
                current.columns,
                current.paths,
                current.layout,
                is_append=True,
            )

        return self._apply(plan_changes, batch)

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> WriteResult:
        """Overwrite the table's data and schema."""
        return self._apply(lambda _: _build_overwrite_changes(df), batch)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> WriteResult:
        """Read, transform and overwrite the table while holding the write lock."""
        return self._apply(
            lambda _: _build_overwrite_changes(transform(self.read())), None
        )

    def merge(
        self, df: DataFrame, rule: MergeRule, batch: BatchId | None = None
    ) -> WriteResult:
        """Merge rows by key, rewriting only the partitions or buckets that contain their keys."""
        combine = partial(merge_rows, rule=rule, effect=_CHANGE_TYPE_COLUMN)
        return self._by_key(
            df, rule.keys, combine, batch, rule.when_not_matched == "insert"
        )

    def compact(self) -> None:
        """Compact the small files written since the last compaction.

        The previous compaction's output is included only while its total size is small. Writers
        are not blocked; if one replaces any input file concurrently, the output is discarded.
        """

        def is_small(path: str) -> bool:
            size_bytes, file_count = get_size_and_file_count(
                self.spark, f"{self._data}/{path}"
            )
            return size_bytes < SMALL_FILE_BYTES * (
                1 if _COMPACTED_MARKER in path else file_count
            )

        base = self._current()
        newest_first = base.paths[::-1]
        num_uncompacted = len(
            list(takewhile(lambda path: _COMPACTED_MARKER not in path, newest_first))
        )
        small_paths = set(
            filter(
                is_small,
                newest_first[: num_uncompacted + 1] if base.buckets == 1 else (),
            )
        )
        if len(small_paths) < 2:
            return
        df = _with_change_type(
            self._rows(base.columns, list(small_paths)), "kept"
        ).hint("rebalance")
        output_dir = UniqueDirectory(
            self.spark, self._data, prefix=f"write=v{base.number}{_COMPACTED_MARKER}"
        )
        _, compacted_paths = self._save(_ChangeSet(df, base.columns, ()), output_dir)

        with self._turn:
            current = self._current()
            if not small_paths.issubset(current.paths):
                output_dir.discard()
                return
            base_paths = set(base.paths)
            retained_paths = [
                path
                for path in current.paths
                if path in base_paths and path not in small_paths
            ]
            paths = [
                *retained_paths,
                *compacted_paths,
                *(path for path in current.paths if path not in base_paths),
            ]
            self._publish(
                replace(current, number=current.number + 1, paths=paths, appended=None)
            )

    def follow(self, appends_per_batch: int | None = None) -> DataFrame:
        """Stream one row per table version. Use ``read_appended`` to load the appended rows."""
        self._notes.create()
        reader = self.spark.readStream.schema("appended string")
        if appends_per_batch:
            reader = reader.option("maxFilesPerTrigger", appends_per_batch)
        return reader.json(self._notes.path)

    def read_appended(self, versions_df: DataFrame) -> DataFrame:
        """Read the rows appended in a ``follow`` batch. Only directory names are collected."""
        paths = [
            version.appended for version in versions_df.collect() if version.appended
        ]
        return self._rows(self._current().columns, paths)

    def _has_version(self, number: int) -> bool:
        return self._notes.has(f"{number:012d}")

    def _version(self, number: int) -> _Manifest:
        return (
            _Manifest(**self._notes.read(f"{number:012d}")) if number else _Manifest()
        )

    def _publish(self, version: _Manifest) -> None:
        self._notes.add(f"{version.number:012d}", asdict(version))

    def _current(self) -> _Manifest:
        """Find the latest manifest. Versions are contiguous, so binary search avoids a listing."""
        low, high = 0, 1
        while self._has_version(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has_version(mid) else (low, mid)
        return self._version(low)

    def _scan(self, schema: StructType, paths: Paths) -> DataFrame:
        reader = self.spark.read.format(self.spec.format).schema(schema)
        return reader.load(
            [f"{self._data}/{path}" for path in paths], basePath=self._data
        )

    def _rows(self, schema: StructType, paths: Paths) -> DataFrame:
        if paths:
            return self._scan(schema, paths).select(*schema.names)
        return (
            self.spark.range(0)
            .select(F.lit(None).cast(schema).alias("row"))
            .select("row.*")
        )

    def _layout_for(self, version: _Manifest, keys: Sequence[str]) -> _BucketSpec:
        """Choose a bucket spec for ``keys``, estimating the table's size from one bucket."""
        sample_paths = [
            p
            for p in version.paths
            if _parse_bucket_id(p) == _parse_bucket_id(version.paths[0])
        ]
        size_bytes = sum(
            get_size_and_file_count(self.spark, f"{self._data}/{path}")[0]
            for path in sample_paths
        )
        doublings = (size_bytes // BUCKET_BYTES).bit_length()
        return _BucketSpec(tuple(keys), min(version.buckets << doublings, MAX_BUCKETS))

    def _split_partitions(
        self, version: _Manifest, keys: DataFrame
    ) -> tuple[Paths, Paths]:
        """Return the partition paths that contain any of ``keys``, and the unaffected paths."""
        dir_col = F.regexp_extract(
            "_metadata.file_path", ".*/data/(write=.*)/", 1
        ).alias("folder")
        target_df = self._scan(version.columns, version.paths).select(
            dir_col, *keys.columns
        )

        def collect_paths(df: DataFrame) -> set[str]:
            return {
                unquote(name) for (name,) in df.select("folder").distinct().collect()
            }

        affected_paths = collect_paths(target_df.join(keys, keys.columns, "left_semi"))
        affected_writes = {path.partition("/")[0] for path in affected_paths}
        sibling_paths = collect_paths(
            target_df.filter(
                F.substring_index("folder", "/", 1).isin(list(affected_writes))
            )
        )
        other_paths = [
            path
            for path in version.paths
            if path.partition("/")[0] not in affected_writes
        ]
        return sorted(affected_paths), [
            *sorted(sibling_paths - affected_paths),
            *other_paths,
        ]

    def _by_key(
        self,
        df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: BatchId | None,
        inserts_new_keys: bool = False,
    ) -> WriteResult:
        """Rewrite the partitions or buckets for ``df``'s keys with ``combine(target, source)``."""

        def plan_changes(current: _Manifest) -> _ChangeSet | None:
            source_df = align_column_types(df, current.columns)
            if not current.paths and inserts_new_keys:
                return _ChangeSet(
                    _with_change_type(source_df, "inserted"), current.columns, ()
                )
            source_df = cleanup.enter_context(cached(source_df))
            layout = (
                _BucketSpec()
                if self.spec.partition_by
                else self._layout_for(current, keys)
            )
            bucket_ids = set(source_df.agg(F.collect_set(layout.bucket())).first()[0])
            if current.number and not bucket_ids:
                return None
            affected_paths, retained_paths = current.paths, []
            if self.spec.partition_by and current.paths:
                affected_paths, retained_paths = self._split_partitions(
                    current, source_df.select(*keys)
                )
            elif layout == current.layout:
                affected_paths = [
                    path
                    for path in current.paths
                    if _parse_bucket_id(path) in bucket_ids
                ]
                retained_paths = [
                    path
                    for path in current.paths
                    if _parse_bucket_id(path) not in bucket_ids
                ]
            target_df = self._rows(current.columns or source_df.schema, affected_paths)
            return _ChangeSet(
                combine(target_df, source_df), current.columns, retained_paths, layout
            )

        with ExitStack() as cleanup:
            return self._apply(plan_changes, batch)

    def _apply(
        self,
        plan_changes: Callable[[_Manifest], _ChangeSet | None],
        batch: BatchId | None,
    ) -> WriteResult:
        """Plan changes against the current version, write them, and commit a new version."""
        with self._turn:
            current = self._current()
            if current.holds(batch) or (changes := plan_changes(current)) is None:
                return WriteResult()
            number = current.number + 1
            output_dir = UniqueDirectory(
                self.spark, self._data, prefix=f"write=v{number}-"
            )
            result, added_paths = self._save(changes, output_dir)
            if not added_paths:
                output_dir.discard()
            paths = [*changes.kept_paths, *added_paths]
            schema = merge_schemas(
                changes.schema, changes.rows.drop(_CHANGE_TYPE_COLUMN).schema
            )
            # An empty batch is a no-op, but an empty overwrite still replaces the columns.
            replaces_columns = (
                not changes.schema and schema.names != current.columns.names
            )
            if current.number and paths == current.paths and not replaces_columns:
                return result
            version = _Manifest(
                number=number,
                schema=schema.toNullable().jsonValue(),
                paths=paths,
                last_batches={**current.last_batches, **dict([batch] if batch else [])},
                appended=output_dir.name if changes.is_append and added_paths else None,
                bucket_keys=changes.layout.keys,
                buckets=changes.layout.buckets,
            )
            self._publish(version)
            return result

    def _save(
        self, changes: _ChangeSet, output_dir: UniqueDirectory
    ) -> tuple[WriteResult, Paths]:
        """Write all non-deleted rows and return the change counts and non-empty output paths."""
        is_bucketed = changes.layout.buckets > 1
        is_retained = F.col(_CHANGE_TYPE_COLUMN) != "deleted"
        df = changes.rows.withColumn(_BUCKET_COLUMN, changes.layout.bucket())
        partition_cols = [_BUCKET_COLUMN] if is_bucketed else self.spec.partition_by
        if partition_cols:
            # Rebalance to write few files per partition while splitting skewed ones across tasks.
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        counts = (
            F.count_if(F.col(_CHANGE_TYPE_COLUMN) == effect).alias(effect)
            for effect in WriteResult._fields
        )
        written_buckets = F.collect_set(
            F.when(is_retained, F.col(_BUCKET_COLUMN))
        ).alias("buckets")
        df = (
            df.observe(observation, *counts, written_buckets)
            .filter(is_retained)
            .drop(_CHANGE_TYPE_COLUMN)
        )
        writer = (df if is_bucketed else df.drop(_BUCKET_COLUMN)).write.partitionBy(
            *partition_cols
        )
        writer.save(
            output_dir.path, self.spec.format, **_FORMAT_OPTIONS[self.spec.format]
        )
        paths = [
            (
                f"{output_dir.name}/{_BUCKET_COLUMN}={bucket}"
                if is_bucketed
                else output_dir.name
            )
            for bucket in sorted(observation.get["buckets"])
        ]
        return (
            WriteResult(*(observation.get[effect] for effect in WriteResult._fields)),
            paths,
        )
