"""Input and table locations for a single deployment."""

import copy
import json
import uuid
from collections.abc import Callable
from dataclasses import is_dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions.conditions import ConfigError
from claimlake.session import get_checkpoint_dir
from claimlake.settings import DEFAULTS, Settings
from claimlake.sources.files import JsonMetadataStore, fingerprint_files
from claimlake.sources.inputs import SOURCES, Source
from claimlake.sources.tables import BatchId, Table, TableSpec

BATCH_BYTES_PER_CORE = 256 * 2**20


def _to_stable_json_value(value: Any) -> Any:
    """Convert a parameter to a JSON-serializable value that is stable across processes."""
    return (
        vars(value)
        if is_dataclass(value)
        else getattr(value, "__qualname__", str(value))
    )


class Site:
    """Binds declared sources and tables to the directories of a run."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.lake_dir = (
            settings.lake_dir or f"{get_checkpoint_dir(spark)}/lake-{uuid.uuid4().hex}"
        )
        self._feed_dir = data_dir

    def read(self, source: Source) -> DataFrame:
        return source.read(self.spark, self.data_dir)

    def stream(self, source: Source, needs_order: bool = False) -> DataFrame:
        """Read a source as a stream, with micro-batches sized for the cluster.

        A file backlog is not guaranteed to be in arrival order, so ``needs_order`` reads it
        in a single batch, unless ``files_per_batch`` is set, which implies ordered files.
        """
        if source.topics and self.settings.broker:
            return self.settings.broker.subscribe(self.spark, source.topics)
        trigger_limits = {}
        if self.settings.files_per_batch:
            trigger_limits["maxFilesPerTrigger"] = self.settings.files_per_batch
        elif not needs_order:
            cores = self.spark.sparkContext.defaultParallelism
            trigger_limits["maxBytesPerTrigger"] = cores * BATCH_BYTES_PER_CORE
        return source.stream(self.spark, self._feed_dir, **trigger_limits)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.lake_dir}/tables/{spec.name}", spec)

    def stored_or(
        self, spec: TableSpec, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table if it exists in this lake; otherwise compute it with ``fallback``."""
        table = self.table(spec)
        return table.read() if table.exists() else fallback()

    def backfill(self, job: str, part: int = 0, **parameters: Any) -> BatchId:
        """Return the batch ID for a job's backfill of all or part of the data directory.

        Reruns on the same lake are idempotent and only write the tables that were missed. Changed
        input files or ``parameters`` would be silently skipped, so they raise ``ConfigError``.
        """
        if self.settings.lake_dir:
            metadata_store = JsonMetadataStore(self.spark, f"{self.lake_dir}/backfills")
            signature = {
                "input": fingerprint_files(
                    self.spark, (source.path(self.data_dir) for source in SOURCES)
                ),
                "parameters": json.dumps(
                    [self.settings.cutover, parameters], default=_to_stable_json_value
                ),
            }
            if not metadata_store.has(job):
                metadata_store.add(job, signature)
            stored_signature = metadata_store.read(job)
            if changed := [
                name for name in signature if signature[name] != stored_signature[name]
            ]:
                raise ConfigError(
                    f"{job} has filled {self.lake_dir} from other {' and '.join(changed)}. "
                    "Give it a new lake, or use workers for input that keeps growing."
                )
        return BatchId(job, part)

    def fed_from(self, feed_dir: str) -> Self:
        """Return a copy that streams from ``feed_dir`` but uses the same tables and lookups."""
        site_copy = copy.copy(self)
        site_copy._feed_dir = feed_dir
        return site_copy
