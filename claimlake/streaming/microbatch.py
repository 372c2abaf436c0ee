"""The micro-batch context, which gives a worker its clock, state, caching and outputs."""

import time
import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.frames import cached
from claimlake.session import run_in_parallel
from claimlake.site import Site
from claimlake.sources.files import JsonMetadataStore
from claimlake.sources.tables import BatchId, TableSpec, WriteResult

JOURNAL_SCHEMA = """
    worker string, batch_id bigint, table_name string, success boolean,
    inserted bigint, updated bigint, deleted bigint, error string
"""


def get_worker_dir(site: Site, worker: str) -> str:
    """Return the directory for a worker's checkpoint, batch timestamps and write journal."""
    return f"{site.lake_dir}/workers/{worker}"


def worker_table(worker: str, name: str, *partition_by: str) -> TableSpec:
    """Return the spec of an append-only table owned by one worker."""
    return TableSpec(f"by_worker/{worker}/{name}", partition_by)


def read_write_journal(site: Site, worker: str = "*") -> DataFrame:
    """Read the journal of write attempts, with each one's batch, row counts and outcome."""
    return site.spark.read.schema(JOURNAL_SCHEMA).json(
        f"{get_worker_dir(site, worker)}/journal"
    )


class MicroBatch:
    """Collects outputs and writes them in parallel on context exit.

    After a crash, Spark replays the unfinished batch with the same ID. The handler then sees the
    same timestamp and stored state as before, and tables that have already committed the batch
    skip it, so each output receives each row exactly once.
    """

    def __init__(self, site: Site, batch_id: BatchId):
        self.site = site
        self.id = batch_id
        self._outputs: dict[TableSpec, DataFrame] = {}
        self._cleanup = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        with self._cleanup:
            if exc_type is None:
                self._commit()

    @cached_property
    def now(self) -> datetime:
        """The processing time of this batch's first attempt. It never decreases across batches."""
        clock_store = self._notes("clock")
        key = str(self.id.number)
        if not clock_store.has(key):
            now = self.site.settings.now()
            clock_store.add(key, max(now, self.previous_now or now).isoformat())
        return datetime.fromisoformat(clock_store.read(key))

    @cached_property
    def previous_now(self) -> datetime | None:
        """The previous batch's ``now``, or ``None`` if that batch never accessed it."""
        clock_store = self._notes("clock")
        key = str(self.id.number - 1)
        return (
            datetime.fromisoformat(clock_store.read(key))
            if clock_store.has(key)
            else None
        )

    @property
    def tidies_up(self) -> bool:
        """Whether periodic compaction and cleanup are due in this batch."""
        return (self.id.number + 1) % self.site.settings.compact_every == 0

    @property
    def outputs(self) -> list[TableSpec]:
        """The tables that rows have been emitted to."""
        return list(self._outputs)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by several outputs until the batch ends.

        It is materialized eagerly; otherwise each parallel write would recompute it.
        """
        return self._cleanup.enter_context(cached(df))

    def stored(self, spec: TableSpec) -> DataFrame | None:
        """Read a worker's table as of the previous batch, or ``None`` if it did not exist yet."""
        return self.site.table(spec).read_before(self.id)

    def private_table(self, name: str) -> TableSpec:
        """Return the spec of an append-only table private to this worker."""
        return worker_table(self.id.writer, name)

    def emit(self, spec: TableSpec, df: DataFrame) -> None:
        pending_df = self._outputs.get(spec)
        self._outputs[spec] = df if pending_df is None else pending_df.unionByName(df)

    def tally(self, spec: TableSpec, df: DataFrame, group_by: Sequence[str]) -> None:
        """Emit the batch's row count for each group."""
        counts_df = df.groupBy(*group_by).agg(F.count("*").alias("row_count"))
        self.emit(
            spec, counts_df.withColumn("batch_id", F.lit(self.id.number).cast("bigint"))
        )

    def _commit(self) -> None:
        """Write all outputs, record each outcome in the journal, and raise if any write failed."""
        results = run_in_parallel(self.site.spark, self._try_write, self._outputs)
        entries = [
            self._journal_entry(*outcome) for outcome in zip(self._outputs, results)
        ]
        self._notes("journal").add(f"{self.id.number}-{uuid.uuid4().hex[:8]}", entries)
        if failures := [result for result in results if isinstance(result, Exception)]:
            raise ExceptionGroup(f"{self.id} was not written in full", failures)

    def _try_write(self, spec: TableSpec) -> WriteResult | Exception:
        try:
            return self.site.table(spec).write(self._outputs[spec], self.id)
        except Exception as error:
            return error

    def _journal_entry(
        self, spec: TableSpec, result: WriteResult | Exception
    ) -> dict[str, object]:
        entry = {
            "worker": self.id.writer,
            "batch_id": self.id.number,
            "table_name": spec.name,
        }
        if isinstance(result, Exception):
            return entry | {"success": False, "error": str(result).partition("\n")[0]}
        return entry | {"success": True} | result._asdict()

    def _notes(self, name: str) -> JsonMetadataStore:
        return JsonMetadataStore(
            self.site.spark, f"{get_worker_dir(self.site, self.id.writer)}/{name}"
        )


def create_one_time_batch(site: Site, job: str, **parameters: Any) -> MicroBatch:
    """Create the single batch of a job that backfills its tables from a whole data directory."""
    return MicroBatch(site, site.backfill(job, **parameters))


def create_per_run_batch(site: Site, job: str) -> MicroBatch:
    """Create a batch with a new ID on every run, for a job whose writes are idempotent."""
    return MicroBatch(site, BatchId(job, time.time_ns()))
