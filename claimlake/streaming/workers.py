"""Define and run streaming workers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlake.operators.frames import union_by_name
from claimlake.session import BATCH_OPTIONS, run_in_parallel
from claimlake.site import Site
from claimlake.sources.inputs import Source
from claimlake.sources.tables import BatchId, TableSpec
from claimlake.streaming.compaction import Compactor
from claimlake.streaming.microbatch import MicroBatch, get_worker_dir

Handler = Callable[[DataFrame, MicroBatch], None]


@dataclass(frozen=True)
class Worker:
    """A named streaming consumer with its own checkpoint.

    Attributes:
        source: A raw input, or an append-only table that another worker writes.
        handle: Transforms the rows of one micro-batch and emits the results.
        prepare: Transformations applied before ``handle``. On a raw input they are part of the
            streaming plan, so they allow predicate pushdown and column pruning and may be stateful.
        needs_order: Whether correctness requires rows to arrive in order across batches.
        clocked: Whether to run a batch on every trigger, even without input, for time-based work.
    """

    name: str
    source: Source | TableSpec
    handle: Handler
    prepare: Callable[[DataFrame], DataFrame] | None = None
    needs_order: bool = False
    clocked: bool = False

    @property
    def follows_table(self) -> bool:
        return isinstance(self.source, TableSpec)


@contextmanager
def running(
    site: Site, worker: Worker, compactor: Compactor, every_seconds: float | None = None
) -> Iterator[StreamingQuery]:
    """Start a worker from its checkpoint and stop it on context exit.

    If ``every_seconds`` is set, the query triggers at that interval. Otherwise it processes the
    currently available input and terminates.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        for option, value in BATCH_OPTIONS.items():
            df.sparkSession.conf.set(option, value)
        if worker.follows_table:
            df = _prepare_input(worker, site.table(worker.source).read_appended(df))
        with MicroBatch(site, BatchId(worker.name, batch_id)) as batch:
            worker.handle(df, batch)
        if batch.tidies_up:
            for spec in batch.outputs:
                compactor.request(site.table(spec))

    writer = _read_stream(site, worker).writeStream.foreachBatch(process_batch)
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(every_seconds * 1000)} milliseconds"
        )
    query = writer.start(
        checkpointLocation=f"{get_worker_dir(site, worker.name)}/progress"
    )
    try:
        yield query
    finally:
        query.stop()


def _prepare_input(worker: Worker, df: DataFrame) -> DataFrame:
    return worker.prepare(df) if worker.prepare else df


def _read_stream(site: Site, worker: Worker) -> DataFrame:
    if worker.follows_table:
        stream_df = site.table(worker.source).follow(site.settings.files_per_batch)
    else:
        stream_df = _prepare_input(
            worker, site.stream(worker.source, worker.needs_order)
        )
    if not worker.clocked:
        return stream_df
    # The rate source always has new data, forcing a batch per trigger; its rows are filtered out.
    heartbeat_df = (
        site.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return union_by_name(
        [stream_df, heartbeat_df.filter(heartbeat_df["value"] < 0).select()]
    )


def drain(site: Site, *workers: Worker) -> None:
    """Process all available input and stop.

    Workers that read raw inputs run in parallel. Workers that read a table then run sequentially,
    in the order given, so that they see everything their producers wrote.
    """

    def run_worker(worker: Worker) -> None:
        with Compactor() as compactor, running(site, worker, compactor) as query:
            query.awaitTermination()

    run_in_parallel(
        site.spark,
        run_worker,
        [worker for worker in workers if not worker.follows_table],
    )
    for worker in workers:
        if worker.follows_table:
            run_worker(worker)


def run_continuously(
    site: Site, workers: Sequence[Worker], every_seconds: float
) -> None:
    """Run workers until the user interrupts them or one of them terminates or fails.

    Unless a worker failed, input that arrived since the last trigger is processed before returning.
    """
    with Compactor() as compactor, ExitStack() as stack:
        queries = [
            stack.enter_context(running(site, worker, compactor, every_seconds))
            for worker in workers
        ]
        # Poll from Python, because an interrupt would break a blocking JVM call.
        with suppress(KeyboardInterrupt):
            while all(query.isActive for query in queries):
                sleep(1)
        for query in queries:
            if not query.isActive:
                query.awaitTermination()
    drain(site, *workers)
