"""Restart simulation: replay recorded input, stopping and restarting the workers partway."""

from collections.abc import Callable, Sequence

from claimlake.session import run_in_parallel
from claimlake.site import Site
from claimlake.sources.inputs import Source
from claimlake.sources.instalments import LoadIncrement, get_load_increments
from claimlake.streaming.workers import Worker, drain


def drain_with_restart(
    site: Site,
    workers: Sequence[Worker],
    after_each: Callable[[LoadIncrement], None] | None = None,
) -> None:
    """Stage and process the input up to the cutover, stop, then stage the rest and resume.

    The two runs share only the state persisted in the lake, which must not have been used for a
    previous restart simulation. ``after_each`` is called each time the workers have stopped.
    """
    landing_dir = f"{site.lake_dir}/landing"
    sources = {worker.source for worker in workers if not worker.follows_table}

    def stage_increment(increment: LoadIncrement) -> None:
        def copy_source(source: Source) -> None:
            df = site.read(source).filter(increment.covers(source.order[0]))
            df.write.parquet(
                source.path(landing_dir),
                mode="error" if increment.is_history else "append",
            )

        run_in_parallel(site.spark, copy_source, sources)

    for increment in get_load_increments(site.settings):
        stage_increment(increment)
        drain(site.fed_from(landing_dir), *workers)
        if after_each:
            after_each(increment)
