"""Command-line interface to list, describe and run jobs, and to start workers."""

import argparse
import inspect
import json
from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime
from itertools import groupby
from pprint import pformat
from typing import Any

from claimlake.catalog import (
    COMMANDS,
    JOBS,
    WORKER_GROUPS,
    WORKERS,
    subject_of,
    select_workers,
)
from claimlake.functions.conditions import ConfigError
from claimlake.session import build_session
from claimlake.settings import CUTOVER, Settings
from claimlake.site import Site
from claimlake.sources.kafka import Broker
from claimlake.streaming.workers import drain, run_continuously

_ALL_JOBS = JOBS | COMMANDS


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_param_value(text: str) -> Any:
    """Parse a parameter value as JSON, then as an ISO timestamp, falling back to the raw string."""
    for parse in (json.loads, _instant):
        with suppress(ValueError):
            return parse(text)
    return text


def _build_parser() -> argparse.ArgumentParser:
    kv_opts = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--data", required=True, help="folder that holds the inputs")
    shared.add_argument(
        "--run-time", type=_instant, help="ISO time to use instead of the clock"
    )
    shared.add_argument(
        "--files-per-batch", type=int, help="most input files in a micro-batch"
    )

    parser = argparse.ArgumentParser(prog="claimlake", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list jobs and workers").set_defaults(
        command=_list
    )

    describe = commands.add_parser(
        "describe", help="explain one job and its parameters"
    )
    describe.add_argument("job", choices=_ALL_JOBS, metavar="JOB")
    describe.set_defaults(command=_describe)

    run = commands.add_parser("run", parents=[shared], help="run one job")
    run.add_argument("job", choices=_ALL_JOBS, metavar="JOB")
    run.add_argument(
        "--set", **kv_opts, help="a parameter of the job, as JSON, a time or text"
    )
    run.add_argument(
        "--cutover", type=_instant, default=CUTOVER, help="where a load is split"
    )
    run.add_argument(
        "--lake", help="folder for the job's tables; a scratch folder by default"
    )
    run.add_argument(
        "--output", help="new folder for the result as Parquet; printed by default"
    )
    run.set_defaults(command=_run)

    work = commands.add_parser("work", parents=[shared], help="start workers")
    work.add_argument(
        "workers",
        nargs="*",
        choices=[*WORKER_GROUPS, *WORKERS],
        metavar="WORKER",
        help="workers or groups; by default all that call nothing outside",
    )
    work.add_argument("--lake", required=True, help="folder for tables and progress")
    work.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running this often"
    )
    work.add_argument(
        "--kafka", **kv_opts, help="a connector option; message logs come from Kafka"
    )
    work.set_defaults(command=_work)
    return parser


def _get_job_parameters(name: str) -> dict[str, Any]:
    """Return a job's parameters and their defaults, excluding those common to all jobs."""
    params = inspect.signature(_ALL_JOBS[name]).parameters
    common_params = ("spark", "data_dir", "settings")
    return {
        key: param.default for key, param in params.items() if key not in common_params
    }


def _list(_: argparse.Namespace) -> None:
    for subject, jobs in groupby(
        sorted(_ALL_JOBS.values(), key=subject_of), key=subject_of
    ):
        print(f"Jobs on {subject}:")
        for job in jobs:
            print(f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}")
    print("Workers:")
    for group, workers in WORKER_GROUPS.items():
        print(f"  {group}: {', '.join(worker.name for worker in workers)}")


def _describe(args: argparse.Namespace) -> None:
    print(inspect.getdoc(_ALL_JOBS[args.job]))
    for name, default in _get_job_parameters(args.job).items():
        print(f"\n{name} = {pformat(default, width=100, sort_dicts=False)}")


def _run(args: argparse.Namespace) -> None:
    job = _ALL_JOBS[args.job]
    options = {name: _parse_param_value(text) for name, text in args.set}
    if unknown_params := options.keys() - _get_job_parameters(args.job):
        raise ConfigError(
            f"{args.job} has no parameter {', '.join(sorted(unknown_params))}."
        )
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = Settings(
            args.lake, args.run_time, args.cutover, args.files_per_batch
        )
    result_df = job(build_session(), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _work(args: argparse.Namespace) -> None:
    broker = Broker(dict(args.kafka)) if args.kafka else None
    settings = Settings(
        args.lake, args.run_time, files_per_batch=args.files_per_batch, broker=broker
    )
    site = Site(build_session(), args.data, settings)
    workers = select_workers(args.workers)
    if args.every is None:
        drain(site, *workers)
    else:
        run_continuously(site, workers, args.every)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reporting invalid configuration as a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except ConfigError as error:
        parser.error(str(error))
