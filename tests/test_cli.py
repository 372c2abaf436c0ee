"""Test the CLI and the job and worker catalog."""

import re
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest

from claimlake import cli
from claimlake.catalog import JOBS, OUTBOUND, WORKER_GROUPS, WORKERS, select_workers


@pytest.fixture
def command(spark, monkeypatch, capsys) -> Callable[..., str]:
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_includes_all_jobs_and_workers(command):
    output = command("list")
    assert all(name in output for name in (*JOBS, *WORKERS))


def test_describe_shows_job_parameters(command):
    assert "tail = 500" in command("describe", "log_tail_search")


def test_run_applies_parameters_and_writes_output(command, small_dir, tmp_path):
    parameters = ("--set", "limit=3", "--set", 'columns=["attempt_id"]')
    command(
        "run",
        "filtered_table_read",
        "--data",
        small_dir,
        "--output",
        tmp_path / "out",
        *parameters
    )
    assert pq.read_table(tmp_path / "out").shape == (3, 1)


def test_since_parameter_filters_report(command, small_dir):
    output = command(
        "run", "event_quality_report", "--data", small_dir, "--set", "since=2030-01-01"
    )
    assert re.search(r"\| +0\| +0\| +0\| +0.0\|none\|", output)


def test_unknown_parameter_is_a_usage_error(command, small_dir):
    with pytest.raises(SystemExit):
        command("run", "top_event_kinds", "--data", small_dir, "--set", "colour=red")


def test_work_runs_only_specified_worker(command, small_dir, tmp_path):
    command("work", "log-writer", "--data", small_dir, "--lake", tmp_path)
    assert [worker_dir.name for worker_dir in (tmp_path / "workers").iterdir()] == [
        "log-writer"
    ]


def test_outbound_workers_require_explicit_selection():
    assert not set(select_workers([])) & set(WORKER_GROUPS[OUTBOUND])
    assert [
        worker.name
        for worker in select_workers(["estimate-downloader", "estimate-enricher"])
    ] == ["estimate-enricher", "estimate-downloader"]


def test_worker_names_are_unique():
    assert len(WORKERS) == sum(map(len, WORKER_GROUPS.values()))
