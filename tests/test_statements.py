"""Each job's output matches its reference SQL on both typical and very dirty input."""

from itertools import product
from pathlib import Path

import pytest

from claimlake.catalog import JOBS
from claimlake.plans.statements import has_statement
from tests.ahead import run_ahead
from tests.comparing import Rows, assert_same_rows, collect_rows, run_reference_sql
from tests.rough_inputs import write_empty_inputs

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_statement(name)]
# Jobs that modify a table twice or must return rows even when the input is empty.
EMPTY_INPUT_JOBS = (
    "event_quality_report",
    "event_table_daily_dedup",
    "full_alert_rule_set",
    "incremental_event_read",
    "project_event_updates",
)
CASES = [
    *product(JOBS_WITH_REFERENCE_SQL, ["ordinary", "rough"]),
    *product(EMPTY_INPUT_JOBS, ["empty"]),
]


@pytest.fixture(scope="module")
def folders(data_root, rough_dir, tmp_path_factory) -> dict[str, Path]:
    empty_dir = tmp_path_factory.mktemp("empty")
    write_empty_inputs(rough_dir, empty_dir)
    return {"ordinary": data_root / "sf0.01", "rough": rough_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def job_results(request, spark, folders):
    def run_job(job: str, data: str) -> Rows:
        return collect_rows(JOBS[job](spark, str(folders[data])))

    with run_ahead(request, run_job) as results:
        yield results


@pytest.mark.parametrize(("job", "data"), CASES)
def test_job_matches_reference_sql(job_results, folders, job, data):
    assert_same_rows(
        job_results[job, data].result(), run_reference_sql(folders[data], job)
    )
