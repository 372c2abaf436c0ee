"""Test each job against hand-calculated expected rows for a small input."""

import pytest
from pyspark.sql import DataFrame

from claimlake.catalog import JOBS
from claimlake.settings import Settings
from claimlake.site import Site
from claimlake.sources.inputs import SOURCES
from claimlake.sources.tables import TableSpec
from tests.ahead import run_ahead
from tests.building import write_input_rows, run
from tests.cases import entities, estimates, monitoring, tasks, transfers
from tests.comparing import to_sorted_tuples

CASE_MODULES = (entities, estimates, transfers, tasks, monitoring)
CASES = {case.job: case for module in CASE_MODULES for case in module.CASES}


def shown(df: DataFrame, expressions: str) -> list[tuple]:
    return sorted(to_sorted_tuples(df.selectExpr(*expressions.split(";"))), key=str)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cases")

    def run_case(job: str) -> tuple[list[tuple], Site]:
        site = Site(
            spark, str(root / job / "inputs"), Settings(str(root / job / "lake"))
        )
        for source in SOURCES:
            write_input_rows(site, source, CASES[job].inputs.get(source, []))
        return shown(run(site, JOBS[job]), CASES[job].shown), site

    with run_ahead(request, run_case) as futures:
        yield futures


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), actual
    assert all(actual.count(row) == expected.count(row) for row in expected), actual


@pytest.mark.parametrize("job", CASES)
def test_job_produces_expected_rows(results, job):
    actual, site = results[(job,)].result()
    assert_same(actual, CASES[job].expected)
    for table_name, (expressions, expected) in CASES[job].stored.items():
        assert_same(
            shown(site.table(TableSpec(table_name)).read(), expressions), expected
        )


def test_every_job_has_a_case():
    assert CASES.keys() == JOBS.keys()
