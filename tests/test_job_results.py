"""Tests that every job with an exact result matches its reference SQL or brute-force implementation."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from hazecast.jobs import all_jobs
from tests.brute_force import BruteForce
from tests.support import assert_same_rows, run_sql, write_tables

JOBS = all_jobs()


def get_reference_sql(name: str) -> str | None:
    return getattr(sys.modules.get(f"{JOBS[name].__module__}_sql"), name.upper(), None)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark, mixed_dir, empty_dir):
    """Yield a future for each selected test case. Jobs run concurrently because a single job leaves most cores idle."""

    def run_job(name: str, tables: str):
        return JOBS[name](
            spark, {"mixed": mixed_dir, "empty": empty_dir}[tables]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["mixed", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(request, results, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(
        request.getfixturevalue(f"{tables}_dir"), get_reference_sql(name)
    )
    assert expected.num_rows > 0 or tables == "empty"
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("tables", ["mixed", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(BruteForce, name)])
def test_job_matches_brute_force(results, brute_force, name, tables):
    expected = getattr(brute_force, name)
    assert expected
    assert_same_rows(
        results[name, tables].result().to_pylist(),
        expected if tables == "mixed" else [],
    )
