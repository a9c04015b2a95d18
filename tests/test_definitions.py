"""Check that each job with a reference SQL query returns the same results as that query."""

from importlib.resources import files

import pytest

from rinkline.cli import discover_jobs
from tests.comparing import assert_matches_reference_query

SQL_FILES = files("rinkline.plans.sql")
JOBS_WITH_SQL = {
    name: job
    for name, job in discover_jobs().items()
    if SQL_FILES.joinpath(f"{name}.sql").is_file()
}


@pytest.fixture(scope="module")
def comparisons(spark, request, side_by_side, sample_dir, messy_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}

    def compare(case):
        dataset, job_name = case
        assert_matches_reference_query(
            JOBS_WITH_SQL[job_name](spark, data_dirs[dataset]),
            job_name,
            data_dirs[dataset],
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    return side_by_side(
        compare, [(case["data"], case["name"]) for case in selected_cases]
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_job_matches_reference_query(comparisons, data, name):
    comparisons[data, name].result()
