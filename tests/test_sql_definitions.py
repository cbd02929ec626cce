"""Tests that each job's output matches its SQL definition on the sample, dirty and empty datasets."""

import pytest

from tests.support import assert_results_equal, run_sql
from tillwatch.plans import get_jobs, sql

pytestmark = pytest.mark.runs_job

JOBS_WITH_SQL = [name for name in get_jobs() if name in sql.definitions()]
JOBS_WITHOUT_SQL = [name for name in get_jobs() if name not in JOBS_WITH_SQL]


@pytest.mark.parametrize("data", ["medium_dir", "unruly_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(request, job_runs, name, data):
    assert_results_equal(
        job_runs[name, data].result(),
        run_sql(request.getfixturevalue(data), sql.build_table_query(name)),
    )


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_empty_input(job_runs, name, data):
    assert job_runs[name, data].result().num_rows == (
        14 if name == "signal_weight_refit" else 0
    )
