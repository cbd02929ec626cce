"""Tests that corpus jobs expressible in SQL return the same results as their reference queries."""

import pytest

from tests.support import assert_results_equal, run_sql
from tillwatch.llm import queries, sql


@pytest.mark.parametrize("name", [name for name in vars(sql) if name.isupper()])
def test_job_matches_reference_sql(spark, medium_dir, name):
    assert_results_equal(
        getattr(queries, name.lower())(spark, medium_dir),
        run_sql(medium_dir, getattr(sql, name)),
    )
