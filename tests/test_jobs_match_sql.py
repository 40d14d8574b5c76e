"""Verify that each job with a reference SQL query matches DuckDB's result for that query."""

from __future__ import annotations

import inspect

import pytest

from adtally.cli import get_jobs
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    name: statement
    for name, job in get_jobs().items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, name, any_dir):
    assert_matches_sql(get_jobs()[name](spark, any_dir), SQL_BY_JOB[name], any_dir)
