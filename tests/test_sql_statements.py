"""Test that each job with a DuckDB reference query returns the same rows as that query."""

import pytest

from blogsieve.jobs import JOBS
from tests.support import assert_same_rows, run_duckdb_query, get_job_sql


@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_reference_query(spark, tables, empty_tables, name):
    expected = run_duckdb_query(tables, get_job_sql(name))
    assert expected or tables == empty_tables
    assert_same_rows(JOBS[name](spark, tables), expected)
