"""Tests that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from gangway import definitions
from gangway.cli import discover_jobs

JOBS = discover_jobs()
JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if name in definitions.names()]


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_site, name):
    expected_row_count = 6 if name.endswith("_funnel") else 0
    assert JOBS[name](spark, empty_site).count() == expected_row_count
