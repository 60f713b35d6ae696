"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pactsync.crosscheck import load_reference_queries
from pactsync.jobs import find_jobs
from tests.support import assert_matches_sql

JOBS = find_jobs()
STATEMENTS = load_reference_queries()

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, name, small_dir, odd_dir, empty_dir):
    def check_job(data_dir):
        assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)

    # Running concurrently is faster and verifies that runs sharing a session do not interfere.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_job, [small_dir, odd_dir, empty_dir]))
