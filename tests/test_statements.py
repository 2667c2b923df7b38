"""Check that each job with a reference SQL statement returns exactly the same result as that statement."""

import pytest

from featureyard.cli import get_all_jobs
from featureyard.statements import list_statement_names
from tests.support import assert_matches_statement

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def comparisons(spark, medium_dir, run_ahead):
    return run_ahead(
        lambda name: assert_matches_statement(
            JOBS[name](spark, medium_dir), name, medium_dir
        ),
        "name",
    )


@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in JOBS]
)
def test_job_matches_sql_statement(comparisons, name):
    comparisons[(name,)].result()
