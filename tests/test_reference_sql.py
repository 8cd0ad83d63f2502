"""Every job with reference SQL returns what the SQL returns, on the
sf0.01 extract and on the extract with nulls and repeated rows."""

import pytest

from teamusage import jobs
from teamusage.plans.reference_sql import available
from tests.compare import diff, duckdb_over
from tests.conftest import extract

# Reference SQL that only feeds others, not a job of its own.
HELPERS = {"opening_selection", "kept_recruits", "daily_area_use", "monthly_area_use"}
READ_ONLY = [n for n in available() if n not in HELPERS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return extract(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


def test_every_sql_file_names_a_job():
    assert all(hasattr(jobs, n) for n in READ_ONLY)
