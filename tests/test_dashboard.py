"""Reports over stored datasets equal reports over freshly built ones."""

import collections

from teamusage import jobs
from teamusage.plans.dashboard import REPORTS, Dashboard
from teamusage.sources.tables import SourceTables
from tests.conftest import extract


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_stored_reports_equal_fresh_reports(spark, scratch_dir):
    folder = extract("sf0.001")
    board = Dashboard(spark, SourceTables(spark, folder), scratch_dir)
    board.refresh()
    f = board.opening_filters()
    assert f == jobs.opening_filters(SourceTables(spark, folder)).with_default_dates()
    for name in REPORTS:
        fresh = getattr(jobs, name)(spark, folder, filters=f)
        assert bag(board.report(name, f)) == bag(fresh), name
    assert bag(board.filter_options()) == bag(jobs.filter_options(spark, folder))
