"""Display labels, display order and date parsing."""

import datetime as dt

import pytest

from teamusage.functions.dates import as_date
from teamusage.plans import questionnaires
from teamusage.plans.presentation import activity_display
from tests.fixture_tables import fixture_sources


def test_display_order_puts_null_dates_last(spark):
    rows = activity_display(questionnaires.questionnaire_activity(fixture_sources(spark))).collect()
    dates = [r["created_date"] for r in rows]
    known = [x for x in dates if x is not None]
    assert dates == known + [None] * (len(dates) - len(known))
    assert known == sorted(known) and len(known) < len(dates)


def test_as_date_reads_slashed_text(spark):
    df = spark.createDataFrame([("2023/01/01",)], "s string")
    assert df.select(as_date("s", "yyyy/MM/dd")).first()[0] == dt.date(2023, 1, 1)
