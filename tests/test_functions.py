"""Column expressions: title case, display names, date buckets, recodes."""

import datetime as dt

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from teamusage.functions import (
    day_bucket,
    full_name,
    is_false,
    is_true,
    iso_date_text,
    month_bucket,
    recode,
    title_case,
)
from teamusage.operators.aggregates import count_distinct_with_null
from teamusage.params import Filters, default_date_range


def python_title_case(s):
    """Each run of letters or digits gets its first character upper-cased and
    the rest lower-cased; other characters stay."""
    if s is None:
        return None
    return "".join(
        (m[0].upper() + m[1:].lower()) if regex.match(r"[\p{L}\p{N}]", m) else m
        for m in regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+", s)
    )


def test_title_case_cases(spark):
    df = spark.createDataFrame(
        [("JUCO_CC",), ("DIVISION_II non-d1 3RD",), ("",), (None,), ("a- b  c",), ("VERBAL_COMMIT",)], "s string"
    )
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Juco_Cc", "Division_Ii Non-D1 3rd", "", None, "A- B  C", "Verbal_Commit"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aZé ñ_-'9 xY.Ü"), max_size=12), min_size=1, max_size=8))
def test_title_case_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [python_title_case(t) for t in texts]


def test_full_name_keeps_the_space(spark):
    df = spark.createDataFrame([("Ann", None), (None, None), (" Jo ", "Lee"), ("Ann", "")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann ", " ", " Jo  Lee", "Ann "]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo", "Pacific/Kiritimati"])
def test_day_and_month_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 1, 31, 23, 59, 59),)], "t timestamp_ntz")
        row = df.select(day_bucket("t"), month_bucket("t"), iso_date_text("t")).collect()[0]
        assert tuple(row) == (dt.date(2023, 1, 31), dt.date(2023, 1, 1), "2023-01-31")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_iso_date_text(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 10, 0),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_date_text("t")).collect()] == ["2023-12-31", None]


def test_truth_tests_fail_on_null(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    rows = df.select(is_true("b"), is_false("b")).collect()
    assert [tuple(r) for r in rows] == [(True, False), (False, True), (False, False)]


def test_recode_passes_other_values(spark):
    df = spark.createDataFrame([("COACH",), ("Coach",), ("student_athlete",), (None,)], "r string")
    got = [x[0] for x in df.select(recode("r", {"COACH": "Coach", "STUDENT_ATHLETE": "SA"})).collect()]
    assert got == ["Coach", "Coach", "student_athlete", None]
    assert [x[0] for x in df.select(recode("r", {})).collect()] == ["COACH", "Coach", "student_athlete", None]


def test_distinct_counts_with_and_without_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "x bigint")
    row = df.agg(F.count_distinct("x"), count_distinct_with_null("x")).collect()[0]
    assert tuple(row) == (1, 2)


def test_filters_type_their_values():
    f = Filters(grad_year="2024", start="2023/01/01", end=dt.date(2023, 2, 1))
    assert f.grad_year == 2024 and f.start == dt.date(2023, 1, 1) and f.end == dt.date(2023, 2, 1)


def test_default_date_range():
    assert default_date_range(dt.date(2024, 5, 30)) == (dt.date(2023, 1, 1), dt.date(2024, 6, 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=6)), st.one_of(st.none(), st.text(max_size=6))),
                min_size=1, max_size=10))
def test_full_name_matches_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "f string, l string")
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == [(f or "") + " " + (l or "") for f, l in pairs]
