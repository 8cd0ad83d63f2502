"""Datasets and reports on the hand-made extract, against rows worked out by hand."""

import collections

import pytest

from teamusage.params import Filters, Scope
from teamusage.plans import (
    materials,
    paperwork,
    questionnaires,
    recruiting_forms,
    recruits,
    reports,
)
from tests.fixture_tables import d, fixture_sources, ts

SCOPE = Scope(excluded_ids=(4,))
PICK = Filters(school="Alder", team="Rowing", role="SA", grad_year=2024,
               start="2023-01-15", end="2023-02-01")


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def src(spark):
    return fixture_sources(spark)


def test_paperwork_status_monthly(src):
    got = bag(paperwork.paperwork_status_monthly(src, SCOPE))
    assert got == collections.Counter([
        (d("2023-01-01"), "Alder", "Rowing", "SA", 2, 1, 0, 0, 0, 0, 0),
        (d("2023-02-01"), "Alder", "Rowing", "SA", 1, 0, 0, 1, 0, 0, 0),
        (d("2023-02-01"), "Alder", "Rowing", "Coach", 1, 0, 0, 0, 0, 0, 1),
    ])


def test_recruits_daily(src):
    assert bag(recruits.recruits_daily(src, SCOPE)) == collections.Counter([
        (d("2023-01-15"), "Alder", "Rowing", 2, 1),
        (d("2023-02-02"), "Alder", "Rowing", 1, 0),
    ])


def test_recruit_roster(src):
    assert bag(recruits.recruit_roster(src, SCOPE)) == collections.Counter([
        (d("2023-01-15"), "Ann ", "Verbal_Commit", 2024, "Rowing", "Alder", "c@example.test", True),
        (d("2023-01-15"), "Bo Lee", None, None, "Rowing", "Alder", "c@example.test", None),
        (d("2023-02-02"), " ", "Signed", 2025, "Rowing", "Alder", "c@example.test", False),
    ])


def test_questionnaire_activity(src):
    assert bag(questionnaires.questionnaire_activity(src, SCOPE)) == collections.Counter([
        (d("2023-01-14"), "Alder", 1, "DIVISION_II", "Rowing", False, "Not Active", 1, 0, 2, 0,
         "2023-01-20", "2023-01-20"),
        (d("2023-01-20"), "Alder", 1, "DIVISION_II", "Rowing", True, "Active", 3, 2, 0, 2,
         "2023-03-05", "2023-03-01"),
        (d("2023-01-21"), "Alder", 1, "DIVISION_II", "Rowing", True, "Not Active", 0, 0, 0, 0, None, None),
        (None, "Alder", 1, "DIVISION_II", "Tennis", None, "Not Active", 0, 0, 0, 0, None, None),
    ])


def test_recruiting_forms(src):
    assert bag(recruiting_forms.recruiting_forms(src, SCOPE)) == collections.Counter([
        (d("2023-02-01"), 1, "Coach", "APPROVED", "Alder", "Rowing", True),
        (d("2023-01-15"), 2, "STUDENT_ATHLETE", None, "Alder", "Rowing", True),
        (d("2023-02-02"), 3, "ADMIN", "APPROVED", "Alder", "Rowing", True),
    ])


def test_recruiting_materials_daily(src):
    assert bag(materials.recruiting_materials_daily(src, SCOPE)) == collections.Counter([
        (d("2023-01-20"), "Alder", "Rowing", 2),
        (d("2023-01-20"), "Birch", "Tennis", 1),
    ])


def test_reports(src):
    activity = questionnaires.questionnaire_activity(src, SCOPE)
    daily = recruits.recruits_daily(src, SCOPE)
    roster = recruits.recruit_roster(src, SCOPE)
    forms = recruiting_forms.recruiting_forms(src, SCOPE)
    monthly = paperwork.paperwork_status_monthly(src, SCOPE)
    assert bag(reports.questionnaire_summary(activity, PICK)) == collections.Counter([("Rowing", "Alder", 3, 2, 0)])
    assert bag(reports.recruits_by_team(daily, PICK)) == collections.Counter([("Rowing", 2, 1)])
    assert bag(reports.recruiting_forms_by_status(forms, PICK)) == collections.Counter([("APPROVED", 1), (None, 1)])
    assert [tuple(r) for r in reports.recruiting_trend(daily, PICK).collect()] == [
        (d("2023-01-15"), 2, 1), (d("2023-02-02"), 1, 0)]
    assert bag(reports.recruit_lookup(roster, PICK)) == collections.Counter([
        (d("2023-01-15"), "Ann ", "Verbal_Commit", 2024, "Rowing", "Alder", "c@example.test", True)])
    assert bag(reports.paperwork_status_trend(monthly, PICK)) == collections.Counter([
        (d("2023-01-01"), "approved", 1), (d("2023-02-01"), "viewed", 1)])
    assert [tuple(r) for r in reports.paperwork_totals(monthly, PICK).collect()] == [(0, 0, 1, 1, 0, 0, 0)]
    assert bag(reports.filter_options(activity, roster)) == collections.Counter([
        ("school", "Alder"), ("team", "Rowing"), ("team", "Tennis"),
        ("grad_year", "2024"), ("grad_year", "2025"), ("grad_year", None)])


def test_paperwork_totals_by_role_agrees_with_totals(src):
    monthly = paperwork.paperwork_status_monthly(src, SCOPE)
    f = Filters(school="Alder", team="Rowing", start="2023-01-01", end="2023-12-31")
    by_role = {r["role"]: tuple(r)[1:] for r in reports.paperwork_totals_by_role(monthly, f).collect()}
    assert set(by_role) == {"SA", "Coach"}
    for role, totals in by_role.items():
        one = reports.paperwork_totals(monthly, Filters(school="Alder", team="Rowing", role=role,
                                                        start=f.start, end=f.end)).collect()[0]
        assert tuple(one) == totals


def test_empty_totals_are_one_row_of_zeros(src):
    monthly = paperwork.paperwork_status_monthly(src, SCOPE)
    out = reports.paperwork_totals(monthly, Filters(school="Nowhere", team="Rowing", role="SA")).collect()
    assert [tuple(r) for r in out] == [(0, 0, 0, 0, 0, 0, 0)]


def test_grouped_report_of_unknown_school_is_empty(src):
    daily = recruits.recruits_daily(src, SCOPE)
    assert reports.recruits_by_team(daily, Filters(school="Nowhere")).count() == 0


def test_questionnaire_activity_ordered_puts_null_dates_last(src):
    ordered = questionnaires.questionnaire_activity_ordered(questionnaires.questionnaire_activity(src, SCOPE))
    rows = sorted(ordered.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == [1, 2, 3, 4]
    assert rows[-1]["created_date"] is None
    assert [r["created_date"] for r in rows[:3]] == [d("2023-01-14"), d("2023-01-20"), d("2023-01-21")]


def test_recode_after_grouping_keeps_two_rows(spark):
    extra = {
        "paperwork_form": [
            (1, 1, ts("2023-03-03"), "COACH", "APPROVED"),
            (2, 1, ts("2023-03-04"), "Coach", "APPROVED"),
        ]
    }
    src = fixture_sources(spark, extra)
    got = bag(paperwork.paperwork_status_monthly(src, SCOPE))
    assert got == collections.Counter([
        (d("2023-03-01"), "Alder", "Rowing", "Coach", 1, 1, 0, 0, 0, 0, 0),
        (d("2023-03-01"), "Alder", "Rowing", "Coach", 1, 1, 0, 0, 0, 0, 0),
    ])


def test_recode_without_match_changes_nothing(spark):
    extra = {"recruiting_form": [(1, 1, ts("2023-01-01"), "ADMIN", "APPROVED")]}
    src = fixture_sources(spark, extra)
    assert [r["creator_role"] for r in recruiting_forms.recruiting_forms(src, SCOPE).collect()] == ["ADMIN"]


def test_repeated_form_rows_count_once(spark):
    row = (1, 1, ts("2023-01-05"), "STUDENT_ATHLETE", "APPROVED")
    src = fixture_sources(spark, {"paperwork_form": [row, row, row]})
    got = bag(paperwork.paperwork_status_monthly(src, SCOPE))
    assert got == collections.Counter([(d("2023-01-01"), "Alder", "Rowing", "SA", 1, 1, 0, 0, 0, 0, 0)])


def test_repeated_map_pair_doubles_status_counts_only(src):
    rows = {tuple(r)[:6]: r for r in questionnaires.questionnaire_activity(src, SCOPE).collect()}
    row = rows[(d("2023-01-14"), "Alder", 1, "DIVISION_II", "Rowing", False)]
    assert row["submitted_responses"] == 1
    assert row["dismissed_questionnaires"] == 2
