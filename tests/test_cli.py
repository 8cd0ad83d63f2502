"""The command line lists and runs jobs."""

import os

import pytest

from teamusage import jobs
from teamusage.__main__ import job_names, main
from teamusage.plans.presentation import ROSTER_LABELS
from teamusage.session import SCALE_CONF
from tests.conftest import extract


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert "recruits_daily" in printed and "roster_search" in printed
    assert "sources" not in job_names() and "opening_filters" not in job_names()


@pytest.fixture
def run_cli(spark):
    """Runs the command line and puts the test session's settings back."""
    saved = {k: spark.conf.get(k, None) for k in SCALE_CONF if spark.conf.isModifiable(k)}
    yield lambda *args: main(["run", *args])
    for key, value in saved.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_runs_a_job_into_a_new_folder(spark, scratch_dir, run_cli):
    out = os.path.join(scratch_dir, "daily")
    assert run_cli("recruits_daily", extract("sf0.001"), "--out", out) == 0
    assert spark.read.parquet(out).count() > 0


def test_picks_filters_and_display(spark, scratch_dir, run_cli):
    daily = jobs.recruits_daily(spark, extract("sf0.001"))
    one = daily.where("school is not null and team is not null and created_date > '2022-01-01'").orderBy(
        "created_date", "school", "team").first()
    day, out = str(one.created_date), os.path.join(scratch_dir, "by-team")
    run_cli("recruits_by_team", extract("sf0.001"), "--school", one.school, "--start", day, "--end", day, "--out", out)
    that_day = daily.where((daily.school == one.school) & (daily.created_date == one.created_date))
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=str) == sorted(map(tuple, that_day.select(
        "team", "total_recruits", "added_through_questionnaire").collect()), key=str)
    out = os.path.join(scratch_dir, "roster")
    run_cli("recruit_roster", extract("sf0.001"), "--display", "--out", out)
    assert spark.read.parquet(out).columns == list(ROSTER_LABELS)


def test_refuses_options_that_a_job_does_not_take(capsys):
    for options in (["division_title_case", "x", "--school", "A"], ["recruits_daily", "x", "--display"]):
        with pytest.raises(SystemExit):
            main(["run", *options])
    assert "no display form" in capsys.readouterr().err
