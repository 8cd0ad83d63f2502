"""Physical plans: no Python in the hot path, small dimensions broadcast,
no cartesian products, and report filters reaching the scan."""

import os

import pytest

from teamusage import jobs
from teamusage.params import Filters
from teamusage.plans import paperwork, reports
from teamusage.sources.store import materialize
from tests.conftest import extract

DATASETS = ["paperwork_status_monthly", "recruits_daily", "recruit_roster", "questionnaire_activity",
            "recruiting_forms", "recruiting_materials_daily"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DATASETS)
def test_dataset_plans(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, extract("sf0.01")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_report_filters_reach_the_stored_scan(spark, scratch_dir):
    daily = jobs.recruits_daily(spark, extract("sf0.01"))
    stored = materialize(daily, os.path.join(scratch_dir, "daily"))
    report = reports.recruits_by_team(stored, Filters(school="X", start="2023-01-01", end="2023-12-31"))
    plan = plan_text(report)
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "EqualTo(school,X)" in pushed.split("PushedFilters:")[1]
    assert "ReadSchema: struct<created_date:date,school:string,team:string,total_recruits:bigint," in plan


def test_source_scans_read_only_needed_columns(spark):
    plan = plan_text(jobs.recruits_daily(spark, extract("sf0.01")))
    assert "first_name" not in plan and "last_name" not in plan


def test_month_range_of_paperwork_totals_reaches_the_scan(spark):
    picked = Filters(role="SA", start="2023-01-15", end="2023-12-10")
    report = jobs.paperwork_totals(spark, extract("sf0.01"), filters=picked)
    plan = plan_text(report)
    assert "GreaterThanOrEqual(created_at,2023-02-01" in plan and "< 2024-01-01 00:00:00)" in plan
    monthly = jobs.paperwork_status_monthly(spark, extract("sf0.01"))
    assert report.collect() == reports.paperwork_totals(monthly, picked).collect()


def test_located_forms_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    """More forms make more tasks, not larger ones, and none are sorted to meet their batch."""
    source_dir = extract("sf0.001")
    n_forms = spark.read.parquet(f"{source_dir}/paperwork_form.parquet").count()
    monkeypatch.setattr(paperwork, "FORMS_A_TASK", n_forms // 40)
    located = jobs.paperwork_form_located(spark, source_dir)
    assert located.rdd.getNumPartitions() >= 40
    assert "SortMergeJoin" not in plan_text(located)
