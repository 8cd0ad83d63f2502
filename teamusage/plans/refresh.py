"""Rebuild every reporting dataset and publish each as a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamusage.params import Scope
from teamusage.plans import (
    activity_logs,
    calendar,
    materials,
    paperwork,
    questionnaires,
    recruiting_forms,
    recruits,
)
from teamusage.sources.catalog import ensure_database
from teamusage.sources.store import publish
from teamusage.sources.tables import SourceTables


def dataset_builders(src: SourceTables, scope: Scope) -> dict[str, DataFrame]:
    """The datasets the sources can feed, by name."""
    out = {
        "paperwork_status_monthly": paperwork.paperwork_status_monthly(src, scope),
        "recruits_daily": recruits.recruits_daily(src, scope),
        "recruit_roster": recruits.recruit_roster(src, scope),
        "questionnaire_activity": questionnaires.questionnaire_activity(src, scope),
        "recruiting_forms": recruiting_forms.recruiting_forms(src, scope),
        "recruiting_materials_daily": materials.recruiting_materials_daily(src, scope),
    }
    if all(src.exists(t) for t in ("cara_logs_settings", "cara_logs", "cara_survey", "users")):
        out["activity_log_detail"] = activity_logs.activity_log_detail(src)
        out["activity_log_adoption"] = activity_logs.activity_log_adoption(src)
    if all(src.exists(t) for t in ("event", "calendar_event")):
        out["calendar_events_daily"] = calendar.calendar_events_daily(src, scope)
    return out


def usage_datasets_refresh(spark: SparkSession, src: SourceTables, database: str, root: str,
                           scope: Scope = Scope(), database_location: str | None = None) -> DataFrame:
    """Build each dataset from one read of the sources and publish it.

    Each dataset is written whole to a new version folder before its table
    points at it, so readers never see a half-written dataset, a stopped
    run can simply be run again, and a re-run replaces rather than appends.
    Returns ``dataset, row_count`` (rows in each published table).
    """
    ensure_database(spark, database, database_location)
    results = []
    for name, df in dataset_builders(src, scope).items():
        qualified = f"{database}.{name}"
        publish(spark, df, qualified, root, cluster_by=("school", "team"))
        results.append((name, spark.table(qualified).count()))
    return spark.createDataFrame(results, "dataset STRING, row_count BIGINT")
