"""Entry points: one job per dataset or report.

Each job takes a ``SparkSession`` and the folder holding the source tables
and returns a lazy ``DataFrame``. Reports that need a selection use the
dashboard's opening selection (``plans.selection``) unless ``filters`` is
given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamusage.params import Filters, Scope
from teamusage.plans import (
    account_use,
    activity_logs,
    approx,
    eligibility,
    materials,
    paperwork,
    quality,
    questionnaires,
    recruiting_forms as rforms,
    recruits,
    reports,
    selection,
    usage_summary,
)
from teamusage.operators.search import table_search
from teamusage.plans.nightly import Views
from teamusage.sources.tables import SourceTables


def sources(spark: SparkSession, source_dir: str | SourceTables) -> SourceTables:
    """The source tables in folder ``source_dir``, or in a catalog schema given as ``catalog:<schema>``.

    A handle is returned as it is, so every job also takes tables in hand.
    """
    if isinstance(source_dir, SourceTables):
        return source_dir
    if source_dir.startswith("catalog:"):
        return SourceTables(spark, catalog_schema=source_dir.removeprefix("catalog:"))
    return SourceTables(spark, source_dir)


def opening_filters(src: SourceTables, scope: Scope = Scope()) -> Filters:
    """The dashboard's opening selection over these sources.

    The pickable schools are those of the questionnaire activity, which are
    exactly the schools of the offered program pairs, so the selection
    reads the pairs and skips the response counts.
    """
    return selection.default_filters(
        questionnaires.offered_program_pairs(src, scope),
        recruits.recruits_daily(src, scope),
        recruits.recruit_roster(src, scope),
    )


# Datasets.

def paperwork_status_monthly(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Forms created per month, school, team and creator role, split into six status counts."""
    return paperwork.paperwork_status_monthly(sources(spark, source_dir), scope)


def recruits_daily(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Recruits added per day, school and team, and how many came through a questionnaire."""
    return recruits.recruits_daily(sources(spark, source_dir), scope)


def recruit_roster(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """One row per kept recruit with display name, commitment status and coach email."""
    return recruits.recruit_roster(sources(spark, source_dir), scope)


def questionnaire_activity(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Response counts, activity flag and first/last submission per offered team of program schools."""
    return questionnaires.questionnaire_activity(sources(spark, source_dir), scope)


def recruiting_forms(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """One row per recruiting form of an eligible school, placed at its school and team."""
    return rforms.recruiting_forms(sources(spark, source_dir), scope)


def recruiting_materials_daily(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Recruiting materials per creation day, school and team."""
    return materials.recruiting_materials_daily(sources(spark, source_dir), scope)


# Building blocks shown on their own.

def eligible_schools(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Every eligible school: id and name as stored."""
    return eligibility.eligible_schools(sources(spark, source_dir), scope)


def program_schools(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Eligible schools on the questionnaire program: id, name and division."""
    return eligibility.program_schools(sources(spark, source_dir), scope)


def offered_school_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map rows with both sides present, as named school and team pairs."""
    return eligibility.offered_school_teams(sources(spark, source_dir))


def division_title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each school's division with its display capitalization."""
    from teamusage.functions.text import title_case

    return sources(spark, source_dir).table("university").select(
        "id", "division", title_case("division").alias("division_title")
    )


def recruit_full_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display name of every recruit."""
    return recruits.recruit_full_names(sources(spark, source_dir))


def paperwork_form_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day and month bucket of every distinct paperwork form."""
    return paperwork.paperwork_form_months(sources(spark, source_dir))


def response_submission_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submission day of every distinct response, as a date and as ISO text."""
    return questionnaires.response_submission_days(sources(spark, source_dir))


def creator_role_recode(spark: SparkSession, source_dir: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Raw and display creator role of every distinct recruiting form; ``mapping`` replaces the default labels."""
    return rforms.creator_role_recode(sources(spark, source_dir), mapping)


def acknowledged_approvals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses that count as approved: APPROVED with an acknowledgement time."""
    return questionnaires.acknowledged_approvals(sources(spark, source_dir))


def questionnaire_submission_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per questionnaire: response and status counts, first and last submission."""
    return questionnaires.questionnaire_submission_span(sources(spark, source_dir))


def questionnaire_activity_ordered(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """The questionnaire activity with its position in display order."""
    return questionnaires.questionnaire_activity_ordered(
        questionnaires.questionnaire_activity(sources(spark, source_dir), scope)
    )


def paperwork_form_located(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Each distinct paperwork form of an eligible school with its school and team."""
    return paperwork.paperwork_form_located(sources(spark, source_dir), scope)


def response_located(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct response with its questionnaire's school, team and day."""
    return questionnaires.response_located(sources(spark, source_dir))


def team_questionnaire_gaps(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Offered teams of program schools that have published no questionnaire."""
    return questionnaires.team_questionnaire_gaps(sources(spark, source_dir), scope)


# Summaries.

def recruit_commitment_mix(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Roster rows per school, team, graduation year and commitment status."""
    return recruits.recruit_commitment_mix(recruits.recruit_roster(sources(spark, source_dir), scope))


def coach_recruit_load(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Roster rows per coach email, with the schools and teams involved."""
    return recruits.coach_recruit_load(recruits.recruit_roster(sources(spark, source_dir), scope))


def school_recruiting_reach(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Per eligible school: distinct recruits, coaches and teams, first and last day."""
    return recruits.school_recruiting_reach(sources(spark, source_dir), scope)


def school_team_usage_summary(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                              filters: Filters | None = None) -> DataFrame:
    """Usage scorecard per school and team over a date range (default range if none)."""
    f = (filters or Filters()).with_default_dates()
    return usage_summary.school_team_usage_summary(sources(spark, source_dir), scope, f)


def school_monthly_adoption(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Active teams and activity totals per eligible school and month."""
    return usage_summary.school_monthly_adoption(sources(spark, source_dir), scope)


def questionnaire_response_backlog(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Pending responses and the oldest pending submission per offered program team."""
    return questionnaires.questionnaire_response_backlog(sources(spark, source_dir), scope)


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference column: rows, null references and dangling references."""
    return quality.orphan_reference_report(sources(spark, source_dir))


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table with an id: rows, distinct ids, repeated rows and conflicting ids."""
    return quality.duplicate_source_rows(sources(spark, source_dir))


def recruits_daily_approx(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Daily recruits with an estimated distinct count."""
    return approx.recruits_daily_approx(sources(spark, source_dir), scope)


def paperwork_created_approx(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Monthly forms per school and team with an estimated distinct count."""
    return approx.paperwork_created_approx(sources(spark, source_dir), scope)


def questionnaire_responses_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct responses per questionnaire school and team."""
    return approx.questionnaire_responses_approx(sources(spark, source_dir))


# Reports with a selection.

def _selected(spark: SparkSession, source_dir: str, scope: Scope,
              filters: Filters | None) -> tuple[SourceTables, Filters]:
    """The sources and the filters a selection report uses."""
    src = sources(spark, source_dir)
    f = filters if filters is not None else opening_filters(src, scope)
    return src, f.with_default_dates()


def questionnaire_summary(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                          filters: Filters | None = None) -> DataFrame:
    """Submitted, pending and dismissed totals per team of the selected school."""
    src, f = _selected(spark, source_dir, scope, filters)
    return reports.questionnaire_summary(questionnaires.questionnaire_activity(src, scope), f)


def recruits_by_team(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                     filters: Filters | None = None) -> DataFrame:
    """Recruit totals per team of the selected school over the date range."""
    src, f = _selected(spark, source_dir, scope, filters)
    return reports.recruits_by_team(recruits.recruits_daily(src, scope), f)


def recruiting_forms_by_status(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                               filters: Filters | None = None) -> DataFrame:
    """Distinct recruiting forms per status for the selected school and team."""
    src, f = _selected(spark, source_dir, scope, filters)
    return reports.recruiting_forms_by_status(rforms.recruiting_forms(src, scope), f)


def recruiting_forms_in_range(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                              filters: Filters | None = None) -> DataFrame:
    """Recruiting forms of the selected school and team within the date range."""
    src, f = _selected(spark, source_dir, scope, filters)
    return reports.recruiting_forms_in_range(rforms.recruiting_forms(src, scope), f)


def recruiting_trend(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                     filters: Filters | None = None) -> DataFrame:
    """Daily recruit series of the selected school and team, ordered by day."""
    src, f = _selected(spark, source_dir, scope, filters)
    return reports.recruiting_trend(recruits.recruits_daily(src, scope), f)


def recruit_lookup(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                   filters: Filters | None = None) -> DataFrame:
    """Roster of the selected school, team and graduation year."""
    src, f = _selected(spark, source_dir, scope, filters)
    return reports.recruit_lookup(recruits.recruit_roster(src, scope), f)


def paperwork_status_trend(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                           filters: Filters | None = None) -> DataFrame:
    """Monthly form counts per status for one role (default SA), all schools."""
    src = sources(spark, source_dir)
    f = filters or Filters(role="SA")
    return reports.paperwork_status_trend(paperwork.paperwork_status_monthly(src, scope), f)


def paperwork_totals(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                     filters: Filters | None = None) -> DataFrame:
    """One row of seven paperwork totals for the selected role, school and team."""
    src, f = _selected(spark, source_dir, scope, filters)
    return reports.paperwork_totals(paperwork.paperwork_status_monthly(src, scope, f.start, f.end), f)


def paperwork_totals_by_role(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                             filters: Filters | None = None) -> DataFrame:
    """The seven paperwork totals for the selected school and team, per role."""
    src, f = _selected(spark, source_dir, scope, filters)
    return reports.paperwork_totals_by_role(paperwork.paperwork_status_monthly(src, scope, f.start, f.end), f)


def filter_options(spark: SparkSession, source_dir: str, scope: Scope = Scope()) -> DataFrame:
    """The schools, teams and graduation years a report user may pick."""
    src = sources(spark, source_dir)
    # The activity's schools and teams are those of the offered program
    # pairs, which are read without the response counts.
    return reports.filter_options(
        questionnaires.offered_program_pairs(src, scope), recruits.recruit_roster(src, scope)
    )


# Activity logs and recruit entries.

def activity_log_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per activity log with submitter, approver and the athletes' answers."""
    return activity_logs.activity_log_detail(sources(spark, source_dir))


def activity_log_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams and activity logs per school, division and survey setting."""
    return activity_logs.activity_log_adoption(sources(spark, source_dir))


def open_activity_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity logs that wait for submission or a decision, with the athletes still to confirm."""
    return activity_logs.open_activity_logs(sources(spark, source_dir))


def repeated_recruits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recruits probably entered more than once at a school."""
    return quality.repeated_recruits(sources(spark, source_dir))


# Use of the product by each account.

def account_health(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                   day: dt.date = account_use.LAST_DAY, days: int = 90) -> DataFrame:
    """Recent use of each product area by each eligible school, against the period before."""
    return account_use.account_health(sources(spark, source_dir), scope, day, days)


def growth_summary(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                   start: dt.date = account_use.FIRST_MONTH, day: dt.date = account_use.LAST_DAY) -> DataFrame:
    """Schools that started, kept, resumed or stopped using each area, per month."""
    return account_use.growth_summary(sources(spark, source_dir), scope, start, day)


def division_benchmark(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                       day: dt.date = account_use.LAST_DAY, days: int = 365) -> DataFrame:
    """Each school's recent use per team beside the other schools of its division."""
    return account_use.division_benchmark(sources(spark, source_dir), scope, day, days)


# Browsable raw tables.

def roster_search(spark: SparkSession, source_dir: str, scope: Scope = Scope(), text: str = "",
                  page: int = 0, size: int = 25) -> DataFrame:
    """One page of the recruit roster, searched and sorted."""
    roster = recruits.recruit_roster(sources(spark, source_dir), scope, with_id=True)
    return table_search(roster, text, ["created_date"], page, size, hidden=["id"])


def paperwork_search(spark: SparkSession, source_dir: str, scope: Scope = Scope(), text: str = "",
                     page: int = 0, size: int = 25) -> DataFrame:
    """One page of the monthly paperwork dataset, searched and sorted."""
    monthly = paperwork.paperwork_status_monthly(sources(spark, source_dir), scope)
    return table_search(monthly, text, ["created_date"], page, size)


def questionnaire_activity_search(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                                  text: str = "", page: int = 0, size: int = 25) -> DataFrame:
    """One page of the questionnaire activity, searched and sorted."""
    activity = questionnaires.questionnaire_activity(sources(spark, source_dir), scope)
    return table_search(activity, text, ["created_date"], page, size)


# Jobs that write: catalog loads, refreshes, stored copies, merges and streams.
# Each takes its work folder from the session's shared checkpoint folder
# unless one is given.

def _work(spark: SparkSession, purpose: str, work: str | None) -> str:
    """The given work folder, or a new one under the shared folder."""
    from teamusage.sources.store import work_folder

    return work or work_folder(spark, purpose)


def _run_name(prefix: str) -> str:
    """A catalog name unique to this run."""
    import uuid

    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _store_name(prefix: str, root: str) -> str:
    """The catalog name of the store in folder ``root``: the same in every run."""
    import hashlib

    return f"{prefix}_{hashlib.sha256(root.encode()).hexdigest()[:10]}"


def source_tables_load(spark: SparkSession, source_dir: str, database: str | None = None,
                       work: str | None = None) -> DataFrame:
    """Land the source files as typed catalog tables; one row per table."""
    from teamusage.sources.catalog import load_source_tables

    root = _work(spark, "source_tables_load", work)
    return load_source_tables(spark, source_dir, database or _run_name("usage_sources"), f"{root}/tables",
                              database_location=f"{root}/catalog")


def list_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source tables present in ``source_dir`` (a folder or ``catalog:<schema>``)."""
    from teamusage.sources.catalog import list_source_tables as listing

    if source_dir.startswith("catalog:"):
        return listing(spark, database=source_dir.removeprefix("catalog:"))
    return listing(spark, folder=source_dir)


def usage_datasets_refresh(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                           database: str | None = None, work: str | None = None) -> DataFrame:
    """Rebuild and publish every reporting dataset; one row per dataset."""
    from teamusage.plans.refresh import usage_datasets_refresh as refresh

    root = _work(spark, "usage_datasets_refresh", work)
    return refresh(spark, sources(spark, source_dir), database or _run_name("usage_reports"),
                   f"{root}/tables", scope, database_location=f"{root}/catalog")


def calendar_events_daily(spark: SparkSession, source_dir: str | SourceTables, scope: Scope = Scope(),
                          database: str | None = None, work: str | None = None) -> DataFrame:
    """Calendar entries per day, school, team and category, published as a table."""
    from teamusage.plans.calendar import calendar_events_daily as daily
    from teamusage.sources.catalog import ensure_database
    from teamusage.sources.store import publish

    root = _work(spark, "calendar_events_daily", work)
    database = database or _run_name("usage_calendar")
    ensure_database(spark, database, f"{root}/catalog")
    table = f"{database}.calendar_events_daily"
    publish(spark, daily(sources(spark, source_dir), scope), table, f"{root}/tables")
    return spark.table(table)


def nightly_update(spark: SparkSession, source_dir: str | SourceTables, root: str, scope: Scope = Scope(),
                   views: Views | None = None) -> DataFrame:
    """Take an extract into the tables stored in ``root`` and bring all datasets there up to date.

    Returns the totals of each dataset. Use the same ``scope`` every night.
    """
    from teamusage.plans import nightly
    from teamusage.sources.releases import Releases

    releases = Releases(spark, root)
    release = releases.open(nightly.take_in(releases, sources(spark, source_dir), scope, views))
    return nightly.dataset_totals(spark, {n: nightly.dataset(release, n, scope) for n in nightly.DATASETS})


def school_report_packs(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                        filters: Filters | None = None, work: str | None = None) -> DataFrame:
    """The summary tables of every pickable school over a date range, stored as one pack per school.

    With the ``work`` folder of an earlier run, the new packs replace the earlier ones.
    """
    from teamusage.plans import packs
    from teamusage.sources.releases import Releases

    f = (filters or Filters()).with_default_dates()
    releases = Releases(spark, _work(spark, "school_report_packs", work))
    return packs.write_packs(releases, packs.all_sections(sources(spark, source_dir), scope, f.start, f.end))


def browse_tables_export(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                         work: str | None = None) -> DataFrame:
    """The tables that users browse as text files in display order; what was read back per column.

    With the ``work`` folder of an earlier run, the new files replace the earlier ones.
    """
    from teamusage.plans import exports
    from teamusage.sources.releases import Releases

    releases = Releases(spark, _work(spark, "browse_tables_export", work))
    exports.export_tables(releases, exports.browse_tables(sources(spark, source_dir), scope))
    return exports.columns_read_back(releases.open())


def usage_datasets_release(spark: SparkSession, source_dir: str | SourceTables, root: str,
                           scope: Scope = Scope()) -> DataFrame:
    """Publish all datasets in ``root`` as one set; every figure that differs from the set before."""
    from teamusage.plans.refresh import dataset_builders
    from teamusage.plans.release import changed_figures, publish_set
    from teamusage.sources.releases import Releases

    releases = Releases(spark, root)
    before = releases.open()
    return changed_figures(before, publish_set(releases, dataset_builders(sources(spark, source_dir), scope)))


def dataset_materialize(spark: SparkSession, source_dir: str, folder: str | None = None,
                        scope: Scope = Scope()) -> DataFrame:
    """Store the daily recruits dataset in a folder and read it back."""
    from teamusage.sources.store import materialize

    target = folder or f"{_work(spark, 'dataset_materialize', None)}/recruits_daily"
    return materialize(recruits.recruits_daily(sources(spark, source_dir), scope), target)


def _median_id(df: DataFrame) -> int:
    """An id near the middle of the table, as the default catch-up mark."""
    q = df.approxQuantile("id", [0.5], 0.001)
    return int(q[0]) if q else 0


def _catch_up_job(spark: SparkSession, source_dir: str | SourceTables, dataset: str, scope: Scope,
                  cutoff: int | None, work: str | None) -> DataFrame:
    """Store a dataset made from rows up to an id mark (default: the median id), then correct it for
    the whole table. With the ``work`` folder of an earlier run, correct what was stored then."""
    from teamusage.plans import nightly
    from teamusage.sources.releases import Releases

    src = sources(spark, source_dir)
    releases = Releases(spark, f"{_work(spark, f'{dataset}_upsert', work)}/store")
    if not releases.latest():
        table = nightly.source_table(dataset)
        rows = src.table(table)
        mark = cutoff if cutoff is not None else _median_id(rows)
        nightly.take_in(releases, src.with_table(table, rows.where(F.col("id") < mark)), scope, datasets=(dataset,))
    number = nightly.take_in(releases, src, scope, datasets=(dataset,), whole=True)
    return nightly.dataset(releases.open(number), dataset, scope)


def recruits_daily_upsert(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                          cutoff: int | None = None, work: str | None = None) -> DataFrame:
    """Daily recruits stored up to an id mark, then brought current by merging."""
    return _catch_up_job(spark, source_dir, "recruits_daily", scope, cutoff, work)


def paperwork_status_monthly_upsert(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                                    cutoff: int | None = None, work: str | None = None) -> DataFrame:
    """Monthly paperwork stored up to an id mark, then brought current by merging."""
    return _catch_up_job(spark, source_dir, "paperwork_status_monthly", scope, cutoff, work)


def questionnaire_activity_upsert(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                                  cutoff: int | None = None, work: str | None = None) -> DataFrame:
    """Questionnaire activity stored up to a response id mark, then merged."""
    return _catch_up_job(spark, source_dir, "questionnaire_activity", scope, cutoff, work)


def recruiting_forms_upsert(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                            cutoff: int | None = None, work: str | None = None) -> DataFrame:
    """Recruiting forms stored up to an id mark, then upserted by id."""
    return _catch_up_job(spark, source_dir, "recruiting_forms", scope, cutoff, work)


def _stream_job(spark, source_dir, purpose, table, start, scope, work, trigger):
    """Run one dataset stream over a table file until it has processed every
    row; the result is kept in a month-partitioned store."""
    from teamusage.sources.store import PartitionedStore
    from teamusage.streaming import live_tables as live

    root = _work(spark, purpose, work)
    src = sources(spark, source_dir)
    store = PartitionedStore(spark, _store_name(purpose, root), f"{root}/store")
    live.use_rocksdb_state(spark)
    query = start(live.stream_table_file(spark, source_dir, table), src, store,
                  f"{root}/checkpoint", scope, trigger)
    query.awaitTermination()
    return store


def recruits_daily_stream(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                          work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Daily recruits kept by a stream over the recruits table."""
    from teamusage.streaming import live_tables as live

    return _stream_job(spark, source_dir, "recruits_daily_stream", "prospective_student_athlete",
                       live.recruits_daily_stream, scope, work, trigger).read()


def paperwork_status_monthly_stream(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                                    work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Monthly paperwork kept by a stream over the paperwork forms."""
    from teamusage.streaming import live_tables as live

    store = _stream_job(spark, source_dir, "paperwork_status_monthly_stream", "paperwork_form",
                        live.paperwork_status_monthly_stream, scope, work, trigger)
    return paperwork.present_monthly(store.read(), scope)


def questionnaire_activity_stream(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                                  work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Questionnaire activity kept by a stream over the responses."""
    from teamusage.streaming import live_tables as live

    return _stream_job(spark, source_dir, "questionnaire_activity_stream",
                       "psa_questionnaire_response", live.questionnaire_activity_stream, scope,
                       work, trigger).read()


def recruiting_materials_daily_stream(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                                      work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Daily materials kept by a stream over the uploads."""
    from teamusage.streaming import live_tables as live

    return _stream_job(spark, source_dir, "recruiting_materials_daily_stream", "recruiting_material",
                       live.recruiting_materials_daily_stream, scope, work, trigger).read()


def recruiting_forms_stream(spark: SparkSession, source_dir: str, scope: Scope = Scope(),
                            work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Recruiting forms appended by a stream over the forms table."""
    from teamusage.streaming import live_tables as live

    root = _work(spark, "recruiting_forms_stream", work)
    live.use_rocksdb_state(spark)
    query = live.recruiting_forms_stream(
        live.stream_table_file(spark, source_dir, "recruiting_form"), sources(spark, source_dir),
        f"{root}/table", f"{root}/checkpoint", scope, trigger,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def database_extract(spark: SparkSession, table: str = "prospective_student_athlete",
                     database: str | None = None, slicing_column: str = "id", slices: int = 8,
                     env_prefix: str = "TEAMUSAGE_DB", work: str | None = None) -> DataFrame:
    """Copy one source table from the operational database into a catalog
    table, read in parallel slices of ``slicing_column``; connection
    settings come from the environment (``<env_prefix>_URL``, ``_USER``,
    ``_PASSWORD``, ``_DRIVER``)."""
    from teamusage.sources.jdbc import extract_to_catalog

    root = _work(spark, "database_extract", work)
    return extract_to_catalog(spark, table, database or _run_name("usage_extract"), f"{root}/tables",
                              slicing_column, slices, env_prefix)
