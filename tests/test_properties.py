"""Relations between datasets and results that must not depend on layout."""

import collections

from pyspark.sql import functions as F

from teamusage.plans import approx, paperwork, questionnaires, recruits
from teamusage.sources.tables import SourceTables
from tests.conftest import extract


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_created_is_at_least_the_status_counts(spark):
    monthly = paperwork.paperwork_status_monthly(SourceTables(spark, extract("sf0.01")))
    statuses = sum(F.col(c) for c in paperwork.STATUS_COLUMNS)
    assert monthly.where(F.col("created") < statuses).count() == 0


def test_daily_total_equals_roster_rows(spark):
    src = SourceTables(spark, extract("sf0.01"))
    total = recruits.recruits_daily(src).agg(F.sum("total_recruits")).first()[0]
    assert total == recruits.recruit_roster(src).count()


def test_results_do_not_depend_on_partitioning_or_zone(spark):
    base = SourceTables(spark, extract("sf0.001"))
    want = bag(paperwork.paperwork_status_monthly(base))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shuffled = base.with_table("paperwork_form", base.table("paperwork_form").repartition(13))
        assert bag(paperwork.paperwork_status_monthly(shuffled)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _within(estimate, exact):
    if exact == 0:
        return estimate == 0
    return estimate >= 0 and abs(estimate - exact) <= max(0.1 * exact, 1)


def test_approximate_counts_are_within_tolerance(spark):
    src = SourceTables(spark, extract("sf0.1"))
    exact = {tuple(r)[:3]: r["total_recruits"] for r in recruits.recruits_daily(src).collect()}
    est = {tuple(r)[:3]: (r["total_recruits_estimate"], r["added_through_questionnaire"])
           for r in approx.recruits_daily_approx(src).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k][0], exact[k]) for k in exact)

    forms = paperwork.distinct_forms(src.table("paperwork_form"))
    monthly = paperwork.paperwork_status_monthly(src).groupBy("created_date", "school", "team").agg(
        F.sum("created").alias("n"))
    exact_forms = {tuple(r)[:3]: r["n"] for r in monthly.collect()}
    est_forms = {tuple(r)[:3]: r["created_estimate"] for r in approx.paperwork_created_approx(src).collect()}
    assert set(est_forms) == set(exact_forms)
    assert all(_within(est_forms[k], exact_forms[k]) for k in exact_forms)
    assert forms is not None

    q = src.table("psa_questionnaire").select(F.col("id").alias("psa_questionnaire_id"), "university_id",
                                                "sport_team_id")
    exact_resp = {(r[0], r[1]): r[2] for r in src.table("psa_questionnaire_response").join(
        q, "psa_questionnaire_id").groupBy("university_id", "sport_team_id").agg(
        F.count_distinct("id")).collect()}
    est_resp = {(r[0], r[1]): r[2] for r in approx.questionnaire_responses_approx(src).collect()}
    assert set(est_resp) == set(exact_resp)
    assert all(_within(est_resp[k], exact_resp[k]) for k in exact_resp)


def test_gap_pairs_are_the_null_date_rows(spark):
    src = SourceTables(spark, extract("sf0.01"))
    gaps = questionnaires.team_questionnaire_gaps(src).select("school", "team").distinct()
    nulls = questionnaires.questionnaire_activity(src).where(F.col("created_date").isNull()).select(
        "school", "team").distinct()
    assert bag(gaps) == bag(nulls)


def test_results_do_not_depend_on_join_strategy(spark):
    """With no broadcasts at all, every dataset takes its shuffle-join path
    and still returns the same rows."""
    from teamusage.plans import materials, recruiting_forms

    folder = extract("odd")
    small = SourceTables(spark, folder)
    large = SourceTables(spark, folder, broadcast_rows=0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for build in (paperwork.paperwork_status_monthly, recruits.recruits_daily, recruits.recruit_roster,
                      questionnaires.questionnaire_activity, recruiting_forms.recruiting_forms,
                      materials.recruiting_materials_daily, recruits.school_recruiting_reach,
                      approx.recruits_daily_approx):
            got = build(large)
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" not in plan
            assert bag(got) == bag(build(small)), build.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
