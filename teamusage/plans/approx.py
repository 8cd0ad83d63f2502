"""Approximate distinct counts for cheap refreshes over the full history.

These use Spark's mergeable HLL sketches (``hll_sketch_agg``): each group
keeps a small sketch instead of its set of ids, so no distinct-count
shuffle is needed and repeats of an id collapse by themselves. With
``lg_k = 12`` the relative error is about 1.6 percent, and small groups are
counted exactly because the sketch starts as a list of hashed values.
Stored sketches can be merged with ``hll_union_agg`` on a later refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.functions.dates import day_bucket, month_bucket
from teamusage.functions.predicates import is_true
from teamusage.operators.aggregates import count_when
from teamusage.params import Scope
from teamusage.plans.eligibility import located_batches
from teamusage.plans.recruits import placed_recruits, with_known_coach
from teamusage.sources.tables import SourceTables

LG_K = 12


def recruits_daily_approx(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Daily recruits per school and team with an estimated distinct count:
    one sketch per day, school and team."""
    kept = with_known_coach(placed_recruits(src.table("prospective_student_athlete"), src, scope), src)
    return kept.groupBy(day_bucket("created_at").alias("created_date"), "school", "team").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", LG_K)), F.lit(0))
        .cast("bigint").alias("total_recruits_estimate"),
        count_when(is_true("is_added_through_questionnaire"), F.col("id")).alias("added_through_questionnaire"),
    )


def paperwork_created_approx(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Monthly forms per school and team (all roles) with an estimated
    distinct form count. Forms are sketched per batch and month first, so
    the batch join sees one sketch per batch and month."""
    per_batch = (
        src.table("paperwork_form")
        .groupBy(F.col("paperwork_form_batch_id").alias("batch_id"),
                 month_bucket("created_at").alias("created_date"))
        .agg(F.hll_sketch_agg("id", LG_K).alias("sketch"))
    )
    batches = located_batches(src, "paperwork_form_batch", scope)
    return (
        per_batch.join(batches, "batch_id")
        .groupBy("created_date", "school", "team")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))
             .cast("bigint").alias("created_estimate"))
    )


def questionnaire_responses_approx(src: SourceTables) -> DataFrame:
    """Estimated distinct responses per questionnaire school and team."""
    per_q = src.table("psa_questionnaire_response").groupBy("psa_questionnaire_id").agg(
        F.hll_sketch_agg("id", LG_K).alias("sketch")
    )
    q = src.table("psa_questionnaire").select(
        F.col("id").alias("psa_questionnaire_id"), "university_id", "sport_team_id"
    )
    return (
        per_q.join(q, "psa_questionnaire_id")
        .groupBy("university_id", "sport_team_id")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))
             .cast("bigint").alias("responses_estimate"))
    )
