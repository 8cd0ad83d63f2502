"""Questionnaire datasets.

The activity dataset starts from every offered team of a program school
and keeps teams without questionnaires. Responses are the large side and a
few questionnaires draw many of them, so responses are collapsed to one row
per response and then aggregated per questionnaire before any join. Map
pairs are collapsed too, keeping how often each pair is listed: a pair
listed twice doubles the three status counts but not the distinct response
count, exactly as joining the repeated map rows would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.functions.dates import day_bucket, iso_date_text
from teamusage.functions.predicates import is_true, status_with_evidence
from teamusage.operators.aggregates import count_when
from teamusage.operators.joins import left_join_children
from teamusage.params import Scope
from teamusage.plans.eligibility import school_dim, team_dim
from teamusage.sources.tables import SourceTables

ACTIVITY_KEYS: tuple[str, ...] = ("created_date", "school", "school_id", "division", "team", "is_public")
ACTIVITY_COLUMNS: tuple[str, ...] = ACTIVITY_KEYS[:6] + (
    "survey_is_active",
    "submitted_responses",
    "pending_questionnaires",
    "dismissed_questionnaires",
    "approved_questionnaires",
    "most_recent_submission",
    "first_submission",
)
# Per-questionnaire measures that add up across questionnaires of a group.
_STATUS_MEASURES = ("pending", "dismissed", "approved")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response (exact copies collapse)."""
    return responses.select(
        "id", "psa_questionnaire_id", "response_status", "submitted_at", "acknowledged_at"
    ).distinct()


def response_counts(responses: DataFrame) -> DataFrame:
    """Per questionnaire id: responses, status counts, first and last submission."""
    return (
        distinct_responses(responses)
        .groupBy("psa_questionnaire_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            count_when(F.col("response_status") == F.lit("PENDING")).alias("pending"),
            count_when(F.col("response_status") == F.lit("DISMISSED")).alias("dismissed"),
            count_when(status_with_evidence("response_status", "APPROVED", "acknowledged_at")).alias(
                "approved"
            ),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )


def questionnaire_submission_span(src: SourceTables) -> DataFrame:
    """One row per questionnaire, including those without responses."""
    counts = response_counts(src.table("psa_questionnaire_response"))
    q = src.table("psa_questionnaire").select(F.col("id").alias("psa_questionnaire_id"))
    return q.join(counts, "psa_questionnaire_id", "left").select(
        "psa_questionnaire_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("responses",) + _STATUS_MEASURES],
        "first_submitted_at",
        "last_submitted_at",
    )


def offered_program_pairs(src: SourceTables, scope: Scope) -> DataFrame:
    """Distinct offered (school, team) pairs of program schools, with how
    many map rows list each pair."""
    schools = school_dim(src, scope, "division", program=True)
    return (
        src.table("university_sport_team_map")
        .groupBy("university_id", "sport_team_id")
        .agg(F.count(F.lit(1)).alias("listed"))
        .join(schools, F.col("university_id") == F.col("school_id"))
        .join(team_dim(src), F.col("sport_team_id") == F.col("team_id"))
        .select("university_id", "sport_team_id", "school", "school_id", "division", "team", "listed")
    )


def questionnaire_groups(src: SourceTables, scope: Scope) -> DataFrame:
    """Each offered program pair with its questionnaires (or one row with
    none): pair columns plus ``questionnaire_id, created_date, is_public``.

    The pairs are a small fixed dimension; questionnaires grow with the data
    and one pair may own many of them, so the left join is planned with the
    questionnaires as the streamed side.
    """
    q = src.table("psa_questionnaire").select(
        F.col("id").alias("questionnaire_id"),
        "university_id",
        "sport_team_id",
        day_bucket("created_at").alias("created_date"),
        "is_public",
    )
    pairs = offered_program_pairs(src, scope)
    return left_join_children(
        pairs, q, ["university_id", "sport_team_id"],
        parent_small=src.is_small("university_sport_team_map"),
    ).select(*pairs.columns, "questionnaire_id", "created_date", "is_public")


def activity_from_counts(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """The activity dataset from questionnaire groups and per-questionnaire counts.

    ``counts`` has ``psa_questionnaire_id, responses, pending, dismissed,
    approved, first_submitted_at, last_submitted_at``.
    """
    joined = groups.join(
        counts, groups["questionnaire_id"] == counts["psa_questionnaire_id"], "left"
    )
    agg = joined.groupBy(*ACTIVITY_KEYS).agg(
        F.coalesce(F.sum("responses"), F.lit(0)).cast("bigint").alias("submitted_responses"),
        *[
            F.coalesce(F.sum(F.col(m) * F.col("listed")), F.lit(0)).cast("bigint").alias(m)
            for m in _STATUS_MEASURES
        ],
        F.max("last_submitted_at").alias("last_submitted_at"),
        F.min("first_submitted_at").alias("first_submitted_at"),
    )
    return agg.select(
        *ACTIVITY_KEYS,
        F.when(is_true("is_public") & (F.col("submitted_responses") > 0), F.lit("Active"))
        .otherwise(F.lit("Not Active"))
        .alias("survey_is_active"),
        "submitted_responses",
        F.col("pending").alias("pending_questionnaires"),
        F.col("dismissed").alias("dismissed_questionnaires"),
        F.col("approved").alias("approved_questionnaires"),
        iso_date_text("last_submitted_at").alias("most_recent_submission"),
        iso_date_text("first_submitted_at").alias("first_submission"),
    )


def questionnaire_activity(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Response counts, activity flag and first and last submission per
    offered team of program schools, keeping teams with no questionnaire."""
    return activity_from_counts(
        questionnaire_groups(src, scope), response_counts(src.table("psa_questionnaire_response"))
    )


def questionnaire_activity_ordered(activity: DataFrame) -> DataFrame:
    """The activity dataset with ``position`` in display order: created date,
    then division, nulls last.

    The display order leaves ties open; the remaining columns break them,
    which makes positions repeatable and lets many tied rows (every team
    without a questionnaire shares a null date) spread over several tasks.
    """
    from teamusage.operators.ordering import with_position

    rest = [c for c in ACTIVITY_COLUMNS if c not in ("created_date", "division")]
    order = [F.col(c).asc_nulls_last() for c in ("created_date", "division", *rest)]
    return with_position(activity, order).select("position", *ACTIVITY_COLUMNS)


def team_questionnaire_gaps(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Offered teams of program schools with no questionnaire of that school and team."""
    pairs = offered_program_pairs(src, scope)
    # Distinct owned pairs collapse in partial aggregation, so a pair that
    # owns many questionnaires never lands in one task.
    owned = src.table("psa_questionnaire").select("university_id", "sport_team_id").distinct()
    return pairs.join(owned, ["university_id", "sport_team_id"], "left_anti").select(
        "school_id", "school", "sport_team_id", "team", "division"
    )


def acknowledged_approvals(src: SourceTables) -> DataFrame:
    """Distinct responses with status APPROVED and an acknowledgement time."""
    return (
        src.table("psa_questionnaire_response")
        .where(status_with_evidence("response_status", "APPROVED", "acknowledged_at"))
        .select("id", "psa_questionnaire_id", "acknowledged_at")
        .distinct()
    )


def response_submission_days(src: SourceTables) -> DataFrame:
    """Submission day of each distinct response as a date and as ISO text."""
    return (
        src.table("psa_questionnaire_response")
        .select("id", "submitted_at")
        .distinct()
        .select(
            "id",
            day_bucket("submitted_at").alias("submitted_date"),
            iso_date_text("submitted_at").alias("submitted_text"),
        )
    )


def response_located(src: SourceTables) -> DataFrame:
    """Each distinct response with its questionnaire's school, team and day."""
    q = src.table("psa_questionnaire").select(
        F.col("id").alias("psa_questionnaire_id"),
        "university_id",
        "sport_team_id",
        "is_public",
        day_bucket("created_at").alias("questionnaire_date"),
    )
    r = (
        src.table("psa_questionnaire_response")
        .select("id", "psa_questionnaire_id", "response_status", "submitted_at")
        .distinct()
    )
    return r.join(q, "psa_questionnaire_id").select(
        "id", "response_status", "submitted_at", "university_id", "sport_team_id", "is_public",
        "questionnaire_date",
    )


def questionnaire_response_backlog(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Pending responses per offered team of program schools: how many wait
    for a decision and the day the oldest of them was submitted.

    Responses are collapsed to one row each and counted per questionnaire
    before they meet the offered pairs, as in the activity dataset; each
    response counts once however often its pair is listed. Teams with no
    pending response are left out.
    """
    pending = (
        distinct_responses(src.table("psa_questionnaire_response"))
        .where(F.col("response_status") == F.lit("PENDING"))
        .groupBy("psa_questionnaire_id")
        .agg(F.count(F.lit(1)).alias("pending"), F.min("submitted_at").alias("oldest"))
    )
    groups = questionnaire_groups(src, scope).where(F.col("questionnaire_id").isNotNull())
    return (
        groups.join(pending, groups["questionnaire_id"] == pending["psa_questionnaire_id"])
        .groupBy("school_id", "school", "team")
        .agg(
            F.sum("pending").cast("bigint").alias("pending_responses"),
            F.min(day_bucket("oldest")).alias("oldest_pending_date"),
        )
    )
