"""Recruit datasets: daily counts, the roster and summaries over it.

A recruit is kept when its school is eligible, its team exists and its
coach exists. School and team are broadcast dimensions. The coach table
grows with the data: while it is within the broadcast bound the coach check
is a broadcast semi join, and beyond it the daily counts are first
aggregated per day, school, team and coach, so the coach join sees one row
per group instead of one per recruit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.functions.dates import day_bucket
from teamusage.functions.predicates import is_true
from teamusage.functions.text import full_name, title_case
from teamusage.operators.aggregates import count_when
from teamusage.params import Scope
from teamusage.plans.eligibility import school_dim, team_dim
from teamusage.sources.tables import SourceTables

DAILY_KEYS: tuple[str, ...] = ("created_date", "school", "team")
ROSTER_COLUMNS: tuple[str, ...] = (
    "created_date",
    "name",
    "commitment_status",
    "high_school_graduation_year",
    "team",
    "school",
    "recruitment_coach_email",
    "is_added_through_questionnaire",
)


def placed_recruits(recruits: DataFrame, src: SourceTables, scope: Scope) -> DataFrame:
    """Recruits of eligible schools with an existing team, carrying
    ``school`` and ``team`` names. The coach is not checked here."""
    return recruits.join(
        school_dim(src, scope), F.col("university_id") == F.col("school_id")
    ).join(team_dim(src), F.col("sport_team_id") == F.col("team_id"))


def with_known_coach(df: DataFrame, src: SourceTables) -> DataFrame:
    """Rows whose coach exists."""
    coaches = src.table("coach").select(F.col("id").alias("recruitment_coach_id"))
    return df.join(coaches, "recruitment_coach_id", "left_semi")


def daily_counts(recruits: DataFrame, src: SourceTables, scope: Scope) -> DataFrame:
    """Daily recruit counts from rows of ``prospective_student_athlete``."""
    placed = with_known_coach(placed_recruits(recruits, src, scope), src)
    return placed.groupBy(day_bucket("created_at").alias("created_date"), "school", "team").agg(
        F.count_distinct("id").alias("total_recruits"),
        count_when(is_true("is_added_through_questionnaire"), F.col("id")).alias("added_through_questionnaire"),
    )


def recruits_daily(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Recruits added per day, school and team, and how many came through a
    questionnaire (flag true; null and false do not count)."""
    return daily_counts(src.table("prospective_student_athlete"), src, scope)


def recruit_roster(src: SourceTables, scope: Scope = Scope(), with_id: bool = False) -> DataFrame:
    """One row per kept recruit with display name, commitment status and coach email.

    ``with_id`` adds the recruit ``id`` as a last column, for callers that
    need to tell identical rows apart.
    """
    coaches = src.table("coach").select(
        F.col("id").alias("coach_id"), F.col("email").alias("recruitment_coach_email")
    )
    kept = placed_recruits(src.table("prospective_student_athlete"), src, scope).join(
        coaches, F.col("recruitment_coach_id") == F.col("coach_id")
    )
    return kept.select(
        day_bucket("created_at").alias("created_date"),
        full_name("first_name", "last_name").alias("name"),
        title_case("commitment_status").alias("commitment_status"),
        "high_school_graduation_year",
        "team",
        "school",
        "recruitment_coach_email",
        "is_added_through_questionnaire",
        *(["id"] if with_id else []),
    )


def recruit_full_names(src: SourceTables) -> DataFrame:
    """Display name of every recruit: ``id, name``."""
    return src.table("prospective_student_athlete").select(
        "id", full_name("first_name", "last_name").alias("name")
    )


def recruit_commitment_mix(roster: DataFrame) -> DataFrame:
    """Roster rows per school, team, graduation year and commitment status."""
    return roster.groupBy(
        "school", "team", "high_school_graduation_year", "commitment_status"
    ).agg(
        F.count(F.lit(1)).alias("recruits"),
        count_when(is_true("is_added_through_questionnaire")).alias("added_through_questionnaire"),
    )


def coach_recruit_load(roster: DataFrame) -> DataFrame:
    """Roster rows per coach email as stored, with distinct schools and teams.

    Rows are counted per email, school and team first; the two distinct
    counts then run over that small result, so the roster itself is never
    expanded once per distinct count.
    """
    per_pair = roster.groupBy("recruitment_coach_email", "school", "team").agg(
        F.count(F.lit(1)).alias("recruits"),
        count_when(F.col("commitment_status") == F.lit("Signed")).alias("signed"),
    )
    return per_pair.groupBy("recruitment_coach_email").agg(
        F.sum("recruits").cast("bigint").alias("recruits"),
        F.count_distinct("school").alias("schools"),
        F.count_distinct("team").alias("teams"),
        F.sum("signed").cast("bigint").alias("signed"),
    )


def school_recruiting_reach(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Per eligible school id: distinct recruits, coaches and teams, first and last day.

    Recruits are first counted per school, coach and team (each recruit id
    is one row, so these counts add up); the distinct coach and team counts
    then run over that small result rather than over every recruit.
    """
    placed = placed_recruits(src.table("prospective_student_athlete"), src, scope)
    per_pair = placed.groupBy("school_id", "school", "recruitment_coach_id", "sport_team_id").agg(
        F.count_distinct("id").alias("recruits"),
        F.min(day_bucket("created_at")).alias("first_day"),
        F.max(day_bucket("created_at")).alias("last_day"),
    )
    return with_known_coach(per_pair, src).groupBy("school_id", "school").agg(
        F.sum("recruits").cast("bigint").alias("recruits"),
        F.count_distinct("recruitment_coach_id").alias("coaches"),
        F.count_distinct("sport_team_id").alias("teams"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
