"""Which schools and teams the datasets keep.

Schools and teams are small, fixed dimensions. They are filtered here,
before any join, and broadcast only after a bounded row-count check of the
source table (``SourceTables.is_small``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamusage.functions.predicates import is_false, is_true
from teamusage.operators.joins import maybe_broadcast
from teamusage.params import Scope
from teamusage.sources.tables import SourceTables


def eligible_condition(scope: Scope) -> Column:
    """Active, not test data and not excluded; a null flag fails."""
    cond = is_true("is_active") & is_false("is_test_data")
    if scope.excluded_ids:
        cond = cond & ~F.col("id").isin(list(scope.excluded_ids))
    return cond


def program_condition(scope: Scope) -> Column:
    """On the configured plan, with a non-null division other than the excluded one."""
    return (F.col("product_plan") == F.lit(scope.plan)) & (
        F.col("division") != F.lit(scope.excluded_division)
    )


def eligible_schools(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Every eligible university row: ``id, name`` as stored."""
    return src.table("university").where(eligible_condition(scope)).select("id", "name")


def program_schools(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Eligible schools on the questionnaire program: ``id, name, division``."""
    return (
        src.table("university")
        .where(eligible_condition(scope) & program_condition(scope))
        .select("id", "name", "division")
    )


def school_dim(src: SourceTables, scope: Scope, *extra: str, program: bool = False) -> DataFrame:
    """Eligible schools keyed ``school_id`` with their name as ``school``,
    broadcast when the source table passed its size check."""
    cond = eligible_condition(scope)
    if program:
        cond = cond & program_condition(scope)
    df = src.table("university").where(cond).select(
        F.col("id").alias("school_id"), F.col("name").alias("school"), *extra
    )
    return maybe_broadcast(df, src.is_small("university"))


def team_dim(src: SourceTables) -> DataFrame:
    """Every team keyed ``team_id`` with its name as ``team``."""
    df = src.table("sport_team").select(F.col("id").alias("team_id"), F.col("name").alias("team"))
    return maybe_broadcast(df, src.is_small("sport_team"))


def offered_school_teams(src: SourceTables) -> DataFrame:
    """Map rows with both sides present, as named pairs; repeats stay repeated.

    No eligibility filter is applied.
    """
    schools = maybe_broadcast(
        src.table("university").select(
            F.col("id").alias("university_id"), F.col("name").alias("school")
        ),
        src.is_small("university"),
    )
    teams = maybe_broadcast(
        src.table("sport_team").select(
            F.col("id").alias("sport_team_id"), F.col("name").alias("team")
        ),
        src.is_small("sport_team"),
    )
    return (
        src.table("university_sport_team_map")
        .join(schools, "university_id")
        .join(teams, "sport_team_id")
        .select("university_id", "school", "sport_team_id", "team")
    )


def located_batches(src: SourceTables, batch_table: str, scope: Scope, *school_cols: str) -> DataFrame:
    """Batches whose school is eligible and whose team exists, with the
    stored school and team names: ``batch_id, university_id, sport_team_id,
    school, team`` plus any requested school columns."""
    schools = school_dim(src, scope, *school_cols)
    return (
        src.table(batch_table)
        .select(F.col("id").alias("batch_id"), "university_id", "sport_team_id")
        .join(schools, F.col("university_id") == F.col("school_id"))
        .join(team_dim(src), F.col("sport_team_id") == F.col("team_id"))
        .select("batch_id", "university_id", "sport_team_id", "school", "team", *school_cols)
    )
