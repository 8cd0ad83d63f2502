"""Recruiting materials uploaded per day, school and team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.functions.dates import day_bucket
from teamusage.params import Scope
from teamusage.plans.eligibility import school_dim, team_dim
from teamusage.sources.tables import SourceTables

DAILY_KEYS: tuple[str, ...] = ("created_date", "school", "team")


def daily_material_counts(materials: DataFrame, src: SourceTables, scope: Scope) -> DataFrame:
    """Material rows per day, school and team, from rows of ``recruiting_material``."""
    return (
        materials.join(school_dim(src, scope), F.col("university_id") == F.col("school_id"))
        .join(team_dim(src), F.col("sport_team_id") == F.col("team_id"))
        .groupBy(day_bucket("created_at").alias("created_date"), "school", "team")
        .agg(F.count("id").alias("total_material"))
    )


def recruiting_materials_daily(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Materials per creation day (1970-01-01 defaults included), school and team."""
    return daily_material_counts(src.table("recruiting_material"), src, scope)
