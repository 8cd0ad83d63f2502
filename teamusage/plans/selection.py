"""What the reports show before the user picks anything.

The dashboard opens on the pickable school with the most recruits, that
school's team with the most recruits, the graduation year most common on
that team's roster, the ``SA`` role, and the default date range. Ties go to
the smaller name or year. Picks are resolved with small aggregates; only
the chosen values reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.params import NOTHING, Filters, default_date_range


def opening_selection(activity: DataFrame, daily: DataFrame, roster: DataFrame) -> DataFrame:
    """One row ``school, team, grad_year`` with the opening picks.

    Schools come from ``activity`` (any frame with the pickable ``school``
    names, such as the questionnaire activity); teams and years must be
    non-null to be picked.
    """
    options = activity.where(F.col("school").isNotNull()).select("school").distinct()
    school_totals = daily.groupBy("school").agg(F.sum("total_recruits").alias("school_n"))
    team_totals = (
        daily.where(F.col("team").isNotNull())
        .groupBy("school", "team")
        .agg(F.sum("total_recruits").alias("team_n"))
    )
    pick = (
        options.join(school_totals, "school", "left")
        .join(team_totals, "school", "left")
        .orderBy(
            F.coalesce(F.col("school_n"), F.lit(0)).desc(),
            F.col("school").asc(),
            F.col("team_n").desc_nulls_last(),
            F.col("team").asc_nulls_last(),
        )
        .limit(1)
        .select("school", "team")
    )
    years = (
        roster.where(F.col("high_school_graduation_year").isNotNull())
        .groupBy("school", "team", "high_school_graduation_year")
        .agg(F.count(F.lit(1)).alias("year_n"))
    )
    return (
        pick.join(years, ["school", "team"], "left")
        .orderBy(F.col("year_n").desc_nulls_last(), F.col("high_school_graduation_year").asc_nulls_last())
        .limit(1)
        .select("school", "team", F.col("high_school_graduation_year").alias("grad_year"))
    )


def default_filters(activity: DataFrame, daily: DataFrame, roster: DataFrame,
                    role: str = "SA") -> Filters:
    """The opening selection of the dashboard, resolved with one small query.
    What cannot be picked matches nothing."""
    row = opening_selection(activity, daily, roster).first()
    start, end = default_date_range()
    picks = row.asDict() if row else {}
    school, team, year = (NOTHING if picks.get(k) is None else picks[k] for k in ("school", "team", "grad_year"))
    return Filters(school=school, team=team, role=role, grad_year=year, start=start, end=end)
