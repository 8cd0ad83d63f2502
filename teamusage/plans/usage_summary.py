"""One usage scorecard row per school and team over a date range.

The five datasets are already aggregated, so each contributes its in-range
rows as ``school, team`` plus one measure column (zeros elsewhere), the
five are stacked with ``unionByName`` and summed once. This is one shuffle
of small rows instead of a chain of full outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.params import Filters, Scope
from teamusage.plans.materials import recruiting_materials_daily
from teamusage.plans.paperwork import paperwork_status_monthly
from teamusage.plans.questionnaires import questionnaire_activity
from teamusage.plans.recruiting_forms import recruiting_forms
from teamusage.plans.recruits import recruits_daily
from teamusage.plans.reports import filter_dates
from teamusage.sources.tables import SourceTables

MEASURES: tuple[str, ...] = (
    "forms_created",
    "recruits",
    "questionnaire_responses",
    "recruiting_forms",
    "materials",
)


def _measure(df: DataFrame, measure: str, value, f: Filters) -> DataFrame:
    kept = filter_dates(df, f.start, f.end)
    return kept.select(
        "school",
        "team",
        *[(value if m == measure else F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
    )


def school_team_usage_summary(src: SourceTables, scope: Scope = Scope(),
                              f: Filters = Filters()) -> DataFrame:
    """Per school and team name with a positive measure in the range:
    forms created, recruits, questionnaire responses, recruiting forms and
    materials (0 where a dataset has nothing)."""
    parts = [
        _measure(paperwork_status_monthly(src, scope, f.start, f.end), "forms_created", F.col("created"), f),
        _measure(recruits_daily(src, scope), "recruits", F.col("total_recruits"), f),
        _measure(questionnaire_activity(src, scope), "questionnaire_responses",
                 F.col("submitted_responses"), f),
        _measure(recruiting_forms(src, scope), "recruiting_forms", F.lit(1), f),
        _measure(recruiting_materials_daily(src, scope), "materials", F.col("total_material"), f),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    summed = stacked.groupBy("school", "team").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES]
    )
    return summed.where(F.greatest(*[F.col(m) for m in MEASURES]) > 0)


def school_monthly_adoption(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Per eligible school and month: how many teams were active and what
    they did.

    A team is active in a month when it created paperwork, added recruits,
    created recruiting forms or uploaded materials that month. The four
    datasets are already aggregated; their rows are stacked at month grain
    and summed once, with one distinct count of team names.
    """
    month = F.trunc(F.col("created_date"), "month")
    cols = ("forms_created", "recruits_added", "recruiting_forms", "materials")

    def part(df: DataFrame, measure: str, value) -> DataFrame:
        return df.select(
            month.alias("month"), "school", "team",
            *[(value if c == measure else F.lit(0)).cast("bigint").alias(c) for c in cols],
        )

    stacked = (
        part(paperwork_status_monthly(src, scope), "forms_created", F.col("created"))
        .unionByName(part(recruits_daily(src, scope), "recruits_added", F.col("total_recruits")))
        .unionByName(part(recruiting_forms(src, scope), "recruiting_forms", F.lit(1)))
        .unionByName(part(recruiting_materials_daily(src, scope), "materials", F.col("total_material")))
    )
    active = F.greatest(*[F.col(c) for c in cols]) > 0
    return stacked.where(active).groupBy("month", "school").agg(
        F.count_distinct("team").alias("active_teams"),
        *[F.sum(c).cast("bigint").alias(c) for c in cols],
    )
