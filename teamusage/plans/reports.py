"""Parameterized reports over the reporting datasets.

Each report applies only its own filters. Equality on names is exact and a
null value never matches; date ranges are inclusive and drop null dates.
A filter left as ``None`` does not restrict. Reports extend the dataset's
plan, so a filter on a grouping column reaches the source scan or the
stored copy of the dataset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamusage.operators.aggregates import count_distinct_with_null, grand_total, sum_by
from teamusage.params import NOTHING, Filters
from teamusage.plans.paperwork import STATUS_COLUMNS


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """AND of exact equalities; ``None`` values are skipped, ``NOTHING`` matches no row."""
    cond: Column | None = None
    for col, value in values.items():
        if value is None:
            continue
        c = F.lit(False) if value is NOTHING else F.col(col) == F.lit(value)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def filter_dates(df: DataFrame, start: dt.date | None, end: dt.date | None,
                 col: str = "created_date") -> DataFrame:
    """Dates within ``[start, end]``; null dates fail when a bound is set."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end))
    return df


def questionnaire_summary(activity: DataFrame, f: Filters) -> DataFrame:
    """Submitted, pending and dismissed totals per team and school."""
    kept = filter_dates(filter_equals(activity, school=f.school), f.start, f.end)
    return sum_by(
        kept,
        ["team", "school"],
        ["submitted_responses", "pending_questionnaires", "dismissed_questionnaires"],
    )


def recruits_by_team(daily: DataFrame, f: Filters) -> DataFrame:
    """Recruit totals per team of one school over a date range."""
    kept = filter_dates(filter_equals(daily, school=f.school), f.start, f.end)
    return sum_by(kept, ["team"], ["total_recruits", "added_through_questionnaire"])


def recruiting_forms_in_range(forms: DataFrame, f: Filters) -> DataFrame:
    """Recruiting forms of one school and team created within a date range."""
    return filter_dates(filter_equals(forms, school=f.school, team=f.team), f.start, f.end)


def recruiting_forms_by_status(forms: DataFrame, f: Filters) -> DataFrame:
    """Distinct forms per status (null status is a row of its own)."""
    return recruiting_forms_in_range(forms, f).groupBy("status").agg(
        count_distinct_with_null("id").alias("total_forms")
    )


def recruiting_trend(daily: DataFrame, f: Filters) -> DataFrame:
    """Daily recruit series for one school and team, ordered by day."""
    kept = filter_equals(daily, school=f.school, team=f.team)
    return sum_by(kept, ["created_date"], ["total_recruits", "added_through_questionnaire"]).orderBy(
        F.col("created_date").asc_nulls_last()
    )


def recruit_lookup(roster: DataFrame, f: Filters) -> DataFrame:
    """Roster rows of one school, team and graduation year."""
    return filter_equals(
        roster, school=f.school, team=f.team, high_school_graduation_year=f.grad_year
    )


def paperwork_status_trend(monthly: DataFrame, f: Filters) -> DataFrame:
    """Monthly form counts per status for one role; zero sums are dropped."""
    kept = filter_equals(monthly, role=f.role)
    long = kept.select(
        "created_date",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("n")) for s in STATUS_COLUMNS])
        ).alias("pair"),
    ).select("created_date", "pair.status", "pair.n")
    return (
        long.groupBy("created_date", "status")
        .agg(F.sum("n").cast("bigint").alias("counts"))
        .where(F.col("counts") != 0)
    )


# Column order of the paperwork totals.
TOTAL_COLUMNS: tuple[str, ...] = (
    "completed",
    "approved",
    "viewed",
    "created",
    "not_started",
    "in_progress",
    "rejected",
)


def _paperwork_kept(monthly: DataFrame, f: Filters, with_role: bool) -> DataFrame:
    kept = filter_equals(monthly, school=f.school, team=f.team, role=f.role if with_role else None)
    return filter_dates(kept, f.start, f.end)


def paperwork_totals(monthly: DataFrame, f: Filters) -> DataFrame:
    """Exactly one row of seven totals for one role, school and team; 0 when
    nothing is kept. A range starting after the first of a month drops that
    month."""
    return grand_total(_paperwork_kept(monthly, f, True), TOTAL_COLUMNS)


def paperwork_totals_by_role(monthly: DataFrame, f: Filters) -> DataFrame:
    """The seven totals for every role at once (null role is its own row)."""
    kept = _paperwork_kept(monthly, f, False)
    return sum_by(kept, ["role"], TOTAL_COLUMNS).select("role", *TOTAL_COLUMNS)


def filter_options(activity: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct pickable values: ``field`` is school, team or grad_year."""
    schools = activity.select(F.lit("school").alias("field"), F.col("school").alias("value"))
    teams = activity.select(F.lit("team").alias("field"), F.col("team").alias("value"))
    years = roster.select(
        F.lit("grad_year").alias("field"),
        F.col("high_school_graduation_year").cast("string").alias("value"),
    )
    return schools.distinct().unionByName(teams.distinct()).unionByName(years.distinct())

