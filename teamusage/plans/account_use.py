"""How much each school uses each product area, to spot growing, shrinking and dormant accounts.

Items are counted per owner (a batch, a questionnaire, a settings row) and day
first, so a busy batch becomes a few rows before it meets its school. All
reports start from the resulting daily use, which is bounded by schools, areas
and days.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamusage.functions.dates import day_bucket
from teamusage.params import Scope
from teamusage.plans.eligibility import eligible_schools
from teamusage.sources.tables import SourceTables

LAST_DAY = dt.date(2026, 12, 31)
FIRST_MONTH = dt.date(2022, 1, 1)
DEFAULT_YEAR = 1970  # the year of rows whose date was never set


class Area(NamedTuple):
    """A product area: its items, what dates them, and the row that names their school (if not they themselves)."""

    name: str
    table: str
    date: str = "created_at"
    owner: str | None = None
    key: str = "university_id"


AREAS = (
    Area("paperwork", "paperwork_form", owner="paperwork_form_batch", key="paperwork_form_batch_id"),
    Area("recruiting_forms", "recruiting_form", owner="recruiting_form_batch", key="recruiting_form_batch_id"),
    Area("recruits", "prospective_student_athlete"),
    Area("questionnaires", "psa_questionnaire_response", "submitted_at", "psa_questionnaire", "psa_questionnaire_id"),
    Area("materials", "recruiting_material"),
    Area("activity_logs", "cara_logs", "submitted_at", "cara_logs_settings", "cara_logs_settings_id"),
)


def _area_use(src: SourceTables, area: Area, last: dt.date) -> DataFrame:
    items = src.table(area.table).where(F.col(area.date) < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
    per_owner = items.select("id", F.col(area.key).alias("owner_id"), day_bucket(area.date).alias("day")).distinct(
        ).groupBy("owner_id", "day").agg(F.count("*").alias("items"))
    if area.owner is None:
        per_owner = per_owner.withColumnRenamed("owner_id", "school_id")
    else:
        owners = src.table(area.owner).select(F.col("id").alias("owner_id"), F.col("university_id").alias("school_id"))
        per_owner = per_owner.join(owners, "owner_id").groupBy("school_id", "day").agg(F.sum("items").alias("items"))
    return per_owner.select(F.lit(area.name).alias("area"), "school_id", "day", "items")


def daily_use(src: SourceTables, last: dt.date = LAST_DAY) -> DataFrame:
    """``area, school_id, day, items``: distinct items of every area per school id and day, through ``last``.

    Items without a date or a school are left out; teams and coaches don't matter.
    """
    return reduce(DataFrame.unionByName, [_area_use(src, area, last) for area in AREAS])


def account_health(src: SourceTables, scope: Scope = Scope(), day: dt.date = LAST_DAY, days: int = 90) -> DataFrame:
    """Use of each area by each eligible school: items of the last ``days`` days through ``day``
    (``recent``), of as many days before (``previous``), and the last day with an item.

    Areas that a school never used are rows too.
    """
    since, before = day - dt.timedelta(days=days), day - dt.timedelta(days=2 * days)
    use = daily_use(src, day).groupBy("school_id", "area").agg(
        F.sum(F.when(F.col("day") > since, F.col("items"))).alias("recent"),
        F.sum(F.when((F.col("day") > before) & (F.col("day") <= since), F.col("items"))).alias("previous"),
        F.max("day").alias("last_day"))
    areas = F.explode(F.array(*[F.lit(a.name) for a in AREAS]))
    schools = eligible_schools(src, scope).select(F.col("id").alias("school_id"), F.col("name").alias("school"),
                                                  areas.alias("area"))
    return schools.join(use, ["school_id", "area"], "left").select(
        "school_id", "school", "area", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("recent", "previous")],
        "last_day")


def growth_summary(src: SourceTables, scope: Scope = Scope(), start: dt.date = FIRST_MONTH,
                   day: dt.date = LAST_DAY) -> DataFrame:
    """Per area and month, how many eligible schools were active, and how many of them started, kept on,
    came back or stopped. Area ``all`` joins the areas.

    Months without use are rows too. Use before ``start`` only tells who was active earlier.
    """
    schools = eligible_schools(src, scope).select(F.col("id").alias("school_id"))
    months = daily_use(src, day).where(F.year("day") != DEFAULT_YEAR).join(schools, "school_id", "left_semi").select(
        F.explode(F.array("area", F.lit("all"))).alias("area"), "school_id",
        F.trunc("day", "month").alias("month"), "items").groupBy("area", "school_id", "month").agg(
        F.sum("items").alias("items"))
    school = Window.partitionBy("area", "school_id").orderBy("month")
    last, following = F.lag("month").over(school), F.lead("month").over(school)
    kept, next_month = last == F.add_months("month", -1), F.add_months("month", 1)
    flags = months.select(
        "area", "month", "items", F.lit(1).alias("active_schools"), last.isNull().cast("int").alias("new_schools"),
        F.coalesce(kept.cast("int"), F.lit(0)).alias("kept_schools"),
        F.coalesce((~kept).cast("int"), F.lit(0)).alias("returned_schools"),
        (~following.eqNullSafe(next_month)).alias("stops"))
    active = flags.drop("stops").withColumn("lost_schools", F.lit(0))
    counts = active.columns[2:]
    # A school that stops is lost in the month after.
    lost = flags.where("stops").select("area", F.add_months("month", 1).alias("month"), *[
        F.lit(int(c == "lost_schools")).alias(c) for c in counts])
    totals = active.unionByName(lost).groupBy("area", "month").agg(*[F.sum(c).alias(c) for c in counts])
    grid = src.spark.createDataFrame([(a.name,) for a in AREAS] + [("all",)], "area string").select(
        "area", F.explode(F.sequence(F.trunc(F.lit(start), "month"), F.trunc(F.lit(day), "month"),
                                     F.expr("interval 1 month"))).alias("month"))
    return grid.join(totals, ["area", "month"], "left").select(
        "area", "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def division_benchmark(src: SourceTables, scope: Scope = Scope(), day: dt.date = LAST_DAY,
                       days: int = 365) -> DataFrame:
    """Each school's recent use of an area per offered team, beside the median of its division and its rank there."""
    teams = src.table("university_sport_team_map").distinct().join(
        src.table("sport_team").select(F.col("id").alias("sport_team_id")), "sport_team_id", "left_semi").groupBy(
        F.col("university_id").alias("school_id")).agg(F.count("*").alias("teams"))
    divisions = src.table("university").select(F.col("id").alias("school_id"), "division")
    use = account_health(src, scope, day, days).join(divisions, "school_id").join(teams, "school_id", "left")
    peers = Window.partitionBy("division", "area")
    each = F.col("items_per_team")
    return use.select(
        "school_id", "school", "division", "area", F.col("recent").alias("items"),
        F.coalesce("teams", F.lit(0)).cast("long").alias("teams"),
        (F.col("recent") / F.col("teams")).alias("items_per_team"),
    ).withColumns({
        "division_median": F.percentile(each, 0.5).over(peers),
        "division_rank": F.when(each.isNotNull(), F.rank().over(peers.orderBy(each.desc_nulls_last())).cast("long")),
    })
