"""Paperwork datasets: monthly status counts and located forms.

``paperwork_form`` is the largest table, one batch can hold a tenth of its
rows, and some rows are exact copies (rows that share an id are copies, so
a distinct over the row is one row per form). The monthly dataset therefore
collapses copies first (a distinct keyed by form id, which spreads evenly),
then pre-aggregates per batch, month and role before any join, so the hot
batch becomes a handful of rows. Only then is each batch placed at its
school and team.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.functions.dates import day_bucket, month_bucket
from teamusage.functions.predicates import recode
from teamusage.operators.aggregates import count_when
from teamusage.params import Scope
from teamusage.plans.eligibility import located_batches
from teamusage.sources.tables import SourceTables

# Status columns of the monthly dataset, each counting forms whose
# paperwork_form_status is the column name upper-cased.
STATUS_COLUMNS: tuple[str, ...] = (
    "approved",
    "completed",
    "viewed",
    "not_started",
    "in_progress",
    "rejected",
)
COUNT_COLUMNS: tuple[str, ...] = ("created",) + STATUS_COLUMNS
FORMS_A_TASK = 500_000  # located forms whose copies one task collapses
MONTHLY_KEYS: tuple[str, ...] = ("created_date", "school", "team", "raw_role")


def distinct_forms(forms: DataFrame) -> DataFrame:
    """One row per form: ``id, batch_id, created_date`` (month), ``raw_role, status``."""
    return forms.select(
        "id",
        F.col("paperwork_form_batch_id").alias("batch_id"),
        month_bucket("created_at").alias("created_date"),
        F.col("created_by_user_role").alias("raw_role"),
        F.col("paperwork_form_status").alias("status"),
    ).distinct()


def forms_in_months(forms: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Forms of the months that begin within ``[start, end]``, chosen by a
    range on ``created_at`` so that the scan skips the others."""
    if start is not None:
        first = F.add_months(F.trunc(F.date_sub(F.lit(start), 1), "month"), 1)
        forms = forms.where(F.col("created_at") >= first.cast("timestamp_ntz"))
    if end is not None:
        after = F.add_months(F.trunc(F.lit(end), "month"), 1)
        forms = forms.where(F.col("created_at") < after.cast("timestamp_ntz"))
    return forms


def monthly_counts_raw(forms: DataFrame, src: SourceTables, scope: Scope) -> DataFrame:
    """Monthly counts keyed by the raw creator role, from rows of ``paperwork_form``.

    Columns ``created_date, school, team, raw_role`` and the seven counts.
    """
    per_batch = (
        distinct_forms(forms)
        .groupBy("batch_id", "created_date", "raw_role")
        .agg(
            F.count(F.lit(1)).alias("created"),
            *[count_when(F.col("status") == F.lit(s.upper())).alias(s) for s in STATUS_COLUMNS],
        )
    )
    batches = located_batches(src, "paperwork_form_batch", scope)
    return (
        per_batch.join(batches, "batch_id")
        .groupBy(*MONTHLY_KEYS)
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    )


def present_monthly(raw: DataFrame, scope: Scope) -> DataFrame:
    """Recode the raw role after grouping, so raw ``COACH`` and ``Coach``
    stay two rows that both read ``Coach``."""
    return raw.select(
        "created_date",
        "school",
        "team",
        recode("raw_role", scope.paperwork_role_labels).alias("role"),
        *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
    )


def paperwork_status_monthly(src: SourceTables, scope: Scope = Scope(), start: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Forms created per month, school, team and creator role, split by status.

    ``created`` counts distinct forms of any status; the six status columns
    count forms in that status (ARCHIVED and null count only in
    ``created``). Schools and teams are grouped by stored name. ``start`` and
    ``end`` keep the months that begin between them.
    """
    forms = forms_in_months(src.table("paperwork_form"), start, end)
    return present_monthly(monthly_counts_raw(forms, src, scope), scope)


def paperwork_form_located(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """Each distinct form of an eligible school with its batch's school and team.

    Forms are placed first and copies collapse afterwards, so forms of
    ineligible schools or missing batches never reach the distinct shuffle.
    Forms stream past the batches unsorted and are then dealt by id to as many
    tasks as ``FORMS_A_TASK`` asks for, so a task's memory does not grow with the table.
    """
    forms = src.table("paperwork_form")
    tasks = max(int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions")), forms.count() // FORMS_A_TASK + 1)
    batches = located_batches(src, "paperwork_form_batch", scope).hint("shuffle_hash")
    return forms.join(batches, forms["paperwork_form_batch_id"] == batches["batch_id"]).select(
        "id",
        "created_at",
        "created_by_user_role",
        "paperwork_form_status",
        "university_id",
        "sport_team_id",
        "school",
        "team",
    ).repartition(tasks, "id").distinct()


def paperwork_form_months(src: SourceTables) -> DataFrame:
    """Day and month bucket of every distinct form's wall-clock creation time."""
    return (
        src.table("paperwork_form")
        .select("id", "created_at")
        .distinct()
        .select(
            "id",
            day_bucket("created_at").alias("created_date"),
            month_bucket("created_at").alias("created_month"),
        )
    )
