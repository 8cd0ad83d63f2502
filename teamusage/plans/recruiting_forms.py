"""Recruiting form datasets: one row per form, placed at its school and team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.functions.dates import day_bucket
from teamusage.functions.predicates import recode
from teamusage.params import Scope
from teamusage.plans.eligibility import located_batches
from teamusage.sources.tables import SourceTables

FORM_COLUMNS: tuple[str, ...] = (
    "created_date",
    "id",
    "creator_role",
    "status",
    "school",
    "team",
    "is_cara_events_approval_on",
)


def placed_forms(forms: DataFrame, src: SourceTables, scope: Scope, dedup: bool = True) -> DataFrame:
    """Rows of ``recruiting_form`` as dataset rows, one per form id.

    ``dedup=False`` is for input that is already one row per id, such as a
    stream deduplicated in its state.
    """
    batches = located_batches(src, "recruiting_form_batch", scope, "is_cara_events_approval_on")
    placed = (
        forms.join(batches, forms["recruiting_form_batch_id"] == batches["batch_id"])
        .select(
            day_bucket("created_at").alias("created_date"),
            "id",
            recode("created_by_user_role", scope.recruiting_role_labels).alias("creator_role"),
            "status",
            "school",
            "team",
            "is_cara_events_approval_on",
        )
    )
    return placed.distinct() if dedup else placed


def recruiting_forms(src: SourceTables, scope: Scope = Scope()) -> DataFrame:
    """One row per recruiting form of an eligible school, with creation day,
    creator role (only ``COACH`` is recoded), status, school, team and the
    school's approval setting."""
    return placed_forms(src.table("recruiting_form"), src, scope)


def creator_role_recode(src: SourceTables, mapping: dict[str, str] | None = None) -> DataFrame:
    """Raw and display creator role of each distinct recruiting form."""
    labels = Scope().recruiting_role_labels if mapping is None else tuple(mapping.items())
    return (
        src.table("recruiting_form")
        .select("id", F.col("created_by_user_role").alias("raw_role"))
        .distinct()
        .select("id", "raw_role", recode("raw_role", labels).alias("role"))
    )
