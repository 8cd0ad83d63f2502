"""The dashboard's summary tables for every school at once, one pack per school.

All schools are summed in one pass per section. Only sums reach the packs, so
even the busiest school's pack is small.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamusage.operators.aggregates import count_distinct_with_null
from teamusage.params import Scope
from teamusage.plans import paperwork, questionnaires, recruiting_forms, recruits
from teamusage.plans.reports import TOTAL_COLUMNS, filter_dates
from teamusage.sources.releases import Releases
from teamusage.sources.tables import SourceTables

PACKS = "school_report_packs"
# Labels of the measures, by column.
QUESTIONNAIRE_LABELS = {
    "submitted_responses": "Submitted_Responses",
    "pending_questionnaires": "Pending_Questionnaires",
    "dismissed_questionnaires": "Dismissed_Questionnaires",
}
RECRUIT_LABELS = {
    "total_recruits": "Total Recruits",
    "added_through_questionnaire": "Total PSA Through Questionnaire",
}
PAPERWORK_LABELS = {c: f"Total {c.replace('_', ' ').title()}" for c in TOTAL_COLUMNS}


def _section(rows: DataFrame, name: str, item: Column, measures: dict[str, Column]) -> DataFrame:
    """One row per school, team, item and measure."""
    sums = rows.groupBy("school", "team", item.alias("item")).agg(
        *[value.cast("long").alias(f"m{i}") for i, value in enumerate(measures.values())])
    pairs = F.array(*[F.struct(F.lit(label).alias("measure"), F.col(f"m{i}").alias("value"))
                      for i, label in enumerate(measures)])
    return sums.select("school", F.lit(name).alias("section"), "team", "item", F.inline(pairs))


def _sums(labels: dict[str, str]) -> dict[str, Column]:
    return {label: F.sum(column) for column, label in labels.items()}


def all_sections(src: SourceTables, scope: Scope, start: dt.date, end: dt.date) -> DataFrame:
    """``school, section, team, item, measure, value`` of every pickable school for dates from ``start`` to ``end``.

    A null team or item is a group of its own. Groups without any row in the range are left out.
    """
    no_item = F.lit(None).cast("string")
    forms = filter_dates(recruiting_forms.recruiting_forms(src, scope), start, end)
    monthly = paperwork.paperwork_status_monthly(src, scope, start, end)
    sections = [
        _section(filter_dates(questionnaires.questionnaire_activity(src, scope), start, end), "PSA", no_item,
                 _sums(QUESTIONNAIRE_LABELS)),
        _section(filter_dates(recruits.recruits_daily(src, scope), start, end), "Recruits", no_item,
                 _sums(RECRUIT_LABELS)),
        _section(forms, "Recruiting Forms", F.col("status"), {"Total Forms": count_distinct_with_null("id")}),
        _section(filter_dates(monthly, start, end), "Paperwork", F.col("role"), _sums(PAPERWORK_LABELS)),
    ]
    pickable = questionnaires.offered_program_pairs(src, scope).select("school").distinct()
    return reduce(DataFrame.unionByName, sections).join(pickable, "school", "left_semi")


def pack_name(school: str = "school") -> Column:
    """A folder name for a school's pack: its name in plain letters, and a digest that tells similar names apart."""
    plain = F.trim(F.lit("-"), F.regexp_replace(F.lower(school), "[^a-z0-9]+", "-"))
    return F.concat_ws("-", F.substring(plain, 1, 40), F.substring(F.sha2(school, 256), 1, 12))


def write_packs(releases: Releases, sections: DataFrame) -> DataFrame:
    """Store one pack per school in place of all earlier packs; their rows."""
    draft = releases.draft()
    draft.write(PACKS, sections, pack_name(), F.col("section"))
    draft.commit()
    return draft.read(PACKS)
