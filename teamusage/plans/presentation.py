"""Display forms of the datasets: dashboard column labels and row order.

Datasets keep machine-friendly column names; the dashboard shows some of
them under display labels, assigned by position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from teamusage.operators.ordering import sort_rows

# Display labels of the recruit roster columns, in column order.
ROSTER_LABELS: tuple[str, ...] = (
    "Created Date",
    "Recruit Name",
    "Commitment Status",
    "High School Graduation Year",
    "Sports Team",
    "School Name",
    "Recruitment Coach Email",
    "Added From Questionnaire",
)
# Display labels of the activity-log adoption columns, in column order.
ADOPTION_LABELS: tuple[str, ...] = (
    "School Name",
    "Division",
    "Is Cara On",
    "Number of Teams",
    "Total Logs",
)


def relabel(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    if len(labels) != len(df.columns):
        raise ValueError(f"{len(labels)} labels for {len(df.columns)} columns")
    return df.toDF(*labels)


def roster_display(roster: DataFrame) -> DataFrame:
    """The recruit roster under its display labels."""
    return relabel(roster, ROSTER_LABELS)


def adoption_display(adoption: DataFrame) -> DataFrame:
    """The activity-log adoption summary under its display labels."""
    return relabel(adoption, ADOPTION_LABELS)


def paperwork_display(monthly: DataFrame) -> DataFrame:
    """Monthly paperwork in display order: by month."""
    return sort_rows(monthly, "created_date")


def activity_display(activity: DataFrame) -> DataFrame:
    """Questionnaire activity in display order: by date, then division."""
    return sort_rows(activity, "created_date", "division")


def adoption_in_order(adoption: DataFrame) -> DataFrame:
    """Adoption rows by school, survey setting and division."""
    return sort_rows(adoption, "school", "survey_setting", "division")


# How the dashboard shows a dataset, by job name.
DISPLAYS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "recruit_roster": roster_display,
    "recruit_lookup": roster_display,
    "activity_log_adoption": lambda adoption: adoption_display(adoption_in_order(adoption)),
    "paperwork_status_monthly": paperwork_display,
    "questionnaire_activity": activity_display,
}
