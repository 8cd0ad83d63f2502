"""Parameters of the datasets and reports.

``Scope`` holds the eligibility settings that every dataset applies.
``Filters`` holds what a report user picks. Values are typed here, before
any plan is built, so that a picker value such as ``"2024"`` never reaches
a comparison as text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def _as_date(value: dt.date | str | None) -> dt.date | None:
    """A date from a date, a datetime, or ``2023-01-01`` / ``2023/01/01`` text."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip().replace("/", "-"))


def default_date_range(today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The reports' default range: 2023-01-01 through today plus two days."""
    today = today or dt.date.today()
    return dt.date(2023, 1, 1), today + dt.timedelta(days=2)


# Raw creator roles and their display values in the monthly paperwork data.
PAPERWORK_ROLE_LABELS: dict[str, str] = {"STUDENT_ATHLETE": "SA", "COACH": "Coach"}
# Raw creator roles and their display values in the recruiting form data.
RECRUITING_ROLE_LABELS: dict[str, str] = {"COACH": "Coach"}


@dataclass(frozen=True)
class Scope:
    """Which schools the datasets keep.

    A school is eligible when ``is_active`` is true, ``is_test_data`` is
    false and its id is not in ``excluded_ids``. The questionnaire datasets
    also require ``product_plan == plan`` and a non-null division other
    than ``excluded_division``.
    """

    excluded_ids: tuple[int, ...] = ()
    plan: str = "CONNECT"
    excluded_division: str = "JUCO_CC"
    paperwork_role_labels: tuple[tuple[str, str], ...] = tuple(PAPERWORK_ROLE_LABELS.items())
    recruiting_role_labels: tuple[tuple[str, str], ...] = tuple(RECRUITING_ROLE_LABELS.items())

    def __post_init__(self) -> None:
        object.__setattr__(self, "excluded_ids", tuple(int(i) for i in self.excluded_ids))


class _Nothing:
    """The type of ``NOTHING``."""

    def __repr__(self) -> str:
        return "NOTHING"


# A filter value that no row has: what a report uses when there is nothing to pick.
NOTHING = _Nothing()


@dataclass(frozen=True)
class Filters:
    """Report filters. A value left as ``None`` does not restrict; ``NOTHING`` matches no row."""

    school: str | None = None
    team: str | None = None
    role: str | None = None
    grad_year: int | None = None
    start: dt.date | None = None
    end: dt.date | None = None

    def __post_init__(self) -> None:
        if self.grad_year is not None and self.grad_year is not NOTHING:
            object.__setattr__(self, "grad_year", int(self.grad_year))
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))

    def with_default_dates(self, today: dt.date | None = None) -> Filters:
        """These filters with missing dates taken from the default range."""
        lo, hi = default_date_range(today)
        return Filters(
            school=self.school,
            team=self.team,
            role=self.role,
            grad_year=self.grad_year,
            start=self.start or lo,
            end=self.end or hi,
        )
