"""A tiny hand-made extract with known results.

All rows are made up for the tests: a few schools and teams, with nulls,
a repeated map pair, a dangling team, two schools sharing a name and
teams without questionnaires.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from teamusage.schemas import SOURCE_DDL
from teamusage.sources.tables import SourceTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text if " " in text else text + " 00:00:00")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


ROWS = {
    "university": [
        (1, "Alder", "DIVISION_II", True, False, "CONNECT", True),
        (2, "Birch", "JUCO_CC", True, False, "CONNECT", False),
        (3, "Cedar", "NAIA", True, None, "CONNECT", False),
        (4, "Dogwood", "NAIA", True, False, "CONNECT", False),
        (5, "Alder", None, True, False, "CONNECT", False),
        (6, "Elm", "NAIA", True, False, "BASIC", False),
        (7, "Fir", "NAIA", False, False, "CONNECT", False),
    ],
    "sport_team": [(1, "Rowing"), (2, "Tennis")],
    "coach": [(1, "c@example.test")],
    "users": [(1, "s@example.test", "Sam", "Ito"), (2, "a@example.test", "Ari", "Oke")],
    "university_sport_team_map": [(1, 1), (1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (7, 1)],
    "paperwork_form_batch": [(1, 1, 1), (2, 3, 1), (3, 4, 1), (4, 5, 1), (5, 7, 1)],
    "paperwork_form": [
        (1, 1, ts("2023-01-31 23:59:59"), "STUDENT_ATHLETE", "APPROVED"),
        (2, 4, ts("2023-01-20"), "STUDENT_ATHLETE", None),
        (3, 1, ts("2023-02-20"), "STUDENT_ATHLETE", "VIEWED"),
        (4, 1, ts("2023-02-02"), "COACH", "REJECTED"),
        (5, 2, ts("2023-02-02"), "COACH", "APPROVED"),
        (6, 3, ts("2023-02-02"), "COACH", "APPROVED"),
        (7, 5, ts("2023-02-02"), "COACH", "APPROVED"),
    ],
    "prospective_student_athlete": [
        (1, 1, 1, 1, ts("2023-01-15 08:00:00"), "Ann", None, "VERBAL_COMMIT", 2024, True),
        (2, 1, 1, 1, ts("2023-01-15 21:00:00"), "Bo", "Lee", None, None, None),
        (3, 1, 1, None, ts("2023-01-15"), "Cy", "Ng", "SIGNED", 2024, True),
        (4, 1, 1, 1, ts("2023-02-02"), None, None, "SIGNED", 2025, False),
    ],
    "psa_questionnaire": [
        (1, 1, 1, ts("2023-01-20"), True),
        (2, 1, 1, ts("2023-01-21"), True),
        (3, 1, 1, ts("2023-01-14"), False),
    ],
    "psa_questionnaire_response": [
        (1, 1, "PENDING", ts("2023-03-01"), None),
        (2, 1, "APPROVED", ts("2023-03-05"), ts("2023-03-06")),
        (3, 1, "APPROVED", None, None),
        (4, 3, "DISMISSED", ts("2023-01-20"), None),
    ],
    "recruiting_form_batch": [(1, 1, 1), (2, 1, 9)],
    "recruiting_form": [
        (1, 1, ts("2023-02-01 23:59:59"), "COACH", "APPROVED"),
        (2, 1, ts("2023-01-15"), "STUDENT_ATHLETE", None),
        (3, 1, ts("2023-02-02"), "ADMIN", "APPROVED"),
        (4, 2, ts("2023-01-20"), "COACH", "APPROVED"),
    ],
    "cara_logs_settings": [(1, 1, 1, "ON", "BI_WEEKLY"), (2, 1, 2, "ON", "WEEKLY"), (3, 4, None, "OFF", "WEEKLY")],
    "cara_logs": [(1, 1, d("2023-01-01"), d("2023-01-14"), ts("2023-01-15"), 1, "APPROVED", ts("2023-01-16"), 2)],
    "cara_survey": [
        (1, 7, "CONFIRMED", ts("2023-01-17"), ""),
        (1, 7, "CONFIRMED", ts("2023-01-18"), None),
        (1, 8, "CONFIRMED", None, "x"),
        (1, 9, "CONFIRMED", ts("2023-01-17"), None),
        (1, 10, "SENT", ts("2023-01-17"), "x"),
    ],
    "event": [(1, 1, 1, ts("2023-01-20 10:00:00"), "PRACTICE"), (2, 1, 1, ts("2023-01-20"), "GAME")],
    "calendar_event": [(1, 1), (2, 1), (3, 99)],
    "recruiting_material": [
        (1, 1, 1, ts("2023-01-20 01:00:00")),
        (2, 5, 1, ts("2023-01-20 23:00:00")),
        (3, 2, 2, ts("2023-01-20")),
        (4, 4, 1, ts("2023-01-20")),
    ],
}


def fixture_sources(spark: SparkSession, overrides: dict | None = None) -> SourceTables:
    rows = dict(ROWS)
    rows.update(overrides or {})
    frames = {name: spark.createDataFrame(r, SOURCE_DDL[name]) for name, r in rows.items()}
    return SourceTables.from_frames(spark, frames)
