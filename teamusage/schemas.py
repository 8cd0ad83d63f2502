"""Declared schemas of the source tables.

Every source table is read through one of these schemas: columns are
selected by name and cast to the declared type, so a reporting dataset
never depends on what a file happens to infer. Timestamps are zone-less
wall-clock values (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL for each source table, limited to the columns the datasets use.
SOURCE_DDL: dict[str, str] = {
    "university": (
        "id BIGINT, name STRING, division STRING, is_active BOOLEAN, is_test_data BOOLEAN, "
        "product_plan STRING, is_cara_events_approval_on BOOLEAN"
    ),
    "sport_team": "id BIGINT, name STRING",
    "university_sport_team_map": "university_id BIGINT, sport_team_id BIGINT",
    "coach": "id BIGINT, email STRING",
    "paperwork_form_batch": "id BIGINT, university_id BIGINT, sport_team_id BIGINT",
    "paperwork_form": (
        "id BIGINT, paperwork_form_batch_id BIGINT, created_at TIMESTAMP_NTZ, "
        "created_by_user_role STRING, paperwork_form_status STRING"
    ),
    "recruiting_form_batch": "id BIGINT, university_id BIGINT, sport_team_id BIGINT",
    "recruiting_form": (
        "id BIGINT, recruiting_form_batch_id BIGINT, created_at TIMESTAMP_NTZ, "
        "created_by_user_role STRING, status STRING"
    ),
    "prospective_student_athlete": (
        "id BIGINT, university_id BIGINT, sport_team_id BIGINT, recruitment_coach_id BIGINT, "
        "created_at TIMESTAMP_NTZ, first_name STRING, last_name STRING, commitment_status STRING, "
        "high_school_graduation_year INT, is_added_through_questionnaire BOOLEAN"
    ),
    "psa_questionnaire": (
        "id BIGINT, university_id BIGINT, sport_team_id BIGINT, created_at TIMESTAMP_NTZ, "
        "is_public BOOLEAN"
    ),
    "psa_questionnaire_response": (
        "id BIGINT, psa_questionnaire_id BIGINT, response_status STRING, "
        "submitted_at TIMESTAMP_NTZ, acknowledged_at TIMESTAMP_NTZ"
    ),
    "recruiting_material": (
        "id BIGINT, university_id BIGINT, sport_team_id BIGINT, created_at TIMESTAMP_NTZ"
    ),
    "users": "id BIGINT, email STRING, first_name STRING, last_name STRING",
    "cara_logs_settings": (
        "id BIGINT, university_id BIGINT, sport_team_id BIGINT, "
        "cara_survey_settings_status STRING, cara_logs_generation_frequency STRING"
    ),
    "cara_logs": (
        "id BIGINT, cara_logs_settings_id BIGINT, period_start_date DATE, period_end_date DATE, "
        "submitted_at TIMESTAMP_NTZ, submitted_by BIGINT, cara_logs_status STRING, "
        "approved_or_rejected_at TIMESTAMP_NTZ, approved_or_rejected_by BIGINT"
    ),
    "cara_survey": (
        "cara_logs_id BIGINT, user_id BIGINT, status STRING, completed_at TIMESTAMP_NTZ, "
        "comment STRING"
    ),
    "event": (
        "id BIGINT, university_id BIGINT, sport_team_id BIGINT, created_at TIMESTAMP_NTZ, "
        "category STRING"
    ),
    "calendar_event": "id BIGINT, event_id BIGINT",
}

# The twelve tables every extract carries; the other six are optional.
CORE_TABLES: tuple[str, ...] = (
    "university",
    "sport_team",
    "university_sport_team_map",
    "coach",
    "paperwork_form_batch",
    "paperwork_form",
    "recruiting_form_batch",
    "recruiting_form",
    "prospective_student_athlete",
    "psa_questionnaire",
    "psa_questionnaire_response",
    "recruiting_material",
)

OPTIONAL_TABLES: tuple[str, ...] = (
    "users",
    "cara_logs_settings",
    "cara_logs",
    "cara_survey",
    "event",
    "calendar_event",
)

ALL_TABLES: tuple[str, ...] = CORE_TABLES + OPTIONAL_TABLES


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of a source table."""
    return StructType.fromDDL(SOURCE_DDL[table])
