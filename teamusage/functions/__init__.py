"""Column expressions shared by the datasets and reports."""

from teamusage.functions.dates import day_bucket, iso_date_text, month_bucket
from teamusage.functions.predicates import (
    is_false,
    is_true,
    recode,
    status_with_evidence,
)
from teamusage.functions.text import full_name, text_form, title_case

__all__ = [
    "day_bucket",
    "full_name",
    "iso_date_text",
    "is_false",
    "is_true",
    "month_bucket",
    "recode",
    "status_with_evidence",
    "text_form",
    "title_case",
]
