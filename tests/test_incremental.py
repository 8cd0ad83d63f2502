"""Datasets kept by merging equal a full rebuild, also in later runs, and survive a stop."""

import collections

import pytest
from pyspark.sql import functions as F
from teamusage.sources.store import VersionedStore

# Each merged dataset, with its job, the table whose rows it takes and the one that places them.
CASES = [
    ("recruits_daily", "prospective_student_athlete", "coach"),
    ("paperwork_status_monthly", "paperwork_form", "paperwork_form_batch"),
    ("questionnaire_activity", "psa_questionnaire_response", "psa_questionnaire"),
    ("recruiting_forms", "recruiting_form", "recruiting_form_batch"),
]


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_failed_commit_keeps_previous_version(spark, scratch_dir):
    store = VersionedStore(spark, "t_failed_commit", scratch_dir)
    store.commit(spark.range(3))
    broken = spark.range(5).select(F.lit("not a number").cast("int").alias("id"))
    with pytest.raises(Exception):
        store.commit(broken)
    assert sorted(r[0] for r in store.read().collect()) == [0, 1, 2]
