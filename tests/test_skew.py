"""Hot keys: a batch holding a third of all forms."""

import collections

import pytest
from pyspark.sql import functions as F

from teamusage.plans import paperwork, recruiting_forms
from teamusage.sources.tables import SourceTables
from tests.conftest import extract

# Skew is judged against the median partition, so the test shuffles into
# more partitions than the suite's default of 8.
SKEW_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def skew_conf(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _hot_sources(spark, form_table, batch_col, batch_table, extra):
    """The sf0.01 tables plus made-up forms that all belong to one batch."""
    base = SourceTables(spark, extract("sf0.01"))
    forms = base.table(form_table)
    hot_batch = base.table(batch_table).agg(F.min("id")).first()[0]
    hot = spark.range(0, forms.count() // 2).select(
        (F.col("id") + 10**10).alias("id"), F.lit(hot_batch).alias(batch_col),
        F.lit("2024-01-15 08:00:00").cast("timestamp_ntz").alias("created_at"),
        F.lit("COACH").alias("created_by_user_role"), *extra)
    frames = {t: base.table(t) for t in ("university", "sport_team", batch_table)}
    frames[form_table] = forms.unionByName(hot)
    return SourceTables.from_frames(spark, frames)


def test_hot_batch_join_is_split(spark, skew_conf):
    src = _hot_sources(spark, "recruiting_form", "recruiting_form_batch_id", "recruiting_form_batch",
                       [F.lit("PENDING").alias("status")])
    want = bag(recruiting_forms.recruiting_forms(src))
    src.broadcast_rows = 0
    df = recruiting_forms.recruiting_forms(src)
    got = bag(df)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
    assert got == want


def test_hot_batch_is_aggregated_before_the_join(spark, skew_conf):
    src = _hot_sources(spark, "paperwork_form", "paperwork_form_batch_id", "paperwork_form_batch",
                       [F.lit("VIEWED").alias("paperwork_form_status")])
    src.broadcast_rows = 0
    df = paperwork.paperwork_status_monthly(src)
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    join_at = next(i for i, line in enumerate(plan.splitlines()) if "SortMergeJoin" in line and "batch_id" in line)
    below = "\n".join(plan.splitlines()[join_at:])
    assert "HashAggregate(keys=[batch_id" in below
    hot = [r for r in rows if r["created_date"].isoformat() == "2024-01-01" and r["role"] == "Coach"]
    assert sum(r["viewed"] for r in hot) >= src.table("paperwork_form").where(F.col("id") >= 10**10).count()
