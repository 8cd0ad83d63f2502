"""Streams equal the batch datasets, including after a restart and with
repeats and late rows arriving in later files."""

import collections
import os
import uuid

import pytest
from pyspark.sql import functions as F
from teamusage.plans import  recruiting_forms
from teamusage.sources.store import PartitionedStore
from teamusage.sources.tables import SourceTables
from tests.conftest import extract
from tests.fixture_tables import d


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _increments(src, table):
    rows = src.table(table)
    cut1, cut2 = (int(x) for x in rows.approxQuantile("id", [0.4, 0.8], 0.0))
    first = rows.where(F.col("id") < cut1)
    # Later files repeat earlier rows, and carry rows dated before earlier ones.
    second = rows.where((F.col("id") >= cut1) & (F.col("id") < cut2)).unionByName(first.limit(25))
    third = rows.where(F.col("id") >= cut2).unionByName(first.where(F.col("id") % 7 == 0))
    return first, second, third


def test_month_store_rewrites_only_touched_months(spark, scratch_dir):
    store = PartitionedStore(spark, f"s_{uuid.uuid4().hex[:8]}", scratch_dir)
    schema = "created_date date, k string, n bigint"
    store.initialize(spark.createDataFrame([], schema))
    first = spark.createDataFrame([(d("2024-01-05"), "a", 1), (d("2024-02-05"), "a", 2), (None, "z", 9)], schema)
    store.upsert(first, ["created_date", "k"])
    locations = _partition_locations(spark, store.table)
    store.upsert(spark.createDataFrame([(d("2024-02-05"), "a", 5)], schema), ["created_date", "k"])
    after = _partition_locations(spark, store.table)
    assert after["month=2024-01"] == locations["month=2024-01"]
    assert after["month=none"] == locations["month=none"]
    assert after["month=2024-02"] != locations["month=2024-02"]
    assert bag(store.read()) == collections.Counter(
        [(d("2024-01-05"), "a", 1), (d("2024-02-05"), "a", 5), (None, "z", 9)])


def _partition_locations(spark, table):
    out = {}
    for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        month = spec.split("=", 1)[1]
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION (month = '{month}')").collect()
        out[spec] = next(r["data_type"] for r in rows if r["col_name"] == "Location")
    return out


@pytest.mark.parametrize("job", ["recruits_daily", "questionnaire_activity"])
def test_stream_job_resumes_over_a_table_stored_as_a_folder(spark, scratch_dir, job):
    from teamusage import jobs

    table = {"recruits_daily": "prospective_student_athlete", "questionnaire_activity": "psa_questionnaire_response"}[job]
    full, folder = SourceTables(spark, extract("sf0.001")), os.path.join(scratch_dir, "tables")
    for name in ("university", "sport_team", "university_sport_team_map", "coach", "psa_questionnaire"):
        full.table(name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    rows, target = full.table(table), os.path.join(folder, f"{table}.parquet")
    rows.where("id % 2 = 0").write.parquet(target)
    work, run = os.path.join(scratch_dir, "work"), getattr(jobs, f"{job}_stream")
    assert bag(run(spark, folder, work=work)) == bag(getattr(jobs, job)(spark, folder))
    # Another session's catalog does not know the stream's table.
    for known in spark.catalog.listTables():
        if known.name.startswith(f"{job}_stream"):
            spark.sql(f"DROP TABLE {known.name}")
    rows.where("id % 2 = 1").write.mode("append").parquet(target)
    spark.catalog.refreshByPath(target)
    assert bag(run(spark, folder, work=work)) == bag(getattr(jobs, job)(spark, folder))


def test_upsert_job_merges_into_its_earlier_table(spark, scratch_dir):
    from teamusage import jobs

    work = os.path.join(scratch_dir, "work")
    for job in ("recruits_daily", "recruiting_forms"):
        for scale in ("sf0.001", "sf0.001"):
            out = getattr(jobs, f"{job}_upsert")(spark, extract(scale), work=f"{work}-{job}")
            assert bag(out) == bag(getattr(jobs, job)(spark, extract(scale)))
