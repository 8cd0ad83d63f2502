"""Typed reads, catalog loads, listings, stored copies, refreshes and extract slices."""

import collections
import os
import uuid

import pytest
from pyspark.sql import functions as F

from teamusage.plans import recruits
from teamusage.plans.refresh import usage_datasets_refresh
from teamusage.schemas import CORE_TABLES
from teamusage.sources.catalog import list_source_tables, load_source_tables
from teamusage.sources.jdbc import slice_predicates
from teamusage.sources.store import materialize, read_materialized
from teamusage.sources.tables import MissingColumnsError, SourceTables
from tests.conftest import extract


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_reads_cast_to_declared_types(spark):
    src = SourceTables(spark, extract("sf0.001"))
    types = dict(src.table("prospective_student_athlete").dtypes)
    assert types["created_at"] == "timestamp_ntz"
    assert types["high_school_graduation_year"] == "int"
    assert types["id"] == "bigint"


def test_missing_column_is_rejected(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "src")
    # A made-up coach file that lacks the email column.
    spark.range(3).write.parquet(os.path.join(folder, "coach.parquet"))
    with pytest.raises(MissingColumnsError):
        SourceTables(spark, folder).table("coach")


def test_value_that_does_not_fit_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "src")
    # A made-up coach file whose id is not a number.
    spark.createDataFrame([("x1", "a@example.test")], "id string, email string").write.parquet(
        os.path.join(folder, "coach.parquet"))
    with pytest.raises(Exception):
        SourceTables(spark, folder).table("coach").collect()


def test_list_tables_of_folder_and_catalog(spark, scratch_dir):
    names = [r[0] for r in list_source_tables(spark, folder=extract("sf0.001")).collect()]
    assert set(CORE_TABLES) <= set(names)
    db = f"db_{uuid.uuid4().hex[:8]}"
    load_source_tables(spark, extract("sf0.001"), db, os.path.join(scratch_dir, "t"),
                       tables=["coach", "sport_team"], database_location=os.path.join(scratch_dir, "c"))
    listed = [r[0] for r in list_source_tables(spark, database=db).collect()]
    assert listed == ["sport_team", "coach"]


def test_catalog_load_rerun_replaces(spark, scratch_dir):
    db = f"db_{uuid.uuid4().hex[:8]}"
    kw = dict(tables=["coach", "paperwork_form"], database_location=os.path.join(scratch_dir, "c"))
    first = bag(load_source_tables(spark, extract("sf0.001"), db, os.path.join(scratch_dir, "t"), **kw))
    second = bag(load_source_tables(spark, extract("sf0.001"), db, os.path.join(scratch_dir, "t"), **kw))
    assert first == second
    for name, read, written in second:
        assert read == written
    stored = spark.table(f"{db}.paperwork_form")
    source = SourceTables(spark, extract("sf0.001")).table("paperwork_form")
    assert bag(stored) == bag(source)


def test_refresh_publishes_every_dataset_and_rerun_replaces(spark, scratch_dir):
    src = SourceTables(spark, extract("sf0.001"))
    db = f"db_{uuid.uuid4().hex[:8]}"
    args = (spark, src, db, os.path.join(scratch_dir, "t"))
    first = dict(tuple(r) for r in usage_datasets_refresh(*args, database_location=os.path.join(scratch_dir, "c")).collect())
    second = dict(tuple(r) for r in usage_datasets_refresh(*args).collect())
    assert first == second
    assert first["recruits_daily"] == recruits.recruits_daily(src).count()
    assert bag(spark.table(f"{db}.recruit_roster")) == bag(recruits.recruit_roster(src))


def test_materialize_round_trip_and_rewrite(spark, scratch_dir):
    src = SourceTables(spark, extract("sf0.001"))
    daily = recruits.recruits_daily(src)
    path = os.path.join(scratch_dir, "daily")
    back = materialize(daily, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in daily.schema]
    assert bag(back) == bag(daily)
    again = materialize(daily.limit(5), path)
    assert again.count() == 5
    assert bag(read_materialized(spark, path)) == bag(again)
    plain = spark.read.parquet(path)
    assert plain.columns == daily.columns and plain.count() == 5


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_values_that_do_not_fit_fail(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for bad in ("1.7D", "'seven'", "1e30D"):
            rows = spark.sql(f"SELECT {bad} AS id, 'a' AS email")
            with pytest.raises(Exception, match="does not fit"):
                SourceTables.from_frames(spark, {"coach": rows}).table("coach").collect()
        rows = spark.sql("SELECT 7D AS id, NULL AS email")
        assert SourceTables.from_frames(spark, {"coach": rows}).table("coach").first().id == 7
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("slices", [1, 2, 3, 8, 40])
def test_jdbc_slices_cover_every_row_once(spark, slices):
    rows = SourceTables(spark, extract("odd")).table("prospective_student_athlete").select("id")
    rows = rows.unionByName(spark.createDataFrame([(None,)], "id bigint"))
    lo, hi = rows.agg(F.min("id"), F.max("id")).first()
    preds = slice_predicates("id", lo, hi, slices)
    assert len(preds) == min(slices, hi - lo + 1) or slices <= 1
    counted = sum(rows.where(p).count() for p in preds)
    assert counted == rows.count()
    hits = rows.select(sum(F.expr(f"CASE WHEN {p} THEN 1 ELSE 0 END") for p in preds).alias("n"))
    assert hits.where("n <> 1").count() == 0


def test_datasets_from_catalog_tables_equal_datasets_from_files(spark, scratch_dir):
    from teamusage.plans import paperwork, questionnaires

    db = f"db_{uuid.uuid4().hex[:8]}"
    load_source_tables(spark, extract("odd"), db, os.path.join(scratch_dir, "t"),
                       database_location=os.path.join(scratch_dir, "c"))
    files = SourceTables(spark, extract("odd"))
    catalog = SourceTables(spark, catalog_schema=db)
    for build in (paperwork.paperwork_status_monthly, recruits.recruit_roster,
                  questionnaires.questionnaire_activity):
        assert bag(build(catalog)) == bag(build(files)), build.__name__


def test_database_extract_needs_connection_settings(spark, monkeypatch):
    from teamusage import jobs

    monkeypatch.delenv("TEAMUSAGE_DB_URL", raising=False)
    with pytest.raises(KeyError):
        jobs.database_extract(spark, "coach")


def test_tables_stored_as_folders_are_read_and_listed(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "src")
    base = SourceTables(spark, extract("sf0.001"))
    base.table("coach").write.parquet(os.path.join(folder, "coach"))
    base.table("sport_team").write.parquet(os.path.join(folder, "sport_team.parquet"))
    here = SourceTables(spark, folder)
    assert bag(here.table("coach")) == bag(base.table("coach"))
    assert [r[0] for r in list_source_tables(spark, folder=folder).collect()] == ["sport_team", "coach"]
