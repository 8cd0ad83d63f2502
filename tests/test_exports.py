"""Text exports and report packs. All rows are made up for the tests."""

import datetime as dt
import glob

import pytest

from teamusage import jobs
from teamusage.params import Filters
from teamusage.plans import exports, packs
from teamusage.sources.delimited import read_text, write_text
from tests.conftest import extract

# Values that text files easily change.
ODD = [None, "", " ", "  x ", "\t", '"', '""', '"a"', 'a"b', "a,b", ",", "\n", "a\nb", "a\r\nb", "\r", "x\r", "\\", "\\n", '\\"',
       '"\\', "é漢", "#x", "null", "NULL", "\\N", "'", "0012", "1e5", "a" * 50_000, " ", "=1+1", "﻿x"]


def test_every_value_comes_back(spark, scratch_dir):
    rows = [(a, i, dt.date(1, 1, 1) if i % 3 else None, b, None if i % 2 else True)
            for i, (a, b) in enumerate((a, b) for a in ODD for b in ODD[:8])]
    df = spark.createDataFrame(rows, "`First, \"name\"` string, n long, d date, last string, flag boolean")
    write_text(df.repartitionByRange(5, "n").sortWithinPartitions("n"), f"{scratch_dir}/t")
    back = read_text(spark, f"{scratch_dir}/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows
    with pytest.raises(ValueError, match="two columns"):
        write_text(df.select("last"), f"{scratch_dir}/one")


def test_export_report_counts_each_column(spark):
    got = jobs.browse_tables_export(spark, extract("odd")).collect()
    roster = jobs.recruit_roster(spark, extract("odd"))
    assert [(r.position, r.label, r.row_count, r.filled) for r in got if r.table_name == "recruit_roster"] == [
        (i, label, roster.count(), roster.where(f"{c} is not null").count()) for i, (c, label) in enumerate(zip(
            roster.columns, ["Created Date", "Recruit Name", "Commitment Status", "High School Graduation Year",
                             "Sports Team", "School Name", "Recruitment Coach Email", "Added From Questionnaire"],
            strict=True), 1)]


NAMES = ["Alder", "alder", "Al/der", "../x", "a=b", "", " Alder", "Älder?", "2023-01-01"]


def test_a_pack_equals_the_single_reports(spark):
    source = extract("odd")
    f = jobs.opening_filters(jobs.sources(spark, source)).with_default_dates()
    pack = jobs.school_report_packs(spark, source).where(f"school = '{f.school}'").collect()
    by_team = {(r.team, r.measure): r.value for r in pack if r.section == "Recruits"}
    for r in jobs.recruits_by_team(spark, source, filters=f).collect():
        assert by_team.pop((r.team, "Total Recruits")) == r.total_recruits
        assert by_team.pop((r.team, "Total PSA Through Questionnaire")) == r.added_through_questionnaire
    assert not by_team
    for role in {r.item for r in pack if r.section == "Paperwork"} - {None}:
        chosen = Filters(school=f.school, team=f.team, role=role, start=f.start, end=f.end)
        (totals,) = jobs.paperwork_totals(spark, source, filters=chosen).collect()
        values = {r.measure: r.value for r in pack if (r.section, r.team, r.item) == ("Paperwork", f.team, role)}
        assert values in ({}, {packs.PAPERWORK_LABELS[c]: totals[c] for c in totals.asDict()})
