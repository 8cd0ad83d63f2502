"""Positions, search and paging."""

import collections
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from teamusage.operators.ordering import page_rows, with_position
from teamusage.operators.search import table_search
from teamusage.plans import recruits
from tests.conftest import extract
from teamusage.sources.tables import SourceTables
from tests.fixture_tables import fixture_sources

ROSTER_COLS = ["created_date", "name", "commitment_status", "high_school_graduation_year", "team",
               "school", "recruitment_coach_email", "is_added_through_questionnaire"]


def sort_key(row, cols):
    return tuple((row[c] is None, row[c] if row[c] is not None else 0) for c in cols)


def test_positions_are_exactly_one_to_n_in_order(spark):
    roster = recruits.recruit_roster(SourceTables(spark, extract("sf0.01")))
    ranked = with_position(roster.repartition(7), [F.col(c).asc_nulls_last() for c in ROSTER_COLS]).collect()
    positions = sorted(r["position"] for r in ranked)
    assert positions == list(range(1, len(ranked) + 1))
    by_pos = sorted(ranked, key=lambda r: r["position"])
    keys = [sort_key(r, ROSTER_COLS) for r in by_pos]
    assert keys == sorted(keys)


def test_positions_of_empty_input(spark):
    empty = spark.range(0).withColumnRenamed("id", "x")
    assert with_position(empty, [F.col("x")]).count() == 0


def test_paging_splits_without_repeats(spark):
    roster = recruits.recruit_roster(fixture_sources(spark))
    pages = [table_search(roster, "", ["created_date"], page, 2).collect() for page in range(3)]
    assert [len(p) for p in pages] == [2, 1, 0]
    seen = [r["position"] for p in pages for r in p]
    assert sorted(seen) == [1, 2, 3]


def test_search_is_literal_and_case_blind(spark):
    roster = recruits.recruit_roster(fixture_sources(spark))
    hits = table_search(roster, "l_c", ["created_date"], 0, 10).collect()
    assert [r["name"] for r in hits] == ["Ann "]
    assert table_search(roster, "%", ["created_date"], 0, 10).count() == 0
    assert table_search(roster, "", ["created_date"], 0, 10).count() == 3
    assert table_search(roster, "BO L", ["created_date"], 0, 10).count() == 1


def test_search_reads_dates_numbers_and_booleans_as_text(spark):
    roster = recruits.recruit_roster(fixture_sources(spark))
    assert table_search(roster, "2023-02-02", ["created_date"], 0, 10).count() == 1
    assert table_search(roster, "2025", ["created_date"], 0, 10).count() == 1
    assert table_search(roster, "fals", ["created_date"], 0, 10).count() == 1


def test_search_matches_brute_force(spark):
    roster = recruits.recruit_roster(SourceTables(spark, extract("sf0.001")))
    rows = roster.collect()
    for text in ["an", "SIGNED", "-0", "x"]:
        got = table_search(roster, text, ["created_date"], 0, 10_000).collect()
        want = [r for r in rows if any(
            v is not None and text.lower() in (v.isoformat() if isinstance(v, dt.date) else
                                               str(v).lower()).lower()
            for v in r)]
        strip = lambda r: tuple(r[c] for c in ROSTER_COLS)
        assert collections.Counter(map(strip, got)) == collections.Counter(map(strip, want))


def test_page_rows_bounds(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "position")
    assert [r[0] for r in page_rows(df, 1, 3).collect()] == [4, 5, 6]
    assert page_rows(df, 5, 3).count() == 0


def test_hidden_tie_breaker_spreads_identical_rows(spark):
    # Made-up rows: one visible value repeated many times, told apart only by a hidden id.
    df = spark.range(0, 2000).selectExpr("'same' AS v", "id")
    out = table_search(df, "", ["v"], 0, 5000, hidden=["id"])
    assert out.columns == ["position", "v"]
    assert sorted(r["position"] for r in out.collect()) == list(range(1, 2001))
    ranged = df.repartitionByRange(8, F.col("v"), F.col("id"))
    assert ranged.rdd.glom().map(len).filter(lambda n: n > 0).count() > 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", None])),
                max_size=60), st.integers(1, 9))
def test_positions_on_random_rows(spark, rows, parts):
    df = spark.createDataFrame(rows, "x int, y string").repartition(parts)
    ranked = with_position(df, [F.col("x").asc_nulls_last(), F.col("y").asc_nulls_last()]).collect()
    assert sorted(r["position"] for r in ranked) == list(range(1, len(rows) + 1))
    ordered = [(r["x"], r["y"]) for r in sorted(ranked, key=lambda r: r["position"])]
    key = lambda t: ((t[0] is None, t[0] or 0), (t[1] is None, t[1] or ""))
    assert ordered == sorted(rows, key=key)


def test_reports_are_empty_when_nothing_can_be_picked(spark):
    from teamusage import jobs
    from teamusage.params import Scope

    none = Scope(plan="NO SUCH PLAN")
    assert jobs.recruit_lookup(spark, extract("sf0.001"), scope=none).count() == 0
    assert jobs.recruits_by_team(spark, extract("sf0.001"), scope=none).count() == 0
    assert set(jobs.paperwork_totals(spark, extract("sf0.001"), scope=none).first()) == {0}
