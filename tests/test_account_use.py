"""Account use on a few rows made up for the tests."""

import datetime as dt

from teamusage.plans import account_use
from tests.fixture_tables import d, fixture_sources, ts

DAY = d("2024-03-31")
FORMS = [
    # The last 30 days are March 2 to 31, the 30 before them February 1 to March 1.
    (1, 1, ts("2024-03-31 23:59:59"), "COACH", None), (1, 1, ts("2024-03-31 23:59:59"), "COACH", None),
    (2, 1, ts("2024-03-02"), None, "VIEWED"), (3, 1, ts("2024-03-01 23:59:59"), None, None),
    (4, 1, ts("2024-02-01"), None, None), (5, 1, ts("2024-01-31"), None, None),
    (6, 1, ts("2024-04-01"), None, None), (7, None, ts("2024-03-31"), None, None),
    (8, 3, ts("1970-01-01"), None, None), (9, 99, ts("2024-03-31"), None, None),
]


def test_periods_repeats_future_dates_and_unused_areas(spark):
    src = fixture_sources(spark, {"paperwork_form": FORMS})
    got = {(r.school_id, r.area): tuple(r)[3:] for r in account_use.account_health(src, day=DAY, days=30).collect()}
    schools = {1, 2, 4, 5, 6}
    assert set(got) == {(s, a.name) for s in schools for a in account_use.AREAS}
    assert got[1, "paperwork"] == (2, 2, d("2024-03-31"))
    assert got[4, "paperwork"] == (0, 0, d("1970-01-01"))
    assert got[6, "paperwork"] == (0, 0, None)
    assert got[1, "questionnaires"] == (0, 0, d("2023-03-05"))
    assert got[1, "activity_logs"] == (0, 0, d("2023-01-15"))


def test_growth_follows_schools_from_month_to_month(spark):
    months = {1: ["2022-11", "2023-01", "2023-02", "2023-04"], 4: ["2023-02"], 5: ["1970-01", "2023-04"]}
    forms = [(i, 1 if s == 1 else s - 1, ts(f"{m}-15"), None, None)
             for i, (s, m) in enumerate((s, m) for s, ms in months.items() for m in ms)]
    src = fixture_sources(spark, {"paperwork_form": forms})
    got = account_use.growth_summary(src, start=dt.date(2023, 1, 20), day=dt.date(2023, 5, 2))
    rows = {r.month.month: tuple(r)[2:] for r in got.where("area = 'paperwork'").collect()}
    # items, active, new, kept, returned, lost
    assert rows == {1: (1, 1, 0, 0, 1, 0), 2: (2, 2, 1, 1, 0, 0), 3: (0, 0, 0, 0, 0, 2), 4: (2, 2, 1, 0, 1, 0),
                    5: (0, 0, 0, 0, 0, 2)}
    assert got.count() == 5 * 7


def test_benchmark_ranks_within_divisions(spark):
    uploads = [(i, s, 1, ts("2024-03-01")) for i, s in enumerate([1] * 4 + [4] * 3 + [6] * 3 + [5])]
    src = fixture_sources(spark, {"recruiting_material": uploads, "university_sport_team_map": [
        (1, 1), (1, 1), (1, 2), (4, 1), (4, 9), (6, 1), (5, 9)]})
    got = {r.school_id: tuple(r)[4:] for r in account_use.division_benchmark(src, day=DAY).where(
        "area = 'materials'").collect()}
    assert got == {1: (4, 2, 2.0, 2.0, 1), 2: (0, 0, None, None, None), 4: (3, 1, 3.0, 3.0, 1), 6: (3, 1, 3.0, 3.0, 1),
                   5: (1, 0, None, None, None)}
