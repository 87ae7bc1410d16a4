"""Journeys, unusual days, yearly comparison and totals at all levels, over trips made up for the tests."""

import datetime as dt

import pytest

from carbonledger.plans import dashboard, patterns
from carbonledger.plans.model import Footprint
from tests.helpers import make_inputs, paris_file, trip_row

FLIGHT = 2 * (343.9 + 95) * 0.2586 / 1000


def test_journeys_end_after_long_gaps(spark):
    times = {"a1": "2024-05-30 10:00:00", "a2": "2024-06-01 10:00:00", "a3": "2024-06-03 10:00:00", "a4": "2024-06-05 10:00:01",
             "a5": "2024-08-01 10:00:00", "a6": "2024-08-01 10:00:00"}
    trips = [trip_row(k, time, paris_file("20240901")) for k, time in times.items()]
    trips += [trip_row(k, "2024-06-01 10:00:00", paris_file("20240901"), person=None) for k in ("n1", "n2")]
    rows = patterns.employee_journeys(Footprint(make_inputs(spark, trips=trips))).collect()
    found = {r.first_mission: (str(r.start_time), str(r.end_time), r.n_trips) for r in rows}
    assert found == {"a1": (times["a1"], times["a3"], 3), "a4": (times["a4"], times["a4"], 1), "a5": (times["a5"], times["a5"], 2),
                     "n1": ("2024-06-01 10:00:00",) * 2 + (1,), "n2": ("2024-06-01 10:00:00",) * 2 + (1,)}
    assert sum(r.total_ges for r in rows) == pytest.approx(len(trips) * FLIGHT)


def test_planted_days_stand_out(spark):
    first = dt.date(2024, 6, 3)
    days = [first + dt.timedelta(days=k) for k in range(70)]
    n = {day: 1 + day.isocalendar().week % 3 for day in days} | {days[21]: 20}
    trips = [trip_row(f"{day}-{k}", f"{day} 10:00:00", paris_file(day.strftime("%Y%m%d"))) for day in days for k in range(n[day])]
    row, = patterns.unusual_office_days(Footprint(make_inputs(spark, trips=trips))).collect()
    same = sorted(n[day] for day in days if day.weekday() == 0)
    median = (same[4] + same[5]) / 2
    away = sorted(abs(x - median) for x in same)
    assert (row.site_code, row.paris_date, row.day_ges) == ("PARIS", days[21], pytest.approx(20 * FLIGHT))
    assert row.score == pytest.approx(0.6745 * (20 - median) / ((away[4] + away[5]) / 2))


def test_totals_of_every_level_and_year(spark):
    trips = [trip_row("M1", "2024-06-03 09:00:00", paris_file("20240603")), trip_row("M2", "2025-06-03 09:00:00", paris_file("20250603")),
             trip_row("M3", "2025-06-03 09:00:00", paris_file("20250603"), transport="?"),
             trip_row("M4", "2025-07-03 09:00:00", paris_file("20250703"), origin=None)]
    fp = Footprint(make_inputs(spark, trips=trips))
    rows = dashboard.totals_at_all_levels(fp).collect()
    levels = {}
    for r in rows:
        levels.setdefault(r.level, []).append(r)
    assert len(levels) == 32 and all(sum(r.n_trips for r in found) == 4 for found in levels.values())
    assert {(r.annee, r.mois): r.n_trips for r in levels["annee,mois"]} == {(2024, 6): 1, (2025, 6): 2, (2025, 7): 1}
    assert {r.transport: r.n_trips for r in levels["transport"]} == {"Avion": 3, None: 1}
    assert levels[""][0].total_ges == pytest.approx(2 * FLIGHT)
    none = dashboard.totals_at_all_levels(dashboard.totals(dashboard.trip_table(fp)).limit(0)).collect()
    assert [(r.level, r.n_trips, r.total_ges) for r in none] == [("", 0, None)]

    years = {(r.site_code, r.mois): r for r in patterns.year_on_year(fp).collect()}
    assert len(years) == 72 and years["PARIS", 6].ratio == pytest.approx(1) and years["PARIS", 7].ratio is None
    assert years["PARIS", 6].previous_trip_ges == pytest.approx(FLIGHT) and years["LONDON", 6].trip_ges == 0
