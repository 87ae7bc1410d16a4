"""The dashboard's reports and its stored totals (all trips are made up for the tests)."""

import pytest

from carbonledger.plans import dashboard
from carbonledger.plans import warehouse as wh
from carbonledger.plans.model import Footprint
from carbonledger.session import scratch_path
from tests.helpers import make_inputs, paris_file, trip_row

FLIGHT = 2 * (343.9 + 95) * 0.2586 / 1000
DAYS = ["20240603", "20240604", "20240702", "20250603"]


def trips():
    first, second, third, later = map(paris_file, DAYS)
    return [
        trip_row("M1", "2024-06-03 09:00:00", first), trip_row("M2", "2024-06-03 09:00:00", first, transport="Vélo"),
        trip_row("M1", "2024-06-03 09:00:00", second, origin="London", destination="Paris"),  # sent again: changes nothing
        trip_row("M3", "2024-06-04 09:00:00", second), trip_row("M4", "2024-05-31 09:00:00", second, destination=None),
        trip_row("M5", "2024-07-02 09:00:00", third, origin="London", destination="Paris", purpose="?"),
        trip_row("M6", "2025-06-03 09:00:00", later),
    ]


def totals(df):
    return {tuple(r)[:6]: (r.n_trips, pytest.approx(r.total_ges)) for r in df.collect()}


def test_stored_totals_follow_every_load(spark):
    inputs = make_inputs(spark, trips=trips())
    store = wh.Warehouse(spark, scratch_path(spark, "test-totals"))

    def check(until):
        window = Footprint(wh.in_window(inputs, None, until))
        assert totals(wh.dashboard_totals(store)) == totals(dashboard.totals(dashboard.trip_table(window)))

    for day in ("2024-06-03", "2024-06-04", "2024-06-04"):
        wh.load(inputs, store, day, day, feeds=("trip",))
        check(day)
    with pytest.raises(wh.Interrupted):
        wh.load(inputs, store, "2024-07-02", None, stop_after="trip_facts", feeds=("trip",))
    wh.load(inputs, store, "2024-07-02", None, feeds=("trip",))
    check(None)
    found = totals(wh.dashboard_totals(store))
    assert found[2024, 6, None, None, None, None] == (1, None) and found[2024, 5, "PARIS", None, "Avion", "Conférence"] == (1, 0.0)
    assert found[2024, 6, "PARIS", "LONDON", "Avion", "Conférence"] == (2, pytest.approx(2 * FLIGHT))


def test_reports_are_equal_from_trips_and_from_totals(spark):
    trips_view = Footprint(make_inputs(spark, trips=trips()))
    stored = dashboard.totals(dashboard.trip_table(trips_view))
    for source in (trips_view, stored):
        assert [tuple(r) for r in dashboard.filter_choices(source).collect()] == [
            ("mode", "Avion"), ("origin", "LONDON"), ("origin", "PARIS"), ("purpose", "Autre"), ("purpose", "Conférence")]
        months = {r.mois: r.total_ges for r in dashboard.monthly_emissions(source).collect()}
        assert months == {m: pytest.approx({6: 2 * FLIGHT, 7: FLIGHT}.get(m, 0.0)) for m in range(1, 13)}
        assert dashboard.monthly_emissions(source, 2025).filter("total_ges > 0").first().mois == 6
        assert dashboard.origin_purpose_total(source, "paris", "CONFÉRENCE", [6]).first()[0] == pytest.approx(2 * FLIGHT)
        assert dashboard.origin_purpose_total(source, "paris", "conférence", []).first()[0] == 0
        assert tuple(dashboard.top_destination(source).first()) == ("LONDON", pytest.approx(2 * FLIGHT))
        assert dashboard.top_destination(source, [7]).first().ville_destination == "PARIS"
        assert dashboard.top_destination(source, [1]).count() == 0
        by_mode = dashboard.emissions_by_origin_month_mode(source, [6, 7], ["london"], None).collect()
        assert [tuple(r) for r in by_mode] == [("LONDON", 7, "Avion", pytest.approx(FLIGHT))]
        assert dashboard.emissions_by_origin_month_mode(source, origins=[]).count() == 0
        assert dashboard.emissions_by_origin_month_mode(source, year=2025).count() == 1
