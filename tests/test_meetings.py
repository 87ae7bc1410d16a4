"""The best places for meetings, over trips made up for the tests."""

import pytest

from carbonledger.plans.meetings import meeting_place_savings
from carbonledger.plans.model import Footprint
from tests.helpers import make_inputs, paris_file, trip_row

TO_LONDON = (343.9 + 95) * 0.2586 / 1000


def test_meetings_move_to_the_nearest_office(spark):
    day, file = "2024-06-03 09:00:00", paris_file("20240603")

    def to(name, origin, destination="Berlin", **more):
        return trip_row(name, day, file, origin=origin, destination=destination, **{"purpose": "Réunion", "round_trip": "non", **more})

    trips = [to("a1", "Paris"), to("a2", "Paris"), to("a3", "London", round_trip="oui"),
             to("b1", "Paris", "London"), to("b2", "Paris", "London", purpose="Conference"),  # one flight is no meeting
             to("c1", "Gotham", "London"), to("c2", "Paris", "Paris"), to("c3", "London", "Paris")]
    labels = [("purpose", "Réunion", "Réunion"), ("purpose", "Conference", "Conférence")]
    rows = {r.ville_destination: r for r in meeting_place_savings(Footprint(make_inputs(spark, trips=trips, labels=labels))).collect()}
    assert set(rows) == {"Berlin", "Paris"}
    # London and Paris both cost two single flights between them; the first name wins.
    assert (rows["Berlin"].n_trips, rows["Berlin"].best_city, rows["Berlin"].best_ges) == (3, "London", pytest.approx(2 * TO_LONDON))
    assert (rows["Paris"].n_trips, rows["Paris"].best_city, rows["Paris"].best_ges) == (2, "London", pytest.approx(TO_LONDON))


def test_unreachable_offices_are_ruled_out(spark):
    day, file = "2024-06-03 09:00:00", paris_file("20240603")
    routes = [(1, "Gotham", "London", 100.0), (2, "Paris", "London", 343.9)]  # nothing else leads from Gotham
    trips = [trip_row(k, day, file, origin="Gotham", purpose="Réunion") for k in ("a1", "a2")]
    labels = [("purpose", "Réunion", "Réunion")]
    row, = meeting_place_savings(Footprint(make_inputs(spark, trips=trips, routes=routes, labels=labels))).collect()
    assert (row.best_city, row.best_ges) == ("London", pytest.approx(row.actual_ges))
    paris_only = [("PARIS", "Paris", "France", "Europe/Paris", "fr")]
    row, = meeting_place_savings(Footprint(make_inputs(spark, trips=trips, routes=routes, labels=labels, sites=paris_only))).collect()
    assert row.n_trips == 2 and row.best_city is row.best_ges is None
