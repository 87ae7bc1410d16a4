"""Route resolution and trip scoring on small made-up trips."""

import pytest

from carbonledger.operators.cleaning import read_trips
from carbonledger.operators.routes import build_routes
from carbonledger.operators.scoring import score_trips, transfer_leg
from tests.helpers import make_inputs, paris_file, trip_row

DAY = paris_file("20240507")


def trips():
    return [
        trip_row("T_1", "2024-05-07 10:00:00", DAY, "Avion", "Paris", "London", "non"),      # stored
        trip_row("T_2", "2024-05-07 10:00:00", DAY, "Avion", "London", "Paris", "non"),      # stored, line 1 wins
        trip_row("T_3", "2024-05-07 10:00:00", DAY, "Avion", "Paris", "Compiègne", "oui"),   # lands in Paris
        trip_row("T_4", "2024-05-07 10:00:00", DAY, "Train", "Paris", "Compiègne", "non"),   # stored 72.6
        trip_row("T_5", "2024-05-07 10:00:00", DAY, "Taxi", "Paris", "Paris", "non"),        # same city
        trip_row("T_6", "2024-05-07 10:00:00", DAY, "Train", "Paris", "Nowhere", "non"),     # no coordinates
        trip_row("T_7", "2024-05-07 10:00:00", DAY, "Avion", "Paris", "Nowhere", "oui"),     # unknown, 0
        trip_row("T_8", "2024-05-07 10:00:00", DAY, "Vélo", "Paris", "London", "non"),       # unknown mode
        trip_row("T_9", "2024-05-07 10:00:00", DAY, "Avion", "Paris", "Berlin", "non"),      # geodesic
        trip_row("T_10", "2024-05-07 10:00:00", DAY, "Avion", "Paris", None, "non"),         # no destination
    ]


def test_routes_and_scores(spark):
    inputs = make_inputs(spark, trips=trips())
    clean = read_trips(inputs).chosen
    routes = {(r.departure, r.destination): (r.distance_km, r.source)
              for r in build_routes(clean, inputs).collect()}
    assert routes[("Paris", "London")] == (343.9, "route")
    assert routes[("London", "Paris")] == (343.9, "route")
    assert ("Paris", "Compiègne") in routes and routes[("Paris", "Paris")][1] == "coordinates"
    assert routes[("Paris", "Nowhere")] == (None, None)
    assert routes[("Paris", "Berlin")][1] == "coordinates"
    assert routes[("Paris", "Berlin")][0] == pytest.approx(879.7, abs=2)
    assert not any(dest is None for _, dest in routes)

    scored = score_trips(clean, inputs)
    rows = {r.id_mission: r for r in scored.rows.collect()}
    assert rows["T_1"].ges == pytest.approx((343.9 + 95) * 0.2586 / 1000)
    assert rows["T_2"].ges == rows["T_1"].ges
    assert rows["T_3"].ges == pytest.approx(95 * 0.2586 * 2 / 1000) and rows["T_3"].distance_km == 0.0
    assert rows["T_4"].ges == pytest.approx(72.6 * 1.2 * 0.018 / 1000)
    assert rows["T_5"].ges == pytest.approx(5 * 1.2 * 2 * 0.2156 / 1000)
    assert rows["T_6"].reject_reason == "unknown_distance"
    assert rows["T_7"].ges == 0.0 and rows["T_7"].distance_known is False
    assert rows["T_8"].reject_reason == "unknown_mode"
    assert rows["T_10"].ges == 0.0 and rows["T_10"].distance_known is False

    legs = {r.id_mission: r for r in transfer_leg(scored.scored, inputs).collect()}
    assert set(legs) == {"T_3"}
    assert legs["T_3"].rail_ges == pytest.approx(72.6 * 1.2 * 0.018 * 2 / 1000)
    assert legs["T_3"].ges == pytest.approx(legs["T_3"].flight_ges + legs["T_3"].rail_ges)
