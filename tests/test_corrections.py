"""Nearest airports, suggested texts, employees behind unknown ids and the catalogue file, against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from carbonledger.functions.geodesic import geodesic_km_of
from carbonledger.operators.nearest import nearest_places
from carbonledger.operators.scoring import PURCHASE_SCORE_COLUMNS
from carbonledger.operators.similar_texts import closest_texts
from carbonledger.plans import corrections
from carbonledger.plans.model import Footprint
from carbonledger.sources.catalogue import read_catalogue
from tests.helpers import make_inputs, paris_file, purchase_row, trip_row


def test_nearest_places_equal_all_pairs(spark):
    draw = random.Random(5)
    odd = [("north", 90.0, 0.0), ("south", -90.0, 77.0), ("west", 0.1, 179.9), ("east", 0.1, -179.9), ("zero", 0.0, 0.0)]
    places = odd + [(f"p{k}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for k in range(150)]
    targets = [("fiji", 0.0, -179.95), ("alert", 89.0, 180.0), ("twin b", 10.0, 10.0), ("twin a", 10.0, 10.0), ("zero", 0.0, 0.0)]
    targets += [(f"t{k}", draw.gauss(45, 3), draw.gauss(5, 3)) for k in range(60)]
    schema = "city STRING, latitude DOUBLE, longitude DOUBLE"
    here, there = spark.createDataFrame(places, schema), spark.createDataFrame(targets, schema)
    found = {r.city: (r.nearest_city, r.distance_km) for r in nearest_places(here, there).collect()}
    pairs = here.toDF("a", "lat1", "lon1").join(there.toDF("b", "lat2", "lon2")).select(
        "a", "b", geodesic_km_of("lat1", "lon1", "lat2", "lon2").alias("km")).collect()
    for city, *_ in places:
        away = [(r.km, r.b) for r in pairs if r.a == city]
        nearest = min(b for km, b in away if km < min(away)[0] + 1e-6)
        assert found[city] == (nearest, pytest.approx(min(away)[0], abs=2e-6)), city
    assert found["west"][0] == found["east"][0] == "fiji" and found["north"][0] == "alert"
    assert nearest_places(here, there.limit(0)).count() == 0


def test_airports_are_where_flights_go(spark):
    trips = [trip_row("M1", "2024-06-03 09:00:00", paris_file("20240603"), destination="Compiègne"),
             trip_row("M2", "2024-06-03 09:00:00", paris_file("20240603"), transport="Train", destination="Berlin")]
    rows = {r.city: r for r in corrections.nearest_airport_city(Footprint(make_inputs(spark, trips=trips))).collect()}
    assert {c: r.airport_city for c, r in rows.items()} == dict.fromkeys(("Paris", "London", "Compiègne", "Berlin"), "Paris")
    assert rows["Paris"].distance_km == 0 and 70 < rows["Compiègne"].distance_km < 75
    none = corrections.nearest_airport_city(Footprint(make_inputs(spark))).collect()
    assert len(none) == 4 and all(r.airport_city is r.distance_km is None for r in none)


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_closest_texts_equal_all_pairs(spark, most):
    draw = random.Random(most)
    texts = ["".join(draw.choices("aé𝄞", k=draw.randint(0, 7))) for _ in range(160)] + ["É A", "  éa\n", "x" * 3000]
    received, known = texts[::2] + [None], texts[1::2] + ["y" + "x" * 2999, None]
    rows = closest_texts(spark.createDataFrame([("k", t) for t in received], "kind STRING, text STRING"),
                         spark.createDataFrame([("k", t) for t in known] + [("other", "a")], "kind STRING, text STRING"), most).collect()
    expected = {}
    for text in set(received) - {None}:
        near = min((edits_between(text.strip().lower(), k.strip().lower()), k) for k in set(known) - {None}
                   if abs(len(text) - len(k)) < 9)
        if near[0] <= most:
            expected[text] = near
    assert {r.text: (r.edits, r.suggestion) for r in rows} == expected


def test_suggestions_count_every_use(spark):
    trips = [trip_row("M1", "x", paris_file("20240603"), purpose="Conferense", destination="Pariss"),
             trip_row("M1", "x", paris_file("20240603"), purpose="Conferense", destination=" paris"),
             trip_row("M2", "x", paris_file("20240603"), purpose=" ", destination="Atlantis")]
    roster = [("K1", "A", "B", "Cadres", None, "feeds/PARIS/PERSONNEL_PARIS.txt")]
    rows = corrections.label_correction_suggestions(Footprint(make_inputs(spark, trips=trips, roster=roster))).collect()
    assert {(r.kind, r.received): (r.n_uses, r.suggestion, r.edits) for r in rows} == {
        ("purpose", "Conferense"): (2, "Conference", 1), ("city", "Pariss"): (1, "Paris", 1), ("city", " paris"): (1, "Paris", 0),
        ("city", "Atlantis"): (1, None, None), ("role", "Cadres"): (1, "Cadre", 1)}


def test_unknown_employees_are_matched_by_name_and_office(spark):
    file = "feeds/PARIS/PERSONNEL_PARIS.txt"
    roster = [("K1", "Roux", "Ana", None, None, file), ("K1", "Roux", "Ana", None, None, file), ("K2", "Petit", "B", None, None, file),
              ("K3", "PETIT", "b", None, None, file), ("K4", " ", "B", None, None, file)]
    trips = [trip_row("M1", "x", paris_file("20240603"), person=p, name=n) for p, n in
             (("K1", "Roux"), ("U1", " petit "), ("U2", " "), ("U3", None), (None, "Petit"))]
    bought = [("I1", "U4", "ROUX", "ana", "x", "t", "m", paris_file("20240603", "INFORMATIQUE")),
              ("I2", "U4", "Roux", "Eve", "x", "t", "m", paris_file("20240603", "INFORMATIQUE"))]
    rows = corrections.unknown_employee_matches(Footprint(make_inputs(spark, trips=trips, purchases=bought, roster=roster))).collect()
    assert {tuple(r) for r in rows} == {("U1", 1, 2, None), ("U2", 1, 0, None), ("U3", 1, 0, None), ("U4", 2, 1, "K1")}


def test_catalogue_file_keeps_texts_and_order(spark, tmp_path):
    records = [("PC", 'a "b", c', 1.5), ("", "line\r\nbreak", 2.0), (" PC ", "modèle par défaut", 1e-3), ("PC", 'a "b", c', 7.0), ("PC", '"', 3.0)]
    path = tmp_path / "catalogue.csv"

    def field(text):
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text

    path.write_text("Type,Modèle,Impact\n" + "".join(f"{field(t)},{field(m)},{i}\n" for t, m, i in records), encoding="utf-8", newline="")
    catalogue = read_catalogue(spark, str(path))
    assert [tuple(r) for r in catalogue.orderBy("line_no").collect()] == [(k, *r) for k, r in enumerate(records, 1)]
    bought = [purchase_row("I1", "2024-06-03 09:00:00", paris_file("20240603", "INFORMATIQUE"), modele='a "b", c')]
    scored = Footprint(make_inputs(spark, purchases=bought).with_frames(impact_catalogue=catalogue)).scored_purchases
    assert scored.select(*PURCHASE_SCORE_COLUMNS, F.col("ges").alias("tonnes")).first().tonnes == pytest.approx(0.0015)
