"""Feed cleaning: versions, rejects and accounting on small made-up rows."""

import datetime as dt

from carbonledger.operators.cleaning import read_purchases, read_trips
from carbonledger.operators.staff import build_staff
from tests.helpers import make_inputs, paris_file, purchase_row, trip_row


def test_earliest_delivery_wins_and_rows_are_accounted(spark):
    trips = [
        trip_row("P_1", "2024-05-07 10:00:00", paris_file("20240507"), destination="London"),
        trip_row("P_1", "2024-05-07 10:00:00", paris_file("20240507"), destination="London"),  # repeat
        trip_row("P_1", "2024-05-07 09:00:00", paris_file("20240508"), destination="Berlin"),  # re-send
        trip_row("P_2", "2024-10-27 02:30:00", paris_file("20241027")),                        # ambiguous
        trip_row("P_3", None, paris_file("20240601")),                                           # NULL time
        trip_row("P_4", "2024-06-01 08:00:00", paris_file("20240601"), round_trip=None,
                 purpose="Workshop"),
        trip_row("P_4", "2024-06-01 08:00:00", paris_file("20240601"), round_trip=None,
                 purpose="Conference", name="Z"),
    ]
    read = read_trips(make_inputs(spark, trips=trips))
    chosen = {r.id_mission: r for r in read.chosen.collect()}
    assert set(chosen) == {"P_1", "P_4"}
    assert chosen["P_1"].ville_destination == "London"
    assert chosen["P_1"].file_date == dt.date(2024, 5, 7)
    assert chosen["P_1"].paris_time == dt.datetime(2024, 5, 7, 10, 0)
    assert chosen["P_1"].type_mission == "Conférence"
    # Same file, time and source: the other columns decide, so name 'A' < 'Z' wins.
    assert chosen["P_4"].type_mission == "Autre" and chosen["P_4"].round_trip is False
    reasons = sorted(r.reason for r in read.rejects.collect())
    assert reasons == ["ambiguous_time", "malformed_time"]
    duplicates = sum(r.n_valid - 1 for r in chosen.values())
    assert len(trips) == len(chosen) + len(reasons) + duplicates


def test_purchase_catalogue_rules(spark):
    from carbonledger.operators.scoring import score_purchases

    catalogue = [(1, "A", "modèle par défaut", 100.0), (2, "A", "X", 200.0), (3, "B", "X", 600.0)]
    day = paris_file("20240507", "INFORMATIQUE")
    items = [
        purchase_row("I_1", "2024-05-07 10:00:00", day, "B", "X"),
        purchase_row("I_2", "2024-05-07 10:00:00", day, "A", " "),
        purchase_row("I_3", "2024-05-07 10:00:00", day, "B", "modèle par défaut"),
        purchase_row("I_4", "2024-05-07 10:00:00", day, "A", "Y"),
        purchase_row("I_5", "2024-05-07 10:00:00", day, "A", "Modèle par défaut"),
        purchase_row("I_6", "2024-05-07 10:00:00", day, None, None),
        purchase_row("I_7", "2024-05-07 10:00:00", day, "A", "X "),
    ]
    inputs = make_inputs(spark, purchases=items, catalogue=catalogue)
    scored = score_purchases(read_purchases(inputs).chosen, inputs)
    got = {r.id_materielinfo: (r.rule, r.ges, r.reject_reason) for r in scored.rows.collect()}
    assert got["I_1"] == ("model", 0.2, None)  # first line with model X, whatever its type
    assert got["I_2"] == ("type_default", 0.1, None)
    assert got["I_3"][0] == "catalogue_mean" and abs(got["I_3"][1] - 0.3) < 1e-12
    assert got["I_4"] == (None, None, "unknown_model")
    assert got["I_5"] == (None, None, "unknown_model")
    assert got["I_6"][0] == "catalogue_mean"
    assert got["I_7"] == (None, None, "unknown_model")


def test_staff_dimension_rules(spark):
    roster = [
        ("KeyPers_Paris_1", "A", "B", "Data Engineer", "1980-02-30", "feeds/PARIS/PERSONNEL_PARIS.txt"),
        ("KeyPers_Paris_1", "A", "B", "Cadre", "1981-01-01", "feeds/PARIS/PERSONNEL_PARIS.txt"),
        ("KeyPers_Paris_1", "A", "B", "Data Engineer", "1979-05-05", "feeds/LONDON/PERSONNEL_LONDON.txt"),
        ("KeyPers_Paris_2", "A", "B", "cadre", None, "feeds/PARIS/PERSONNEL_PARIS.txt"),
        ("KeyPers_Paris_2", "A", "B", "cadre", None, "feeds/PARIS/PERSONNEL_PARIS.txt"),
    ]
    staff = {(r.id_personnel, r.site_code): r for r in
             build_staff(make_inputs(spark, roster=roster)).collect()}
    assert len(staff) == 3
    assert staff[("KeyPers_Paris_1", "PARIS")].role == "Cadre"
    assert staff[("KeyPers_Paris_1", "PARIS")].birth_date == dt.date(1981, 1, 1)
    assert staff[("KeyPers_Paris_1", "LONDON")].role == "Ingénieur Data"
    assert staff[("KeyPers_Paris_2", "PARIS")].role is None


def test_rows_are_not_sorted_before_they_meet_by_id(spark):
    read = read_trips(make_inputs(spark, trips=[trip_row("M1", "2024-06-03 09:00:00", paris_file("20240603"))]))
    plan = read.chosen._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("hashpartitioning(id_mission")[-1].split("BroadcastExchange")[0]
    assert "Scan" in before_shuffle and "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
