"""Reports over small feeds made up for the tests, with answers worked out by hand."""

import pytest

from carbonledger.plans import reports
from carbonledger.plans import warehouse as wh
from carbonledger.plans.model import Footprint
from carbonledger.session import scratch_path
from carbonledger.streaming import scoring
from tests.helpers import make_inputs, paris_file, purchase_row, trip_row

FILES = [paris_file(day) for day in ("20240603", "20240604")]
# Paris to London is 343.9 km; a flight counts 95 km more, and twice for a round trip.
FLIGHT = (343.9 + 95) * 0.2586 / 1000


def test_trips_by_office_city_and_country(spark):
    trips = [trip_row("M1", "2024-06-03 09:00:00", FILES[0]), trip_row("M2", "2024-07-03 09:00:00", FILES[0], round_trip="non"),
             trip_row("M3", "2024-06-03 09:00:00", FILES[0], origin="London", destination="Paris"),
             trip_row("M4", "2024-06-03 09:00:00", FILES[0], origin="Paris ", round_trip=None)]
    rows = reports.office_route_matrix(Footprint(make_inputs(spark, trips=trips))).collect()
    got = {(r.site_code, r.pays_destination, r.annee, r.trimestre): (r.n_trips, r.total_ges) for r in rows}
    assert got == {("PARIS", "England", 2024, 2): (1, pytest.approx(2 * FLIGHT)), ("PARIS", "England", 2024, 3): (1, pytest.approx(FLIGHT)),
                   ("LONDON", "England", 2024, 2): (1, pytest.approx(2 * FLIGHT)), (None, "England", 2024, 2): (1, 0.0)}


def test_trips_entered_twice(spark):
    trips = [trip_row("M1", "2024-06-03 09:00:00", FILES[0]), trip_row("M2", "2024-06-03 17:00:00", FILES[0], round_trip="non"),
             trip_row("M3", "2024-06-04 09:00:00", FILES[0]),
             *(trip_row(f"N{k}", "2024-06-03 09:00:00", FILES[0], person=None) for k in range(2))]
    row, = reports.double_entry_suspects(Footprint(make_inputs(spark, trips=trips))).collect()
    assert (row.id_personnel, row.n_trips, row.excess_ges) == ("KeyPers_Paris_1", 2, pytest.approx(FLIGHT))


def test_corrections_that_change_emissions(spark):
    time = "2024-06-03 09:00:00"
    trips = [trip_row("same", time, FILES[0]), trip_row("same", time, FILES[1], purpose="Konferenz"),
             trip_row("less", time, FILES[0]), trip_row("less", time, FILES[1], round_trip="non"),
             trip_row("new", time, FILES[0], transport="Vélo"), trip_row("new", time, FILES[1]),
             trip_row("gone", time, FILES[0]), trip_row("gone", time, FILES[1], transport=None),
             trip_row("invalid", time, FILES[0]), trip_row("invalid", "bad", FILES[1], round_trip="non")]
    rows = reports.trip_correction_restatement(Footprint(make_inputs(spark, trips=trips))).collect()
    assert {r.id_mission: r.change_ges for r in rows} == {
        "less": pytest.approx(-FLIGHT), "new": pytest.approx(2 * FLIGHT), "gone": pytest.approx(-2 * FLIGHT)}
    assert {str(r.corrected_file_date) for r in rows} == {"2024-06-04"}


def test_facts_without_or_with_several_partners(spark):
    roster = [("KeyPers_Paris_1", "A", "B", "Cadre", "1990-01-01", f"feeds/{site}/PERSONNEL_{site}.txt") for site in ("PARIS", "LONDON")]
    trips = [trip_row("M1", "2024-06-03 09:00:00", FILES[0]), trip_row("M2", "2024-06-03 09:00:00", FILES[0], person=None),
             trip_row("M3", "2024-06-03 09:00:00", FILES[0], transport="Vélo")]
    store = wh.Warehouse(spark, scratch_path(spark, "test-integrity"))
    wh.load(make_inputs(spark, trips=trips, roster=roster), store)
    got = {(r.fact_table, r.dimension_table): tuple(r)[2:] for r in wh.integrity_check(store).collect()}
    assert got["trip_facts", "trip_dimension"] == (3, 1, 0, 0.0)
    assert got["trip_facts", "date_dimension"] == (3, 0, 0, 0.0)
    assert got["trip_facts", "staff_dimension"] == (3, 1, 2, pytest.approx(2 * FLIGHT))
    assert got["purchase_facts", "equipment_dimension"] == (0, 0, 0, 0.0) and len(got) == 6


def test_a_replayed_batch_keeps_its_rejects_and_adds_nothing(spark):
    inputs = make_inputs(spark)
    store = wh.Warehouse(spark, scratch_path(spark, "test-replay"))
    first, second = (spark.createDataFrame(rows, inputs.trips.schema) for rows in (
        [trip_row("M1", "2024-06-03 09:00:00", FILES[0]), trip_row("M2", "2024-06-03 09:00:00", FILES[0], transport="Vélo")],
        [trip_row("M1", "2024-06-03 09:00:00", FILES[1], round_trip="non"), trip_row("M2", "2024-06-03 09:00:00", FILES[1])]))
    for batch, number in ((first, 0), (first, 0), (second, 1), (second, 1)):
        scoring.process_batch(batch, number, inputs, store, scoring.TRIP_STREAM)
    assert [(r.record_id, r.reason) for r in store.read("trip_stream_rejects").collect()] == [("M2", "unknown_mode")]
    assert [(r.id_mission, r.ges) for r in scoring.emitted_scores(store).collect()] == [("M1", pytest.approx(2 * FLIGHT))]
    assert store.read("trip_facts").count() == 2 and store.read("trip_dimension").count() == 1


def test_export_keeps_odd_texts(spark):
    # Models made up for the test, with the characters that text files give a meaning to.
    odd = ["a\nb", "a\r\nb", "\\N", "\\", "\\\\N", '"', ',"', " x ", "", "é;", '\\"']
    store = wh.Warehouse(spark, scratch_path(spark, "test-odd-export"))
    wh.load(make_inputs(spark, purchases=[purchase_row("I0", "2024-06-03 09:00:00", paris_file("20240603", "IT"))]), store)
    schema = store.read("equipment_dimension").schema
    rows = [(f"I{k}", text, None, 0.5) for k, text in enumerate(odd, 1)]
    store.overwrite("equipment_dimension", spark.createDataFrame(rows, schema))
    out = scratch_path(spark, "test-odd-files")
    counts = {r.table_name: r.row_count for r in wh.export_csv(store, out).collect()}
    back = wh.read_csv_export(spark, f"{out}/equipment_dimension", schema, ",").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows) and counts["equipment_dimension"] == len(odd)
