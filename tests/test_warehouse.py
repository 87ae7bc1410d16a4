"""Warehouse load properties: idempotent reruns, day-by-day equals one range, export round trip."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carbonledger.plans import stored
from carbonledger.plans import warehouse as wh
from carbonledger.plans.model import Footprint
from carbonledger.session import checkpoint_root, scratch_path
from tests.helpers import make_inputs, paris_file, purchase_row, trip_row


def snapshot(store):
    return {name: store.read(name) for name in wh.TABLES}


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, small_inputs):
    store = wh.Warehouse(spark, scratch_path(spark, "test-warehouse"))
    wh.load(small_inputs, store)
    return store


def test_rerun_changes_nothing(spark, small_inputs, loaded):
    before = {r.table_name: r.row_count for r in loaded.row_counts().collect()}
    wh.load(small_inputs, loaded)
    after = {r.table_name: r.row_count for r in loaded.key_counts().collect()}
    assert before == after
    for r in loaded.key_counts().collect():
        assert r.row_count == r.key_count


def test_interrupted_then_resumed_equals_clean(spark, small_inputs, loaded):
    store = wh.Warehouse(spark, scratch_path(spark, "test-restart"))
    with pytest.raises(wh.Interrupted):
        wh.load(small_inputs, store, stop_after="equipment_dimension")
    wh.load(small_inputs, store)
    for name in wh.TABLES:
        assert same_rows(store.read(name), loaded.read(name)), name


def test_a_load_leaves_no_temporary_rows(spark, small_inputs):
    def files():
        return {p for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*") if p.is_file()}

    store, before = wh.Warehouse(spark, scratch_path(spark, "test-temporary")), files()
    for _ in range(2):
        wh.load(small_inputs, store, feeds=("purchase",))
    assert {p for p in files() - before if "test-temporary" not in str(p)} == set()


def test_questions_join_facts_once(spark, loaded):
    views = stored.StoredFootprint(loaded)
    assert "Join" not in views.scored_trips._jdf.queryExecution().optimizedPlan().toString()
    assert views.scored_trips.count() == loaded.read("trip_dimension").count()


def test_two_windows_equal_one(spark, small_inputs, loaded):
    store = wh.Warehouse(spark, scratch_path(spark, "test-split"))
    wh.load(small_inputs, store, "2024-04-29", "2024-07-31")
    wh.load(small_inputs, store, "2024-08-01", "2024-12-31")
    for name in wh.TABLES:
        assert same_rows(store.read(name), loaded.read(name)), name


def test_export_round_trip(spark, loaded):
    out = scratch_path(spark, "test-export")
    counts = {r.table_name: r.row_count for r in wh.export_csv(loaded, out).collect()}
    for name in wh.TABLES:
        table = loaded.read(name)
        sep = ";" if name == "staff_dimension" else ","
        back = wh.read_csv_export(spark, f"{out}/{name}", table.schema, sep)
        assert counts[name] == table.count()
        assert same_rows(back, table), name


def test_daily_load_outcomes(spark, small_inputs):
    store = wh.Warehouse(spark, scratch_path(spark, "test-daily"))
    wh.load(small_inputs, store, "0001-01-01", "2024-05-06")
    outcomes = {(r.feed, r.outcome): r.row_count for r in
                wh.daily_load(small_inputs, store, "2024-05-07").collect()}
    day = small_inputs.trips.filter(F.col("source_file").contains("_20240507.")).count()
    assert day == sum(v for (feed, _), v in outcomes.items() if feed == "trip")


def test_resent_ids_load_alike_by_day_and_in_one_range(spark):
    # Trips made up for the test: an unscorable one that is sent again scorable, and one whose date changes.
    days = ["20240603", "20240604", "20240605"]
    trips = [
        trip_row("M1", "2024-06-03 09:00:00", paris_file(days[0]), transport="Vélo"),
        trip_row("M1", "2024-06-04 09:00:00", paris_file(days[1])),
        trip_row("M2", "2024-06-03 10:00:00", paris_file(days[0])),
        trip_row("M2", "2024-06-05 10:00:00", paris_file(days[2])),
        trip_row("M3", "bad", paris_file(days[0])), trip_row("M3", "2024-06-04 08:00:00", paris_file(days[1])),
    ]
    inputs = make_inputs(spark, trips=trips)
    at_once, by_day = (wh.Warehouse(spark, scratch_path(spark, "test-resent")) for _ in range(2))
    wh.load(inputs, at_once, "2024-06-03", "2024-06-05")
    for day in days:
        iso = f"{day[:4]}-{day[4:6]}-{day[6:]}"
        wh.load(inputs, by_day, iso, iso)
    for name in wh.TABLES:
        assert same_rows(by_day.read(name), at_once.read(name)), name
    assert {r.id_mission for r in at_once.read("trip_dimension").collect()} == {"M2", "M3"}
    assert at_once.read("date_dimension").count() == 2


def test_a_broken_feed_does_not_stop_the_other(spark):
    inputs = make_inputs(spark, trips=[trip_row("M1", "2024-06-03 09:00:00", paris_file("20240603"))])
    broken = inputs.purchases.withColumn("type", F.raise_error(F.lit("unreadable")).cast("string")).unionByName(
        spark.createDataFrame([purchase_row("I1", "2024-06-03 09:00:00", paris_file("20240603", "IT"))], inputs.purchases.schema)
        .withColumn("type", F.raise_error(F.lit("unreadable")).cast("string")))
    store = wh.Warehouse(spark, scratch_path(spark, "test-broken"))
    with pytest.raises(RuntimeError, match="purchase"):
        wh.load(inputs.with_frames(purchase_feed=broken), store, "2024-06-03", "2024-06-03")
    assert store.read("trip_facts").count() == store.read("trip_dimension").count() == 1


def test_stored_tables_answer_like_the_feeds(spark, small_inputs, loaded):
    raw = Footprint(small_inputs)
    loaded.overwrite("office_cities", raw.office_cities)
    answers = {}
    for r in stored.question_report(loaded).collect():
        answers.setdefault(r.question, {})[r.label] = r.value
    for name in ("q02", "q06", "q09", "q12", "q15", "q18", "q20a"):
        expected = {r.label: r.value for r in stored.as_report(name, stored.QUESTIONS[name](raw)).collect()}
        assert answers[name] == pytest.approx(expected), name
    stored.open_to_sql(loaded)
    assert spark.sql("SELECT count(*) FROM trip_facts").first()[0] == loaded.read("trip_facts").count()
