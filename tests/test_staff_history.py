"""Dated versions of the staff dimension, over rosters made up for the tests."""

import datetime as dt

import pytest

from carbonledger.plans.staff_history import footprint_by_office_and_role, load_staff, staff_versions
from carbonledger.plans.warehouse import Warehouse

STAFF = "id_personnel STRING, site_code STRING, role STRING, birth_date DATE"


def versions(store):
    return {(r.id_personnel, r.site_code, r.role, str(r.first_day), str(r.last_day)) for r in staff_versions(store).collect()}


def test_changes_begin_new_versions_and_reloads_do_not(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    assert staff_versions(store) is None
    first = [("moves", "PARIS", "Cadre", None), ("stays", "PARIS", None, None), ("leaves", "LONDON", "Cadre", None),
             ("two offices", "PARIS", None, None), ("two offices", "BERLIN", None, None), (None, "PARIS", None, None)]
    second = [("moves", "LONDON", "Cadre", None), ("stays", "PARIS", None, None), ("joins", "PARIS", "Cadre", None),
              ("two offices", "BERLIN", None, None)]
    load_staff(store, spark.createDataFrame(first, STAFF), "2024-08-01")
    before = versions(store)
    load_staff(store, spark.createDataFrame(first, STAFF), "2024-08-15")
    assert versions(store) == before and len(before) == 4
    for _ in range(2):  # the second time as after an interruption
        load_staff(store, spark.createDataFrame(second, STAFF), "2024-09-01")
        assert versions(store) == {
            ("moves", "PARIS", "Cadre", "None", "2024-08-31"), ("moves", "LONDON", "Cadre", "2024-09-01", "None"),
            ("stays", "PARIS", None, "None", "None"), ("leaves", "LONDON", "Cadre", "None", "2024-08-31"),
            ("two offices", "BERLIN", None, "None", "None"), ("joins", "PARIS", "Cadre", "2024-09-01", "None")}

    days = [("moves", dt.date(2024, 8, 31), 1.0), ("moves", dt.date(2024, 9, 1), 2.0), ("moves", dt.date(2024, 9, 1), 4.0),
            ("leaves", dt.date(2024, 9, 1), 8.0), (None, dt.date(2024, 9, 1), 16.0), ("stays", dt.date(1999, 1, 1), 32.0)]
    trips = spark.createDataFrame(days, "id_personnel STRING, paris_date DATE, ges DOUBLE")
    rows = {(r.site_code, r.role): (r.n_trips, r.total_ges) for r in footprint_by_office_and_role(trips, staff_versions(store)).collect()}
    assert rows == {("PARIS", "Cadre"): (1, 1.0), ("LONDON", "Cadre"): (2, 6.0), (None, None): (2, 24.0), ("PARIS", None): (1, pytest.approx(32.0))}
