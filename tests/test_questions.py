"""Question laws and fan-out on the small data set."""

import pytest
from pyspark.sql import functions as F

from carbonledger.plans import questions, reports
from carbonledger.plans.model import Footprint


@pytest.fixture(scope="module")
def fp(small_inputs):
    return Footprint(small_inputs)


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0.0


def test_headcount_matches_staff_counts(fp):
    heads = {(r.site_code, r.role): r.headcount for r in reports.staff_role_headcount(fp).collect()}
    q1 = questions.paris_computer_engineers(fp).first()[0]
    q3 = questions.executives_total(fp).first()[0]
    assert q1 == heads.get(("PARIS", "Ingénieur Informaticien"), 0)
    assert q3 == sum(v for (s, r), v in heads.items() if r == "Cadre")


def test_monthly_sums_agree(fp):
    combined = reports.monthly_footprint_combined(fp)
    trips = questions.monthly_trip_emissions(fp)
    items = questions.monthly_equipment_emissions(fp)
    assert total(combined, "trip_ges") == pytest.approx(total(trips, "total_impact"))
    assert total(combined, "equipment_ges") == pytest.approx(total(items, "total_impact"))
    assert total(reports.employee_footprint(fp), "total_ges") == pytest.approx(total(combined, "total_ges"))


def test_load_accounting(fp, small_inputs):
    rejects = {(r.feed, r.reason): r.row_count for r in reports.load_rejects_report(fp).collect()}
    trips_in = small_inputs.trips.count()
    scored = fp.scored_trips.count()
    assert trips_in == scored + sum(v for (feed, _), v in rejects.items() if feed == "trip")
    items_in = small_inputs.purchases.count()
    assert items_in == fp.scored_purchases.count() + sum(
        v for (feed, _), v in rejects.items() if feed == "purchase")


def test_fan_out_multiplies(fp):
    plain = {r.ville: r.impact_total for r in questions.top_office_emissions(fp).collect()}
    fanned = {r.ville: r.impact_total for r in questions.office_emissions_fan_out(fp).collect()}
    assert plain and fanned
    assert max(fanned.values()) >= max(plain.values())


def test_quality_by_file_adds_up(fp):
    for r in reports.feed_quality_by_file(fp).collect():
        assert r.row_count == r.rejected_count + r.duplicate_count + r.kept_count
        assert min(r.rejected_count, r.duplicate_count, r.kept_count) >= 0


def test_approximations_within_bounds(fp):
    exact = {(r.annee, r.mois): r.n for r in fp.trips.groupBy(
        F.year("paris_date").alias("annee"), F.month("paris_date").alias("mois")).agg(
        F.count_distinct("id_personnel").alias("n")).collect()}
    for r in reports.approx_distinct_travellers_monthly(fp).collect():
        assert abs(r.est_travellers - exact[(r.annee, r.mois)]) <= 0.05 * exact[(r.annee, r.mois)]


def test_plans_have_no_python_udf_or_cartesian(fp):
    for df in (fp.scored_trips, fp.scored_purchases, questions.top_role_emissions(fp),
               reports.cumulative_office_emissions(fp)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
