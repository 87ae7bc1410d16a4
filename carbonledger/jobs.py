"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

A job reads ``<folder>/<table>.parquet`` for the tables it needs and returns
a DataFrame with a fixed set of columns.  Jobs that write (cleaning, scoring, loads,
exports) put their tables below the session's checkpoint folder, in a fresh
sub-folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.functions.text import file_date_from_path
from carbonledger.operators.cleaning import PURCHASE_READ_COLUMNS, TRIP_READ_COLUMNS, FeedRead
from carbonledger.operators.routes import ROUTE_COLUMNS, city_distance_matrix
from carbonledger.operators.scoring import PURCHASE_SCORE_COLUMNS, TRIP_SCORE_COLUMNS, Scored, transfer_leg
from carbonledger.operators.staff import STAFF_COLUMNS
from carbonledger.operators.star import (
    DATE_COLUMNS, EQUIPMENT_DIMENSION_COLUMNS, PURCHASE_FACT_COLUMNS, TRIP_DIMENSION_COLUMNS,
    TRIP_FACT_COLUMNS)
from carbonledger.plans import corrections, dashboard, meetings, patterns, questions, reports
from carbonledger.plans.model import Footprint
from carbonledger.plans.warehouse import Warehouse, dashboard_totals, feed_rejects, load
from carbonledger.session import scratch_path, temporary_tables


def footprint(spark: SparkSession, folder: str) -> Footprint:
    return Footprint.from_folder(spark, folder)


# -- feeds, dimensions and facts ------------------------------------------

def _added(store: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Add the rows whose key the table lacks, and return the table."""
    store.append_new(name, rows)
    return store.read(name)


def _with_rejects(store: Warehouse, name: str, rows: DataFrame, rejects: DataFrame) -> DataFrame:
    """As ``_added``; the rejects of the same deliveries go to the table ``rejects``."""
    store.replace_partitions("rejects", rejects, "feed", "file_date")
    return _added(store, name, rows)


def _scores(store: Warehouse, name: str, scoring: Scored, read: FeedRead, columns: list[str]) -> DataFrame:
    """As ``_with_rejects``, for a feed that is scored once for both tables."""
    with temporary_tables(store.spark) as keep:
        rows = Scored(keep(scoring.rows.select(*columns, "source_file", "site_code", "file_date", "reject_reason")), scoring.key)
        return _with_rejects(store, name, rows.scored.select(*columns), feed_rejects(read.spec.feed, rows.rows, read))


# Each of these jobs keeps its result as a table of ``store``, by default a new warehouse.  A second run
# with the same warehouse adds nothing.

def clean_trips(spark: SparkSession, folder: str, store: Warehouse | None = None) -> DataFrame:
    fp = footprint(spark, folder)
    return _with_rejects(store or _fresh_warehouse(spark), "clean_trips", fp.trips.select(*TRIP_READ_COLUMNS),
                         fp.trips_read.rejects)


def clean_purchases(spark: SparkSession, folder: str, store: Warehouse | None = None) -> DataFrame:
    fp = footprint(spark, folder)
    return _with_rejects(store or _fresh_warehouse(spark), "clean_purchases", fp.purchases.select(*PURCHASE_READ_COLUMNS),
                         fp.purchases_read.rejects)


def staff_dimension(spark: SparkSession, folder: str, store: Warehouse | None = None) -> DataFrame:
    store = store or _fresh_warehouse(spark)
    store.overwrite("staff_dimension", footprint(spark, folder).staff.select(*STAFF_COLUMNS))
    return store.read("staff_dimension")


def route_distances(spark: SparkSession, folder: str, store: Warehouse | None = None) -> DataFrame:
    return _added(store or _fresh_warehouse(spark), "routes", footprint(spark, folder).routes.select(*ROUTE_COLUMNS))


def trip_scores(spark: SparkSession, folder: str, store: Warehouse | None = None) -> DataFrame:
    fp = footprint(spark, folder)
    return _scores(store or _fresh_warehouse(spark), "trip_scores", fp.trip_scoring, fp.trips_read, TRIP_SCORE_COLUMNS)


def purchase_scores(spark: SparkSession, folder: str, store: Warehouse | None = None) -> DataFrame:
    fp = footprint(spark, folder)
    return _scores(store or _fresh_warehouse(spark), "purchase_scores", fp.purchase_scoring, fp.purchases_read, PURCHASE_SCORE_COLUMNS)


def date_dimension(spark: SparkSession, folder: str, store: Warehouse | None = None) -> DataFrame:
    return _added(store or _fresh_warehouse(spark), "date_dimension", footprint(spark, folder).date_dimension.select(*DATE_COLUMNS))


def _loaded(name: str, feed: str, columns: list[str]):
    """A job that loads all deliveries of a feed, facts after their dimensions, and returns one of the tables."""
    def job(spark: SparkSession, folder: str, store: Warehouse | None = None) -> DataFrame:
        store = store or _fresh_warehouse(spark)
        load(footprint(spark, folder).inputs, store, None, None, feeds=(feed,))
        return store.read(name).select(*columns)
    job.__name__ = name
    return job


trip_dimension = _loaded("trip_dimension", "trip", TRIP_DIMENSION_COLUMNS)
equipment_dimension = _loaded("equipment_dimension", "purchase", EQUIPMENT_DIMENSION_COLUMNS)
trip_facts = _loaded("trip_facts", "trip", TRIP_FACT_COLUMNS)
purchase_facts = _loaded("purchase_facts", "purchase", PURCHASE_FACT_COLUMNS)


def trips_with_transfer_leg(spark: SparkSession, folder: str) -> DataFrame:
    fp = footprint(spark, folder)
    return transfer_leg(fp.scored_trips, fp.inputs)


def city_distances(spark: SparkSession, folder: str) -> DataFrame:
    return city_distance_matrix(footprint(spark, folder).inputs)


# -- questions ---------------------------------------------------------------

def paris_computer_engineers(spark: SparkSession, folder: str) -> DataFrame:
    return questions.paris_computer_engineers(footprint(spark, folder))


def london_data_engineers(spark: SparkSession, folder: str) -> DataFrame:
    return questions.london_data_engineers(footprint(spark, folder))


def executives_total(spark: SparkSession, folder: str) -> DataFrame:
    return questions.executives_total(footprint(spark, folder))


def laptops_bought(spark: SparkSession, folder: str) -> DataFrame:
    return questions.laptops_bought(footprint(spark, folder))


def laptop_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.laptop_emissions(footprint(spark, folder))


def desktop_emissions_data_engineers(spark: SparkSession, folder: str) -> DataFrame:
    return questions.desktop_emissions_data_engineers(footprint(spark, folder))


def screen_emissions_executives(spark: SparkSession, folder: str) -> DataFrame:
    return questions.screen_emissions_executives(footprint(spark, folder))


def europe_trip_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.europe_trip_emissions(footprint(spark, folder))


def top_flight_days(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_flight_days(footprint(spark, folder))


def top_role_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_role_emissions(footprint(spark, folder))


def top_office_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_office_emissions(footprint(spark, folder))


def office_pair_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.office_pair_emissions(footprint(spark, folder))


def los_angeles_conference_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.los_angeles_conference_emissions(footprint(spark, folder))


def top_conference_role(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_conference_role(footprint(spark, folder))


def training_mean_age(spark: SparkSession, folder: str) -> DataFrame:
    return questions.training_mean_age(footprint(spark, folder))


def top_destination_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_destination_emissions(footprint(spark, folder))


def top_paris_routes(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_paris_routes(footprint(spark, folder))


def monthly_trip_emissions_by_office_mode(spark: SparkSession, folder: str) -> DataFrame:
    return questions.monthly_trip_emissions_by_office_mode(footprint(spark, folder))


def monthly_equipment_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.monthly_equipment_emissions(footprint(spark, folder))


def monthly_trip_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.monthly_trip_emissions(footprint(spark, folder))


def role_emissions_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    return questions.role_emissions_fan_out(footprint(spark, folder))


def office_emissions_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    return questions.office_emissions_fan_out(footprint(spark, folder))


# -- dashboard ---------------------------------------------------------------

def dashboard_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.trip_table(footprint(spark, folder))


def dashboard_filter_choices(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.filter_choices(footprint(spark, folder))


def dashboard_emissions_by_origin_month_mode(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.emissions_by_origin_month_mode(footprint(spark, folder))


def dashboard_monthly_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.monthly_emissions(footprint(spark, folder))


def dashboard_origin_purpose_total(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.origin_purpose_total(footprint(spark, folder))


def dashboard_top_destination(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_destination(footprint(spark, folder))


# -- reports -----------------------------------------------------------------

def _report(name: str, module=reports):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(module, name)(footprint(spark, folder))
    job.__name__ = name
    job.__doc__ = getattr(module, name).__doc__
    return job


monthly_footprint_combined = _report("monthly_footprint_combined")
employee_footprint = _report("employee_footprint")
office_per_capita_footprint = _report("office_per_capita_footprint")
purpose_role_matrix = _report("purpose_role_matrix")
route_emissions_ranking = _report("route_emissions_ranking")
cumulative_office_emissions = _report("cumulative_office_emissions")
top_employees_per_office = _report("top_employees_per_office")
weekday_emission_profile = _report("weekday_emission_profile")
staff_role_headcount = _report("staff_role_headcount")
equipment_emissions_by_type_office = _report("equipment_emissions_by_type_office")
purchase_rule_breakdown = _report("purchase_rule_breakdown")
flight_band_distribution = _report("flight_band_distribution")
flight_to_train_savings = _report("flight_to_train_savings")
monthly_emission_forecast = _report("monthly_emission_forecast")
approx_distinct_travellers_monthly = _report("approx_distinct_travellers_monthly")
approx_trip_emission_quantiles = _report("approx_trip_emission_quantiles")
approx_top_destinations = _report("approx_top_destinations")
load_rejects_report = _report("load_rejects_report")
feed_file_inventory = _report("feed_file_inventory")
feed_quality_by_file = _report("feed_quality_by_file")
duplicate_record_report = _report("duplicate_record_report")
late_row_report = _report("late_row_report")
paris_time_conversion = _report("paris_time_conversion")
unresolved_city_report = _report("unresolved_city_report")
catalogue_coverage_report = _report("catalogue_coverage_report")
label_harmonisation_audit = _report("label_harmonisation_audit")
same_day_only = _report("same_day_only")
office_route_matrix = _report("office_route_matrix")
double_entry_suspects = _report("double_entry_suspects")
trip_correction_restatement = _report("trip_correction_restatement")
employee_journeys = _report("employee_journeys", patterns)
unusual_office_days = _report("unusual_office_days", patterns)
nearest_airport_city = _report("nearest_airport_city", corrections)
label_correction_suggestions = _report("label_correction_suggestions", corrections)
unknown_employee_matches = _report("unknown_employee_matches", corrections)
meeting_place_savings = _report("meeting_place_savings", meetings)

# -- warehouse loads (write below the checkpoint folder) -------------------

def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def range_backfill(spark: SparkSession, folder: str, start: str = "2024-04-29",
                   end: str = "2024-12-31") -> DataFrame:
    """Load all deliveries of [start, end] into an empty warehouse; table sizes."""
    from carbonledger.plans.warehouse import backfill

    return backfill(footprint(spark, folder).inputs, _fresh_warehouse(spark), start, end)


def daily_load(spark: SparkSession, folder: str, day: str = "2024-05-07") -> DataFrame:
    """Load one delivery day into a warehouse holding every earlier delivery; row outcomes."""
    from carbonledger.plans import warehouse as wh

    inputs = footprint(spark, folder).inputs
    store = _fresh_warehouse(spark)
    wh.load(inputs, store, "0001-01-01", wh.previous_day(day))
    return wh.daily_load(inputs, store, day)


def dashboard_totals_refresh(spark: SparkSession, folder: str, first_part_until: str = "2024-11-30") -> DataFrame:
    """The dashboard's stored totals after loading all trips in two parts; the second brings those of the first up to date."""
    inputs, store = footprint(spark, folder).inputs, _fresh_warehouse(spark)
    undated_or_early = inputs.trips.filter(F.coalesce(file_date_from_path(F.col("source_file")) <= first_part_until, F.lit(True)))
    late = inputs.trips.filter(file_date_from_path(F.col("source_file")) > first_part_until)
    for part in (undated_or_early, late):
        load(inputs.with_frames(trip_feed=part), store, None, None, feeds=("trip",))
    return dashboard_totals(store)


def load_restart_recovery(spark: SparkSession, folder: str, stop_after: str = "trip_dimension") -> DataFrame:
    """Interrupt a backfill after one table, rerun it, rerun it again; row and key counts."""
    from carbonledger.plans import warehouse as wh

    inputs = footprint(spark, folder).inputs
    store = _fresh_warehouse(spark)
    try:
        wh.load(inputs, store, stop_after=stop_after)
    except wh.Interrupted:
        pass
    wh.load(inputs, store)
    wh.load(inputs, store)
    return store.key_counts()


def warehouse_export(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, then export every table as delimited text; data lines written per table."""
    from carbonledger.plans import warehouse as wh

    store = _fresh_warehouse(spark)
    wh.load(footprint(spark, folder).inputs, store)
    return wh.export_csv(store, scratch_path(spark, "export"))


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, then look for facts that a join with a dimension would lose or repeat."""
    from carbonledger.plans import warehouse as wh

    store = _fresh_warehouse(spark)
    wh.load(footprint(spark, folder).inputs, store)
    return wh.integrity_check(store)


def warehouse_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, then answer the whole list of questions from the stored tables."""
    from carbonledger.plans import stored
    from carbonledger.plans import warehouse as wh

    store, fp = _fresh_warehouse(spark), footprint(spark, folder)
    wh.load(fp.inputs, store)
    store.overwrite("office_cities", fp.office_cities)
    stored.open_to_sql(store)
    return stored.question_report(store)
