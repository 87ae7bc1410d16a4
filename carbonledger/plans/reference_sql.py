"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement runs over views named after the input tables.  The shared
views (clean feeds, staff, routes, scores) are in ``sql/footprint_views.sql``
as a WITH clause; each query's file holds its final SELECT.  These are
independent restatements used to test the Spark jobs, not code the jobs run.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> file holding its final SELECT.
QUERY_FILES: dict[str, str] = {
    "trip_feed_read": "clean_trips.sql",
    "purchase_feed_read": "clean_purchases.sql",
    "staff_dimension_build": "staff_dimension.sql",
    "route_distance_build": "route_distances.sql",
    "trip_scoring": "trip_scores.sql",
    "purchase_scoring": "purchase_scores.sql",
    "date_dimension_build": "date_dimension.sql",
    "trip_dimension_load": "trip_dimension.sql",
    "equipment_dimension_load": "equipment_dimension.sql",
    "purchase_fact_load": "purchase_facts.sql",
    "q01_paris_computer_engineers": "paris_computer_engineers.sql",
    "q02_london_data_engineers": "london_data_engineers.sql",
    "q03_executives_total": "executives_total.sql",
    "q05_laptop_emissions": "laptop_emissions.sql",
    "q06_desktop_emissions_data_engineers": "desktop_emissions_data_engineers.sql",
    "q07_screen_emissions_executives": "screen_emissions_executives.sql",
    "q08_europe_trip_emissions": "europe_trip_emissions.sql",
    "q09_top_flight_days": "top_flight_days.sql",
    "q10_top_role_emissions": "top_role_emissions.sql",
    "q11_top_office_emissions": "top_office_emissions.sql",
    "q12_office_pair_emissions": "office_pair_emissions.sql",
    "q13_los_angeles_conference_emissions": "los_angeles_conference_emissions.sql",
    "q14_top_conference_role": "top_conference_role.sql",
    "q15_training_mean_age": "training_mean_age.sql",
    "q16_top_destination_emissions": "top_destination_emissions.sql",
    "q18_top_paris_routes": "top_paris_routes.sql",
    "q19_monthly_trip_emissions_by_office_mode": "monthly_trip_emissions_by_office_mode.sql",
    "q20a_monthly_equipment_emissions": "monthly_equipment_emissions.sql",
    "q20b_monthly_trip_emissions": "monthly_trip_emissions.sql",
    "office_emissions_fan_out": "office_emissions_fan_out.sql",
    "monthly_footprint_combined": "monthly_footprint_combined.sql",
    "employee_footprint": "employee_footprint.sql",
    "staff_role_headcount": "staff_role_headcount.sql",
    "flight_band_distribution": "flight_band_distribution.sql",
    "purchase_rule_breakdown": "purchase_rule_breakdown.sql",
    "load_rejects_report": "load_rejects_report.sql",
    "feed_file_inventory": "feed_file_inventory.sql",
    "feed_quality_by_file": "feed_quality_by_file.sql",
    "duplicate_record_report": "duplicate_record_report.sql",
    "late_row_report": "late_row_report.sql",
    "label_harmonisation_audit": "label_harmonisation_audit.sql",
    "daily_load_same_day_only": "same_day_only.sql",
    "dashboard_monthly_emissions": "dashboard_monthly_emissions.sql",
    "dashboard_top_destination": "dashboard_top_destination.sql",
    "flight_to_train_savings": "flight_to_train_savings.sql",
    "unresolved_city_report": "unresolved_city_report.sql",
}


def _read(name: str) -> str:
    return (SQL_DIR / name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Full statements (shared views + final SELECT) by query name."""
    if not QUERY_FILES:
        return {}
    views = _read("footprint_views.sql").rstrip().rstrip(",")
    return {query: f"{views}\n{_read(file)}" for query, file in QUERY_FILES.items()}
