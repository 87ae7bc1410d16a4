"""The organisation's analytical questions over the footprint model.

Each question is a function of a ``Footprint`` with its constants as keyword
defaults, returning a lazy DataFrame.

Questions that relate trips or items to the staff dimension aggregate each
feed per employee first and join the much smaller per-employee totals to the
staff rows.  An employee with a large share of all records is then combined
map-side instead of being shuffled row by row into one task.  A staff row
stands for (employee, office), so an employee listed by two offices counts
once per office, as the questions require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.functions.emissions import FLIGHT
from carbonledger.plans.model import Footprint

YEAR = 2024


def in_months(date: Column, first: int, last: int, year: int = YEAR) -> Column:
    """Dates of ``year`` whose month is within [first, last]."""
    return (F.year(date) == year) & F.month(date).between(first, last)


def top_by(df: DataFrame, value: str, tie: Column, k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties broken by ``tie``."""
    return df.orderBy(F.col(value).desc_nulls_last(), tie).limit(k)


def per_employee(df: DataFrame, *keys: str, value: str = "ges") -> DataFrame:
    """Sum and count of ``value`` per id_personnel (and ``keys``)."""
    return df.groupBy("id_personnel", *keys).agg(
        F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"))


def staff_weighted_sum(fp: Footprint, records: DataFrame, staff: DataFrame, out: str) -> DataFrame:
    """Sum of ges over (record, staff row) pairs with equal id_personnel, NULL when none."""
    sums = per_employee(records)
    return (sums.join(staff.select("id_personnel"), "id_personnel")
            .agg(F.sum("total").alias(out)))


# -- staff counts -------------------------------------------------------

def staff_count(fp: Footprint, role: str, site_code: str | None, out: str) -> DataFrame:
    staff = fp.staff.filter(F.col("role") == role)
    if site_code is not None:
        staff = staff.filter(F.col("site_code") == site_code)
    return staff.agg(F.count(F.lit(1)).alias(out))


def paris_computer_engineers(fp: Footprint, role: str = "Ingénieur Informaticien",
                             site_code: str = "PARIS") -> DataFrame:
    return staff_count(fp, role, site_code, "nb_ingenieurs_info_paris")


def london_data_engineers(fp: Footprint, role: str = "Ingénieur Data",
                          site_code: str = "LONDON") -> DataFrame:
    return staff_count(fp, role, site_code, "nb_ingenieurs_data_london")


def executives_total(fp: Footprint, role: str = "Cadre") -> DataFrame:
    return staff_count(fp, role, None, "nb_cadres_total")


# -- equipment ----------------------------------------------------------

def _items_of_type(fp: Footprint, pattern: str, first: int, last: int, year: int) -> DataFrame:
    return fp.scored_purchases.filter(F.col("type").contains(pattern)
                                      & in_months(F.col("paris_date"), first, last, year))


def laptops_bought(fp: Footprint, pattern: str = "PC portable", first: int = 5, last: int = 10,
                   year: int = YEAR) -> DataFrame:
    # Scored items are one row per id, so counting rows counts distinct items.
    return _items_of_type(fp, pattern, first, last, year).agg(
        F.count(F.lit(1)).alias("nb_pc_portables"))


def laptop_emissions(fp: Footprint, pattern: str = "PC portable", first: int = 5, last: int = 10,
                     year: int = YEAR) -> DataFrame:
    return _items_of_type(fp, pattern, first, last, year).agg(
        F.sum("ges").alias("impact_carbone_pc_portables"))


def desktop_emissions_data_engineers(fp: Footprint, pattern: str = "PC fixe sans ecran",
                                     role: str = "Ingénieur Data",
                                     offices: Sequence[str] = ("PARIS", "NEWYORK"),
                                     first: int = 5, last: int = 9, year: int = YEAR) -> DataFrame:
    staff = fp.staff.filter((F.col("role") == role) & F.col("site_code").isin(*offices))
    return staff_weighted_sum(fp, _items_of_type(fp, pattern, first, last, year), staff,
                              "impact_carbone_pc_fixes")


def screen_emissions_executives(fp: Footprint, pattern: str = "Ecran", role: str = "Cadre",
                                first: int = 5, last: int = 9, year: int = YEAR) -> DataFrame:
    staff = fp.staff.filter(F.col("role") == role)
    return staff_weighted_sum(fp, _items_of_type(fp, pattern, first, last, year), staff,
                              "impact_carbone_ecrans")


# -- trips --------------------------------------------------------------

def europe_trip_emissions(fp: Footprint,
                          countries: Sequence[str] = ("France", "Allemagne", "England"),
                          first: int = 7, last: int = 7, year: int = YEAR) -> DataFrame:
    trips = fp.scored_trips.filter(
        in_months(F.col("paris_date"), first, last, year)
        & (F.col("pays_depart").isin(*countries) | F.col("pays_destination").isin(*countries)))
    return trips.agg(F.sum("ges").alias("impact_carbone_missions_europe"))


def top_flight_days(fp: Footprint, k: int = 5, transport: str = FLIGHT) -> DataFrame:
    days = (fp.scored_trips.filter(F.col("transport") == transport)
            .groupBy("paris_date").agg(F.sum("ges").alias("impact_total")))
    return top_by(days, "impact_total", F.col("paris_date").asc(), k)


def employee_totals(fp: Footprint) -> DataFrame:
    """Per id_personnel: trip and item emissions (scored records only), 0 when absent.

    Both feeds are reduced to one row per employee and task, stacked and
    summed; stacking rather than joining keeps a NULL id as one group.
    """
    zero, none = F.lit(0.0), F.lit(0).cast("long")
    trips = fp.scored_trips.groupBy("id_personnel").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("ges").alias("trip_ges"))
    items = fp.scored_purchases.groupBy("id_personnel").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("ges").alias("equipment_ges"))
    stacked = trips.select("id_personnel", "n_trips", "trip_ges", none.alias("n_items"),
                           zero.alias("equipment_ges")).unionByName(
        items.select("id_personnel", none.alias("n_trips"), zero.alias("trip_ges"), "n_items",
                     "equipment_ges"))
    return (stacked.groupBy("id_personnel")
            .agg(F.sum("n_trips").alias("n_trips"), F.sum("trip_ges").alias("trip_ges"),
                 F.sum("n_items").alias("n_items"), F.sum("equipment_ges").alias("equipment_ges"))
            .withColumn("total_ges", F.col("trip_ges") + F.col("equipment_ges")))


def staff_totals(fp: Footprint) -> DataFrame:
    """Each staff row with its employee's total emissions (0 when the employee has none)."""
    totals = employee_totals(fp).select("id_personnel", "total_ges")
    return (fp.staff.join(totals, "id_personnel", "left")
            .withColumn("total_ges", F.coalesce("total_ges", F.lit(0.0))))


def top_role_emissions(fp: Footprint) -> DataFrame:
    by_role = staff_totals(fp).groupBy(F.col("role").alias("fonction_personnel")) \
        .agg(F.sum("total_ges").alias("impact_total"))
    return top_by(by_role, "impact_total", F.col("fonction_personnel").asc_nulls_last())


def top_office_emissions(fp: Footprint) -> DataFrame:
    by_site = staff_totals(fp).groupBy(F.col("site_code").alias("ville")) \
        .agg(F.sum("total_ges").alias("impact_total"))
    return top_by(by_site, "impact_total", F.col("ville").asc())


def office_pair_emissions(fp: Footprint, first: int = 5, last: int = 5, year: int = YEAR) -> DataFrame:
    """Emissions between office cities; the cities come from office_sites, joined exactly."""
    cities = fp.office_cities
    trips = fp.scored_trips.filter(in_months(F.col("paris_date"), first, last, year))
    trips = (trips.join(cities.withColumnRenamed("city", "ville_depart"), "ville_depart", "left_semi")
             .join(cities.withColumnRenamed("city", "ville_destination"), "ville_destination",
                   "left_semi"))
    pairs = trips.groupBy("ville_depart", "ville_destination").agg(F.sum("ges").alias("impact_carbone"))
    return pairs.orderBy(F.col("impact_carbone").desc(), "ville_depart", "ville_destination")


def _purpose_trips(fp: Footprint, purpose: str, first: int, last: int, year: int) -> DataFrame:
    return fp.scored_trips.filter((F.col("type_mission") == purpose)
                                  & in_months(F.col("paris_date"), first, last, year))


def los_angeles_conference_emissions(fp: Footprint, purpose: str = "Conférence",
                                     site_code: str = "LOSANGELES", first: int = 7, last: int = 7,
                                     year: int = YEAR) -> DataFrame:
    staff = fp.staff.filter(F.col("site_code") == site_code)
    return staff_weighted_sum(fp, _purpose_trips(fp, purpose, first, last, year), staff,
                              "impact_seminaires")


def top_conference_role(fp: Footprint, purpose: str = "Conférence", first: int = 5, last: int = 10,
                        year: int = YEAR) -> DataFrame:
    sums = per_employee(_purpose_trips(fp, purpose, first, last, year))
    by_role = (sums.join(fp.staff, "id_personnel")
               .groupBy(F.col("role").alias("fonction_personnel"))
               .agg(F.sum("total").alias("impact_total")))
    return top_by(by_role, "impact_total", F.col("fonction_personnel").asc_nulls_last())


def training_mean_age(fp: Footprint, purpose: str = "Formation", first: int = 7, last: int = 9,
                      year: int = YEAR, as_of: str = "2024-12-31") -> DataFrame:
    """Mean age over (trip, staff row) pairs, age = year(as_of) - birth year."""
    counts = per_employee(_purpose_trips(fp, purpose, first, last, year))
    staff = fp.staff.filter(F.col("birth_date").isNotNull())
    age = (F.year(F.lit(as_of).cast("date")) - F.year("birth_date")).cast("double")
    pairs = counts.join(staff, "id_personnel")
    return pairs.agg((F.sum(age * F.col("n")) / F.sum("n")).alias("age_moyen"))


def top_destination_emissions(fp: Footprint, first: int = 5, last: int = 10,
                              year: int = YEAR) -> DataFrame:
    trips = fp.scored_trips.filter(F.col("ville_destination").isNotNull()
                                   & in_months(F.col("paris_date"), first, last, year))
    by_dest = trips.groupBy("ville_destination").agg(F.sum("ges").alias("impact_total"))
    return top_by(by_dest, "impact_total", F.col("ville_destination").asc())


def top_paris_routes(fp: Footprint, origin: str = "Paris", k: int = 5) -> DataFrame:
    trips = fp.scored_trips.filter((F.col("ville_depart") == origin)
                                   & F.col("ville_destination").isNotNull())
    sums = per_employee(trips, "ville_destination")
    on_staff = sums.join(fp.staff.select("id_personnel"), "id_personnel", "left_semi")
    routes = (on_staff.groupBy("ville_destination").agg(F.sum("total").alias("total_ges"))
              .withColumn("ville_depart", F.lit(origin)))
    top = top_by(routes, "total_ges", F.col("ville_destination").asc(), k)
    return top.select("ville_depart", "ville_destination", "total_ges",
                      F.concat_ws(" → ", "ville_depart", "ville_destination").alias("trajet"))


def period_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a two-digit month."""
    return F.format_string("%04d-%02d", year, month)


def monthly_trip_emissions_by_office_mode(fp: Footprint) -> DataFrame:
    trips = fp.scored_trips.withColumns({"annee": F.year("paris_date"), "mois": F.month("paris_date")})
    sums = per_employee(trips, "annee", "mois", "transport")
    rows = (sums.join(fp.staff.select("id_personnel", "site_code"), "id_personnel")
            .groupBy("annee", "mois", F.col("site_code").alias("ville"), "transport")
            .agg(F.sum("total").alias("total_impact")))
    return (rows.withColumn("periode", period_label(F.col("annee"), F.col("mois")))
            .orderBy("annee", "mois", "ville", "transport"))


def monthly_equipment_emissions(fp: Footprint) -> DataFrame:
    rows = (fp.scored_purchases
            .groupBy(F.year("paris_date").alias("annee"), F.month("paris_date").alias("mois"))
            .agg(F.sum("ges").alias("total_impact")))
    return rows.withColumn("periode", period_label(F.col("annee"), F.col("mois"))) \
        .orderBy("annee", "mois")


def monthly_trip_emissions(fp: Footprint) -> DataFrame:
    rows = (fp.scored_trips
            .groupBy(F.year("paris_date").alias("annee"), F.month("paris_date").alias("mois"))
            .agg(F.sum("ges").alias("total_impact")))
    return rows.orderBy("annee", "mois")


# -- the original rankings, with their join fan-out ---------------------

def fanned_staff_totals(fp: Footprint) -> DataFrame:
    """Each staff row with T*max(k,1) + I*max(m,1), the total a four-way join would give.

    m and k count the employee's trip and purchase facts (scored or not);
    T and I sum the scored trips' and items' ges.
    """
    m = fp.trips.groupBy("id_personnel").agg(F.count(F.lit(1)).alias("m"))
    k = fp.purchases.groupBy("id_personnel").agg(F.count(F.lit(1)).alias("k"))
    t = fp.scored_trips.groupBy("id_personnel").agg(F.sum("ges").alias("t"))
    i = fp.scored_purchases.groupBy("id_personnel").agg(F.sum("ges").alias("i"))
    per = (m.join(k, "id_personnel", "full_outer").join(t, "id_personnel", "full_outer")
           .join(i, "id_personnel", "full_outer"))
    fanned = (F.coalesce("t", F.lit(0.0)) * F.greatest(F.coalesce("k", F.lit(0)), F.lit(1))
              + F.coalesce("i", F.lit(0.0)) * F.greatest(F.coalesce("m", F.lit(0)), F.lit(1)))
    per = per.select("id_personnel", fanned.alias("fanned_ges"))
    return (fp.staff.join(per, "id_personnel", "left")
            .withColumn("fanned_ges", F.coalesce("fanned_ges", F.lit(0.0))))


def role_emissions_fan_out(fp: Footprint) -> DataFrame:
    by_role = fanned_staff_totals(fp).groupBy(F.col("role").alias("fonction_personnel")) \
        .agg(F.sum("fanned_ges").alias("impact_total"))
    return top_by(by_role, "impact_total", F.col("fonction_personnel").asc_nulls_last())


def office_emissions_fan_out(fp: Footprint) -> DataFrame:
    by_site = fanned_staff_totals(fp).groupBy(F.col("site_code").alias("ville")) \
        .agg(F.sum("fanned_ges").alias("impact_total"))
    return top_by(by_site, "impact_total", F.col("ville").asc())
