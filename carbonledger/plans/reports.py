"""Footprint, data-quality and planning reports over the footprint model.

All are built-in aggregations, joins and windows.  Per-employee work is
aggregated before it meets the staff dimension (see ``questions``), and
global orderings only ever run on aggregated, small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonledger.functions.emissions import DEFAULT_FACTORS, FLIGHT, TripFactors
from carbonledger.functions.text import file_date_from_path, is_blank
from carbonledger.functions.timeparse import parse_wall_time
from carbonledger.operators.cleaning import OTHER_PURPOSE, PURCHASES, TRIPS, FeedRead, read_trips
from carbonledger.operators.lookups import DEFAULT_MODEL, label_map_of
from carbonledger.operators.routes import resolve_routes, route_destination, trip_route_pairs
from carbonledger.operators.scoring import score_trips, train_leg_ges
from carbonledger.plans.model import Footprint
from carbonledger.plans.questions import YEAR, employee_totals, staff_totals
from carbonledger.session import stored

# -- footprints ---------------------------------------------------------


def _monthly(df: DataFrame, out: str) -> DataFrame:
    return df.groupBy(F.year("paris_date").alias("annee"), F.month("paris_date").alias("mois")) \
        .agg(F.sum("ges").alias(out))


def monthly_footprint_combined(fp: Footprint) -> DataFrame:
    """Trip, equipment and total emissions per month, side by side (0 when a feed has none)."""
    both = _monthly(fp.scored_trips, "trip_ges").join(
        _monthly(fp.scored_purchases, "equipment_ges"), ["annee", "mois"], "full_outer")
    trip = F.coalesce("trip_ges", F.lit(0.0))
    equipment = F.coalesce("equipment_ges", F.lit(0.0))
    return both.select("annee", "mois", trip.alias("trip_ges"), equipment.alias("equipment_ges"),
                       (trip + equipment).alias("total_ges")).orderBy("annee", "mois")


def employee_footprint(fp: Footprint) -> DataFrame:
    """Per employee with scored records: counts and emissions of trips and items, roster flag."""
    on_roster = fp.staff.select("id_personnel").distinct().withColumn("on_roster", F.lit(True))
    return (employee_totals(fp).join(on_roster, "id_personnel", "left")
            .select("id_personnel", "n_trips", "trip_ges", "n_items", "equipment_ges", "total_ges",
                    F.coalesce("on_roster", F.lit(False)).alias("on_roster")))


def office_per_capita_footprint(fp: Footprint) -> DataFrame:
    """Headcount, total footprint and footprint per head of each office."""
    per_office = (staff_totals(fp).groupBy("site_code")
                  .agg(F.count_distinct("id_personnel").alias("headcount"),
                       F.sum("total_ges").alias("total_ges")))
    offices = fp.inputs.table("office_sites").select("site_code").distinct()
    out = offices.join(per_office, "site_code", "left")
    headcount = F.coalesce("headcount", F.lit(0))
    total = F.coalesce("total_ges", F.lit(0.0))
    return out.select("site_code", headcount.alias("headcount"), total.alias("total_ges"),
                      F.when(headcount > 0, total / headcount).alias("ges_per_head"))


def purpose_role_matrix(fp: Footprint) -> DataFrame:
    """Trip count and emissions for each (traveller role, purpose) pair."""
    per = fp.scored_trips.groupBy("id_personnel", "type_mission").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ges").alias("total"))
    pairs = per.join(fp.staff.select("id_personnel", "role"), "id_personnel")
    return pairs.groupBy("role", "type_mission").agg(F.sum("n").alias("n_trips"),
                                                    F.sum("total").alias("total_ges"))


def route_emissions_ranking(fp: Footprint) -> DataFrame:
    """Every travelled route with trips, emissions, mean and dense rank by emissions.

    The rank is a window over the aggregated routes (one row per city pair),
    which is small whatever the number of trips.
    """
    routes = fp.scored_trips.groupBy("ville_depart", "ville_destination").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("ges").alias("total_ges"))
    ranked = routes.withColumn("mean_ges", F.col("total_ges") / F.col("n_trips")).withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.col("total_ges").desc())).cast("int"))
    return ranked.orderBy("rank", "ville_depart", "ville_destination")


def cumulative_office_emissions(fp: Footprint, year: int = YEAR) -> DataFrame:
    """Monthly and year-to-date footprint of each office (employees on its roster)."""
    def monthly_by_employee(df: DataFrame) -> DataFrame:
        return (df.filter(F.year("paris_date") == year)
                .groupBy("id_personnel", F.month("paris_date").alias("mois"))
                .agg(F.sum("ges").alias("ges")))

    per = monthly_by_employee(fp.scored_trips).unionByName(monthly_by_employee(fp.scored_purchases))
    by_office = (per.join(fp.staff.select("id_personnel", "site_code"), "id_personnel")
                 .groupBy("site_code", "mois").agg(F.sum("ges").alias("monthly_ges")))
    grid = fp.inputs.table("office_sites").select(
        "site_code", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mois")).distinct()
    monthly = (grid.join(by_office, ["site_code", "mois"], "left")
               .withColumn("monthly_ges", F.coalesce("monthly_ges", F.lit(0.0))))
    to_date = Window.partitionBy("site_code").orderBy("mois").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (monthly.withColumn("mois", F.col("mois").cast("int"))
            .withColumn("cumulative_ges", F.sum("monthly_ges").over(to_date))
            .orderBy("site_code", "mois"))


def top_employees_per_office(fp: Footprint, k: int = 3) -> DataFrame:
    """The k staff rows of each office with the largest footprint (ties to the smaller id).

    The rank filter lets Spark keep only the top k of each office in every
    task before the shuffle (window group limit), so a large office never
    sends all its staff to one task.
    """
    order = Window.partitionBy("site_code").orderBy(F.col("total_ges").desc(), F.col("id_personnel"))
    ranked = staff_totals(fp).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "site_code", F.col("rank").cast("int").alias("rank"), "id_personnel", "total_ges")


def weekday_emission_profile(fp: Footprint) -> DataFrame:
    """Trip and equipment emissions by day of week, with the number of active days."""
    days = fp.date_dimension
    trips = fp.scored_trips.groupBy("paris_date").agg(F.sum("ges").alias("trip_ges"))
    items = fp.scored_purchases.groupBy("paris_date").agg(F.sum("ges").alias("equipment_ges"))
    per_day = days.join(trips, "paris_date", "left").join(items, "paris_date", "left")
    out = per_day.groupBy("weekday", "day_name").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum(F.coalesce("trip_ges", F.lit(0.0))).alias("trip_ges"),
        F.sum(F.coalesce("equipment_ges", F.lit(0.0))).alias("equipment_ges"),
        F.count("trip_ges").alias("trip_days"), F.count("equipment_ges").alias("equipment_days"))
    return (out.filter((F.col("trip_days") > 0) | (F.col("equipment_days") > 0))
            .select(F.col("weekday").cast("int").alias("weekday"), "day_name", "active_days",
                    "trip_ges", "equipment_ges").orderBy("weekday"))


def staff_role_headcount(fp: Footprint) -> DataFrame:
    return fp.staff.groupBy("site_code", "role").agg(F.count(F.lit(1)).alias("headcount"))


def equipment_emissions_by_type_office(fp: Footprint) -> DataFrame:
    """IT emissions by buying office (the file's office), type and quarter."""
    return fp.scored_purchases.groupBy(
        "site_code", "type", F.year("paris_date").alias("annee"),
        F.quarter("paris_date").alias("trimestre")).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("ges").alias("total_ges"))


def purchase_rule_breakdown(fp: Footprint) -> DataFrame:
    return fp.scored_purchases.groupBy("type", "rule").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("ges").alias("total_ges"))


def flight_band(distance_km: Column, known: Column, k: TripFactors = DEFAULT_FACTORS) -> Column:
    x = distance_km + F.lit(k.flight_extra_km)
    return (F.when(~known, F.lit("unknown"))
            .when(x < k.flight_short_limit_km, F.lit("short"))
            .when(x < k.flight_medium_limit_km, F.lit("medium"))
            .otherwise(F.lit("long")))


def flight_band_distribution(fp: Footprint) -> DataFrame:
    flights = fp.scored_trips.filter(F.col("transport") == FLIGHT)
    return flights.groupBy(flight_band(F.col("distance_km"), F.col("distance_known")).alias("band")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("ges").alias("total_ges"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("total_km"))


def flight_to_train_savings(fp: Footprint, max_km: float = 700.0) -> DataFrame:
    """What-if: emissions saved if each short flight were taken by train over the same distance."""
    flights = fp.scored_trips.filter((F.col("transport") == FLIGHT) & F.col("distance_known")
                                     & (F.col("distance_km") <= max_km))
    train = train_leg_ges(F.col("distance_km"), F.col("round_trip"))
    return flights.select("id_mission", "distance_km", F.col("ges").alias("flight_ges"),
                          train.alias("train_ges"), (F.col("ges") - train).alias("savings_ges"))


def monthly_emission_forecast(fp: Footprint, horizon: int = 3, year: int = YEAR) -> DataFrame:
    """Linear-trend forecast of each office's monthly trip and equipment emissions.

    Monthly totals per office (employees on its roster) are fitted with a
    least-squares line over the month index; the next ``horizon`` months after
    the last observed one are projected, floored at 0.  Fitting uses Spark's
    regression aggregates, one small group per (office, feed).
    """
    def monthly(df: DataFrame, feed: str) -> DataFrame:
        per = (df.groupBy("id_personnel", F.year("paris_date").alias("annee"),
                          F.month("paris_date").alias("mois")).agg(F.sum("ges").alias("ges")))
        return (per.join(fp.staff.select("id_personnel", "site_code"), "id_personnel")
                .groupBy("site_code", "annee", "mois").agg(F.sum("ges").alias("ges"))
                .withColumn("feed", F.lit(feed)))

    series = monthly(fp.scored_trips, "trip").unionByName(monthly(fp.scored_purchases, "equipment"))
    series = series.withColumn("t", F.col("annee") * 12 + F.col("mois") - 1)
    fit = series.groupBy("site_code", "feed").agg(
        F.regr_slope("ges", "t").alias("slope"), F.regr_intercept("ges", "t").alias("intercept"),
        F.max("t").alias("last_t"), F.avg("ges").alias("mean_ges"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t = F.col("last_t") + F.col("step")
    value = F.coalesce(F.col("intercept") + F.col("slope") * t, F.col("mean_ges"))
    return ahead.select(
        "site_code", "feed", (t / 12).cast("int").alias("annee"), (t % 12 + 1).cast("int").alias("mois"),
        F.greatest(value, F.lit(0.0)).alias("forecast_ges"),
        F.coalesce("slope", F.lit(0.0)).alias("trend_per_month"))


# -- approximate summaries ---------------------------------------------

def approx_distinct_travellers_monthly(fp: Footprint, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct travelling employees per month."""
    return fp.trips.groupBy(F.year("paris_date").alias("annee"), F.month("paris_date").alias("mois")) \
        .agg(F.approx_count_distinct("id_personnel", rsd).cast("double").alias("est_travellers"))


def approx_trip_emission_quantiles(fp: Footprint, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of per-trip emissions per mode (rank error 1/accuracy)."""
    q = F.percentile_approx("ges", [0.5, 0.9, 0.99], accuracy)
    out = fp.scored_trips.groupBy("transport").agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
    return out.select("transport", "n_trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_top_destinations(fp: Footprint, k: int = 10) -> DataFrame:
    """The k most frequent destinations with their trip counts.

    Counting per destination is a map-side combined aggregation whose shuffle
    carries one row per destination and task, so the counts are exact at the
    cost of an estimate; only the k largest leave the aggregation.
    """
    counts = (fp.scored_trips.filter(F.col("ville_destination").isNotNull())
              .groupBy("ville_destination").agg(F.count(F.lit(1)).cast("double").alias("est_trips")))
    return counts.orderBy(F.col("est_trips").desc(), "ville_destination").limit(k)


def office_route_matrix(fp: Footprint) -> DataFrame:
    """Trips and emissions from each office's city to each destination country, per quarter.

    Trips that start elsewhere have no office.  Trips are summed per city before the offices are joined.
    """
    per_city = fp.scored_trips.groupBy(
        "ville_depart", "pays_destination", F.year("paris_date").alias("annee"), F.quarter("paris_date").alias("trimestre"),
    ).agg(F.count("*").alias("n"), F.sum("ges").alias("ges"))
    offices = fp.inputs.table("office_sites").groupBy(F.col("city").alias("ville_depart")).agg(F.min("site_code").alias("site_code"))
    return per_city.join(offices, "ville_depart", "left").groupBy("site_code", "pays_destination", "annee", "trimestre").agg(
        F.sum("n").alias("n_trips"), F.sum("ges").alias("total_ges"))


# -- data quality -------------------------------------------------------

def double_entry_suspects(fp: Footprint) -> DataFrame:
    """Trips of one person on one day with the same route and mode, and what they count too much if they are one trip."""
    same = ["id_personnel", "paris_date", "ville_depart", "ville_destination", "transport"]
    groups = fp.scored_trips.dropna(subset=same).groupBy(*same).agg(
        F.count("*").alias("n_trips"), (F.sum("ges") - F.max("ges")).alias("excess_ges"))
    return groups.filter("n_trips > 1")


def trip_correction_restatement(fp: Footprint) -> DataFrame:
    """Trips whose emissions would change if the latest delivery counted instead of the first.

    Only trips with valid rows on several delivery dates are cleaned and scored, once by all of their rows and once by
    those of the latest date.
    """
    dates = fp.trips_read.valid_rows.groupBy("id_mission").agg(
        F.min("file_date").alias("first"), F.max("file_date").alias("latest")).filter("first < latest")
    dates = stored(dates.select("id_mission", "latest"), "resent-ids")
    resent = stored(fp.inputs.trips.join(dates, "id_mission"), "resent")
    latest = resent.filter(file_date_from_path(F.col("source_file")) == F.col("latest"))

    def scores(raw: DataFrame) -> DataFrame:
        return score_trips(read_trips(fp.inputs, raw.drop("latest")).chosen, fp.inputs).rows

    corrected = scores(latest).select(
        "id_mission", F.col("file_date").alias("corrected_file_date"), F.col("ges").alias("corrected_ges"))
    loaded = scores(resent).select("id_mission", F.col("ges").alias("loaded_ges"))
    change = F.coalesce("corrected_ges", F.lit(0.0)) - F.coalesce("loaded_ges", F.lit(0.0))
    return loaded.join(corrected, "id_mission").filter(~F.col("loaded_ges").eqNullSafe(F.col("corrected_ges"))).select(
        "id_mission", "corrected_file_date", "loaded_ges", "corrected_ges", change.alias("change_ges"))


def _feeds(fp: Footprint) -> list[FeedRead]:
    return [fp.trips_read, fp.purchases_read]


def load_rejects_report(fp: Footprint) -> DataFrame:
    """Rows of each feed that did not reach a dimension, by reason."""
    parts = []
    for read in _feeds(fp):
        feed = read.spec.feed
        parts.append(read.parsed.filter(F.col("reason").isNotNull())
                     .groupBy(F.lit(feed).alias("feed"), "reason").agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(read.chosen.agg(F.sum(F.col("n_valid") - 1).alias("row_count"))
                     .select(F.lit(feed).alias("feed"), F.lit("duplicate").alias("reason"),
                             F.col("row_count").cast("long").alias("row_count")))
    for scored in (fp.trip_scoring, fp.purchase_scoring):
        feed = "trip" if scored.key == TRIPS.key else "purchase"
        parts.append(scored.rejects.groupBy(F.lit(feed).alias("feed"),
                                            F.col("reject_reason").alias("reason"))
                     .agg(F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("row_count") > 0)


def feed_file_inventory(fp: Footprint, start: str = "2024-04-29", end: str = "2024-12-31") -> DataFrame:
    """Delivered files by office, feed and date with their row counts, within [start, end]."""
    parts = []
    for read in _feeds(fp):
        parts.append(read.parsed.filter(F.col("file_date").between(F.lit(start).cast("date"),
                                                                   F.lit(end).cast("date")))
                     .groupBy("source_file", "site_code", "file_date")
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .withColumn("feed", F.lit(read.spec.feed)))
    return parts[0].unionByName(parts[1]).select("source_file", "feed", "site_code", "file_date",
                                                 "row_count")


def feed_quality_by_file(fp: Footprint) -> DataFrame:
    """Per delivered file: rows received, rejected for time, lost as duplicates, and kept."""
    parts = []
    for read in _feeds(fp):
        per_file = read.parsed.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected_count"))
        kept = read.chosen.groupBy("source_file").agg(F.count(F.lit(1)).alias("kept_count"))
        parts.append(per_file.join(kept, "source_file", "left").select(
            "source_file", F.lit(read.spec.feed).alias("feed"), "row_count", "rejected_count",
            (F.col("row_count") - F.col("rejected_count") - F.coalesce("kept_count", F.lit(0)))
            .alias("duplicate_count"),
            F.coalesce("kept_count", F.lit(0)).alias("kept_count")))
    return parts[0].unionByName(parts[1])


def duplicate_record_report(fp: Footprint) -> DataFrame:
    """Record ids delivered more than once: rows, distinct versions, files, and conflict flag.

    Ids are counted first, so that contents are compared for the repeated ones only.
    """
    parts = []
    for spec, raw in ((TRIPS, fp.inputs.trips), (PURCHASES, fp.inputs.purchases)):
        content = F.struct(*[F.col(c) for c in spec.columns])
        repeated = stored(raw.groupBy(F.col(spec.key).alias("repeated_id")).agg(F.count("*").alias("n"))
                          .filter("n > 1").select("repeated_id"), "repeated-ids")
        rows = raw.join(repeated, F.col(spec.key).eqNullSafe(F.col("repeated_id")), "left_semi")
        per_id = rows.groupBy(F.col(spec.key).alias("record_id")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(content).alias("n_versions"),
            F.count_distinct("source_file").alias("n_files"))
        parts.append(per_id.select(
            F.lit(spec.feed).alias("feed"), "record_id", "n_rows", "n_versions", "n_files",
            (F.col("n_versions") > 1).alias("conflicting")))
    return parts[0].unionByName(parts[1])


def late_row_report(fp: Footprint) -> DataFrame:
    """Rows filed days after their local date, by feed, office and delay (repeats included)."""
    parts = []
    for read in _feeds(fp):
        local = parse_wall_time(F.col(read.spec.time_column))
        lag = F.datediff(F.col("file_date"), F.to_date(local))
        parts.append(read.parsed.select(F.lit(read.spec.feed).alias("feed"), "site_code",
                                        lag.alias("lag_days"))
                     .filter(F.col("lag_days") >= 1)
                     .groupBy("feed", "site_code", "lag_days").agg(F.count(F.lit(1)).alias("row_count")))
    return parts[0].unionByName(parts[1])


def paris_time_conversion(fp: Footprint) -> DataFrame:
    """Each distinct (office, delivered time text) with its status and converted times."""
    status_names = {"malformed_time": "malformed", "nonexistent_time": "nonexistent",
                    "ambiguous_time": "ambiguous"}
    parts = [read.parsed.select("site_code", F.col(read.spec.time_column).alias("local_text"),
                                "reason", "local_time", "paris_time") for read in _feeds(fp)]
    rows = parts[0].unionByName(parts[1]).dropDuplicates(["site_code", "local_text"])
    status = F.coalesce(F.col("reason"), F.lit("valid"))
    for raw, name in status_names.items():
        status = F.when(F.col("reason") == raw, F.lit(name)).otherwise(status)
    return rows.select("site_code", "local_text", status.alias("status"), "local_time", "paris_time")


def unresolved_city_report(fp: Footprint) -> DataFrame:
    """Routes without a distance, the side(s) lacking coordinates and the trips affected."""
    routes = resolve_routes(trip_route_pairs(fp.trips), fp.inputs).filter(F.col("distance_km").isNull())
    missing = (F.when(F.col("departure_unresolved") & F.col("destination_unresolved"), F.lit("both"))
               .when(F.col("departure_unresolved"), F.lit("departure")).otherwise(F.lit("destination")))
    trips = fp.trips.withColumn("destination", route_destination(F.col("transport"),
                                                                 F.col("ville_destination")))
    same_city_ground = (F.col("transport").isNull() | (F.col("transport") != FLIGHT)) & \
        (F.col("ville_depart") == F.col("ville_destination"))
    counted = trips.filter(~F.coalesce(same_city_ground, F.lit(False))).groupBy(
        F.col("ville_depart").alias("departure"), "destination").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count(F.when(F.col("transport") == FLIGHT, F.lit(1))).alias("n_flights"))
    return (routes.select("departure", "destination", missing.alias("missing"))
            .join(counted, ["departure", "destination"], "left")
            .select("departure", "destination", "missing",
                    F.coalesce("n_trips", F.lit(0)).alias("n_trips"),
                    F.coalesce("n_flights", F.lit(0)).alias("n_flights")))


def catalogue_coverage_report(fp: Footprint) -> DataFrame:
    """Named models bought but missing from the catalogue, and whether only spacing or case hides a match."""
    catalogue = fp.inputs.table("impact_catalogue").select(F.col("modele").alias("cat_modele")).distinct()
    catalogue = fp.inputs.broadcast_if_bounded(catalogue, "impact_catalogue")
    named = fp.purchases.filter(~is_blank(F.col("modele")) & (F.col("modele") != DEFAULT_MODEL))
    missing = named.join(catalogue, named["modele"] == catalogue["cat_modele"], "left_anti")
    per = missing.groupBy("type", "modele").agg(F.count(F.lit(1)).alias("n_items"))
    stripped = F.regexp_replace(F.col("modele"), r"^\s+|\s+$", "")
    flagged = per.join(catalogue, stripped == catalogue["cat_modele"], "left")
    near = F.col("cat_modele").isNotNull() | (F.lower(stripped) == DEFAULT_MODEL.lower())
    return flagged.select("type", "modele", "n_items", near.alias("near_match"))


def label_harmonisation_audit(fp: Footprint) -> DataFrame:
    """Every raw role and purpose label received, its canonical label and how often it occurs."""
    labels = fp.inputs.table("label_map")
    parts = []
    for kind, raw, column, fallback in (("role", fp.inputs.roster, "fonction_personnel", None),
                                        ("purpose", fp.inputs.trips, "type_mission", OTHER_PURPOSE)):
        counts = raw.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
        mapping = fp.inputs.broadcast_if_bounded(label_map_of(labels, kind), "label_map")
        joined = counts.join(mapping, counts["label"].eqNullSafe(mapping["label"]), "left")
        canonical = F.col("canonical") if fallback is None else F.coalesce("canonical", F.lit(fallback))
        parts.append(joined.select(F.lit(kind).alias("kind"), counts["label"].alias("label"),
                                   canonical.alias("canonical"), "n_rows"))
    return parts[0].unionByName(parts[1])


def same_day_only(fp: Footprint) -> DataFrame:
    """Records the original loader kept: those whose Paris day equals their file's day."""
    parts = []
    for read in _feeds(fp):
        parts.append(read.chosen.filter(F.col("paris_date") == F.col("file_date")).select(
            F.lit(read.spec.feed).alias("feed"), F.col(read.spec.key).alias("record_id"),
            "paris_date", "site_code"))
    return parts[0].unionByName(parts[1])

