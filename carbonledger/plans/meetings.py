"""Where meetings that people flew to would have caused the least flight emissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.functions.emissions import FLIGHT, flight_kg
from carbonledger.operators.routes import resolve_routes, route_destination
from carbonledger.plans.model import Footprint

MEETING_PURPOSES = ("Réunion", "Rencontre entreprises")
EQUAL = 1e-9  # relative difference below which two sums are equal

MEETING = ["ville_destination", "paris_date", "type_mission"]


def meeting_place_savings(fp: Footprint) -> DataFrame:
    """Each meeting's flight emissions, and the office city where they would have been smallest.

    A meeting is two or more flights of known length to one city on one day for one of ``MEETING_PURPOSES``.  Travellers
    who start in the office city would not fly.  A city that someone can't be shown to reach, for want of a distance, is ruled out.
    Travellers with the same start are counted together, so the work grows with the routes of a meeting and not its size.
    """
    flights = fp.scored_trips.filter((F.col("transport") == FLIGHT) & F.col("distance_known") & F.col("type_mission").isin(*MEETING_PURPOSES))
    groups = flights.groupBy(*MEETING, "ville_depart", "round_trip").agg(F.count("*").alias("n"), F.sum("ges").alias("ges"))
    meetings = groups.groupBy(*MEETING).agg(F.sum("n").alias("n_trips"), F.sum("ges").alias("actual_ges")).filter("n_trips > 1")

    starts = fp.inputs.trips.filter(F.col("transport") == FLIGHT).select(F.col("ville_depart").alias("departure")).distinct()
    options = starts.join(fp.office_cities).withColumn("destination", route_destination(F.lit(FLIGHT), F.col("city")))
    lengths = resolve_routes(options.select("departure", "destination").distinct(), fp.inputs)
    options = options.join(lengths, ["departure", "destination"]).select(F.col("departure").alias("ville_depart"), "city", "distance_km")
    flown = F.when(F.col("distance_km").isNotNull(), flight_kg(F.col("distance_km"), F.col("round_trip")) / 1000)
    each = F.when(F.col("ville_depart") == F.col("city"), 0.0).otherwise(flown)
    sums = (groups.join(options, "ville_depart").withColumn("each", each).groupBy(*MEETING, "city")
            .agg(F.sum(F.col("n") * F.col("each")).alias("ges"), F.bool_and(F.col("each").isNotNull()).alias("reachable"))
            .filter("reachable"))
    least = sums.groupBy(*MEETING).agg(F.min("ges").alias("least"))
    best = (sums.join(least, MEETING).filter(F.col("ges") <= F.col("least") * (1 + EQUAL))
            .groupBy(*MEETING).agg(F.min(F.struct("city", "ges")).alias("best")))
    return meetings.join(best, MEETING, "left").select(
        *MEETING, "n_trips", "actual_ges", F.col("best.city").alias("best_city"), F.col("best.ges").alias("best_ges"))
