"""Emission scoring of trips and IT purchases.

Trips join the resolved route table on (origin, measured destination); the
route table has one row per distinct pair, so Spark can broadcast it once its
measured size is known (AQE) and the trips never shuffle for it.  Purchases
join one broadcast catalogue lookup on a single (rule, key) pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.functions.emissions import (
    DEFAULT_FACTORS, FLIGHT, GROUND_MODES, TRAIN, TripFactors, ground_distance, train_kg, trip_kg)
from carbonledger.functions.text import is_blank
from carbonledger.operators.lookups import DEFAULT_MODEL, catalogue_keys, catalogue_mean
from carbonledger.operators.routes import (
    AIRPORT_SUBSTITUTES, resolve_routes, route_destination, trip_route_pairs)
from carbonledger.sources.tables import Inputs

UNKNOWN_MODE = "unknown_mode"
UNKNOWN_DISTANCE = "unknown_distance"
UNKNOWN_MODEL = "unknown_model"

TRIP_SCORE_COLUMNS = [
    "id_mission", "id_personnel", "paris_date", "type_mission", "ville_depart", "pays_depart",
    "ville_destination", "pays_destination", "transport", "round_trip", "distance_km",
    "distance_known", "ges",
]
PURCHASE_SCORE_COLUMNS = [
    "id_materielinfo", "id_personnel", "paris_date", "type", "modele", "impact_kg", "rule", "ges",
]


@dataclass
class Scored:
    """Trips or items with emissions, every input row either scored or rejected."""

    rows: DataFrame      # every input row, with ges (NULL when rejected) and reject_reason
    key: str

    @property
    def scored(self) -> DataFrame:
        return self.rows.filter(F.col("reject_reason").isNull())

    @property
    def rejects(self) -> DataFrame:
        return self.rows.filter(F.col("reject_reason").isNotNull())


def score_trips(trips: DataFrame, inputs: Inputs, route_source: DataFrame | None = None,
                factors: TripFactors = DEFAULT_FACTORS,
                substitutes: dict[str, str] | None = None) -> Scored:
    """Score clean trips (one row per id) in tonnes of CO2e.

    ``route_source`` is any frame of trips whose pairs cover ``trips`` (by
    default ``trips`` itself).  Passing the raw feed lets the route table be
    computed beside, not after, the version choice, so its size is known
    before the big side is planned.
    """
    substitutes = AIRPORT_SUBSTITUTES if substitutes is None else substitutes
    pairs = trip_route_pairs(trips if route_source is None else route_source, substitutes)
    routes = resolve_routes(pairs, inputs).select(
        F.col("departure").alias("route_departure"), F.col("destination").alias("route_destination"),
        F.col("distance_km").alias("route_km"))
    keyed = trips.withColumn("route_to", route_destination(F.col("transport"),
                                                           F.col("ville_destination"), substitutes))
    joined = (keyed.join(routes, (F.col("ville_depart") == F.col("route_departure"))
                         & (F.col("route_to") == F.col("route_destination")), "left")
              .drop("route_departure", "route_destination", "route_to"))
    transport = F.col("transport")
    is_flight = transport == FLIGHT
    is_ground = transport.isin(*GROUND_MODES)
    distance = F.when(is_flight, F.col("route_km")).when(
        is_ground, ground_distance(F.col("route_km"), F.col("ville_depart"),
                                   F.col("ville_destination"), factors))
    reason = (F.when(~is_flight & ~is_ground | transport.isNull(), F.lit(UNKNOWN_MODE))
              .when(is_ground & F.col("distance_km").isNull(), F.lit(UNKNOWN_DISTANCE)))
    scored = (joined.withColumn("distance_km", distance)
              .withColumn("distance_known", F.col("distance_km").isNotNull())
              .withColumn("reject_reason", reason)
              .withColumn("ges", F.when(F.col("reject_reason").isNull(),
                                        trip_kg(transport, F.col("distance_km"),
                                                F.col("round_trip"), factors) / 1000.0))
              .drop("route_km"))
    return Scored(scored, "id_mission")


def train_leg_ges(distance_km, round_trip, factors: TripFactors = DEFAULT_FACTORS):
    """Tonnes for a train leg of ``distance_km`` (NULL if unknown)."""
    return train_kg(distance_km, round_trip, factors) / 1000.0


def score_purchases(items: DataFrame, inputs: Inputs) -> Scored:
    """Score clean purchases (one row per id) by the catalogue rules.

    A blank model or the exact default sentinel takes the type's default line,
    else the catalogue mean; a named model takes its first line under any type
    and is rejected when the catalogue lacks it.
    """
    catalogue = inputs.small("impact_catalogue")
    keys = inputs.broadcast_if_bounded(catalogue_keys(catalogue), "impact_catalogue")
    named = ~is_blank(F.col("modele")) & (F.col("modele") != DEFAULT_MODEL)
    keyed = items.withColumns({
        "match_rule": F.when(named, F.lit("model")).otherwise(F.lit("type_default")),
        "match_key": F.when(named, F.col("modele")).otherwise(F.col("type")),
    })
    joined = keyed.join(keys, ["match_rule", "match_key"], "left")
    rule = (F.when(F.col("match_rule") == "model",
                   F.when(F.col("impact_kg").isNotNull(), F.lit("model")))
            .when(F.col("impact_kg").isNotNull(), F.lit("type_default"))
            .otherwise(F.lit("catalogue_mean")))
    impact = F.when(F.col("match_rule") == "model", F.col("impact_kg")) \
        .otherwise(F.coalesce(F.col("impact_kg"), catalogue_mean(catalogue)))
    out = (joined.withColumn("rule", rule)
           .withColumn("impact_kg", impact)
           .withColumn("reject_reason", F.when(F.col("rule").isNull(), F.lit(UNKNOWN_MODEL)))
           .withColumn("ges", F.col("impact_kg") / 1000.0)
           .drop("match_rule", "match_key"))
    return Scored(out, "id_materielinfo")


def transfer_leg(scored_trips: DataFrame, inputs: Inputs,
                 substitutes: dict[str, str] | None = None,
                 factors: TripFactors = DEFAULT_FACTORS) -> DataFrame:
    """Flights to a city without an airport, with the rail leg from the substitute airport city.

    ``flight_ges`` is the scored flight to the airport city; ``rail_ges`` is the
    train formula over (city, airport city), NULL when that distance is unknown.
    """
    substitutes = AIRPORT_SUBSTITUTES if substitutes is None else substitutes
    spark = inputs.spark
    legs = spark.createDataFrame([(c, a) for c, a in substitutes.items()],
                                 "departure string, destination string")
    leg_km = resolve_routes(legs, inputs).select(
        F.col("departure").alias("ville_destination"), F.col("distance_km").alias("leg_km"))
    flights = scored_trips.filter((F.col("transport") == FLIGHT)
                                  & F.col("ville_destination").isin(*substitutes.keys()))
    out = flights.join(F.broadcast(leg_km), "ville_destination", "left")
    rail = train_leg_ges(F.col("leg_km"), F.col("round_trip"), factors)
    return out.select("id_mission", F.col("ges").alias("flight_ges"), rail.alias("rail_ges"),
                      (F.col("ges") + F.coalesce(rail, F.lit(0.0))).alias("ges"))


__all__ = ["score_trips", "score_purchases", "transfer_leg", "Scored", "TRAIN"]
