"""Route distances: stored distances first, else the geodesic between known coordinates.

Distances are resolved once per distinct (departure, destination) pair, never
per trip: the pairs are aggregated (map-side combined, so a popular route
costs one row per task), joined to the broadcast lookups, and the geodesic is
computed on that small table only.  City text is matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.functions.emissions import FLIGHT
from carbonledger.functions.geodesic import geodesic_km_of
from carbonledger.operators.lookups import first_coordinates, stored_route_distances
from carbonledger.sources.tables import Inputs

# Cities without an airport and the airport city a flight there lands at.
AIRPORT_SUBSTITUTES = {"Compiègne": "Paris"}

ROUTE_COLUMNS = ["departure", "destination", "distance_km", "source"]


def route_destination(transport: Column, destination: Column,
                      substitutes: dict[str, str] | None = None) -> Column:
    """The destination a trip's distance is measured to: flights land at the substitute city."""
    substitutes = AIRPORT_SUBSTITUTES if substitutes is None else substitutes
    out = destination
    for city, airport in substitutes.items():
        out = F.when((transport == FLIGHT) & (destination == city), F.lit(airport)).otherwise(out)
    return out


def trip_route_pairs(trips: DataFrame, substitutes: dict[str, str] | None = None) -> DataFrame:
    """Distinct (departure, destination) pairs of trips, both cities non-NULL."""
    return (trips.select(F.col("ville_depart").alias("departure"),
                         route_destination(F.col("transport"), F.col("ville_destination"),
                                           substitutes).alias("destination"))
            .filter(F.col("departure").isNotNull() & F.col("destination").isNotNull())
            .distinct())


def resolve_routes(pairs: DataFrame, inputs: Inputs) -> DataFrame:
    """Distance and source ('route' or 'coordinates') of each pair; both NULL when unknown."""
    stored = inputs.broadcast_if_bounded(stored_route_distances(inputs.small("known_routes")),
                                         "known_routes")
    coords = inputs.broadcast_if_bounded(first_coordinates(inputs.small("city_coordinates")),
                                         "city_coordinates")
    c1 = coords.select(F.col("city").alias("departure"), F.col("latitude").alias("lat1"),
                       F.col("longitude").alias("lon1"))
    c2 = coords.select(F.col("city").alias("destination"), F.col("latitude").alias("lat2"),
                       F.col("longitude").alias("lon2"))
    joined = (pairs.join(stored, ["departure", "destination"], "left")
              .join(c1, "departure", "left")
              .join(c2, "destination", "left"))
    have_coords = F.col("lat1").isNotNull() & F.col("lat2").isNotNull()
    geo = F.when(F.col("stored_km").isNull() & have_coords,
                 geodesic_km_of("lat1", "lon1", "lat2", "lon2"))
    return joined.select(
        "departure", "destination",
        F.coalesce(F.col("stored_km"), geo).alias("distance_km"),
        F.when(F.col("stored_km").isNotNull(), F.lit("route"))
         .when(have_coords, F.lit("coordinates")).alias("source"),
        F.col("lat1").isNull().alias("departure_unresolved"),
        F.col("lat2").isNull().alias("destination_unresolved"),
    )


def build_routes(valid_trips: DataFrame, inputs: Inputs,
                 substitutes: dict[str, str] | None = None) -> DataFrame:
    """The route table the valid trips need: one row per distinct pair."""
    return resolve_routes(trip_route_pairs(valid_trips, substitutes), inputs).select(*ROUTE_COLUMNS)


def city_distance_matrix(inputs: Inputs) -> DataFrame:
    """Geodesic distance between every ordered pair of different cities with coordinates.

    The output is all pairs by definition, so its size is the square of the
    coordinates lookup; it is meant for that fixed, small table.
    """
    coords = first_coordinates(inputs.small("city_coordinates"))
    a = coords.select(F.col("city").alias("city_a"), F.col("latitude").alias("lat1"),
                      F.col("longitude").alias("lon1"))
    b = inputs.broadcast_if_bounded(
        coords.select(F.col("city").alias("city_b"), F.col("latitude").alias("lat2"),
                      F.col("longitude").alias("lon2")), "city_coordinates")
    pairs = a.join(b, F.col("city_a") != F.col("city_b"), "inner")
    return pairs.select("city_a", "city_b",
                        geodesic_km_of("lat1", "lon1", "lat2", "lon2").alias("distance_km"))
