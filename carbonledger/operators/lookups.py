"""Derived lookups: harmonisation maps, office zones, first coordinates, stored routes, catalogue keys.

Each derived lookup is at most as large as the fixed table it comes from; the
caller decides (through ``Inputs.broadcast_if_bounded``) whether to broadcast it.
Where a table may list a key twice, the line with the smallest ``line_no`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MODEL = "modèle par défaut"


def label_map_of(label_map: DataFrame, kind: str) -> DataFrame:
    """Exact label -> canonical label for one kind ('role' or 'purpose'); copies collapse."""
    return (label_map.filter(F.col("kind") == kind)
            .groupBy("label").agg(F.min("canonical").alias("canonical")))


def office_zones(office_sites: DataFrame) -> DataFrame:
    """site_code -> IANA zone of the office."""
    return office_sites.groupBy("site_code").agg(F.min("zone").alias("zone"))


def first_coordinates(city_coordinates: DataFrame) -> DataFrame:
    """city -> (latitude, longitude) of its first line, kept only when both are present."""
    first = (city_coordinates
             .groupBy("city")
             .agg(F.min_by(F.struct("latitude", "longitude"), F.col("line_no")).alias("p")))
    return (first.select("city", F.col("p.latitude").alias("latitude"),
                         F.col("p.longitude").alias("longitude"))
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def stored_route_distances(known_routes: DataFrame) -> DataFrame:
    """Ordered (departure, destination) -> stored distance, valid in both directions.

    A pair stored twice (in either direction) takes its smallest line_no.
    """
    both_ways = known_routes.select(
        F.explode(F.array(
            F.struct(F.col("departure").alias("a"), F.col("destination").alias("b")),
            F.struct(F.col("destination").alias("a"), F.col("departure").alias("b")),
        )).alias("pair"), "line_no", "distance_km")
    return (both_ways.groupBy(F.col("pair.a").alias("departure"), F.col("pair.b").alias("destination"))
            .agg(F.min_by("distance_km", "line_no").alias("stored_km")))


def catalogue_keys(impact_catalogue: DataFrame) -> DataFrame:
    """One lookup for both catalogue rules, keyed by (match_rule, match_key).

    'model' rows map a model name (whatever its type) to the impact of its first
    line; 'type_default' rows map a type to the first line of its default model.
    """
    by_model = (impact_catalogue.groupBy(F.col("modele").alias("match_key"))
                .agg(F.min_by("impact", "line_no").alias("impact_kg"))
                .withColumn("match_rule", F.lit("model")))
    by_type = (impact_catalogue.filter(F.col("modele") == DEFAULT_MODEL)
               .groupBy(F.col("type").alias("match_key"))
               .agg(F.min_by("impact", "line_no").alias("impact_kg"))
               .withColumn("match_rule", F.lit("type_default")))
    return by_model.unionByName(by_type)


def catalogue_mean(impact_catalogue: DataFrame):
    """Mean impact over every catalogue line, as a scalar column."""
    return impact_catalogue.agg(F.avg("impact")).scalar()
