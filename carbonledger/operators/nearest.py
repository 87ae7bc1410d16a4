"""Nearest places on the Earth, found on a grid.

Places become points of a unit sphere, which lies in nested grids of cubes: one cube at level 0, and eight in
each cube at every further level.  In space, neither the date line nor the poles are borders.  For each place,

1. the smallest cube that it shares with a target gives a first target, and so the farthest that the nearest can be;
2. the at most eight cubes within that reach hold all targets that can be nearest;
3. exact distances decide among those that the sphere cannot tell apart.

Both steps are joins on the cubes, so places are never compared with far-away targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.functions.geodesic import geodesic_km_of

LEVELS = 20  # cubes of the last level have edges of about 25 m
EDGE = 4.0  # of the cube at level 0, in radii of the Earth
FLATTENING = 1.011  # the ellipsoid's smallest and largest radius of curvature differ by 1.02 %
SLACK = 1e-9  # radii of the Earth, 6 mm
SAME_KM = 1e-6  # distances that differ by less are equal

_AXES = ("x", "y", "z")


def _points(places: DataFrame, name: str) -> DataFrame:
    """``places`` (city, latitude, longitude) as points: ``name``, lat, lon, x, y and z."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.select(F.col("city").alias(name), F.col("latitude").alias(f"{name}_lat"), F.col("longitude").alias(f"{name}_lon"),
                         (F.cos(lat) * F.cos(lon)).alias(f"{name}_x"), (F.cos(lat) * F.sin(lon)).alias(f"{name}_y"),
                         F.sin(lat).alias(f"{name}_z"))


def _cube(value: Column, level: Column) -> Column:
    return F.floor((value + 1.5) * F.pow(F.lit(2.0), level) / EDGE)


def _in_cubes(points: DataFrame, name: str) -> DataFrame:
    """Each point once for every level, with its cube there."""
    leveled = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    return leveled.withColumns({f"cube_{a}": _cube(F.col(f"{name}_{a}"), F.col("level")) for a in _AXES})


def _apart() -> Column:
    """The straight distance between place and target, in radii."""
    return F.sqrt(sum(F.pow(F.col(f"place_{a}") - F.col(f"target_{a}"), 2) for a in _AXES))


def nearest_places(places: DataFrame, targets: DataFrame) -> DataFrame:
    """The nearest of ``targets`` to each of ``places``, both with city, latitude and longitude, and their geodesic distance.

    Cities must be unique and all coordinates known.  Returns city, nearest_city and distance_km.  Among targets that are
    equally far to the millimetre, the first name counts.  Without any target, there are no rows.
    """
    cube = ["level", *(f"cube_{a}" for a in _AXES)]
    here, there = _points(places, "place"), _in_cubes(_points(targets, "target"), "target")
    target = F.struct(*(c for c in there.columns if c.startswith("target")))
    samples = there.groupBy(*cube).agg(F.min(target).alias("t"))
    first = (_in_cubes(here, "place").join(samples, cube).groupBy(*here.columns).agg(F.max_by("t", "level").alias("t"))
             .select(*here.columns, "t.*").withColumn("reach", _apart() * FLATTENING + SLACK).select(*here.columns, "reach"))

    level = F.least(F.lit(LEVELS), F.greatest(F.lit(0), F.floor(F.log2(EDGE / 2 / F.col("reach"))))).cast("int")
    search = first.withColumn("level", level)
    for a in _AXES:
        ends = (_cube(F.col(f"place_{a}") + side * F.col("reach"), F.col("level")) for side in (-1, 1))
        search = search.withColumn(f"cube_{a}", F.explode(F.sequence(*ends)))
    near = search.join(there, cube).withColumn("apart", _apart()).filter("apart <= reach")
    closest = near.groupBy("place").agg(F.min("apart").alias("closest"))
    close = near.join(closest, "place").filter(F.col("apart") <= F.col("closest") * FLATTENING + SLACK)
    measured = close.select("place", "target", geodesic_km_of("place_lat", "place_lon", "target_lat", "target_lon").alias("km"))
    best = measured.groupBy("place").agg(F.min("km").alias("least"))
    return (measured.join(best, "place").filter(F.col("km") < F.col("least") + SAME_KM)
            .groupBy(F.col("place").alias("city")).agg(F.min(F.struct("target", "km")).alias("t"))
            .select("city", F.col("t.target").alias("nearest_city"), F.col("t.km").alias("distance_km")))
