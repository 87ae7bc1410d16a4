"""Ellipsoidal (WGS-84) distance as a Spark column expression.

Vincenty's inverse formula (T. Vincenty, Survey Review 23(176), 1975) iterates
the longitude on the auxiliary sphere until it settles.  The iteration is an
``aggregate`` over a ``sequence``, so it runs inside Spark on each row of a
(small) table of distinct city pairs; no Python runs per row.

Each iteration is split into phases that each compute a few quantities
from the accumulator's fields.  Every phase is then a small expression over
lambda variables, which keeps the plan small for the optimizer; written as
one step, the shared sub-terms would be copied into each other many times.

The longitude sought lies between the points' own difference and half a turn.  Each
iteration narrows that bracket.  Near antipodes the formula's next value leaves the
bracket or settles slowly; the bracket is halved instead, which always ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

TOLERANCE = 1e-12
NARROW = 1e-15  # radians; a bracket of half a turn is narrower after HALVINGS steps
FREE_STEPS = 15  # before halving
HALVINGS = 52
NUDGE = 1e-9  # radians, 6 mm; exact mirror points have no single direction between them
_PHASES = 6


def _lit(x: float) -> Column:
    return F.lit(float(x))


def _start(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    f = _lit(WGS84_F)
    turn = F.abs(lon2 - lon1) % 360
    apart = F.least(turn, 360 - turn)
    big_l = F.radians(apart)
    u1 = F.atan((1 - f) * F.tan(F.radians(lat1)))
    mirrored = F.atan((1 - f) * F.tan(F.radians(lat2)))
    u2 = mirrored + F.when((apart > 179) & (F.abs(u1 + mirrored) < NUDGE), _lit(NUDGE)).otherwise(_lit(0.0))
    zero = _lit(0.0)
    return F.struct(
        big_l.alias("big_l"), big_l.alias("lam"), big_l.alias("next"),
        big_l.alias("low"), F.lit(math.pi).alias("high"),
        F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"),
        F.sin(u2).alias("su2"), F.cos(u2).alias("cu2"),
        zero.alias("ss"), zero.alias("cs"), zero.alias("sig"), zero.alias("sa"),
        zero.alias("c2a"), zero.alias("c2m"),
        F.lit(False).alias("done"),
    )


def _step(acc: Column, i: Column) -> Column:
    f = _lit(WGS84_F)
    lam, su1, cu1, su2, cu2 = acc["lam"], acc["su1"], acc["cu1"], acc["su2"], acc["cu2"]
    ss, cs, sig, sa, c2a, c2m = acc["ss"], acc["cs"], acc["sig"], acc["sa"], acc["c2a"], acc["c2m"]
    phase = i % _PHASES
    # Phase 0: sine and cosine of the angular distance for the current lambda.
    sines = acc.withField(
        "ss", F.sqrt(F.pow(cu2 * F.sin(lam), 2) + F.pow(cu1 * su2 - su1 * cu2 * F.cos(lam), 2))
    ).withField("cs", su1 * su2 + cu1 * cu2 * F.cos(lam))
    # Phase 1: angular distance and azimuth of the geodesic at the equator.
    angles = acc.withField("sig", F.atan2(ss, cs)).withField(
        "sa", F.when(ss == 0, _lit(0.0)).otherwise(cu1 * cu2 * F.sin(lam) / ss))
    # Phase 2: cos^2(alpha) and cos(2 sigma_m).
    cosines = acc.withField("c2a", 1 - sa * sa).withField(
        "c2m", F.when(sa * sa == 1, _lit(0.0)).otherwise(cs - 2 * su1 * su2 / (1 - sa * sa)))
    # Phase 3: what the formula gives for the next lambda.
    c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
    following = acc.withField(
        "next", acc["big_l"] + (1 - c) * f * sa * (sig + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m))))
    # Phase 4: on which side the solution lies, and whether it has settled.
    new, low, high = acc["next"], acc["low"], acc["high"]
    narrowed = acc.withField("low", F.when(new > lam, lam).otherwise(low)).withField(
        "high", F.when(new > lam, high).otherwise(lam)).withField(
        "done", (ss == 0) | (F.abs(new - lam) < _lit(TOLERANCE)) | (high - low < _lit(NARROW)))
    # Phase 5: go on from there, or from the middle of the bracket.
    moved = acc.withField("lam", F.when((i < FREE_STEPS * _PHASES) & (new > low) & (new < high), new)
                          .otherwise((low + high) / 2))
    update = (F.when(phase == 0, sines).when(phase == 1, angles).when(phase == 2, cosines)
              .when(phase == 3, following).when(phase == 4, narrowed).otherwise(moved))
    return F.when(acc["done"], acc).otherwise(update)


def _distance_km(acc: Column) -> Column:
    a, b = _lit(WGS84_A), _lit(WGS84_B)
    ss, cs, sig, c2a, c2m = acc["ss"], acc["cs"], acc["sig"], acc["c2a"], acc["c2m"]
    u_sq = c2a * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    delta_sigma = big_b * ss * (c2m + big_b / 4 * (
        cs * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return F.when(ss == 0, _lit(0.0)).otherwise(b * big_a * (sig - delta_sigma) / 1000.0)


def geodesic_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Shortest WGS-84 distance in km between two points given in degrees; 0 for identical points."""
    steps = F.sequence(F.lit(0), F.lit((FREE_STEPS + HALVINGS) * _PHASES - 1))
    return F.aggregate(steps, _start(lat1, lon1, lat2, lon2), _step, _distance_km)


# Built expressions by (SparkContext, column names).  Assembling the iteration
# takes a few hundred calls into the JVM; a Column is an unresolved
# expression, so one built for given column names serves every plan.
_built: dict[tuple, Column] = {}


def geodesic_km_of(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """``geodesic_km`` over four named columns, built once per Spark context."""
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), lat1, lon1, lat2, lon2)
    if key not in _built:
        _built[key] = geodesic_km(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2))
    return _built[key]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0088) -> Column:
    """Great-circle distance on a sphere of mean Earth radius (a cheap estimate)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * _lit(radius_km) * F.asin(F.least(_lit(1.0), F.sqrt(h)))
