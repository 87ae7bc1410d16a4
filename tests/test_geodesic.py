"""WGS-84 distances against a plain-Python statement of the same formula."""

import math

import pytest
from pyspark.sql import functions as F

from carbonledger.functions.geodesic import geodesic_km

A, FLAT = 6378137.0, 1 / 298.257223563
B = A * (1 - FLAT)


def vincenty_km(lat1, lon1, lat2, lon2):
    """Brute-force loop of Vincenty's inverse formula, for comparison."""
    big_l = math.radians(lon2 - lon1)
    u1, u2 = (math.atan((1 - FLAT) * math.tan(math.radians(x))) for x in (lat1, lat2))
    lam = big_l
    for _ in range(1000):
        ss = math.hypot(math.cos(u2) * math.sin(lam),
                        math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(lam))
        if ss == 0:
            return 0.0
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(lam)
        sig = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * math.sin(lam) / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * math.sin(u1) * math.sin(u2) / c2a if c2a else 0.0
        c = FLAT / 16 * c2a * (4 + FLAT * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - c) * FLAT * sa * (sig + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    u_sq = c2a * (A * A - B * B) / (B * B)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = big_b * ss * (c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m)
                                          - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return B * big_a * (sig - ds) / 1000


POINTS = [
    (48.8566, 2.3522, 51.5074, -0.1278),      # Paris - London
    (31.2304, 121.4737, -34.6037, -58.3816),  # Shanghai - Buenos Aires, nearly antipodal
    (39.9042, 116.4074, -34.6037, -58.3816),
    (40.7128, -74.006, 1.3521, 103.8198),
    (0.0, 0.0, 0.0, 90.0),                    # along the equator
    (10.0, 20.0, 10.0, 20.0),                 # identical points
    (-33.8688, 151.2093, 49.4179, 2.8261),
]


def test_matches_reference_loop(spark):
    df = spark.createDataFrame(POINTS, "a double, b double, c double, d double")
    got = df.select(geodesic_km(*(F.col(c) for c in "abcd")).alias("km"),
                    geodesic_km(*(F.col(c) for c in "cdab")).alias("back")).collect()
    for p, row in zip(POINTS, got):
        expected = vincenty_km(*p)
        assert row.km == pytest.approx(expected, rel=1e-9, abs=1e-9)
        assert row.back == pytest.approx(row.km, rel=1e-9, abs=1e-9)


def test_known_distance(spark):
    # Quarter of the equator on WGS-84 is a * pi / 2.
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0)], "a double, b double, c double, d double")
    km = df.select(geodesic_km(*(F.col(c) for c in "abcd")).alias("km")).first().km
    assert km == pytest.approx(A * math.pi / 2 / 1000, rel=1e-9)


def test_near_and_exact_antipodes(spark):
    # Half a meridian is the shortest way between exact antipodes.
    known = [((0.0, 0.0, 0.5, 179.5), 19936.2886), ((0.0, 0.0, 0.5, 179.7), 19944.1274), ((0.0, 0.0, 0.0, 180.0), 20003.9315),
             ((30.0, 0.0, -30.0, 180.0), 20003.9315), ((90.0, 0.0, -90.0, 50.0), 20003.9315),
             ((0.0, 170.0, 0.0, -170.0), A * math.radians(20) / 1000)]
    df = spark.createDataFrame([p for p, _ in known], "a double, b double, c double, d double")
    got = df.select(geodesic_km(*(F.col(c) for c in "abcd")).alias("km")).collect()
    assert [r.km for r in got] == pytest.approx([km for _, km in known], rel=1e-8)
