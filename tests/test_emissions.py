"""Trip formulas at every band edge, against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from carbonledger.functions.emissions import trip_kg

CASES = [
    # transport, distance km, round trip, tonnes
    ("Avion", 0.0, True, 0.049134),
    ("Avion", 904.0, False, 0.2583414),
    ("Avion", 905.0, False, 0.1875),
    ("Avion", 3404.0, False, 0.6560625),
    ("Avion", 3405.0, False, 0.532),
    ("Avion", None, True, 0.0),
    ("Taxi", 5.0, False, 0.0025872),
    ("Transports en commun", 5.0, True, 0.000689333),
    ("Train", 5.0, False, 0.000108),
    ("Train", 199.0, False, 0.0042984),
    ("Train", 200.0, False, 0.000792),
]


def test_trip_formulas(spark):
    df = spark.createDataFrame(CASES, "transport string, d double, r boolean, expected double")
    out = df.select("expected", (trip_kg(F.col("transport"), F.col("d"), F.col("r")) / 1000).alias("t"))
    for row in out.collect():
        assert row.t == pytest.approx(row.expected, rel=1e-6, abs=1e-12)


def test_unknown_mode_scores_nothing(spark):
    df = spark.createDataFrame([("Vélo", 10.0, True), ("avion", 10.0, True), (None, 1.0, False)],
                               "transport string, d double, r boolean")
    assert [r.kg for r in df.select(trip_kg(F.col("transport"), F.col("d"), F.col("r")).alias("kg"))
            .collect()] == [None, None, None]
