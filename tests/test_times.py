"""Office wall times: parsing, DST gaps and overlaps, conversion to Paris time."""

import datetime as dt

from pyspark.sql import functions as F

from carbonledger.functions.timeparse import (
    parse_wall_time, to_reporting_zone, utc_instant, wall_time_status)

CASES = [
    ("2024-07-31 23:30:00", "America/Los_Angeles", None, dt.datetime(2024, 8, 1, 8, 30)),
    ("2024-09-01 03:15:00", "Asia/Shanghai", None, dt.datetime(2024, 8, 31, 21, 15)),
    ("2024-04-07 01:45:00", "Australia/Lord_Howe", "ambiguous_time", None),
    ("2024-07-01 12:00:00\n", "Europe/Paris", "malformed_time", None),
    ("2024-10-27 02:30:00", "Europe/Paris", "ambiguous_time", None),
    ("2024-03-31 02:30:00", "Europe/Paris", "nonexistent_time", None),
    ("2024-11-03 01:30:00", "America/New_York", "ambiguous_time", None),
    ("2024-03-10 02:30:00", "America/New_York", "nonexistent_time", None),
    ("2024-10-27 01:30:00", "Europe/London", "ambiguous_time", None),
    ("2024-02-30 10:00:00", "Europe/Paris", "malformed_time", None),
    ("2024-05-07 24:10:00", "Europe/Paris", "malformed_time", None),
    ("2024-05-07T14:29:50", "Europe/Paris", "malformed_time", None),
    ("07/05/2024 14:29", "Europe/Paris", "malformed_time", None),
    (" ", "Europe/Paris", "malformed_time", None),
    (None, "Europe/Paris", "malformed_time", None),
    ("2024-07-01 12:00:00", "UTC", None, dt.datetime(2024, 7, 1, 14, 0, 0)),
]


def test_classification_and_conversion(spark):
    df = spark.createDataFrame([c[:2] for c in CASES], "t string, zone string")
    local = parse_wall_time(F.col("t"))
    u = utc_instant(local, F.col("zone"))
    status = wall_time_status(local, F.col("zone"), u)
    out = df.select(status.alias("status"),
                    F.when(status.isNull(), to_reporting_zone(u)).alias("paris")).collect()
    for case, row in zip(CASES, out):
        assert (row.status, row.paris) == (case[2], case[3]), case


def test_session_zone_does_not_matter(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        df = spark.createDataFrame([("2024-03-31 02:30:00",)], "t string")
        assert df.select(parse_wall_time(F.col("t")).alias("x")).first().x == dt.datetime(2024, 3, 31, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
