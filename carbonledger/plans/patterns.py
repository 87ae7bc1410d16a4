"""Patterns in the trips over time: journeys made of consecutive trips, and days unlike others of their weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carbonledger.plans.model import Footprint
from carbonledger.session import stored

USUAL = 3.5  # robust scores up to this are no news
NORMAL = 0.6745  # makes the median deviation of normally distributed values comparable to their standard deviation


def employee_journeys(fp: Footprint, max_gap_hours: int = 48) -> DataFrame:
    """Each employee's trips joined into journeys: a trip starts a new one after a gap of more than ``max_gap_hours``.

    A trip without an employee is a journey of its own.  Trips are ordered within each employee and month, and only one
    row for each month is carried on to the next, so an employee with very many trips is split over tasks.
    """
    trips = stored(fp.scored_trips.select("id_personnel", "id_mission", "paris_time", "ges",
                                          F.trunc("paris_time", "month").alias("month")), "journeys")
    known = trips.filter("id_personnel IS NOT NULL")
    in_month = Window.partitionBy("id_personnel", "month").orderBy("paris_time", "id_mission")
    by_month = Window.partitionBy("id_personnel").orderBy("month")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)

    ends = known.groupBy("id_personnel", "month").agg(F.max("paris_time").alias("end"))
    ends = ends.select("id_personnel", "month", F.lag("end").over(by_month).alias("month_before"))
    before = F.coalesce(F.lag("paris_time").over(in_month), F.col("month_before"))
    new = before.isNull() | (F.col("paris_time") > before + F.expr(f"INTERVAL {int(max_gap_hours)} HOURS"))
    trip = F.struct("paris_time", "id_mission")
    marked = known.join(ends, ["id_personnel", "month"]).withColumn("new", new).withColumn("start", F.when(F.col("new"), trip))
    begun = marked.groupBy("id_personnel", "month").agg(F.max("start").alias("latest"))
    begun = begun.select("id_personnel", "month", F.last("latest", ignorenulls=True).over(earlier).alias("going_on"))
    placed = marked.withColumn("own", F.last("start", ignorenulls=True).over(in_month)).join(begun, ["id_personnel", "month"])
    journeys = placed.withColumn("first", F.coalesce("own", "going_on")).unionByName(
        trips.filter("id_personnel IS NULL").withColumn("first", trip), allowMissingColumns=True)
    return (journeys.groupBy("id_personnel", "first")
            .agg(F.max("paris_time").alias("end_time"), F.count("*").alias("n_trips"), F.sum("ges").alias("total_ges"))
            .select(F.col("first.id_mission").alias("first_mission"), "id_personnel", F.col("first.paris_time").alias("start_time"),
                    "end_time", "n_trips", "total_ges"))


def unusual_office_days(fp: Footprint) -> DataFrame:
    """Days on which the trips filed by an office emitted far more or less than is usual there on that weekday.

    Every office has a value for every day between the first and the last delivery, 0 without trips.  The score compares
    it with the median of the office's same weekdays, in units of their median distance from it.
    """
    sums = fp.scored_trips.groupBy("site_code", "paris_date").agg(F.sum("ges").alias("ges"))
    period = fp.trips.agg(F.min("file_date").alias("first"), F.max("file_date").alias("last")).filter("first IS NOT NULL")
    days = period.select(F.explode(F.sequence("first", "last")).alias("paris_date"))
    sites = fp.inputs.broadcast_if_bounded(fp.inputs.table("office_sites").select("site_code").distinct(), "office_sites")
    every = days.crossJoin(sites).join(sums, ["site_code", "paris_date"], "left").select(
        "site_code", "paris_date", F.weekday("paris_date").alias("weekday"), F.coalesce("ges", F.lit(0.0)).alias("day_ges"))
    group = ["site_code", "weekday"]
    usual = every.join(every.groupBy(*group).agg(F.median("day_ges").alias("median_ges")), group)
    away = F.abs(F.col("day_ges") - F.col("median_ges"))
    spread = usual.groupBy(*group).agg(F.median(away).alias("spread")).filter("spread >= 1e-9")
    scored = usual.join(spread, group).withColumn("score", NORMAL * (F.col("day_ges") - F.col("median_ges")) / F.col("spread"))
    return scored.filter(F.abs("score") > USUAL).select("site_code", "paris_date", "day_ges", "median_ges", "score")


def year_on_year(fp: Footprint, year: int = 2025) -> DataFrame:
    """Each office's trip and equipment emissions for the months of ``year``, beside those of the year before.

    A record belongs to the office that filed it.  Every office has all twelve months, 0 where nothing was filed.
    """
    def sums(rows: DataFrame, name: str) -> DataFrame:
        day = F.col("paris_date")

        def of(wanted: int):
            return F.coalesce(F.sum(F.when(F.year(day) == wanted, F.col("ges"))), F.lit(0.0))

        return (rows.filter(F.year(day).isin(year, year - 1)).groupBy("site_code", F.month(day).alias("mois"))
                .agg(of(year).alias(f"{name}_ges"), of(year - 1).alias(f"previous_{name}_ges")))

    sites = fp.inputs.table("office_sites").select("site_code").distinct()
    months = sites.withColumn("mois", F.explode(F.sequence(F.lit(1), F.lit(12))))
    both = months.join(sums(fp.scored_trips, "trip"), ["site_code", "mois"], "left").join(
        sums(fp.scored_purchases, "equipment"), ["site_code", "mois"], "left").fillna(0.0)
    before = F.col("previous_trip_ges") + F.col("previous_equipment_ges")
    return both.select("site_code", "mois", "trip_ges", "equipment_ges", "previous_trip_ges", "previous_equipment_ges",
                       F.when(before != 0, (F.col("trip_ges") + F.col("equipment_ges")) / before).alias("ratio"))
