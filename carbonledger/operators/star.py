"""Star schema rows: date dimension, trip and equipment dimensions, trip and purchase facts.

The facts carry no measure; emissions (``ges``, tonnes) live in the trip and
equipment dimensions, which therefore grow as fast as the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_COLUMNS = ["paris_date", "key_date", "year", "month", "day", "weekday", "day_name", "quarter"]
TRIP_DIMENSION_COLUMNS = [
    "id_mission", "type_mission", "ville_depart", "pays_depart", "ville_destination",
    "pays_destination", "transport", "aller_retour", "ges",
]
EQUIPMENT_DIMENSION_COLUMNS = ["id_materielinfo", "type", "modele", "ges"]
TRIP_FACT_COLUMNS = ["id_mission", "id_personnel", "key_date"]
PURCHASE_FACT_COLUMNS = ["id_materielinfo", "id_personnel", "key_date"]


def key_date(date: Column) -> Column:
    """The integer yyyyMMdd of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def date_dimension(*dated: DataFrame) -> DataFrame:
    """One row per distinct paris_date over the given frames."""
    days = None
    for df in dated:
        d = df.select("paris_date").filter(F.col("paris_date").isNotNull())
        days = d if days is None else days.unionByName(d)
    days = days.distinct()
    p = F.col("paris_date")
    return days.select(
        p, key_date(p).alias("key_date"), F.year(p).alias("year"), F.month(p).alias("month"),
        F.dayofmonth(p).alias("day"), F.weekday(p).alias("weekday"),
        F.date_format(p, "EEEE").alias("day_name"), F.quarter(p).alias("quarter"))


def trip_dimension(scored_trips: DataFrame) -> DataFrame:
    return scored_trips.select(
        "id_mission", "type_mission", "ville_depart", "pays_depart", "ville_destination",
        "pays_destination", "transport",
        F.when(F.col("round_trip"), F.lit("oui")).otherwise(F.lit("non")).alias("aller_retour"),
        "ges")


def equipment_dimension(scored_items: DataFrame) -> DataFrame:
    return scored_items.select(*EQUIPMENT_DIMENSION_COLUMNS)


def trip_facts(clean_trips: DataFrame) -> DataFrame:
    return clean_trips.select("id_mission", "id_personnel", key_date(F.col("paris_date")).alias("key_date"))


def purchase_facts(clean_items: DataFrame) -> DataFrame:
    return clean_items.select("id_materielinfo", "id_personnel",
                              key_date(F.col("paris_date")).alias("key_date"))
