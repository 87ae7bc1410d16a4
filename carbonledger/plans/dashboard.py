"""Datasets behind the trip dashboard, as parameterised queries.

The dashboard shows trips only, with display-normalised labels: cities
upper-cased, transport modes and purposes title-cased.  Filter arguments are
normalised the same way before they are compared, so a choice typed in
another case still matches.  "Origin" means the trip's departure city, not
the employee's office.

Every report takes either a footprint or a table of totals (see ``totals``), and answers alike from both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.functions.text import title_case
from carbonledger.plans.model import Footprint
from carbonledger.plans.questions import YEAR, top_by

ALL_MONTHS = tuple(range(1, 13))
TOTAL_KEYS = ("annee", "mois", "ville_depart", "ville_destination", "transport", "type_mission")


def trip_table(fp: Footprint) -> DataFrame:
    """Every trip fact with its trip attributes, date parts and normalised labels."""
    return trip_rows(fp.trip_scoring.rows)


def trip_rows(rows: DataFrame, *more: Column) -> DataFrame:
    """The dashboard's trip table for clean trips that went through scoring, with the columns ``more``.

    Facts and the scored trips come from the same clean trips (one row per
    id), so a projection of the scoring output gives the fact-to-dimension
    left join without shuffling either side.  Trips that could not be scored
    keep their fact, with NULL trip attributes.
    """
    scored = F.col("reject_reason").isNull()

    def dim(c):
        return F.when(scored, c)

    key = (F.year("paris_date") * 10000 + F.month("paris_date") * 100
           + F.dayofmonth("paris_date")).cast("int")
    return rows.select(
        "id_mission", "id_personnel", key.alias("key_date"),
        (key / 10000).cast("int").alias("annee"), ((key / 100) % 100).cast("int").alias("mois"),
        dim(F.upper("ville_depart")).alias("ville_depart"),
        dim(F.upper("ville_destination")).alias("ville_destination"),
        dim(title_case(F.col("transport"))).alias("transport"),
        dim(title_case(F.col("type_mission"))).alias("type_mission"),
        dim(F.col("ges")).alias("ges"), *more,
    )


def totals(trips: DataFrame, *more: str) -> DataFrame:
    """Number and emissions of the trip table's rows for each combination of month, cities, mode and purpose.

    A missing value is a value like any other.  Trips without emissions count; a total of such trips alone is NULL.
    """
    return trips.groupBy(*TOTAL_KEYS, *more).agg(F.count("*").alias("n_trips"), F.sum("ges").alias("total_ges"))


LEVEL_KEYS = ("annee", "mois", "ville_depart", "transport", "type_mission")


def totals_at_all_levels(source: Footprint | DataFrame) -> DataFrame:
    """Totals for every combination of the filters year, month, origin, mode and purpose, set or not.

    ``level`` names the columns that are set; the others are NULL and stand for all values.  A missing value of a
    column that is set is a group of its own.  The trips are summed up once, before they are grouped in all ways.
    """
    finest = source if isinstance(source, DataFrame) else totals(trip_table(source))
    n, ges = F.coalesce(F.sum("n_trips"), F.lit(0)).alias("n_trips"), F.sum("total_ges").alias("total_ges")
    unset = F.grouping_id()  # one bit for each column, the first one highest
    names = [F.when(F.bitwise_not(unset).bitwiseAND(1 << k) != 0, F.lit(c)) for k, c in enumerate(reversed(LEVEL_KEYS))]
    grouped = finest.cube(*LEVEL_KEYS).agg(F.concat_ws(",", *reversed(names)).alias("level"), n, ges)
    # The grand total is there even without any trips.
    total = finest.agg(n, ges).withColumn("level", F.lit(""))
    return (grouped.filter("level != ''").unionByName(total, allowMissingColumns=True)
            .select("level", *LEVEL_KEYS, "n_trips", "total_ges"))


def _rows(source: Footprint | DataFrame) -> DataFrame:
    return source.withColumnRenamed("total_ges", "ges") if isinstance(source, DataFrame) else trip_table(source)


def _in_months(year: int, months: Sequence[int]):
    return (F.col("annee") == year) & F.col("mois").isin(*months) if months else F.lit(False)


def filter_choices(source: Footprint | DataFrame) -> DataFrame:
    """Distinct non-NULL origins, modes and purposes, sorted by kind then value."""
    choices = _rows(source).select(F.explode(F.array(
        F.struct(F.lit("origin").alias("kind"), F.col("ville_depart").alias("value")),
        F.struct(F.lit("mode").alias("kind"), F.col("transport").alias("value")),
        F.struct(F.lit("purpose").alias("kind"), F.col("type_mission").alias("value")),
    )).alias("c")).select("c.kind", "c.value")
    return choices.filter(F.col("value").isNotNull()).distinct().orderBy("kind", "value")


def _norm_upper(values: Sequence[str]) -> list:
    return [F.upper(F.lit(v)) for v in values]


def emissions_by_origin_month_mode(source: Footprint | DataFrame, months: Sequence[int] = ALL_MONTHS,
                                   origins: Sequence[str] | None = None,
                                   modes: Sequence[str] | None = None, year: int = YEAR) -> DataFrame:
    """Emissions of a year by origin, month and mode; None selects every value, [] selects nothing."""
    rows = _rows(source).filter(_in_months(year, months))
    if origins is None:
        rows = rows.filter(F.col("ville_depart").isNotNull())
    else:
        rows = rows.filter(F.col("ville_depart").isin(*_norm_upper(origins)) if origins else F.lit(False))
    if modes is None:
        rows = rows.filter(F.col("transport").isNotNull())
    else:
        wanted = [title_case(F.lit(m)) for m in modes]
        rows = rows.filter(F.col("transport").isin(*wanted) if modes else F.lit(False))
    return rows.groupBy("ville_depart", "mois", "transport").agg(F.sum("ges").alias("total_ges"))


def monthly_emissions(source: Footprint | DataFrame, year: int = YEAR) -> DataFrame:
    """Emissions for each of the twelve months of ``year``, 0 for months without trips."""
    rows = _rows(source)
    sums = (rows.filter(F.col("annee") == year)
            .groupBy("mois").agg(F.sum("ges").alias("total_ges")))
    months = rows.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("mois"))
    return (months.join(F.broadcast(sums), "mois", "left")
            .select("mois", F.coalesce("total_ges", F.lit(0.0)).alias("total_ges"))
            .orderBy("mois"))


def origin_purpose_total(source: Footprint | DataFrame, origin: str = "LOS ANGELES", purpose: str = "Conférence",
                         months: Sequence[int] = (7,), year: int = YEAR) -> DataFrame:
    """Total of a year for one origin city and purpose over the chosen months; 0 when none."""
    rows = _rows(source).filter(
        _in_months(year, months)
        & (F.col("ville_depart") == F.upper(F.lit(origin)))
        & (F.col("type_mission") == title_case(F.lit(purpose))))
    return rows.agg(F.coalesce(F.sum("ges"), F.lit(0.0)).alias("total_ges"))


def top_destination(source: Footprint | DataFrame, months: Sequence[int] = tuple(range(5, 11)), year: int = YEAR) -> DataFrame:
    """Top destination of a year by emissions over the chosen months; ties to the first name."""
    rows = _rows(source).filter(_in_months(year, months) & F.col("ville_destination").isNotNull())
    by_dest = rows.groupBy("ville_destination").agg(F.sum("ges").alias("total_ges"))
    return top_by(by_dest, "total_ges", F.col("ville_destination").asc())
