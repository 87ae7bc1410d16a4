"""Suggestions that repair the feeds: known texts for unknown ones, employees for unknown ids, airports for cities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.functions.emissions import FLIGHT
from carbonledger.functions.text import site_from_path
from carbonledger.operators.lookups import first_coordinates
from carbonledger.operators.nearest import nearest_places
from carbonledger.operators.routes import AIRPORT_SUBSTITUTES
from carbonledger.operators.similar_texts import closest_texts, comparable
from carbonledger.plans.model import Footprint
from carbonledger.session import checkpoint_root


def nearest_airport_city(fp: Footprint) -> DataFrame:
    """The nearest city with an airport for every city with coordinates: itself, if flights leave from or go to it."""
    checkpoint_root(fp.spark)
    cities = first_coordinates(fp.inputs.small("city_coordinates"))
    flown = (fp.trips.filter(F.col("transport") == FLIGHT)
             .select(F.explode(F.array("ville_depart", "ville_destination")).alias("city"))
             .filter(~F.col("city").isin(*AIRPORT_SUBSTITUTES)).distinct())
    marked = cities.join(flown.withColumn("airport", F.lit(True)), "city", "left").checkpoint()
    served, others = marked.filter("airport"), marked.filter("airport IS NULL")
    found = nearest_places(others, served).withColumnRenamed("nearest_city", "airport_city")
    return (served.select("city", F.col("city").alias("airport_city"), F.lit(0.0).alias("distance_km"))
            .unionByName(others.select("city").join(found, "city", "left")))


def label_correction_suggestions(fp: Footprint, max_edits: int = 2) -> DataFrame:
    """The known role, purpose, model or city that each unknown text of the feeds was probably meant to be.

    Every delivered row counts as a use.  Blank texts are left out; a text without a known one within ``max_edits``
    keeps NULLs.
    """
    inputs = fp.inputs
    checkpoint_root(fp.spark)

    def texts(kind: str, rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.explode(F.array(*columns)).alias("text"))

    received = reduce(DataFrame.unionByName, (
        texts("role", inputs.roster, "fonction_personnel"), texts("purpose", inputs.trips, "type_mission"),
        texts("model", inputs.purchases, "modele"), texts("city", inputs.trips, "ville_depart", "ville_destination")))
    known = reduce(DataFrame.unionByName, (
        inputs.table("label_map").select("kind", F.col("label").alias("text")),
        texts("model", inputs.table("impact_catalogue"), "modele"), texts("city", inputs.table("city_coordinates"), "city")))
    unknown = (received.filter(comparable(F.col("text")) != "").groupBy("kind", "text").agg(F.count("*").alias("n_uses"))
               .join(known, ["kind", "text"], "left_anti").checkpoint())
    closest = closest_texts(unknown.select("kind", "text"), known, max_edits)
    return (unknown.join(closest, ["kind", "text"], "left")
            .select("kind", F.col("text").alias("received"), "n_uses", "suggestion", "edits"))


def unknown_employee_matches(fp: Footprint) -> DataFrame:
    """The roster employees that each unknown employee id of the feeds may stand for: same office and same names.

    ``matched_id`` is given only if there is a single candidate.  Names are compared without regard to case and outer
    white space; a blank name matches nobody.
    """
    def person(rows: DataFrame, employee: str) -> DataFrame:
        def name(column: str) -> Column:
            return F.nullif(comparable(F.col(column)), F.lit("")).alias(column)

        return rows.select(F.col("id_personnel").alias(employee), site_from_path(F.col("source_file")).alias("site_code"),
                           name("nom_personnel"), name("prenom_personnel"))

    same = ["site_code", "nom_personnel", "prenom_personnel"]
    listed = fp.inputs.roster
    rows = person(fp.inputs.trips, "id_personnel").unionByName(person(fp.inputs.purchases, "id_personnel"))
    unknown = (rows.filter("id_personnel IS NOT NULL").groupBy("id_personnel", *same).agg(F.count("*").alias("n"))
               .join(listed.select("id_personnel"), "id_personnel", "left_anti"))
    staff = person(listed, "candidate").filter("candidate IS NOT NULL").distinct()
    candidates = (unknown.join(staff, same).groupBy("id_personnel")
                  .agg(F.count_distinct("candidate").alias("n_candidates"), F.min("candidate").alias("first")))
    return (unknown.groupBy("id_personnel").agg(F.sum("n").alias("n_rows")).join(candidates, "id_personnel", "left")
            .select("id_personnel", "n_rows", F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
                    F.when(F.col("n_candidates") == 1, F.col("first")).alias("matched_id")))
