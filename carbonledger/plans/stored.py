"""The questions answered from the tables of a loaded warehouse.

``StoredFootprint`` offers the views that the questions use, read from the stored star
schema, so each question runs unchanged and nothing is cleaned or scored again.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.plans import questions
from carbonledger.plans.warehouse import TABLES, Warehouse
from carbonledger.session import stored

# The organisation's fixed list of questions, by number.
QUESTIONS = {
    "q01": questions.paris_computer_engineers,
    "q02": questions.london_data_engineers,
    "q03": questions.executives_total,
    "q04": questions.laptops_bought,
    "q05": questions.laptop_emissions,
    "q06": questions.desktop_emissions_data_engineers,
    "q07": questions.screen_emissions_executives,
    "q08": questions.europe_trip_emissions,
    "q09": questions.top_flight_days,
    "q10": questions.top_role_emissions,
    "q11": questions.top_office_emissions,
    "q12": questions.office_pair_emissions,
    "q13": questions.los_angeles_conference_emissions,
    "q14": questions.top_conference_role,
    "q15": questions.training_mean_age,
    "q16": questions.top_destination_emissions,
    "q18": questions.top_paris_routes,
    "q19": questions.monthly_trip_emissions_by_office_mode,
    "q20a": questions.monthly_equipment_emissions,
    "q20b": questions.monthly_trip_emissions,
}


class StoredFootprint:
    """The views of a footprint, over the tables of ``warehouse``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def _measured(self, facts: str, dimension: str, key: str) -> DataFrame:
        """Facts with their measures and their date; a NULL key is a key like any other.

        They are joined once and stored, so that a question reads one table and no join is repeated for each.
        """
        fact, measures = self.warehouse.read(facts), self.warehouse.read(dimension)
        days = self.warehouse.read("date_dimension").select("key_date", "paris_date")
        joined = fact.join(measures, fact[key].eqNullSafe(measures[key])).drop(measures[key]).join(days, "key_date")
        return stored(joined, f"measured-{facts}")

    @cached_property
    def scored_trips(self) -> DataFrame:
        return self._measured("trip_facts", "trip_dimension", "id_mission")

    @cached_property
    def scored_purchases(self) -> DataFrame:
        return self._measured("purchase_facts", "equipment_dimension", "id_materielinfo")

    @cached_property
    def staff(self) -> DataFrame:
        return self.warehouse.read("staff_dimension")

    @cached_property
    def office_cities(self) -> DataFrame:
        return self.warehouse.read("office_cities")


def open_to_sql(warehouse: Warehouse) -> None:
    """Make the six tables temporary views of the session, under their own names."""
    for name in TABLES:
        warehouse.read(name).createOrReplaceTempView(name)


def as_report(question: str, answer: DataFrame) -> DataFrame:
    """(question, label, value) for each row of an answer.

    The value is the only column, or else the only double.  The label joins the others with '|'.
    """
    value = next((name for name, kind in answer.dtypes if kind == "double"), answer.columns[0])
    others = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in answer.columns if c != value]
    return answer.select(F.lit(question).alias("question"), F.concat_ws("|", *others).alias("label"),
                         F.col(value).cast("double").alias("value"))


def question_report(warehouse: Warehouse) -> DataFrame:
    """The answers to all questions, from the stored tables alone."""
    views = StoredFootprint(warehouse)
    return reduce(DataFrame.unionByName, (as_report(name, ask(views)) for name, ask in QUESTIONS.items()))
