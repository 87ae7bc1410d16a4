"""The footprint model: every derived view of one data set, as lazy DataFrames.

Nothing here runs a job.  Each property is a DataFrame plan built from the
raw inputs, so a question over, say, scored trips compiles into one plan from
the Parquet scans to the answer, and Catalyst prunes the columns and pushes
the filters the question does not need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carbonledger.operators import star
from carbonledger.operators.cleaning import FeedRead, read_purchases, read_trips
from carbonledger.operators.routes import build_routes
from carbonledger.operators.scoring import Scored, score_purchases, score_trips
from carbonledger.operators.staff import build_staff
from carbonledger.sources.tables import Inputs


class Footprint:
    """Derived views over one set of inputs."""

    def __init__(self, inputs: Inputs):
        self.inputs = inputs

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Footprint":
        return cls(Inputs.from_folder(spark, folder))

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    # -- cleaned feeds --------------------------------------------------
    @cached_property
    def trips_read(self) -> FeedRead:
        return read_trips(self.inputs)

    @cached_property
    def purchases_read(self) -> FeedRead:
        return read_purchases(self.inputs)

    @property
    def trips(self) -> DataFrame:
        """Clean trips, one row per id_mission."""
        return self.trips_read.chosen

    @property
    def purchases(self) -> DataFrame:
        """Clean purchases, one row per id_materielinfo."""
        return self.purchases_read.chosen

    @cached_property
    def staff(self) -> DataFrame:
        return build_staff(self.inputs)

    @property
    def office_cities(self) -> DataFrame:
        return self.inputs.broadcast_if_bounded(self.inputs.table("office_sites").select("city").distinct(), "office_sites")

    # -- routes and scoring ---------------------------------------------
    @cached_property
    def routes(self) -> DataFrame:
        return build_routes(self.trips, self.inputs)

    @cached_property
    def trip_scoring(self) -> Scored:
        # Route pairs come from the raw feed: a superset of the clean trips'
        # pairs that does not wait for the version choice.
        return score_trips(self.trips, self.inputs, route_source=self.inputs.trips)

    @cached_property
    def purchase_scoring(self) -> Scored:
        return score_purchases(self.purchases, self.inputs)

    @property
    def scored_trips(self) -> DataFrame:
        return self.trip_scoring.scored

    @property
    def scored_purchases(self) -> DataFrame:
        return self.purchase_scoring.scored

    # -- star schema ----------------------------------------------------
    @property
    def date_dimension(self) -> DataFrame:
        return star.date_dimension(self.trips, self.purchases)

    @property
    def trip_dimension(self) -> DataFrame:
        return star.trip_dimension(self.scored_trips)

    @property
    def equipment_dimension(self) -> DataFrame:
        return star.equipment_dimension(self.scored_purchases)

    @property
    def trip_facts(self) -> DataFrame:
        return star.trip_facts(self.trips)

    @property
    def purchase_facts(self) -> DataFrame:
        return star.purchase_facts(self.purchases)
