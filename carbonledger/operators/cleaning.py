"""Feed cleaning: validate office times, convert them to the reporting zone, keep one version per id.

Every input row ends in exactly one of three places: rejected (its time is
malformed, skipped by a DST change or ambiguous), duplicate (valid, but another
row of the same id wins) or chosen (the version of its id that the warehouse
keeps).  The winner is the earliest delivery (file date), then the earliest
local time, then the smallest source file, then the other columns ascending
with NULL first.

The version choice is an aggregation, ``min`` over a struct that starts with
those ordering fields.  The delivered rows are brought together by id first, and
their times are parsed after that.  Nearly all ids occur once, so combining them
before the shuffle would sort every row of a file's part only to send it on.  An id
repeated very many times is sorted on disk and read through, never held as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.functions.text import file_date_from_path, site_from_path
from carbonledger.functions.timeparse import (
    REPORTING_ZONE, parse_wall_time, to_reporting_zone, utc_instant, wall_time_status)
from carbonledger.operators.lookups import label_map_of, office_zones
from carbonledger.schemas import PURCHASE_FEED_COLUMNS, TRIP_FEED_COLUMNS
from carbonledger.sources.tables import Inputs

OTHER_PURPOSE = "Autre"
ROUND_TRIP_YES = "oui"


@dataclass(frozen=True)
class FeedSpec:
    """What distinguishes the trip feed from the purchase feed."""

    feed: str
    key: str
    time_column: str
    columns: tuple[str, ...]
    table: str


TRIPS = FeedSpec("trip", "id_mission", "date_mission", tuple(TRIP_FEED_COLUMNS), "trip_feed")
PURCHASES = FeedSpec("purchase", "id_materielinfo", "date_achat", tuple(PURCHASE_FEED_COLUMNS),
                     "purchase_feed")


def with_delivery_fields(raw: DataFrame) -> DataFrame:
    """Add site_code and file_date, both read from source_file."""
    return raw.withColumns({
        "site_code": site_from_path(F.col("source_file")),
        "file_date": file_date_from_path(F.col("source_file")),
    })


def with_times(rows: DataFrame, inputs: Inputs, time_column: str,
               reporting_zone: str = REPORTING_ZONE) -> DataFrame:
    """Parse and classify the office time of each row and convert it to the reporting zone.

    Adds local_time, reason (NULL when valid), paris_time and paris_date; the
    times are NULL on rejected rows.  An office missing from office_sites is
    taken to be on UTC.
    """
    zones = inputs.broadcast_if_bounded(office_zones(inputs.small("office_sites")), "office_sites")
    joined = rows.join(zones, "site_code", "left")
    zone = F.coalesce(F.col("zone"), F.lit("UTC"))
    parsed = joined.withColumn("local_time", parse_wall_time(F.col(time_column))) \
        .withColumn("utc_time", utc_instant(F.col("local_time"), zone))
    classified = parsed.withColumn("reason", wall_time_status(F.col("local_time"), zone,
                                                              F.col("utc_time")))
    valid = F.col("reason").isNull()
    return (classified
            .withColumn("paris_time", F.when(valid, to_reporting_zone(F.col("utc_time"),
                                                                      reporting_zone)))
            .withColumn("local_time", F.when(valid, F.col("local_time")))
            .withColumn("paris_date", F.to_date(F.col("paris_time")))
            .drop("zone", "utc_time"))


def parsed_rows(inputs: Inputs, spec: FeedSpec, raw: DataFrame | None = None) -> DataFrame:
    """All rows of a feed with delivery fields, times and a rejection reason."""
    raw = inputs.table(spec.table) if raw is None else raw
    return with_times(with_delivery_fields(raw), inputs, spec.time_column)


def version_order(spec: FeedSpec) -> list[Column]:
    """Fields deciding which valid row of an id wins, most significant first."""
    others = [c for c in spec.columns if c != spec.key]
    return ([F.col("file_date"), F.col("local_time"), F.col("source_file")]
            + [F.col(c) for c in others])


def choose_versions(rows: DataFrame, spec: FeedSpec, carry: list[str]) -> DataFrame:
    """One row per id with a valid row: the winning version, ``carry`` columns and n_valid.

    Rejected rows (``reason`` set) take no part in the minimum.  Testing
    validity inside the aggregate, rather than filtering first, keeps the
    time classification from being evaluated twice.
    """
    order_names = ["file_date", "local_time", "source_file"] + [c for c in spec.columns if c != spec.key]
    extra = [c for c in carry if c not in order_names and c != spec.key]
    valid = F.col("reason").isNull()
    best = F.min(F.when(valid, F.struct(*[F.col(c) for c in order_names + extra]))).alias("v")
    n_valid = F.count(F.when(valid, F.lit(1))).alias("n_valid")
    chosen = rows.groupBy(spec.key).agg(best, n_valid).filter(F.col("n_valid") > 0)
    return chosen.select(spec.key, *[F.col(f"v.{c}").alias(c) for c in order_names + extra], "n_valid")


def chosen_rows(inputs: Inputs, spec: FeedSpec, raw: DataFrame | None = None) -> DataFrame:
    """The winning version of each id of a feed, worked out where all rows of the id are together."""
    together = (inputs.table(spec.table) if raw is None else raw).repartition(spec.key)
    return choose_versions(parsed_rows(inputs, spec, together), spec, ["site_code", "paris_time", "paris_date"])


def rejects_of(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows rejected for their time, with the reason and the delivered text."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select(F.lit(spec.feed).alias("feed"), "source_file", "site_code", "file_date",
                    F.col(spec.key).alias("record_id"), "reason",
                    F.col(spec.time_column).alias("delivered_time")))


@dataclass
class FeedRead:
    """Result of reading one feed: every row classified, plus the chosen versions."""

    parsed: DataFrame   # every input row with site_code, file_date, times and reason
    chosen: DataFrame   # one row per id among valid rows (with n_valid)
    spec: FeedSpec

    @property
    def rejects(self) -> DataFrame:
        return rejects_of(self.parsed, self.spec)

    @property
    def valid_rows(self) -> DataFrame:
        return self.parsed.filter(F.col("reason").isNull())


def read_trips(inputs: Inputs, raw: DataFrame | None = None) -> FeedRead:
    """Clean trips: one row per id_mission with Paris time, canonical purpose and round_trip flag."""
    parsed = parsed_rows(inputs, TRIPS, raw)
    chosen = chosen_rows(inputs, TRIPS, raw)
    purposes = inputs.broadcast_if_bounded(label_map_of(inputs.small("label_map"), "purpose"),
                                           "label_map")
    labelled = (chosen.join(purposes, chosen["type_mission"] == purposes["label"], "left")
                .withColumn("type_mission", F.coalesce(F.col("canonical"), F.lit(OTHER_PURPOSE)))
                .withColumn("round_trip", F.coalesce(F.col("aller_retour") == ROUND_TRIP_YES,
                                                     F.lit(False)))
                .drop("label", "canonical"))
    return FeedRead(parsed, labelled, TRIPS)


def read_purchases(inputs: Inputs, raw: DataFrame | None = None) -> FeedRead:
    """Clean purchases: one row per id_materielinfo with Paris time; type and model untouched."""
    return FeedRead(parsed_rows(inputs, PURCHASES, raw), chosen_rows(inputs, PURCHASES, raw), PURCHASES)


TRIP_READ_COLUMNS = [
    "id_mission", "id_personnel", "site_code", "file_date", "local_time", "paris_time", "paris_date",
    "type_mission", "ville_depart", "pays_depart", "ville_destination", "pays_destination",
    "transport", "round_trip",
]
PURCHASE_READ_COLUMNS = [
    "id_materielinfo", "id_personnel", "site_code", "file_date", "local_time", "paris_time",
    "paris_date", "type", "modele",
]
