"""The eight input tables of a carbon-footprint warehouse, read with declared schemas.

``Inputs`` holds the three growing feeds (trips, purchases, rosters) and the
five fixed lookups (catalogue, coordinates, known routes, offices, label map).
Lookups are joined by broadcast, but only after their size has been checked:
``lookup()`` counts a lookup once and hands back a broadcast-hinted frame when
it is within its bound, and the plain frame (left to the planner, which then
shuffles) when it is not.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.schemas import INPUT_SCHEMAS

FEEDS = ("trip_feed", "purchase_feed", "staff_roster")
LOOKUPS = ("impact_catalogue", "city_coordinates", "known_routes", "office_sites", "label_map")

# Row bounds under which a lookup is broadcast to every task.
DEFAULT_LOOKUP_BOUNDS = {
    "impact_catalogue": 100_000,
    "city_coordinates": 100_000,
    "known_routes": 100_000,
    "office_sites": 10_000,
    "label_map": 100_000,
}

# Row counts already checked in this process, by table location.
_checked_counts: dict[str, int] = {}


def row_count_within(df: DataFrame, bound: int, cache_key: str | None = None) -> bool:
    """True when ``df`` has at most ``bound`` rows; reads at most bound + 1 rows."""
    if cache_key is not None and cache_key in _checked_counts:
        return _checked_counts[cache_key] <= bound
    n = df.limit(bound + 1).count()
    if cache_key is not None:
        _checked_counts[cache_key] = n
    return n <= bound


def bounded_broadcast(df: DataFrame, bound: int, cache_key: str | None = None) -> DataFrame:
    """Broadcast-hint ``df`` if it proves to have at most ``bound`` rows."""
    return F.broadcast(df) if row_count_within(df, bound, cache_key) else df


def spread_partitions(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a scan with fewer partitions than the session's cores over all of them.

    Parquet splits at row-group boundaries, so a small feed written as one
    row group is read by one task, and the per-row time parsing and zone
    conversion after it would run on one core.  A round-robin repartition
    (no key, so no skew) fixes that.  A large table already has more splits
    than cores and is returned untouched, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if scan_partitions(df, key) >= cores:
        return df
    return df.repartition(cores)


_scan_partitions: dict[str, int] = {}


def scan_partitions(df: DataFrame, key: str | None = None) -> int:
    """Number of partitions Spark splits a scan into (planning only, no job)."""
    if key is not None and key in _scan_partitions:
        return _scan_partitions[key]
    n = df.rdd.getNumPartitions()
    if key is not None:
        _scan_partitions[key] = n
    return n


@dataclass
class Inputs:
    """The raw tables of one data set, plus where they were read from."""

    spark: SparkSession
    frames: dict[str, DataFrame]
    locations: dict[str, str] = field(default_factory=dict)
    bounds: dict[str, int] = field(default_factory=lambda: dict(DEFAULT_LOOKUP_BOUNDS))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, spread_feeds: bool = True) -> "Inputs":
        """Read ``<folder>/<table>.parquet`` for each of the eight tables.

        With ``spread_feeds``, a feed whose scan yields fewer partitions than
        the session has cores is spread over them (see ``spread_partitions``).
        """
        folder = folder.rstrip("/")
        frames, locations = {}, {}
        for name, schema in INPUT_SCHEMAS.items():
            path = f"{folder}/{name}.parquet"
            df = spark.read.schema(schema).parquet(path)
            if spread_feeds and name in ("trip_feed", "purchase_feed"):
                df = spread_partitions(df, path)
            frames[name] = df
            locations[name] = path
        return cls(spark, frames, locations)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Inputs":
        """Wrap DataFrames already in hand (for example built by a test)."""
        return cls(spark, dict(frames))

    def with_frames(self, **frames: DataFrame) -> "Inputs":
        """A copy with some tables replaced (e.g. a feed restricted to a date window)."""
        merged = {**self.frames, **frames}
        locations = {k: v for k, v in self.locations.items() if k not in frames}
        return Inputs(self.spark, merged, locations, dict(self.bounds))

    def table(self, name: str) -> DataFrame:
        return self.frames[name]

    def is_bounded(self, name: str) -> bool:
        """Whether lookup ``name`` has at most its bound of rows (checked once)."""
        return row_count_within(self.frames[name], self.bounds.get(name, 10_000),
                                self.locations.get(name))

    def small(self, name: str) -> DataFrame:
        """Lookup ``name`` in one partition when it is within bound, else as read.

        Aggregating a lookup that sits in one partition needs no shuffle, which
        saves a stage per derived lookup in every plan that uses it.
        """
        df = self.frames[name]
        return df.coalesce(1) if self.is_bounded(name) else df

    def broadcast_if_bounded(self, derived: DataFrame, *sources: str) -> DataFrame:
        """Hint ``derived`` for broadcast when every lookup it comes from is bounded.

        A frame derived from a lookup by filters, projections or aggregation
        has at most as many rows as the lookup, so the lookup's bound carries
        over.  The hint goes on the derived frame itself, where the join sees it.
        """
        return F.broadcast(derived) if all(self.is_bounded(s) for s in sources) else derived

    @property
    def trips(self) -> DataFrame:
        return self.frames["trip_feed"]

    @property
    def purchases(self) -> DataFrame:
        return self.frames["purchase_feed"]

    @property
    def roster(self) -> DataFrame:
        return self.frames["staff_roster"]
