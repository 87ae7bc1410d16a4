"""Incremental, insert-only loading of the star schema into Parquet tables.

A load takes every delivery whose file date lies in a window.  Each feed is cleaned and
scored once, kept in temporary tables, and then written in this order:

1. the delivery date that first brought each id,
2. date dimension (new Paris days),
3. trip or equipment dimension (new scored ids),
4. route table (new city pairs),
5. rejects, partitioned by feed and file date and rewritten per partition,
6. facts (new ids, scored or not),
7. for trips, the dashboard's totals.

The staff dimension is rebuilt in full from the rosters.  An id belongs to the delivery day that first brought it;
records that repeat one from another day are left out before step 1.  Versions of a record are ordered by
file date, so loading a window at once gives the tables that loading its days one by one
gives.  Writes append only missing keys (and rejects replace whole partitions), so re-running an
interrupted or finished load converges to the same tables.  There is no loop over days.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonledger.functions.text import file_date_from_path
from carbonledger.operators import star
from carbonledger.operators.cleaning import FeedRead
from carbonledger.operators.routes import ROUTE_COLUMNS, build_routes
from carbonledger.plans import dashboard
from carbonledger.plans.model import Footprint
from carbonledger.session import temporary_tables
from carbonledger.sources.tables import Inputs

log = logging.getLogger(__name__)

TABLES = ("date_dimension", "staff_dimension", "trip_dimension", "equipment_dimension",
          "trip_facts", "purchase_facts")
KEYS = {
    "date_dimension": ["paris_date"],
    "staff_dimension": ["id_personnel", "site_code"],
    "trip_dimension": ["id_mission"],
    "equipment_dimension": ["id_materielinfo"],
    "trip_facts": ["id_mission"],
    "purchase_facts": ["id_materielinfo"],
    "routes": ["departure", "destination"],
    "trip_stream_scores": ["id_mission"],
    "purchase_stream_scores": ["id_materielinfo"],
    "daily_window_results": ["paris_date"],
    "clean_trips": ["id_mission"],
    "clean_purchases": ["id_materielinfo"],
    "trip_scores": ["id_mission"],
    "purchase_scores": ["id_materielinfo"],
}
REJECT_COLUMNS = ["source_file", "site_code", "record_id", "reason", "delivered_time", "feed",
                  "file_date"]

FEEDS = ("staff", "trip", "purchase")

DEFAULT_START = "2024-04-29"
DEFAULT_END = "2024-12-31"


class Warehouse:
    """Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The table, or None when it was never written."""
        if not self.exists(name):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def append_new(self, name: str, rows: DataFrame, key: list[str] | None = None) -> None:
        """Append the rows whose key the table does not hold yet (insert-only)."""
        key = KEYS[name] if key is None else key
        current = self.read(name)
        if current is not None:
            # Only the stored keys that the batch holds as well, which are few.
            known = current.select(*key).join(rows.select(*key), key, "left_semi")
            rows = rows.join(known, key, "left_anti")
        self.append(name, rows)

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path(name))

    def replace_partitions(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        """Rewrite exactly the partitions present in ``rows``; others stay as they are."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))

    def row_counts(self) -> DataFrame:
        """table_name, row_count for the six warehouse tables."""
        parts = []
        for name in TABLES:
            df = self.read(name)
            n = F.lit(0).cast("long") if df is None else None
            if df is None:
                parts.append(self.spark.range(1).select(F.lit(name).alias("table_name"),
                                                        n.alias("row_count")))
            else:
                parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                             .select(F.lit(name).alias("table_name"), "row_count"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def key_counts(self) -> DataFrame:
        """table_name, row_count and key_count (distinct keys) for the six tables."""
        parts = []
        for name in TABLES:
            df = self.read(name)
            key = F.struct(*KEYS[name])
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                                F.count_distinct(key).alias("key_count"))
                         .select(F.lit(name).alias("table_name"), "row_count", "key_count"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def in_window(inputs: Inputs, start: str | None, end: str | None) -> Inputs:
    """Inputs whose feeds hold only deliveries with file date in [start, end].

    Either end may be left open with None.  With both open, files without a valid date are kept as well.
    """
    def window(df: DataFrame) -> DataFrame:
        day = file_date_from_path(F.col("source_file"))
        if start is not None:
            df = df.filter(day >= F.lit(start).cast("date"))
        return df if end is None else df.filter(day <= F.lit(end).cast("date"))

    return inputs.with_frames(trip_feed=window(inputs.trips), purchase_feed=window(inputs.purchases))


@dataclass
class FeedBatch:
    """One feed's part of a batch, cleaned and scored once and kept in temporary tables while it is loaded."""

    feed: str
    key: str
    rows: DataFrame      # every clean record not loaded from another day's delivery, with ges and reject_reason
    repeated: DataFrame  # the clean records that were
    read: FeedRead       # the parsed feed, for its rejects and duplicates


def with_holders(warehouse: Warehouse, rows: DataFrame, key: str, tables: Sequence[str], origin: str) -> DataFrame:
    """``rows`` with a column ``in_<table>`` for each table, true where that table has the row's id already.

    ``known_<origin>`` is the column ``origin`` of the id's row in the first table.  All tables are looked up in one join, and
    their ids are first reduced to those of the batch, so that the comparison stays as small as the batch.
    """
    kind, known = rows.schema[origin].dataType, f"known_{origin}"
    flags = [f"in_{name}" for name in tables]
    held = []
    for name in tables:
        table = warehouse.read(name)
        if table is not None:
            first = F.col(origin) if name == tables[0] else F.lit(None)
            held.append(table.select(key, first.cast(kind).alias(known), *(F.lit(f == f"in_{name}").alias(f) for f in flags)))
    if not held:
        return rows.withColumns({known: F.lit(None).cast(kind), **{f: F.lit(False) for f in flags}})
    found = (reduce(DataFrame.unionByName, held).join(rows.select(key), key, "left_semi")
             .groupBy(key).agg(F.max(known).alias(known), *(F.max(f).alias(f) for f in flags)))
    return rows.join(found, key, "left").fillna(False, flags)


def prepare_feed(fp: Footprint, warehouse: Warehouse, feed: str, tables: Sequence[str],
                 keep: Callable[[DataFrame], DataFrame]) -> FeedBatch:
    """Clean and score a feed.  ``tables`` are those that take its ids, the table of deliveries first; ``keep`` stores rows."""
    scoring, read, key = ((fp.trip_scoring, fp.trips_read, "id_mission") if feed == "trip" else
                          (fp.purchase_scoring, fp.purchases_read, "id_materielinfo"))
    rows = keep(scoring.rows)
    marked = with_holders(warehouse, rows, key, tables, "file_date")
    if any(warehouse.exists(name) for name in tables):
        marked = keep(marked)
    repeated = F.col(f"in_{tables[0]}") & ~F.col("known_file_date").eqNullSafe(F.col("file_date"))
    return FeedBatch(feed, key, marked.filter(~repeated), marked.filter(repeated), read)


def feed_rejects(feed: str, rows: DataFrame, read: FeedRead) -> DataFrame:
    """Rows of a feed rejected for their time (``read``) or in scoring (``rows``), with the reason."""
    unscored = rows.filter(F.col("reject_reason").isNotNull()).select(
        "source_file", "site_code", F.col(read.spec.key).alias("record_id"), F.col("reject_reason").alias("reason"),
        F.lit(None).cast("string").alias("delivered_time"), F.lit(feed).alias("feed"), "file_date")
    return read.rejects.select(*REJECT_COLUMNS).unionByName(unscored)


def refresh_totals(warehouse: Warehouse, rows: DataFrame) -> None:
    """Bring the table ``dashboard_totals`` up to date with the trips of a load.

    The load's own trips are summed up for each delivery day, once, as a day's trips never change.  The months they
    fall in are then added up anew from these sums, so neither trips nor facts of other loads are read.
    """
    day = F.coalesce(F.col("file_date").cast("string"), F.lit("")).alias("delivered")
    trips = dashboard.trip_rows(rows, day)
    # Each day is written by one task, so that it is stored whole or not at all.
    warehouse.append_new("dashboard_totals_by_day", dashboard.totals(trips, "delivered").repartition("delivered"), ["delivered"])
    touched = trips.select("annee", "mois").distinct()
    months = warehouse.read("dashboard_totals_by_day").join(F.broadcast(touched), ["annee", "mois"], "left_semi")
    merged = months.groupBy(*dashboard.TOTAL_KEYS).agg(F.sum("n_trips").alias("n_trips"), F.sum("total_ges").alias("total_ges"))
    warehouse.replace_partitions("dashboard_totals", merged.repartition("annee", "mois"), "annee", "mois")


def dashboard_totals(warehouse: Warehouse) -> DataFrame:
    """The stored totals, in the columns of ``dashboard.totals``."""
    return warehouse.read("dashboard_totals").select(*dashboard.TOTAL_KEYS, "n_trips", "total_ges")


class Interrupted(RuntimeError):
    """Raised by a load told to stop after a given table (to test recovery)."""


def load(inputs: Inputs, warehouse: Warehouse, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END,
         stop_after: str | None = None, inspect: Callable[[FeedBatch], None] | None = None,
         feeds: Sequence[str] = FEEDS) -> None:
    """Load every delivery of ``feeds`` with file date in [start, end] into the warehouse.

    An id belongs to the delivery that first brought it, which is recorded before anything else
    is written.  Later deliveries of that id change no table; a rerun of the same one completes it.

    Each feed is prepared and loaded on its own and stops at its first failure, which does
    not stop the other.  Failures are logged and raised at the end.  ``inspect`` is called with each
    prepared feed before it is written.
    """
    window = in_window(inputs, start, end)
    footprint = Footprint(window)
    failures = []

    def write(name: str, step: Callable[[], None]) -> None:
        step()
        if stop_after == name:
            raise Interrupted(f"stopped after {name}")

    def load_staff() -> None:
        write("staff_dimension", lambda: warehouse.overwrite("staff_dimension", footprint.staff))

    def load_feed(feed: str, keep: Callable[[DataFrame], DataFrame]) -> None:
        name, dimension, facts = (("trip_dimension", star.trip_dimension, star.trip_facts) if feed == "trip" else
                                  ("equipment_dimension", star.equipment_dimension, star.purchase_facts))
        deliveries, fact_table = f"{feed}_deliveries", f"{feed}_facts"
        batch = prepare_feed(footprint, warehouse, feed, (deliveries, name, fact_table), keep)
        if inspect:
            inspect(batch)
        rows, scored = batch.rows, batch.rows.filter(F.col("reject_reason").isNull())
        write(deliveries, lambda: warehouse.append(deliveries, rows.filter(~F.col(f"in_{deliveries}")).select(batch.key, "file_date")))
        write("date_dimension", lambda: warehouse.append_new("date_dimension", star.date_dimension(rows)))
        write(name, lambda: warehouse.append(name, dimension(scored.filter(~F.col(f"in_{name}")))))
        if feed == "trip":
            write("routes", lambda: warehouse.append_new("routes", build_routes(rows, window).select(*ROUTE_COLUMNS)))
        write("rejects", lambda: warehouse.replace_partitions("rejects", feed_rejects(feed, rows, batch.read), "feed", "file_date"))
        write(fact_table, lambda: warehouse.append(fact_table, facts(rows.filter(~F.col(f"in_{fact_table}")))))
        if feed == "trip":
            write("dashboard_totals", lambda: refresh_totals(warehouse, rows))

    for part in FEEDS:
        if part not in feeds:
            continue
        try:
            if part == "staff":
                load_staff()
            else:
                with temporary_tables(warehouse.spark) as keep:
                    load_feed(part, keep)
        except Interrupted:
            raise
        except Exception as exc:  # the other feed is still loaded; reported at the end
            log.error("loading the %s feed failed: %s", part, exc)
            failures.append((part, exc))
    if failures:
        raise RuntimeError(f"load failed for {[n for n, _ in failures]}") from failures[0][1]


def backfill(inputs: Inputs, warehouse: Warehouse, start: str = DEFAULT_START,
             end: str = DEFAULT_END) -> DataFrame:
    """Load a date range and report the warehouse table sizes."""
    load(inputs, warehouse, start, end)
    return warehouse.row_counts()


def batch_outcomes(batch: FeedBatch) -> DataFrame:
    """feed, outcome, row_count and, for loaded rows, total_ges; outcomes without rows are left out."""
    def rows(outcome: str, df: DataFrame, n: Column | None = None, ges: Column | None = None) -> DataFrame:
        n, ges = F.count("*") if n is None else n, F.lit(None) if ges is None else ges
        return df.agg(n.alias("row_count"), ges.cast("double").alias("total_ges")).select(
            F.lit(batch.feed).alias("feed"), F.lit(outcome).alias("outcome"), "row_count", "total_ges")

    unscored = F.col("reject_reason").isNotNull()
    return reduce(DataFrame.unionByName, [
        rows("rejected", batch.read.parsed.filter(F.col("reason").isNotNull())),
        rows("duplicate", batch.read.chosen, F.sum(F.col("n_valid") - 1)),
        rows("already_loaded", batch.repeated),
        rows("unscored", batch.rows.filter(unscored)),
        rows("loaded", batch.rows.filter(~unscored), ges=F.sum("ges")),
    ]).filter("row_count > 0")


def daily_load(inputs: Inputs, warehouse: Warehouse, day: str) -> DataFrame:
    """Load one delivery day and report, per feed, what happened to each row.

    Outcomes: rejected (bad time), duplicate (lost to another row of its id
    that day), already_loaded (id loaded from an earlier day's delivery), unscored (fact
    only) and loaded.
    """
    counts = []

    def count(batch: FeedBatch) -> None:
        counts.extend(tuple(r)[:3] for r in batch_outcomes(batch).collect())

    load(inputs, warehouse, day, day, inspect=count)
    return inputs.spark.createDataFrame(counts, "feed string, outcome string, row_count bigint")


def integrity_check(warehouse: Warehouse) -> DataFrame:
    """For each link from a fact table to a dimension: facts without a partner, and with more than one.

    ``missing_ges`` sums the emissions of the facts without a partner, which a join would lose.  Both
    sides are counted per key first, so an employee with many trips is one row of the join.
    """
    parts = []
    for facts, measures, key in (("trip_facts", "trip_dimension", "id_mission"),
                                 ("purchase_facts", "equipment_dimension", "id_materielinfo")):
        ges = warehouse.read(measures).groupBy(key).agg(F.max("ges").alias("ges"))
        measured = warehouse.read(facts).join(ges, key, "left")
        for dimension, link in ((measures, key), ("date_dimension", "key_date"), ("staff_dimension", "id_personnel")):
            partners = warehouse.read(dimension).groupBy(link).agg(F.count("*").alias("partners"))
            linked = measured.groupBy(link).agg(F.count("*").alias("n"), F.sum("ges").alias("ges")).join(partners, link, "left")
            missing = F.col("partners").isNull()

            def total(value: Column) -> Column:
                return F.coalesce(F.sum(value), F.lit(0))

            parts.append(linked.agg(
                total(F.col("n")).alias("fact_count"), total(F.when(missing, F.col("n"))).alias("missing_count"),
                total(F.when(F.col("partners") > 1, F.col("n"))).alias("multiple_count"),
                total(F.when(missing, F.col("ges"))).cast("double").alias("missing_ges"),
            ).select(F.lit(facts).alias("fact_table"), F.lit(dimension).alias("dimension_table"), "*"))
    return reduce(DataFrame.unionByName, parts)


def export_csv(warehouse: Warehouse, out_root: str) -> DataFrame:
    """Write every warehouse table as delimited text with a header; report data lines written.

    ';' separates the staff dimension, ',' the others.  All values are quoted, so spaces, separators
    and line breaks are kept.  NULL is written as ``\\N``, and a text that begins with a backslash
    gets one more, so ``read_csv_export`` gives the tables again row for row.
    """
    spark = warehouse.spark
    parts = []
    for name in TABLES:
        df = warehouse.read(name)
        sep = ";" if name == "staff_dimension" else ","
        path = f"{out_root.rstrip('/')}/{name}"
        with_escapes(df).write.mode("overwrite").options(**csv_options(sep)).csv(path)
        back = read_csv_export(spark, path, df.schema, sep)
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_options(sep: str) -> dict[str, str]:
    return {
        "header": "true", "sep": sep, "encoding": "UTF-8", "quoteAll": "true", "escape": '"', "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd",
        "nullValue": "\\N", "multiLine": "true",
    }


def _texts(df: DataFrame, change: Callable[[str], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*(change(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                       for f in df.schema))


def with_escapes(df: DataFrame) -> DataFrame:
    """Texts that begin with a backslash get one more, so that none equals the mark for NULL."""
    return _texts(df, lambda c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    back = spark.read.schema(schema).options(**csv_options(sep)).csv(path)
    return _texts(back, lambda c: F.when(F.col(c).startswith("\\"), F.substr(c, F.lit(2))).otherwise(F.col(c)))


def previous_day(day: str) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
