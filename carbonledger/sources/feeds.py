"""Reader of the delivered ';'-separated office files.

Deliveries are laid out, at any depth below a root folder, as

    <SITE>/MISSION/MISSION_<yyyyMMdd>.txt
    <SITE>/INFORMATIQUE/MATERIEL_INFORMATIQUE_<yyyyMMdd>.txt
    <SITE>/PERSONNEL_<SITE>.txt

or, with the folders' prefix as an argument, as

    <PREFIX>_<SITE>/<PREFIX>_<SITE>_MISSION/MISSION_<yyyyMMdd>.txt

and likewise for the others.  Files with other names are skipped.  Each file begins with a line that names its columns.  A field
may stand in double quotes, where ';' is text and '""' is one quote.  Every row keeps the path it came
from, relative to the root's parent and without the prefix (``feeds/PARIS/MISSION/MISSION_20240507.txt``), which
tells the office and the delivery date.  A line with too many or too few fields, or without an id, is
kept whole as a corrupt line, so one bad line never shifts values or fails a file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.functions.text import file_date_from_path
from carbonledger.schemas import PURCHASE_FEED_COLUMNS, ROSTER_COLUMNS, TRIP_FEED_COLUMNS


@dataclass(frozen=True)
class Delivery:
    """The files of one feed: the table they fill, a pattern of their names, of their paths, and their columns."""

    table: str
    names: str
    path: str
    columns: tuple[str, ...]
    dated: bool = True


DELIVERIES = {
    "trip": Delivery("trip_feed", "MISSION_*.txt", r"(?:^|/)([^/]+)/MISSION/MISSION_[0-9]{8}\.txt\z",
                     tuple(TRIP_FEED_COLUMNS)),
    "purchase": Delivery("purchase_feed", "MATERIEL_INFORMATIQUE_*.txt",
                         r"(?:^|/)([^/]+)/INFORMATIQUE/MATERIEL_INFORMATIQUE_[0-9]{8}\.txt\z",
                         tuple(PURCHASE_FEED_COLUMNS)),
    "roster": Delivery("staff_roster", "PERSONNEL_*.txt", r"(?:^|/)([^/]+)/PERSONNEL_\1\.txt\z",
                       tuple(ROSTER_COLUMNS), dated=False),
}

# A field and the separator before it: in quotes up to the next separator, or else anything without one.
_FIELD = r';("[^"]*+(?:""[^"]*+)*+"(?=;|\z)|[^;]*)'


def _value(field: Column) -> Column:
    """A field's text without its quotes; an empty one is NULL."""
    quoted = F.length(field) > 1
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted & field.startswith('"') & field.endswith('"'), inner).otherwise(field), F.lit(""))


TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def _source_file(path: Column, root: str, prefix: str) -> Column:
    """The path of a file relative to the parent of ``root``, in the plain layout."""
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/"))
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))  # Spark gives paths percent-encoded
    below = F.element_at(F.split(decoded, rf"\Q{folder}\E/", 2), 2)
    if prefix:
        office = rf"(^|/)\Q{prefix}\E_([^/]+)/"
        below = F.regexp_replace(below, rf"{office}\Q{prefix}\E_\2_(MISSION|INFORMATIQUE)/", "$1$2/$3/")
        below = F.regexp_replace(below, office, "$1$2/")
    return F.concat(F.lit(folder.rsplit("/", 1)[-1] + "/"), below)


def parsed_lines(text: DataFrame, path: str, root: str, feed: str, prefix: str = "") -> DataFrame:
    """The lines of ``feed`` among ``text`` (value, and the column ``path``), as ``delivered_lines`` gives them."""
    delivery = DELIVERIES[feed]
    header = rf'^"?{delivery.columns[0].upper()}"?(?:;|\z)'
    lines = (text.select(_source_file(F.col(path), root, prefix).alias("source_file"), F.col("value").alias("line"))
             .withColumn("file_date", file_date_from_path(F.col("source_file")) if delivery.dated else F.lit(None).cast("date"))
             .filter(F.col("source_file").rlike(delivery.path) & ~F.col("line").rlike(r"(?U)^\s*\z") & ~F.col("line").rlike(header)))
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(";"), "line"), F.lit(_FIELD), F.lit(1)), _value)
    parsed = lines.withColumn("fields", fields)
    sound = (F.size("fields") == len(delivery.columns)) & F.get("fields", F.lit(0)).isNotNull()
    return parsed.select(
        "source_file", F.regexp_extract("source_file", delivery.path, 1).alias("site_code"), "file_date",
        *(F.when(sound, F.get("fields", F.lit(k))).alias(c) for k, c in enumerate(delivery.columns)),
        F.when(~sound, F.col("line")).alias("corrupt_line"))


def delivered_lines(spark: SparkSession, root: str, feed: str, prefix: str = "") -> DataFrame:
    """One row per line of the files of ``feed`` ('trip', 'purchase' or 'roster') below ``root``.

    Returns source_file, site_code, file_date (NULL for rosters, and if the name's digits are no date), the feed's
    columns as text, and corrupt_line.  A corrupt line has only NULLs in the feed's columns.  Blank lines and headers
    are left out.
    """
    text = spark.read.options(pathGlobFilter=DELIVERIES[feed].names, **TEXT_OPTIONS).text(root)
    return parsed_lines(text, "_metadata.file_path", root, feed, prefix)


def sound_rows(lines: DataFrame, feed: str) -> DataFrame:
    """The lines that are not corrupt, in the raw-table shape."""
    return lines.filter("corrupt_line IS NULL").select(*DELIVERIES[feed].columns, "source_file")


def delivered_records(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """All lines of the delivered trip and purchase files, the columns of both feeds side by side."""
    parts = [delivered_lines(spark, root, feed, prefix).withColumn("feed", F.lit(feed)) for feed in ("trip", "purchase")]
    columns = dict.fromkeys(("source_file", "feed", "site_code", "file_date", "id_mission", "id_materielinfo",
                             *TRIP_FEED_COLUMNS, *PURCHASE_FEED_COLUMNS, "corrupt_line"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*columns)


def read_delivered(spark: SparkSession, root: str, table: str, start: str | None = None,
                   end: str | None = None, prefix: str = "") -> DataFrame:
    """The sound lines of one feed's files under ``root``, in the raw-table shape.

    ``table`` is 'trip_feed', 'purchase_feed' or 'staff_roster'; ``start`` and
    ``end`` (ISO dates, inclusive, either may be left out) restrict the daily feeds by file name.
    """
    feed = next(name for name, delivery in DELIVERIES.items() if delivery.table == table)
    rows = delivered_lines(spark, root, feed, prefix)
    if DELIVERIES[feed].dated:
        if start is not None:
            rows = rows.filter(F.col("file_date") >= F.lit(start).cast("date"))
        if end is not None:
            rows = rows.filter(F.col("file_date") <= F.lit(end).cast("date"))
    return sound_rows(rows, feed)
