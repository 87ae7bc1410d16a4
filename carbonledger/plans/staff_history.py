"""The staff dimension in dated versions, and trips counted for the office and role their traveller had that day.

Each load of the rosters writes a snapshot of all versions to its own partition of the table ``staff_history`` and leaves the
earlier ones alone.  An interrupted load therefore loses nothing, and running it again gives the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.plans.warehouse import Warehouse

TABLE = "staff_history"
ATTRIBUTES = ["site_code", "role", "birth_date"]
VERSION = ["id_personnel", *ATTRIBUTES, "first_day", "last_day"]
SCHEMA = "id_personnel STRING, site_code STRING, role STRING, birth_date DATE, first_day DATE, last_day DATE, as_of DATE"


def staff_versions(store: Warehouse, before: str | None = None) -> DataFrame | None:
    """All versions as the latest load (the latest ``before`` a day) left them, or None without such a load.

    A version is valid from ``first_day`` (NULL: ever since) to ``last_day`` (NULL: still).  Versions of one employee never overlap.
    """
    history = store.read(TABLE, SCHEMA)
    if history is None:
        return None
    if before is not None:
        history = history.filter(F.col("as_of") < F.lit(before).cast("date"))
    latest = history.agg(F.max("as_of")).first()[0]
    return None if latest is None else history.filter(F.col("as_of") == F.lit(latest)).select(*VERSION)


def load_staff(store: Warehouse, staff: DataFrame, day: str) -> None:
    """Bring the versions up to date with the whole ``staff`` dimension as of ``day``.

    A changed office, role or birth date ends an employee's version on the day before and begins a new one; so does leaving,
    without a new one.  Unchanged employees keep theirs.  Versions of the very first load have always been valid.  Of
    an employee listed by several offices at once, the first office counts.  Loads must come in order of their days.
    """
    today = F.lit(day).cast("date")
    attributes = F.struct(*ATTRIBUTES)
    listed = staff.filter("id_personnel IS NOT NULL").groupBy("id_personnel").agg(F.min(attributes).alias("new"))
    earlier = staff_versions(store, before=day)
    if earlier is None:
        versions = listed.select("id_personnel", "new.*", F.lit(None).cast("date").alias("first_day"),
                                 F.lit(None).cast("date").alias("last_day"))
    else:
        valid = earlier.filter("last_day IS NULL").select("id_personnel", attributes.alias("old"), "first_day")
        both = valid.join(listed, "id_personnel", "full")
        same = F.col("old").eqNullSafe(F.col("new"))
        kept = both.filter("old IS NOT NULL").select(
            "id_personnel", "old.*", "first_day", F.when(~same, F.date_sub(today, 1)).alias("last_day"))
        begun = both.filter(F.col("new").isNotNull() & ~same).select(
            "id_personnel", "new.*", today.alias("first_day"), F.lit(None).cast("date").alias("last_day"))
        versions = earlier.filter("last_day IS NOT NULL").unionByName(kept).unionByName(begun)
    store.replace_partitions(TABLE, versions.withColumn("as_of", today), "as_of")


def footprint_by_office_and_role(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Number and emissions of scored ``trips`` for each office and role; both are NULL for travellers unknown on that day.

    Trips are summed for each employee and day before the join, so frequent travellers move few rows.
    """
    days = trips.groupBy("id_personnel", "paris_date").agg(F.count("*").alias("n"), F.sum("ges").alias("ges"))
    day, first, last = F.col("paris_date"), F.col("first_day"), F.col("last_day")
    valid = (days["id_personnel"] == versions["id_personnel"]) & (first.isNull() | (first <= day)) & (last.isNull() | (day <= last))
    return (days.join(versions, valid, "left").groupBy("site_code", "role")
            .agg(F.sum("n").alias("n_trips"), F.sum("ges").alias("total_ges")))
