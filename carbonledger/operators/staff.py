"""Staff dimension: one row per employee and office roster, with harmonised role and birth date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.functions.text import site_from_path
from carbonledger.operators.lookups import label_map_of
from carbonledger.sources.tables import Inputs

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

STAFF_COLUMNS = ["id_personnel", "site_code", "role", "birth_date"]


def parse_birth_date(text):
    """The date when the text is exactly yyyy-MM-dd and a real date, else NULL."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def build_staff(inputs: Inputs, roster: DataFrame | None = None) -> DataFrame:
    """Rebuild the staff dimension from all office rosters.

    An employee listed by two offices has a row in each.  When lines of one
    employee in one office differ, the smallest role text wins, then the
    smallest birth-date text, NULL last.  Unknown, blank or NULL roles give NULL.
    """
    roster = inputs.roster if roster is None else roster
    tagged = roster.withColumn("site_code", site_from_path(F.col("source_file")))
    pick = F.min(F.struct(
        F.col("fonction_personnel").isNull().alias("f_null"), F.col("fonction_personnel"),
        F.col("dt_naiss").isNull().alias("d_null"), F.col("dt_naiss"))).alias("v")
    one = tagged.groupBy("id_personnel", "site_code").agg(pick)
    roles = inputs.broadcast_if_bounded(label_map_of(inputs.small("label_map"), "role"), "label_map")
    return (one.join(roles, F.col("v.fonction_personnel") == roles["label"], "left")
            .select("id_personnel", "site_code", F.col("canonical").alias("role"),
                    parse_birth_date(F.col("v.dt_naiss")).alias("birth_date")))
