"""Reader of the impact catalogue's comma-separated text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOGUE_FILE = "`Type` STRING, `Modèle` STRING, `Impact` DOUBLE"


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """The records of one file with the header ``Type,Modèle,Impact``, numbered from 1 in ``line_no``.

    Where several lines match an item, the first counts, so their order matters.  Quoted values may hold commas, line breaks
    and doubled quotes.  Texts are kept as they are, and an empty one is no NULL.  A file with line breaks inside its
    records can't be split, so one task reads it; catalogues are small.  A record that does not fit fails the job.
    """
    rows = (spark.read.schema(CATALOGUE_FILE)
            .csv(path, header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8", mode="FAILFAST", maxCharsPerColumn=-1))
    return rows.select((F.monotonically_increasing_id() + 1).alias("line_no"), F.coalesce("Type", F.lit("")).alias("type"),
                       F.coalesce("Modèle", F.lit("")).alias("modele"), F.col("Impact").alias("impact"))
