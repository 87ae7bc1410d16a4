"""Similar texts within a few edits, found through shared pieces.

A known text is cut into one piece more than edits are allowed.  At least one piece then survives in every text within
that many edits, moved by no more than their number.  Texts that share no such piece are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(text: Column) -> Column:
    """The text in lower case, without leading and trailing white space."""
    return F.regexp_replace(F.lower(text), r"(?U)^\s+|\s+\z", "")


def closest_texts(received: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """The known text closest to each received one, of the same kind and at most ``max_edits`` edits away.

    Both have kind and text; NULLs match nothing.  Edits insert, delete or replace a character; case and outer white
    space don't count.  Returns kind, text, suggestion and edits; among equally close texts, the first in code point
    order.  Received texts without a close one are left out.
    """
    pieces = max_edits + 1

    def piece_start(number) -> Column:
        return F.floor(number * F.col("length") / pieces).cast("int")

    part, start = F.col("part"), F.col("start")
    size = piece_start(part + 1) - piece_start(part)
    parts = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    index = (known.distinct().select("kind", F.col("text").alias("suggestion"), comparable(F.col("text")).alias("target"))
             .withColumn("length", F.length("target")).withColumn("part", parts)
             .withColumn("piece", F.substring(F.col("target"), piece_start(part) + 1, size)))

    moves = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    own = F.length("sought")
    probes = (received.distinct().select("kind", "text", comparable(F.col("text")).alias("sought"))
              .withColumn("length", F.explode(F.sequence(F.greatest(F.lit(0), own - max_edits), own + max_edits)))
              .withColumn("part", parts).withColumn("move", moves).withColumn("start", piece_start(part) + F.col("move"))
              .filter((start >= 0) & (start + size <= own))
              .withColumn("piece", F.substring(F.col("sought"), start + 1, size)).drop("move", "start"))
    pairs = probes.join(index, ["kind", "length", "part", "piece"])
    edits = F.levenshtein("sought", "target", max_edits)
    return (pairs.withColumn("edits", edits).filter("edits >= 0").groupBy("kind", "text")
            .agg(F.min(F.struct("edits", "suggestion")).alias("best")).select("kind", "text", "best.suggestion", "best.edits"))
