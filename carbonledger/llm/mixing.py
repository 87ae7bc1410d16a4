"""Mixes the sources of a corpus to target weights, measured in words.

The documents of each source are put in a random order, given by a hash.  Running totals of their words,
worked out range by range, tell where the source's budget ends, so that each source gives exactly
its share.  A source whose budget exceeds its size is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carbonledger.llm.common import table
from carbonledger.session import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 50_000  # documents of one source that are sorted together
WEIGHTS = (3.0, 1.0, 2.0)


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def budgets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """(source, source_size, target) for sources (source, source_size, weight).

    Together the targets are ``share`` times all sizes, in proportion to the weights, except that none passes ``most``
    times its source's size; what is left over goes to the others by weight.  All sources that stay below that
    limit get the same number of words per unit of weight.
    """
    limit = F.col("source_size") * most
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    totals = sources.agg(F.sum("source_size").alias("all_size"), F.sum("weight").alias("all_weight"))
    # If the k sources that reach their limit first do so, the others get this much per unit of weight.  The
    # right k gives the most, so no search is needed.
    before = sources.withColumns({"full": F.coalesce(F.sum(limit).over(by_limit), F.lit(0.0)),
                                  "taken": F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))}).crossJoin(F.broadcast(totals))
    unit = before.agg(F.max((F.col("all_size") * share - F.col("full")) / (F.col("all_weight") - F.col("taken"))).alias("unit"))
    return sources.crossJoin(F.broadcast(unit)).select("source", "source_size", F.least(limit, F.col("unit") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, doc_id: str = "doc_id",
        text: str = "text", source: str = "source", seed: int = 42) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``weights`` has a (source, weight) for every source, with positive weights.  The mix holds ``share`` times the
    words of all documents, and no source more than ``most`` times.  Returns doc_id, size, source_size, target and
    taken, in words; repeated passes over a source count each time.  A source's last document is cut where the budget
    ends, so the words taken are the target, rounded.  The same documents always give the same mix.

    Null and empty texts have no words.  A null source is a source like any other.  Rows that are repeated count
    each time; those equal in all columns are interchangeable.  An empty table gives no rows.
    """
    order = F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed))
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), n_words(F.col(text)).alias("size"),
                              order.alias("order")), "sizes")
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    wanted = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    sources = sums.join(wanted, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    sources = stored(sources, "sources")
    target = budgets(sources, share, most).select(F.col("source").alias("of"), "source_size", "target")
    # The hashes are spread evenly, so equal ranges of them hold about as many documents each.
    parts = sources.select(F.col("source").alias("of"), F.ceil(F.col("n") / RANGE_ROWS).alias("parts"))

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    ranged = joined(rows, parts).withColumn("range", F.floor((F.col("order") / 2.0 ** 64 + 0.5) * F.col("parts")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
              .select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start")))
    inside = Window.partitionBy("source", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))).drop("of", "at")
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("start") - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return joined(placed, target).select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixture(docs: DataFrame, taken: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts of a mix: (doc_id, copy, text), with a row for each time a document is taken.

    ``taken`` is the result of ``mix`` for documents with distinct ids.  The last copy of a document ends after the
    words that the budget leaves it.
    """
    some = taken.filter("taken > 0").select("doc_id", "size", "taken")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(some, "doc_id")
    copies = texts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return copies.select("doc_id", "copy", F.when(left >= F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")).alias("text"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents whose sources weigh 3, 1, 2, 3, ... in the order of their names, the nameless one last."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((place - 1) % len(WEIGHTS) + 1).cast("int"))
    return mix(docs, docs.select("source").distinct().withColumn("weight", weight))
